"""MinHash near-duplicates through an inverted index of signature coordinates.

A text's set is its distinct word shingles.  Two texts are linked when their sets'
intersection is at least ``similarity`` of their union, and linked texts form components.

1. Texts with equal sets become one node with a signature: the smallest shingle hash
   under each of ``COORDINATES`` hash functions.  Two signatures agree in a coordinate
   with a probability equal to the sets' similarity.
2. Nodes are posted under each (coordinate, value) pair.  Linked nodes share at least
   ``least_matches`` postings (they miss it with a probability below ``MISS``), so they
   share one even if each node keeps only as many of its rarest postings as leave fewer
   than that out.  This prefix is what lists are built from; very common ones drop out.
3. Each node is compared with the hub of its lists: the member whose postings are the
   most common, such as the text that many others were copied from.  This links large
   groups of near copies with one comparison each.
4. Members of a list outside its hub's component are compared with the whole list.  Their
   matching coordinates are counted, and a pair is skipped once it can't reach the threshold.
   Pairs above it only gather the members into clusters, a few pairs for each member.
5. In a cluster, members outside its largest component are compared with all others on the
   full sets.  A member whose shingles are mostly its own is passed over at once.

Every link is confirmed on full sets, and groups emit only links that join components, so
what leaves them grows with the number of their members, not of their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.llm.components import connected_components
from tickstats.llm.skew import join_lookup
from tickstats.session import stored

COORDINATES, SEED, MISS = 48, 7, 1e-6
SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Hashes minimised at once, and coordinates counted between two skips.
HASHES_AT_ONCE, COUNTED_AT_ONCE = 1 << 16, 12
#: Members of a list, and bytes of a cluster's sets, that one task holds of either side.
LIST_BLOCK, SET_BLOCK = 2048, 1 << 24
#: Partners that are compared with one copy of a hub's set.
PARTNERS = 500

MARKS = "doc_id bigint, n_shingles bigint, key_high bigint, key_low bigint, postings array<bigint>"
KEY = ["key_high", "key_low"]


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's word shingles; a text of fewer words is one shingle."""
    words = text.lower().split()
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)] if words else []
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64))


@lru_cache
def _multipliers() -> np.ndarray:
    return np.random.default_rng(SEED).integers(0, 1 << 63, (COORDINATES, 1), np.uint64) * np.uint64(2) + np.uint64(1)


def postings(hashes: np.ndarray) -> np.ndarray:
    """The signature as (coordinate, value) pairs: each the smallest hash, its lowest bits holding the coordinate."""
    smallest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        smallest = np.minimum(smallest, (_multipliers() * hashes[start : start + HASHES_AT_ONCE]).min(axis=1))
    return (smallest & ~np.uint64(63) | np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def least_matches(similarity: float) -> int:
    """The most coordinates that sets of that similarity agree in but for a probability of ``MISS``."""
    n, below = 0, 0.0
    while (below := below + comb(COORDINATES, n) * similarity**n * (1 - similarity) ** (COORDINATES - n)) < MISS:
        n += 1
    return max(n, 1)


def _marked(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each row's number, set size, digest of its set, and postings; materialised, so the numbers stay."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, posted = [], [], []
            for text in batch.column(1):
                hashes = shingle_set(text.as_py() or b"", shingle_words)
                sizes.append(len(hashes))
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                posted.append(postings(hashes) if len(hashes) else None)
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            columns = [pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(posted, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [f.split()[0] for f in MARKS.split(", ")])

    marks = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(mark, MARKS)
    return stored(marks.withColumn("row", F.monotonically_increasing_id()))


def _prefixes(nodes: DataFrame, matches: int) -> DataFrame:
    """(node, posting, weight): the rarest postings of each node that linked nodes can't all miss.

    ``weight`` tells how common all postings of the node are.  Nodes that have too few
    shared postings to be linked with anything have no row.
    """
    posted = nodes.select("node", F.explode("postings").alias("posting"))
    shared = posted.groupBy("posting").agg(F.count("*").alias("size")).filter("size > 1")
    sized = join_lookup(posted, stored(shared), ["posting"], "size", nodes.count() * COORDINATES)
    listed = sized.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("size", "posting"))).alias("shared"), F.sum("size").alias("weight")
    )
    kept = F.slice("shared", F.lit(1), F.size("shared") - (matches - 1))
    prefix = listed.filter(F.size("shared") >= matches).select("node", "weight", F.explode(kept).alias("kept"))
    return stored(prefix.select("node", "kept.posting", "weight"))


def _sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """(node, hashes): the full sets of ``nodes`` (doc_id, node, key), worked out again from their texts."""

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingle_set(text.as_py(), shingle_words).tobytes() for text in batch.column(1)]
            same = [xxhash.xxh3_128_digest(h)[:8] == k.to_bytes(8, "little", signed=True) for h, k in zip(hashes, batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.binary())], ["node", "hashes"]).filter(pa.array(same, pa.bool_()))

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(nodes, "doc_id")
    return stored(texts.select("node", "text", "key_high").mapInArrow(work_out, "node bigint, hashes binary"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The (node, hub) pairs whose full sets are similar enough.

    Pairs are sorted behind a copy of their hub's set, one copy per ``PARTNERS`` pairs,
    so a task holds the set of one hub and one batch of its partners.
    """
    pairs = stored(pairs)
    copies = pairs.groupBy("hub").agg(F.ceil(F.count("*") / PARTNERS).alias("copies"))
    place = F.pmod(F.xxhash64("node"), F.col("copies")).alias("copy")
    partners = pairs.join(copies, "hub").select("hub", place, "node").join(sets, "node").select("hub", "copy", "node", "hashes")
    hubs = copies.join(sets.withColumnRenamed("node", "hub"), "hub").select(
        "hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), F.lit(None).cast("long").alias("node"), "hashes"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for hub, node, data in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                hashes = np.frombuffer(data.as_buffer(), np.uint64)
                if node is None:
                    own = hashes.copy()
                    continue
                both = np.count_nonzero(own[np.minimum(np.searchsorted(own, hashes), len(own) - 1)] == hashes)
                if both >= similarity * (len(own) + len(hashes) - both) - 1e-9:
                    links.append((node, hub))
            left, right = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["node", "hub"])

    sides = partners.unionByName(hubs).repartition("hub", "copy").sortWithinPartitions("hub", "copy", F.col("node").asc_nulls_first())
    return stored(sides.mapInArrow(compare, "node bigint, hub bigint"))


def _hubs(prefix: DataFrame) -> DataFrame:
    """(posting, hub, size) per list of two or more: its member of the greatest weight."""
    first = F.max(F.struct("weight", "node"))["node"]
    return stored(prefix.groupBy("posting").agg(first.alias("hub"), F.count("*").alias("size")).filter("size > 1"))


def _hub_pairs(prefix: DataFrame, hubs: DataFrame, n_posted: int) -> DataFrame:
    """Each node with the hub that it shares most lists with."""
    met = join_lookup(prefix.select("node", "posting"), hubs, ["posting"], "size", n_posted).filter("node <> hub")
    counted = met.groupBy("node", "hub").agg(F.count("*").alias("lists"))
    return counted.groupBy("node").agg(F.max(F.struct("lists", "hub"))["hub"].alias("hub"))


def agreeing(signature: np.ndarray, members: np.ndarray, matches: int) -> np.ndarray:
    """Which members' signatures agree with ``signature`` in at least ``matches`` coordinates."""
    left, count = np.arange(len(members)), np.zeros(len(members), np.int64)
    for start in range(0, len(signature), COUNTED_AT_ONCE):
        part = slice(start, start + COUNTED_AT_ONCE)
        count = count + (members[left, part] == signature[part]).sum(axis=1)
        possible = count + max(len(signature) - part.stop, 0) >= matches
        left, count = left[possible], count[possible]
    return left


def joining_links(strays: np.ndarray, roots: np.ndarray, partners: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links from strays to their partners that connect what all their links would connect, given the known ``roots``."""
    roots, links = roots.copy(), []
    for stray in strays.tolist():
        near = partners(stray)
        met, first = np.unique(roots[near], return_index=True)
        links += [(stray, int(near[f])) for f in first[met != roots[stray]]]
        if (met != roots[stray]).any():
            roots[np.isin(roots, met)] = roots[stray]
    left, right = zip(*links, strict=True) if links else ((), ())
    return np.array(left, np.int64), np.array(right, np.int64)


def _dealt(rows: DataFrame, members: Column, strays: Column) -> DataFrame:
    """Every row as a member and, if it is a stray, as a stray too, dealt so that each stray meets each member once.

    ``members`` and ``strays`` are the numbers of blocks of either side; a group of
    (at, against) holds one block of each.
    """
    blocks = {"at": members, "against": strays}
    own = {side: F.pmod(F.xxhash64("node"), n).alias(side) for side, n in blocks.items()}
    every = {side: F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias(side) for side, n in blocks.items()}
    return rows.select("*", F.lit(False).alias("asks"), own["at"], every["against"]).unionByName(
        rows.filter("stray").select("*", F.lit(True).alias("asks"), every["at"], own["against"])
    )


def _linked(group: pa.Table, partners: Callable[[int], np.ndarray]) -> pa.Table:
    asks, node = np.flatnonzero(group["asks"].to_numpy()), group["node"].to_numpy()
    left, right = joining_links(asks, group["root"].to_numpy(), partners)
    return pa.table({"node": node[left], "hub": node[right]})


def _rooted(rows: DataFrame, roots: DataFrame, node: str = "node", root: str = "root") -> DataFrame:
    return rows.join(roots.toDF(node, root), node, "left").withColumn(root, F.coalesce(root, node))


def _candidates(prefix: DataFrame, hubs: DataFrame, nodes: DataFrame, roots: DataFrame, matches: int, n_posted: int) -> DataFrame:
    """(node, hub) links that connect whatever may be similar beyond the components known so far."""
    lists = _rooted(hubs, roots, "hub", "hub_root").drop("hub")
    listed = join_lookup(_rooted(prefix.select("node", "posting"), roots), lists, ["posting"], "size", n_posted)
    listed = stored(listed.withColumn("stray", F.col("root") != F.col("hub_root")).drop("hub_root"))
    apart = listed.filter("stray").groupBy("posting").agg(F.count("*").alias("strays"), F.first("size").alias("size"))
    live = join_lookup(listed.drop("size"), stored(apart), ["posting"], "size", n_posted)
    signed = live.join(nodes.select("node", "postings"), "node")

    def compare(group: pa.Table) -> pa.Table:
        signatures = group["postings"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        return _linked(group, lambda at: agreeing(signatures[at], signatures, matches))

    dealt = _dealt(signed, F.ceil(F.col("size") / LIST_BLOCK), F.ceil(F.col("strays") / LIST_BLOCK))
    return stored(dealt.groupBy("posting", "at", "against").applyInArrow(compare, "node bigint, hub bigint").distinct())


def similar_sets(hashes: list[np.ndarray], similarity: float) -> Callable[[int], np.ndarray]:
    """A search for the sets that are similar enough to the set of a given number."""
    sizes = np.array([*map(len, hashes)])
    values, codes, held = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(hashes)), sizes), held[codes] > 1
    shared = np.bincount(owner[common], minlength=len(hashes))
    possible = shared >= similarity * sizes - 1e-9
    asked = common & possible[owner]
    codes, owner = codes[asked], owner[asked]
    starts = np.searchsorted(owner, np.arange(len(hashes) + 1))
    rows = np.flatnonzero(starts[1:] > starts[:-1])
    marked = np.zeros(len(values), np.int32)

    def search(number: int) -> np.ndarray:
        own = codes[starts[number] : starts[number + 1]]
        if not len(own):
            return np.array([number])
        marked[own] = 1
        both = np.add.reduceat(marked[codes], starts[rows])
        marked[own] = 0
        return rows[both >= similarity * (sizes[number] + sizes[rows] - both) - 1e-9]

    return search


def _resolved(clusters: DataFrame, roots: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """(node, hub) links between the components of each cluster, found on the full sets."""
    members = stored(_rooted(clusters, roots).join(full.select("node", F.octet_length("hashes").alias("bytes")), "node"))
    parts = members.groupBy("cluster", "root").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    about = parts.groupBy("cluster").agg(
        F.max(F.struct("bytes", "root")).alias("largest"), F.sum("bytes").alias("all_bytes"), F.sum("n").alias("size")
    )
    about = about.select("cluster", "size", F.col("largest.root").alias("main"), "all_bytes", (F.col("all_bytes") - F.col("largest.bytes")).alias("stray_bytes"))
    open_ = join_lookup(members, stored(about.filter("stray_bytes > 0")), ["cluster"], "size", members.count())
    rows = open_.withColumn("stray", F.col("root") != F.col("main")).join(full, "node")

    def compare(group: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint64) for h in group["hashes"].to_pylist()]
        return _linked(group, similar_sets(hashes, similarity))

    dealt = _dealt(rows, F.ceil(F.col("all_bytes") / SET_BLOCK), F.ceil(F.col("stray_bytes") / SET_BLOCK))
    columns = ["cluster", "at", "against", "node", "root", "asks", "hashes"]
    return stored(dealt.select(*columns).groupBy("cluster", "at", "against").applyInArrow(compare, "node bigint, hub bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included; ``kept`` tells whether it is the document's own.  Texts
    without a word, null ones too, are linked with nothing.  Rows repeated with the same
    doc_id get equal results if their texts are equal.  Other columns are ignored.
    """
    marks = _marked(docs, shingle_words)
    worded = marks.filter("n_shingles > 0")
    sets = stored(worded.groupBy(*KEY).agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    nodes = stored(worded.withColumnRenamed("row", "node").join(sets.select("node"), "node").select("node", "doc_id", "key_high", "postings"))

    matches = least_matches(similarity)
    prefix = _prefixes(nodes, matches)
    hubs, n_posted = _hubs(prefix), prefix.count()
    listed = prefix.join(hubs.select("posting"), "posting", "left_semi").select("node").distinct()
    full = _sets(docs, nodes.join(listed, "node").select("doc_id", "node", "key_high"), shingle_words)
    links = _confirmed(_hub_pairs(prefix, hubs, n_posted), full, similarity)
    roots = stored(connected_components(links, "node", "hub"))
    candidates = _candidates(prefix, hubs, nodes, roots, matches, n_posted)
    gathered = connected_components(links.union(candidates), "node", "hub").toDF("node", "cluster")
    # A component's root has no row of its own, but is a member to compare like any other.
    clusters = stored(gathered.union(gathered.select("cluster", "cluster").distinct()))

    roots = connected_components(links.union(_resolved(clusters, roots, full, similarity)), "node", "hub")
    grouped = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"), F.sum("copies").alias("rows")).filter("rows > 1")
    found = stored(grouped.join(lowest, "root").select(*KEY, "copies", "component_id"))
    placed = join_lookup(marks.drop("postings", "row"), found, KEY, "copies", marks.count(), "left")
    component = F.coalesce("component_id", "doc_id")
    return placed.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
