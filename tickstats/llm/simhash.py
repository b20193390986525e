"""SimHash near-duplicates, found at the anchor points of a covering code.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it set.  Two documents are linked when their fingerprints differ in
at most ``max_bits`` bits, and linked documents form components.

Anchors are the code words of the Hamming code over the lower 63 bits.  Its
covering radius is 1: every word lies within one bit of an anchor.  Two
fingerprints at most t bits apart have a word half way between them, so both lie
within ``1 + ceil(t / 2)`` bits of the anchor nearest to it.  Each distinct
fingerprint is therefore replicated to all anchors within that distance (32 for
t up to 2), and fingerprints are compared per anchor.  No two anchors are closer
than 3 bits, which bounds what one anchor can gather: at most 4,034 distinct
fingerprints for t up to 2, whatever the size of the corpus.  Identical
fingerprints are one row throughout, so copies never meet in one group.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.components import connected_components
from tickstats.session import cut_lineage

SEED = 42
CODE_BITS = 63
MOST_BITS = 4


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text; 0 when it has no word.

    Words are split at ASCII white space and A-Z are lower-cased; a text of
    fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", count)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, count, 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, text_col: str = "text") -> DataFrame:
    """Adds ``fingerprint`` (bigint) to each row; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def of_text(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py() or b"", shingle_words) for t in texts), pa.int64())

    return docs.withColumn("fingerprint", of_text(F.col(text_col).cast("binary")))


def anchor_masks(spark: SparkSession, radius: int) -> DataFrame:
    """(syndrome, mask): what turns a word of that syndrome into each anchor within ``radius`` bits.

    The syndrome is the exclusive or of the positions (1 to 63) of a word's set
    bits, and 0 for an anchor, so a mask's own positions must add up to it.
    """
    rows = [
        (reduce(int.__xor__, places, 0), sum(1 << place - 1 for place in places))
        for n in range(radius + 1)
        for places in combinations(range(1, CODE_BITS + 1), n)
    ]
    return spark.createDataFrame(rows, "syndrome int, mask bigint")


def _syndrome(word):
    """Bit k is the parity of the set bits whose position has bit k."""
    checks = [sum(1 << p - 1 for p in range(1, CODE_BITS + 1) if p >> k & 1) for k in range(6)]
    parities = [F.bit_count(word.bitwiseAND(F.lit(c))) % 2 * (1 << k) for k, c in enumerate(checks)]
    return reduce(lambda a, b: a + b, parities).cast("int")


def linked_pairs(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs that connect the members as all links of up to ``max_bits`` bits would (a forest)."""
    members = np.unique(members)
    unseen = np.ones(len(members), bool)
    pairs = []
    for root in range(len(members)):
        if not unseen[root]:
            continue
        unseen[root], reached = False, [root]
        while reached:
            at = reached.pop()
            near = np.flatnonzero(unseen & (np.bitwise_count((members ^ members[at]).view(np.uint64)) <= max_bits))
            unseen[near] = False
            reached += near.tolist()
            pairs += [(int(members[at]), int(members[to])) for to in near]
    return pairs


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(left, right) links that connect distinct fingerprints at most ``max_bits`` bits apart."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    masks = anchor_masks(distinct.sparkSession, 1 + -(-max_bits // 2))
    own = F.col("fingerprint").bitwiseAND(F.lit((1 << CODE_BITS) - 1))
    placed = (
        distinct.select("fingerprint", own.alias("word"))
        .withColumn("syndrome", _syndrome(F.col("word")))
        .join(F.broadcast(masks), "syndrome")
        .select("fingerprint", F.col("word").bitwiseXOR(F.col("mask")).alias("anchor"))
    )
    groups = placed.groupBy("anchor").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)

    def compare(batches):
        for batch in batches:
            pairs = [p for row in batch.column(0) for p in linked_pairs(row.values.to_numpy(), max_bits)]
            left, right = zip(*pairs, strict=True) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["left", "right"])

    return groups.select("members").mapInArrow(compare, "left bigint, right bigint")


def _marked(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint and a hash of the text, materialised."""
    marked = fingerprints(docs.select("doc_id", "text"), shingle_words)
    return cut_lineage(marked.select("doc_id", "fingerprint", F.xxhash64("text").alias("text_key")))


def _components(marked: DataFrame, max_bits: int) -> DataFrame:
    """fingerprint, root (one value per component) and component_id.

    Materialised, so that a join with the documents can split the rows of a
    fingerprint that very many of them share.
    """
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, max_bits), "left", "right")
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return cut_lineage(rooted.join(lowest, "root").select("fingerprint", "root", "component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document's own included.  Null and empty texts share fingerprint 0, which
    links like any other.  A null doc_id is never chosen unless its component
    has no other; repeated rows get equal results; other columns are ignored.
    """
    marked = _marked(docs, shingle_words)
    return marked.join(_components(marked, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """:func:`near_duplicates` with the fingerprint as 16 lower-case hex digits."""
    return near_duplicates(docs, shingle_words, max_bits).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs``, all columns: one of each component, that with the smallest doc_id.

    Null doc_ids come last, then the text's hash decides; of fully repeated rows one stays.
    """
    marked = _marked(docs, shingle_words)
    rows = marked.join(_components(marked, max_bits), "fingerprint").groupBy("root", "doc_id", "text_key").count()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "count"))
    chosen = cut_lineage(rows.groupBy("root").agg(first.alias("first")).select("first.*"))
    key = F.xxhash64(docs["text"])
    kept = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (key == chosen["text_key"]), "left_semi")
    return kept if chosen.filter("count > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])
