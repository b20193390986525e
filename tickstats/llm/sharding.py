"""Shards of near-equal bytes by k-d tree partitioning.

The corpus is split again and again at a weighted median, along the metadata
dimension in which the documents at hand differ most, until every leaf holds the
target bytes.  Documents of similar length, language and script end up together.

A median is found from histograms: all splits of a level share one aggregation
that adds up bytes by the leading bits of the documents' keys, and repeat it one
digit deeper only where a single bin is still too heavy.  At most
2**DIGIT_BITS rows per split reach the driver.  Keys end in hashes of the text
and of the doc_id, so copies stay together where balance allows, while a length
or text that very many documents share can still be divided.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.operators.positions import running_position
from tickstats.session import cut_lineage

VALUE_BITS, TEXT_BITS, DOC_BITS = 14, 28, 18
KEY_BITS = VALUE_BITS + TEXT_BITS + DOC_BITS
DIGIT_BITS = 12
#: A split may miss its median by half of this share of a leaf.
TOLERANCE = 0.004
ROW_BYTES = 8


@dataclass
class Node:
    """A part of the corpus that is to become ``leaves`` shards, the first of them ``first``."""

    first: int
    leaves: int
    dimension: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def shard(self) -> Column:
        """The first shard of the leaf or open node that a row belongs to."""
        if self.below is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.cut, self.below.shard()).otherwise(self.above.shard())


def _keys(docs: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and one sort key per dimension."""
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text)
    steps = (1 << VALUE_BITS) - 1
    values = {
        "by_length": F.least(F.log2(size + 1.0) / 32, F.lit(1.0)) * steps,
        "by_language": F.pmod(F.xxhash64("lang"), F.lit(steps)),
        "by_script": F.when(size > 0, (size - F.length(text)) / size).otherwise(0.0) * steps,
    }
    ends = F.pmod(F.xxhash64("text"), F.lit(1 << TEXT_BITS)) * (1 << DOC_BITS) + F.pmod(
        F.xxhash64("doc_id"), F.lit(1 << DOC_BITS)
    )
    return docs.select(
        "doc_id",
        (size + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *[(v.cast("long") * (1 << TEXT_BITS + DOC_BITS) + ends).alias(name) for name, v in values.items()],
    )


DIMENSIONS = ("by_length", "by_language", "by_script")


def _find_cuts(keyed: DataFrame, root: Node, nodes: list[Node], totals: dict[int, int]) -> None:
    """Sets each node's cut: the key below which its lower leaves' share of the bytes lies."""
    goal = {n.first: totals[n.first] * (n.leaves // 2) / n.leaves for n in nodes}
    allowed = {n.first: TOLERANCE * totals[n.first] / n.leaves for n in nodes}
    prefix = dict.fromkeys(goal, 0)
    unsettled, shift = list(nodes), KEY_BITS
    located = keyed.withColumn("node", root.shard())
    while unsettled:
        above, shift = shift, max(0, shift - DIGIT_BITS)
        key = F.lit(None).cast("long")
        for n in unsettled:
            inside = (F.col("node") == n.first) & (F.shiftright(n.dimension, above) == prefix[n.first])
            key = F.when(inside, F.shiftright(n.dimension, shift)).otherwise(key)
        bins: dict[int, list] = {}
        rows = located.select("node", key.alias("bin"), "size").filter("bin is not null")
        for r in rows.groupBy("node", "bin").agg(F.sum("size").alias("bytes")).orderBy("bin").collect():
            bins.setdefault(r.node, []).append((r.bin, r.bytes))
        still = []
        for n in unsettled:
            for at, weight in bins[n.first]:
                if goal[n.first] <= weight:
                    break
                goal[n.first] -= weight
            if weight > allowed[n.first] and shift:
                prefix[n.first] = at
                still.append(n)
            else:
                n.cut = at + (goal[n.first] > weight / 2) << shift
        unsettled = still


def grow_tree(keyed: DataFrame, leaves: int) -> Node:
    """The tree of splits, one level at a time, for ``leaves`` shards of near-equal bytes."""
    root = Node(0, leaves)
    level = [root] if leaves > 1 else []
    while level:
        spread = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
        parts = keyed.groupBy(root.shard().alias("node")).agg(F.sum("size").alias("bytes"), *spread)
        found = {r.node: r for r in parts.collect()}
        level = [n for n in level if n.first in found]
        for n in level:
            n.dimension = max(DIMENSIONS, key=lambda d, n=n: found[n.first][d])
        _find_cuts(keyed, root, level, {k: r.bytes for k, r in found.items()})
        for n in level:
            half = n.leaves // 2
            n.below, n.above = Node(n.first, half), Node(n.first + half, n.leaves - half)
        level = [child for n in level for child in (n.below, n.above) if child.leaves > 1]
    return root


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, shard and slot.

    Give the number of shards, or the bytes that each should hold.  ``size`` is
    the text's UTF-8 bytes (null: none) and ROW_BYTES; ``slot`` numbers a shard's
    rows from 0 in doc_id order, null first.  Repeated rows are rows of their
    own.  With fewer documents than shards, some shards stay empty.
    """
    keyed = cut_lineage(_keys(docs))
    if shards is None:
        total = keyed.agg(F.sum("size")).first()[0] or 0
        shards = max(1, round(total / target_bytes))
    placed = keyed.select("doc_id", "size", "text_crc32", grow_tree(keyed, shards).shard().alias("shard"))
    ranked = running_position(placed, ["shard"], [F.col("doc_id"), F.col("text_crc32")], out_col="position")
    return ranked.withColumn("slot", F.col("position").cast("long") - 1).drop("position")


def shard_report(docs: DataFrame, shards: int) -> DataFrame:
    """:func:`shard_documents` with the law that the shards obey: near-equal bytes."""
    return shard_documents(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
