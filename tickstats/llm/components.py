"""Connected components of a link table, by alternating large-star and small-star steps.

Every step is a join of the links with each node's smallest neighbour, so no
neighbourhood is ever gathered in one place.  A node with very many links is
spread over ``SPREAD`` salts on both sides of that join.  Each round's links are
checkpointed; the number of rounds grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.session import cut_lineage

SPREAD = 8


def _with_lowest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Each link with its node's ``lowest``, joined on (node, salt)."""
    salted = links.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SPREAD)))
    copies = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return salted.join(copies, ["node", "salt"]).drop("salt")


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's smallest neighbour instead."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
    upper = both.filter("other > node")
    return _with_lowest(upper, lowest).select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """A node and the neighbours below it are all linked to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    moved = _with_lowest(links, lowest).filter("other <> low")
    return (
        moved.select(F.col("other").alias("node"), F.col("low").alias("other"))
        .union(lowest.select("node", F.col("low").alias("other")))
        .distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the smallest node of its component.

    Links with a null end and links of a node to itself are ignored, repeated
    links count once, and an empty table gives an empty result.
    """
    links = (
        links.filter(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .distinct()
    )
    links = cut_lineage(links)
    state = None
    while True:
        seen = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if tuple(seen) == state or not seen[0]:
            return links.select("node", F.col("other").alias("root"))
        state = tuple(seen)
        links = cut_lineage(_small_star(_large_star(links)))
