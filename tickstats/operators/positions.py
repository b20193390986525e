"""Running positions inside groups without giving any group to a single task.

A window partitioned by the group sorts each group in one task, which stalls
when there are a few very large groups (every instrument of a trading day, say).
:func:`running_position` instead range-partitions the rows on (group, order),
so a large group spreads over many tasks:

1. Rows are range-partitioned and each row's partition number is recorded,
   then checkpointed so the numbering cannot change between uses.
2. Inside every (partition, group) block a window gives the running count
   (or weight).  These blocks are bounded by the partition size.
3. A small table of block totals gives each block the count of its group's
   rows in earlier partitions; it is joined back on (partition, group).

The block table has at most (number of partitions + number of groups) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.session import cut_lineage


def running_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    weight_col: str | None = None,
    out_col: str = "_position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``out_col``: the running count (or sum of ``weight_col``) through each row.

    Rows are ordered within their group by ``order_by``; rows that tie on the
    whole order share no guarantee of relative position, so callers that need
    gapless ranks order by a unique key.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weight = F.col(weight_col) if weight_col else F.lit(1)
    keys = [F.col(g).asc() for g in group_cols] + list(order_by)
    placed = cut_lineage(
        df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id())
    )
    inside = (
        Window.partitionBy("_part", *group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = placed.withColumn("_local", F.sum(weight).over(inside))
    blocks = placed.groupBy("_part", *group_cols).agg(F.sum(weight).alias("_block"))
    earlier = (
        Window.partitionBy(*group_cols)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.select(
        "_part", *group_cols, F.coalesce(F.sum("_block").over(earlier), F.lit(0)).alias("_before")
    )
    positioned = local.join(offsets, ["_part", *group_cols])
    return positioned.withColumn(out_col, F.col("_before") + F.col("_local")).drop(
        "_part", "_local", "_before"
    )
