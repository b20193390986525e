"""Ranking within a day, top-k lists and their merges.

Top-k uses ``row_number() <= k`` over a day window, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each task keeps only its k
best rows per day before anything moves, so the shuffle carries at most
k rows per task and day however many instruments trade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.positions import running_position

TOP, BOTTOM = "top", "bottom"


def _order(metric: str, side: str, tie_break: str) -> list[Column]:
    if side == TOP:
        first = F.col(metric).desc()
    elif side == BOTTOM:
        first = F.col(metric).asc()
    else:
        raise ValueError(f"side must be {TOP!r} or {BOTTOM!r}, not {side!r}")
    return [first, F.col(tie_break).asc()]


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    side: str = TOP,
    k: int = 5,
    tie_break: str = "instrument_id",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` highest (``top``) or lowest (``bottom``) rows of each group, ranked 1..k."""
    w = Window.partitionBy(*group_cols).orderBy(*_order(metric, side, tie_break))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)


def rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    metric: str,
    tie_break: str = "instrument_id",
) -> DataFrame:
    """Adds ``rank_desc`` and ``rank_asc``: gapless positions by ``metric`` in both directions.

    ``tie_break`` must be unique within a group.  The positions come from
    range-partitioned running counts, so a group of any size is ranked by many
    tasks rather than one.
    """
    desc = running_position(df, group_cols, _order(metric, TOP, tie_break), out_col="rank_desc")
    both = running_position(desc, group_cols, _order(metric, BOTTOM, tie_break), out_col="rank_asc")
    return both.withColumn("rank_desc", F.col("rank_desc").cast("int")).withColumn(
        "rank_asc", F.col("rank_asc").cast("int")
    )


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Union by column name with identical rows kept once."""
    first, *rest = frames
    out = first
    for frame in rest:
        out = out.unionByName(frame)
    return out.distinct()


def nest_ranked(
    ranked: DataFrame, group_cols: Sequence[str], fields: Sequence[str], list_name: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Gather each group's ranked rows into one list ordered by rank.

    Meant for top-k lists, whose size per group is bounded by k.
    """
    gathered = ranked.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(rank_col, *fields))).alias(list_name)
    )
    return gathered


def flatten_ranked(nested: DataFrame, group_cols: Sequence[str], list_name: str) -> DataFrame:
    """One row per element of each group's ranked list, its fields as columns."""
    return nested.select(*group_cols, F.inline(F.col(list_name)))
