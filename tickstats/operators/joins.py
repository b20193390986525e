"""Join forms of report steps, for callers holding separately computed tables.

The reports fuse these steps into single aggregations; the join forms give
the same rows when the inputs come from different places.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_metrics_outer(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join of metric tables sharing ``keys``; a missing metric is null."""
    return reduce(lambda a, b: a.join(b, list(keys), "full_outer"), tables)


def join_boundary_ticks(collapsed: DataFrame, keys: Sequence[str] = ("instrument_id", "trade_date")) -> tuple[DataFrame, DataFrame]:
    """The opening and closing rows of each group: rows at its earliest and latest ``ts``."""
    bounds = collapsed.groupBy(*keys).agg(F.min("ts").alias("open_ts"), F.max("ts").alias("close_ts"))
    opening = collapsed.join(
        bounds.select(*keys, F.col("open_ts").alias("ts")), [*keys, "ts"], "left_semi"
    )
    closing = collapsed.join(
        bounds.select(*keys, F.col("close_ts").alias("ts")), [*keys, "ts"], "left_semi"
    )
    return opening, closing


def join_open_close(
    opening: DataFrame, closing: DataFrame, keys: Sequence[str] = ("instrument_id", "trade_date")
) -> DataFrame:
    """Opening joined to closing rows, keeping groups whose two times differ."""
    o = opening.select(*keys, "exchange", F.col("ts").alias("open_ts"), F.col("mean_price").alias("open_price"))
    c = closing.select(*keys, F.col("ts").alias("close_ts"), F.col("mean_price").alias("close_price"))
    joined = o.join(c, list(keys)).filter(F.col("open_ts") != F.col("close_ts"))
    return joined.select(
        *keys, "exchange", "open_ts", "open_price", "close_ts", "close_price",
        (F.col("close_price") - F.col("open_price")).alias("change"),
    )
