"""Hourly summaries of ticks and the reports read straight off them.

:func:`summarize_hours` is the backbone of every report: one hash aggregation
of the ticks per (instrument, trade date, hour, security type) that keeps the
count, exact sum, min, max and the first and last tick of the hour.  Partial
aggregation runs before the shuffle, so an instrument holding a large share of
the ticks costs one partial row per task and hour, never one hot task.  The
summaries merge exactly (sums add, extremes compare), so hourly, daily and
per-instrument reports all roll up from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import exact_mean, offset_in_hour, order_key
from tickstats.operators.filters import filter_market

HOUR_KEYS = ["instrument_id", "exchange", "trade_date", "hour"]
DAY_KEYS = ["instrument_id", "exchange", "trade_date"]


def summarize_hours(ticks: DataFrame, by_type: bool = True) -> DataFrame:
    """Mergeable per-hour summaries.

    Columns: instrument_id, exchange, trade_date, hour, sec_type, n_ticks,
    sum_price, min_price, max_price, first_ts, last_ts, first_key, last_key,
    open_price, close_price.  ``first_key``/``last_key`` order ticks by ts,
    then seq; ``open_price``/``close_price`` are the prices of those ticks.

    With ``by_type`` the summaries are kept apart per security type (so they
    can be filtered by type later); without it, ``sec_type`` is null and each
    hour has one row, hash-partitioned on the hour keys, so roll-ups to those
    keys need no further shuffle.
    """
    keyed = ticks.withColumn("_key", order_key("ts", "seq"))
    type_key = F.col("sec_type") if by_type else F.lit(None).cast("string").alias("sec_type")
    if not by_type:
        return keyed.groupBy(*HOUR_KEYS).agg(*_summary_aggs()).select(*HOUR_KEYS, type_key, *_SUMMARY_COLUMNS)
    return keyed.groupBy(*HOUR_KEYS, "sec_type").agg(*_summary_aggs())


_SUMMARY_COLUMNS = [
    "n_ticks", "sum_price", "min_price", "max_price", "first_ts", "last_ts",
    "first_key", "last_key", "open_price", "close_price",
]


def _summary_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("n_ticks"),
        F.sum("price").alias("sum_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("_key").alias("first_key"),
        F.max("_key").alias("last_key"),
        F.min_by("price", "_key").alias("open_price"),
        F.max_by("price", "_key").alias("close_price"),
    ]


def merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Roll hourly summaries up to ``keys`` (for example, one row per day)."""
    return summaries.groupBy(*keys).agg(
        F.sum("n_ticks").alias("n_ticks"),
        F.sum("sum_price").alias("sum_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
        F.min_by("open_price", "first_key").alias("open_price"),
        F.max_by("close_price", "last_key").alias("close_price"),
    )


def hourly_price_stats(
    summaries: DataFrame, exchange: str | None = "FR", sec_type: str | None = "E"
) -> DataFrame:
    """Lowest, highest and mean price and tick count per instrument and hour.

    Ticks are kept when their exchange and security type equal the arguments
    exactly (``None`` keeps every value).  Columns: trade_date, hour,
    instrument_id, min_price, max_price, mean_price, n_ticks.
    """
    selected = filter_market(summaries, exchange, sec_type)
    hours = merge_summaries(selected, ["trade_date", "hour", "instrument_id", "exchange"])
    return hours.select(
        "trade_date",
        "hour",
        "instrument_id",
        F.col("min_price").cast("double").alias("min_price"),
        F.col("max_price").cast("double").alias("max_price"),
        exact_mean("sum_price", "n_ticks").alias("mean_price"),
        F.col("n_ticks").cast("bigint").alias("n_ticks"),
        "exchange",
    )


def hourly_last_price(summaries: DataFrame) -> DataFrame:
    """The price of each hour's latest tick (by ts, then seq).

    Columns: instrument_id, trade_date, hour, last_ts, last_price, n_ticks,
    plus exchange.
    """
    hours = merge_summaries(summaries, HOUR_KEYS)
    return hours.select(
        "instrument_id",
        "trade_date",
        "hour",
        F.col("last_ts"),
        F.col("close_price").alias("last_price"),
        F.col("n_ticks").cast("bigint").alias("n_ticks"),
        "exchange",
    )


def hourly_mean_price(summaries: DataFrame) -> DataFrame:
    """Mean tick price per hour and the ``mm:ss.SSS`` offset of its latest tick.

    Columns: instrument_id, trade_date, hour, mean_price, last_offset, n_ticks,
    plus exchange and last_ts.
    """
    hours = merge_summaries(summaries, HOUR_KEYS)
    return hours.select(
        "instrument_id",
        "trade_date",
        "hour",
        exact_mean("sum_price", "n_ticks").alias("mean_price"),
        offset_in_hour("last_ts").alias("last_offset"),
        F.col("n_ticks").cast("bigint").alias("n_ticks"),
        "exchange",
        "last_ts",
    )
