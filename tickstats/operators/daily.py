"""Per instrument-day openings, closings and time bounds.

Opening and closing ticks come from merged hourly summaries: the first tick of
the day is the first tick of its first hour, ordered by ts then seq, so equal
times open on the lowest seq and close on the highest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import exact_mean, trade_date_of
from tickstats.operators.hourly import DAY_KEYS, merge_summaries
from tickstats.operators.indices import index_members
from tickstats.operators.ingest import TICKS_SQL

_DAY = ["instrument_id", "trade_date"]


def daily_price_change(summaries: DataFrame, min_ticks: int = 2) -> DataFrame:
    """Opening and closing tick of each instrument-day and the exact change.

    Only instrument-days with at least ``min_ticks`` ticks appear.  Columns:
    instrument_id, trade_date, exchange, open_ts, open_price, close_ts,
    close_price, change, n_ticks.
    """
    days = merge_summaries(summaries, DAY_KEYS).filter(F.col("n_ticks") >= min_ticks)
    return days.select(
        "instrument_id",
        "trade_date",
        "exchange",
        F.col("first_ts").alias("open_ts"),
        F.col("open_price"),
        F.col("last_ts").alias("close_ts"),
        F.col("close_price"),
        (F.col("close_price") - F.col("open_price")).cast("decimal(18,6)").alias("change"),
        F.col("n_ticks").cast("bigint").alias("n_ticks"),
    )


def overnight_price_gaps(summaries: DataFrame) -> DataFrame:
    """The change from an instrument's previous day's closing price to each day's opening price.

    The previous day is the latest earlier one with ticks; an instrument's first
    day has no row.  Columns: instrument_id, trade_date, prev_date, prev_close,
    open_price, gap.
    """
    days = merge_summaries(summaries, DAY_KEYS)
    w = Window.partitionBy("instrument_id").orderBy("trade_date")
    return days.select(
        "instrument_id",
        "trade_date",
        F.lag("trade_date").over(w).alias("prev_date"),
        F.lag("close_price").over(w).alias("prev_close"),
        "open_price",
    ).filter("prev_date IS NOT NULL").withColumn("gap", (F.col("open_price") - F.col("prev_close")).cast("decimal(18,6)"))


def index_member_changes(changes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per index and trading day: the mean change of its member equities and its own change.

    Members are the equities that list the index in ``related_indices``, each
    once.  Days on which neither the index nor a member has a change are left
    out.  Columns: index_id, trade_date, n_members, n_changes,
    mean_member_change, index_change.
    """
    members = index_members(instruments)
    sizes = members.groupBy("index_id").agg(F.count("*").alias("n_members"))
    day = changes.select("instrument_id", "trade_date", "change")
    by_members = day.join(members, "instrument_id").select("index_id", "trade_date", F.col("change").alias("member_change"))
    own = day.join(sizes, day["instrument_id"] == sizes["index_id"]).select(
        "index_id", "trade_date", F.col("change").alias("own_change")
    )
    both = by_members.unionByName(own, allowMissingColumns=True).groupBy("index_id", "trade_date").agg(
        F.count("member_change").alias("n_changes"),
        F.sum("member_change").alias("total"),
        F.max("own_change").alias("index_change"),
    )
    return both.join(sizes, "index_id").select(
        "index_id",
        "trade_date",
        "n_members",
        "n_changes",
        F.try_divide(F.col("total").cast("double"), F.col("n_changes")).alias("mean_member_change"),
        F.col("index_change").cast("decimal(18,6)").alias("index_change"),
    )


def collapse_same_timestamp(ticks: DataFrame) -> DataFrame:
    """Ticks of one instrument sharing a timestamp merged into one mean-priced tick.

    Columns: instrument_id, ts, trade_date, mean_price, n_ticks, plus exchange.
    """
    merged = ticks.groupBy("instrument_id", "exchange", "ts").agg(
        F.sum("price").alias("sum_price"), F.count(F.lit(1)).alias("n_ticks")
    )
    return merged.select(
        "instrument_id",
        "ts",
        trade_date_of("ts").alias("trade_date"),
        exact_mean("sum_price", "n_ticks").alias("mean_price"),
        F.col("n_ticks").cast("bigint").alias("n_ticks"),
        "exchange",
    )


def daily_time_bounds(ticks: DataFrame) -> DataFrame:
    """First and last tick time of each instrument-day, its ticks and distinct times.

    Columns: instrument_id, trade_date, first_ts, last_ts, n_ticks, n_times.
    """
    times = collapse_same_timestamp(ticks)
    days = times.groupBy(*_DAY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("n_ticks").cast("bigint").alias("n_ticks"),
        F.count(F.lit(1)).cast("bigint").alias("n_times"),
    )
    return days.select("instrument_id", "trade_date", "first_ts", "last_ts", "n_ticks", "n_times")


def daily_open_close(collapsed: DataFrame) -> DataFrame:
    """Opening and closing mean price of each instrument-day after merging equal times.

    Instrument-days whose ticks all share one time give no row.  Columns:
    instrument_id, trade_date, exchange, open_ts, open_price, close_ts,
    close_price, change.
    """
    days = collapsed.groupBy("instrument_id", "exchange", "trade_date").agg(
        F.count(F.lit(1)).alias("n_times"),
        F.min("ts").alias("open_ts"),
        F.min_by("mean_price", "ts").alias("open_price"),
        F.max("ts").alias("close_ts"),
        F.max_by("mean_price", "ts").alias("close_price"),
    )
    return days.filter(F.col("n_times") >= 2).select(
        "instrument_id",
        "trade_date",
        "exchange",
        "open_ts",
        "open_price",
        "close_ts",
        "close_price",
        (F.col("close_price") - F.col("open_price")).alias("change"),
    )


OVERNIGHT_PRICE_GAPS_SQL = TICKS_SQL + """
, days AS (
  SELECT instrument_id, trade_date, arg_min(price, {'t': ts, 's': seq}) AS open_price,
         arg_max(price, {'t': ts, 's': seq}) AS close_price
  FROM ticks GROUP BY instrument_id, trade_date
), paired AS (
  SELECT instrument_id, trade_date, lag(trade_date) OVER w AS prev_date, lag(close_price) OVER w AS prev_close, open_price
  FROM days WINDOW w AS (PARTITION BY instrument_id ORDER BY trade_date)
)
SELECT *, open_price - prev_close AS gap FROM paired WHERE prev_date IS NOT NULL
"""
