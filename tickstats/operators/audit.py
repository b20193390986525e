"""Checks of landed ticks against reference tables, and per-instrument totals.

Every check aggregates the ticks first (to one row per instrument and type, or
per exchange) and only then joins the reference table, so the join never sees
the raw tick volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import seq_of_key
from tickstats.operators.hourly import merge_summaries
from tickstats.operators.ingest import TICKS_SQL


def unknown_exchange_ticks(ticks: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Exchange codes of landed ticks that match no known exchange exactly.

    Columns: exchange, n_ticks, n_instruments, first_ts, last_ts.
    """
    per_instrument = ticks.groupBy("exchange", "instrument_id").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    per_exchange = per_instrument.groupBy("exchange").agg(
        F.sum("n_ticks").cast("bigint").alias("n_ticks"),
        F.count(F.lit(1)).cast("bigint").alias("n_instruments"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return per_exchange.join(exchanges.select("exchange"), "exchange", "left_anti")


def unknown_instrument_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Instrument ids missing from the master, or whose ticks disagree on security type.

    A null security type on a tick counts as a disagreement.  Columns:
    instrument_id, problem ('unknown' or 'type_mismatch'), n_ticks, n_mismatch,
    first_ts, last_ts.
    """
    per_type = ticks.groupBy("instrument_id", "sec_type").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    master = instruments.select("instrument_id", F.col("sec_type").alias("master_type"), F.lit(True).alias("known"))
    joined = per_type.join(master, "instrument_id", "left")
    mismatch = F.when(
        F.col("known") & ~F.col("sec_type").eqNullSafe(F.col("master_type")), F.col("n_ticks")
    ).otherwise(F.lit(0))
    per_instrument = joined.groupBy("instrument_id").agg(
        F.max(F.coalesce(F.col("known"), F.lit(False))).alias("known"),
        F.sum("n_ticks").cast("bigint").alias("n_ticks"),
        F.sum(mismatch).cast("bigint").alias("n_mismatch"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    flagged = per_instrument.filter(~F.col("known") | (F.col("n_mismatch") > 0))
    return flagged.select(
        "instrument_id",
        F.when(F.col("known"), F.lit("type_mismatch")).otherwise(F.lit("unknown")).alias("problem"),
        "n_ticks",
        "n_mismatch",
        "first_ts",
        "last_ts",
    )


def instrument_tick_totals(summaries: DataFrame) -> DataFrame:
    """Per instrument: ticks, active hours and days, first and last tick time.

    Columns: instrument_id, exchange, n_ticks, n_hours, n_days, first_ts, last_ts.
    """
    hours = merge_summaries(summaries, ["instrument_id", "exchange", "trade_date", "hour"])
    days = hours.groupBy("instrument_id", "exchange", "trade_date").agg(
        F.sum("n_ticks").alias("n_ticks"),
        F.count(F.lit(1)).alias("n_hours"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return days.groupBy("instrument_id", "exchange").agg(
        F.sum("n_ticks").cast("bigint").alias("n_ticks"),
        F.sum("n_hours").cast("bigint").alias("n_hours"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def latest_entries(summaries: DataFrame) -> DataFrame:
    """Per instrument, its latest tick and latest typed tick, with their ordering keys.

    Entries merge: :func:`merge_latest_entries` over the union of two entry
    sets equals the entries of the union of their summaries.
    """
    typed_key = F.when(F.col("sec_type").isNotNull(), F.col("last_key"))
    return summaries.groupBy("instrument_id").agg(
        F.max("last_key").alias("last_key"),
        F.max("last_ts").alias("last_ts"),
        F.max_by("close_price", "last_key").alias("last_price"),
        F.max(typed_key).alias("typed_key"),
        F.max_by("sec_type", typed_key).alias("sec_type"),
    )


def merge_latest_entries(entries: DataFrame) -> DataFrame:
    """Fold several entries per instrument into one, keeping the later tick."""
    merged = entries.groupBy("instrument_id").agg(
        F.max("last_key").alias("last_key"),
        F.max("last_ts").alias("last_ts"),
        F.max_by("last_price", "last_key").alias("last_price"),
        F.max("typed_key").alias("typed_key"),
        F.max_by("sec_type", "typed_key").alias("sec_type"),
    )
    return merged.withColumn("last_seq", seq_of_key("last_key"))


def latest_price_per_instrument(summaries: DataFrame) -> DataFrame:
    """Each instrument's latest tick by ts, then seq, and its latest known security type.

    Columns: instrument_id, sec_type, last_ts, last_price, last_seq.
    """
    latest = latest_entries(summaries)
    return latest.select(
        "instrument_id",
        "sec_type",
        "last_ts",
        "last_price",
        seq_of_key("last_key").alias("last_seq"),
    )


# DuckDB SQL stating what each check returns, over views ``tick_feed``,
# ``instruments`` and ``exchanges``.
UNKNOWN_EXCHANGE_TICKS_SQL = TICKS_SQL + """
SELECT exchange, count(*) AS n_ticks, count(DISTINCT instrument_id) AS n_instruments,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ticks WHERE exchange NOT IN (SELECT exchange FROM exchanges) GROUP BY exchange
"""

UNKNOWN_INSTRUMENT_TICKS_SQL = TICKS_SQL + """
SELECT t.instrument_id,
       CASE WHEN max(m.instrument_id) IS NULL THEN 'unknown' ELSE 'type_mismatch' END AS problem,
       count(*) AS n_ticks,
       count(*) FILTER (WHERE m.instrument_id IS NOT NULL AND t.sec_type IS DISTINCT FROM m.sec_type) AS n_mismatch,
       min(t.ts) AS first_ts, max(t.ts) AS last_ts
FROM ticks t LEFT JOIN instruments m ON t.instrument_id = m.instrument_id
GROUP BY t.instrument_id
HAVING max(m.instrument_id) IS NULL
    OR count(*) FILTER (WHERE t.sec_type IS DISTINCT FROM m.sec_type) > 0
"""

INSTRUMENT_TICK_TOTALS_SQL = TICKS_SQL + """
SELECT instrument_id, any_value(exchange) AS exchange, count(*) AS n_ticks,
       count(DISTINCT (trade_date, hour)) AS n_hours, count(DISTINCT trade_date) AS n_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ticks GROUP BY instrument_id
"""

LATEST_PRICE_PER_INSTRUMENT_SQL = TICKS_SQL + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id ORDER BY ts DESC, seq DESC) AS rn,
         row_number() OVER (PARTITION BY instrument_id ORDER BY sec_type IS NULL, ts DESC, seq DESC) AS typed_rn
  FROM ticks
)
SELECT a.instrument_id, CASE WHEN b.sec_type IS NULL THEN NULL ELSE b.sec_type END AS sec_type,
       a.ts AS last_ts, a.price AS last_price, a.seq AS last_seq
FROM ordered a JOIN ordered b ON a.instrument_id = b.instrument_id AND a.rn = 1 AND b.typed_rn = 1
"""

__all__ = [
    "INSTRUMENT_TICK_TOTALS_SQL",
    "LATEST_PRICE_PER_INSTRUMENT_SQL",
    "UNKNOWN_EXCHANGE_TICKS_SQL",
    "UNKNOWN_INSTRUMENT_TICKS_SQL",
    "EXCHANGE_SESSION_ACTIVITY_SQL",
    "exchange_session_activity",
    "instrument_tick_totals",
    "latest_entries",
    "latest_price_per_instrument",
    "merge_latest_entries",
    "merge_summaries",
    "unknown_exchange_ticks",
    "unknown_instrument_ticks",
]


def weekend_activity(summaries: DataFrame) -> DataFrame:
    """Per exchange and weekend trading date: its ticks and distinct instruments.

    The trading date decides, not the arrival.  Columns: exchange, trade_date,
    n_ticks, n_instruments.
    """
    days = summaries.filter(F.dayofweek("trade_date").isin(1, 7)).groupBy("exchange", "trade_date", "instrument_id")
    return days.agg(F.sum("n_ticks").alias("n")).groupBy("exchange", "trade_date").agg(
        F.sum("n").cast("bigint").alias("n_ticks"), F.count("*").alias("n_instruments")
    )


def exchange_session_activity(ticks: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per exchange and trading day: ticks inside and outside its continuous trading hours.

    A tick is in session when its clock time lies in [open_time, close_time)
    of its exchange; times compare as zero-padded ``HH:mm:ss.SSS`` text.  Counts
    roll up per instrument-day and per exchange-day, both with partial
    aggregation.  Only exchanges listed in ``exchanges`` appear.  Columns: exchange, trade_date, n_ticks,
    n_in_session, n_off_session, n_instruments, n_off_session_instruments.
    """
    hours = ticks.select(
        "exchange", "instrument_id", "trade_date", F.date_format("ts", "HH:mm:ss.SSS").alias("clock")
    ).join(exchanges.select("exchange", "open_time", "close_time"), "exchange")
    flagged = hours.withColumn(
        "in_session", (F.col("clock") >= F.col("open_time")) & (F.col("clock") < F.col("close_time"))
    )
    per_instrument = flagged.groupBy("exchange", "trade_date", "instrument_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("in_session").cast("int")).alias("n_in"),
    )
    return per_instrument.groupBy("exchange", "trade_date").agg(
        F.sum("n").cast("bigint").alias("n_ticks"),
        F.sum("n_in").cast("bigint").alias("n_in_session"),
        F.sum(F.col("n") - F.col("n_in")).cast("bigint").alias("n_off_session"),
        F.count(F.lit(1)).cast("bigint").alias("n_instruments"),
        F.sum(F.when(F.col("n") > F.col("n_in"), 1).otherwise(0)).cast("bigint").alias("n_off_session_instruments"),
    )


EXCHANGE_SESSION_ACTIVITY_SQL = TICKS_SQL + """
, flagged AS (
  SELECT t.exchange, t.trade_date, t.instrument_id,
         strftime(t.ts, '%H:%M:%S.%g') >= e.open_time AND strftime(t.ts, '%H:%M:%S.%g') < e.close_time AS in_session
  FROM ticks t JOIN exchanges e ON t.exchange = e.exchange
)
SELECT exchange, trade_date, count(*) AS n_ticks,
       count(*) FILTER (WHERE in_session) AS n_in_session,
       count(*) FILTER (WHERE NOT in_session) AS n_off_session,
       count(DISTINCT instrument_id) AS n_instruments,
       count(DISTINCT instrument_id) FILTER (WHERE NOT in_session) AS n_off_session_instruments
FROM flagged GROUP BY exchange, trade_date
"""
