"""From the raw feed to one typed row per event, plus its quarantine.

Rows sharing a ``seq`` are one event.  The event's row is its first valid row (by
``received_at``, then ``batch_id``, then content), so a resend or an exact repeat
never creates a second tick, and an invalid row never keeps a valid one out; an
event without a valid row goes to the quarantine with its first row.  The event's
``batch_id`` is the smallest among its rows.  A single hash shuffle on ``seq`` does
the deduplication; ``seq`` values never cluster, so the shuffle stays even however
skewed the instruments are, and validation and typing run after it, spread over
every shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import (
    exchange_of,
    hour_of,
    price_of,
    symbol_of,
    tick_timestamp,
    trade_date_of,
)
from tickstats.functions.validation import reject_reason
from tickstats.schema import TICK_COLUMNS

_RAW_FIELDS = ["id", "sec_type", "last", "trading_time", "trading_date"]


def content_order() -> list[Column]:
    """Order of rows that arrived together: by sec_type with nulls last, then by content with nulls first."""
    cols = [F.col("sec_type").isNull(), F.coalesce("sec_type", F.lit(""))]
    for c in _RAW_FIELDS:
        cols += [F.col(c).isNotNull(), F.coalesce(F.col(c), F.lit(""))]
    return cols


def feed_events(feed: DataFrame) -> DataFrame:
    """One row per distinct ``seq``: the event's row and, if none of its rows is valid, its reject reason.

    Columns: seq, batch_id, first_received_at (when its first row came, valid or
    not), then id, sec_type, last, trading_time, trading_date, received_at and reason
    of the event's row.  Rows that tie on arrival are ordered by content, so the
    choice never depends on the order rows are read in.
    """
    row = [*_RAW_FIELDS, "received_at", "reason"]
    order = F.struct(F.col("reason").isNotNull(), "received_at", "batch_id", *content_order(), F.struct(*row).alias("row"))
    # Repeats are rare, so a map-side partial aggregate would sort every row
    # for almost no reduction: hash-partition on seq first and aggregate once
    # after the single shuffle.
    events = feed.repartition("seq").withColumn("reason", reject_reason()).groupBy("seq").agg(
        F.min("batch_id").alias("batch_id"),
        F.min("received_at").alias("first_received_at"),
        F.min(order).getField("row").alias("row"),
    )
    return events.select("seq", "batch_id", "first_received_at", *[F.col("row").getField(c).alias(c) for c in row])


def typed_ticks(valid_rows: DataFrame) -> DataFrame:
    """Type rows that passed validation into the tick table's columns; columns beside the raw fields stay."""
    typed = valid_rows.select(
        F.col("id").alias("instrument_id"),
        symbol_of("id").alias("symbol"),
        exchange_of("id").alias("exchange"),
        "sec_type",
        price_of("last").alias("price"),
        tick_timestamp().alias("ts"),
        *[c for c in valid_rows.columns if c not in _RAW_FIELDS],
    )
    return typed.withColumn("trade_date", trade_date_of("ts")).withColumn("hour", hour_of("ts"))


def land_ticks(feed: DataFrame) -> DataFrame:
    """The tick table: one typed row per valid event.

    Columns: instrument_id, symbol, exchange, sec_type, price, ts, trade_date,
    hour, seq, batch_id.
    """
    events = feed_events(feed)
    return typed_ticks(events.filter(F.col("reason").isNull())).select(*TICK_COLUMNS)


def first_valid_ticks(rows: DataFrame, arrival: list[Column]) -> DataFrame:
    """One typed tick per ``seq`` with a valid row: the first valid one by ``arrival``.

    Invalid rows are dropped first, so they never keep a valid row of their
    seq out, and any number of files or batches can be taken together.  Rows that
    tie are ordered as in :func:`content_order`.
    """
    order = [*arrival, *content_order()]
    first = F.min(F.struct(*order, F.struct(*_RAW_FIELDS, "batch_id").alias("payload"))).getField("payload")
    # As in feed_events: partition on seq first, so that only the plain columns are shuffled and rows are sorted once.
    chosen = rows.filter(reject_reason().isNull()).repartition("seq").groupBy("seq").agg(first.alias("row"))
    return typed_ticks(chosen.select("seq", "row.*")).select(*TICK_COLUMNS)


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Every distinct invalid row with the first rule it breaks."""
    return (
        rows.withColumn("reason", reject_reason())
        .filter("reason IS NOT NULL")
        .select("seq", "batch_id", "reason", F.col("id").alias("raw_id"), F.col("last").alias("raw_last"))
        .distinct()
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Every rejected event with the first rule it breaks.

    Columns: seq, batch_id, reason, raw_id, raw_last.
    """
    return split_events(feed_events(feed))[1]


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ticks and quarantine rows from one :func:`feed_events` result."""
    ticks = typed_ticks(events.filter(F.col("reason").isNull())).select(*TICK_COLUMNS)
    rejected = events.filter(F.col("reason").isNotNull()).select(
        "seq", "batch_id", "reason", F.col("id").alias("raw_id"), F.col("last").alias("raw_last")
    )
    return ticks, rejected


def row_is_valid(df: DataFrame) -> DataFrame:
    """Adds ``valid``: whether each raw row on its own is a valid tick."""
    return df.withColumn("valid", reject_reason().isNull())


def reconcile_batches(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per landed file: declared lines against rows that arrived, distinct and valid events.

    Counts are pre-aggregated per (file, seq) and then per file, so even a file
    holding a large share of the feed is summed map-side before any shuffle.
    Columns: batch_id, file_name, declared_lines, n_rows, n_events, n_valid, complete.
    """
    return reconciliation_report(file_counts(event_counts(feed)), batches)


def event_counts(feed: DataFrame) -> DataFrame:
    """batch_id, seq, n_rows and whether a row is valid (1 or 0), per event and file."""
    return (
        row_is_valid(feed)
        .groupBy("batch_id", "seq")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.col("valid").cast("int")).alias("valid"))
    )


def file_counts(per_event: DataFrame) -> DataFrame:
    """Rows, events and valid events per file."""
    return per_event.groupBy("batch_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("valid").alias("n_valid"),
    )


def reconciliation_report(per_file: DataFrame, batches: DataFrame) -> DataFrame:
    """Joins per-file counts onto the file list; files with no rows get zeros."""
    joined = batches.select("batch_id", "file_name", "declared_lines").join(
        per_file, "batch_id", "left"
    )
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id",
        "file_name",
        "declared_lines",
        n_rows.alias("n_rows"),
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint").alias("n_valid"),
        F.when(F.col("declared_lines").isNull(), F.lit(None).cast("boolean"))
        .otherwise(n_rows == F.col("declared_lines"))
        .alias("complete"),
    )


def feed_latency(events: DataFrame, batches: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per landed file: its ticks and how late the feed delivered them.

    A tick's delay is the time between its trade time (read as UTC, like the
    receive clock) and the arrival of its event's first row; it is late when
    the delay exceeds ``late_after_seconds``.  Ticks count toward the file
    that first held their event.  Columns: batch_id, file_name, n_ticks,
    n_late, max_delay_seconds, late_share.
    """
    valid = events.filter(F.col("reason").isNull())
    ts_micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', _ts)")
    delays = valid.select(
        "batch_id",
        tick_timestamp().alias("_ts"),
        F.unix_micros("received_at").alias("_received"),
    ).select("batch_id", ((F.col("_received") - ts_micros) / F.lit(1_000_000.0)).alias("delay"))
    per_file = delays.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.sum(F.when(F.col("delay") > F.lit(late_after_seconds), 1).otherwise(0)).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
    )
    joined = batches.select("batch_id", "file_name").join(per_file, "batch_id", "left")
    n_ticks = F.coalesce(F.col("n_ticks"), F.lit(0)).cast("bigint")
    n_late = F.coalesce(F.col("n_late"), F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id",
        "file_name",
        n_ticks.alias("n_ticks"),
        n_late.alias("n_late"),
        F.col("max_delay_seconds"),
        F.when(n_ticks > 0, n_late / n_ticks).alias("late_share"),
    )


# DuckDB SQL over a view ``tick_feed`` that states what the tick table holds.
# Other SQL statements build on it as a common table expression.
_CHECKED_SQL = r"""WITH flat AS ({rows}
), checked AS (
  SELECT *,
    CASE
      WHEN id = 'ID' THEN 'header'
      WHEN NOT coalesce(regexp_matches(id, '(?s)^(.+)[.]([^.]+)\z'), false) THEN 'bad_id'
      WHEN last IS NULL AND trading_time IS NULL AND trading_date IS NULL THEN 'no_payload'
      WHEN NOT coalesce(regexp_matches(trim(last, ' '), '^-?[0-9]+([.][0-9]+)?\z')
                        AND TRY_CAST(trim(last, ' ') AS DECIMAL(18,6)) IS NOT NULL, false) THEN 'bad_price'
      WHEN NOT coalesce(regexp_matches(trading_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}\z')
                        AND try_strptime(trading_date, '%d-%m-%Y') IS NOT NULL, false) THEN 'bad_date'
      WHEN NOT coalesce(regexp_matches(trading_time,
                        '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}\z'), false) THEN 'bad_time'
    END AS reason
  FROM flat
), events AS ("""

_TYPED_SQL = r"""), typed AS (
  SELECT id AS instrument_id,
         regexp_extract(id, '(?s)^(.+)[.]([^.]+)\z', 1) AS symbol,
         regexp_extract(id, '(?s)^(.+)[.]([^.]+)\z', 2) AS exchange,
         sec_type,
         CAST(trim(last, ' ') AS DECIMAL(18,6)) AS price,
         CAST(strftime(CAST(strptime(trading_date, '%d-%m-%Y') AS DATE), '%Y-%m-%d') || ' ' || trading_time
              AS TIMESTAMP) AS ts,
         * EXCLUDE (id, sec_type, last, trading_time, trading_date)
  FROM events WHERE reason IS NULL
), ticks AS (
  SELECT *, CAST(ts AS DATE) AS trade_date, CAST(hour(ts) AS INTEGER) AS hour FROM typed
)
"""

_CONTENT_SQL = "sec_type IS NULL, sec_type, " + ", ".join(f"{c} IS NOT NULL, coalesce({c}, '')" for c in _RAW_FIELDS)


def first_valid_ticks_sql(rows_sql: str, arrival: str) -> str:
    """Common table expressions ending in ``ticks``: of each seq the first valid row by ``arrival``.

    ``rows_sql`` selects the feed's rows, with ``landed_at`` if ``arrival`` names it.
    """
    first = f"row_number() OVER (PARTITION BY seq ORDER BY {arrival}, {_CONTENT_SQL}) = 1"
    return _CHECKED_SQL.replace("{rows}", rows_sql) + f"SELECT * FROM checked WHERE reason IS NULL QUALIFY {first}" + _TYPED_SQL


TICKS_SQL = _CHECKED_SQL.replace("{rows}", "SELECT * FROM tick_feed") + f"""
  SELECT * REPLACE (min(batch_id) OVER (PARTITION BY seq) AS batch_id),
         min(received_at) OVER (PARTITION BY seq) AS first_received_at
  FROM checked
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY reason IS NOT NULL, received_at, batch_id, {_CONTENT_SQL}) = 1
""" + _TYPED_SQL

TICK_TABLE_SQL = TICKS_SQL + """
SELECT instrument_id, symbol, exchange, sec_type, price, ts, trade_date, hour, seq, batch_id
FROM ticks
"""

QUARANTINE_SQL = TICKS_SQL + """
SELECT seq, batch_id, reason, id AS raw_id, last AS raw_last FROM events WHERE reason IS NOT NULL
"""

FEED_RECONCILIATION_SQL = r"""
WITH rows AS (
  SELECT batch_id, seq,
    (id <> 'ID'
     AND coalesce(regexp_matches(id, '(?s)^(.+)[.]([^.]+)\z'), false)
     AND coalesce(regexp_matches(trim(last, ' '), '^-?[0-9]+([.][0-9]+)?\z')
                  AND TRY_CAST(trim(last, ' ') AS DECIMAL(18,6)) IS NOT NULL, false)
     AND coalesce(regexp_matches(trading_date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}\z')
                  AND try_strptime(trading_date, '%d-%m-%Y') IS NOT NULL, false)
     AND coalesce(regexp_matches(trading_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}\z'), false)
    ) AS valid
  FROM tick_feed
), per_event AS (
  SELECT batch_id, seq, count(*) AS n, max(CAST(valid AS INTEGER)) AS v FROM rows GROUP BY batch_id, seq
), per_file AS (
  SELECT batch_id, sum(n) AS n_rows, count(*) AS n_events, sum(v) AS n_valid FROM per_event GROUP BY batch_id
)
SELECT b.batch_id, b.file_name, b.declared_lines,
       CAST(coalesce(p.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(p.n_events, 0) AS BIGINT) AS n_events,
       CAST(coalesce(p.n_valid, 0) AS BIGINT) AS n_valid,
       CASE WHEN b.declared_lines IS NULL THEN NULL ELSE coalesce(p.n_rows, 0) = b.declared_lines END AS complete
FROM feed_batches b LEFT JOIN per_file p USING (batch_id)
"""

FEED_LATENCY_SQL = TICKS_SQL + """
, per_file AS (
  SELECT batch_id, count(*) AS n_ticks,
         count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 > 3600) AS n_late,
         max((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS max_delay_seconds
  FROM ticks GROUP BY batch_id
)
SELECT b.batch_id, b.file_name, CAST(coalesce(p.n_ticks, 0) AS BIGINT) AS n_ticks,
       CAST(coalesce(p.n_late, 0) AS BIGINT) AS n_late, p.max_delay_seconds,
       CASE WHEN coalesce(p.n_ticks, 0) > 0 THEN CAST(p.n_late AS DOUBLE) / p.n_ticks END AS late_share
FROM feed_batches b LEFT JOIN per_file p USING (batch_id)
"""

__all__ = [
    "FEED_LATENCY_SQL",
    "FEED_RECONCILIATION_SQL",
    "feed_latency",
    "QUARANTINE_SQL",
    "TICKS_SQL",
    "TICK_TABLE_SQL",
    "feed_events",
    "land_ticks",
    "quarantine",
    "reconcile_batches",
    "reconciliation_report",
    "row_is_valid",
    "split_events",
    "typed_ticks",
]
