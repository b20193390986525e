"""Schemas of the raw feed, the typed tick table and the reports.

Raw feed fields are text as the feed delivers them; typing happens once, in
:mod:`tickstats.operators.ingest`.  Prices are exact decimals until a report
turns a sum or a difference into a double.
"""

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 6)

# The landed feed: one row per landed line.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("sec_type", T.StringType()),
        T.StructField("last", T.StringType()),
        T.StructField("trading_time", T.StringType()),
        T.StructField("trading_date", T.StringType()),
        T.StructField("bid", T.StringType()),
        T.StructField("ask", T.StringType()),
        T.StructField("last_volume", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

FEED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_lines", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# The typed tick table every report reads.
TICK_COLUMNS = [
    "instrument_id",
    "symbol",
    "exchange",
    "sec_type",
    "price",
    "ts",
    "trade_date",
    "hour",
    "seq",
    "batch_id",
]

TICK_SCHEMA = T.StructType(
    [
        T.StructField("instrument_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sec_type", T.StringType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw_id", T.StringType()),
        T.StructField("raw_last", T.StringType()),
    ]
)

# The hourly price report, in its written column order.
HOURLY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("mean_price", T.DoubleType()),
        T.StructField("n_ticks", T.LongType()),
    ]
)

MOVERS_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("mean_change", T.DoubleType()),
        T.StructField("stddev_change", T.DoubleType()),
        T.StructField("n_prices", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

SAMPLE_MOVERS_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("instrument_id", T.StringType()),
        T.StructField("mean_change", T.DoubleType()),
        T.StructField("stddev_change", T.DoubleType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

QUARTILES_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("p25", T.DoubleType()),
        T.StructField("p50", T.DoubleType()),
        T.StructField("p75", T.DoubleType()),
        T.StructField("n_events", T.LongType()),
    ]
)
