"""Traded volume per instrument and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import order_key
from tickstats.operators.ingest import TICKS_SQL


def event_sizes(feed: DataFrame) -> DataFrame:
    """seq, instrument_id and size of every event whose ``last_volume`` is known: digits only, spaces around them aside.

    Where the rows of an event disagree, the largest size holds.  A number too long for
    64 bits counts as unknown.
    """
    text = F.trim("last_volume")
    known = feed.filter(text.rlike(r"^[0-9]+\z")).select("seq", F.col("id").alias("instrument_id"), text.try_cast("bigint").alias("size"))
    return known.filter("size IS NOT NULL").groupBy("seq", "instrument_id").agg(F.max("size").alias("size"))


def hourly_volume_bars(ticks: DataFrame, sizes: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price, volume, turnover and volume-weighted mean price per hour.

    Prices cover all ticks; volume and turnover those of known size.  Ticks are
    ordered by ts, then seq.  Columns: instrument_id, trade_date, hour, the four
    prices, volume, turnover, vwap (null without volume), n_unsized.
    """
    sized = ticks.join(sizes, ["seq", "instrument_id"], "left").withColumn("key", order_key("ts", "seq"))
    bars = sized.groupBy("instrument_id", "trade_date", "hour").agg(
        F.min_by("price", "key").alias("open_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.max_by("price", "key").alias("close_price"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
        F.coalesce(F.sum(F.col("price") * F.col("size").cast("decimal(19,0)")).cast("double"), F.lit(0.0)).alias("turnover"),
        F.count_if(F.col("size").isNull()).alias("n_unsized"),
    )
    return bars.withColumn("vwap", F.try_divide("turnover", "volume")).select(
        "instrument_id", "trade_date", "hour", "open_price", "max_price", "min_price", "close_price",
        "volume", "turnover", "vwap", "n_unsized",
    )


HOURLY_VOLUME_BARS_SQL = TICKS_SQL + r"""
, sizes AS (
  SELECT seq, id, max(CAST(trim(last_volume, ' ') AS BIGINT)) AS size FROM tick_feed
  WHERE regexp_full_match(trim(last_volume, ' '), '[0-9]+') GROUP BY seq, id
)
SELECT t.instrument_id, trade_date, hour,
       arg_min(price, {'t': ts, 's': t.seq}) AS open_price, max(price) AS max_price, min(price) AS min_price,
       arg_max(price, {'t': ts, 's': t.seq}) AS close_price,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS volume,
       coalesce(CAST(sum(CAST(price AS DECIMAL(19,6)) * CAST(size AS DECIMAL(19,0))) AS DOUBLE), 0) AS turnover,
       CAST(sum(CAST(price AS DECIMAL(19,6)) * CAST(size AS DECIMAL(19,0))) AS DOUBLE) / nullif(sum(size), 0) AS vwap,
       count(*) - count(size) AS n_unsized
FROM ticks t LEFT JOIN sizes s ON t.seq = s.seq AND t.instrument_id = s.id
GROUP BY ALL
"""
