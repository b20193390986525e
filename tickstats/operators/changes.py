"""Hour-to-hour price changes within a trading day and their daily statistics.

Two definitions live side by side:

* *last-price changes* compare each observed hourly last price with the
  previous observed one the same day, bridging empty hours, as exact decimals;
  their daily statistics use the population deviation.
* *adjacent-hour changes* compare hourly mean prices of consecutive clock hours
  only; their daily statistics use the sample deviation.

Windows here are partitioned by instrument-day over hourly rows, so a window
partition never holds more than 24 rows whatever the tick volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.operators.hourly import hourly_last_price, hourly_mean_price

_DAY = ["instrument_id", "trade_date"]


def hourly_price_changes(summaries: DataFrame) -> DataFrame:
    """Change from each observed hourly last price to the next the same day.

    Columns: instrument_id, trade_date, hour, prev_hour, price, prev_price,
    change (exact), plus exchange.
    """
    hours = hourly_last_price(summaries)
    w = Window.partitionBy(*_DAY).orderBy("hour")
    with_prev = hours.select(
        "instrument_id",
        "trade_date",
        "hour",
        F.lag("hour").over(w).alias("prev_hour"),
        F.col("last_price").alias("price"),
        F.lag("last_price").over(w).alias("prev_price"),
        "exchange",
    )
    return with_prev.filter(F.col("prev_hour").isNotNull()).select(
        "instrument_id",
        "trade_date",
        "hour",
        "prev_hour",
        "price",
        "prev_price",
        (F.col("price") - F.col("prev_price")).cast("decimal(18,6)").alias("change"),
        "exchange",
    )


def daily_change_moments(changes: DataFrame) -> DataFrame:
    """Count, exact sum and sum of squares of a day's changes, and their means.

    Columns: instrument_id, trade_date, n_changes, sum_change, sum_sq_change,
    mean_change, mean_sq_change, plus exchange.
    """
    moments = changes.groupBy(*_DAY, "exchange").agg(
        F.count("change").alias("n_changes"),
        F.sum("change").cast("decimal(38,6)").alias("sum_change"),
        F.sum(F.col("change") * F.col("change")).cast("decimal(38,12)").alias("sum_sq_change"),
    )
    return moments.select(
        "instrument_id",
        "trade_date",
        "n_changes",
        "sum_change",
        "sum_sq_change",
        (F.col("sum_change").cast("double") / F.col("n_changes")).alias("mean_change"),
        (F.col("sum_sq_change").cast("double") / F.col("n_changes")).alias("mean_sq_change"),
        "exchange",
    )


def daily_change_stats(summaries: DataFrame) -> DataFrame:
    """Mean and population deviation of each instrument-day's last-price changes.

    The variance is taken from exact decimal sums, (n*S2 - S1^2) / n^2, so it
    never rounds below zero and does not depend on the order rows arrive in.
    Columns: instrument_id, trade_date, exchange, mean_change, stddev_change,
    n_prices.
    """
    moments = daily_change_moments(hourly_price_changes(summaries))
    # Types narrow enough that the products keep all 12 decimals: a day has at most 23 changes.
    n = F.col("n_changes").cast("decimal(2,0)")
    total = F.col("sum_change").cast("decimal(18,6)")
    spread = (n * F.col("sum_sq_change").cast("decimal(35,12)") - total * total).cast("double")
    variance = spread / (F.col("n_changes").cast("double") * F.col("n_changes").cast("double"))
    return moments.select(
        "instrument_id",
        "trade_date",
        "exchange",
        "mean_change",
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("stddev_change"),
        (F.col("n_changes") + 1).cast("bigint").alias("n_prices"),
    )


def adjacent_hour_changes(summaries: DataFrame, drop_equal_offset: bool = False) -> DataFrame:
    """Change in hourly mean price between consecutive clock hours with ticks.

    With ``drop_equal_offset`` a pair is skipped when the latest ticks of both
    hours share minute, second and millisecond.  Columns: instrument_id,
    trade_date, hour, mean_price, next_mean_price, change, plus exchange.
    """
    hours = hourly_mean_price(summaries)
    w = Window.partitionBy(*_DAY).orderBy("hour")
    paired = hours.select(
        "instrument_id",
        "trade_date",
        "hour",
        "mean_price",
        F.lead("hour").over(w).alias("next_hour"),
        F.lead("mean_price").over(w).alias("next_mean_price"),
        "last_offset",
        F.lead("last_offset").over(w).alias("next_offset"),
        "exchange",
    )
    keep = F.col("next_hour") == F.col("hour") + 1
    if drop_equal_offset:
        keep = keep & (F.col("last_offset") != F.col("next_offset"))
    return paired.filter(keep).select(
        "instrument_id",
        "trade_date",
        "hour",
        "mean_price",
        "next_mean_price",
        (F.col("next_mean_price") - F.col("mean_price")).alias("change"),
        "exchange",
    )


def daily_change_stats_sample(
    summaries: DataFrame, drop_equal_offset: bool = False
) -> DataFrame:
    """Mean and sample deviation of each instrument-day's adjacent-hour changes.

    ``n_events`` is twice the number of changes.  Columns: instrument_id,
    trade_date, mean_change, stddev_change, n_events, plus exchange.
    """
    changes = adjacent_hour_changes(summaries, drop_equal_offset)
    stats = changes.groupBy(*_DAY, "exchange").agg(
        F.avg("change").alias("mean_change"),
        F.stddev_samp("change").alias("stddev_change"),
        (F.count("change") * 2).cast("bigint").alias("n_events"),
    )
    return stats.select(
        "instrument_id", "trade_date", "mean_change", "stddev_change", "n_events", "exchange"
    )
