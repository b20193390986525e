"""Buy and sell signals where a short moving average crosses a long one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import order_key

#: Minutes of a price window, and the lengths of the two averages in windows.
MINUTES, SHORT, LONG = 5, 38, 100
#: The averages count as equal within this part of the long one.
TOLERANCE = 1e-9

SIGNALS = (
    "instrument_id string, window_start timestamp_ntz, signal string, close decimal(18,6), short_average double, long_average double"
)


def window_closes(ticks: DataFrame) -> DataFrame:
    """instrument_id, window_start and close: the last price of every five clock minutes with ticks."""
    step = F.floor((F.hour("ts") * 60 + F.minute("ts")) / MINUTES) * MINUTES
    closes = ticks.withColumn("key", order_key("ts", "seq")).groupBy("instrument_id", "trade_date", step.cast("int").alias("minutes")).agg(
        F.max_by("price", "key").alias("close")
    )
    start = F.timestamp_add("MINUTE", F.col("minutes"), F.col("trade_date").cast("timestamp_ntz"))
    return closes.select("instrument_id", start.alias("window_start"), "close")


def crossings(closes: pd.DataFrame) -> pd.DataFrame:
    """The signals of one instrument's closes."""
    closes = closes.sort_values("window_start", ignore_index=True)
    price = closes["close"].astype(float)
    short, long = (price.ewm(span=n, adjust=False).mean() for n in (SHORT, LONG))
    apart = (short - long).abs() > TOLERANCE * long.abs()
    above = (short > long).astype(float).where(apart).ffill()
    crossed = above.diff().fillna(0) != 0
    signal = above.map({1.0: "buy", 0.0: "sell"})
    return closes.assign(signal=signal, short_average=short, long_average=long)[crossed]


def moving_average_crossovers(ticks: DataFrame) -> DataFrame:
    """One row per window in which an instrument's short average moves to the other side of its long one.

    Each average starts at the first close and then moves towards each close by 2/(N+1)
    of the distance.  Equal averages keep the side they had, and the first side gives no
    signal.  An average depends on all windows before it, so pandas computes it per
    instrument, over at most 288 windows a day however many ticks there are.
    """
    return window_closes(ticks).groupBy("instrument_id").applyInPandas(
        lambda closes: crossings(closes)[["instrument_id", "window_start", "signal", "close", "short_average", "long_average"]], SIGNALS
    )
