"""What late ticks change in a report after its trading day.

Ticks have two clocks: when they were traded and when they first arrived.  One
aggregation over the trading hours keeps, beside the final values, those of the ticks
that had arrived by the end of their trading day, so both reports come from one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.functions.columns import exact_mean
from tickstats.operators.filters import filter_market
from tickstats.operators.ingest import TICKS_SQL, typed_ticks

DAY_MICROS = 86_400_000_000


def hourly_report_revisions(events: DataFrame, exchange: str | None = "FR", sec_type: str | None = "E") -> DataFrame:
    """Rows of one market's hourly report with ticks that arrived after their trading day.

    ``events`` come from :func:`~tickstats.operators.ingest.feed_events`.  A day ends at
    midnight UTC, whatever the session's time zone; an event arrives with its first row,
    valid or not.  Per trade_date, hour and instrument_id the ``published_`` columns hold
    the report as it stood then (no ticks and nulls if it lacked the hour), and the
    ``final_`` columns as it stands with every tick.
    """
    ticks = filter_market(typed_ticks(events.filter("reason IS NULL")), exchange, sec_type)
    in_time = F.unix_micros("first_received_at") < (F.unix_date("trade_date").cast("bigint") + 1) * DAY_MICROS
    price = F.col("price")
    hours = ticks.withColumn("early", F.when(in_time, price)).groupBy("trade_date", "hour", "instrument_id").agg(
        *[F.count(c).alias(f"n_{c}") for c in ("early", "price")],
        *[F.sum(c).alias(f"sum_{c}") for c in ("early", "price")],
        *[F.min(c).alias(f"min_{c}") for c in ("early", "price")],
        *[F.max(c).alias(f"max_{c}") for c in ("early", "price")],
    )
    both = (("published", "early"), ("final", "price"))
    return hours.filter("n_early < n_price").select(
        "trade_date", "hour", "instrument_id",
        *[F.col(f"n_{c}").alias(f"{name}_n_ticks") for name, c in both],
        *[F.col(f"min_{c}").cast("double").alias(f"{name}_min_price") for name, c in both],
        *[F.col(f"max_{c}").cast("double").alias(f"{name}_max_price") for name, c in both],
        *[F.when(F.col(f"n_{c}") > 0, exact_mean(f"sum_{c}", F.nullif(F.col(f"n_{c}"), F.lit(0)))).alias(f"{name}_mean_price") for name, c in both],
    )


# DuckDB SQL over a view ``tick_feed`` that states what the revisions are.
HOURLY_REPORT_REVISIONS_SQL = TICKS_SQL + """
, timed AS (
  SELECT *, epoch_us(first_received_at) < epoch_us(CAST(trade_date + 1 AS TIMESTAMP)) AS early
  FROM ticks WHERE exchange = 'FR' AND sec_type = 'E'
)
SELECT trade_date, hour, instrument_id,
       count(*) FILTER (early) AS published_n_ticks, count(*) AS final_n_ticks,
       CAST(min(price) FILTER (early) AS DOUBLE) AS published_min_price, CAST(min(price) AS DOUBLE) AS final_min_price,
       CAST(max(price) FILTER (early) AS DOUBLE) AS published_max_price, CAST(max(price) AS DOUBLE) AS final_max_price,
       CAST(sum(price) FILTER (early) AS DOUBLE) / count(*) FILTER (early) AS published_mean_price,
       CAST(sum(price) AS DOUBLE) / count(*) AS final_mean_price
FROM timed GROUP BY trade_date, hour, instrument_id HAVING count(*) FILTER (early) < count(*)
"""
