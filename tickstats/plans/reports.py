"""The named reports, each a lazy plan over the tick table.

Every report starts from :func:`~tickstats.operators.hourly.summarize_hours`,
so a caller that needs several reports can summarise once and pass the
summaries in (see :func:`tickstats.plans.batch.run_all_reports`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators import changes as ch
from tickstats.operators import daily as dl
from tickstats.operators import hourly as hr
from tickstats.operators.filters import filter_market
from tickstats.operators.ingest import TICKS_SQL
from tickstats.operators.quantiles import approx_percentiles, exact_percentiles
from tickstats.operators.ranking import BOTTOM, TOP, rank_within_group, top_k_per_group

HOURLY_COLUMNS = ["trade_date", "hour", "instrument_id", "min_price", "max_price", "mean_price", "n_ticks"]
MOVER_COLUMNS = ["trade_date", "instrument_id", "mean_change", "stddev_change", "n_prices", "rank"]
SAMPLE_MOVER_COLUMNS = ["trade_date", "instrument_id", "mean_change", "stddev_change", "n_events", "rank"]
QUARTILE_COLUMNS = ["trade_date", "exchange", "p25", "p50", "p75", "n_events"]


def _summaries(ticks: DataFrame | None, summaries: DataFrame | None) -> DataFrame:
    """Shared summaries when given, else untyped summaries of ``ticks``."""
    if summaries is not None:
        return summaries
    if ticks is None:
        raise ValueError("pass ticks or their hourly summaries")
    return hr.summarize_hours(ticks, by_type=False)


def hourly_price_stats(
    ticks: DataFrame | None = None,
    exchange: str | None = "FR",
    sec_type: str | None = "E",
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Min, max, mean price and tick count per instrument and clock hour of one market."""
    if summaries is None:
        if ticks is None:
            raise ValueError("pass ticks or their hourly summaries")
        selected = hr.summarize_hours(filter_market(ticks, exchange, sec_type), by_type=False)
        stats = hr.hourly_price_stats(selected, None, None)
    else:
        stats = hr.hourly_price_stats(summaries, exchange, sec_type)
    return stats.select(*HOURLY_COLUMNS)


def hourly_price_stats_all_markets(
    ticks: DataFrame | None = None, summaries: DataFrame | None = None
) -> DataFrame:
    """The hourly price report for every exchange and security type, with the exchange."""
    stats = hr.hourly_price_stats(_summaries(ticks, summaries), None, None)
    return stats.select(*HOURLY_COLUMNS, "exchange")


def daily_change_stats(ticks: DataFrame | None = None, summaries: DataFrame | None = None) -> DataFrame:
    """Unranked daily last-price change statistics of every instrument."""
    return ch.daily_change_stats(_summaries(ticks, summaries))


def daily_movers(
    ticks: DataFrame | None = None,
    side: str = TOP,
    k: int = 5,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Per trading day, the ``k`` instruments with the highest or lowest mean last-price change."""
    stats = daily_change_stats(ticks, summaries)
    return top_k_per_group(stats, ["trade_date"], "mean_change", side, k).select(*MOVER_COLUMNS)


def rank_within_day(ticks: DataFrame | None = None, summaries: DataFrame | None = None) -> DataFrame:
    """Every instrument of each day ranked by mean last-price change, both directions."""
    stats = daily_change_stats(ticks, summaries)
    ranked = rank_within_group(stats, ["trade_date"], "mean_change")
    return ranked.select("trade_date", "instrument_id", "mean_change", "rank_desc", "rank_asc")


def adjacent_hour_movers(
    ticks: DataFrame | None = None,
    side: str = TOP,
    k: int = 5,
    drop_equal_offset: bool = False,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Per day, the ``k`` best or worst instruments by mean change of consecutive-hour means."""
    stats = ch.daily_change_stats_sample(_summaries(ticks, summaries), drop_equal_offset)
    return top_k_per_group(stats, ["trade_date"], "mean_change", side, k).select(*SAMPLE_MOVER_COLUMNS)


def adjacent_hour_movers_both(
    ticks: DataFrame | None = None,
    k: int = 5,
    drop_equal_offset: bool = True,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Both adjacent-hour mover lists in one table with a ``side`` column."""
    s = _summaries(ticks, summaries)
    sides = [
        adjacent_hour_movers(side=side, k=k, drop_equal_offset=drop_equal_offset, summaries=s)
        .withColumn("side", F.lit(side))
        for side in (TOP, BOTTOM)
    ]
    both = sides[0].unionByName(sides[1])
    return both.select(
        "trade_date", "side", "rank", "instrument_id", "mean_change", "stddev_change", "n_events"
    )


def daily_open_to_close_changes(
    ticks: DataFrame | None = None, summaries: DataFrame | None = None
) -> DataFrame:
    """Exact open-to-close change of each instrument-day with two or more ticks."""
    return dl.daily_price_change(_summaries(ticks, summaries))


def exchange_change_quartiles(
    ticks: DataFrame | None = None,
    method: str = "exact",
    summaries: DataFrame | None = None,
    exchange: str | None = None,
) -> DataFrame:
    """Per trading day and exchange, quartiles of open-to-close changes.

    ``method`` is ``exact`` (element at rank floor(n*p)+1) or ``approx``
    (a sketch).  ``n_events`` is twice the number of instruments.  With
    ``exchange``, only that exchange's changes are computed.
    """
    changes = daily_open_to_close_changes(ticks, summaries)
    if exchange is not None:
        changes = changes.filter(F.col("exchange") == exchange)
    groups = ["trade_date", "exchange"]
    if method == "exact":
        q = exact_percentiles(changes, groups, "change")
    elif method == "approx":
        q = approx_percentiles(changes, groups, "change")
    else:
        raise ValueError(f"method must be 'exact' or 'approx', not {method!r}")
    return q.select(*groups, "p25", "p50", "p75", (F.col("n") * 2).cast("bigint").alias("n_events"))


def exchange_change_quartiles_collapsed(ticks: DataFrame) -> DataFrame:
    """Sketch quartiles of open-to-close changes after averaging same-time ticks."""
    changes = dl.daily_open_close(dl.collapse_same_timestamp(ticks))
    q = approx_percentiles(changes, ["trade_date", "exchange"], "change")
    return q.select("exchange", "trade_date", "p25", "p50", "p75")


# DuckDB SQL stating what each report returns, over a view ``tick_feed``.
# Each builds on the tick table's common table expressions.
HOURLY_LAST_CTE = """, ranked_hour AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, trade_date, hour ORDER BY ts DESC, seq DESC) AS rn,
         count(*) OVER (PARTITION BY instrument_id, trade_date, hour) AS n_ticks,
         max(ts) OVER (PARTITION BY instrument_id, trade_date, hour) AS last_ts
  FROM ticks
), hourly_last AS (
  SELECT instrument_id, exchange, trade_date, hour, last_ts, price AS last_price, n_ticks
  FROM ranked_hour WHERE rn = 1
), last_changes AS (
  SELECT * FROM (
    SELECT instrument_id, exchange, trade_date, hour,
           lag(hour) OVER w AS prev_hour, last_price AS price, lag(last_price) OVER w AS prev_price
    FROM hourly_last WINDOW w AS (PARTITION BY instrument_id, trade_date ORDER BY hour)
  ) WHERE prev_hour IS NOT NULL
), moments AS (
  SELECT instrument_id, exchange, trade_date, count(*) AS n,
         sum(price - prev_price) AS s1, sum((price - prev_price) * (price - prev_price)) AS s2
  FROM last_changes GROUP BY ALL
), change_stats AS (
  SELECT instrument_id, trade_date, exchange,
         CAST(s1 AS DOUBLE) / n AS mean_change,
         sqrt(greatest(CAST(n * s2 - s1 * s1 AS DOUBLE) / (CAST(n AS DOUBLE) * n), 0.0)) AS stddev_change,
         n + 1 AS n_prices
  FROM moments
)
"""

HOURLY_MEAN_CTE = """, hourly_mean AS (
  SELECT instrument_id, exchange, trade_date, hour, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
         strftime(max(ts), '%M:%S.%g') AS last_offset, count(*) AS n_ticks
  FROM ticks GROUP BY ALL
), adjacent AS (
  SELECT a.instrument_id, a.exchange, a.trade_date, a.hour, a.mean_price, b.mean_price AS next_mean_price,
         b.mean_price - a.mean_price AS change, a.last_offset, b.last_offset AS next_offset
  FROM hourly_mean a JOIN hourly_mean b
    ON a.instrument_id = b.instrument_id AND a.trade_date = b.trade_date AND b.hour = a.hour + 1
), sample_stats AS (
  SELECT instrument_id, trade_date, exchange, avg(change) AS mean_change,
         stddev_samp(change) AS stddev_change, 2 * count(*) AS n_events
  FROM adjacent GROUP BY ALL
)
"""

DAILY_CHANGE_CTE = """, ordered_day AS (
  SELECT *, row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY ts, seq) AS first_rn,
         row_number() OVER (PARTITION BY instrument_id, trade_date ORDER BY ts DESC, seq DESC) AS last_rn,
         count(*) OVER (PARTITION BY instrument_id, trade_date) AS n_ticks
  FROM ticks
), day_change AS (
  SELECT o.instrument_id, o.trade_date, o.exchange, o.ts AS open_ts, o.price AS open_price,
         c.ts AS close_ts, c.price AS close_price, c.price - o.price AS change, o.n_ticks
  FROM ordered_day o JOIN ordered_day c
    ON o.instrument_id = c.instrument_id AND o.trade_date = c.trade_date AND o.first_rn = 1 AND c.last_rn = 1
  WHERE o.n_ticks >= 2
), quartiles AS (
  SELECT trade_date, exchange,
         max(CASE WHEN rn = least(floor(n * 0.25) + 1, n) THEN change END) AS p25,
         max(CASE WHEN rn = least(floor(n * 0.5) + 1, n) THEN change END) AS p50,
         max(CASE WHEN rn = least(floor(n * 0.75) + 1, n) THEN change END) AS p75,
         2 * max(n) AS n_events
  FROM (SELECT trade_date, exchange, CAST(change AS DOUBLE) AS change,
               row_number() OVER (PARTITION BY trade_date, exchange ORDER BY change) AS rn,
               count(*) OVER (PARTITION BY trade_date, exchange) AS n
        FROM day_change)
  GROUP BY trade_date, exchange
)
"""

HOURLY_STATS_CTE = """, hourly_stats AS (
  SELECT trade_date, hour, instrument_id, CAST(min(price) AS DOUBLE) AS min_price,
         CAST(max(price) AS DOUBLE) AS max_price, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
         count(*) AS n_ticks
  FROM ticks WHERE exchange = 'FR' AND sec_type = 'E' GROUP BY ALL
)
"""


def _movers_sql(order: str) -> str:
    return (
        TICKS_SQL + HOURLY_LAST_CTE
        + f""", ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY mean_change {order}, instrument_id)
                 AS INTEGER) AS rank
  FROM change_stats
)
"""
    )


HOURLY_PRICE_STATS_SQL = TICKS_SQL + HOURLY_STATS_CTE + "SELECT * FROM hourly_stats"

HOURLY_PRICE_STATS_ORDERED_SQL = HOURLY_PRICE_STATS_SQL + " ORDER BY trade_date, hour, instrument_id"

HOURLY_PRICE_STATS_ALL_MARKETS_SQL = TICKS_SQL + """
SELECT trade_date, hour, instrument_id, CAST(min(price) AS DOUBLE) AS min_price,
       CAST(max(price) AS DOUBLE) AS max_price, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
       count(*) AS n_ticks, exchange
FROM ticks GROUP BY ALL
"""

HOURLY_LAST_PRICE_SQL = TICKS_SQL + HOURLY_LAST_CTE + """
SELECT instrument_id, trade_date, hour, last_ts, last_price, n_ticks FROM hourly_last
"""

HOURLY_MEAN_PRICE_SQL = TICKS_SQL + HOURLY_MEAN_CTE + """
SELECT instrument_id, trade_date, hour, mean_price, last_offset, n_ticks FROM hourly_mean
"""

HOURLY_PRICE_CHANGES_SQL = TICKS_SQL + HOURLY_LAST_CTE + """
SELECT instrument_id, trade_date, hour, prev_hour, price, prev_price, price - prev_price AS change
FROM last_changes
"""

ADJACENT_HOUR_CHANGES_SQL = TICKS_SQL + HOURLY_MEAN_CTE + """
SELECT instrument_id, trade_date, hour, mean_price, next_mean_price, change FROM adjacent
"""

EQUITY_INDEX_CORRELATION_SQL = TICKS_SQL + HOURLY_MEAN_CTE + """
, members AS (
  SELECT DISTINCT instrument_id, index_id
  FROM (SELECT instrument_id, unnest(related_indices) AS index_id FROM instruments WHERE sec_type = 'E')
  WHERE index_id IS NOT NULL
), matched AS (
  SELECT m.instrument_id, m.index_id, e.change AS y, i.change AS x
  FROM members m JOIN adjacent e ON e.instrument_id = m.instrument_id
  JOIN adjacent i ON i.instrument_id = m.index_id AND i.trade_date = e.trade_date AND i.hour = e.hour
), pairs AS (
  SELECT instrument_id, index_id, count(*) AS n_hours, least(max(x) - min(x), max(y) - min(y)) > 1e-9 AS varies,
         avg(x * y) - avg(x) * avg(y) AS xy, avg(x * x) - avg(x) ** 2 AS xx, avg(y * y) - avg(y) ** 2 AS yy
  FROM matched GROUP BY ALL HAVING count(*) >= 2
)
SELECT instrument_id, index_id, n_hours, CASE WHEN varies THEN xy / sqrt(xx * yy) END AS correlation,
       CASE WHEN varies THEN xy / xx END AS slope
FROM pairs
"""

DAILY_CHANGE_STATS_SQL = TICKS_SQL + HOURLY_LAST_CTE + "SELECT * FROM change_stats"

DAILY_CHANGE_STATS_SAMPLE_SQL = TICKS_SQL + HOURLY_MEAN_CTE + """
SELECT instrument_id, trade_date, mean_change, stddev_change, n_events FROM sample_stats
"""

DAILY_CHANGE_MOMENTS_SQL = TICKS_SQL + HOURLY_LAST_CTE + """
SELECT instrument_id, trade_date, n AS n_changes, s1 AS sum_change, s2 AS sum_sq_change,
       CAST(s1 AS DOUBLE) / n AS mean_change, CAST(s2 AS DOUBLE) / n AS mean_sq_change
FROM moments
"""

DAILY_TOP_MOVERS_SQL = _movers_sql("DESC") + """
SELECT trade_date, instrument_id, mean_change, stddev_change, n_prices, rank FROM ranked WHERE rank <= 5
"""

DAILY_BOTTOM_MOVERS_SQL = _movers_sql("ASC") + """
SELECT trade_date, instrument_id, mean_change, stddev_change, n_prices, rank FROM ranked WHERE rank <= 5
"""

RANK_WITHIN_DAY_SQL = TICKS_SQL + HOURLY_LAST_CTE + """
SELECT trade_date, instrument_id, mean_change,
  CAST(row_number() OVER (PARTITION BY trade_date ORDER BY mean_change DESC, instrument_id) AS INTEGER) AS rank_desc,
  CAST(row_number() OVER (PARTITION BY trade_date ORDER BY mean_change ASC, instrument_id) AS INTEGER) AS rank_asc
FROM change_stats
"""


def _adjacent_movers_sql(order: str) -> str:
    return TICKS_SQL + HOURLY_MEAN_CTE + f"""
SELECT * FROM (
  SELECT trade_date, instrument_id, mean_change, stddev_change, n_events,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY mean_change {order}, instrument_id) AS INTEGER) AS rank
  FROM sample_stats) WHERE rank <= 5
"""


ADJACENT_HOUR_TOP_MOVERS_SQL = _adjacent_movers_sql("DESC")
ADJACENT_HOUR_BOTTOM_MOVERS_SQL = _adjacent_movers_sql("ASC")

ADJACENT_HOUR_MOVERS_EQUAL_OFFSET_SQL = TICKS_SQL + HOURLY_MEAN_CTE + """
, kept AS (
  SELECT instrument_id, trade_date, avg(change) AS mean_change, stddev_samp(change) AS stddev_change,
         2 * count(*) AS n_events
  FROM adjacent WHERE last_offset <> next_offset GROUP BY ALL
), sides AS (
  SELECT trade_date, 'top' AS side,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY mean_change DESC, instrument_id) AS INTEGER) AS rank,
    instrument_id, mean_change, stddev_change, n_events FROM kept
  UNION ALL
  SELECT trade_date, 'bottom' AS side,
    CAST(row_number() OVER (PARTITION BY trade_date ORDER BY mean_change ASC, instrument_id) AS INTEGER) AS rank,
    instrument_id, mean_change, stddev_change, n_events FROM kept
)
SELECT * FROM sides WHERE rank <= 5
"""

DAILY_PRICE_CHANGE_SQL = TICKS_SQL + DAILY_CHANGE_CTE + "SELECT * FROM day_change"

EXCHANGE_CHANGE_QUARTILES_SQL = TICKS_SQL + DAILY_CHANGE_CTE + "SELECT * FROM quartiles"

DAILY_TIME_BOUNDS_SQL = TICKS_SQL + """
SELECT instrument_id, trade_date, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ticks,
       count(DISTINCT ts) AS n_times
FROM ticks GROUP BY ALL
"""

COLLAPSE_SAME_TIMESTAMP_SQL = TICKS_SQL + """
SELECT instrument_id, ts, CAST(ts AS DATE) AS trade_date, CAST(sum(price) AS DOUBLE) / count(*) AS mean_price,
       count(*) AS n_ticks
FROM ticks GROUP BY instrument_id, ts
"""

DAILY_OPEN_CLOSE_SQL = TICKS_SQL + """
, collapsed AS (
  SELECT instrument_id, exchange, ts, CAST(ts AS DATE) AS trade_date,
         CAST(sum(price) AS DOUBLE) / count(*) AS mean_price
  FROM ticks GROUP BY instrument_id, exchange, ts
)
SELECT instrument_id, trade_date, exchange, min(ts) AS open_ts, arg_min(mean_price, ts) AS open_price,
       max(ts) AS close_ts, arg_max(mean_price, ts) AS close_price,
       arg_max(mean_price, ts) - arg_min(mean_price, ts) AS change
FROM collapsed GROUP BY instrument_id, trade_date, exchange HAVING count(*) >= 2
"""
