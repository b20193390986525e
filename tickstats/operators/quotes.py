"""The last quote known when a trade arrived.

Trades and quotes of an instrument are looked up by ``seq``, the order of first
arrival.  A window over each instrument would put a busy one into a single task, so
the feed is cut by ``seq`` into periods of about equally many rows.  Inside a period a
window carries an instrument's last quote forward; what a period inherits is the last
quote of the periods before it, found in a table of one row per period and instrument.
The cuts come from the feed's seqs alone, so ticks are made and shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import price_of
from tickstats.functions.validation import price_is_valid
from tickstats.operators.ingest import TICKS_SQL

#: Into how many periods the feed is cut.
PERIODS = 32


def feed_quotes(feed: DataFrame) -> DataFrame:
    """instrument_id, seq and ``quote`` of every feed row whose bid and ask are both numbers.

    Quotes compare by seq, then by received_at, then by batch and prices, so the greatest one stands.
    """
    quote = F.struct(
        F.col("seq").alias("quote_seq"), "received_at", "batch_id", price_of("bid").alias("bid"), price_of("ask").alias("ask")
    )
    return feed.filter(price_is_valid("bid") & price_is_valid("ask")).select(F.col("id").alias("instrument_id"), "seq", quote.alias("quote"))


def ticks_with_standing_quote(ticks: DataFrame, feed: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Each tick with its instrument's latest quote up to the tick's own ``seq``, its own quote included.

    Columns: seq, instrument_id, ts, price, quote_seq, bid, ask; the last three are
    null without such a quote.  Instruments match by their exact id, and quotes of any
    age, crossed, zero or negative ones too, stand until the next.  ``periods`` bounds
    how much of a busy instrument one task takes.
    """
    quotes = feed_quotes(feed)
    shares = [i / periods for i in range(1, periods)]
    cuts = sorted(set(feed.agg(F.percentile_approx("seq", shares)).first()[0] or [])) if shares else []
    # A row's period is the number of cuts before it.
    period = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda cut: cut < F.col("seq"))).alias("period")

    tick_rows = ticks.select("instrument_id", "seq", F.struct("ts", "price").alias("tick"))
    rows = quotes.unionByName(tick_rows, allowMissingColumns=True).select("*", period)
    # Ticks sort behind the quotes of their seq.
    order = ["seq", F.col("tick").isNotNull(), "quote"]
    inside = Window.partitionBy("period", "instrument_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("own", F.last("quote", ignorenulls=True).over(inside)).filter("tick IS NOT NULL")

    # The last quote of a period is inherited by the following ones, up to the next that has a quote.
    latest = quotes.groupBy(period, "instrument_id").agg(F.max("quote").alias("before"))
    following = F.lead("period").over(Window.partitionBy("instrument_id").orderBy("period"))
    inherited = latest.withColumn("until", F.coalesce(following, F.lit(len(cuts)))).filter("period < until").select(
        "instrument_id", "before", F.explode(F.sequence(F.col("period") + 1, "until")).alias("period")
    )
    standing = found.join(inherited, ["period", "instrument_id"], "left").withColumn("standing", F.coalesce("own", "before"))
    return standing.select("seq", "instrument_id", "tick.ts", "tick.price", "standing.quote_seq", "standing.bid", "standing.ask")


# DuckDB SQL over a view ``tick_feed`` that states which quote stands for each tick.
TICKS_WITH_STANDING_QUOTE_SQL = TICKS_SQL + r"""
, quotes AS (
  SELECT id, seq AS quote_seq, TRY_CAST(trim(bid, ' ') AS DECIMAL(18,6)) AS bid, TRY_CAST(trim(ask, ' ') AS DECIMAL(18,6)) AS ask
  FROM tick_feed
  WHERE regexp_matches(trim(bid, ' '), '^-?[0-9]+([.][0-9]+)?\z') AND regexp_matches(trim(ask, ' '), '^-?[0-9]+([.][0-9]+)?\z')
    AND TRY_CAST(trim(bid, ' ') AS DECIMAL(18,6)) IS NOT NULL AND TRY_CAST(trim(ask, ' ') AS DECIMAL(18,6)) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, seq ORDER BY received_at DESC, batch_id DESC, 3 DESC, 4 DESC) = 1
)
SELECT t.seq, t.instrument_id, t.ts, t.price, q.quote_seq, q.bid, q.ask
FROM ticks t ASOF LEFT JOIN quotes q ON t.instrument_id = q.id AND t.seq >= q.quote_seq
"""
