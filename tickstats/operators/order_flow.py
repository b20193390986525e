"""Who started each trade: buyers or sellers.

A trade above the middle of its standing quote was started by a buyer, one below it by
a seller.  Where the quote doesn't tell, the last move of the price does.  A window finds
the moves inside each hour of an instrument, so ticks are sorted once.  Only an hour's
first ticks, up to its first move, depend on earlier hours, and they share one price: their
volume is kept apart, and the hours themselves tell which side it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstats.functions.columns import hour_of, order_key, trade_date_of
from tickstats.operators.quotes import TICKS_WITH_STANDING_QUOTE_SQL
from tickstats.session import stored


def move(price: str | Column, earlier: Column) -> Column:
    """1 for a rise, -1 for a fall, null for an equal or missing earlier price."""
    price = F.col(price) if isinstance(price, str) else price
    return F.when(price > earlier, 1).when(price < earlier, -1)


def last_price_moves(ticks: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Adds ``moved``: how each price compares with the instrument's latest earlier different one.

    ``ticks`` needs instrument_id, ts, seq and price.  The order is ts, then seq, over
    all days.  1 is higher, -1 lower, null means that no earlier price differs.

    A row may also stand for successive ticks.  Then ``price`` is the first one's,
    ``last_price`` the last one's and ``last_move`` the last move among them, if any.

    Rows are cut into range partitions, so a busy instrument is never one task: a window
    carries the moves inside a partition, and a table of one row per partition and
    instrument tells what a partition inherits.
    """
    n = num_partitions or int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if "last_price" not in ticks.columns:
        ticks = ticks.withColumns({"last_price": F.col("price"), "last_move": F.lit(None).cast("int")})
    placed = stored(
        ticks.repartitionByRange(n, "instrument_id", "ts", "seq").withColumn("part", F.spark_partition_id()), "moves"
    )
    inside = Window.partitionBy("part", "instrument_id").orderBy("ts", "seq")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    own = placed.withColumn("step", move("price", F.lag("last_price").over(inside))).withColumn(
        "own", F.coalesce("step", F.last(F.coalesce("last_move", "step"), ignorenulls=True).over(earlier))
    )
    blocks = own.withColumn("key", order_key("ts", "seq")).groupBy("part", "instrument_id").agg(
        F.min_by("price", "key").alias("first_price"),
        F.max_by("last_price", "key").alias("last_price"),
        F.max_by(F.coalesce("last_move", "own"), "key").alias("last_move"),
    )
    parts = Window.partitionBy("instrument_id").orderBy("part")
    entered = blocks.withColumn("entry", move("first_price", F.lag("last_price").over(parts)))
    carried = F.last(F.coalesce("last_move", "entry"), ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1))
    inherited = entered.select("part", "instrument_id", F.coalesce("entry", carried).alias("before"))
    joined = own.join(inherited.filter("before IS NOT NULL"), ["part", "instrument_id"], "left")
    return joined.withColumn("moved", F.coalesce("own", "before")).drop("part", "step", "own", "before", "last_price", "last_move")


def hourly_order_flow(quoted: DataFrame, sizes: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Volume started by buyers, by sellers and by neither side for certain, per instrument and hour.

    ``quoted`` holds the ticks with their standing quotes, ``sizes`` the known sizes per
    seq and instrument.  Ticks of unknown size add no volume, but their prices count as
    moves.  imbalance is (buy - sell) / (buy + sell), null when both are zero.
    """
    # Only what the quote says is carried on, not its prices, which would make up much of what is shuffled.
    by_quote = move(F.col("price") * 2, F.col("bid") + F.col("ask")).alias("by_quote")
    sized = quoted.select("seq", "instrument_id", "ts", "price", by_quote).join(sizes, ["seq", "instrument_id"], "left")

    keys = ["instrument_id", "trade_date", "hour"]
    inside = Window.partitionBy(*keys).orderBy("ts", "seq")
    stepped = sized.withColumns({"trade_date": trade_date_of("ts"), "hour": hour_of("ts")}).withColumn(
        "step", move("price", F.lag("price").over(inside))
    )
    moved = F.last("step", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sided = stepped.withColumn("moved", moved).withColumn("side", F.coalesce("by_quote", "moved"))

    def volume(ticks: Column) -> Column:
        return F.coalesce(F.sum(F.when(ticks, F.col("size"))), F.lit(0)).cast("bigint")

    # The window's order serves the aggregation too.
    key = F.struct("ts", "seq")
    hours = sided.groupBy(*keys).agg(
        F.min("ts").alias("ts"), F.min("seq").alias("seq"),
        F.min_by("price", key).alias("price"), F.max_by("price", key).alias("last_price"), F.max_by("moved", key).alias("last_move"),
        volume(F.col("side") == 1).alias("bought"), volume(F.col("side") == -1).alias("sold"), volume(F.col("side").isNull()).alias("first"),
    )
    # Stored, since range partitioning reads its input twice.
    known = last_price_moves(stored(hours, "hours"), num_partitions)

    def first_if(moved: Column) -> Column:
        return F.when(moved, F.col("first")).otherwise(0)

    flow = known.select(
        *keys,
        (F.col("bought") + first_if(F.col("moved") == 1)).alias("buy_volume"),
        (F.col("sold") + first_if(F.col("moved") == -1)).alias("sell_volume"),
        first_if(F.col("moved").isNull()).alias("undecided_volume"),
    )
    buy, sell = F.col("buy_volume").cast("double"), F.col("sell_volume").cast("double")
    return flow.withColumn("imbalance", F.try_divide(buy - sell, buy + sell))


# DuckDB SQL over a view ``tick_feed`` that states each hour's volumes.
HOURLY_ORDER_FLOW_SQL = f"""
WITH quoted AS ({TICKS_WITH_STANDING_QUOTE_SQL}),
sizes AS (
  SELECT seq, id, max(TRY_CAST(trim(last_volume, ' ') AS BIGINT)) AS size FROM tick_feed
  WHERE regexp_full_match(trim(last_volume, ' '), '[0-9]+') GROUP BY seq, id
), steps AS (
  SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY instrument_id ORDER BY ts, seq)), 0) AS step FROM quoted
), sided AS (
  SELECT *, coalesce(nullif(sign(2 * price - (bid + ask)), 0),
                     last_value(step IGNORE NULLS) OVER (PARTITION BY instrument_id ORDER BY ts, seq), 0) AS side
  FROM steps
)
SELECT instrument_id, CAST(ts AS DATE) AS trade_date, hour(ts) AS hour,
       coalesce(sum(size) FILTER (side = 1), 0) AS buy_volume, coalesce(sum(size) FILTER (side = -1), 0) AS sell_volume,
       coalesce(sum(size) FILTER (side = 0), 0) AS undecided_volume,
       CAST(buy_volume - sell_volume AS DOUBLE) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM sided t LEFT JOIN sizes s ON t.seq = s.seq AND t.instrument_id = s.id
GROUP BY ALL
"""
