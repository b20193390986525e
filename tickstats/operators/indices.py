"""How equities move with the indices they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Moves that differ by no more than this count as equal.
FLAT = 1e-9


def index_members(instruments: DataFrame) -> DataFrame:
    """instrument_id and index_id of every equity and each index in its ``related_indices``, once."""
    return (
        instruments.filter("sec_type = 'E'")
        .select("instrument_id", F.explode("related_indices").alias("index_id"))
        .filter("index_id IS NOT NULL")
        .distinct()
    )


def equity_index_correlation(moves: DataFrame, instruments: DataFrame) -> DataFrame:
    """Correlation and least-squares slope of each equity's hourly moves against each of its indices' moves.

    ``moves`` has instrument_id, trade_date, hour and change.  Only hours in which
    both moved count, and pairs with fewer than two are left out.  When either
    side never varies, correlation and slope are null.  Columns: instrument_id,
    index_id, n_hours, correlation, slope.
    """
    moves = moves.select("instrument_id", "trade_date", "hour", "change")
    members = index_members(instruments)
    of_index = moves.withColumnsRenamed({"instrument_id": "index_id", "change": "index_change"})
    of_index = of_index.join(members.select("index_id").distinct(), "index_id", "left_semi")
    matched = moves.join(members, "instrument_id").join(of_index, ["index_id", "trade_date", "hour"])
    both = F.covar_pop("change", "index_change")
    pairs = matched.groupBy("instrument_id", "index_id").agg(
        F.count("*").alias("n_hours"),
        # Built-in correlation fails on a side that never varies.
        F.try_divide(both, F.stddev_pop("change") * F.stddev_pop("index_change")).alias("correlation"),
        F.try_divide(both, F.var_pop("index_change")).alias("slope"),
        F.least(F.max("change") - F.min("change"), F.max("index_change") - F.min("index_change")).alias("spread"),
    )
    return pairs.filter("n_hours >= 2").select(
        "instrument_id",
        "index_id",
        "n_hours",
        *[F.when(F.col("spread") > FLAT, F.col(c)).alias(c) for c in ("correlation", "slope")],
    )
