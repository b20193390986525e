"""Equivalent forms of report steps give the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickstats.functions.columns import document_id, document_id_part
from tickstats.operators import daily, filters, joins
from tickstats.operators.ranking import flatten_ranked, nest_ranked
from tickstats.plans import reports as rp


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_outer_join_of_separate_metrics_equals_the_fused_report(fixture_ticks):
    paris = filters.filter_market(fixture_ticks)
    keys = ["trade_date", "hour", "instrument_id"]
    low = paris.groupBy(*keys).agg(F.min("price").cast("double").alias("min_price"))
    high = paris.groupBy(*keys).agg(F.max("price").cast("double").alias("max_price"))
    mean = paris.groupBy(*keys).agg(
        (F.sum("price").cast("double") / F.count("price")).alias("mean_price"),
        F.count("price").alias("n_ticks"),
    )
    joined = joins.join_metrics_outer([low, high, mean], keys).select(*rp.HOURLY_COLUMNS)
    _same(joined, rp.hourly_price_stats(fixture_ticks))


def test_suffix_filter_matches_exchange_filter_for_dotted_ids(fixture_ticks):
    by_suffix = filters.filter_id_suffix(fixture_ticks, ".FR")
    by_exchange = filters.filter_market(fixture_ticks, "FR", None)
    _same(by_suffix, by_exchange)


def test_min_observations_keeps_groups_of_two_or_more(fixture_ticks):
    kept = filters.filter_min_observations(fixture_ticks, ["instrument_id", "trade_date"])
    ids = {r["instrument_id"] for r in kept.collect()}
    assert "ONE.FR" not in ids and {"AAA.FR", "DUP.NL", "GAP.NL"} <= ids


def test_boundary_join_equals_min_and_max_by(fixture_ticks):
    collapsed = daily.collapse_same_timestamp(fixture_ticks)
    opening, closing = joins.join_boundary_ticks(collapsed)
    _same(joins.join_open_close(opening, closing), daily.daily_open_close(collapsed))


def test_flattening_nested_lists_gives_back_the_report(fixture_ticks):
    top = rp.daily_movers(fixture_ticks, "top")
    fields = ["instrument_id", "mean_change", "stddev_change", "n_prices"]
    flat = flatten_ranked(nest_ranked(top, ["trade_date"], fields, "top"), ["trade_date"], "top")
    _same(flat.select(*top.columns), top)


def test_document_id_round_trip(spark):
    df = spark.createDataFrame([("2025-03-10", 9, "ABC.FR")], "d string, h int, i string")
    key = df.select(document_id(F.col("d"), F.col("h").cast("string"), F.col("i")).alias("k"))
    parts = key.select(*[document_id_part("k", i).alias(f"p{i}") for i in (1, 2, 3)]).first()
    assert key.first()["k"] == "2025-03-10:9:ABC.FR"
    assert (parts["p1"], parts["p2"], parts["p3"]) == ("2025-03-10", "9", "ABC.FR")
