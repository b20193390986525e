"""Laws the reports obey, checked on the smallest tables and on the odd copy."""

from __future__ import annotations

import math

import pytest
from feed_samples import data_dir
from pyspark.sql import functions as F

from tickstats import jobs
from tickstats.operators import daily, ingest
from tickstats.operators.hourly import summarize_hours
from tickstats.plans import reports as rp

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def ticks(request, spark):
    return jobs.ticks(spark, data_dir(request.param)).cache()


def test_every_seq_is_either_landed_or_quarantined(spark, ticks):
    for scale in SCALES:
        feed = jobs.feed(spark, data_dir(scale))
        landed = ingest.land_ticks(feed).select("seq")
        rejected = ingest.quarantine(feed).select("seq")
        assert landed.join(rejected, "seq").count() == 0
        assert landed.count() + rejected.count() == feed.select("seq").distinct().count()
        assert landed.count() == landed.distinct().count()


def test_hourly_min_mean_max_and_counts(ticks):
    hourly = rp.hourly_price_stats(ticks)
    bad = hourly.filter((F.col("min_price") > F.col("mean_price") + 1e-9) | (F.col("mean_price") > F.col("max_price") + 1e-9))
    assert bad.count() == 0
    selected = ticks.filter((F.col("exchange") == "FR") & (F.col("sec_type") == "E")).count()
    total = hourly.agg(F.coalesce(F.sum("n_ticks"), F.lit(0))).first()[0]
    assert total == selected


def test_all_markets_report_contains_the_paris_equity_report(ticks):
    mixed = ticks.filter(~F.col("sec_type").eqNullSafe(F.lit("E"))).select("instrument_id").distinct()
    paris = rp.hourly_price_stats(ticks).join(mixed, "instrument_id", "left_anti")
    every = (
        rp.hourly_price_stats_all_markets(ticks)
        .filter("exchange = 'FR'")
        .join(mixed, "instrument_id", "left_anti")
        .select(*paris.columns)
    )
    assert paris.count() > 0 or ticks.count() == 0
    assert paris.exceptAll(every).count() == 0 and every.exceptAll(paris).count() == 0


def test_quartiles_are_ordered_and_are_group_members(ticks):
    changes = rp.daily_open_to_close_changes(ticks).withColumn("change", F.col("change").cast("double"))
    for method in ("exact", "approx"):
        q = rp.exchange_change_quartiles(ticks, method)
        assert q.filter((F.col("p25") > F.col("p50")) | (F.col("p50") > F.col("p75"))).count() == 0
        for p in ("p25", "p50", "p75"):
            missing = q.join(
                changes.select("trade_date", "exchange", F.col("change").alias(p)), ["trade_date", "exchange", p], "left_anti"
            )
            assert missing.count() == 0


def test_approx_quartiles_obey_the_rank_bound(ticks):
    changes = rp.daily_open_to_close_changes(ticks).withColumn("change", F.col("change").cast("double")).collect()
    groups: dict = {}
    for r in changes:
        groups.setdefault((r["trade_date"], r["exchange"]), []).append(r["change"])
    for r in rp.exchange_change_quartiles(ticks, "approx").collect():
        values = sorted(groups[(r["trade_date"], r["exchange"])])
        n = len(values)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            target = max(1, math.ceil(n * p))
            assert any(abs(k - target) <= n / 10000 + 1 for k in ranks)


def test_rank_within_day_agrees_with_top_movers(ticks):
    ranked = rp.rank_within_day(ticks)
    counts = ranked.groupBy("trade_date").agg(F.count("*").alias("n"), F.max("rank_desc").alias("m"),
                                              F.max("rank_asc").alias("a"))
    assert counts.filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("a"))).count() == 0
    top = rp.daily_movers(ticks, "top").select("trade_date", "instrument_id", F.col("rank").alias("rank_desc"))
    from_rank = ranked.filter("rank_desc <= 5").select("trade_date", "instrument_id", "rank_desc")
    assert top.exceptAll(from_rank).count() == 0 and from_rank.exceptAll(top).count() == 0


def test_nested_movers_flatten_back(spark):
    folder = data_dir("sf0.001")
    nested = jobs.daily_movers_nested(spark, folder)
    for side in ("top", "bottom"):
        flat = nested.select("trade_date", F.inline(side)).select(
            "trade_date", "instrument_id", "mean_change", "stddev_change", "n_prices", "rank"
        )
        report = rp.daily_movers(jobs.ticks(spark, folder), side)
        assert flat.exceptAll(report).count() == 0 and report.exceptAll(flat).count() == 0
    ranks = nested.select(F.transform("top", lambda x: x["rank"]).alias("r")).collect()
    assert all(r["r"] == sorted(r["r"]) for r in ranks if r["r"] is not None)


def test_collapse_keeps_every_tick_and_bounds_agree(ticks):
    collapsed = daily.collapse_same_timestamp(ticks)
    assert collapsed.agg(F.sum("n_ticks")).first()[0] == ticks.count()
    bounds = daily.daily_time_bounds(ticks)
    assert bounds.filter(F.col("first_ts") > F.col("last_ts")).count() == 0
    assert bounds.filter((F.col("first_ts") == F.col("last_ts")) != (F.col("n_times") == 1)).count() == 0
    oc = daily.daily_open_close(collapsed)
    assert oc.filter(F.col("open_ts") >= F.col("close_ts")).count() == 0


def test_moments_law(ticks):
    from tickstats.operators.changes import daily_change_moments, hourly_price_changes

    m = daily_change_moments(hourly_price_changes(summarize_hours(ticks)))
    assert m.filter(F.col("mean_sq_change") < F.col("mean_change") * F.col("mean_change") - 1e-9).count() == 0


def test_results_do_not_depend_on_partitioning(spark, ticks):
    a = rp.daily_movers(ticks, "top")
    b = rp.daily_movers(ticks.repartition(3, "seq"), "top")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    qa = rp.exchange_change_quartiles(ticks)
    qb = rp.exchange_change_quartiles(ticks.repartition(5))
    assert qa.exceptAll(qb).count() == 0


def test_session_time_zone_does_not_change_reports(spark, ticks):
    before = rp.hourly_price_stats(ticks).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = rp.hourly_price_stats(ticks).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(before) == sorted(after)
