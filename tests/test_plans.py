"""Physical plans: no Python in the hot path, pruned scans, partial aggregation, top-k pushdown."""

from __future__ import annotations

from feed_samples import data_dir

from tickstats import jobs
from tickstats.plans import reports as rp


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_run_without_python_evaluation(spark):
    folder = data_dir("sf0.001")
    ticks = jobs.ticks(spark, folder)
    for df in (
        rp.hourly_price_stats(ticks),
        rp.daily_movers(ticks, "top"),
        rp.adjacent_hour_movers(ticks, "bottom"),
        rp.exchange_change_quartiles(ticks),
        rp.exchange_change_quartiles_collapsed(ticks),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(rp.hourly_price_stats(jobs.ticks(spark, data_dir("sf0.001"))))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("bid", "ask", "last_volume", "currency"):
        assert unused not in read_schema


def test_hourly_summaries_use_partial_hash_aggregation(spark):
    plan = _plan(rp.hourly_price_stats(jobs.ticks(spark, data_dir("sf0.001"))))
    assert "partial_min_by" in plan or "partial_max_by" in plan or "partial_sum" in plan
    summary = _plan(jobs.summaries(spark, data_dir("sf0.001")))
    assert "HashAggregate" in summary and "partial_max_by" in summary


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(rp.daily_movers(jobs.ticks(spark, data_dir("sf0.001")), "top"))
    assert "WindowGroupLimit" in plan


def _shuffles(df) -> int:
    import re

    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", _plan(df)))


def test_shuffle_counts(spark):
    # Count the shuffles of a fresh plan, not one reading tables cached by other tests.
    spark.catalog.clearCache()
    ticks = jobs.ticks(spark, data_dir("sf0.001"))
    # One shuffle deduplicates on seq, one summarises hours.
    assert _shuffles(rp.hourly_price_stats(ticks)) == 2
    # Plus the instrument-day window and the top-k per day.
    assert _shuffles(rp.daily_movers(ticks, "top")) == 4
    assert _shuffles(rp.adjacent_hour_movers(ticks, "top")) == 4


def test_reports_on_stored_ticks_skip_the_feed_and_prune_dates(spark, tmp_path):
    folder = str(tmp_path / "tables")
    feed = jobs.feed(spark, data_dir("sf0.001"))
    feed.write.parquet(f"{folder}/tick_feed.parquet")
    direct = rp.hourly_price_stats(jobs.ticks(spark, folder)).collect()
    jobs.ingest_tick_feed(spark, folder, out_dir=folder)

    stored = rp.hourly_price_stats(jobs.ticks(spark, folder))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct))
    one_day = stored.filter("trade_date = DATE'2025-03-11'")
    plan = _plan(one_day)
    assert "hashpartitioning(seq" not in plan and "tick_feed" not in plan
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert _shuffles(one_day) == 1
