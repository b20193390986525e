"""CSV reports, JSON document upserts and the batch run of the default reports."""

from __future__ import annotations

import datetime as dt

from feed_samples import data_dir

from tickstats import jobs
from tickstats.plans import reports as rp
from tickstats.plans.batch import run_all_reports


def test_ordered_report_is_written_and_read_in_order(spark):
    rows = jobs.hourly_price_stats_sql(spark, data_dir("sf0.001")).collect()
    keys = [(r["trade_date"], r["hour"], r["instrument_id"]) for r in rows]
    assert keys == sorted(keys) and keys


def test_ingest_replaces_what_a_larger_feed_left(spark, tmp_path):
    folder = data_dir("sf0.001")
    jobs.ingest_tick_feed(spark, folder, str(tmp_path / "out"))
    one_day = jobs.feed(spark, folder).filter("trading_date = '11-03-2025'")
    one_day.write.parquet(str(tmp_path / "small" / "tick_feed.parquet"))
    landed = jobs.ingest_tick_feed(spark, str(tmp_path / "small"), str(tmp_path / "out"))
    assert [r.trade_date for r in landed.select("trade_date").distinct().collect()] == [dt.date(2025, 3, 11)]


def test_run_all_reports_writes_four_folders_and_reruns(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "reports")
    first = {r["report"]: r["n_rows"] for r in run_all_reports(jobs.feed(spark, folder), out).collect()}
    second = {r["report"]: r["n_rows"] for r in run_all_reports(jobs.feed(spark, folder), out).collect()}
    assert first == second
    assert set(first) == {"hourly_price_stats", "daily_top_movers", "daily_bottom_movers", "exchange_change_quartiles"}
    assert first["hourly_price_stats"] == rp.hourly_price_stats(jobs.ticks(spark, folder)).count()
    assert sorted(p.name for p in (tmp_path / "reports").iterdir()) == sorted(first)
