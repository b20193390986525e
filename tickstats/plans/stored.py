"""Runs that store the ticks once and make everything else from the stored table.

The raw feed, or the text files, are read and cleaned a single time.  Reports come from
the stored ticks and dashboard tables from the stored reports, so each step can be
rerun from the one before it, and a rerun replaces what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.operators.hourly import summarize_hours
from tickstats.operators.ingest import feed_events, split_events
from tickstats.plans import dashboards as db
from tickstats.plans.batch import RUN_ALL_REPORTS_SQL, write_default_reports
from tickstats.session import cut_lineage, stored
from tickstats.sources.tick_lines import land_tick_lines
from tickstats.sources.tick_table import read_tick_table, write_tick_table


def store_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Writes the feed's ticks and its quarantine under ``out_dir``, overwriting them; returns the stored ticks."""
    ticks, rejected = split_events(stored(feed_events(feed), "events"))
    write_tick_table(ticks, f"{out_dir}/ticks")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return read_tick_table(feed.sparkSession, f"{out_dir}/ticks")


def report_measures(reports: dict[str, DataFrame]) -> DataFrame:
    """Report rows as one long table: report, trade_date, hour, subject, measure, value.

    ``subject`` is a row's instrument or, in reports without one, its exchange; every
    other column is a measure.
    """
    parts = []
    for name, report in reports.items():
        subject = "instrument_id" if "instrument_id" in report.columns else "exchange"
        hour = F.col("hour") if "hour" in report.columns else F.lit(None).cast("int")
        measures = [c for c in report.columns if c not in ("trade_date", "hour", subject)]
        rows = report.select(
            F.lit(name).alias("report"), "trade_date", hour.alias("hour"), F.col(subject).alias("subject"),
            *[F.col(c).cast("double").alias(c) for c in measures],
        )
        parts.append(rows.unpivot(["report", "trade_date", "hour", "subject"], measures, "measure", "value"))
    return reduce(DataFrame.unionByName, parts)


def reports_from_tick_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Stores five-field text files as a tick table and writes the default reports from it.

    Returns all report rows as one long table.  Ticks of equal time are ordered by their
    place in the files.
    """
    ticks = land_tick_lines(spark, path, f"{out_dir}/ticks")
    return report_measures(write_default_reports(cut_lineage(summarize_hours(ticks)), f"{out_dir}/reports"))


def dashboard_tables(reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every panel's table from the default reports."""
    hourly, quartiles = reports["hourly_price_stats"], reports["exchange_change_quartiles"]
    top, bottom = reports["daily_top_movers"], reports["daily_bottom_movers"]
    return {
        "activity_series": db.activity_series(hourly),
        "mean_price_series": db.mean_price_series(hourly),
        "market_price_envelope": db.market_price_envelope(hourly),
        "overall_price_averages": db.overall_price_averages(hourly),
        "most_active_instruments": db.most_active_instruments(hourly),
        "movers_overview": db.movers_overview(top, bottom),
        "worst_mover_per_day": db.first_mover_per_day(bottom),
        "best_mover_per_day": db.first_mover_per_day(top),
        "exchange_quartile_trend": db.exchange_quartile_trend(quartiles),
        "exchange_state_timeline": db.exchange_state_timeline(quartiles),
    }


def refresh_dashboards(feed: DataFrame, out_dir: str) -> DataFrame:
    """Stores the ticks, then the default reports, then every panel's table, each in its own folder.

    Returns one row per report and panel: stage, name and the number of rows stored.
    """
    ticks = store_feed(feed, out_dir)
    reports = write_default_reports(cut_lineage(summarize_hours(ticks)), f"{out_dir}/reports")
    panels = {}
    for name, table in dashboard_tables(reports).items():
        table.write.mode("overwrite").parquet(f"{out_dir}/panels/{name}")
        panels[name] = feed.sparkSession.read.schema(table.schema).parquet(f"{out_dir}/panels/{name}")
    counts = [
        table.agg(F.count("*").alias("n_rows")).select(F.lit(stage).alias("stage"), F.lit(name).alias("name"), "n_rows")
        for stage, tables in (("report", reports), ("panel", panels))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


_PANEL_SQL = {
    "activity_series": db.ACTIVITY_SERIES_SQL,
    "mean_price_series": db.MEAN_PRICE_SERIES_SQL,
    "market_price_envelope": db.MARKET_PRICE_ENVELOPE_SQL,
    "overall_price_averages": db.OVERALL_PRICE_AVERAGES_SQL,
    "most_active_instruments": db.MOST_ACTIVE_INSTRUMENTS_SQL,
    "movers_overview": db.MOVERS_OVERVIEW_SQL,
    "worst_mover_per_day": db.WORST_MOVER_PER_DAY_SQL,
    "best_mover_per_day": db.BEST_MOVER_PER_DAY_SQL,
    "exchange_quartile_trend": db.EXCHANGE_QUARTILE_TREND_SQL,
    "exchange_state_timeline": db.EXCHANGE_STATE_TIMELINE_SQL,
}

# DuckDB SQL over a view ``tick_feed`` that states how many rows each report and panel holds.
REFRESH_DASHBOARDS_SQL = f"SELECT 'report' AS stage, report AS name, n_rows FROM ({RUN_ALL_REPORTS_SQL})" + "".join(
    f"\nUNION ALL SELECT 'panel', '{name}', count(*) FROM ({sql})" for name, sql in _PANEL_SQL.items()
)
