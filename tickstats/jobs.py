"""Jobs: each reads the tables in a data folder and returns one report.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``tick_feed.parquet`` and its reference tables, and returns a lazy DataFrame
(jobs with a sink write it first and return what was stored).  Jobs that write
and are not given a target use a folder of their own, one per data folder, under
the session's shared output folder (see :mod:`tickstats.session`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tickstats.operators import (
    audit,
    changes,
    crossovers,
    daily,
    formats,
    hourly,
    indices,
    ingest,
    order_flow,
    outliers,
    quotes,
    repairs,
    revisions,
    volume,
)
from tickstats.operators.filters import filter_id_suffix
from tickstats.operators.ranking import BOTTOM, TOP, nest_ranked
from tickstats.plans import dashboards as db
from tickstats.plans import exports as ex
from tickstats.plans import reports as rp
from tickstats.plans import incremental as inc
from tickstats.plans.batch import report_csv_roundtrip as _roundtrip
from tickstats.plans.batch import run_all_reports as _run_all
from tickstats.plans.stored import refresh_dashboards as _refresh_dashboards
from tickstats.plans.stored import store_feed
from tickstats.plans.sql import hourly_price_stats_sql as _hourly_sql
from tickstats.schema import (
    HOURLY_STATS_SCHEMA,
    MOVERS_SCHEMA,
    QUARANTINE_SCHEMA,
    QUARTILES_SCHEMA,
    SAMPLE_MOVERS_SCHEMA,
)
from tickstats.session import cut_lineage, fresh_output_dir, output_root, stored
from tickstats.sources.dated_table import path_exists
from tickstats.sources.feed import read_feed, read_feed_batches, read_table, table_path
from tickstats.sources.report_csv import read_report_csv, write_report_csv
from tickstats.sources.tick_lines import read_written_lines, write_tick_lines
from tickstats.sources.tick_table import read_tick_table, write_tick_table

HOURLY_SORT = ["trade_date", "hour", "instrument_id"]


def job_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps its output for a data folder: reruns on it use the same one."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}-{source}"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "tick_feed"))


def ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick table stored in the data folder if there is one, else the ticks of its feed.

    ``ingest_tick_feed(spark, data_dir, out_dir=data_dir)`` stores it there.  Reports
    then neither read nor shuffle the raw feed.
    """
    if path_exists(spark, f"{data_dir}/ticks"):
        return read_tick_table(spark, f"{data_dir}/ticks")
    return ingest.land_ticks(feed(spark, data_dir))


def landed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticks, stored first if the folder has only their feed, for jobs that read them more than once."""
    found = ticks(spark, data_dir)
    return found if path_exists(spark, f"{data_dir}/ticks") else stored(found, "ticks")


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summaries kept apart per security type."""
    return hourly.summarize_hours(ticks(spark, data_dir))


def hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summaries over every security type, one row per instrument-hour."""
    return hourly.summarize_hours(ticks(spark, data_dir), by_type=False)


# Ingest and feed checks


def ingest_tick_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, keep one row per event, land ticks and quarantine by trade date.

    Writes ``ticks`` (partitioned by trade_date) and ``quarantine`` under
    ``out_dir``, overwriting them, and returns the landed tick table.
    """
    out_dir = out_dir or job_folder(spark, "ingest", data_dir)
    return store_feed(feed(spark, data_dir), out_dir)


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected events to a quarantine table of their own, overwriting, and return it."""
    path = job_folder(spark, "quarantine", data_dir)
    ingest.quarantine(feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def feed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = read_feed_batches(spark, table_path(data_dir, "feed_batches"))
    return ingest.reconcile_batches(feed(spark, data_dir), batches)


def hourly_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the hourly Paris report that late ticks revised, before and after."""
    return revisions.hourly_report_revisions(ingest.feed_events(feed(spark, data_dir)))


def ticks_with_standing_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick with the last quote known when it arrived."""
    return quotes.ticks_with_standing_quote(ticks(spark, data_dir), feed(spark, data_dir))


def feed_field_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every format in which a text field of the feed arrives, to find malformed values early."""
    return formats.feed_field_formats(feed(spark, data_dir))


def repair_feed_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ticks recovered from faulty feed rows, also written as a tick table to ``out_dir``."""
    instruments = read_table(spark, table_path(data_dir, "instruments"))
    repaired = stored(repairs.repair_feed_rows(feed(spark, data_dir), instruments), "repairs")
    write_tick_table(repaired, out_dir or job_folder(spark, "repaired-ticks", data_dir))
    return repaired.select("seq", "instrument_id", "sec_type", "price", "ts", "repairs")


def outlier_ticks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ticks priced far from those around them; the others are written as a tick table to ``out_dir``."""
    landed = landed_ticks(spark, data_dir)
    found = stored(outliers.outlier_ticks(landed), "outliers")
    write_tick_table(landed.join(found, "seq", "left_anti"), out_dir or job_folder(spark, "ticks-without-outliers", data_dir))
    return found


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    batches = read_feed_batches(spark, table_path(data_dir, "feed_batches"))
    return ingest.feed_latency(ingest.feed_events(feed(spark, data_dir)), batches)


def unknown_instrument_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    instruments = read_table(spark, table_path(data_dir, "instruments"))
    return audit.unknown_instrument_ticks(ticks(spark, data_dir), instruments)


def unknown_exchange_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    exchanges = read_table(spark, table_path(data_dir, "exchanges"))
    return audit.unknown_exchange_ticks(ticks(spark, data_dir), exchanges)


def exchange_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    exchanges = read_table(spark, table_path(data_dir, "exchanges"))
    return audit.exchange_session_activity(ticks(spark, data_dir), exchanges)


def weekend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks and trading instruments per exchange on Saturdays and Sundays."""
    return audit.weekend_activity(hours(spark, data_dir))


def instrument_index_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each index's own daily change beside the mean change of its member equities."""
    instruments = read_table(spark, table_path(data_dir, "instruments"))
    return daily.index_member_changes(daily.daily_price_change(hours(spark, data_dir)), instruments)


def instrument_tick_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.instrument_tick_totals(hours(spark, data_dir))


def latest_price_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.latest_price_per_instrument(summaries(spark, data_dir))


# Hourly reports


def _write_and_read_back(
    spark: SparkSession, data_dir: str, report: DataFrame, name: str, schema, sort_by: list[str]
) -> DataFrame:
    """Write a report as headed CSV to its own folder, overwriting, and return what was written."""
    path = job_folder(spark, name, data_dir)
    write_report_csv(report, path, sort_by=sort_by)
    return read_report_csv(spark, path, schema)


def hourly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly Paris equity price report, written as headed CSV (overwriting) and read back."""
    report = rp.hourly_price_stats(ticks(spark, data_dir))
    return _write_and_read_back(spark, data_dir, report, "hourly_price_stats", HOURLY_STATS_SCHEMA, HOURLY_SORT)


def hourly_price_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report through SQL, written as headed CSV in its order and read back in it.

    The files are consecutive ranges of the order, so no task holds the whole report.
    """
    path = job_folder(spark, "hourly_price_stats_sql", data_dir)
    write_report_csv(_hourly_sql(ticks(spark, data_dir)).orderBy(*HOURLY_SORT), path)
    return read_report_csv(spark, path, HOURLY_STATS_SCHEMA).orderBy(*HOURLY_SORT)


def hourly_price_stats_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hourly_price_stats_all_markets(ticks(spark, data_dir))


def hourly_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_last_price(hours(spark, data_dir)).drop("exchange")


def hourly_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.hourly_mean_price(hours(spark, data_dir)).drop("exchange", "last_ts")


def hourly_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.hourly_price_changes(hours(spark, data_dir)).drop("exchange")


def adjacent_hour_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.adjacent_hour_changes(hours(spark, data_dir)).drop("exchange")


def hourly_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices, traded volume and volume-weighted mean price per instrument and hour."""
    return volume.hourly_volume_bars(ticks(spark, data_dir), volume.event_sizes(feed(spark, data_dir)))


def hourly_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded volume that buyers and sellers started, per instrument and hour."""
    return order_flow.hourly_order_flow(ticks_with_standing_quote(spark, data_dir), volume.event_sizes(feed(spark, data_dir)))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy and sell signals where an instrument's short moving average crosses its long one."""
    return crossovers.moving_average_crossovers(ticks(spark, data_dir))


def equity_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each equity's hourly moves follow those of its indices."""
    instruments = read_table(spark, table_path(data_dir, "instruments"))
    return indices.equity_index_correlation(changes.adjacent_hour_changes(hours(spark, data_dir)), instruments)


# Daily statistics and movers


def daily_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_change_stats(ticks(spark, data_dir))


def daily_change_stats_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.daily_change_stats_sample(hours(spark, data_dir)).drop("exchange")


def daily_change_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    moments = changes.daily_change_moments(changes.hourly_price_changes(hours(spark, data_dir)))
    return moments.drop("exchange")


def _write_movers(spark: SparkSession, data_dir: str, report: DataFrame, name: str) -> DataFrame:
    schema = MOVERS_SCHEMA if "n_prices" in report.columns else SAMPLE_MOVERS_SCHEMA
    return _write_and_read_back(spark, data_dir, report, name, schema, ["trade_date", "rank"])


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_movers(spark, data_dir, rp.daily_movers(ticks(spark, data_dir), TOP), "daily_top_movers")


def daily_bottom_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_movers(spark, data_dir, rp.daily_movers(ticks(spark, data_dir), BOTTOM), "daily_bottom_movers")


def adjacent_hour_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    report = rp.adjacent_hour_movers(ticks(spark, data_dir), TOP)
    return _write_movers(spark, data_dir, report, "adjacent_hour_top_movers")


def adjacent_hour_bottom_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    report = rp.adjacent_hour_movers(ticks(spark, data_dir), BOTTOM)
    return _write_movers(spark, data_dir, report, "adjacent_hour_bottom_movers")


def adjacent_hour_movers_equal_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.adjacent_hour_movers_both(ticks(spark, data_dir), drop_equal_offset=True)


def rank_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rank_within_day(ticks(spark, data_dir))


def daily_movers_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    s = hours(spark, data_dir)
    fields = ["instrument_id", "mean_change", "stddev_change", "n_prices"]
    top = nest_ranked(rp.daily_movers(side=TOP, summaries=s), ["trade_date"], fields, "top")
    bottom = nest_ranked(rp.daily_movers(side=BOTTOM, summaries=s), ["trade_date"], fields, "bottom")
    return top.join(bottom, "trade_date", "full_outer").select("trade_date", "top", "bottom")


def recurring_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which instruments keep returning to the daily lists of best and worst movers."""
    return db.recurring_movers(daily_movers_nested(spark, data_dir))


def daily_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.daily_open_to_close_changes(ticks(spark, data_dir))


def overnight_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's opening price against the close of the instrument's previous day."""
    return daily.overnight_price_gaps(hours(spark, data_dir))


def daily_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_time_bounds(ticks(spark, data_dir))


def collapse_same_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.collapse_same_timestamp(ticks(spark, data_dir)).drop("exchange")


def daily_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_open_close(daily.collapse_same_timestamp(ticks(spark, data_dir)))


# Exchange quartiles


def exchange_change_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    report = rp.exchange_change_quartiles(ticks(spark, data_dir), "exact")
    return _write_and_read_back(
        spark, data_dir, report, "exchange_change_quartiles", QUARTILES_SCHEMA, ["trade_date", "exchange"]
    )


def exchange_change_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    report = rp.exchange_change_quartiles(ticks(spark, data_dir), "approx")
    return _write_and_read_back(
        spark, data_dir, report, "exchange_change_quartiles_approx", QUARTILES_SCHEMA, ["trade_date", "exchange"]
    )


def exchange_change_quartiles_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.exchange_change_quartiles_collapsed(ticks(spark, data_dir))


# Dashboard datasets


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.hourly_price_stats(ticks(spark, data_dir))


def activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.activity_series(_hourly(spark, data_dir))


def mean_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.mean_price_series(_hourly(spark, data_dir))


def market_price_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.market_price_envelope(_hourly(spark, data_dir))


def overall_price_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.overall_price_averages(_hourly(spark, data_dir))


def most_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.most_active_instruments(_hourly(spark, data_dir))


def movers_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    s = hours(spark, data_dir)
    return db.movers_overview(rp.daily_movers(side=TOP, summaries=s), rp.daily_movers(side=BOTTOM, summaries=s))


def best_mover_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.first_mover_per_day(rp.daily_movers(ticks(spark, data_dir), TOP, k=1))


def worst_mover_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.first_mover_per_day(rp.daily_movers(ticks(spark, data_dir), BOTTOM, k=1))


def exchange_quartile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.exchange_quartile_trend(rp.exchange_change_quartiles(ticks(spark, data_dir), exchange="FR"))


def exchange_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return db.exchange_state_timeline(rp.exchange_change_quartiles(ticks(spark, data_dir), exchange="FR"))


# Batch runs, sinks and exports


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_all(feed(spark, data_dir), job_folder(spark, "reports", data_dir))


def export_market_tick_files(spark: SparkSession, data_dir: str, suffix: str = ".FR") -> DataFrame:
    """Write the ticks of ids that end in ``suffix`` as text lines, overwriting, and read them back."""
    path = job_folder(spark, "market_tick_files", data_dir)
    write_tick_lines(filter_id_suffix(ticks(spark, data_dir), suffix), path)
    return read_written_lines(spark, path)


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the feed to every panel's table in one run; returns how many rows each holds."""
    return _refresh_dashboards(feed(spark, data_dir), job_folder(spark, "dashboards", data_dir))


def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return _roundtrip(_hourly(spark, data_dir), fresh_output_dir(spark, "hourly_csv"))


def export_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = ex.hourly_documents(_hourly(spark, data_dir))
    return ex.export_documents(docs, job_folder(spark, "documents/hourly_price_stats", data_dir))


def export_movers_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    s = hours(spark, data_dir)
    docs = ex.movers_documents(rp.daily_movers(side=TOP, summaries=s), rp.daily_movers(side=BOTTOM, summaries=s))
    return ex.export_documents(docs, job_folder(spark, "documents/daily_movers", data_dir))


def export_quartile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = ex.quartile_documents(rp.exchange_change_quartiles(ticks(spark, data_dir)))
    return ex.export_documents(docs, job_folder(spark, "documents/exchange_change_quartiles", data_dir))


# Incremental landing


#: Files are landed in groups of at least so many, and a backlog in at most so many groups.
FILES_PER_GROUP, BACKLOG_GROUPS = 4, 8


def _land_backlog(spark: SparkSession, data_dir: str, store: inc.TickStore, refresh_reports: bool = False) -> None:
    """Lands every pending file of the data folder, in several groups."""
    batches = read_feed_batches(spark, table_path(data_dir, "feed_batches"))
    size = inc.backlog_group_size(spark, batches, store, FILES_PER_GROUP, BACKLOG_GROUPS)
    inc.ingest_incrementally(feed(spark, data_dir), batches, store, files_per_group=size, refresh_reports=refresh_reports)


def incremental_ingest_tick_feed(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Land the feed file by file in landing order; returns the tick table after every file."""
    store = inc.TickStore(store_root or job_folder(spark, "tick_store", data_dir))
    _land_backlog(spark, data_dir, store)
    return inc.read_ticks(spark, store)


def compact_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed in several runs, compact the tick table, and count ticks and files per trade date."""
    store = inc.TickStore(job_folder(spark, "compact_store", data_dir))
    _land_backlog(spark, data_dir, store)
    inc.tick_table(store).compact(spark)
    return inc.tick_table(store).files_per_date(spark).withColumnRenamed("n_rows", "n_ticks")


def refresh_reports_incremental(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Land files in groups and refresh the default reports for the days each group touches."""
    store = inc.TickStore(store_root or job_folder(spark, "report_store", data_dir))
    _land_backlog(spark, data_dir, store, refresh_reports=True)
    return inc.stored_report_counts(spark, store)
