"""One batch run producing the default reports, and the CSV round trip.

:func:`run_all_reports` reads and cleans the feed once, summarises it per
instrument-hour once, cuts the lineage there (a reliable checkpoint, so a lost
executor does not send four reports back to the raw feed) and derives the four
default reports from those summaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators.hourly import summarize_hours
from tickstats.operators.ingest import TICKS_SQL, land_ticks
from tickstats.operators.ranking import BOTTOM, TOP
from tickstats.plans import reports as rp
from tickstats.schema import HOURLY_STATS_SCHEMA, MOVERS_SCHEMA, QUARTILES_SCHEMA
from tickstats.session import cut_lineage
from tickstats.sources.report_csv import read_report_csv, write_report_csv

DEFAULT_REPORTS = (
    "hourly_price_stats",
    "daily_top_movers",
    "daily_bottom_movers",
    "exchange_change_quartiles",
)

REPORT_SCHEMAS = {
    "hourly_price_stats": HOURLY_STATS_SCHEMA,
    "daily_top_movers": MOVERS_SCHEMA,
    "daily_bottom_movers": MOVERS_SCHEMA,
    "exchange_change_quartiles": QUARTILES_SCHEMA,
}

REPORT_SORT = {
    "hourly_price_stats": ["trade_date", "hour", "instrument_id"],
    "daily_top_movers": ["trade_date", "rank"],
    "daily_bottom_movers": ["trade_date", "rank"],
    "exchange_change_quartiles": ["trade_date", "exchange"],
}


def default_reports(summaries: DataFrame, names: Sequence[str] = DEFAULT_REPORTS) -> dict[str, DataFrame]:
    """The default reports named, over shared hourly summaries.

    Only these are planned: exact quartiles sort and store their changes as soon as they are planned.
    """
    plans = {
        "hourly_price_stats": lambda: rp.hourly_price_stats(summaries=summaries),
        "daily_top_movers": lambda: rp.daily_movers(side=TOP, summaries=summaries),
        "daily_bottom_movers": lambda: rp.daily_movers(side=BOTTOM, summaries=summaries),
        "exchange_change_quartiles": lambda: rp.exchange_change_quartiles(summaries=summaries),
    }
    return {name: plan() for name, plan in plans.items() if name in names}


def write_default_reports(summaries: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Writes the four default reports as headed CSV, one folder each under ``out_dir``, and reads them back."""
    for name, report in default_reports(summaries).items():
        write_report_csv(report, f"{out_dir}/{name}", sort_by=REPORT_SORT[name])
    return {name: read_report_csv(summaries.sparkSession, f"{out_dir}/{name}", REPORT_SCHEMAS[name]) for name in DEFAULT_REPORTS}


def run_all_reports(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write the four default reports as headed CSV, one folder each under ``out_dir``.

    Returns one row per report: report, n_rows (data rows read back from its folder).
    A rerun overwrites the same four folders with the same rows.
    """
    reports = write_default_reports(cut_lineage(summarize_hours(land_ticks(feed))), out_dir)
    counts = [
        report.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("report"), "n_rows")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def report_csv_roundtrip(hourly: DataFrame, path: str) -> DataFrame:
    """Write the hourly report as one headed CSV folder and read it back typed."""
    write_report_csv(hourly, path, sort_by=["trade_date", "hour", "instrument_id"])
    return read_report_csv(hourly.sparkSession, path, HOURLY_STATS_SCHEMA)


# DuckDB SQL stating the rows each report folder holds after a run.
RUN_ALL_REPORTS_SQL = TICKS_SQL + rp.HOURLY_STATS_CTE + rp.HOURLY_LAST_CTE + rp.DAILY_CHANGE_CTE + """
SELECT 'hourly_price_stats' AS report, count(*) AS n_rows FROM hourly_stats
UNION ALL
SELECT 'daily_top_movers', count(*) FROM (
  SELECT row_number() OVER (PARTITION BY trade_date ORDER BY mean_change DESC, instrument_id) AS r
  FROM change_stats) WHERE r <= 5
UNION ALL
SELECT 'daily_bottom_movers', count(*) FROM (
  SELECT row_number() OVER (PARTITION BY trade_date ORDER BY mean_change ASC, instrument_id) AS r
  FROM change_stats) WHERE r <= 5
UNION ALL
SELECT 'exchange_change_quartiles', count(*) FROM quartiles
"""
