"""The stored tick table: landed once, partitioned by trade date, read by every report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.schema import TICK_COLUMNS, TICK_SCHEMA


def write_tick_table(ticks: DataFrame, path: str) -> None:
    """Replace the tick table at ``path``; large trade dates are spread over several files."""
    (
        ticks.select(*TICK_COLUMNS)
        .hint("rebalance", "trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("trade_date")
        .parquet(path)
    )


def read_tick_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored ticks.  The schema is declared, so a table without a tick reads as empty."""
    return spark.read.schema(TICK_SCHEMA).parquet(path).select(*TICK_COLUMNS)
