"""Readers for the landed feed and its reference tables.

The feed is always read with its declared schema, never inferred, so a landed
file with a drifted column type fails loudly instead of changing the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.schema import FEED_BATCHES_SCHEMA, FEED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw tick feed (Parquet) with its declared schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_batches(spark: SparkSession, path: str) -> DataFrame:
    """The list of landed files with its declared schema."""
    return spark.read.schema(FEED_BATCHES_SCHEMA).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A reference table (instruments, exchanges) as stored."""
    return spark.read.parquet(path)
