"""Shared Spark session and test-data locations."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

from feed_samples import FIXTURE_LINES, feed_from_lines

@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.tickstats.outputDir", str(tmp_path_factory.mktemp("outputs")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickstats-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def fixture_feed(spark):
    return feed_from_lines(spark, FIXTURE_LINES)


@pytest.fixture(scope="session")
def fixture_ticks(fixture_feed):
    from tickstats.operators.ingest import land_ticks

    return land_ticks(fixture_feed).cache()
