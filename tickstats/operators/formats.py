"""The formats in which the feed's text fields arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_FIELDS = ["id", "sec_type", "last", "trading_time", "trading_date", "bid", "ask", "last_volume", "currency"]


def format_of(value: str) -> Column:
    """A text with its digits written as 9, its capitals A-Z as A and its letters a-z as a."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "9"), "[A-Z]", "A"), "[a-z]", "a")


def feed_field_formats(feed: DataFrame) -> DataFrame:
    """Per text field and format: rows, distinct values, distinct files and the first value.

    Null has a format of its own, null, without values.  Values and files are each
    reduced to distinct ones by a plain aggregation, which Spark starts before the
    shuffle, so a value that most rows share costs one row per task.
    """
    cells = feed.unpivot("batch_id", TEXT_FIELDS, "field", "value")
    values = cells.groupBy("field", "value").agg(F.count("*").alias("n")).select(
        "field", format_of("value").alias("format"), "value", "n", F.lit(0).alias("batch")
    )
    files = cells.select("field", format_of("value").alias("format"), "batch_id").distinct().select(
        "field", "format", F.lit(None).cast("string").alias("value"), F.lit(0).alias("n"), F.lit(1).alias("batch")
    )
    return values.unionByName(files).groupBy("field", "format").agg(
        F.sum("n").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.sum("batch").alias("n_batches"),
        F.min("value").alias("example"),
    )


# DuckDB SQL over a view ``tick_feed`` that states the same counts.
FEED_FIELD_FORMATS_SQL = f"""
WITH cells AS ({" UNION ALL ".join(f"SELECT '{f}' AS field, {f} AS value, batch_id FROM tick_feed" for f in TEXT_FIELDS)})
SELECT field, regexp_replace(regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g') AS format,
       count(*) AS n_rows, count(DISTINCT value) AS n_values, count(DISTINCT batch_id) AS n_batches, min(value) AS example
FROM cells GROUP BY ALL
"""
