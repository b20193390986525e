"""Tables stored by date, whose dates can be replaced without a moment of loss.

Replacing takes three steps: copy the new rows aside, note that the copy is complete,
and overwrite the dates from it.  While the note stands, readers take those dates from
the copy, so a stop at any point loses and repeats nothing; the next replacement, or
:meth:`DatedTable.finish`, completes it.  Other dates' files are never touched.  Notes and
copies lie in the table's folder under names that Spark's readers skip.  One writer
works on a table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_FILE = 1_000_000
_NOTES_SCHEMA = "run string, dates array<date>, done boolean"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its filesystem (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by the date column ``date``; ``key`` deals the rows of a large date to files."""

    path: str
    schema: T.StructType
    key: str
    date: str = "trade_date"
    format: str = "parquet"
    rows_per_file: int = ROWS_PER_FILE

    def copy(self, run: str) -> str:
        return f"{self.path}/_copies/{run}"

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def pending(self, spark: SparkSession) -> list[tuple[str, list[dt.date]]]:
        """The replacement whose copy is complete but may not be in place yet, as (run, dates); none or one."""
        if not path_exists(spark, f"{self.path}/_notes"):
            return []
        notes = spark.read.schema(_NOTES_SCHEMA).parquet(f"{self.path}/_notes")
        runs = notes.groupBy("run").agg(F.first("dates").alias("dates"), F.max("done").alias("done"))
        return [(r.run, r.dates) for r in runs.filter("NOT done").collect()]

    def note(self, spark: SparkSession, run: str, dates: list[dt.date], done: bool) -> None:
        note = spark.createDataFrame([(run, dates, done)], _NOTES_SCHEMA)
        note.coalesce(1).write.mode("append").parquet(f"{self.path}/_notes")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows (none before the first are written)."""
        columns = self.schema.fieldNames()
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).format(self.format).load(self.path).select(*columns)
        for run, dates in self.pending(spark):
            copy = spark.read.schema(self.schema).parquet(self.copy(run)).select(*columns)
            rows = rows.filter(~F.col(self.date).isin(dates)).unionByName(copy)
        return rows

    def append(self, rows: DataFrame) -> None:
        rows.hint("rebalance", self.date).write.mode("append").partitionBy(self.date).format(self.format).save(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Makes ``rows`` the only rows of every date that they have."""
        spark, run = rows.sparkSession, uuid.uuid4().hex
        self.finish(spark)
        rows.select(*self.schema.fieldNames()).write.parquet(self.copy(run))
        held = spark.read.schema(self.schema).parquet(self.copy(run)).select(self.date).distinct()
        dates = [r[0] for r in held.collect()]
        if dates:
            self.note(spark, run, dates, done=False)
            self.finish(spark)

    def finish(self, spark: SparkSession) -> None:
        """Puts a complete copy in place, each date in one file per started ``rows_per_file`` rows."""
        for run, dates in self.pending(spark):
            rows = spark.read.schema(self.schema).parquet(self.copy(run))
            sizes = rows.groupBy(self.date).count().collect()
            files = F.create_map(*[F.lit(v) for day, n in sizes for v in (day, -(-n // self.rows_per_file))])
            (
                rows.repartition(self.date, F.pmod(F.xxhash64(self.key), files[F.col(self.date)]))
                .sortWithinPartitions(self.date, self.key)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(self.date)
                .format(self.format)
                .save(self.path)
            )
            self.note(spark, run, dates, done=True)

    def files_per_date(self, spark: SparkSession) -> DataFrame:
        """The date, ``n_rows``, and ``n_files``, the number of data files that hold them."""
        if not self.exists(spark):
            return spark.createDataFrame([], f"{self.date} date, n_rows bigint, n_files bigint")
        rows = spark.read.schema(self.schema).format(self.format).load(self.path)
        per_file = rows.groupBy(self.date, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("n"))
        return per_file.groupBy(self.date).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_files"))

    def compact(self, spark: SparkSession) -> int:
        """Merges the files of dates that have more than they need; returns the number of dates."""
        self.finish(spark)
        needed = F.ceil(F.col("n_rows") / self.rows_per_file)
        dates = [r[0] for r in self.files_per_date(spark).filter(F.col("n_files") > needed).collect()]
        if dates:
            self.replace(self.read(spark).filter(F.col(self.date).isin(dates)))
        return len(dates)
