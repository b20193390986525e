"""State runs: consecutive rows with an equal value merged into one span."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str], value_type: str = "double"
) -> DataFrame:
    """Long form: one row per id and metric, with columns metric and value."""
    return df.select(
        *id_cols, *[F.col(m).cast(value_type).alias(m) for m in metrics]
    ).unpivot(list(id_cols), list(metrics), "metric", "value")


def state_runs(
    long: DataFrame, series_cols: Sequence[str], order_col: str, value_col: str = "value"
) -> DataFrame:
    """Merge consecutive rows of each series that carry an equal value.

    A run ends where the value changes; a value that comes back later starts a
    new run.  Columns: the series columns, value, first_<order>, last_<order>
    and n_rows.
    """
    w = Window.partitionBy(*series_cols).orderBy(order_col)
    previous = F.lag(value_col).over(w)
    starts = long.withColumn(
        "_start",
        F.when(previous.isNull() | ~previous.eqNullSafe(F.col(value_col)), 1).otherwise(0),
    )
    runs = starts.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy(*series_cols, "_run").agg(
        F.first(value_col).alias(value_col),
        F.min(order_col).alias(f"first_{order_col}"),
        F.max(order_col).alias(f"last_{order_col}"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    ).drop("_run")
