"""Percentiles of a value per group: exact by rank, or from a sketch.

The exact form takes the sorted element at 1-based rank ``floor(n*p) + 1``
(capped at ``n``), with no interpolation.  Equal values are counted once per
group first, so a value shared by many rows (a zero change, say) is one row
in the ranking, and a running count over the group's distinct values, spread
over many tasks, finds each rank.  The sketch form is Spark's
``percentile_approx``, whose buffer is a bounded-size summary merged map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators.positions import running_position

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")
DEFAULT_ACCURACY = 10000


def exact_percentiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = QUARTILE_NAMES,
) -> DataFrame:
    """Element at rank ``min(floor(n*p) + 1, n)`` of each group's sorted values.

    Equal values are counted once per group, then the running count over the
    group's distinct values, computed across many tasks by
    :func:`~tickstats.operators.positions.running_position`, locates each rank.
    Columns: the group columns, one double per name, and ``n`` (the group's
    number of non-null values).
    """
    counts = (
        values.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    placed = running_position(counts, group_cols, [F.col(value_col).asc()], "_c", "_cum")
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    ranked = placed.join(sizes, list(group_cols))
    picks = []
    for p, name in zip(probs, names, strict=True):
        target = F.least(F.floor(F.col("_n") * F.lit(p)) + 1, F.col("_n"))
        hit = (F.col("_cum") - F.col("_c") < target) & (target <= F.col("_cum"))
        picks.append(F.max(F.when(hit, F.col(value_col))).cast("double").alias(name))
    return ranked.groupBy(*group_cols).agg(*picks, F.max("_n").cast("bigint").alias("n"))


def approx_percentiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = QUARTILE_NAMES,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Sketch percentiles (each one of the group's values) and the group size ``n``."""
    agg = values.filter(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(value_col, list(probs), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        *group_cols,
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(names)],
        F.col("n").cast("bigint").alias("n"),
    )
