"""Row filters over ticks and grouped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_market(ticks: DataFrame, exchange: str | None = "FR", sec_type: str | None = "E") -> DataFrame:
    """Ticks of one exchange and security type, compared exactly (``None`` keeps all)."""
    out = ticks
    if exchange is not None:
        out = out.filter(F.col("exchange") == F.lit(exchange))
    if sec_type is not None:
        out = out.filter(F.col("sec_type") == F.lit(sec_type))
    return out


def filter_id_suffix(ticks: DataFrame, suffix: str, column: str = "instrument_id") -> DataFrame:
    """Rows whose id ends with ``suffix`` (for example ``'.FR'``)."""
    return ticks.filter(F.col(column).endswith(suffix))


def filter_min_observations(df: DataFrame, keys: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Rows of the groups of ``keys`` that hold at least ``min_rows`` rows."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") >= min_rows)
    return df.join(sizes.select(*keys), list(keys), "left_semi")
