"""Joining a table with a lookup when a few of its keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it has more than one in this many rows, so no table has more hot keys than this.
SHARES = 10_000


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], size: str, n_rows: int, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per key; ``how`` is inner or left.

    ``size`` names the lookup's column with the number of ``rows`` of each key, and
    ``n_rows`` is their total.  Hot keys are broadcast, at most ``SHARES`` of them, so their
    rows stay where they are; all other rows are shuffled, and none of their keys is large.
    """
    hot = F.broadcast(lookup.filter(F.col(size) * SHARES > n_rows))
    cold = lookup.filter(F.col(size) * SHARES <= n_rows)
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(cold, keys, how))
