"""Replacing and merging the files of single dates, with stops in between; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import types as T

from tickstats.sources.dated_table import DatedTable

SCHEMA = T.StructType().add("id", "long").add("v", "string").add("trade_date", "date")
FIRST, SECOND = dt.date(2025, 3, 10), dt.date(2025, 3, 11)


def rows_of(table, spark):
    return sorted(map(tuple, table.read(spark).collect()))


@pytest.mark.parametrize("stop", ["copying", "replacing", "noting the end"])
def test_a_stop_loses_and_repeats_nothing(spark, tmp_path, monkeypatch, stop):
    table = DatedTable(str(tmp_path / "t"), SCHEMA, "id", rows_per_file=4)
    rows = [(i, "x", FIRST if i % 2 else SECOND) for i in range(20)]
    for start in range(0, 20, 5):
        table.append(spark.createDataFrame(rows[start : start + 5], SCHEMA).repartition(3))
    note, finish = DatedTable.note, DatedTable.finish

    def stopped(self, spark, *args, done=None):
        if stop == "copying" or done:
            raise InterruptedError
        if args:
            note(self, spark, *args, done=done)
        elif stop == "replacing" and self.pending(spark):
            raise InterruptedError
        else:
            finish(self, spark)

    with monkeypatch.context() as patched:
        patched.setattr(DatedTable, "finish" if stop == "replacing" else "note", stopped)
        with pytest.raises(InterruptedError):
            table.compact(spark)
    assert rows_of(table, spark) == sorted(rows)
    table.compact(spark)
    assert rows_of(table, spark) == sorted(rows)
    assert all(r.n_files <= 3 for r in table.files_per_date(spark).collect())
    assert table.compact(spark) == 0
