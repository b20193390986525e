"""Five-field tick text lines, with and without a header."""

from __future__ import annotations

import datetime as dt
import decimal

from tickstats.plans.stored import reports_from_tick_files


def test_reports_from_tick_files(spark, tmp_path):
    # Two ticks share a time: the later line closes the hour and the day.  A repeated line is a further tick.
    (tmp_path / "a.txt").write_text("ID,SecType,Last,Time,Date\nA.FR,E,9.5,09:00:00.000,08-11-2021\nA.FR,E,9.5,09:00:00.000,08-11-2021\n")
    (tmp_path / "b.txt").write_text("A.FR,E,12,10:00:00.000,08-11-2021\nA.FR,E,10.5,10:00:00.000,08-11-2021\n")
    for _ in range(2):
        rows = reports_from_tick_files(spark, str(tmp_path / "*.txt"), str(tmp_path / "out")).collect()
        got = {(r.report, r.hour, r.subject, r.measure): r.value for r in rows}
        assert len(got) == len(rows) == 8 + 4 + 4 + 4
        assert got["hourly_price_stats", 9, "A.FR", "n_ticks"] == 2
        assert got["hourly_price_stats", 10, "A.FR", "mean_price"] == 11.25
        assert got["daily_top_movers", None, "A.FR", "mean_change"] == 1.0
        assert got["exchange_change_quartiles", None, "FR", "p50"] == 1.0
