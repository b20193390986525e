"""Test-data locations and hand-made feeds."""

from __future__ import annotations

import datetime as dt
import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


# Hand-made tick lines with known answers; the ids and prices are made up for the tests.
FIXTURE_LINES = """\
ID,SecType,Last,Time,Date
AAA.FR,E,9.5,09:00:00.000,08-11-2021
AAA.FR,E,10.5,09:30:00.000,08-11-2021
AAA.FR,E,11.0,13:10:00.000,08-11-2021
AAA.FR,E,12.5,10:15:00.000,08-11-2021
AAA.FR,E,11.5,11:45:00.000,08-11-2021
BBB.FR,E,20.0,09:05:00.000,08-11-2021
BBB.FR,E,21.0,10:20:00.000,08-11-2021
BBB.FR,E,23.0,10:20:00.000,08-11-2021
CCC.FR,E,5.0,09:59:00.000,08-11-2021
CCC.FR,E,4.0,10:59:00.000,08-11-2021
IDX.FR,I,100.0,09:00:00.000,08-11-2021
IDX.FR,I,103.0,10:30:00.000,08-11-2021
ONE.FR,E,7.0,09:00:00.000,08-11-2021
DUP.NL,E,1.0,12:00:00.000,08-11-2021
DUP.NL,E,2.0,12:00:00.000,08-11-2021
EEE.ETR,E,50.0,09:10:00.000,08-11-2021
EEE.ETR,E,48.0,10:40:00.000,08-11-2021
GAP.NL,E,30.0,09:00:00.000,08-11-2021
GAP.NL,E,30.0,23:59:59.999,08-11-2021
GAP.NL,E,35.0,00:00:00.000,09-11-2021
NODOTFR,E,3.0,09:00:00.000,08-11-2021
AAA.FR,E,,09:40:00.000,08-11-2021
AAA.FR,E,abc,09:41:00.000,08-11-2021
AAA.FR,E,10.0,,08-11-2021
AAA.FR,E,10.0,09:42:00.000,31-11-2021
AAA.FR,E
"""


def feed_from_lines(spark, lines: str, batch_id: int = 1, first_seq: int = 1):
    """A feed table with one row per text line, seq in line order."""
    from tickstats.schema import FEED_SCHEMA

    base = dt.datetime(2021, 11, 8, 0, 0, 0)
    rows = []
    for i, line in enumerate(lines.splitlines()):
        fields = [f if f != "" else None for f in line.split(",")]
        fields += [None] * (5 - len(fields))
        seq = first_seq + i
        rows.append(
            (seq, *fields[:5], None, None, None, "EUR", base + dt.timedelta(seconds=seq), batch_id)
        )
    return spark.createDataFrame(rows, FEED_SCHEMA)
