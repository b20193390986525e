"""Dashboards, checks and market measures with hand-computed rows; all feeds are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from feed_samples import feed_from_lines

from tickstats.operators import audit, changes, daily, indices, ingest, volume
from tickstats.operators.hourly import summarize_hours
from tickstats.plans import reports as rp
from tickstats.schema import FEED_BATCHES_SCHEMA, FEED_SCHEMA

MONDAY, TUESDAY, WEDNESDAY = (dt.date(2025, 3, d) for d in (10, 11, 12))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def ticks_of(spark, lines):
    return ingest.land_ticks(feed_from_lines(spark, lines))


@pytest.mark.parametrize("side, ids", [("top", ["A.FR", "B.FR", "C.FR"]), ("bottom", ["C.FR", "A.FR", "B.FR"])])
def test_equal_changes_rank_by_instrument(spark, side, ids):
    # A and B both gain exactly 0.5 an hour, C less.
    lines = [f"{i}.FR,E,{p},{h:02}:00:00.000,10-03-2025" for i, p0, d in (("B", 2, 0.5), ("C", 1, 0.25), ("A", 8, 0.5)) for h, p in ((9, p0), (10, p0 + d))]
    movers = rp.adjacent_hour_movers(ticks_of(spark, "\n".join(lines)), side)
    assert [r.instrument_id for r in movers.orderBy("rank").collect()] == ids


def test_volume_bars(spark):
    def row(seq, price, time, size):
        return (seq, "A.FR", "E", price, time, "10-03-2025", None, None, size, "EUR", dt.datetime(2025, 3, 10, 9), 1)

    feed = spark.createDataFrame(
        [row(1, "10", "09:00:00.000", " 3 "), row(1, "10", "09:00:00.000", "2"), row(2, "12", "09:30:00.000", "1"),
         row(3, "8", "09:20:00.000", "1.5"), row(4, "9", "10:00:00.000", "9" * 20)], FEED_SCHEMA,
    )
    bars = volume.hourly_volume_bars(ingest.land_ticks(feed), volume.event_sizes(feed))
    assert rows_of(bars) == [
        ("A.FR", MONDAY, 10, 9, 9, 9, 9, 0, 0.0, None, 1), ("A.FR", MONDAY, 9, 10, 12, 8, 12, 4, 42.0, 10.5, 1),
    ]


def test_overnight_gaps_skip_days_without_ticks(spark):
    lines = "A.FR,E,5,09:00:00.000,10-03-2025\nA.FR,E,7,17:00:00.000,10-03-2025\nA.FR,E,6.5,09:00:00.000,12-03-2025\nB.FR,E,1,09:00:00.000,12-03-2025"
    gaps = daily.overnight_price_gaps(summarize_hours(ticks_of(spark, lines)))
    assert rows_of(gaps) == [("A.FR", WEDNESDAY, MONDAY, 7, Decimal("6.5"), Decimal("-0.5"))]


def test_equity_moves_against_its_index(spark):
    index, equity, flat = (10, 11, 13, 12), (5, 7, 11, 9), (3, 3, 3, 3)
    lines = [f"{name},E,{p},{9 + h:02}:00:00.000,10-03-2025" for name, prices in (("IX.FR", index), ("A.FR", equity), ("F.FR", flat)) for h, p in enumerate(prices)]
    moves = changes.adjacent_hour_changes(summarize_hours(ticks_of(spark, "\n".join(lines))))
    master = spark.createDataFrame(
        [("A.FR", "E", ["IX.FR", "IX.FR", None]), ("F.FR", "E", ["IX.FR"]), ("IX.FR", "I", ["IX.FR"])],
        "instrument_id string, sec_type string, related_indices array<string>",
    )
    first, second = rows_of(indices.equity_index_correlation(moves, master))
    # The equity always moves by twice the index.
    assert first[:3] == ("A.FR", "IX.FR", 3) and first[3:] == pytest.approx((1.0, 2.0))
    assert second == ("F.FR", "IX.FR", 3, None, None)


def test_feed_checks(spark):
    lines = (
        "A.FR,E,1,08:59:59.999,10-03-2025\nA.FR,E,1,09:00:00.000,10-03-2025\nA.FR,I,1,17:30:00.000,10-03-2025\n"
        "B.fr,E,1,10:00:00.000,10-03-2025\nA.FR,E,1,09:00:00.000,11-03-2025"
    )
    ticks = ticks_of(spark, lines)
    at = lambda day, *clock: dt.datetime(2025, 3, day, *clock)
    master = spark.createDataFrame([("A.FR", "E")], "instrument_id string, sec_type string")
    early, late = at(10, 8, 59, 59, 999000), at(11, 9)
    assert rows_of(audit.unknown_instrument_ticks(ticks, master)) == [
        ("A.FR", "type_mismatch", 4, 1, early, late), ("B.fr", "unknown", 1, 0, at(10, 10), at(10, 10)),
    ]
    exchanges = spark.createDataFrame([("FR", "09:00:00.000", "17:30:00.000")], "exchange string, open_time string, close_time string")
    assert rows_of(audit.unknown_exchange_ticks(ticks, exchanges)) == [("fr", 1, 1, at(10, 10), at(10, 10))]
    assert rows_of(audit.exchange_session_activity(ticks, exchanges)) == [("FR", MONDAY, 3, 1, 2, 1, 1), ("FR", TUESDAY, 1, 1, 0, 1, 0)]
    assert rows_of(audit.instrument_tick_totals(summarize_hours(ticks))) == [
        ("A.FR", "FR", 4, 4, 2, early, late), ("B.fr", "fr", 1, 1, 1, at(10, 10), at(10, 10)),
    ]


def test_latency_per_file(spark):
    def row(seq, batch, received):
        return (seq, "A.FR", "E", "1", "09:00:00.000", "10-03-2025", None, None, None, "EUR", received, batch)

    nine = dt.datetime(2025, 3, 10, 9, tzinfo=dt.timezone.utc)
    rows = [row(1, 1, nine + dt.timedelta(seconds=2)), row(2, 1, nine + dt.timedelta(hours=2)), row(2, 2, nine + dt.timedelta(hours=3))]
    batches = spark.createDataFrame([(b, f"f{b}", nine, None, "landed") for b in (1, 2)], FEED_BATCHES_SCHEMA)
    latency = ingest.feed_latency(ingest.feed_events(spark.createDataFrame(rows, FEED_SCHEMA)), batches)
    assert rows_of(latency) == [(1, "f1", 2, 1, 7200.0, 0.5), (2, "f2", 0, 0, None, None)]
