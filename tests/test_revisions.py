"""Hourly rows revised by late ticks, with hand-computed values; the feed is made up for the tests."""

from __future__ import annotations

import datetime as dt

from tickstats.operators.ingest import feed_events
from tickstats.operators.revisions import hourly_report_revisions
from tickstats.schema import FEED_SCHEMA

DAY = dt.date(2025, 3, 10)


def row(seq, last, time, received, name="A.FR", kind="E"):
    return (seq, name, kind, last, time, "10-03-2025", None, None, None, "EUR", received, 1)


def test_values_before_and_after_late_ticks(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
        rows = [
            row(1, "10", "09:00:00.000", at("2025-03-10T09:00:01")),
            row(2, "12", "09:30:00.000", at("2025-03-10T23:59:59.999999")),
            row(3, "5", "09:10:00.000", at("2025-03-11T00:00:00")),
            # An hour that only a late tick reports, and an hour that nothing revises.
            row(4, "7", "11:00:00.000", at("2025-03-12T00:00:00")),
            row(5, "8", "12:00:00.000", at("2025-03-10T12:00:00")),
            # A resend is late, but its event was known in time, even by an invalid row.
            row(6, "n/a", "13:00:00.000", at("2025-03-10T13:00:00")),
            row(6, "9", "13:00:00.000", at("2025-03-11T13:00:00")),
            row(7, "9", "09:00:00.000", at("2025-03-11T13:00:00"), name="A.NL"),
            row(8, "9", "09:00:00.000", at("2025-03-11T13:00:00"), kind="I"),
        ]
        got = hourly_report_revisions(feed_events(spark.createDataFrame(rows, FEED_SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, got)) == [
        (DAY, 9, "A.FR", 2, 3, 10.0, 5.0, 12.0, 12.0, 11.0, 9.0),
        (DAY, 11, "A.FR", 0, 1, None, 7.0, None, 7.0, None, 7.0),
    ]
