"""Known answers on hand-made ticks: cleaning, hourly stats, movers, quartiles, dashboards."""

from __future__ import annotations

import datetime as dt

import pytest

from tickstats.operators.ingest import quarantine
from tickstats.plans import reports as rp

DAY = dt.date(2021, 11, 8)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning_keeps_twenty_ticks(fixture_ticks, fixture_feed):
    assert fixture_ticks.count() == 20
    reasons = dict(_rows(quarantine(fixture_feed), "seq", "reason"))
    assert reasons == {
        1: "header",
        22: "bad_id",
        23: "bad_price",
        24: "bad_price",
        25: "bad_time",
        26: "bad_date",
        27: "no_payload",
    }


def test_hourly_price_stats(fixture_ticks):
    got = _rows(rp.hourly_price_stats(fixture_ticks), "hour", "instrument_id", "min_price", "max_price",
                "mean_price", "n_ticks")
    assert got == [
        (9, "AAA.FR", 9.5, 10.5, 10.0, 2),
        (9, "BBB.FR", 20.0, 20.0, 20.0, 1),
        (9, "CCC.FR", 5.0, 5.0, 5.0, 1),
        (9, "ONE.FR", 7.0, 7.0, 7.0, 1),
        (10, "AAA.FR", 12.5, 12.5, 12.5, 1),
        (10, "BBB.FR", 21.0, 23.0, 22.0, 2),
        (10, "CCC.FR", 4.0, 4.0, 4.0, 1),
        (11, "AAA.FR", 11.5, 11.5, 11.5, 1),
        (13, "AAA.FR", 11.0, 11.0, 11.0, 1),
    ]


def test_text_order_is_not_used_for_prices(fixture_ticks):
    row = rp.hourly_price_stats(fixture_ticks).filter("instrument_id = 'AAA.FR' AND hour = 9").first()
    assert row["min_price"] == 9.5 and row["max_price"] == 10.5


def _movers(df):
    return [(r["rank"], r["instrument_id"], round(r["mean_change"], 6),
             None if r["stddev_change"] is None else round(r["stddev_change"], 6),
             r[df.columns[4]]) for r in df.orderBy("rank").collect()]


def test_daily_top_and_bottom_movers(fixture_ticks):
    top = _movers(rp.daily_movers(fixture_ticks, "top"))
    assert top == [
        (1, "BBB.FR", 3.0, 0.0, 2),
        (2, "IDX.FR", 3.0, 0.0, 2),
        (3, "AAA.FR", 0.166667, 1.312335, 4),
        (4, "GAP.NL", 0.0, 0.0, 2),
        (5, "CCC.FR", -1.0, 0.0, 2),
    ]
    bottom = _movers(rp.daily_movers(fixture_ticks, "bottom"))
    assert [r[:2] for r in bottom] == [
        (1, "EEE.ETR"), (2, "CCC.FR"), (3, "GAP.NL"), (4, "AAA.FR"), (5, "BBB.FR"),
    ]


def test_adjacent_hour_movers(fixture_ticks):
    top = _movers(rp.adjacent_hour_movers(fixture_ticks, "top"))
    assert top == [
        (1, "IDX.FR", 3.0, None, 2),
        (2, "BBB.FR", 2.0, None, 2),
        (3, "AAA.FR", 0.75, 2.474874, 4),
        (4, "CCC.FR", -1.0, None, 2),
        (5, "EEE.ETR", -2.0, None, 2),
    ]


def test_equal_offset_pairs_are_skipped(fixture_ticks):
    both = rp.adjacent_hour_movers_both(fixture_ticks, drop_equal_offset=True)
    ids = {r["instrument_id"] for r in both.collect()}
    assert "CCC.FR" not in ids
    assert {"IDX.FR", "BBB.FR", "AAA.FR", "EEE.ETR"} <= ids


@pytest.mark.parametrize(
    "method, expected",
    [
        ("exact", {"ETR": (-2.0, -2.0, -2.0, 2), "FR": (1.5, 3.0, 3.0, 8), "NL": (0.0, 1.0, 1.0, 4)}),
        ("approx", {"ETR": (-2.0, -2.0, -2.0, 2), "FR": (-1.0, 1.5, 3.0, 8), "NL": (0.0, 0.0, 1.0, 4)}),
    ],
)
def test_exchange_quartiles(fixture_ticks, method, expected):
    q = rp.exchange_change_quartiles(fixture_ticks, method)
    got = {r["exchange"]: (r["p25"], r["p50"], r["p75"], r["n_events"]) for r in q.collect()}
    assert got == expected


def test_collapsed_quartiles(fixture_ticks):
    q = rp.exchange_change_quartiles_collapsed(fixture_ticks)
    got = {r["exchange"]: (r["p25"], r["p50"], r["p75"]) for r in q.filter(q.trade_date == DAY).collect()}
    assert got == {"ETR": (-2.0, -2.0, -2.0), "FR": (-1.0, 1.5, 2.0), "NL": (0.0, 0.0, 0.0)}


def test_price_of_minus_one_is_an_ordinary_price(spark):
    from feed_samples import feed_from_lines
    from tickstats.operators.changes import hourly_price_changes
    from tickstats.operators.hourly import summarize_hours
    from tickstats.operators.ingest import land_ticks

    # Made-up ticks: a price of -1 and of 0 in consecutive hours.
    feed = feed_from_lines(spark, "NEG.FR,E,-1,09:00:00.000,08-11-2021\nNEG.FR,E,0,10:00:00.000,08-11-2021\n"
                                  "NEG.FR,E,2.5,12:00:00.000,08-11-2021")
    changes = hourly_price_changes(summarize_hours(land_ticks(feed)))
    got = [(r["hour"], r["prev_hour"], float(r["change"])) for r in changes.orderBy("hour").collect()]
    assert got == [(10, 9, 1.0), (12, 10, 2.5)]


def test_two_dot_ids_split_at_the_last_dot(spark):
    from feed_samples import feed_from_lines
    from tickstats.operators.ingest import land_ticks

    feed = feed_from_lines(spark, "ABCDE.B.FR,E,1.5,09:00:00.000,08-11-2021\nfr.x. ,E,2,09:00:00.000,08-11-2021")
    got = sorted((r["instrument_id"], r["symbol"], r["exchange"]) for r in land_ticks(feed).collect())
    assert got == [("ABCDE.B.FR", "ABCDE.B", "FR"), ("fr.x. ", "fr.x", " ")]
