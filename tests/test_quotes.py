"""Standing quotes against a plain search; the feed is made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tickstats.operators.ingest import land_ticks
from tickstats.operators.quotes import ticks_with_standing_quote
from tickstats.schema import FEED_SCHEMA

START = dt.datetime(2025, 3, 10, 9)


def made_up_feed(seed: int, hot_share: float) -> list[tuple]:
    """Rows of a few instruments, one with ``hot_share`` of them; quotes and trades are missing or wrong at times."""
    rng = random.Random(seed)
    rows = []
    for seq in rng.sample(range(1000), 400):
        name = "HOT.FR" if rng.random() < hot_share else rng.choice(["A.FR", "a.FR", "A.FR ", "B.NL"])
        trade = ("5.5", "09:00:00.000", "10-03-2025") if rng.random() < 0.5 else (None, None, None)
        bid, ask = (rng.choice([None, "n/a", "-1", " 7 ", "8.25", "1,5"]) for _ in range(2))
        for copy in range(rng.choice([1, 1, 1, 2])):
            rows.append((seq, name, "E", *trade, bid, str(9 + copy) if copy else ask, None, "EUR", START + dt.timedelta(seconds=copy), copy))
    return rows


def plain_search(rows: list[tuple]) -> set[tuple]:
    def number(text):
        try:
            return Decimal(text.strip()) if text and "/" not in text and "," not in text else None
        except ArithmeticError:
            return None

    quotes = [(r[1], r[0], r[10], number(r[6]), number(r[7])) for r in rows]
    quotes = [q for q in quotes if q[3] is not None and q[4] is not None]
    found = set()
    for seq, name in {(r[0], r[1]) for r in rows if r[3]}:
        known = [q for q in quotes if q[0] == name and q[1] <= seq]
        best = max(known, key=lambda q: q[1:3], default=(None,) * 5)
        found.add((seq, name, best[1], best[3], best[4]))
    return found


@pytest.mark.parametrize("partitions, hot_share", [(1, 0.2), (6, 0.2), (9, 0.9)])
def test_standing_quotes_match_a_plain_search(spark, partitions, hot_share):
    rows = made_up_feed(partitions, hot_share)
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = ticks_with_standing_quote(land_ticks(feed), feed, partitions).collect()
    assert {(r.seq, r.instrument_id, r.quote_seq, r.bid, r.ask) for r in got} == plain_search(rows)
    assert len(got) == len({r.seq for r in got})


def test_ticks_are_made_once(spark):
    """Looking up quotes reads its input ticks a single time, since cleaning the feed is the larger part of the work."""
    feed = spark.createDataFrame(made_up_feed(3, 0.5), FEED_SCHEMA)
    ticks = land_ticks(feed).localCheckpoint()
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch

    got = ticks_with_standing_quote(ticks.mapInArrow(count, ticks.schema), feed, 6).collect()
    assert made.value == len(got) == ticks.count()
