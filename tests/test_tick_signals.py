"""Trade sides, outliers, crossovers, formats and repairs against plain searches; all feeds are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest

from tickstats import jobs
from tickstats.operators import order_flow
from tickstats.operators.crossovers import LONG, SHORT, moving_average_crossovers
from tickstats.operators.formats import feed_field_formats
from tickstats.operators.order_flow import hourly_order_flow, last_price_moves
from tickstats.operators.outliers import outlier_ticks
from tickstats.operators.repairs import repair_feed_rows
from tickstats.schema import FEED_SCHEMA
from tickstats.session import stored

START = dt.datetime(2025, 3, 10, 9)
TICKS = "seq long, instrument_id string, ts timestamp_ntz, trade_date date, price decimal(18,6)"


def made_up_ticks(seed: int, prices: list[str], count: int = 600, hot_share: float = 0.8) -> list[tuple]:
    """Ticks of three instruments over two days, many of them at the same time."""
    rng = random.Random(seed)
    rows = []
    for seq in range(count):
        ts = START + dt.timedelta(days=rng.randrange(2), minutes=rng.randrange(300))
        name = "HOT.FR" if rng.random() < hot_share else rng.choice(["A.FR", "B.NL"])
        rows.append((seq, name, ts, ts.date(), Decimal(rng.choice(prices))))
    return sorted(rows, key=lambda r: (r[1], r[2], r[0]))


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_last_price_moves_match_a_plain_search(spark, partitions):
    rows = made_up_ticks(partitions, ["5", "5", "5", "5", "5", "5", "6", "4.5"])
    expected = {}
    for i, (seq, name, _, _, price) in enumerate(rows):
        other = next((r[4] for r in reversed(rows[:i]) if r[1] == name and r[4] != price), None)
        expected[seq] = None if other is None else 1 if price > other else -1
    got = last_price_moves(spark.createDataFrame(rows, TICKS), partitions).collect()
    assert len(got) == len(rows) and {r.seq: r.moved for r in got} == expected


def test_order_flow_by_hand(spark):
    quoted = spark.createDataFrame(
        [
            (1, "A.FR", START, Decimal(10), None, None),  # no quote and no earlier price
            (2, "A.FR", START, Decimal(11), Decimal(11), Decimal(13)),  # below the middle
            (3, "A.FR", START, Decimal(11), Decimal(10), Decimal(12)),  # at the middle, after a rise
            (4, "A.FR", START, Decimal(12), None, None),  # a rise of unknown size
            (5, "A.FR", START + dt.timedelta(days=1), Decimal(11), None, None),  # a fall over night
            (6, "B.FR", START, Decimal(3), None, None),
        ],
        QUOTED,
    )
    sizes = spark.createDataFrame([(1, "A.FR", 5), (2, "A.FR", 30), (3, "A.FR", 10), (5, "A.FR", 7)], "seq long, instrument_id string, size long")
    day, next_day = START.date(), START.date() + dt.timedelta(days=1)
    assert sorted(map(tuple, hourly_order_flow(quoted, sizes, 3).collect()), key=str) == [
        ("A.FR", day, 9, 10, 30, 5, -0.5), ("A.FR", next_day, 9, 0, 7, 0, -1.0), ("B.FR", day, 9, 0, 0, 0, None),
    ]


QUOTED = "seq long, instrument_id string, ts timestamp_ntz, price decimal(18,6), bid decimal(18,6), ask decimal(18,6)"


@pytest.mark.parametrize("partitions", [1, 7])
def test_order_flow_matches_a_plain_search(spark, partitions):
    """Prices that seldom move, so that many hours begin, or pass, without a move of their own; some ticks have quotes."""
    rows = made_up_ticks(20 + partitions, ["5"] * 40 + ["6", "4.5"], count=400)
    rng = random.Random(partitions)
    middles = {r[0]: rng.choice([None, None, None, Decimal(5), Decimal("5.5")]) for r in rows}
    sizes = {r[0]: rng.randrange(9) for r in rows if rng.random() < 0.9}
    expected = {}
    for i, (seq, name, ts, day, price) in enumerate(rows):
        middle = middles[seq]
        other = middle if middle not in (None, price) else next((r[4] for r in reversed(rows[:i]) if r[1] == name and r[4] != price), price)
        volumes = expected.setdefault((name, day, ts.hour), [0, 0, 0])
        volumes[0 if price > other else 1 if price < other else 2] += sizes.get(seq, 0)
    quoted = spark.createDataFrame([(s, n, ts, p, middles[s], middles[s]) for s, n, ts, _, p in rows], QUOTED)
    known = spark.createDataFrame([(s, n, sizes[s]) for s, n, *_ in rows if s in sizes], "seq long, instrument_id string, size long")
    got = hourly_order_flow(quoted, known, partitions).collect()
    assert len(got) == len(expected)
    assert {(r.instrument_id, r.trade_date, r.hour): [r.buy_volume, r.sell_volume, r.undecided_volume] for r in got} == expected


def test_order_flow_stores_hours_and_not_ticks(spark, monkeypatch):
    rows = [(i, "A.FR", START + dt.timedelta(minutes=i), Decimal(5 + i % 2), None, None) for i in range(200)]
    sizes = spark.createDataFrame([(i, "A.FR", 1) for i in range(200)], "seq long, instrument_id string, size long")
    kept = []
    monkeypatch.setattr(order_flow, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    assert hourly_order_flow(spark.createDataFrame(rows, QUOTED), sizes, 3).count() == 4
    assert kept and all(df.count() == 4 for df in kept)


@pytest.mark.parametrize("block_rows", [1, 30, 10_000])
def test_outliers_match_a_plain_search(spark, block_rows):
    rows = made_up_ticks(block_rows, ["5"] * 60 + ["5.1"] * 3 + ["9", "0.01"])
    expected = {}
    for row in rows:
        day = [r for r in rows if (r[1], r[3]) == (row[1], row[3])]
        at = day.index(row)
        near = [r[4] for r in day[max(0, at - 25) : at] + day[at + 1 : at + 26]]
        if len(near) >= 10:
            middle = median(near)
            spread = sum(abs(p - middle) for p in near)
            if len(near) * abs(row[4] - middle) > 10 * spread:
                expected[row[0]] = (pytest.approx(float(middle)), pytest.approx(float(spread / len(near))))
    got = outlier_ticks(spark.createDataFrame(rows, TICKS), block_rows).collect()
    assert len(got) == len(expected) > 5
    assert {r.seq: (r.median_price, r.mean_deviation) for r in got} == expected


def test_crossovers_match_a_plain_loop(spark):
    rng = random.Random(5)
    level, rows = 100.0, []
    for seq in range(3000):
        level += rng.choice([-1, 1]) * 0.5 + (0.2 if seq // 400 % 2 else -0.2)
        ts = START + dt.timedelta(minutes=rng.choice([0, 3]) + 4 * seq)
        rows.append((seq, "A.FR", ts, ts.date(), Decimal(str(round(abs(level) + 1, 2)))))
    rows.append((9999, "FLAT.FR", START, START.date(), Decimal(1)))
    closes = {}
    for seq, _, ts, _, price in sorted(rows[:-1], key=lambda r: (r[2], r[0])):
        closes[ts - dt.timedelta(minutes=ts.minute % 5)] = float(price)
    expected, side = [], None
    short = long = next(iter(closes.values()))
    for start, close in closes.items():
        short += (close - short) * 2 / (SHORT + 1)
        long += (close - long) * 2 / (LONG + 1)
        now = side if abs(short - long) <= 1e-9 * abs(long) else "buy" if short > long else "sell"
        if side and now != side:
            expected.append((start, now, close))
        side = now
    got = moving_average_crossovers(spark.createDataFrame(rows, TICKS)).orderBy("window_start").collect()
    assert [(r.window_start, r.signal, float(r.close)) for r in got] == expected and len(expected) > 3


def feed_of(spark, rows):
    """Feed rows from (seq, id, last, trading_date, second of receipt)."""
    return spark.createDataFrame(
        [(s, i, "E", p, "09:00:00.000", d, None, None, "", "EUR", START + dt.timedelta(seconds=t), t) for s, i, p, d, t in rows], FEED_SCHEMA
    )


def test_formats_by_hand(spark):
    feed = feed_of(spark, [(1, "Ab.FR", "172,78", "É 1", 1), (2, "Xy.NL", "172,78", "É 1", 1), (3, "Ab.FR", "100,00", None, 2)])
    got = {(r.field, r.format): tuple(r)[2:] for r in feed_field_formats(feed).collect()}
    assert got[("id", "Aa.AA")] == (3, 2, 2, "Ab.FR")
    assert got[("last", "999,99")] == (3, 2, 2, "100,00")
    assert got[("trading_date", "É 9")] == (2, 1, 1, "É 1") and got[("trading_date", None)] == (1, 0, 1, None)
    assert got[("last_volume", "")] == (3, 1, 2, "") and got[("bid", None)] == (3, 0, 2, None)


def test_repairs_by_hand(spark):
    day = "10-03-2025"
    feed = feed_of(spark, [
        (1, "A.FR", "5", day, 1),  # sound
        (2, " a.fr ", " 5,5 ", "2025-03-10", 1),  # all three faults
        (3, "A.FR", "5,5", day, 1), (3, "A.FR", "5.5", day, 2),  # a sound row came later
        (4, "b.nl", "5", day, 1),  # two known ids match
        (5, "A.FR", "1.000,5", day, 1), (6, "A.FR", "5", "2025-02-31", 1), (7, "C.FR", "5", day, 1),  # can't be read
        (8, "A.FR", "7,5", day, 2), (8, "a.FR", "6", day, 1),  # the first to arrive counts
    ])
    instruments = spark.createDataFrame([("A.FR",), ("B.NL",), ("B.nl",)], "instrument_id string")
    got = repair_feed_rows(feed, instruments).collect()
    assert sorted((r.seq, r.instrument_id, r.price, r.ts.date(), r.repairs) for r in got) == [
        (2, "A.FR", Decimal("5.5"), START.date(), ["id", "price", "date"]), (8, "A.FR", Decimal(6), START.date(), ["id"]),
    ]


def test_outliers_of_the_largest_prices_and_across_cuts(spark):
    """Made-up prices near the type's limits, whose sums exceed 64 bits, over more partitions than neighbours."""
    top, step = Decimal("999999999999.999999"), Decimal("0.000001")
    prices = [top if i % 2 else -top for i in range(60)] + [top - (i % 2) * step for i in range(180)]
    prices[120], prices[180] = top - 7 * step, top - 5 * step
    rows = [(i, "A.FR", START + dt.timedelta(minutes=i), START.date(), price) for i, price in enumerate(prices)]
    expected = set()
    for i, price in enumerate(prices):
        near = prices[max(0, i - 25) : i] + prices[i + 1 : i + 26]
        middle = median(near)
        if len(near) * abs(price - middle) > 10 * sum(abs(p - middle) for p in near):
            expected.add(i)
    ticks = spark.createDataFrame(rows, TICKS)
    assert 120 in expected and 180 not in expected
    for partitions in (1, 3, 60):
        assert {r.seq for r in outlier_ticks(ticks, 50, partitions).collect()} == expected


def test_outlier_job_lands_the_feed_once(spark, tmp_path, monkeypatch):
    feed_of(spark, [(i, "A.FR", "9" if i == 20 else "5", "10-03-2025", i % 60) for i in range(40)]).write.parquet(f"{tmp_path}/tick_feed.parquet")
    landed = []
    monkeypatch.setattr(jobs, "stored", lambda df, name="step": landed.append(name) or stored(df, name))
    assert [r.seq for r in jobs.outlier_ticks(spark, str(tmp_path), f"{tmp_path}/out").collect()] == [20]
    assert landed.count("ticks") == 1
    assert spark.read.parquet(f"{tmp_path}/out").count() == 39
