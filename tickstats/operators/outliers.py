"""Ticks whose price lies far from the ticks around them.

Each tick is compared with its neighbours in its instrument's day.  Ticks are sorted over
range partitions, so that the day of a busy instrument is spread over many tasks, and each
task slides a window over its ticks.  Only ticks beside a cut between two partitions lack
neighbours there; these few are put together and judged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.operators.ingest import TICKS_SQL
from tickstats.session import stored

#: Neighbours on each side, the fewest a verdict needs, and how many mean deviations are too far.
SIDE, LEAST, FAR = 25, 10, 10
BLOCK_ROWS = 10_000

_ORDER = ["instrument_id", "trade_date", "ts", "seq"]
_JUDGED = (
    "instrument_id string, trade_date date, ts timestamp_ntz, seq long, price decimal(18,6), "
    "median_price double, mean_deviation double, waits boolean"
)
_LOW = (1 << 32) - 1


def outlier_ticks(ticks: DataFrame, block_rows: int = BLOCK_ROWS, num_partitions: int | None = None) -> DataFrame:
    """The ticks whose price is more than ten mean deviations from their neighbours' median.

    Neighbours are the 25 ticks before and the 25 after, by ts, then seq, on the same
    instrument and trade date.  Ticks with fewer than ten are never outliers.  The
    comparison is exact.  A task judges ``block_rows`` ticks at once.
    Columns: seq, instrument_id, ts, price, median_price, mean_deviation.
    """
    n = num_partitions or int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A partition's outliers, then the ticks at its ends: those that wait for neighbours and those next to them."""
        first = held = None
        size = 0
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                block = batch.slice(at, block_rows)
                size += len(block)
                if first is None or len(first) < 2 * SIDE:
                    first = _joined(first, block).slice(0, 2 * SIDE)
                held = _joined(held, block)
                yield _outliers(held, SIDE, len(held) - SIDE)
                held = held.slice(max(0, len(held) - 2 * SIDE))
        if size:
            ends = _joined(first, held.slice(max(0, len(held) - (size - len(first)))))
            place = np.arange(len(ends))
            none = pa.nulls(len(ends), pa.float64())
            yield _judged(ends, none, none, pa.array((place < SIDE) | (place >= len(ends) - SIDE)))

    def at_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The outliers among the ticks that waited."""
        ends = _joined(*batches)
        if ends is not None:
            for at in range(0, len(ends), block_rows):
                found = _outliers(ends, at, min(at + block_rows, len(ends)))
                yield found.filter(found.column("waits"))

    placed = ticks.select(*_ORDER, "price").repartitionByRange(n, *_ORDER).sortWithinPartitions(*_ORDER)
    judged = stored(placed.mapInArrow(inside, _JUDGED), "judged")
    # At most four times SIDE ticks per partition.
    ends = judged.filter("waits IS NOT NULL").repartition(1).sortWithinPartitions(*_ORDER)
    found = judged.filter("waits IS NULL").unionByName(ends.mapInArrow(at_cuts, _JUDGED))
    return found.select("seq", "instrument_id", "ts", "price", "median_price", "mean_deviation")


def _joined(*batches: pa.RecordBatch | None) -> pa.RecordBatch | None:
    some = [batch for batch in batches if batch is not None]
    return pa.concat_batches(some) if some else None


def _judged(ticks: pa.RecordBatch, medians: pa.Array, deviations: pa.Array, waits: pa.Array) -> pa.RecordBatch:
    names = [field.split()[0] for field in _JUDGED.split(", ")]
    return pa.RecordBatch.from_arrays([*ticks.columns[:5], medians, deviations, waits], names)


def _outliers(ticks: pa.RecordBatch, start: int, stop: int) -> pa.RecordBatch:
    """The outliers from ``start`` to ``stop`` among sorted ticks; sums are kept in two halves, as 64 bits don't hold them."""
    before = min(start, SIDE)
    near = ticks.slice(start - before, max(0, stop - start) + before + SIDE)
    here = slice(before, before + max(0, stop - start))
    days = near.column(0).dictionary_encode("encode").indices.to_numpy().astype(np.int64) << 32
    days |= near.column(1).cast(pa.int32()).to_numpy(zero_copy_only=False).astype(np.int64) & _LOW
    prices = _millionths(near.column(4))

    others = np.delete(np.arange(2 * SIDE + 1), SIDE)
    same = sliding_window_view(np.pad(days, SIDE, constant_values=-1), 2 * SIDE + 1)[here][:, others] == days[here, None]
    around = sliding_window_view(np.pad(prices, SIDE), 2 * SIDE + 1)[here][:, others]
    around = np.where(same, around, np.iinfo(np.int64).max)
    around.sort(axis=1)
    n = np.count_nonzero(same, axis=1)
    row = np.arange(len(n))
    twice_median = around[row, (n - 1) // 2] + around[row, np.minimum(n // 2, 2 * SIDE - 1)]
    distances = np.where(np.arange(2 * SIDE) < n[:, None], np.abs(2 * around - twice_median[:, None]), 0)
    high, low = (distances >> 32).sum(axis=1), (distances & _LOW).sum(axis=1)
    own = np.abs(2 * prices[here] - twice_median)
    own_high, own_low = _carried(n * (own >> 32), n * (own & _LOW))
    far_high, far_low = _carried(FAR * high, FAR * low)
    far = np.flatnonzero((n >= LEAST) & ((own_high > far_high) | (own_high == far_high) & (own_low > far_low)))

    medians = [m / 2_000_000 for m in twice_median[far].tolist()]
    sums = zip(high[far].tolist(), low[far].tolist(), n[far].tolist(), strict=True)
    deviations = [((h << 32) + rest) // 2 / 1_000_000 / count for h, rest, count in sums]
    found = near.take(pa.array(far + before))
    waits = found.column("waits") if "waits" in found.schema.names else pa.nulls(len(far), pa.bool_())
    return _judged(found, pa.array(medians, pa.float64()), pa.array(deviations, pa.float64()), waits)


def _millionths(prices: pa.Array) -> np.ndarray:
    """Prices in millionths: the lower half of each 128-bit number, which 18 digits never exceed."""
    return np.frombuffer(prices.buffers()[1], np.int64)[::2][prices.offset : prices.offset + len(prices)]


def _carried(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return high + (low >> 32), low & _LOW


# DuckDB SQL over a view ``tick_feed`` that states which ticks are outliers.
OUTLIER_TICKS_SQL = TICKS_SQL + f"""
, listed AS (
  SELECT seq, instrument_id, ts, price, CAST(price * 1000000 AS HUGEINT) AS p,
         list_sort(list(CAST(price * 1000000 AS HUGEINT)) OVER (
           PARTITION BY instrument_id, trade_date ORDER BY ts, seq
           ROWS BETWEEN {SIDE} PRECEDING AND {SIDE} FOLLOWING EXCLUDE CURRENT ROW)) AS near
  FROM ticks
), measured AS (
  SELECT *, len(near) AS n, near[(len(near) + 1) // 2] + near[len(near) // 2 + 1] AS middle FROM listed
), judged AS (
  SELECT *, list_sum(list_transform(near, lambda x: abs(2 * x - middle))) AS spread FROM measured WHERE n >= {LEAST}
)
SELECT seq, instrument_id, ts, price, middle / 2e6 AS median_price, spread / 2e6 / n AS mean_deviation
FROM judged WHERE n * abs(2 * p - middle) > {FAR} * spread
"""
