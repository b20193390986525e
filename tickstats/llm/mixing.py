"""Mixing sources to target weights by subset-sum budget fitting.

Every source gets a budget in words.  A source whose budget is at least its size
is taken whole (twice, at twice its size); what remains of the budget is filled
with whole documents:

1. Documents are counted by exact length, per source.
2. An even share of every length is set aside, just below the budget.
3. A bounded knapsack over the lengths still available fills the rest.
4. Of each length, the documents with the lowest seeded hash are taken, up to the
   hash of the last one: a threshold per (source, length), found by distributed
   ranking, so a length that very many documents share isn't gathered anywhere.

Only the source totals reach the driver, one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.operators.positions import running_position
from tickstats.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SEED = 11
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2


def share_budget(sizes: dict[str | None, int], weights: Sequence[float], share: float, repeats: int) -> dict[str | None, float]:
    """Words per source: ``share`` of all words by weight, none above ``repeats`` times its size.

    Sources in code-point order, null last, take the weights in turn.  What a
    capped source cannot take is shared again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = share * sum(sizes.values()), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit >= repeats * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in open_sources}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_sources -= full
    return targets


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget`` from below."""
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = np.diff(np.floor(np.cumsum(counts) * (budget / total)), prepend=0).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left >= 0:
            break
        back = min(int(taken[i]), -(left // int(lengths[i])))
        taken[i] -= back
        left += back * int(lengths[i])
    return taken + knapsack(lengths, counts - taken, left)


def knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack by dynamic programming over reachable sums, kept as the bits of one integer.

    Counts are split into powers of two.  Each step notes the sums that it made
    reachable first, which is enough to trace the best sum back to its parts.
    """
    reachable, within, steps = 1, (1 << budget + 1) - 1, []
    for i in np.argsort(-lengths, kind="stable"):
        length, rest, part = int(lengths[i]), int(counts[i]), 1
        while rest > 0 and length * part <= budget and not reachable >> budget:
            part = min(part, rest)
            new = reachable << length * part & within & ~reachable
            if new:
                steps.append((new, i, part))
                reachable |= new
            rest -= part
            part *= 2
    chosen, at = np.zeros_like(counts), reachable.bit_length() - 1
    for new, i, part in reversed(steps):
        if new >> at & 1:
            chosen[i] += part
            at -= int(lengths[i]) * part
    return chosen


def _source_key(source: Column) -> Column:
    """Text that is never null and differs for every source, null included."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    """Source key, words and seeded hash of each row."""
    return docs.select(
        *more,
        _source_key(F.col("source")).alias("source_key"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(SEED), "doc_id", "text").alias("place"),
    )


def mixing_plan(sized: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Per source and length: source_size, target, ``copies`` of every document, and ``last_place``,
    the highest hash that gets one copy more (null: none does)."""
    totals = {r.source_key: r.words for r in sized.groupBy("source_key").agg(F.sum("size").alias("words")).collect()}
    names = {key: key[1:] if key else None for key in totals}
    targets = share_budget({names[k]: words for k, words in totals.items()}, weights, share, repeats)

    def choose(key: tuple[Any, ...], lengths: pa.Table) -> pa.Table:
        # Lengths arrive in any order, and the fill depends on it.
        lengths = lengths.sort_by("size")
        source, n = key[0].as_py(), len(lengths)
        total, target = totals[source], targets[names[source]]
        copies = int(target // total) if total else 0
        extra = fill_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), round(target - copies * total))
        return pa.table({
            "source_key": pa.array([source] * n, pa.string()),
            "size": lengths["size"],
            "source_size": pa.array([total] * n, pa.int64()),
            "target": pa.array([target] * n, pa.float64()),
            "copies": pa.array([copies] * n, pa.int32()),
            "extra": pa.array(extra, pa.int64()),
        })

    lengths = sized.groupBy("source_key", "size").agg(F.count("*").alias("n"))
    plan = cut_lineage(
        lengths.groupBy("source_key").applyInArrow(
            choose, "source_key string, size long, source_size long, target double, copies int, extra long"
        )
    )
    ranked = running_position(sized, ["source_key", "size"], [F.col("place")], out_col="position")
    last = ranked.join(plan.filter("extra > 0").select("source_key", "size", "extra"), ["source_key", "size"]).filter(
        "position = extra"
    )
    return cut_lineage(
        plan.drop("extra").join(
            last.select("source_key", "size", F.col("place").alias("last_place")), ["source_key", "size"], "left"
        )
    )


def _copies(row: DataFrame) -> Column:
    return row["copies"] + F.coalesce(row["place"] <= row["last_place"], F.lit(False)).cast("int")


def mixture_report(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, repeats: int = MOST_REPEATS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target and taken words.

    A null text has no words; a null source is a source of its own, apart from
    an empty name.  Fully repeated rows are taken or left together.
    """
    sized = cut_lineage(_sized(docs, F.col("doc_id")))
    mixed = sized.join(mixing_plan(sized, weights, share, repeats), ["source_key", "size"])
    return mixed.select("doc_id", "size", "source_size", "target", (_copies(mixed) * F.col("size")).alias("taken"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, repeats: int = MOST_REPEATS
) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, all columns, each as often as the mix takes it."""
    plan = mixing_plan(cut_lineage(_sized(docs)), weights, share, repeats)
    mixed = _sized(docs, F.struct(*docs.columns).alias("row")).join(plan, ["source_key", "size"])
    times = mixed.select("row", _copies(mixed).alias("times")).filter("times > 0")
    return times.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")
