"""Source mixing: budgets, knapsack and whole mixes; the texts are made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from tickstats.llm.mixing import fill_budget, knapsack, mix_sources, mixture_report, share_budget

SCHEMA = "doc_id bigint, text string, source string, size string"


def test_budget_is_shared_by_weight_up_to_the_cap():
    shares = share_budget({"b": 100, "a": 100, None: 100, "c": 10}, (5, 2, 1), 1.5, 2)
    unit = (1.5 * 310 - 20) / 12
    assert shares == pytest.approx({"a": 5 * unit, "b": 2 * unit, "c": 20, None: 5 * unit})
    assert share_budget({}, (5, 2, 1), 1.5, 2) == {}
    assert share_budget({"a": 0}, (5,), 1.5, 2) == {"a": 0.0}


def test_knapsack_finds_the_best_sum_below_the_budget():
    rng = random.Random(5)
    for _ in range(60):
        lengths = np.array(rng.sample(range(0, 30), 4))
        counts = np.array([rng.randrange(4) for _ in lengths])
        budget = rng.randrange(60)
        sums = {sum(k * n for k, n in zip(pick, lengths, strict=True)) for pick in itertools.product(*(range(c + 1) for c in counts))}
        chosen = knapsack(lengths, counts, budget)
        assert (chosen <= counts).all() and (chosen >= 0).all()
        assert (chosen * lengths).sum() == max(s for s in sums if s <= budget)


def test_budget_is_met_over_many_lengths():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(rng.integers(0, 3000, 2000), return_counts=True)
    for budget in (0, 1, 5000, 999_999, int((lengths * counts).sum())):
        taken = fill_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert 0 <= budget - (taken * lengths).sum() <= 1


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(1)
    sources = ["a", "b", "c", "d", "", None]
    rows = [(i, "w " * rng.randrange(40), rng.choice(sources[:2] * 5 + sources), "x") for i in range(900)]
    rows += [(1000 + i, "same text", "a", "x") for i in range(500)] + [(None, None, None, "x"), (3000, "w " * 200_000, "b", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixture_report(docs).collect()
    assert len(got) == len(rows)
    by_id = {r[0]: len((r[1] or "").split()) for r in rows}
    words, taken, target = {}, {}, {}
    names = {r[0]: r[2] for r in rows}
    for r in got:
        assert r["size"] == by_id[r.doc_id] and r.taken in (0, r["size"], 2 * r["size"])
        source = names[r.doc_id]
        words[source] = words.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
    assert target == pytest.approx(share_budget(words, (5, 2, 1), 1.5, 2))
    assert all(abs(taken[s] - target[s]) <= 2 for s in words if s != "b")
    assert taken["b"] <= target["b"] + 1
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(taken.values())


def test_reruns_take_the_same_documents(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7), "ab"[i % 2], "x") for i in range(300)], SCHEMA)
    first = {r.doc_id: r.taken for r in mixture_report(docs).collect()}
    assert first == {r.doc_id: r.taken for r in mixture_report(docs.repartition(5)).collect()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixture_report(docs).count() == 0 == mix_sources(docs).count()


def test_the_mix_is_the_same_for_every_partitioning(spark):
    # Made-up texts of 300 different lengths in two sources.
    rows = [(i, "word " * (1 + i * 7 % 300), "ab"[i % 3 == 0]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    before, results = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for shuffles, parts in ((2, 1), (7, 5), (13, 30)):
            spark.conf.set("spark.sql.shuffle.partitions", shuffles)
            results.append(sorted(map(tuple, mixture_report(docs.repartition(parts)).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
