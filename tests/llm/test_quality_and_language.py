"""Rules against a brute-force version, learnt models by held-out accuracy, and shards by balance."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest

from tickstats.llm import language_id, quality_model, quality_rules, queries, sharding
from tickstats.session import fresh_output_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, words string"
# Made-up texts with odd spacing, repeats and symbols.
ODD = [
    None, "", " \n\t", "one", "a b c a b c", "x x x x x", "line one\nline one\n \nline two\nline one", "# $ % é|é <b> *",
    "the cat sat on the mat and " * 30, " ".join(f"the w{i}" for i in range(60)), "a b c d a b c e " * 9_000, " x  y",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", None, "clash", "clash") for i, t in enumerate(ODD)] + [(None, "again", None, "s", "", "")] * 2
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_match_brute_force(spark, odd, data_dir):
    docs = queries.documents(spark, data_dir).select("doc_id", "text")
    rows = quality_rules.quality_rule_report(odd.select("doc_id", "text").union(docs.selectExpr("doc_id + 1000", "text"))).collect()
    texts = dict(enumerate(ODD)) | {r.doc_id + 1000: r.text for r in docs.collect()} | {None: "again"}
    assert len(rows) == len(texts) + 1
    for r in rows:
        counts = brute_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_rules_keep_good_documents_and_drop_bad_ones(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    judged = queries.quality_rule_verdicts(spark, data_dir).filter("NOT base_failed").join(labels, "doc_id").collect()
    assert all(r.kept == (r.quality == 1) for r in judged) and len(judged) > 100


def test_quality_scores_agree_with_held_out_labels(spark, data_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    rows = [r for r in queries.quality_scores(spark, data_dir).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows) > 0.9


def test_languages_agree_with_held_out_documents(spark, data_dir):
    known = {r.doc_id: r.lang for r in queries.documents(spark, data_dir).collect()}
    rows = [r for r in queries.languages(spark, data_dir).collect() if r.held_out]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) / len(rows) > 0.95


def test_odd_rows_get_defined_results(spark, odd):
    labels = spark.createDataFrame([(8, 1), (4, 0), (4, 1), (None, 1), (77, 0), (9, None)], "doc_id bigint, quality int")
    scores = quality_model.quality_scores(odd, labels).collect()
    assert len(scores) == len(ODD) + 2 and all(0 <= r.score <= 1 for r in scores)
    assert quality_model.keep_good(odd, labels).columns == odd.columns
    found = {r.doc_id: r for r in language_id.identify_languages(odd).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 8)] == ["und", "und", "und", "en"]
    for empty in (quality_model.quality_scores(odd.limit(0), labels), language_id.identify_languages(odd.limit(0))):
        assert empty.count() == 0


def test_shards_are_balanced_and_slots_gapless(spark, odd, data_dir):
    stored = fresh_output_dir(spark, "shards")
    queries.document_shards(spark, data_dir).write.parquet(stored)
    rows = spark.read.parquet(stored).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 2 * max(r.size for r in rows)
    assert sharding.shard_documents(odd, target_bytes=10_000).count() == len(ODD) + 2
    assert sharding.shard_documents(odd.limit(0), shards=4).count() == 0


def test_one_text_that_holds_most_rows_is_spread(spark):
    docs = spark.createDataFrame([(i, "same text", "en", "s", "", "") for i in range(1_000)], SCHEMA)
    counts = [r["count"] for r in sharding.shard_documents(docs, shards=8).groupBy("shard").count().collect()]
    assert len(counts) == 8 and max(counts) - min(counts) <= 10


def test_long_words_are_cut_between_characters():
    word = "a" + "漢字" * 40 + "é😀" * 30
    parts = list(language_id.pieces(word.encode()))
    assert "".join(part.decode() for part in parts) == word and max(map(len, parts)) <= language_id.SEGMENT_BYTES


def test_network_gradients_match_numerical_ones():
    network = language_id.BidirectionalGru(["de", "en", "fr"])
    network.parameters = {k: v.astype(float) for k, v in network.parameters.items()}
    codes, mask = language_id.padded([b"the", b"stra", b"o"])
    targets = np.array([1, 0, 2])

    def loss():
        odds, _ = network.label(codes, mask)
        return -(np.log(odds[:, np.arange(3), targets]) * mask[..., 0]).sum() / mask.sum()

    found = network.gradients(codes, mask, targets)
    for name, at in [("in0", (ord("t"), 5)), ("in1", (ord("a"), 40)), ("state0", (3, 30)), ("state1", (2, 60)), ("out", (30, 1)), ("bias", (0, 2))]:
        weights, step = network.parameters[name], 1e-3
        weights[at] += step
        up = loss()
        weights[at] -= 2 * step
        slope = (up - loss()) / (2 * step)
        weights[at] += step
        assert found[name][at] == pytest.approx(slope, rel=2e-2, abs=2e-5)


def test_labels_outside_the_calibration_fold_still_calibrate(spark):
    good, bad = "the cat sat on the mat and looked at a bird " * 9, "## $$ %% 12 || " * 30
    docs = spark.createDataFrame([(i, good if i % 2 else bad) for i in range(400)], "doc_id bigint, text string")
    folds = docs.withColumn("fold", quality_model.fold(docs.doc_id))
    labels = folds.filter(f"fold NOT IN ({quality_model.CALIBRATION_FOLD}, {quality_model.HELD_OUT_FOLD})").selectExpr("doc_id", "doc_id % 2 AS quality")
    assert {r.doc_id for r in quality_model.keep_good(docs, labels).collect()} == set(range(1, 400, 2))
    assert quality_model.keep_good(docs, labels.limit(0)).count() == 400
