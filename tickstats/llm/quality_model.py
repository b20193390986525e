"""Document quality scores from a Gaussian kernel over text statistics.

1. Every text becomes a short vector of statistics (lengths, symbols, repeats, lines).
2. Random Fourier features approximate a Gaussian kernel over the standardised
   statistics, so a linear ridge fit on them is a kernel fit.
3. Each partition adds up its share of the normal equations; only the sums are
   solved, so the fit reads all labelled rows and its memory doesn't grow with them.
4. Isotonic regression on a fold the fit has not seen turns fitted values into
   probabilities.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
N_STATISTICS = 16
N_FEATURES = 256
BANDWIDTH = 5.0
RIDGE = 1e-3
SEED = 17
SCORE_BINS = 1_000
#: A document counts as good from this score on.
GOOD_SCORE = 0.7
HELD_OUT_FOLD, CALIBRATION_FOLD = 2, 1


def text_statistics(text: bytes) -> list[float]:
    """The statistics of one whole text; all zero when it has no word."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * N_STATISTICS
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    repeats = sum(map(operator.eq, words, words[1:]))
    pipes = text.count(b"|")
    stops, commas = text.count(b"."), text.count(b",")
    letters = len(text.translate(None, b" \n\t\r.,|#*$%&<>0123456789"))
    digits = len(text) - len(text.translate(None, b"0123456789"))
    short = sum(map((4).__gt__, map(len, words)))
    return [
        math.log1p(n), letters / n, symbols / n, math.log1p(symbols), pipes / n, math.log1p(pipes),
        repeats / n, math.log1p(repeats), len(set(words)) / n, short / n, stops / n, commas / n,
        math.log1p(digits), len(set(lines)) / len(lines), math.log1p(n / len(lines)), math.log1p(max(map(len, words))),
    ]


def statistics_of(texts: Iterable[pa.Scalar]) -> np.ndarray:
    return np.array([text_statistics(t.as_py() or b"") for t in texts], float).reshape(-1, N_STATISTICS)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``statistics`` (array<double>); a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = statistics_of(texts)
        ends = pa.array(range(0, rows.size + 1, N_STATISTICS), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))

    return docs.withColumn("statistics", measure(F.col(text_col).cast("binary")))


def fold(doc_id: Column) -> Column:
    """0 to 3 from the checksum of the doc_id as text (null: 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4, F.lit(0))


def partition_sums(rows: DataFrame, add_up: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows (statistics, label) of a vector of ``size`` numbers.

    ``add_up`` maps a batch to its vector.  Partitions are summed first, then in
    a few tasks, and the driver adds up one vector from each of these.
    """

    def total(vectors: Iterable[np.ndarray]):
        out = np.zeros(size)
        for vector in vectors:
            out += vector
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["total"])

    def sum_rows(batches):
        yield from total(
            add_up(b.column(0).flatten().to_numpy().reshape(-1, N_STATISTICS), b.column(1).to_numpy()) for b in batches
        )

    def sum_totals(batches):
        yield from total(np.frombuffer(v.as_py()) for b in batches for v in b.column(0))

    sums = rows.select("statistics", "label").mapInArrow(sum_rows, "total binary")
    return sum(
        (np.frombuffer(r.total) for r in sums.repartition(8).mapInArrow(sum_totals, "total binary").toLocalIterator()),
        np.zeros(size),
    )


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The non-decreasing rates closest to ``positives / counts``, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for count, positive in zip(counts, positives, strict=True):
        pools.append([positive, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(bins), positive / count) for positive, count, bins in pools])


@dataclass
class QualityModel:
    """Standardisation, Fourier features, ridge weights and calibrated rates by score bin."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray | None = None
    rates: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        directions = rng.normal(0, 1 / BANDWIDTH, (N_STATISTICS, N_FEATURES))
        phases = rng.uniform(0, 2 * np.pi, N_FEATURES)
        scaled = np.clip((statistics - self.center) / self.scale, -8, 8)
        waves = np.cos(scaled @ directions + phases) * math.sqrt(2 / N_FEATURES)
        return np.hstack([waves, np.ones((len(waves), 1))])

    def bins(self, statistics: np.ndarray) -> np.ndarray:
        """The fitted values, cut into SCORE_BINS equal steps from -0.5 to 1.5."""
        fitted = self.features(statistics) @ self.weights
        return np.clip((fitted + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(int)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        return np.interp(self.bins(statistics), self.knots, self.rates)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit on all rows of ``labelled``: statistics, label (0 or 1) and fold.

    The calibration fold is left out of the ridge fit; where it has no labels, the
    scores are calibrated on the rows of the fit.  Without a single labelled row every
    score is 0.5.
    """
    learn = labelled.filter(F.col("fold") != CALIBRATION_FOLD)
    width = N_FEATURES + 1
    moments = partition_sums(learn, lambda x, _: np.r_[len(x), x.sum(0), (x * x).sum(0)], 1 + 2 * N_STATISTICS)
    count = max(1.0, moments[0])
    center = moments[1 : 1 + N_STATISTICS] / count
    spread = np.sqrt(np.maximum(moments[1 + N_STATISTICS :] / count - center**2, 0))
    model = QualityModel(center, np.where(spread > 1e-9, spread, 1.0), np.zeros(width))

    def normal_equations(statistics, labels):
        z = model.features(statistics)
        return np.r_[(z.T @ z).ravel(), z.T @ labels]

    sums = partition_sums(learn, normal_equations, width * width + width)
    gram = sums[: width * width].reshape(width, width) + RIDGE * count / width * np.eye(width)
    model.weights = np.linalg.solve(gram, sums[width * width :])

    def binned(statistics, labels):
        at = model.bins(statistics)
        return np.r_[np.bincount(at, minlength=SCORE_BINS), np.bincount(at, labels, SCORE_BINS)]

    binned_labels = partition_sums(labelled.filter(F.col("fold") == CALIBRATION_FOLD), binned, 2 * SCORE_BINS)
    if not binned_labels.any():
        binned_labels = partition_sums(learn, binned, 2 * SCORE_BINS)
    counts, positives = binned_labels.reshape(2, SCORE_BINS)
    seen = np.flatnonzero(counts)
    model.knots = seen if len(seen) else np.array([0])
    model.rates = isotonic(counts[seen], positives[seen]) if len(seen) else np.array([0.5])
    return model


def labelled_statistics(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """statistics, label and fold of the documents to learn from.

    Rows of the held-out fold, null labels and doc_ids without a document are
    left out; a document labelled more than once counts once for each label.
    """
    labels = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    rows = measured.select("doc_id", "statistics").join(labels, "doc_id").withColumn("fold", fold(F.col("doc_id")))
    return cut_lineage(rows.filter(F.col("fold") != HELD_OUT_FOLD).select("statistics", "label", "fold"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score and predicted.

    Labels are learnt only outside the held-out fold.  Null and empty texts get
    the score of a text without words; other columns are ignored.
    """
    measured = cut_lineage(with_statistics(docs.select("doc_id", "text")).drop("text"))
    model = fit(labelled_statistics(measured, labels))

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, N_STATISTICS)))

    return measured.withColumn("score", score("statistics")).select(
        "doc_id",
        (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least ``GOOD_SCORE``.

    Without any label to learn from, nothing tells good from bad and every row stays.
    """
    labelled = labelled_statistics(with_statistics(docs.select("doc_id", "text")), labels)
    if labelled.isEmpty():
        return docs
    model = fit(labelled)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics_of(texts)) >= GOOD_SCORE)

    return docs.filter(good(F.col("text").cast("binary")))
