"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions and labels every position
with language probabilities; a document's probabilities are the mean over all
its positions.  Letters are folded to lower case, and what is not a letter
separates words.  Since the state starts anew at each word, a Python worker
labels a word once and reuses the result wherever the word recurs.

Training runs in numpy, by backpropagation through time, on all words of a sample of
labelled documents, about ``DOCS_PER_LANGUAGE`` for each language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.quality_model import HELD_OUT_FOLD, fold
from tickstats.llm.workers import built_once

HIDDEN = 24
#: Longer words, as in scripts without spaces, are read in pieces of whole characters.
SEGMENT_BYTES = 24
DOCS_PER_LANGUAGE = 400
STEPS, BATCH, LEARNING_RATE, SEED = 400, 256, 0.01, 3
WORDS_KEPT = 600_000
UNDETERMINED = "und"

#: Bytes to word bytes: lower-case letters and all non-ASCII bytes stay, the rest separates words.
FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b >= 128 else 32 for b in range(256))


def segments(text: bytes) -> list[bytes]:
    """The words of a text, those longer than SEGMENT_BYTES in pieces."""
    words = text.translate(FOLDED).split()
    if max(map(len, words), default=0) <= SEGMENT_BYTES:
        return words
    return [piece for word in words for piece in pieces(word)]


def pieces(word: bytes) -> Iterator[bytes]:
    """The word in pieces of at most SEGMENT_BYTES that never end inside a character."""
    start = 0
    while start < len(word):
        stop = start + SEGMENT_BYTES
        while stop < len(word) and word[stop] & 0xC0 == 0x80:
            stop -= 1
        yield word[start:stop]
        start = stop


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by (position, word) and 1.0 where a word has that position."""
    width = max(map(len, words))
    codes = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width).T
    return codes.astype(np.intp), (codes > 0).astype(np.float32)[..., None]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class BidirectionalGru:
    """One gated recurrent layer each way and a softmax over languages at every position."""

    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(SEED)
        self.languages = languages

        def weights(*shape):
            return rng.normal(0, shape[-2] ** -0.5 if shape[-2] < 256 else 0.3, shape).astype(np.float32)

        # Columns of the three gates side by side: update, reset, candidate.
        self.parameters = {
            "in0": weights(256, 3 * HIDDEN), "state0": weights(HIDDEN, 3 * HIDDEN),
            "in1": weights(256, 3 * HIDDEN), "state1": weights(HIDDEN, 3 * HIDDEN),
            "out": weights(2 * HIDDEN, len(languages)), "bias": np.zeros((1, len(languages)), np.float32),
        }

    def _read(self, codes, mask, way: int, trace: list | None = None) -> np.ndarray:
        """The state after every position, reading forwards (0) or backwards (1)."""
        enter, recur = self.parameters[f"in{way}"], self.parameters[f"state{way}"]
        state = np.zeros((codes.shape[1], HIDDEN), np.float32)
        states = np.empty((*codes.shape, HIDDEN), np.float32)
        for t in range(len(codes))[:: -1 if way else 1]:
            given, kept = enter[codes[t]], state @ recur
            gates = sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((t, state, update, reset, fresh, kept[:, 2 * HIDDEN :]))
            state = state + mask[t] * (1 - update) * (fresh - state)
            states[t] = state
        return states

    def label(self, codes, mask, traces=(None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at every position, and the states behind them."""
        states = np.concatenate([self._read(codes, mask, way, traces[way]) for way in (0, 1)], axis=2)
        scores = states @ self.parameters["out"] + self.parameters["bias"]
        odds = np.exp(scores - scores.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), states

    def gradients(self, codes, mask, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross entropy over positions, by backpropagation through time."""
        traces: tuple[list, list] = ([], [])
        error, states = self.label(codes, mask, traces)
        error[:, np.arange(len(targets)), targets] -= 1
        error *= mask / mask.sum()
        found = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        found["out"] = np.einsum("tbh,tbl->hl", states, error)
        found["bias"] = error.sum(axis=(0, 1))[None]
        from_out = error @ self.parameters["out"].T
        for way in (0, 1):
            recur = self.parameters[f"state{way}"]
            carried = np.zeros((codes.shape[1], HIDDEN), np.float32)
            for t, state, update, reset, fresh, kept in reversed(traces[way]):
                carried = carried + from_out[t, :, way * HIDDEN : (way + 1) * HIDDEN]
                moved = carried * mask[t]
                to_fresh = moved * (1 - update) * (1 - fresh**2)
                to_update = moved * (state - fresh) * update * (1 - update)
                to_reset = to_fresh * kept * reset * (1 - reset)
                to_kept = np.hstack([to_update, to_reset, to_fresh * reset])
                found[f"state{way}"] += state.T @ to_kept
                np.add.at(found[f"in{way}"], codes[t], np.hstack([to_update, to_reset, to_fresh]))
                carried = carried - moved * (1 - update) + to_kept @ recur.T
        return found

    def train(self, words: list[bytes], targets: np.ndarray, counts: np.ndarray) -> None:
        """Adam steps over random batches of words.

        Every language is drawn equally often, and its words as often as they occur.
        """
        rng = np.random.default_rng(SEED)
        odds = np.cumsum(counts / np.bincount(targets, counts)[targets])
        mean = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        square = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        for step in range(1, STEPS + 1):
            picked = np.searchsorted(odds, rng.random(BATCH) * odds[-1], "right")
            for k, g in self.gradients(*padded([words[i] for i in picked]), targets[picked]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step_size = LEARNING_RATE * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                self.parameters[k] -= step_size * mean[k] / (np.sqrt(square[k]) + 1e-8)


class WordLabels(dict):
    """Row numbers by word, and per row the word's summed position probabilities and length."""

    def __init__(self, network: BidirectionalGru):
        super().__init__()
        self.network = network
        self.rows = np.zeros((0, len(network.languages) + 1), np.float32)

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def pooled(self, texts: Iterable[bytes]) -> np.ndarray:
        """Mean language probabilities of each text (zero without a word)."""
        if len(self) > WORDS_KEPT:
            self.clear()
            self.rows = self.rows[:0]
        numbers = [np.fromiter(map(self.__getitem__, segments(text)), np.intp) for text in texts]
        self._label_new()
        sums = np.array([self.rows[n].sum(axis=0, dtype=float) for n in numbers])
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1)

    def _label_new(self) -> None:
        known, words = len(self.rows), list(self)
        fresh = sorted(range(known, len(words)), key=lambda i: len(words[i]))
        rows = np.zeros((len(fresh), self.rows.shape[1]), np.float32)
        for start in range(0, len(fresh), 2048):
            part = fresh[start : start + 2048]
            codes, mask = padded([words[i] for i in part])
            probabilities, _ = self.network.label(codes, mask)
            rows[np.array(part) - known] = np.hstack([(probabilities * mask).sum(axis=0), mask.sum(axis=0)])
        self.rows = np.vstack([self.rows, rows])


def word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language's texts hold each word."""
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            counts.update((lang, word) for word in segments(text.as_py()))
        langs, words = zip(*counts, strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(counts.values(), pa.int64())], ["lang", "word", "n"]
        )


def train_network(docs: DataFrame) -> BidirectionalGru | None:
    """A network trained on a sample of ``docs`` (text, lang); None without any labelled word."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    documents = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, DOCS_PER_LANGUAGE / n) for lang, n in documents.items()}
    sample = labelled.sampleBy("lang", shares, SEED).select("lang", F.col("text").cast("binary").alias("text"))
    counted = sample.mapInArrow(word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rows = sorted((r.lang, bytes(r.word), r.n) for r in counted.toLocalIterator())
    if not rows:
        return None
    langs, words, counts = zip(*rows, strict=True)
    languages = sorted(documents)
    number = {lang: i for i, lang in enumerate(languages)}
    network = BidirectionalGru(languages)
    network.train(list(words), np.array([number[lang] for lang in langs]), np.array(counts, float))
    return network


def identify_languages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred and score.

    The network learns from the non-null languages outside the held-out fold and
    predicts one of them.  Null texts and texts without a letter get ``und`` and
    score 0, as does every text when nothing can be learnt.
    """
    network = train_network(docs.filter(fold(F.col("doc_id")) != HELD_OUT_FOLD))
    rows = docs.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "text")
    if network is None:
        return rows.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        labels = built_once(shared, WordLabels)
        pooled = np.vstack(
            [labels.pooled(t.as_py() or b"" for t in texts.slice(i, 500)) for i in range(0, len(texts), 500)]
        )
        names = [labels.network.languages[i] for i in pooled.argmax(axis=1)]
        return pa.StructArray.from_arrays([pa.array(names), pa.array(pooled.max(axis=1))], ["lang", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = rows.select("doc_id", "held_out", lettered.alias("lettered"), identify(F.col("text").cast("binary")).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("lettered"), F.col("found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.least("found.score", F.lit(1.0))).otherwise(0.0).alias("score"),
    )
