"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into pieces.  Where a token of A and a token of B
end at the same byte, a group closes; every A token of a group is linked to every B
token of it.  Finding the shared ends is a merge of two sorted lists.  The ends of
many documents are laid end to end and the merge path is cut by evenly spaced
diagonals: a binary search on each diagonal finds where it crosses the path.  The
pieces between them hold equally many ends, however long the documents are, and are
merged independently.  Each yields the shared ends it finds, and a group that crosses
pieces closes at the first shared end of a later one.

How many documents link two ids is known only after all texts are aligned.  Documents
are therefore kept in chunks.  A chunk stores its distinct id pairs once and each
document's links as numbers into that list; corpus-wide counts are summed per pair and
go back to the chunks, so links are never shuffled one by one.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstats.llm.token_shards import WordEncoder
from tickstats.llm.workers import built_once
from tickstats.session import fresh_output_dir

PIECES_FILE = "piece_bpe_32k.model"
#: How the piece vocabulary writes a space.
BLANK = "▁"
#: Ends merged at once, links laid out at once, and links after which a chunk of documents is closed.
PATH_PIECE, LINKS_AT_ONCE, CHUNK_LINKS = 1 << 16, 1 << 21, 1 << 22
DOCS_AT_ONCE = 500
WORDS_KEPT = 300_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = (
    "chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "links binary, pairs array<bigint>, docs array<bigint>"
)


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The piece tokenizer's model, by default from the folder TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()


def byte_of_letter() -> dict[str, int]:
    """The letter for each byte in a byte-level vocabulary: printable bytes stand for themselves, others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class PieceEncoder:
    """Encodes texts with a ``sentencepiece`` model, each recurring word once.

    No piece holds a space after another character, so a text may be cut before
    each space that stands alone between words; other texts are encoded whole.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        whole = [t for t in texts if "  " in t or BLANK in t or t[:1] == " " or t[-1:] == " "]
        apart = dict(zip(whole, self._encode(whole), strict=True))
        parts = [[] if t in apart else t.split(" ") for t in texts]
        new = list(set().union(*parts).difference(self.words))
        self.words.update(zip(new, self._encode(new), strict=True))
        return [apart.get(t) or b"".join(map(self.words.__getitem__, p)) for t, p in zip(texts, parts, strict=True)]

    def token_bytes(self) -> list[bytes]:
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        return [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)
        ]


def path_cuts(a: np.ndarray, b: np.ndarray, piece: int) -> list[tuple[int, int]]:
    """How much of the sorted ``a`` and ``b`` lies before each diagonal of their merge path, first and last included.

    Of equal ends, that of ``a`` comes first; a cut between the two moves behind both.
    """
    diagonals = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        before = a[middle] <= b[diagonals[open_] - middle - 1]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    other = diagonals - low
    split = (low > 0) & (other < len(b))
    other[split] += a[low[split] - 1] == b[other[split]]
    return [*zip(low.tolist(), other.tolist(), strict=True), (len(a), len(b))]


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PATH_PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both hold, piece by piece along the merge path."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for (a0, b0), (a1, b1) in pairwise(path_cuts(a, b, piece)):
        at = np.searchsorted(b[b0:b1], a[a0:a1])
        hits = np.flatnonzero(np.append(b[b0:b1], -1)[at] == a[a0:a1])
        found.append((a0 + hits, b0 + at[hits]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


class Aligner:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, definitions: tuple[str, bytes]):
        self.a, self.b = WordEncoder(definitions[0]), PieceEncoder(definitions[1])
        letters, vocabulary = byte_of_letter(), self.a.model.get_vocab()
        a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            a_bytes[number] = bytes(map(letters.__getitem__, token))
        b_bytes = self.b.token_bytes()
        self.n_b_ids = len(b_bytes)
        self.bytes_of = [pa.array(t, pa.large_binary()) for t in (a_bytes, b_bytes)]
        self.sizes_of = [np.array([*map(len, t)]) for t in (a_bytes, b_bytes)]
        most = max(len(a_bytes), len(b_bytes))
        self.written = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], pa.large_string())
        self.most = most

    def _tokens(self, texts: list[str]) -> list[list[np.ndarray]]:
        """The ids of both tokenizers per text; none where either's bytes differ from a space and the text."""
        spaced = [" " + t for t in texts]
        sides = [
            [np.frombuffer(p, "<u4") for p in packed] for packed in (self.a.encode(spaced), self.b.encode(texts))
        ]
        right = np.array([t != "" for t in texts])
        for ids, table in zip(sides, self.bytes_of, strict=True):
            joined = table.take(pa.array(np.concatenate(ids)))
            data, ends = _content(joined), _offsets(joined)[np.cumsum([0, *map(len, ids)])]
            right &= [data[x:y] == t.encode() for t, (x, y) in zip(spaced, pairwise(ends.tolist()), strict=True)]
        none = np.empty(0, "<u4")
        return [[i if good else none for i, good in zip(ids, right, strict=True)] for ids in sides]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text: counts (``COUNTS``) and digest of its groups; then distinct (text, id pair) keys and their link counts.

        A key is the text's number times the number of id pairs, plus
        (A id x number of B ids + B id).
        """
        ids = self._tokens(texts)
        per_text = [np.array([*map(len, side)]) for side in ids]
        a, b = (np.concatenate(side).astype(np.int64) for side in ids)
        at_a, at_b = shared_ends(np.cumsum(self.sizes_of[0][a]), np.cumsum(self.sizes_of[1][b]))
        from_a, from_b = np.r_[0, at_a + 1], np.r_[0, at_b + 1]
        in_a, in_b = np.diff(from_a), np.diff(from_b)
        group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)

        text_of_a = np.repeat(np.arange(len(texts)), per_text[0])
        text_of_group = text_of_a[at_a]
        n_groups = np.bincount(text_of_group, minlength=len(texts))
        n_links = np.bincount(text_of_a, in_b[group_a], len(texts)).astype(np.int64)

        marks = np.empty(len(a) + len(b), np.int64)
        marks[np.arange(len(a)) + from_b[group_a]] = a
        marks[np.arange(len(b)) + from_a[group_b + 1]] = b
        marks[at_a + from_b[:-1]] += self.most
        marks[at_b + from_a[1:]] += 2 * self.most
        written = self.written.take(pa.array(marks))
        data, ends = _content(written), _offsets(written)[np.cumsum([0, *(per_text[0] + per_text[1])])].tolist()
        digests = [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in pairwise(ends)]

        partners = in_b[group_a]
        steps = np.searchsorted(np.cumsum(partners), np.arange(0, int(partners.sum()), LINKS_AT_ONCE), "right")
        found = []
        for start, stop in pairwise([*steps.tolist(), len(a)]):
            many = partners[start:stop]
            first = np.repeat(from_b[group_a[start:stop]] - np.cumsum(many) + many, many)
            linked = b[first + np.arange(len(first))]
            keys = (text_of_a[start:stop] * len(self.sizes_of[0]) + a[start:stop]) * self.n_b_ids
            found.append(np.unique(np.repeat(keys, many) + linked, return_counts=True))
        keys, times = _summed(found)
        return np.stack([*per_text, n_groups, n_links], axis=1), digests, keys, times

    @property
    def n_pairs(self) -> int:
        return len(self.sizes_of[0]) * self.n_b_ids


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64, len(column) + 1)


def _content(column: pa.Array) -> bytes:
    return column.buffers()[2].to_pybytes() if column.buffers()[2] else b""


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all parts in ascending order, each with the sum of its numbers."""
    if len(parts) == 1:
        return parts[0]
    keys, at = np.unique(np.concatenate([np.empty(0, np.int64), *(k for k, _ in parts)]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([[], *(n for _, n in parts)]), len(keys)).astype(np.int64)


def _packed(places: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending places and how often each is linked, compressed by byte planes, as small numbers leave the upper ones empty."""
    numbers = np.r_[np.diff(places, prepend=0), times].astype("<u4")
    planes = numbers.view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(numbers).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    steps, times = np.ascontiguousarray(planes.T).view("<u4").reshape(2, -1).astype(np.int64)
    return np.cumsum(steps), times


def _aligned(docs: DataFrame, definitions) -> DataFrame:
    """One row per document and, after those of each chunk, one with its distinct pairs and how many documents hold each."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, waiting, rows = TaskContext.get().partitionId() << 32, 0, []

        def close() -> pa.RecordBatch:
            n_pairs = aligner.n_pairs
            pairs, docs = _summed([np.unique(keys % n_pairs, return_counts=True) for *_, keys, _ in rows])
            columns: list[list] = [[] for _ in range(7)]
            for doc_ids, counts, digests, keys, times in rows:
                ends = np.searchsorted(keys, np.arange(len(doc_ids) + 1) * n_pairs)
                places = np.searchsorted(pairs, keys % n_pairs)
                columns[0] += doc_ids
                for column, values in zip(columns[1:5], counts.T.tolist(), strict=True):
                    column += values
                columns[5] += digests
                columns[6] += [_packed(places[x:y], times[x:y]) for x, y in pairwise(ends.tolist())]
            n = len(columns[0])
            data = [[chunk] * (n + 1), *([*c, None] for c in columns), [None] * n + [pairs], [None] * n + [docs]]
            return pa.RecordBatch.from_arrays([pa.array(d, t) for d, t in zip(data, types, strict=True)], names)

        names = [f.split()[0] for f in ALIGNED.split(", ")]
        kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
        types = [kinds[f.split()[1]] for f in ALIGNED.split(", ")]
        for batch in batches:
            aligner = built_once(definitions, Aligner)
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                found = aligner.align([t or "" for t in part.column(1).to_pylist()])
                rows.append((part.column(0).to_pylist(), *found))
                waiting += len(found[2])
                if waiting >= CHUNK_LINKS:
                    yield close()
                    chunk, waiting, rows = chunk + 1, 0, []
        if rows:
            yield close()

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how its tokens line up and how common its links are.

    n_a, n_b, n_groups and n_links count tokens, groups and linked token pairs.  The
    count of an id pair is the number of rows that link it; ``count_sum`` adds it up
    over the row's links, and ``n_best`` counts the links whose count no other pair of
    the same A id exceeds.  ``groups_sha256`` is the digest of the groups' ids.
    Null and empty texts, and texts that either tokenizer alters, have zeros and no
    digest.  Repeated rows count each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = fresh_output_dir(spark, "aligned")
    _aligned(docs, spark.sparkContext.broadcast((definition, model))).write.parquet(folder)
    aligned = spark.read.schema(ALIGNED).parquet(folder)

    import sentencepiece

    n_b_ids = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    held = aligned.filter("pairs IS NOT NULL").select("chunk", F.inline(F.arrays_zip("pairs", "docs"))).toDF("chunk", "pair", "n")
    counts = held.groupBy("pair").agg(F.sum("n").alias("count"))
    same_a = Window.partitionBy(F.expr(f"pair DIV {n_b_ids}"))
    ranked = counts.withColumn("best", F.col("count") == F.max("count").over(same_a))
    known = held.select("chunk", "pair").join(ranked, "pair")

    def weigh(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        count, best = (pairs[c].to_numpy()[order].astype(np.int64) for c in ("count", "best"))
        sums = []
        for at, often in map(_unpacked, rows["links"].to_pylist()):
            sums.append((int(best[at] @ often), int(count[at] @ often)))
        n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
        kept = rows.select(["doc_id", *COUNTS])
        for name, values in (("n_best", n_best), ("count_sum", count_sum)):
            kept = kept.append_column(name, pa.array(values, pa.int64()))
        return kept.append_column("groups_sha256", rows["groups_sha256"])

    documents = aligned.filter("pairs IS NULL")
    return documents.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        weigh,
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string",
    )
