"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split by the vocabulary's pattern and every piece becomes token ids:

1. A minimal perfect hash over the vocabulary resolves pieces that are tokens
   themselves.
2. Other pieces are merged pair by pair, lowest rank first, with a heap over a
   linked list of bytes, so a piece of n bytes costs O(n log n) however long it is.

Words recur, so Arrow numbers the distinct words of a thousand texts and gathers the
texts' ids by these numbers; Python looks at each distinct word once.  Each worker also
remembers the packed ids of the words of letters it has seen first (``WORDS_KEPT`` unless
told otherwise).  Splitting at single spaces is exact because the pattern never matches
across the border between a word and a following space.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstats.llm.workers import built_once

#: Contractions, letters, digits, other symbols, white space: the split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Words and other pieces that a worker remembers, and the characters of the longest of them.
WORDS_KEPT, PIECES_KEPT, LONGEST_KEPT = 200_000, 50_000, 100
#: Texts whose distinct words are looked up together, and whose ids are decoded together.
TEXTS_AT_ONCE = 1_000

#: A space between white space: cutting there would split a run of white space.
SPACE_IN_RUN = re.compile(r" (?<=\s )(?=\s|\Z)")


def joined(values: pa.LargeBinaryArray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The values between successive ``ends``, as one value each."""
    if not len(values):
        return pa.array([b""] * (len(ends) - 1), pa.large_binary())
    _, offsets, data = values.buffers()
    places = np.frombuffer(offsets, np.int64)[ends]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), data])


def pack_by_word(
    texts: list[str], whole: Callable[[list[str]], list[bytes]], words: Callable[[list[str]], list[bytes]]
) -> pa.LargeBinaryArray:
    """Packed ids of each text, put together from those of its distinct words.

    ``words`` codes words as they are after a space.  ``whole`` codes the first
    word of each text, and all of a text that has spaces in runs of white space.
    """
    in_runs = [SPACE_IN_RUN.search(text) is not None for text in texts]
    parts = pc.split_pattern(pa.array(["" if run else t for t, run in zip(texts, in_runs, strict=True)], pa.large_string()), " ")
    ends = parts.offsets.to_numpy()
    firsts = parts.values.take(parts.offsets[:-1]).to_pylist()
    numbered = parts.values.dictionary_encode()
    packed = words(numbered.dictionary.to_pylist())
    numbers = numbered.indices.to_numpy().copy()
    numbers[ends[:-1]] = np.arange(len(packed), len(packed) + len(texts))
    packed += whole([t if run else first for t, run, first in zip(texts, in_runs, firsts, strict=True)])
    return joined(pa.array(packed, pa.large_binary()).take(pa.array(numbers)), ends)


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The rank file in ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """A minimal perfect hash: n keys in n slots, one probe a lookup.

    Keys fall into buckets of about two.  From the largest bucket on, each gets
    the first displacement that sends its keys to free slots; a bucket of one
    key is given a free slot outright, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.n_buckets = max(1, n // 2)
        self.shift = [0] * self.n_buckets
        self.slots: list[tuple[bytes, int] | None] = [None] * n
        buckets: dict[int, list[tuple[int, int, int]]] = {}
        for number, key in enumerate(keys):
            bucket, start, step = self._hashes(key)
            buckets.setdefault(bucket, []).append((start, step, number))
        singles = []
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                singles.append((bucket, members[0][2]))
                continue
            shift = 0
            while True:
                places = {self._place(start, step, shift) for start, step, _ in members}
                if len(places) == len(members) and all(self.slots[p] is None for p in places):
                    break
                shift += 1
            self.shift[bucket] = shift
            for start, step, number in members:
                self.slots[self._place(start, step, shift)] = (keys[number], number)
        free = (place for place, slot in enumerate(self.slots) if slot is None)
        for (bucket, number), place in zip(singles, list(free), strict=True):
            self.shift[bucket] = -place - 1
            self.slots[place] = (keys[number], number)

    def _hashes(self, key: bytes) -> tuple[int, int, int]:
        h = xxhash.xxh3_64_intdigest(key)
        return h % self.n_buckets, h >> 32, h & 0xFFFFFFFF | 1

    def _place(self, start: int, step: int, shift: int) -> int:
        return ((start ^ shift * 0x9E3779B1 & 0xFFFFFFFF) * step >> 20) % len(self.slots)

    def get(self, key: bytes) -> int | None:
        """The key's number, or None when it is not one of the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.n_buckets]
        slot = self.slots[-shift - 1 if shift < 0 else self._place(h >> 32, h & 0xFFFFFFFF | 1, shift)]
        return slot[1] if slot[0] == key else None


class _Words(dict):
    """Packed ids of `` word`` by word, filled on first use.

    Only words of letters are kept.  A word with other characters is put
    together from its pieces, so that its letters are merged once, whatever follows them.
    """

    def __init__(self, coder: BytePairCoder, kept: int):
        super().__init__()
        self.coder, self.kept = coder, kept
        self.other = lru_cache(PIECES_KEPT)(coder.pack_piece)

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_KEPT:
            return self.coder.pack(" " + word)
        if word.isalpha():
            packed = self.coder.pack_piece(" " + word)
            if len(self) < self.kept:
                self[word] = packed
            return packed
        letters = word.rstrip(punctuation)
        if letters.isalpha():
            return self[letters] + self.other(word[len(letters) :])
        first, *rest = self.coder.pattern.findall(" " + word)
        start = self[first[1:]] if first[1:].isalpha() else self.other(first)
        return start + b"".join(map(self.other, rest))


class BytePairCoder:
    """Encodes text to packed little-endian int32 ids and decodes ids to bytes."""

    def __init__(self, tokens: list[bytes], whole: PerfectHash | None = None, words_kept: int = WORDS_KEPT):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.whole = whole or PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.words = _Words(self, words_kept)

    def encode(self, texts: list[str]) -> pa.ListArray:
        packed = pack_by_word(texts, lambda parts: list(map(self.pack, parts)), lambda words: [self.words[w] for w in words])
        _, offsets, data = packed.buffers()
        ends = np.frombuffer(offsets, np.int64) // 4
        ids = np.frombuffer(data or b"", "<i4")[: ends[-1]]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    def decode(self, ids: pa.Array, ends: np.ndarray) -> pa.Array:
        """The bytes of the ids between successive ``ends``."""
        return joined(self.tokens.take(ids), ends)

    def pack(self, text: str) -> bytes:
        return b"".join(map(self.pack_piece, self.pattern.findall(text)))

    def pack_piece(self, piece: str) -> bytes:
        raw = piece.encode()
        token = self.whole.get(raw)
        return array("i", self.merge(raw) if token is None else (token,)).tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece: the adjacent pair of lowest rank is merged, leftmost first.

        ``end[i]`` is where the part that starts at byte i ends, or n when it was
        merged away; ``end[n]`` is 0.  A heap entry holds a pair's rank, start and end
        in one integer; it is stale when no two parts span these bytes any more.
        """
        n, rank_of = len(piece), self.ranks.get
        bits = n.bit_length()
        mask = (1 << bits) - 1
        end = [*range(1, n + 1), 0]
        before = list(range(-1, n))
        heap = [
            (rank << bits | i) << bits | i + 2
            for i in range(n - 1)
            if (rank := rank_of(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            i, stop = entry >> bits & mask, entry & mask
            middle = end[i]
            if end[middle] != stop:
                continue
            end[i], end[middle] = stop, n
            before[stop] = i
            if stop < n and (rank := rank_of(piece[i : end[stop]])) is not None:
                heappush(heap, (rank << bits | i) << bits | end[stop])
            if i and (rank := rank_of(piece[before[i] : stop])) is not None:
                heappush(heap, (rank << bits | before[i]) << bits | stop)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : end[i]]])
            i = end[i]
        return ids


def _coder(vocabulary: tuple[list[bytes], PerfectHash, int]) -> BytePairCoder:
    return BytePairCoder(*vocabulary)


def share_vocabulary(spark: SparkSession, path: str, words_kept: int = WORDS_KEPT):
    """Broadcast the vocabulary and its perfect hash: a few MB, as large as the file.

    ``words_kept`` bounds the words that each Python worker remembers, at about 200 bytes a word.
    """
    tokens = read_ranks(path)
    return spark.sparkContext.broadcast((tokens, PerfectHash(tokens), words_kept))


def encode_text(df: DataFrame, vocabulary, text_col: str = "text", out_col: str = "token_ids") -> DataFrame:
    """Adds ``out_col``, the token ids (array<int>) of each whole text.

    A null or empty text gives an empty array; a column already named
    ``out_col`` is replaced; repeated rows are encoded like any other.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = built_once(vocabulary, _coder)
        parts = (texts.slice(at, TEXTS_AT_ONCE).to_pylist() for at in range(0, len(texts), TEXTS_AT_ONCE))
        coded = [coder.encode([text or "" for text in part]) for part in parts]
        return pa.concat_arrays(coded) if coded else pa.array([], pa.list_(pa.int32()))

    return df.withColumn(out_col, encode(F.col(text_col)))


def decode_ids(df: DataFrame, vocabulary, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Adds ``out_col``, the bytes that each row's token ids stand for (null ids: no bytes)."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        coder = built_once(vocabulary, _coder)
        decoded = []
        for at in range(0, len(rows), TEXTS_AT_ONCE):
            part = rows.slice(at, TEXTS_AT_ONCE)
            ends = np.cumsum([0, *part.value_lengths().fill_null(0).to_pylist()])
            decoded.append(coder.decode(part.flatten(), ends).cast(pa.binary()))
        return pa.concat_arrays(decoded) if decoded else pa.array([], pa.binary())

    return df.withColumn(out_col, decode(F.col(ids_col)))


def token_digests(df: DataFrame, vocabulary) -> DataFrame:
    """One row per document: its token count, ids, and digests of the ids and of the decoded text."""
    coded = decode_ids(encode_text(df.select("doc_id", "text"), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
