"""Token ids in grammar-compressed shard files with random access.

Documents are range-partitioned by doc_id, encoded, and written as blocks of
consecutive documents.  Each block is compressed by Re-Pair: frequent pairs of
ids are replaced by new symbols, again and again, and the block stores the
remaining sequence, the pair behind each symbol and the number of ids that each
symbol expands to.  With these lengths a reader finds the symbols that cover a
document and expands only those.

A shard file is Parquet with one row per block, so writes are committed as a
whole, survive lost executors and work on any file system that Spark reaches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.bpe import joined
from tickstats.llm.workers import built_once

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 500_000
#: How often a pair must occur to get a symbol.
LEAST_PAIRS = 8
SLOT_BITS = 16
DOCS_AT_ONCE = 2_000
#: Pieces that a worker remembers, and the characters of the longest of them.
PIECES_KEPT, LONGEST_KEPT = 600_000, 100
#: How the vocabulary writes a space and a line break.
WRITTEN = {" ": "\u0120", "\n": "\u010a"}

BLOCK_SCHEMA = (
    "shard int, start long, doc_ids array<bigint>, n_tokens array<bigint>, "
    "symbols binary, pairs binary, lengths binary, first_symbol int"
)

BLOCK_TYPES = (
    *(pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())),
    *(pa.binary(), pa.binary(), pa.binary(), pa.int32()),
)


def tokenizer_json(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's definition, by default from the folder TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _piece_borders() -> tuple[np.ndarray, np.ndarray]:
    """Whether a text may be cut between two bytes, and whether they may end white space, by ``first << 8 | second``.

    The model's split pattern never joins a letter with another kind of character after
    it, nor white space with anything else before it.  Where the bytes before a space may be
    white space beyond ASCII, the text is not cut; a piece that is longer for it has the same ids.
    """
    codes = np.arange(256)
    letters = np.isin(codes, list(ascii_letters.encode()))
    visible = (codes > 32) & (codes != 127)
    borders = letters[:, None] & ~letters & (codes < 128) | visible[:, None] & np.isin(codes, list(b" \t\n\r"))
    blank = np.zeros(1 << 16, bool)
    blank[[int.from_bytes(char.encode()[-2:]) for char in map(chr, range(128, 0x3001)) if char.isspace()]] = True
    return borders.ravel(), blank


class WordEncoder:
    """Encodes texts with a ``tokenizers`` model, each recurring piece once.

    Texts are cut into words, with the space before them, and the marks between them
    (see :func:`_piece_borders`).  Arrow numbers the distinct pieces of many texts, so that
    Python looks at each of them once.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        self.model.encode_special_tokens = True
        self.borders, self.blank = _piece_borders()
        #: Packed ids by piece.
        self.known: dict[str, bytes] = {}
        vocabulary = self.model.get_vocab()
        self.opens = {before: np.zeros(max(vocabulary.values()) + 1, bool) for before in WRITTEN}
        for before, letter in WRITTEN.items():
            self.opens[before][[number for token, number in vocabulary.items() if token.startswith(letter)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.model.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, before: str, words: list[str]) -> list[bytes]:
        """Encodes words of letters, each after ``before``, in one text, which is cut where a token opens with it."""
        packed = self._encode(["".join(words)])[0]
        starts = np.flatnonzero(self.opens[before][np.frombuffer(packed, "<u4")]) * 4
        return [packed[a:b] for a, b in pairwise([*starts.tolist(), len(packed)])]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        packed = list(map(self.known.get, pieces))
        words, others = {before: [] for before in WRITTEN}, []
        for place in [place for place, ids in enumerate(packed) if ids is None]:
            piece = pieces[place]
            (words[piece[0]] if piece[0] in WRITTEN and piece[1:].isalpha() else others).append(place)
        found = [(places, self._encode_words(before, [pieces[p] for p in places])) for before, places in words.items()]
        for places, coded in [*found, (others, self._encode([pieces[p] for p in others]))]:
            for place, ids in zip(places, coded, strict=True):
                packed[place] = ids
                if len(pieces[place]) <= LONGEST_KEPT:
                    self.known[pieces[place]] = ids
        if len(self.known) > PIECES_KEPT:
            # The latest texts hold the frequent pieces.
            self.known = {piece: self.known[piece] for piece in pieces if piece in self.known}
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed 32-bit ids of each text."""
        _, offsets, data = pa.array(texts, pa.large_string()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
        if not offsets[-1]:
            return [b""] * len(texts)
        codes = np.frombuffer(data, np.uint8)[: offsets[-1]]
        pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
        cut = np.r_[True, self.borders[pairs], True]
        cut[2:-1] &= ~self.blank[pairs[:-1]]
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
        packed = pa.array(self._encode_pieces(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        return joined(packed.take(pieces.indices), np.searchsorted(starts, offsets)).to_pylist()


@dataclass
class Grammar:
    """A compressed sequence: symbols from ``first_symbol`` on stand for pairs of earlier symbols."""

    symbols: np.ndarray
    pairs: np.ndarray
    lengths: np.ndarray
    first_symbol: int

    def expand(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` to ``stop``, reading only the symbols that cover them."""
        sizes = np.ones(len(self.symbols), np.int64)
        rules = self.symbols >= self.first_symbol
        sizes[rules] = self.lengths[self.symbols[rules] - self.first_symbol]
        ends = np.cumsum(sizes)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        skipped = start - (int(ends[low - 1]) if low else 0)
        return expand(self.symbols[low:high], self.pairs, self.first_symbol)[skipped : skipped + stop - start]


def expand(symbols: np.ndarray, pairs: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that the symbols stand for; each distinct symbol is taken apart once."""
    number = np.zeros(first_symbol + len(pairs), np.int64)
    number[symbols] = 1
    parts = np.flatnonzero(number)
    number[parts] = owner = np.arange(len(parts))
    while (rules := parts >= first_symbol).any():
        copies = 1 + rules
        places = (np.cumsum(copies) - copies)[rules]
        halves = pairs[parts[rules] - first_symbol]
        parts, owner = np.repeat(parts, copies), np.repeat(owner, copies)
        parts[places], parts[places + 1] = halves[:, 0], halves[:, 1]
    sizes = np.bincount(owner)
    starts, number = np.cumsum(sizes) - sizes, number[symbols]
    sizes = sizes[number]
    ends = np.cumsum(sizes)
    return parts[np.repeat(starts[number] - ends + sizes, sizes) + np.arange(sizes.sum())]


def compress(ids: np.ndarray) -> Grammar:
    """Re-Pair in rounds, until no pair is frequent: each replaces all frequent pairs, the more frequent first where they overlap.

    A pair of older symbols never becomes more frequent, so from the second round on only
    pairs with a new symbol and those that were frequent before are counted; ``is_open``
    marks where they begin.
    """
    symbols = ids.astype(np.int32)
    first_symbol = next_symbol = int(symbols.max(initial=0)) + 1
    pairs: list[np.ndarray] = [np.empty((0, 2), np.int64)]
    lengths = np.empty(0, np.int64)
    is_open = np.ones(len(symbols), bool)
    while True:
        is_open[-1:] = False
        places = np.flatnonzero(is_open)
        keys = symbols[places].astype(np.int64) << 32 | symbols[places + 1]
        found, counts = np.unique(keys, return_counts=True)
        frequent, counts = found[counts >= LEAST_PAIRS], counts[counts >= LEAST_PAIRS]
        if not len(frequent):
            break
        # Equally frequent pairs come in the order of their hash, so that neighbours seldom wait for each other in a row.
        frequent = frequent[np.lexsort((_slot(frequent), counts))]
        # Of pairs that share a slot, the most frequent is written last and stays.
        slots = np.full(1 << SLOT_BITS, -1)
        slots[_slot(frequent)] = np.arange(len(frequent))
        rank = slots[_slot(keys)]
        is_open[places] = rank >= 0
        ranked = frequent[rank] == keys
        places, rank = places[ranked], rank[ranked]
        chosen = _without_overlap(places, rank)
        places, rank = places[chosen], rank[chosen]
        is_used = np.bincount(rank, minlength=len(frequent)) > 0
        used = np.flatnonzero(is_used)
        symbols[places] = next_symbol - 1 + np.cumsum(is_used)[rank]
        is_open[places] = is_open[places - 1] = True
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols, is_open = symbols[kept], is_open[kept]
        new = np.stack([frequent[used] >> 32, frequent[used] & 0xFFFFFFFF], axis=1)
        sizes = np.ones((len(new), 2), np.int64)
        sizes[new >= first_symbol] = lengths[new[new >= first_symbol] - first_symbol]
        pairs.append(new)
        lengths = np.r_[lengths, sizes.sum(axis=1)]
        next_symbol += len(new)
    return Grammar(symbols, np.concatenate(pairs).astype(np.int32), lengths.astype(np.int32), first_symbol)


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.intp)


def _without_overlap(places: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Whether to replace each ranked pair: if no neighbour outranks it, and every other one in a run of equals."""
    apart = np.diff(places) > 1
    wins = np.ones(len(places), bool)
    wins[1:] = apart | (rank[1:] >= rank[:-1])
    wins[:-1] &= apart | (rank[:-1] >= rank[1:])
    repeats = np.flatnonzero(~apart & (rank[1:] == rank[:-1])) + 1
    number = np.arange(len(repeats))
    firsts = np.r_[True, np.diff(repeats) > 1][: len(repeats)]
    wins[repeats[(number - np.maximum.accumulate(number * firsts)) % 2 == 0]] = False
    return wins


def write_token_shards(docs: DataFrame, folder: str, definition: str) -> None:
    """Writes the token ids of ``docs`` (doc_id, text), each document closed by END_ID, to a new ``folder``.

    Shards follow each other in ascending doc_id order, null first, and rows of
    one doc_id in the order of their text's hash.  A null text has only its end
    id; an empty table gives an empty folder of files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([END_ID], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, doc_ids, packed = TaskContext.get().partitionId(), 0, [], []
        waiting = 0

        def block():
            grammar = compress(np.frombuffer(b"".join(packed), "<u4"))
            arrays = (grammar.symbols, grammar.pairs, grammar.lengths)
            row = [shard, start, doc_ids, [len(p) // 4 for p in packed], *(a.tobytes() for a in arrays), grammar.first_symbol]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, BLOCK_TYPES, strict=True)], [f.split()[0] for f in BLOCK_SCHEMA.split(", ")]
            )

        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), built_once(shared, WordEncoder).encode(texts), strict=True):
                    doc_ids.append(doc_id)
                    packed.append(ids + end)
                    waiting += len(ids) // 4 + 1
                    if waiting >= BLOCK_IDS:
                        yield block()
                        start, waiting, doc_ids, packed = start + waiting, 0, [], []
        if doc_ids:
            yield block()

    order = [F.col("doc_id").asc(), F.xxhash64("text").asc()]
    placed = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    placed.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(folder)


def _grammar(row: dict) -> Grammar:
    symbols, pairs, lengths = (np.frombuffer(row[k], np.int32) for k in ("symbols", "pairs", "lengths"))
    return Grammar(symbols, pairs.reshape(-1, 2), lengths, row["first_symbol"])


def read_token_shards(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and packed token ids of every document in the shard files.

    ``start`` counts the ids of all documents before it.  Only each shard's total
    is gathered to find it: as many rows as there are shards.
    """
    sizes = files.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
    before, total = {}, 0
    for shard, ids in sorted(sizes.groupBy("shard").agg(F.sum("ids")).collect()):
        before[shard], total = total, total + ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(len(batch)):
                row = batch.slice(number, 1).to_pylist()[0]
                grammar = _grammar(row)
                ids = expand(grammar.symbols, grammar.pairs, grammar.first_symbol).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                parts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"] + before[row["shard"]], pa.int64()),
                        pa.array(row["n_tokens"], pa.int64()),
                        pa.array(parts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )

    return files.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")


def document_ids(block: dict, number: int) -> np.ndarray:
    """The ids of one document of a block, without expanding the rest of it."""
    ends = np.cumsum(block["n_tokens"])
    return _grammar(block).expand(int(ends[number] - block["n_tokens"][number]), int(ends[number]))


def shard_checksums(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the checksum of each document's ids, read from shard files."""
    return read_token_shards(files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
