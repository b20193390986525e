"""Tokenising against the public tokenizer libraries, and exact round trips; the texts are made up for the tests."""

import gc
import os
import random
import resource
import zlib
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tickstats.llm import bpe, token_shards
from tickstats.llm.workers import built_once

SCHEMA = "doc_id bigint, text string, token_ids string, start int"
RNG = random.Random(4)
TEXTS = [
    None, "", " ", "  a   b  ", "a\n b", "\n \t x", "It's 12 cats'll, naïve <|endoftext|> 漢字 😀", "x" * 60_000,
    "the cat " * 40_000, *("".join(RNG.choice(" \n\ta'sé1#B") for _ in range(14)) for _ in range(400)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(500 - i, t, "clash", 7) for i, t in enumerate(TEXTS)] + [(None, "a b", "", 0)] * 2, SCHEMA)


def test_perfect_hash_is_minimal_and_exact():
    keys = [str(i).encode() for i in range(3_000)]
    table = bpe.PerfectHash(keys)
    assert [table.get(k) for k in keys] == list(range(3_000)) and len(table.slots) == 3_000
    assert table.get(b"absent") is None


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark, docs):
    tokens = bpe.read_ranks(bpe.ranks_path())
    library = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )
    vocabulary = bpe.share_vocabulary(spark, bpe.ranks_path())
    rows = bpe.decode_ids(bpe.encode_text(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert bpe.token_digests(docs.limit(0), vocabulary).count() == 0


def test_shard_files_hold_every_document_in_order(spark, docs, tmp_path):
    folder = str(tmp_path / "shards")
    token_shards.write_token_shards(docs, folder, token_shards.tokenizer_json())
    files = spark.read.schema(token_shards.BLOCK_SCHEMA).parquet(folder)
    rows = sorted(token_shards.shard_checksums(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, *sorted(range(501 - len(TEXTS), 501))]
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER_FILE))
    model.encode_special_tokens = True
    start = 0
    for row in rows:
        text = "a b" if row.doc_id is None else TEXTS[500 - row.doc_id] or ""
        ids = np.array([*model.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_recurring_pieces_are_encoded_once(monkeypatch):
    encoder, sent = token_shards.WordEncoder(token_shards.tokenizer_json()), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(filter(None, texts)) or encode(texts))
    monkeypatch.setattr(token_shards, "PIECES_KEPT", 3, raising=False)
    for text in ("a the, cat; café x", "a café the; cat, x"):
        sent.clear()
        assert encoder.encode([text]) == encode([text])
    assert not sent


def test_empty_table_gives_empty_shards(spark, docs, tmp_path):
    folder = str(tmp_path / "empty")
    token_shards.write_token_shards(docs.limit(0), folder, token_shards.tokenizer_json())
    assert token_shards.shard_checksums(spark.read.schema(token_shards.BLOCK_SCHEMA).parquet(folder)).count() == 0


@pytest.mark.parametrize(
    "ids", [[], [5], [7] * 1001, [1, 2] * 500, [*range(700)] * 9, np.random.default_rng(0).integers(0, 9, 6000)]
)
def test_grammar_expands_to_the_ids_from_any_place(ids):
    ids = np.array(ids, np.int64)
    grammar = token_shards.compress(ids)
    left = Counter(pairwise(grammar.symbols.tolist()))
    assert max(left.values(), default=0) < token_shards.LEAST_PAIRS
    assert (token_shards.expand(grammar.symbols, grammar.pairs, grammar.first_symbol) == ids).all()
    for start in range(0, len(ids), 97):
        assert (grammar.expand(start, min(start + 50, len(ids))) == ids[start : start + 50]).all()


def resident_mb():
    with open("/proc/self/statm") as sizes:
        return int(sizes.read().split()[1]) * resource.getpagesize() >> 20


def test_workers_give_back_the_memory_of_past_batches():
    assert built_once(SimpleNamespace(value=[1, 2]), sum) == 3
    before = resident_mb()
    batches = [pa.array(np.ones(125_000)).take(pa.array(np.arange(125_000))) for _ in range(200)]
    assert resident_mb() - before > 150
    del batches
    gc.collect()
    assert resident_mb() - before < 60


def test_decoding_many_texts_in_parts(spark):
    vocabulary = bpe.share_vocabulary(spark, bpe.ranks_path())
    texts = [None if i % 7 == 0 else "é" * (i % 5) for i in range(2_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)
    coded = bpe.decode_ids(bpe.encode_text(docs, vocabulary), vocabulary)
    assert [bytes(r.decoded).decode() for r in coded.orderBy("doc_id").collect()] == [t or "" for t in texts]
