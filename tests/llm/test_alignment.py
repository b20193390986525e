"""Token alignment against a plain walk over both token lists; the texts are made up for the tests."""

import hashlib
import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickstats.llm import alignment
from tickstats.llm.alignment import align_tokens, path_cuts, piece_model, shared_ends
from tickstats.llm.token_shards import tokenizer_json

LETTERS = {v: k for k, v in alignment.byte_of_letter().items()}
TEXTS = [
    "The quick brown fox, unbelievably, re-tokenises 12345 words.", "The quick  brown   fox\n\n\tjumps ", " leads with a space",
    None, "", " ", "naïve façade — 東京の天気 🎈🎈", "a ▁ sign that one tokenizer writes for a space", "<|endoftext|> and </s> are text <0x41>",
    "zxqvj" * 400, "The quick brown fox, unbelievably, re-tokenises 12345 words.", "tokens tokens tokens tokens",
]


def plain_alignment(texts):
    """Per text its columns, from token bytes compared byte by byte."""
    a_model = Tokenizer.from_str(tokenizer_json())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    letters = {letter: byte for byte, letter in LETTERS.items()}
    aligned = []
    for text in texts:
        text = text or ""
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        b = b_model.encode(text)
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes.fromhex(p[3:5]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        groups = []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            i = j = 0
            while i < len(a):
                x, y, left, right = i + 1, j + 1, len(a_bytes[i]), len(b_bytes[j])
                while left != right:
                    if left < right:
                        left, x = left + len(a_bytes[x]), x + 1
                    else:
                        right, y = right + len(b_bytes[y]), y + 1
                groups.append((a[i:x], b[j:y]))
                i, j = x, y
        aligned.append(groups)
    links = [Counter(pair for g in groups for pair in product(*g)) for groups in aligned]
    held = Counter(pair for each in links for pair in each)
    most = {a: max(n for (other, _), n in held.items() if other == a) for a, _ in held}
    rows = []
    for groups, each in zip(aligned, links):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), each.total(),
            sum(n for pair, n in each.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in each.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return rows


@pytest.mark.parametrize("limits", [{}, {"CHUNK_LINKS": 30, "DOCS_AT_ONCE": 2}])
def test_alignment_matches_a_plain_walk(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    rows = [(i, "x", text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, n_a string, text string").repartition(3)
    got = align_tokens(docs, tokenizer_json(), piece_model()).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == plain_alignment(TEXTS)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert align_tokens(docs, tokenizer_json(), piece_model()).collect() == []


@pytest.mark.parametrize("piece", [1, 2, 5, 1000])
def test_pieces_of_the_merge_path_find_every_shared_end(piece):
    rng = np.random.default_rng(piece)
    for size in (0, 1, 40, 300):
        a, b = (np.unique(rng.integers(1, 500, size)) for _ in range(2))
        at_a, at_b = shared_ends(a, b, piece)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()
        cuts = path_cuts(a, b, piece)
        assert max((x1 + y1 - x0 - y0 for (x0, y0), (x1, y1) in zip(cuts, cuts[1:])), default=0) <= piece + 1


def test_links_are_the_same_however_few_are_laid_out_at_once(monkeypatch):
    aligner = alignment.Aligner((tokenizer_json(), piece_model()))
    texts = [t or "" for t in TEXTS]
    whole = aligner.align(texts)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 5)
    assert all(np.array_equal(x, y) for x, y in zip(whole, aligner.align(texts)))
