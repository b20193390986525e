"""Exact and near duplicates against brute-force versions; the texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tickstats.llm import minhash
from tickstats.llm.components import connected_components
from tickstats.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_report
from tickstats.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_report

SCHEMA = "doc_id bigint, text string, count string"
LONG = "ab cd " * 40_000


def reachable(nodes, linked):
    """Smallest node reachable from each node, by repeated search."""
    lowest = {}
    for node in sorted(nodes):
        if node in lowest:
            continue
        stack = [node]
        while stack:
            at = stack.pop()
            if at not in lowest:
                lowest[at] = node
                stack += [other for other in nodes if other not in lowest and linked(at, other)]
    return lowest


def words_with_changes(seed, n_docs):
    """Random word lists, each with a few copies that differ in one or two words."""
    rng = random.Random(seed)
    texts = []
    while len(texts) < n_docs:
        base = [rng.choice("alpha Beta gamma delta eps zeta eta Theta".split()) + str(rng.randrange(9)) for _ in range(120)]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    return texts[:n_docs]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    texts = [*words_with_changes(3, 150), None, "", " \t", "Élan One", "élan one", LONG]
    docs = [(900 - i, text, "x") for i, text in enumerate(texts)]
    got = near_duplicate_report(spark.createDataFrame(docs, SCHEMA), 3, 2).collect()
    prints = {doc_id: brute_fingerprint(text) for doc_id, text, _ in docs}
    assert {r.doc_id: r.fingerprint for r in got} == {k: f"{v:016x}" for k, v in prints.items()}
    want = reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(texts) - 20


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_every_fingerprint_within_the_distance(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, -1}
    for _ in range(25):
        word = rng.getrandbits(64)
        for _ in range(6):
            prints.add(int.from_bytes(word.to_bytes(8, "little"), "little", signed=False) - (1 << 63))
            word ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), max_bits)
    got = {r.node: r.root for r in connected_components(links, "left", "right").collect()}
    want = reachable(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits)
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_a_chain_a_star_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    odd = [(7, 7), (None, 3), (500, None), (101, 100)]
    links = spark.createDataFrame(chain + star + odd, "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    assert {n: got.get(n, n) for n in range(41)} == dict.fromkeys(range(41), 0)
    assert {n: got.get(n, n) for n in range(100, 160)} == dict.fromkeys(range(100, 160), 100)


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rows = [(4, LONG, "a"), (2, LONG, "b"), (2, LONG, "b"), (None, LONG, "c"), (None, "alone here now", "d"), (9, None, "e"), (8, "", "f")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 2).collect()
    assert sorted((r["count"] for r in kept)) == ["b", "d", "f"]


def test_exact_duplicates_match_brute_force(spark):
    texts = ["a  b", "a b", "a\n\tb", "ab", None, "", " ", "\t", LONG, LONG + " ", "same length 1", "same length 2", " ", "x" * 300 + "1", "x" * 300 + "2"]
    rows = [(50 - i, t, "x") for i, t in enumerate(texts)] + [(1000 + i, "hot text", "y") for i in range(60)]
    got = {r.doc_id: r for r in exact_duplicate_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    for text, ids in groups.items():
        for doc_id in ids:
            r = got[doc_id]
            assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), doc_id == min(ids))
            assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_row_of_each_exact_group_stays(spark):
    rows = [(3, "a b", "a"), (1, "a  b", "b"), (1, "a  b", "c"), (None, "a b", "d"), (None, "z", "e"), (None, "z", "f"), (5, None, "g")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "count"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "z"), (1, "a  b")]
    assert kept.count() == 3


@pytest.mark.parametrize("keep", [drop_exact_duplicates, lambda docs: drop_near_duplicates(docs, 3, 2)])
def test_empty_tables_give_empty_results(spark, keep):
    assert keep(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words, similarity, limits", [(3, 0.85, {}), (5, 0.8, {"LIST_BLOCK": 20, "SET_BLOCK": 9000, "PARTNERS": 7})])
def test_minhash_components_match_brute_force(spark, monkeypatch, words, similarity, limits):
    for name, value in limits.items():
        monkeypatch.setattr(minhash, name, value)
    texts = [*words_with_changes(5, 220), None, "", " \t", "two words", "Two  Words", "one", LONG, LONG + "end"]
    base = texts[0].split()
    texts += [" ".join([*base[:i], f"other{i}", *base[i + 1 :]]) for i in range(120)] * 2
    docs = [(2000 - i, text, "x") for i, text in enumerate(texts)]
    got = minhash.near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(5), words, similarity).collect()
    sets = {doc_id: brute_shingles(text, words) for doc_id, text, _ in docs}
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(v) for k, v in sets.items()}

    def linked(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b])

    want = reachable(sets, linked)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert 20 < len(set(want.values())) < len(texts) - 150


def test_minhash_links_every_member_of_a_cluster(spark):
    # Made-up groups of copies whose similarity lies around the threshold, so that some hubs aren't linked with all.
    rng, rows = random.Random(1), []
    for group in range(60):
        for copy in range(4):
            changed = set(rng.sample(range(400), 5 + copy % 2))
            text = " ".join(f"x{copy}" if i in changed else f"{group}-{i}" for i in range(400))
            rows.append((len(rows), text, "x"))
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 0.85).collect()
    sets = {doc_id: brute_shingles(text, 3) for doc_id, text, _ in rows}
    want = reachable(sets, lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert {r.doc_id: r.component_id for r in got} == want


def test_minhash_of_odd_tables(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", "x"), (3, "a b c", "y"), (3, "a b c", "y"), (3, "unlike any other", "z"), (None, None, "z")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3), (3, 3)]


def test_searches_on_signatures_and_on_sets_match_brute_force():
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 2, (60, 48))
    for signature in signatures:
        want = np.flatnonzero((signatures == signature).sum(axis=1) >= 27)
        assert minhash.agreeing(signature, signatures, 27).tolist() == want.tolist()
    sets = [np.unique(rng.choice(40, rng.integers(5, 38))).astype(np.uint64) for _ in range(80)]
    search = minhash.similar_sets(sets, 0.7)
    for number, own in enumerate(sets):
        near = {i for i, s in enumerate(sets) if len(np.intersect1d(s, own)) >= 0.7 * len(np.union1d(s, own)) - 1e-9}
        assert set(search(number).tolist()) | {number} == near
