"""WARC files: exact round trips and a merged history; the pages are made up for the tests."""

import hashlib
import random

from tickstats.llm import warc

SCHEMA = "page_id bigint, url string, html string, payload string"
SAME = "<p>same page</p>" * 20


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [
        (9, "http://a.example.com/x", SAME), (3, "http://a.example.com/x", SAME), (12, "https://b.example.com/?q=1", SAME),
        (1, "not a url\r\nWARC-Type: other", "short"), (2, None, "short"), (4, "http://[bad", None), (5, "", ""),
        (6, "http://a.example.com/y", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n é" * 9), (7, "u", "long " * 100_000),
    ]
    docs = spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA).repartition(3)
    warc.write_archives(docs, str(tmp_path / "archives"))
    rows = warc.capture_history(warc.read_archives(spark, str(tmp_path / "archives"))).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(pages) == len(got)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        revisit = html == SAME and page_id != 3
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
    order = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert order == sorted(order)


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.capture_history(warc.read_archives(spark, str(tmp_path / "none"))).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(8)
    for n_runs in range(9):
        runs = [sorted((rng.choice("abc"), "t", rng.randrange(9)) for _ in range(rng.randrange(12))) for _ in range(n_runs)]
        assert list(warc.merge_runs(runs)) == sorted(c for run in runs for c in run)
