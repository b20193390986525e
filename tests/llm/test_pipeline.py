"""The whole corpus pipeline on a few rows; the texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def texts():
    rng = random.Random(8)
    return [" ".join("".join(rng.choice("abcdeé") for _ in range(6)) for _ in range(80)) for _ in range(30)]


@pytest.mark.parametrize("rows", [[None, "", *texts(), *[f"{t} " for t in texts()[:9]], "", None], []])
def test_pipeline_drops_copies_and_keeps_texts_whole(spark, tmp_path, rows):
    docs = [(i, t, None, "ab"[i % 2] if i % 5 else None, 0) for i, t in enumerate(rows)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    stripped = [(t or "").strip() for t in rows]
    firsts = {i for i, t in enumerate(stripped) if stripped.index(t) == i}
    assert all(r.exact for r in tokens) and {r.doc_id for r in tokens} <= firsts
    assert len({r.doc_id for r in tokens}) > 15 or not rows
