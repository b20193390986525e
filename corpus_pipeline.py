"""From raw documents to token ids: filter, deduplicate, mix and tokenise a corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.llm import bpe, exact_dedup, mixing, quality_model, simhash
from tickstats.llm.queries import MAX_BITS, SHINGLE_WORDS, documents
from tickstats.session import fresh_output_dir
from tickstats.sources.feed import read_table, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier, learnt from the labels table, rejects."""
    return quality_model.keep_good(docs, read_table(spark, table_path(data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, only the document with the smallest doc_id stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates, only the document with the smallest doc_id stays."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each document as often as its source's share of the mix asks for."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token ids, with the text that the ids decode to."""
    vocabulary = bpe.share_vocabulary(spark, bpe.ranks_path())
    coded = bpe.decode_ids(bpe.encode_text(docs.select("doc_id", "source", "lang", "text"), vocabulary), vocabulary)
    return coded.selectExpr(
        "doc_id", "source", "lang", "token_ids", "size(token_ids) AS n_tokens", "decoded = CAST(coalesce(text, '') AS BINARY) AS exact"
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir`` and returns the last one's table."""
    folder = fresh_output_dir(spark, "corpus")
    docs = documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
