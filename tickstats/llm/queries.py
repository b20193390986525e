"""Corpus jobs: each takes ``(spark, data_dir)``, reads whole tables there and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstats.llm import (
    alignment,
    bpe,
    clustering,
    exact_dedup,
    language_id,
    minhash,
    mixing,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    token_shards,
    warc,
)
from tickstats.session import fresh_output_dir
from tickstats.sources.feed import read_table, table_path

#: Near duplicates: words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: Least similarity of the word sets that MinHash links.
SET_SIMILARITY = 0.85
SHARDS = 24
#: Words that each worker remembers while it tokenises the whole corpus.
WORDS_KEPT = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "documents"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return bpe.token_digests(documents(spark, data_dir), bpe.share_vocabulary(spark, bpe.ranks_path(), WORDS_KEPT))


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the documents' token ids to shard files and returns what these hold."""
    folder = fresh_output_dir(spark, "token_shards")
    token_shards.write_token_shards(documents(spark, data_dir), folder, token_shards.tokenizer_json())
    return token_shards.shard_checksums(spark.read.schema(token_shards.BLOCK_SCHEMA).parquet(folder))


def web_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the pages to WARC files and returns their merged capture history."""
    folder = fresh_output_dir(spark, "archives")
    warc.write_archives(read_table(spark, table_path(data_dir, "pages")), folder)
    history = warc.capture_history(warc.read_archives(spark, folder))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return history.select(*first, "url_key", "captured_at")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each document's text, and how many have that text."""
    return exact_dedup.exact_duplicate_report(documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per document and whether the quality rules keep it."""
    return quality_rules.quality_rule_report(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learnt quality score per document."""
    return quality_model.quality_scores(documents(spark, data_dir), read_table(spark, table_path(data_dir, "labels")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place there."""
    return sharding.shard_report(documents(spark, data_dir), SHARDS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return language_id.identify_languages(documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mixture_report(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    return simhash.near_duplicate_report(documents(spark, data_dir), SHINGLE_WORDS, MAX_BITS)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding vector."""
    return clustering.cluster_report(read_table(spark, table_path(data_dir, "embeddings")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of each document among those with nearly the same shingles."""
    return minhash.near_duplicates(documents(spark, data_dir), SHINGLE_WORDS, SET_SIMILARITY)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    return alignment.align_tokens(documents(spark, data_dir), token_shards.tokenizer_json(), alignment.piece_model())
