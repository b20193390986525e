"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step looks only at documents that the step before could not tell apart:

1. One scan notes each text's length and the hash of its first characters.
2. Lengths that occur once are dropped, then (length, prefix hash) pairs that occur once.
3. The whole text is hashed only for documents of a surviving pair.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space.  Groups are counted by partial aggregation, and tables
joined back to the documents are materialised first, so adaptive execution can
split the rows of a text that very many documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstats.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 256


def normalized(text_col: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")


def _signature(docs: DataFrame) -> DataFrame:
    """doc_id and normalised text with the text's length and prefix hash."""
    return docs.select("doc_id", normalized().alias("body")).select(
        "doc_id",
        "body",
        F.octet_length("body").alias("bytes"),
        F.xxhash64(F.substring("body", 1, PREFIX_CHARS)).alias("prefix"),
    )


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that more than one row has."""
    return rows.groupBy(*keys).count().filter("count > 1").drop("count")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per text that several rows have: text_sha256, keep_id, group_size, keep_rows.

    ``keep_id`` is the smallest doc_id of the group (null only when all are) and
    ``keep_rows`` the number of the group's rows that carry it.
    """
    signed = _signature(docs)
    short = cut_lineage(signed.drop("body"))
    same_length = short.join(_shared(short, "bytes"), "bytes", "left_semi")
    suspects = cut_lineage(_shared(same_length, "bytes", "prefix"))
    hashed = signed.join(suspects, ["bytes", "prefix"], "left_semi").select(
        "doc_id", F.sha2("body", 256).alias("text_sha256")
    )
    ids = hashed.groupBy("text_sha256", "doc_id").agg(F.count("*").alias("rows"))
    groups = ids.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"),
        F.sum("rows").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "rows"))["rows"].alias("keep_rows"),
    )
    return cut_lineage(groups.filter("group_size > 1"))


def exact_duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    A null text counts as empty.  Of equal texts the row with the smallest doc_id
    is kept; rows repeated with that same doc_id are all marked as kept, since
    they are the same document.  Other columns are ignored.
    """
    groups = duplicate_groups(docs)
    hashed = docs.select("doc_id", F.sha2(normalized(), 256).alias("text_sha256"))
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without those whose text an earlier doc_id has.

    Exactly one row of every group stays, also when rows are repeated with the same doc_id.
    """
    groups = duplicate_groups(docs)
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.sha2(normalized(), 256).alias("text_sha256"))
    kept = whole.join(groups, "text_sha256", "left").filter(
        F.col("group_size").isNull() | F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    )
    if not groups.filter("keep_rows > 1").isEmpty():
        kept = kept.dropDuplicates(["text_sha256"])
    return kept.select("row.*")
