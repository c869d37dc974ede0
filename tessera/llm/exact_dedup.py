"""Exact deduplication of documents by content hash.

Texts count as equal when they are the same after every run of ASCII white space is replaced by
one space. Rows are grouped by a 128-bit hash together with the text itself, so equal hashes
never merge different bytes, and each task combines its copies before the shuffle: a text that
a third of all rows share leaves each task as one row. The decision then travels back to the
documents by hash alone, without their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = ["content_hash", "text_sha256"]


def normalised_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null becomes empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def with_hashes(documents: DataFrame, content_hash=F.md5) -> DataFrame:
    """``documents`` with the hashes and the normalised form of their text."""
    text = documents.withColumn("normal_text", normalised_text(F.col("text")))
    return text.withColumns({"content_hash": content_hash("normal_text"),
                             "text_sha256": F.sha2("normal_text", 256)})


def equal_groups(keyed: DataFrame) -> DataFrame:
    """One row per distinct text: its hashes, smallest ``doc_id`` and number of rows."""
    return (keyed.groupBy(*HASHES, "normal_text")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .drop("normal_text"))


def exact_duplicates(documents: DataFrame, content_hash=F.md5) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of ``documents``.

    ``keep_id`` is the smallest ``doc_id`` among equal texts and ``kept`` marks its row. Null and
    empty texts are equal to each other. Rows that repeat a ``doc_id`` all carry its decision; a
    row without an id is kept only if no row of its group has one. Other columns are ignored, and
    an empty table gives an empty result. ``content_hash`` maps the text column to a hash.
    """
    keyed = with_hashes(documents.select("doc_id", "text"), content_hash)
    return (keyed.drop("text", "normal_text").join(equal_groups(keyed), HASHES)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :func:`exact_duplicates` marks as kept, as they were.

    Rows that repeat an id and its text are one document and stay together. All columns come back
    unchanged, whatever their names.
    """
    keyed = with_hashes(documents.select(F.struct("*").alias("document"), "doc_id", "text"))
    kept = keyed.join(equal_groups(keyed), HASHES).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return kept.select("document.*")
