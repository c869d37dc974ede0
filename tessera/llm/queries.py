"""Corpus jobs over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import append_columns
from .exact_dedup import exact_duplicates
from .html_text import extract_text
from .near_dedup import near_duplicates
from .packing import pack_sequences, with_lengths
from .pieces import encode_documents, read_vocabulary
from .quality_model import fit_quality, score_quality
from .quality_rules import COUNTS, apply_quality_rules, fit_quality_trees
from .ranked_search import rank_documents
from .repeated_passages import remove_repeats
from .secrets import scan_secrets
from .token_alignment import align_tokens, read_tokenizers
from .toxicity import fit_toxicity, score_toxicity

FIXED_KINDS = ("assign", "access", "hex")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(parts: int):
    """A stable number below ``parts`` for each document id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def predictions(scored: DataFrame, score: str, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the fixed kinds, and all spans as text."""
    def start():
        def summary(rows):
            kinds = [[s.split(":")[0] for s in spans] for spans in rows]
            base = [",".join(s for s in spans if not s.startswith("novel")) for spans in rows]
            return [*([k.count(kind) for k in kinds] for kind in FIXED_KINDS),
                    [hashlib.sha256(b.encode()).hexdigest() for b in base],
                    [",".join(spans) for spans in rows]]
        return summary

    documents = table(spark, folder, "documents").select("doc_id", "text")
    spans = scan_secrets(documents, redacted=False).select("doc_id", "secret_spans")
    fields = {f"n_{kind}": "bigint" for kind in FIXED_KINDS}
    fields |= {"base_sha256": "string", "spans": "string"}
    return append_columns(spans, ["secret_spans"], fields, start).select("doc_id", *fields)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(table(spark, folder, "documents"), words=2)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays among those with the same text."""
    return exact_duplicates(table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return (encode_documents(documents, read_vocabulary())
            .select("doc_id", "n_tokens", "token_ids", "round_trip"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    trees = fit_quality_trees(documents, table(spark, folder, "labels"))
    return (apply_quality_rules(documents, trees)
            .select("doc_id", *COUNTS, "base_failed", "kept", "quality_score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The length bucket and batch of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return pack_sequences(with_lengths(documents).select("doc_id", "length"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for testing."""
    documents, held_out = table(spark, folder, "documents").select("doc_id", "text"), fold(4) == 2
    model = fit_toxicity(documents, table(spark, folder, "labels").where(~held_out))
    return predictions(score_toxicity(documents, model), "toxicity", held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for testing."""
    documents, held_out = table(spark, folder, "documents").select("doc_id", "text"), fold(5) == 0
    model = fit_quality(documents, table(spark, folder, "labels").where(~held_out))
    return predictions(score_quality(documents, model), "quality_score", held_out)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that the corpus holds earlier."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept_text")


def documents_for_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that are closest to each benchmark item in their terms."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_tokens(table(spark, folder, "documents"), read_tokenizers())
