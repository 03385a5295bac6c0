"""The corpus operators over the tables under a root folder, with production parameters.

Each function takes ``(spark, root)`` and reads whole tables named
``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm import decontaminate, exact_copies, filter_audit, language_model, lines, near_duplicates, packing, passages, quality, secrets, substrings, vector_codes
from stocksight.sources.tables import read_table

#: Rank file in the tokenizer folder.
VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_ranks(folder: str | None = None) -> bytes:
    """Content of the vocabulary's rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without their site's boilerplate lines, with the number of lines before and removed."""
    return lines.strip_boilerplate(read_table(spark, root, "documents")).select("doc_id", "source", "text", "lines", "lines_removed")


def minhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of each document, and the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontaminate.leak_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document and whether it passes, by trees learned from the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.train_quality(docs, read_table(spark, root, "labels")))
    passed = (F.col("quality_score") >= quality.THRESHOLD).cast("int")
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"), passed.alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages that an earlier document holds, and where these were."""
    return passages.drop_repeated_passages(read_table(spark, root, "documents")).select("doc_id", "text", "removed")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document's tokens in sequences of 1024."""
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary_ranks())


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in each document."""
    return secrets.secret_report(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log score of each document under the corpus's trigram model."""
    return language_model.score_documents(read_table(spark, root, "documents"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that a 50-byte string of an earlier document covers."""
    return substrings.repeated_bytes_report(read_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per language, in each order, and each one's share."""
    return filter_audit.audit_filters(filter_audit.failed_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels")))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """Short code of each embedding and what it loses."""
    return vector_codes.compression_report(read_table(spark, root, "embeddings"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of each document, and the one of each group to keep."""
    return exact_copies.exact_copies(read_table(spark, root, "documents"), ["doc_id"])
