"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; all but the
last return the columns of ``docs``. Run the stages with ``run``, or write each
one's result and read it again as the next one's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm import decontaminate, lines, near_duplicates, packing, quality
from stocksight.llm.queries import vocabulary_ranks
from stocksight.session import checkpoint_dir
from stocksight.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    return quality.keep_quality(docs, read_table(spark, root, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without their site's boilerplate lines; those that held nothing else go."""
    stripped = lines.strip_boilerplate(docs).filter((F.col("lines_removed") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        stripped = stripped.withColumn("n_chars", F.when(F.col("lines_removed") > 0, length).otherwise(F.col("n_chars")))
    return stripped.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.remove_leaks(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return packing.pack_documents(docs, vocabulary_ranks())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed sequences of the documents under ``root``.

    Each stage's result is written below the session's checkpoint folder and
    read again, so a lost executor costs one stage at most.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
