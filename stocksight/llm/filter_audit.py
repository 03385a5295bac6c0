"""Show how quality filters interact: what each removes, in any order, and its fair share.

Each document is reduced to the set of filters that it fails. A table of how
many documents each coalition of filters removes then answers for all orders at
once: a step removes the difference of two coalitions. A filter's Shapley value
comes from the same table, by constrained least squares in exact fractions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.text import SPACED, byte_class, find_words, prefix_sums, slices, span_hash

#: Fewest words; least share of distinct words and largest share of capitals, in percent; characters that none may hold.
LEAST_WORDS, DISTINCT_SHARE, CAPITAL_SHARE, BARRED = 200, 50, 3, b"#$%&*|"
#: The filters in the order of their bits: short, repetitive, capitals, barred characters, copy.
FILTERS = "ABCDE"
_CAPITALS, _BARRED = byte_class(inside=bytes(range(65, 91))), byte_class(inside=BARRED)


def failed_text_filters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the filters A to D that it fails, as the sum of their bits 1, 2, 4 and 8."""

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[offsets])

    starts, ends, first = find_words(data, offsets, SPACED)
    words = np.diff(first)
    text = np.repeat(np.arange(len(words)), words)
    hashes = span_hash(prefix_sums(data), starts, ends)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)]
    distinct = np.bincount(text[new], minlength=len(words))
    characters = per_text((data & 0xC0) != 0x80)
    failed = [words < LEAST_WORDS, 100 * distinct < DISTINCT_SHARE * words, 100 * per_text(_CAPITALS[data]) > CAPITAL_SHARE * characters, per_text(_BARRED[data]) > 0]
    return sum(x.astype(np.int32) << k for k, x in enumerate(failed))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of documents per part and set of failed filters: part, failed, documents, good, toxic.

    ``part`` is the language, or an empty string without one; ``failed`` sums
    the bits of the filters. A text fails E if a smaller doc_id has the same one
    anywhere in the table. ``good`` and ``toxic`` count documents with label
    quality = 1 and toxic = 1.

    Null texts are empty. Repeated rows count each; those of the smallest doc_id
    don't fail E. Rows without a doc_id come after all others. Of several labels
    of a document, one that says good (or toxic) decides.
    """
    identity = docs.schema["doc_id"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                own = batch.slice(row, len(offsets) - 1)
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), own.column("part"), pa.array(failed_text_filters(data, offsets)), pa.array(digests, pa.binary())], names=["doc_id", "part", "failed", "digest"])

    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string").alias("text"))
    judged = texts.mapInArrow(run, T.StructType([identity, *T._parse_datatype_string("part string, failed int, digest binary").fields]))
    judged = judged.groupBy("doc_id", "part", "failed", "digest").agg(F.count("*").alias("copies"))
    marks = labels.groupBy("doc_id").agg(*(F.coalesce(F.max((F.col(of) == 1).cast("int")), F.lit(0)).alias(mark) for of, mark in (("quality", "good"), ("toxic", "toxic"))))
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])

    # Copies are added up before they meet, so a text on a third of all rows costs a few rows.
    rank = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id")
    alike = marked.groupBy("digest", "part", "failed", "good", "toxic").agg(F.sum("copies").alias("n"), F.min(F.struct(rank.alias("rank"), "copies")).alias("first"))
    least = F.min("first.rank").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.rank") == least, F.col("first.copies")).otherwise(0)
    split = alike.withColumn("originals", originals).select(
        "part", "good", "toxic", F.explode(F.array(F.struct("failed", F.col("originals").alias("n")), F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))).alias("x")
    )
    return split.groupBy("part", "x.failed").agg(F.sum("x.n").alias("documents"), *(F.sum(F.col("x.n") * F.col(c)).alias(c) for c in ("good", "toxic")))


def coalition_removals(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Documents that each set of filters removes together, by the sum of the filters' bits."""
    sets = np.arange(1 << filters)
    return ((sets[:, None] & failed[None, :]) != 0) @ counts


def shapley_values(removals: list[int]) -> list[Fraction]:
    """Each filter's share in what all remove, from the removals of all coalitions.

    The shares are the additive game that fits the coalitions best, weighted by
    the Shapley kernel, among those that add up to what all filters remove.
    """
    n = len(removals).bit_length() - 1
    kernel = [Fraction(0), *(Fraction(n - 1, comb(n, k) * k * (n - k)) for k in range(1, n)), Fraction(0)]
    rows = [[Fraction(0)] * n + [Fraction(1), Fraction(0)] for _ in range(n)]
    for members in range(1, len(removals) - 1):
        weight = kernel[members.bit_count()]
        for i in range(n):
            if members >> i & 1:
                rows[i][-1] += weight * removals[members]
                for j in range(n):
                    rows[i][j] += weight * (members >> j & 1)
    rows.append([Fraction(1)] * n + [Fraction(0), Fraction(removals[-1])])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [x - rows[r][k] * y for x, y in zip(rows[r], rows[k], strict=True)]
    return [row[-1] for row in rows[:n]]


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of each order, from ``counts`` as ``failed_filters`` returns them.

    One row per part, ``filter_order`` (all orders of the letters ``filters``,
    applied from left to right) and ``step`` from 1: documents ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed ones, and ``shapley``, what its filter
    removes summed over all orders. An empty table has no part and no rows.
    """
    n = len(filters)
    orders = list(permutations(range(n)))
    which = np.array(orders)
    after = np.cumsum(1 << which, axis=1)
    before = after - (1 << which)
    names = ["".join(filters[k] for k in order) for order in orders]
    every = (1 << n) - 1

    def run(table: pa.Table) -> pa.Table:
        failed = table.column("failed").to_numpy()
        documents, good, toxic = (coalition_removals(failed, table.column(c).to_numpy(), n) for c in ("documents", "good", "toxic"))
        total = int(table.column("documents").to_numpy().sum())
        shares = np.array([int(x * factorial(n)) for x in shapley_values(documents.tolist())])
        removed = documents[after] - documents[before]
        columns = {
            "kept": total - documents[after],
            "removed": removed,
            "redundant": documents[1 << which] - removed,
            "unique_fails": documents[every] - documents[every - (1 << which)],
            "good_lost": good[after] - good[before],
            "toxic_lost": toxic[after] - toxic[before],
            "shapley": shares[which],
        }
        keys = {"part": [table.column("part")[0].as_py()] * which.size, "filter_order": np.repeat(names, n).tolist(), "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))}
        return pa.table({**keys, **{k: x.ravel() for k, x in columns.items()}})

    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInArrow(run, schema)
