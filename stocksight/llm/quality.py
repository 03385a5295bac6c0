"""Quality classifier: histogram gradient-boosted trees over statistics of each text.

Training data are statistics of a bounded sample of labelled documents, a few
megabytes whatever the corpus holds, so the trees are grown in one process.
They are then flattened into arrays and walked for many documents at once
where the documents are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.text import SPACED, ngram_hashes, slices, word_hashes

#: Labelled documents to learn from at most, those with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000
#: Documents at or above this score pass.
THRESHOLD = 0.3

_CLASSES = {
    "upper": bytes(range(65, 91)),
    "lower": bytes(range(97, 123)),
    "digit": bytes(range(48, 58)),
    "space": b" \t",
    "line": b"\n\r",
    "stop": b".!?",
    "pause": b",;:",
    "quote": b"'\"`",
    "bracket": b"()[]{}<>",
    "symbol": b"#$%&*+-/=@\\^_|~",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "wide": bytes(range(128, 256)),
}
FEATURES = (*_CLASSES, "log_bytes", "log_words", "word_bytes", "distinct_words", "top_word", "distinct_phrases", "stop_after_words", "line_words")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts have zeros."""
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    classes = np.full(256, 255, np.uint8)
    for k, members in enumerate(_CLASSES.values()):
        classes[list(members)] = k
    for row, data, offsets in slices(texts):
        sizes = np.diff(offsets)
        rows = out[row : row + len(sizes)]
        words, first = word_hashes(data, offsets, SPACED)
        counts = np.diff(first)
        phrases = ngram_hashes(words, 3)
        kinds = classes[data]
        some = np.maximum(sizes, 1)
        for k, (begin, end, a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), first.tolist(), first[1:].tolist(), strict=False)):
            rows[k, : len(_CLASSES)] = np.bincount(kinds[begin:end], minlength=256)[: len(_CLASSES)]
            if b > a:
                own = np.sort(words[a:b])
                edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
                rows[k, -5], rows[k, -4] = (len(edges) - 1) / (b - a), np.diff(edges).max() / (b - a)
                own = np.sort(phrases[a : max(a, b - 2)])
                rows[k, -3] = (1 + np.count_nonzero(own[1:] != own[:-1])) / max(1, len(own))
        stops, lines = rows[:, 5].copy(), rows[:, 4].copy()
        rows[:, : len(_CLASSES)] /= some[:, None]
        rows[:, -8], rows[:, -7], rows[:, -6] = np.log1p(sizes), np.log1p(counts), sizes / np.maximum(counts, 1)
        rows[:, -2], rows[:, -1] = stops / np.maximum(counts, 1), counts / (lines + 1)
    return out


@dataclass
class Trees:
    """Complete binary trees of one depth as arrays: a row per tree, nodes in level order."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all rows going down one tree at a time."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, penalty: float = 5.0) -> Trees:
    """Boost trees on the logistic loss; splits are found on histograms of at most ``bins`` bins per feature.

    Without rows, or with one label only, the trees are empty and the score is
    the smoothed share of label 1.
    """
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    inner, width = 2**depth - 1, x.shape[1]
    out = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner), np.float32), np.zeros((0, inner + 1)), base)
    if len(y) < 2 or y.min() == y.max():
        return out
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1) + np.arange(width) * bins
    total = np.full(len(y), base)
    feature, threshold, leaf = (np.zeros((trees, n), t) for n, t in ((inner, np.int64), (inner, np.float32), (inner + 1, np.float64)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            begin, nodes = 2**level - 1, 2**level
            cell = ((node - begin)[:, None] * (width * bins) + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins) for v in (slope, curve))
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = left_g**2 / (left_h + penalty) + (all_g - left_g) ** 2 / (all_h - left_h + penalty) - all_g**2 / (all_h + penalty)
            for k in range(nodes):
                f, b = np.unravel_index(np.argmax(gain[k]), gain[k].shape)
                feature[t, begin + k] = f
                # Rows without a gain all go left.
                threshold[t, begin + k] = edges[f][b] if gain[k, f, b] > 1e-9 and b < len(edges[f]) else np.inf
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t, node - inner]
    return Trees(feature, threshold, leaf, base)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from: a fifth of all ids, by CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Trees learned from ``labels`` (doc_id, quality 0/1) and the texts of ``docs``.

    Uses up to ``sample_rows`` labelled ids outside the held-out fifth. Null
    ids and labels are left out; of an id's repeated labels the smallest counts.
    """
    usable = labels.filter("doc_id is not null and quality is not null").filter(~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("label double, x array<float>").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists], names=schema.names)

    # The sample's size is bounded by its limit, so it can be broadcast.
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    # Sorted, so that the trees don't depend on the order in which tasks end.
    found = rows.select("doc_id", "label", "text").mapInArrow(run, schema).toArrow().sort_by("doc_id")
    x = found.column("x").combine_chunks()
    x = (x.flatten() if len(found) else pa.array([], pa.float32())).to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    return grow_trees(x, found.column("label").to_numpy())


def score_quality(docs: DataFrame, trees: Trees, name: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``name`` from 0 to 1; higher means that label 1 is likelier.

    Only the text decides; null texts count as empty. All columns and rows
    stay; a column that had the name before is replaced.
    """
    docs = docs.drop(name)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(text_statistics(batch.column("text").cast(pa.string())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(run, schema)


def keep_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``docs`` whose score reaches ``threshold``, by trees learned from ``labels``; all columns stay."""
    scored = score_quality(docs, train_quality(docs, labels), "_quality_score")
    return scored.filter(F.col("_quality_score") >= threshold).select(docs.columns)
