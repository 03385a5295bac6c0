"""Find and remove benchmark passages in training documents.

The benchmark's n-gram windows are hashed into a set that is broadcast to all
tasks. Each task scans its documents' word windows against the set and
verifies every hit on the words themselves. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.text import ALPHANUMERIC, LOWER_VALUES, find_words, ngram_hashes, prefix_sums, slices, span_hash

#: Benchmark bytes in one broadcast block; a larger benchmark is scanned in several blocks.
BLOCK_BYTES = 16 << 20


def benchmark_windows(rows: Iterable[tuple[str | None, str | None]], n: int) -> dict[int, tuple[np.ndarray, list[bytes], list[list[str]]]]:
    """Distinct windows by length in words: sorted hashes, the words, and the items that hold them.

    An item of at least ``n`` words gives all runs of ``n`` words; a shorter one
    is a single window; one without words gives none.
    """
    found: dict[int, dict[bytes, tuple[int, set[str]]]] = {}
    for item, text in rows:
        for _, data, offsets in slices(pa.array([text], pa.string())):
            starts, ends, _ = find_words(data, offsets, ALPHANUMERIC)
            if not len(starts):
                continue
            size = min(n, len(starts))
            raw = data.tobytes().lower()
            words = [raw[a:b] for a, b in zip(starts, ends, strict=True)]
            hashes = ngram_hashes(span_hash(prefix_sums(data, LOWER_VALUES), starts, ends), size)
            for k, h in enumerate(hashes.tolist()):
                key = b" ".join(words[k : k + size])
                items = found.setdefault(size, {}).setdefault(key, (h, set()))[1]
                if item is not None:
                    items.add(item)
    out = {}
    for size, windows in found.items():
        ordered = sorted((h, key, sorted(items)) for key, (h, items) in windows.items())
        out[size] = (np.array([x[0] for x in ordered], np.uint64), [x[1] for x in ordered], [x[2] for x in ordered])
    return out


def _matches(data, starts, ends, first, words, windows) -> Iterator[tuple[int, int, int, list[str]]]:
    """(text, first word, number of words, items) of every verified window."""
    for size, (hashes, keys, items) in windows.items():
        grams = ngram_hashes(words, size)
        seen = np.zeros(1 << 20, bool)
        seen[hashes >> np.uint64(44)] = True
        near = np.flatnonzero(seen[grams >> np.uint64(44)])
        at = np.searchsorted(hashes, grams[near])
        hit = hashes[np.minimum(at, len(hashes) - 1)] == grams[near]
        near, at = near[hit], at[hit]
        texts = np.searchsorted(first, near, "right") - 1
        for doc, k, j in zip(texts.tolist(), near.tolist(), at.tolist(), strict=True):
            if k + size > first[doc + 1]:
                continue
            key = b" ".join(data[a:b].tobytes().lower() for a, b in zip(starts[k : k + size], ends[k : k + size], strict=True))
            while j < len(hashes) and hashes[j] == grams[k]:
                if keys[j] == key:
                    yield doc, k - int(first[doc]), size, items[j]
                j += 1


def _merged(spans: np.ndarray) -> np.ndarray:
    """Union of half-open spans, as sorted disjoint spans."""
    if len(spans) < 2:
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(spans) - 1]])]])


def _blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of about ``BLOCK_BYTES`` bytes, at least one block."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row.item, row.text))
        size += len(row.text or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


_STATE = "text string, n_words long, n_hit long, items array<string>, hits array<array<long>>, spans array<array<long>>"


def find_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 10, carry: str | None = None) -> DataFrame:
    """Benchmark windows in each document of ``docs`` (doc_id, text), against ``benchmark`` (item_id, text).

    Words are runs of ASCII letters and digits or characters beyond ASCII, with
    A-Z lower-cased. Returns one row per input row: the id, ``n_words``,
    ``n_hit`` (words inside any occurring window), ``items`` (distinct ids of
    the items found, as sorted strings) and ``spans`` (``[start, end)`` bytes
    of the hit passages, disjoint and in order). ``carry`` names one more
    column to return unchanged.

    Null and empty texts have no words and no hits. Repeated rows are scanned
    on their own. Items without words match nothing; an item with a null id
    counts for ``n_hit`` but not for ``items``. An empty benchmark finds
    nothing. Other columns of either table are ignored.
    """
    spark = docs.sparkSession
    kept = ["doc_id"] + [carry] * bool(carry)
    schema = T.StructType([*(docs.schema[c] for c in kept), *T._parse_datatype_string(_STATE).fields])
    types = [pa.list_(pa.string()), pa.list_(pa.list_(pa.int64())), pa.list_(pa.list_(pa.int64()))]

    def scan(windows):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = windows.value
            for batch in batches:
                n_words, n_hit = np.zeros(batch.num_rows, np.int64), np.array(batch.column("n_hit"))
                items, hits, spans = (batch.column(c).to_pylist() for c in ("items", "hits", "spans"))
                for row, data, offsets in slices(batch.column("text")):
                    starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
                    n_words[row : row + len(offsets) - 1] = np.diff(first)
                    words = span_hash(prefix_sums(data, LOWER_VALUES), starts, ends)
                    by_text: dict[int, list] = {}
                    for doc, k, size, of in _matches(data, starts, ends, first, words, table):
                        by_text.setdefault(doc, []).append((k, k + size, of))
                    for doc, found in by_text.items():
                        at = row + doc
                        merged = _merged(np.array([*(hits[at] or []), *(x[:2] for x in found)], np.int64))
                        n_hit[at] = (merged[:, 1] - merged[:, 0]).sum()
                        hits[at] = merged.tolist()
                        places = merged + first[doc]
                        spans[at] = (np.column_stack([starts[places[:, 0]], ends[places[:, 1] - 1]]) - offsets[doc]).tolist()
                        items[at] = sorted({*(items[at] or []), *(i for x in found for i in x[2])})
                columns = [*(batch.column(c) for c in kept), batch.column("text"), pa.array(n_words), pa.array(n_hit)]
                columns += [pa.array(x, kind) for x, kind in zip((items, hits, spans), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return run

    empty = [F.lit(0).cast("long").alias(c) for c in ("n_words", "n_hit")]
    empty += [F.lit(None).cast(schema[c].dataType).alias(c) for c in ("items", "hits", "spans")]
    frame = docs.select(*kept, F.col("text").cast("string").alias("text"), *empty)
    for block in _blocks(benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))):
        frame = frame.mapInArrow(scan(spark.sparkContext.broadcast(benchmark_windows(block, n))), schema)
    filled = [F.coalesce(c, F.array().cast(schema[c].dataType)).alias(c) for c in ("items", "spans")]
    return frame.select(*kept, *(["text"] if carry else []), "n_words", "n_hit", *filled)


def leak_report(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``find_leaks`` as one flat row per document.

    ``items_sha256`` is the hash of the found item ids, sorted as strings and
    joined by commas; ``contaminated`` tells whether any word is hit.
    """
    found = find_leaks(docs, benchmark, n)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
        "spans",
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 10, whole: bool = True) -> DataFrame:
    """``docs`` without benchmark passages; all columns stay.

    ``whole`` removes each document that holds a passage; otherwise only the
    passages' bytes go and the rest of the text stays. Clean rows, null texts
    included, come back unchanged.
    """
    packed = docs.select("doc_id", "text", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    found = find_leaks(packed, benchmark, n, carry="row")
    if whole:
        return found.filter("n_hit = 0").select("row.*")
    # Cut from the last passage to the first, on bytes, so that earlier offsets stay true.
    raw = F.aggregate(
        F.reverse("spans"),
        F.encode(F.col("row.text"), "UTF-8"),
        lambda text, span: F.concat(F.substring(text, F.lit(1), span[0].cast("int")), F.substring(text, span[1].cast("int") + 1, F.length(text))),
    )
    cleaned = F.when(F.size("spans") > 0, F.decode(raw, "UTF-8")).otherwise(F.col("row.text"))
    return found.withColumn("cleaned", cleaned).select(*(F.col("cleaned").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
