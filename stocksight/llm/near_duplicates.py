"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct set of word shingles gets a MinHash signature, read in several
orders. In each order the signatures are sorted, and those that share a prefix
form a region. A document's neighbour in a sorted order is the one with the
longest common prefix, so the depth of the match adapts to how dense the
region is. Neighbours are the first candidates; after these are linked, pairs
of a region that are still apart and look alike are candidates too, at last in
blocks. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.graph import components, few, small
from stocksight.llm.text import SPACED, mix, ngram_hashes, slices, word_hashes
from stocksight.session import checkpoint_dir

#: Sorted orders, and the signature values that a region shares at least. A
#: pair of similarity 0.75 shares no region with probability (1 - 0.75**4)**32 < 1e-5.
TREES, DEPTH = 32, 4
VALUES = TREES * DEPTH
#: Share of equal signature values from which a pair is confirmed on its sets: 4 standard deviations below 0.75.
LIKELY = 0.6
#: Rows of a region compared with each other at once; a larger region is compared in overlapping stretches of its order.
STRETCH = 4096
#: Shingles of the documents that are held together while others are compared with all of them.
BLOCK_SHINGLES = 100_000

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_runs(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice: first row, shingle hashes in text order, and each text's end among them.

    A text of fewer than ``size`` words, but not none, has all its words as its
    only shingle.
    """
    for row, data, offsets in slices(texts):
        words, first = word_hashes(data, offsets, SPACED)
        counts = np.diff(first)
        hashes = np.zeros(len(words), np.uint64)
        grams = ngram_hashes(words, size)
        hashes[: len(grams)] = grams
        valid = np.arange(len(words)) <= np.repeat(first[1:] - size, counts)
        for few in range(1, size):
            at = first[:-1][counts == few]
            if len(at):
                hashes[at] = ngram_hashes(words, few)[at]
                valid[at] = True
        yield row, hashes[valid], np.cumsum(np.where(counts >= size, counts - size + 1, np.minimum(counts, 1)))


def _sets(hashes: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    begin = 0
    for end in ends.tolist():
        x = np.sort(hashes[begin:end])
        yield x[np.append(True, x[1:] != x[:-1])] if len(x) else x
        begin = end


def signatures(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per row: doc_id, ``n_shingles``, a 128-bit digest of the shingle set, and keys and labels of the sorted orders.

    ``keys`` identify the regions (the first values of an order); ``labels``
    hold one byte of each of the next eight values. Texts without words have
    null digests.
    """
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n_shingles long, d1 long, d2 long, keys array<long>, labels array<long>").fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, ends in shingle_runs(batch.column("text"), size):
                n = len(ends)
                counts, digests = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
                for k, x in enumerate(_sets(hashes, ends)):
                    counts[k], digests[0, k], digests[1, k] = len(x), x.sum(dtype=np.uint64), mix(x).sum(dtype=np.uint64)
                some = counts > 0
                begins = (ends - np.diff(ends, prepend=0))[some]
                least = np.empty((VALUES, int(some.sum())), np.uint64)
                for k in range(VALUES if some.any() else 0):
                    np.minimum.reduceat(hashes * _FACTORS[k], begins, out=least[k])
                least = mix(least)
                factors = np.array([3, 5, 7, 11], np.uint64)[None, :, None]
                keys = mix((least.reshape(TREES, DEPTH, -1) * factors).sum(1, dtype=np.uint64) + np.arange(TREES, dtype=np.uint64)[:, None])
                marks = (least & np.uint64(255)).astype(np.uint8)
                labels = np.stack([np.roll(marks, -DEPTH * (t + 1), 0)[:8].T for t in range(TREES)], 1)
                lists = np.append(0, np.cumsum(some * TREES)).astype(np.int32)
                arrays = [pa.ListArray.from_arrays(lists, pa.array(x)) for x in (keys.T.ravel().view(np.int64), np.ascontiguousarray(labels).view(">i8").astype(np.int64).ravel())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), pa.array(counts), *(pa.array(d.view(np.int64), mask=~some) for d in digests), *arrays],
                    names=schema.names,
                )

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets share at least ``percent`` of their union."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[x for _, hashes, ends in shingle_runs(batch.column(c), size) for x in _sets(hashes, ends)] for c in ("text_a", "text_b")]
            linked = []
            for x, y in zip(*sides, strict=True):
                both = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    joined = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, pairs.select("a", "b").schema)


def confirm_blocks(visits: DataFrame, members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) from visiting documents to the components of a block's members.

    ``visits`` has doc_id and block, ``members`` doc_id, block and component.
    Each visitor is compared with the full shingle sets of all members, and
    linked to each component of which one shares at least ``percent`` of the
    union. A block's members are held in memory while its visitors stream by,
    so no row is made per pair.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sets, names, held = None, [], [], None
        for batch in batches:
            blocks, ids, of = (batch.column(c).to_pylist() for c in ("block", "doc_id", "component"))
            links: list[tuple[int, int]] = []
            for k, x in enumerate(x for _, hashes, ends in shingle_runs(batch.column("text"), size) for x in _sets(hashes, ends)):
                if blocks[k] != block:
                    block, sets, names, held = blocks[k], [], [], None
                if not len(x):
                    continue
                if of[k] is not None:
                    sets.append(x)
                    names.append(of[k])
                elif sets:
                    if held is None:
                        lengths = np.array([len(y) for y in sets])
                        held = np.concatenate(sets), np.cumsum(lengths) - lengths, lengths, np.array(names)
                    hashes, begins, lengths, components_of = held
                    both = np.add.reduceat(x[np.minimum(np.searchsorted(x, hashes), len(x) - 1)] == hashes, begins, dtype=np.int64)
                    linked = 100 * both >= percent * (lengths + len(x) - both)
                    links += [(ids[k], c) for c in np.unique(components_of[linked]).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    visited = members.join(visits.select("block").distinct(), "block", "left_semi").select("doc_id", "block", "component")
    rows = visited.union(visits.select("doc_id", "block", F.lit(None).cast("long"))).join(texts, "doc_id")
    ordered = rows.repartition("block").sortWithinPartitions("block", F.col("component").isNull(), "doc_id")
    return ordered.select("block", "doc_id", "component", "text").mapInArrow(run, "a long, b long")


def _alike(key: dict[str, np.ndarray], compared: int, most: int | None) -> Iterator[tuple[int, list[int]]]:
    """Rows of one region, each with the targets of those of other components that look alike; of ``most``, the most alike.

    Rows before ``compared`` have been compared with each other already. The
    largest component is never compared with itself, so a region that is
    nearly linked costs no more than its few remaining rows times its size.
    """
    names, of, counts = np.unique(key["component"], return_inverse=True, return_counts=True)
    if len(names) < 2:
        return
    largest, order = of == counts.argmax(), np.arange(len(of))
    for k in np.flatnonzero(~largest).tolist():
        other = (of != of[k]) & (largest | (order > k))
        if k < compared:
            other[:compared] = False
        other = np.flatnonzero(other)
        equal = (key["marks"][other] == key["marks"][k]).mean(1)
        likely = np.flatnonzero(equal >= LIKELY)
        other = other[likely if most is None else likely[np.argsort(-equal[likely], kind="stable")[:most]]]
        if len(other):
            yield int(key["doc_id"][k]), np.unique(key["target"][other]).tolist()


def _candidates(batches: Iterable[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    """``_alike`` for every region of rows sorted by region and label, with at most a few stretches in memory."""
    held: dict[str, np.ndarray] | None = None
    compared = 0
    for batch in itertools.chain(batches, [None]):
        found: list[tuple[int, list[int]]] = []
        if batch is not None:
            rows = {c: batch.column(c).to_numpy() for c in ("key", "doc_id", "component", "target")}
            rows["marks"] = batch.column("marks").flatten().to_numpy().view(np.uint8).reshape(len(batch), VALUES)
            held = rows if held is None else {c: np.concatenate([held[c], x]) for c, x in rows.items()}
        if held is None:
            continue
        cuts = [0, *(np.flatnonzero(np.diff(held["key"])) + 1).tolist()]
        if batch is None:
            cuts.append(len(held["key"]))
        for begin, end in itertools.pairwise(cuts):
            found += _alike({c: x[begin:end] for c, x in held.items()}, compared, most)
            compared = 0
        held = {c: x[cuts[-1] :] for c, x in held.items()}
        if len(held["key"]) >= 2 * STRETCH:
            found += _alike(held, compared, most)
            held, compared = {c: x[-STRETCH:] for c, x in held.items()}, STRETCH
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.int64()), pa.array([y for _, y in found], pa.list_(pa.int64()))], names=["node", "others"])


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id bigint, text).

    Two documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` % of their union. Words are separated by white space,
    with A-Z lower-cased; a text with fewer words has them all as one shingle.
    Returns one row per doc_id: ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, itself included) and ``kept`` (whether that is
    its own).

    Texts that are null or have no words are linked with nothing. Rows that
    repeat a doc_id count as one document, with the text of the most shingles.
    Rows without a doc_id are left out. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    signed = signatures(docs.filter("doc_id is not null"), size)
    signed = signed.groupBy("doc_id").agg(F.max(F.struct("n_shingles", "d1", "d2", "keys", "labels")).alias("x")).select("doc_id", "x.*").checkpoint()
    # One document stands for all with the same set, however many there are.
    sets = signed.filter("d1 is not null").groupBy("d1", "d2").agg(F.min(F.struct("doc_id", "n_shingles", "keys", "labels")).alias("x")).select("d1", "d2", "x.*").checkpoint()
    places = sets.select("doc_id", F.explode(F.arrays_zip("keys", "labels")).alias("x")).select("doc_id", F.col("x.keys").alias("key"), F.col("x.labels").alias("label"))
    order = Window.partitionBy("key").orderBy("label", "doc_id")
    places = places.withColumns({"before": F.lag("doc_id").over(order), "after": F.lead("doc_id").over(order)})
    places = places.filter("before is not null or after is not null").drop("after").checkpoint()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(small(few(places.select("doc_id").distinct()).checkpoint()), "doc_id", "left_semi")
    texts = few(texts).checkpoint()

    # First the two neighbours that most orders agree on, then what is left apart.
    neighbours = places.filter("before is not null").groupBy(F.greatest("doc_id", "before").alias("a"), F.least("doc_id", "before").alias("b")).count()
    best = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    links = few(confirm(few(neighbours.withColumn("rank", F.row_number().over(best)).filter("rank <= 2")), texts, size, percent)).checkpoint()
    marks = sets.select("doc_id", F.array(*(F.col("labels")[t] for t in range(0, TREES, 2))).alias("marks"))

    def alike(found: DataFrame, targets: DataFrame, most: int | None) -> DataFrame:
        """Pairs (node, other): a document and the target of one of another component that looks alike in some region."""
        placed = places.select("key", "label", "doc_id").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
        rows = few(placed).join(apart, "key").join(targets, "doc_id").select("key", "label", "doc_id", "component", "target", "marks")
        ordered = rows.repartition("key").sortWithinPartitions("key", "label", "doc_id")
        lists = few(ordered.mapInArrow(functools.partial(_candidates, most=most), "node long, others array<long>"))
        # A pair is found in each order in which it shares a region, so the lists are merged before they are unfolded.
        lists = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
        return lists.select("node", F.explode("others").alias("other"))

    # The most alike pairs join nearly all of a large group.
    pairs = alike(components(links).withColumnRenamed("node", "doc_id"), marks.withColumn("target", F.col("doc_id")), 2)
    pairs = few(few(pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"))).distinct()).checkpoint()
    likeness = components(links.union(pairs)).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    links = few(links.union(confirm(pairs, texts, size, percent))).checkpoint()

    # What is still apart is compared with whole blocks of look-alikes, since a large group may hold many that never link.
    clustered = sets.select("doc_id", "n_shingles").join(likeness, "doc_id", "left").withColumn("cluster", F.coalesce("cluster", "doc_id"))
    parts = clustered.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    block = F.xxhash64("cluster", F.pmod(F.xxhash64("doc_id"), "parts"))
    blocks = few(clustered.join(parts, "cluster").select("doc_id", block.alias("target"))).checkpoint()
    found = components(links).withColumnRenamed("node", "doc_id")
    visits = few(alike(found, marks.join(blocks, "doc_id"), None).toDF("doc_id", "block")).checkpoint()
    members = blocks.join(found, "doc_id", "left").select("doc_id", F.col("target").alias("block"), F.coalesce("component", "doc_id").alias("component"))
    links = few(links.union(confirm_blocks(visits, members, texts, size, percent))).checkpoint()
    found = components(links)

    standing = sets.select("d1", "d2", F.col("doc_id").alias("node")).join(found, "node", "left").select("d1", "d2", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "d1", "d2").join(standing, ["d1", "d2"], "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def remove_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest doc_id.

    All columns stay. Of rows that repeat a doc_id one stays. Rows without a
    doc_id, and texts without words, stay.
    """
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id").checkpoint()
    gone = near_duplicates(docs, size, percent).filter("not kept").select("doc_id").checkpoint()
    left = docs.join(small(gone), "doc_id", "left_anti")
    if repeated.isEmpty():
        return left.select(docs.columns)
    once = left.join(small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(small(repeated), "doc_id", "left_anti").select(docs.columns).union(once.select(docs.columns))
