"""Compress vectors into short codes: one codebook entry for each of their parts.

The codebooks are learned by Lloyd's rounds in which members stay where they
are. Parts of vectors live in partitions by (position, entry, salt). Each
round, an entry moves to the mean of its resident members, which their
partitions add up in place, and only parts that are now nearer to another entry
travel to that one's partition. All arithmetic is in whole numbers, so results
don't depend on how Spark deals the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.graph import small
from stocksight.session import checkpoint_dir

#: Parts of a vector, entries of each codebook, and rounds that move them.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Steps per unit, and the number of steps beyond which a component counts as that far, so that squares fit 64 bits.
STEPS, FARTHEST = 256, 1 << 24
#: Vectors for each salt: no owner gets many more members than this, even if all vectors are alike.
SALT_ROWS = 4096
#: Parts whose distances a task holds at a time.
HELD_PARTS = 1 << 13


def cut_vectors(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Whole-numbered components, by vector, part and place in the part; missing places at the end are 0."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), parts * width))
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(out * STEPS), -FARTHEST, FARTHEST).astype(np.int64).reshape(len(vectors), parts, width)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the nearest of ``entries`` (the first of several) and its squared distance."""
    which, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), HELD_PARTS):
        own = parts[at : at + HELD_PARTS]
        far = np.zeros((len(own), len(entries)), np.int64)
        for k in range(parts.shape[1]):
            far += (own[:, k, None] - entries[None, :, k]) ** 2
        which[at : at + HELD_PARTS] = far.argmin(axis=1)
        error[at : at + HELD_PARTS] = far.min(axis=1)
    return which, error


def _place(books: np.ndarray, salts: int):
    """Parts of vectors as members of their nearest entry; equal parts of a batch are one member with a weight."""
    count, _, width = books.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            cut = cut_vectors(batch.column("vector"), count, width)
            for position in range(count):
                own, weight = np.unique(cut[:, position], axis=0, return_counts=True)
                entry, _ = nearest(own, books[position])
                salt = (np.arange(len(own)) + seen) % salts
                part = pa.FixedSizeListArray.from_arrays(pa.array(own.ravel()), max(width, 1)).cast(pa.list_(pa.int64())) if width else pa.array([[]] * len(own), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), position, np.int32)), pa.array(entry.astype(np.int32)), pa.array(salt), part, pa.array(weight)], names=["position", "entry", "salt", "part", "weight"])
            seen += len(batch)

    return run


def _reassign(books: np.ndarray):
    """Members with ``next``, the entry that is nearest now."""
    width = books.shape[2]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            own = batch.column("part").flatten().to_numpy().reshape(len(batch), width)
            entry = np.zeros(len(batch), np.int32)
            for k in np.unique(position):
                entry[position == k] = nearest(own[position == k], books[k])[0]
            yield batch.append_column("next", pa.array(entry))

    return run


def learn_codebooks(vectors: DataFrame, first: np.ndarray, salts: int, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors`` (one array column ``vector``), from the ``first`` ones on: by position, entry and place.

    An entry without members stays as it is.
    """
    owner = ["position", "entry", "salt"]
    schema = "position int, entry int, salt long, part array<long>, weight long"
    books = first.copy()
    members = None
    for _ in range(rounds):
        if members is None:
            members = vectors.mapInArrow(_place(books, salts), schema).repartition(*owner)
        else:
            judged = members.mapInArrow(_reassign(books), f"{schema}, next int")
            movers = judged.filter("next != entry").withColumn("entry", F.col("next")).repartition(*owner)
            members = judged.filter("next = entry").union(movers).drop("next")
        members = members.checkpoint()
        sums = [F.sum(F.col("part")[k] * F.col("weight")) for k in range(books.shape[2])]
        for position, entry, weight, *total in members.groupBy("position", "entry").agg(F.sum("weight"), *sums).collect():
            books[position, entry] = [x // weight for x in total]
    return books


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks that decode them.

    Components are floored to steps of 1/256. Vectors are cut into equal
    ``parts``; the codebook of each starts as that part of the ``entries``
    smallest vec_ids. The table has one row per vector: vec_id, label, ``code``
    (the number of each part's entry, two hex digits each) and ``error`` (its
    squared distance in steps, summed over the parts).

    Vectors that are null or hold a null, NaN or infinite component are left
    out. Where lengths differ, or don't divide into equal parts, zeros are added
    at the end. Repeated rows are coded each and count each. Where a vec_id has
    several vectors, its smallest one starts the entry; rows without a vec_id
    start none. Components beyond 65,536 count as that. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook holds 1 to 256 entries")
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label").filter(F.col("vector").isNotNull() & finite)
    count, longest = kept.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = -(-(longest or 0) // parts)
    ids = [r[0] for r in kept.select("vec_id").filter("vec_id is not null").distinct().orderBy("vec_id").limit(entries).collect()]
    starts = kept.filter(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").collect()
    first = cut_vectors(pa.array([r["vector"] for r in starts] or [[]], pa.list_(pa.float64())), parts, width).transpose(1, 0, 2)
    books = learn_codebooks(kept.select("vector"), first, count // SALT_ROWS + 1, rounds)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = cut_vectors(batch.column("vector"), parts, width)
            code, error = zip(*(nearest(cut[:, k], books[k]) for k in range(parts)), strict=True)
            text = [row.tobytes().hex() for row in np.stack(code, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(np.sum(error, axis=0))], names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in kept.schema.fields}
    return kept.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), books


def decode_vectors(codes: DataFrame, books: np.ndarray) -> DataFrame:
    """``codes`` with ``vector``, the approximate vector that each code stands for (missing places at the end included)."""
    entries = F.array(*(F.array(*(F.array(*(F.lit(float(x) / STEPS) for x in entry)) for entry in book)) for book in books))
    number = lambda k: F.conv(F.substring("code", 2 * k + 1, 2), 16, 10).cast("int")
    return codes.withColumn("vector", F.concat(*(F.get(entries[k], number(k)) for k in range(len(books)))))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by position, entry and place, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compression_report(vectors: DataFrame) -> DataFrame:
    """``encode_vectors`` with the error of all vectors that share a label, and a digest of the codebooks."""
    codes, books = encode_vectors(vectors)
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(small(totals), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
