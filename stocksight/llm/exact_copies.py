"""Find copies of whole texts by sorting the corpus by content.

Spark samples splitters, deals the normalised texts into ranges and sorts each
range on disk where it doesn't fit in memory. Copies then stand next to each
other, where their whole texts are compared. A group of copies may fill many
ranges: what touches a range's edge is merged by one small row per edge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.session import checkpoint_dir

#: White space that counts as one space.
SPACES = r"[\x20\x09-\x0D]+"
#: Characters of a text that a splitter holds; a hash and the doc_id tell longer openings apart.
OPENING = 32
ADDED = "keep_id, group_size, kept, text_sha256"


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal texts in one sorted range.

    Rows wait until their section, the rows with one hash, is complete; only
    then is the run's size known. Waiting rows hold no text unless the caller
    carries it along.
    """
    part = TaskContext.get().partitionId()
    digests: list[str] = []
    waiting: list[pa.Table] = []
    last_text = last_hash = None
    first_section = True

    def settle(edge: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_tables(waiting)
        waiting.clear()
        run = rows.column("run").to_numpy()
        new = np.append(True, run[1:] != run[:-1])
        starts = np.flatnonzero(new)
        which = np.cumsum(new) - 1
        hashes = pa.array([digests[k] for k in run[starts]], pa.string())
        found = {
            "row": rows.column("row"),
            "keep_id": rows.column("id").take(pa.array(starts[which])),
            "group_size": np.diff(np.append(starts, len(run)))[which],
            "kept": new,
            "text_sha256": hashes.take(pa.array(which)),
            "edge": pa.array(np.full(len(run), part), mask=np.full(len(run), not edge)),
        }
        return pa.table(found).to_batches()

    for batch in batches:
        if not len(batch):
            continue
        text, key = batch.column("text"), batch.column("hash").to_numpy()
        new = np.ones(len(batch), bool)
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = text[0].as_py() != last_text
        run = np.cumsum(new) + len(digests) - 1
        digests.extend(hashlib.sha256(text[k].as_buffer() or b"").hexdigest() for k in np.flatnonzero(new).tolist())
        rows = pa.table({"row": batch.column("row"), "id": batch.column("id"), "run": run})
        cuts = np.flatnonzero(np.append(key[0] != last_hash, key[1:] != key[:-1]))
        at = 0
        # The section that the last batch left open, then the range's first one, end on their own; those between go together.
        for cut in [*cuts[:2].tolist(), *cuts[2:][-1:].tolist()]:
            if cut > at:
                waiting.append(rows.slice(at, cut - at))
            if waiting:
                yield from settle(first_section)
                first_section = False
            at = cut
        waiting.append(rows.take(pa.array(np.arange(at, len(batch)))))  # a copy, which doesn't keep the batch's texts in memory
        last_text, last_hash = text[-1].as_py(), key[-1]
    if waiting:
        yield from settle(True)


def exact_copies(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """The ``carried`` columns of ``docs`` (by default all), and which rows are copies of the same text.

    Texts are equal when they are identical after each run of white space has
    become one space. Added are ``keep_id``, the smallest doc_id of the equal
    texts, ``group_size``, their number, ``kept``, true for one row of each
    group, and ``text_sha256`` of the normalised text in UTF-8. Columns with
    these names that were there before are replaced.

    Null texts count as empty. Rows that repeat a doc_id and its text are
    copies too, and one of them is kept. A row without a doc_id is kept only if
    no equal text has one.
    """
    checkpoint_dir(docs.sparkSession)
    added = ADDED.split(", ")
    carried = [c for c in (docs.columns if carried is None else carried) if c not in added]
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), SPACES, " ")
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(carried))).alias("row"), F.col("doc_id").alias("id"), text.alias("text"))
    rows = rows.select("row", "id", "text", F.substring("text", 1, OPENING).alias("opening"), F.xxhash64("text").alias("hash"))
    dealt = rows.repartitionByRange("opening", "hash", F.col("id").asc_nulls_last())
    dealt = dealt.sortWithinPartitions("opening", "hash", "text", F.col("id").asc_nulls_last())
    schema = T.StructType([rows.schema["row"], T.StructField("keep_id", docs.schema["doc_id"].dataType), *T._parse_datatype_string("group_size long, kept boolean, text_sha256 string, edge long").fields])
    found = dealt.mapInArrow(_runs, schema).checkpoint()

    # At most a few rows for each range, so they fit a broadcast.
    edges = found.filter("edge is not null and kept").groupBy(F.col("text_sha256").alias("of"))
    edges = edges.agg(F.min("keep_id").alias("least"), F.sum("group_size").alias("all"), F.min("edge").alias("first"))
    joined = found.join(F.broadcast(edges), F.col("edge").isNotNull() & (F.col("text_sha256") == F.col("of")), "left")
    return joined.select(
        *(F.col(f"row.c{k}").alias(c) for k, c in enumerate(carried)),
        F.coalesce("least", "keep_id").alias("keep_id"),
        F.coalesce("all", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce(F.col("edge") == F.col("first"), F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``exact_copies`` finds them. Texts keep their white space."""
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"), "doc_id", "text")
    return exact_copies(own, ["own"]).filter("kept").select("own.*")
