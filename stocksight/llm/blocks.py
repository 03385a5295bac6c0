"""Look up hashes that stand all over a corpus, without a row for each use.

Documents are dealt into blocks. Each block sends its distinct hashes, as sorted
arrays with a number each, to tables that are partitioned by hash. A table
combines the numbers of equal hashes and answers each block in the order in which
it asked. So a frequent hash costs one entry per block, and no table grows with
the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, and blocks' worth of hashes in a table.
BLOCK_BYTES, TABLE_BLOCKS = 1 << 22, 2

ASKED = "part long, block long, keys binary, numbers binary"
ANSWERED = "block long, part long, numbers binary"


def deal(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """``docs`` with the ``block`` of each document, the number of bits that tell the tables apart, and all bytes of text.

    All rows of a doc_id are in one block.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))), (blocks // TABLE_BLOCKS).bit_length(), size


def packed(values: np.ndarray) -> bytes:
    """Numbers of 64 bits, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, columns: int = 1) -> np.ndarray:
    """What ``packed`` was given; the numbers of several ``columns`` follow each other row by row."""
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * columns * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8 * columns, -1).T).view(np.uint64).ravel()


def ask(block: int, keys: np.ndarray, numbers: np.ndarray, bits: int) -> pa.Table:
    """A block's questions: its ``keys``, sorted, with the ``numbers`` of each, one or a row of them (all of 64 bits, unsigned)."""
    parts = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cuts = np.flatnonzero(np.diff(parts, prepend=-1, append=1 << bits))
    rows = [(packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(numbers[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]
    columns = (pa.array([row[k] for row in rows], pa.binary()) for k in (0, 1))
    return pa.Table.from_arrays([pa.array(parts[cuts[:-1]]), pa.array(np.full(len(rows), block, np.int64)), *columns], names=["part", "block", "keys", "numbers"])


def answers(asked: DataFrame, combine: np.ufunc) -> DataFrame:
    """For each block and table, the numbers of its keys combined over all blocks (by ``np.add`` or ``np.minimum``)."""

    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x), dtype=np.uint64) for x in table.column("keys").to_pylist()]
        numbers = np.concatenate([unpacked(x) for x in table.column("numbers").to_pylist()])
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.full(len(distinct), 0 if combine is np.add else np.iinfo(np.uint64).max, np.uint64)
        combine.at(total, which, numbers)
        own = np.split(total[which], np.cumsum([len(x) for x in keys])[:-1])
        return pa.Table.from_arrays([table.column("block"), table.column("part"), pa.array([packed(x) for x in own], pa.binary())], names=["block", "part", "numbers"])

    return asked.groupBy("part").applyInArrow(run, ANSWERED)


def answered(table: pa.Table) -> np.ndarray:
    """The answers to a block, in the order of its keys."""
    return np.concatenate([np.empty(0, np.uint64), *(unpacked(x) for x in table.sort_by("part").column("numbers").to_pylist())])
