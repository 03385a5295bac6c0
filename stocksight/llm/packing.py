"""Tokenise documents and pack them into training sequences.

Documents are tokenised where they are read; only the lengths of their pieces
travel on. The pieces are dealt into groups of bounded size and each group is
packed by bin completion: around the largest piece left, the fillings that no
other filling dominates are tried in order of the room they waste, branches
whose waste rules out a better packing are pruned, and the best-fit packing is
the first solution to beat.
"""

from __future__ import annotations

import base64
import itertools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.text import byte_class, prefix_sums, slices, span_hash
from stocksight.session import checkpoint_dir

#: Pieces packed together. Each group leaves at most about one sequence partly empty.
GROUP_PIECES = 16384
#: Fillings that the search may try per piece of a group before it keeps the best packing so far.
TRIES_PER_PIECE = 1
#: Token ids kept per distinct chunk by a worker before it starts anew.
KEPT_CHUNKS = 1_500_000

_BLANK = byte_class(inside=b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f")
_RARE = byte_class(inside=b"\xc2\xe1\xe2\xe3")


#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class ChunkTokenizer:
    """Token ids of whole texts, each distinct word tokenised once.

    A text is cut before every single space or line break that stands between
    two characters that are no white space. The vocabulary's own split always
    has a border there, so the chunks' ids joined are the text's ids.
    """

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={END_OF_TEXT: len(vocabulary)})
        self._forget()

    def _forget(self) -> None:
        self.known, self.entry = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, chunks: list[bytes]) -> None:
        ordinary, every = self.encoding.encode_ordinary, self.encoding.encode
        texts = [c.decode("utf-8", "replace") for c in chunks]
        new = [ordinary(t) if "<|" not in t else every(t, allowed_special="all") for t in texts]
        sizes = np.fromiter(map(len, new), np.int64, len(new))
        entries = np.arange(len(new)) + len(self.ends) - 1
        self.ends = np.concatenate([self.ends, np.cumsum(sizes) + self.ends[-1]])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(new), np.uint32, int(sizes.sum()))])
        at = np.searchsorted(self.known, hashes)
        self.known, self.entry = np.insert(self.known, at, hashes), np.insert(self.entry, at, entries)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, one after another, and each text's end among them."""
        n = len(data)
        if not n:
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        blank = _BLANK[data]
        # White space beyond ASCII starts with one of these bytes; next to such characters nothing is cut.
        rare = _RARE[data]
        cut = (data == 32) | (data == 10)
        cut[:-1] &= ~(blank | rare)[1:]
        cut[1:] &= ~blank[:-1]
        cut[2:] &= ~rare[:-2]
        cut[3:] &= ~rare[:-3]
        cut[-1] = False
        cut[offsets[offsets < n]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], n)
        distinct, one, which = np.unique(span_hash(prefix_sums(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_CHUNKS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            raw = data.tobytes()
            self._learn(distinct[new], [raw[a:b] for a, b in zip(starts[one[new]].tolist(), ends[one[new]].tolist(), strict=True)])
            at = np.searchsorted(self.known, distinct)
        entry = self.entry[at][which]
        sizes = self.ends[entry + 1] - self.ends[entry]
        upto = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[entry] - (upto - sizes), sizes) + np.arange(upto[-1])]
        chunks = np.searchsorted(starts, offsets[1:])
        return ids, np.where(chunks > 0, upto[chunks - 1], 0)


def _pieces(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, CRC-32) of the pieces of a document; only the first can be short."""
    first = len(ids) % capacity or capacity
    for start in [0, *range(first, len(ids), capacity)]:
        stop = start + capacity if start else first
        yield start, stop - start, zlib.crc32(ids[start:stop].tobytes())


def tokenize_pieces(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    ``end_id`` closes each document. Only documents longer than ``capacity``
    are cut. A null text is empty and gives one piece that holds ``end_id``.
    ``ranks`` is the content of a byte-pair vocabulary's rank file.
    """
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("piece int, start long, length long, ids_crc32 long").fields])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(shared.value)
        for batch in batches:
            rows, out = [], []
            for row, data, offsets in slices(batch.column("text")):
                ids, ends = tokenizer.encode(data, offsets)
                begin = 0
                for k, end in enumerate(ends.tolist(), row):
                    for piece, found in enumerate(_pieces(np.append(ids[begin:end], np.uint32(end_id)), capacity)):
                        rows.append(k)
                        out.append((piece, *found))
                    begin = end
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


class _Stock:
    """Lengths still to be packed: how many of each, and a bit set of those present."""

    def __init__(self, lengths: Iterable[int], capacity: int) -> None:
        self.counts = [0] * (capacity + 1)
        self.present = 0
        for length in lengths:
            self.put(length)

    def put(self, length: int) -> None:
        self.counts[length] += 1
        self.present |= 1 << length

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.present &= ~(1 << length)

    def largest(self, room: int) -> int:
        """The largest length up to ``room``, 0 if none is left."""
        return max(0, (self.present & ((2 << room) - 1)).bit_length() - 1)


def best_fit(lengths: Iterable[int], capacity: int) -> list[tuple[int, ...]]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, []
    for length in sorted(lengths, reverse=True):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            k = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
            bins[k].append(length)
        else:
            k, room = len(bins), capacity
            bins.append([length])
        if room > length:
            open_bins[room - length].append(k)
            rooms |= 1 << (room - length)
    return [tuple(b) for b in bins]


def fillings(stock: _Stock, room: int, width: int = 8) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room``, least waste first.

    Each starts from another length, the largest first, and goes on with the
    largest that still fits. One without waste ends the list. Filling A
    dominates B when every length of B fits in the place of one of A's.
    """
    first = stock.largest(room)
    if first in (0, room):
        return [(first,) if first else ()]
    found: list[tuple[int, ...]] = []
    while first and len(found) < width:
        picked, left, length = [], room, first
        while length:
            stock.take(length)
            picked.append(length)
            left -= length
            length = stock.largest(min(left, length))
        for length in picked:
            stock.put(length)
        found.append(tuple(picked))
        if not left:
            break
        first = stock.largest(first - 1)
    kept: list[tuple[int, ...]] = []
    for x in sorted(found, key=lambda x: (-sum(x), len(x))):
        if not any(len(x) <= len(y) and all(a <= b for a, b in zip(x, y, strict=False)) for y in kept):
            kept.append(x)
    return kept


def complete_bins(lengths: list[int], capacity: int, tries: int) -> list[tuple[int, ...]]:
    """Pack ``lengths`` into few bins by bin completion, depth first.

    Ends when the packing meets the volume bound, when every branch is tried or
    ruled out, or after ``tries`` fillings; then the best packing so far stands.
    """
    total, best = sum(lengths), best_fit(lengths, capacity)
    bound = -(-total // capacity)
    stock, levels, waste = _Stock(lengths, capacity), [], 0
    while len(best) > bound and tries > 0:
        allowed = (len(best) - 1) * capacity - total
        if stock.present:
            largest = stock.largest(capacity)
            stock.take(largest)
            levels.append([largest, iter(fillings(stock, capacity - largest)), None, waste])
        else:
            best = [(level[0], *level[2]) for level in levels]
            allowed -= capacity
        while levels:
            level = levels[-1]
            for length in level[2] or ():
                stock.put(length)
            level[2] = next(level[1], None)
            if level[2] is not None:
                waste = level[3] + capacity - level[0] - sum(level[2])
                if waste <= allowed:
                    for length in level[2]:
                        stock.take(length)
                    break
                level[2] = None  # the fillings after it waste more
            stock.put(level[0])
            levels.pop()
        if not levels:
            break
        tries -= 1
    return best


def _pack_group(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        full = lengths == capacity
        part = np.flatnonzero(~full)
        by_length: dict[int, list[int]] = {}
        for k in part.tolist():
            by_length.setdefault(int(lengths[k]), []).append(k)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        bins = complete_bins(lengths[part].tolist(), capacity, TRIES_PER_PIECE * len(part))
        for number, filled in enumerate(bins):
            at = 0
            for length in filled:
                k = by_length[length].pop()
                sequence[k], offset[k] = number, at
                at += length
        sequence[full] = np.arange(len(bins), len(bins) + full.sum())
        group = table.column("group").to_numpy()
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array((group << 32) + sequence)).append_column("offset", pa.array(offset))

    return run


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place in
    the sequence, without gaps from 0).

    Null and empty texts hold only the closing id. Repeated rows are packed
    each on their own. An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    pieces = tokenize_pieces(docs, ranks, capacity, end_id).checkpoint()
    groups = -(-pieces.count() // GROUP_PIECES) or 1
    # The checkpoint fixes the rows' order, so the numbers dealt here are the same when a task runs again.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, *T._parse_datatype_string("sequence_id long, offset long").fields])
    return dealt.groupBy("group").applyInArrow(_pack_group(capacity), schema)
