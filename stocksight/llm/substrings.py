"""Remove byte strings that an earlier document holds, by merging Burrows-Wheeler transforms.

A corpus has no suffix order that one task could hold. So every 50-byte window
is dealt by the smallest hash among its 24-byte substrings: equal windows have
equal keys and meet in one bucket, and neighbouring windows mostly share a key
and travel as one string. First, packed hashes tell each block of documents which
of its strings an earlier document holds whole, and which share their key with a
different string of another document. Only the latter need a closer look.

In a bucket the strings are split into shards. Each shard gets its suffix
order and Burrows-Wheeler transform; the transforms are then merged by
refining their interleave one byte at a time. The refinement also yields the
borders between suffixes that differ within the bytes read so far. After 50
steps what lies between two borders is a repeated interval, whose earliest
document keeps its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.blocks import ANSWERED, ASKED, answered, ask, deal, packed, unpacked
from stocksight.llm.text import mix, prefix_sums, slices, span_hash

#: Bytes of the substrings whose hashes deal the windows.
KEY_BYTES = 24
#: Bytes of a shard, and bytes of text for each bucket.
SHARD_BYTES, BUCKET_BYTES = 1 << 18, 1 << 19
#: Turns signed ids into unsigned ones of the same order.
_SIGN = np.uint64(1 << 63)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one key: text number, first window, number of windows, key, hash of the run's bytes."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 5
    sums = prefix_sums(data)
    at = np.arange(len(data) - KEY_BYTES + 1)
    keys = _sliding_min(span_hash(sums, at, at + KEY_BYTES), length - KEY_BYTES + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[text + 1]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]) | ~inside
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, n))
    kept = inside[starts]
    starts, counts = starts[kept], counts[kept]
    return text[starts], starts - offsets[text[starts]], counts, keys[starts].view(np.int64), span_hash(sums, starts, starts + counts + length - 1).view(np.int64)


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a cyclic text to ``depth`` symbols at least, and its Burrows-Wheeler transform."""
    rank, step = text.astype(np.int64), 1
    while step < depth:
        rank = np.unique(rank * (len(text) + 300) + np.roll(rank, -step), return_inverse=True)[1]
        step *= 2
    order = np.argsort(rank, kind="stable")
    return order, text[order - 1]


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge (order, transform) pairs: all suffixes by their first ``depth`` symbols, and their intervals.

    Returns places in the shards' joined texts, and for each the number of the
    interval of suffixes with the same ``depth`` symbols. Each step sorts the
    interleave by the symbol before each suffix, which puts suffixes that were
    in order by h symbols in order by h + 1. No suffix is compared again.
    """
    symbols = np.concatenate([s[1] for s in shards])
    bases = np.cumsum([0, *(len(s[0]) for s in shards)])
    places = np.concatenate([s[0] + base for s, base in zip(shards, bases, strict=False)])
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), np.diff(bases))
    interval = np.zeros(len(source), np.int64)
    for _ in range(depth):
        before = np.empty_like(symbols)
        before[np.argsort(source, kind="stable")] = symbols
        order = np.argsort(before, kind="stable")
        before, source, interval = before[order], source[order], interval[order]
        border = np.append(False, (before[1:] != before[:-1]) | (interval[1:] != interval[:-1]))
        interval = np.cumsum(border)
    merged = np.empty_like(places)
    merged[np.argsort(source, kind="stable")] = places
    return merged, interval


def earliest_holders(strings: list[bytes], holders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes in ``strings``, joined, the smallest holder of an equal window.

    Returns these and the number of each string's first window.
    """
    sizes = np.array([len(s) for s in strings])
    text = np.zeros(int(sizes.sum()) + len(sizes), np.uint16)
    ends = np.cumsum(sizes + 1)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False  # a closing symbol that no byte equals
    text[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + 1
    cuts = np.unique(ends[np.minimum(np.searchsorted(ends, np.arange(SHARD_BYTES, len(text) + SHARD_BYTES, SHARD_BYTES)), len(ends) - 1)])
    shards = [transform(part, length) for part in np.split(text, cuts[:-1])]
    places, interval = merge_transforms(shards, length)
    of = np.repeat(np.arange(len(sizes)), sizes + 1)
    whole = places + length < ends[of[places]]
    least = np.full(int(interval[-1]) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, interval[whole], holders[of[places[whole]]])
    found = np.zeros(len(text), np.int64)
    found[places] = least[interval]
    window = np.arange(len(text)) + length < ends[of]
    return found[window], np.cumsum(np.append(0, sizes - length + 1))


def _documents(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Ids and texts of a block's documents, each once, without ids that have differing texts."""
    ids, texts = table.column("doc_id").to_numpy(), table.column("text").combine_chunks()
    distinct, first, which, counts = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
    kept = np.ones(len(distinct), bool)
    for row in np.flatnonzero(counts[which] > 1).tolist():
        kept[which[row]] &= texts[row].equals(texts[int(first[which[row]])])
    rows = first[kept]
    return ids[rows], texts.take(pa.array(rows))


def _block_runs(ids: np.ndarray, texts: pa.Array, length: int, spare: int) -> tuple[np.ndarray, ...]:
    """All runs of a block's documents, in order of place, and how they sort by key and content.

    Returns row, first window, number of windows, key and holder of each run;
    then the order of the runs by key (without its ``spare`` lowest bits),
    content and holder, which runs in that order differ from the one before,
    and the hash of each run's content.
    """
    found = [np.empty((0, 5), np.int64)]
    for row, data, offsets in slices(texts):
        text, start, windows, key, run = window_runs(data, offsets, length)
        found.append(np.column_stack([row + text, start, windows, key, run]))
    row, start, windows, key, run = np.concatenate(found).T
    # The smallest of several hashes is small itself; mixed, the keys spread evenly.
    key, run = mix(key.astype(np.uint64)), run.astype(np.uint64)
    holder = ids[row].astype(np.uint64) ^ _SIGN
    short = key >> np.uint64(spare)
    order = np.lexsort((holder, run, short))
    new = np.append(True, (short[order][1:] != short[order][:-1]) | (run[order][1:] != run[order][:-1]))[: len(order)]
    return row, start, windows, key, holder, order, new, run


def judge_runs(key: np.ndarray, run: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For each entry: 1 if a smaller holder has the same run, plus 2 if runs with its key differ and come from several documents.

    Only the first holder of each run counts for the latter. If all runs of a
    key were first held by one document, no other one can hold an earlier copy
    of a part of them.
    """
    out = np.zeros(len(key), np.uint64)
    if not len(key):
        return out
    order = np.lexsort((holder, run, key))
    key, run, holder = key[order], run[order], holder[order]
    new_key = np.append(True, key[1:] != key[:-1])
    new_run = new_key | np.append(True, run[1:] != run[:-1])
    first = holder[new_run]
    groups = np.flatnonzero(new_key[new_run])
    several = np.minimum.reduceat(first, groups) < np.maximum.reduceat(first, groups)
    out[order] = (holder > first[np.cumsum(new_run) - 1]) + 2 * several[np.cumsum(new_key) - 1]
    return out


def _judge(table: pa.Table) -> pa.Table:
    """Answer the blocks' questions that one table got."""
    keys = [np.cumsum(unpacked(x), dtype=np.uint64) for x in table.column("keys").to_pylist()]
    run, holder = np.concatenate([unpacked(x, 2) for x in table.column("numbers").to_pylist()]).reshape(-1, 2).T
    told = np.split(judge_runs(np.concatenate(keys), run, holder), np.cumsum([len(x) for x in keys])[:-1])
    return pa.Table.from_arrays([table.column("block"), table.column("part"), pa.array([packed(x) for x in told], pa.binary())], names=["block", "part", "numbers"])


def _cut(own: pa.Table, marks: pa.Table) -> pa.Table:
    """A block's texts without the marked bytes; ``marks`` has ``doc_id`` and the bytes from ``start`` to ``end``."""
    marks = marks.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    marked, start, end = (marks.column(c).to_numpy() for c in ("doc_id", "start", "end"))
    ids = own.column("doc_id").to_numpy()
    texts, sizes, spans = [], [], []
    for text, a, b in zip(own.column("text"), np.searchsorted(marked, ids), np.searchsorted(marked, ids, "right"), strict=True):
        data = text.as_buffer().to_pybytes()
        begin, reach = start[a:b], np.maximum.accumulate(end[a:b])
        new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1])[: b - a])
        found = list(zip(begin[new].tolist(), reach[np.append(new[1:], b - a) - 1].tolist() if len(new) else [], strict=True))
        edges = [0, *(x for span in found for x in span), len(data)]
        texts.append(b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)))
        sizes.append(len(data))
        spans.append(found)
    return pa.table({"doc_id": ids, "n_bytes": pa.array(sizes, pa.int64()), "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))), "kept": pa.array(texts, pa.binary())})


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` (doc_id bigint, text) without the bytes that a string of ``length`` bytes covers which also starts in a document with a smaller doc_id.

    Returns one row per input row: doc_id, ``n_bytes`` of the text in UTF-8,
    ``spans`` (``[start, end)`` of the removed bytes, sorted and disjoint) and
    ``kept`` (the other bytes). Strings are judged on the input, not on what is
    left, and never cross documents.

    Null texts count as empty. A null doc_id counts as the smallest. Rows that
    repeat a doc_id with the same text are one document; where the texts
    differ, no earlier document can be told, so these rows are left whole and
    take no part. Other columns are ignored.
    """
    lowest = -(1 << 63)
    texts = docs.select(F.coalesce("doc_id", F.lit(lowest)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    dealt, bits, size = deal(texts)
    # Keys that are alike by chance only cost a closer look, so they are as long as the corpus needs.
    spare = max(0, 64 - size.bit_length() - 8)
    buckets = size // BUCKET_BYTES + 1

    def asks(table: pa.Table) -> pa.Table:
        _, _, _, key, holder, order, new, run = _block_runs(*_documents(table), length, spare)
        asked = order[new]
        return ask(table.column("block")[0].as_py(), key[asked] >> np.uint64(spare) << np.uint64(spare), np.column_stack([run[asked], holder[asked]]), bits)

    def look(own: pa.Table, told: pa.Table) -> pa.Table:
        ids, column = _documents(own)
        row, start, windows, key, holder, order, new, _ = _block_runs(ids, column, length, spare)
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        state = answered(told)[which]
        repeated = (holder > holder[order[new]][which]) | (state & np.uint64(1) > 0)
        # Neighbouring runs that are held whole become one mark.
        gone = np.flatnonzero(repeated)
        lead = np.flatnonzero(np.append(True, (row[gone][1:] != row[gone][:-1]) | (start[gone][1:] != (start + windows)[gone][:-1]))[: len(gone)])
        marked = np.add.reduceat(windows[gone], lead) if len(lead) else lead
        still = np.flatnonzero(~repeated & (state > 1))
        strings, at = [], None
        for k, a, b in zip(row[still].tolist(), start[still].tolist(), (start + windows + length - 1)[still].tolist(), strict=True):
            if k != at:
                at, data = k, column[k].as_buffer().to_pybytes()
            strings.append(data[a:b])
        rows = np.concatenate([gone[lead], still])
        return pa.table(
            {
                "block": np.full(len(rows), own.column("block")[0].as_py()),
                "doc_id": ids[row[rows]],
                "start": start[rows],
                "end": start[rows] + np.concatenate([marked, windows[still]]) + length - 1,
                "bucket": (key[rows] % np.uint64(buckets)).astype(np.int64),
                "string": pa.array([None] * len(lead) + strings, pa.binary()),
            }
        )

    told = dealt.groupBy("block").applyInArrow(asks, ASKED).groupBy("part").applyInArrow(_judge, ANSWERED)
    marks = "block long, doc_id long, start long, end long"
    found = dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(look, f"{marks}, bucket long, string binary")

    def merged(table: pa.Table) -> pa.Table:
        """The marks that came along, and those found in the bucket's strings."""
        settled = pc.is_null(table.column("string"))
        known, table = table.filter(settled).select(["block", "doc_id", "start", "end"]), table.filter(pc.invert(settled))
        if not len(table):
            return known
        block, own, at = (table.column(c).to_numpy() for c in ("block", "doc_id", "start"))
        least, first = earliest_holders(table.column("string").to_pylist(), own, length)
        string = np.repeat(np.arange(len(own)), np.diff(first))
        gone = np.flatnonzero(least < own[string])
        lead = np.flatnonzero(np.append(True, (np.diff(gone) > 1) | (np.diff(string[gone]) > 0))[: len(gone)])
        of = string[gone[lead]]
        start = at[of] + gone[lead] - first[of]
        new = pa.table({"block": block[of], "doc_id": own[of], "start": start, "end": start + np.diff(np.append(lead, len(gone))) + length - 1})
        return pa.concat_tables([known, new.cast(known.schema)])

    gone = found.groupBy("bucket").applyInArrow(merged, marks)
    cut = dealt.groupBy("block").cogroup(gone.groupBy("block")).applyInArrow(_cut, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") != lowest, F.col("doc_id")))


def repeated_bytes_report(docs: DataFrame, length: int = 50) -> DataFrame:
    """``remove_repeated_bytes`` as one flat row per document, with a hash of the bytes kept."""
    found = remove_repeated_bytes(docs, length)
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")
