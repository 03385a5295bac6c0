"""Remove passages that repeat across documents, by lines, sentences and paragraphs.

Long enough lines are normalised and hashed where they are read. So are
sentences, alone or joined to their neighbours until they are long enough: they
find passages set in short lines, and those inside a line that differs
elsewhere. The digests are grouped over the whole corpus, which tells each block
of documents who holds a passage first. The earliest occurrence stays, all others
are removed, and their places in the original text are returned.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.blocks import ASKED, answered, answers, ask, deal
from stocksight.llm.text import LOWER_VALUES, SPACED, byte_class, find_words, prefix_sums, run_sums, slices, span_hash

#: Words that a passage needs; shorter ones repeat by nature.
WORDS = 10
#: Characters that end a sentence or clause when white space follows.
STOPS = byte_class(inside=b".!?;:,")
#: Turns signed ids into unsigned ones of the same order.
_SIGN = np.uint64(1 << 63)


def find_passages(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passages of a slice of texts: text number, hash, and first and last byte place in the slice (exclusive).

    Passages are the lines of ``words`` words or more, and the shortest runs of
    adjacent sentences with so many words from each sentence on and up to each
    sentence. So these cover all of any longer run. A line's end also ends a
    sentence. Passages are compared with A-Z in lower case and single spaces.
    """
    starts, ends, first = find_words(data, offsets, SPACED)
    count = len(starts)
    if not count:
        return (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    sums = run_sums(span_hash(prefix_sums(data, LOWER_VALUES), starts, ends))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    line_start = np.maximum(np.append(0, breaks + 1)[line], offsets[text])
    line_end = np.minimum(np.append(breaks, len(data))[line], offsets[text + 1])
    new_line = np.append(True, (line[1:] != line[:-1]) | (text[1:] != text[:-1]))
    heads = np.flatnonzero(new_line)
    tails = np.append(heads[1:], count)
    long = tails - heads >= words

    # Sentences: the words [begin, end), and their places with the white space around a line.
    begin = np.flatnonzero(new_line | np.append(True, STOPS[data[ends - 1]][:-1]))
    end = np.append(begin[1:], count)
    opens, closes = new_line[begin], np.append(new_line[begin[1:]], True)
    begin_at = np.where(opens, line_start[begin], ends[begin - 1] + 1)
    end_at = np.where(closes, line_end[end - 1], ends[end - 1])
    number = np.arange(len(begin))
    onward = np.searchsorted(end, begin + words)
    back = np.searchsorted(begin, end - words, "right") - 1
    runs = np.concatenate([np.column_stack([number, onward])[onward < len(begin)], np.column_stack([back, number])[back >= 0]])
    runs = np.unique(runs[:, 0] * len(begin) + runs[:, 1])
    a, b = runs // len(begin), runs % len(begin)
    whole_line = opens[a] & closes[b] & (line_start[begin[a]] == line_start[begin[b]])
    kept = (text[begin[a]] == text[begin[b]]) & ~whole_line
    a, b = a[kept], b[kept]
    return (
        np.concatenate([text[heads[long]], text[begin[a]]]),
        np.concatenate([span_hash(sums, heads[long], tails[long]), span_hash(sums, begin[a], end[b])]),
        np.concatenate([line_start[heads[long]], begin_at[a]]),
        np.concatenate([line_end[heads[long]], end_at[b]]),
    )


def _block_passages(texts: pa.Array, words: int) -> tuple[np.ndarray, ...]:
    """Row, hash, start and end of all passages of a column; places count characters of their text."""
    found = []
    for row, data, offsets in slices(texts):
        text, key, start, end = find_passages(data, offsets, words)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        before = characters[offsets[text]]
        found.append((row + text, key, characters[start] - before, characters[end] - before))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))


def merged(text: str, spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, those joined that overlap or follow each other within a line."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and (start <= out[-1][1] or (start == out[-1][1] + 1 and text[start - 1] != "\n")):
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans`` (as from ``merged``) and the white space after each, or before it where it starts within a line."""
    kept, at = [], 0
    for start, end in spans:
        inside = start > 0 and text[start - 1] != "\n"
        kept.append(text[at : start - inside])
        at = end + (not inside)
    return "".join([*kept, text[at:]])


def _asks(table: pa.Table, words: int, bits: int) -> pa.Table:
    """The distinct passages of a block, each with the smallest doc_id that holds it."""
    row, key, _, _ = _block_passages(table.column("text").combine_chunks(), words)
    holder = table.column("id").to_numpy().view(np.uint64)[row] ^ _SIGN
    order = np.lexsort((holder, key))
    key, holder = key[order], holder[order]
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    return ask(table.column("block")[0].as_py(), key[new], holder[new], bits)


def _repeats(ids: np.ndarray, texts: pa.Array, least: np.ndarray, words: int) -> dict[int, list[tuple[int, int]]]:
    """Places of the passages to remove, by row; ``least`` has the first holder of each distinct passage."""
    row, key, start, end = _block_passages(texts, words)
    if not len(key):
        return {}
    holder = (least[np.unique(key, return_inverse=True)[1]] ^ _SIGN).view(np.int64)
    gone = ids[row] > holder
    # The first holder keeps its first occurrence, and what overlaps it: a run of one sentence stays whole there.
    version = np.array([xxhash.xxh3_64_intdigest(x.as_buffer() or b"") if x.is_valid else 0 for x in texts], np.uint64)[row]
    own = np.flatnonzero(~gone)
    own = own[np.lexsort((end[own], version[own], start[own], key[own]))]
    new = np.append(True, key[own[1:]] != key[own[:-1]])[: len(own)]
    first = own[new][np.cumsum(new) - 1]
    gone[own] = (version[own] != version[first]) | (start[own] >= end[first])
    out: dict[int, list[tuple[int, int]]] = {}
    for k, a, b in zip(row[gone].tolist(), start[gone].tolist(), end[gone].tolist(), strict=True):
        out.setdefault(k, []).append((a, b))
    return out


def drop_repeated_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` (doc_id bigint, text) without passages that an earlier document, or an earlier place of the same one, holds.

    Earlier means a smaller doc_id, then an earlier place that doesn't overlap.
    ``text`` is replaced and ``removed`` added: the ``start`` and ``end`` of the
    removed passages in the original text, in characters. All rows stay, also
    those left empty.

    Null texts stay null and remove nothing. Rows that repeat a doc_id and its
    text are one document, and keep the same passages. Rows without a doc_id are
    left alone. A column named ``removed`` that was there before is replaced.
    """
    docs = docs.drop("removed").withColumn("text", F.col("text").cast("string"))
    spans = T._parse_datatype_string("removed array<struct<start:long,end:long>>").fields
    rows = docs.filter("doc_id is not null").select("doc_id", F.col("doc_id").cast("long").alias("id"), "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    dealt, bits, _ = deal(rows)

    def asks(table: pa.Table) -> pa.Table:
        return _asks(table, words, bits)

    least = answers(dealt.groupBy("block").applyInArrow(asks, ASKED), np.minimum)
    schema = T.StructType([rows.schema["row"], docs.schema["text"], *spans])

    def cut(own: pa.Table, told: pa.Table) -> pa.Table:
        column = own.column("text").combine_chunks()
        texts, removed = column.to_pylist(), [[] for _ in range(len(own))]
        for k, places in _repeats(own.column("id").to_numpy(), column, answered(told), words).items():
            places = merged(texts[k], places)
            texts[k], removed[k] = without(texts[k], places), [{"start": a, "end": b} for a, b in places]
        return pa.Table.from_arrays([own.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=schema.names)

    left = dealt.groupBy("block").cogroup(least.groupBy("block")).applyInArrow(cut, schema)
    left = left.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns), "removed")
    return left.union(docs.filter("doc_id is null").withColumn("removed", F.array().cast(spans[0].dataType)))
