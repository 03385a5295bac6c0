"""Merkle-tree fingerprints of documents.

A text is a tree of sections, paragraphs (lines) and pieces of a few words.
The borders of pieces and sections depend on the words beside them, not on
their place, so an edit changes the hashes of its own branch only. The root
tests equality; the branches tell how alike two texts are and where they differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.llm.text import SPACED, STEP, find_words, mix, prefix_sums, slices, span_hash

#: A piece ends after about every so manieth word, a section after every so manieth paragraph.
PIECE_WORDS, SECTION_PARAGRAPHS = 4, 4
#: Hexadecimal digits of a piece and of a root.
_HEX, _ROOT = 6, 32
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_VALUES = np.full(256, 255, np.uint8)
_VALUES[_DIGITS] = np.arange(16)


def _hashed(values: np.ndarray, begins: np.ndarray, salt: int) -> np.ndarray:
    """Hash of each run of values that starts at ``begins``, in order."""
    place = np.arange(len(values)) - np.repeat(begins, np.diff(np.append(begins, len(values))))
    return mix(np.add.reduceat(mix(values + place.astype(np.uint64) * np.uint64(STEP) + np.uint64(salt)), begins))


def fingerprints(texts: pa.Array) -> pa.Array:
    """One string per text: root, then sections, each led by ``/``, of paragraphs joined by ``.``.

    A paragraph is written as the digests of its pieces, six hexadecimal digits
    each. The root (32 digits) hashes the hashes of the sections, and those
    hash the full hashes of their pieces. Every byte of the text is in some
    piece, so equal fingerprints mean equal texts and the reverse. Null and
    empty texts have a root of zeros and no sections.
    """
    out: list[str] = []
    for _, data, offsets in slices(texts):
        some = offsets[:-1][np.diff(offsets) > 0]
        if not len(some):
            out += ["0" * _ROOT] * (len(offsets) - 1)
            continue
        starts, ends, first = find_words(data, offsets, SPACED)
        sums = prefix_sums(data)
        lines = np.append(0, np.cumsum(data == 10))
        border = np.append(True, (span_hash(sums, starts, ends)[:-1] % np.uint64(PIECE_WORDS) == 0) | (np.diff(lines[starts]) > 0))[: len(starts)]
        border[first[:-1][first[:-1] < len(starts)]] = False
        begins = np.sort(np.concatenate([some, starts[border & (starts > some[0])]]))
        pieces = span_hash(sums, begins, np.append(begins[1:], len(data)))
        leads = np.searchsorted(begins, some)
        breaks = np.diff(lines[begins], prepend=0)
        paragraph = breaks > 0
        # A section starts after a blank line, or after a paragraph whose last piece says so.
        section = (breaks > 1) | (paragraph & np.append(False, pieces[:-1] % np.uint64(SECTION_PARAGRAPHS) == 0))
        section[leads] = True
        heads = np.flatnonzero(section)
        branches = _hashed(pieces, heads, 1)
        roots = np.stack([_hashed(branches, np.searchsorted(heads, leads), salt) for salt in (2, 3)], 1)
        digits = (pieces[:, None] >> np.arange(60, 60 - 4 * _HEX, -4, dtype=np.uint64)) & np.uint64(15)
        written = np.column_stack([np.where(section, ord("/"), np.where(paragraph, ord("."), 0)).astype(np.uint8), _DIGITS[digits]])
        joined = written[written > 0].tobytes().decode("ascii")
        at = np.append(0, np.cumsum(np.count_nonzero(written, axis=1)))
        at = at[np.append(leads, len(begins))].tolist()
        whole = iter([f"{x:016x}{y:016x}{joined[i:j]}" for (x, y), i, j in zip(roots.tolist(), at, at[1:], strict=False)])
        out += [next(whole) if size else "0" * _ROOT for size in np.diff(offsets).tolist()]
    return pa.array(out, pa.string())


def _leaves(prints: pa.Array) -> np.ndarray:
    """Digests of all pieces, led by the number of their fingerprint, in order."""
    found = [np.empty(0, np.int64)]
    for row, data, offsets in slices(prints):
        value = _VALUES[data]
        value[(offsets[:-1, None] + np.arange(_ROOT)).ravel()] = 255
        kept = value < 16
        counts = np.diff(np.append(0, np.cumsum(kept))[offsets]) // _HEX
        digests = value[kept].reshape(-1, _HEX).astype(np.int64) @ (1 << np.arange(4 * _HEX - 4, -1, -4))
        found.append(np.sort((np.repeat(np.arange(row, row + len(counts)), counts) << 4 * _HEX) + digests))
    return np.concatenate(found)


def likeness(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Share of the pieces that fingerprints of ``a`` and ``b``, row by row, have in common: 0 to 1; 1 for equal texts."""
    n = len(a)
    (x, x_counts), (y, y_counts) = (np.unique(_leaves(side), return_counts=True) for side in (a, b))
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.bincount(both >> 4 * _HEX, np.minimum(x_counts[i], y_counts[j]), n)
    total = np.bincount(x >> 4 * _HEX, x_counts, n) + np.bincount(y >> 4 * _HEX, y_counts, n)
    same = np.array([p[:_ROOT] == q[:_ROOT] for p, q in zip(a.to_pylist(), b.to_pylist(), strict=True)], bool)
    return np.where(same, 1.0, 2 * shared / np.maximum(total, 1))


def changed_sections(a: str, b: str) -> list[int]:
    """Numbers of the sections of ``a`` that ``b`` doesn't have, which is where ``a`` was edited."""
    there = set(b[_ROOT:].split("/")[1:])
    return [k for k, s in enumerate(a[_ROOT:].split("/")[1:]) if s not in there]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and ``fingerprint`` of each row of ``docs``; no shuffle."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), fingerprints(batch.column("text"))], names=schema.names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def compare_fingerprints(rows: DataFrame, others: list[str]) -> DataFrame:
    """Fingerprint ``text`` and the texts in the columns ``others`` of each row, and compare them.

    The texts are replaced by ``fingerprint`` and, for each other column, by
    ``<name>_fingerprint`` and ``near_<name>``, its likeness to ``text``. All
    other columns stay. Null texts count as empty.
    """
    kept = [c for c in rows.columns if c not in ("text", *others)]
    added = "fingerprint string" + "".join(f", {c}_fingerprint string, near_{c} double" for c in others)
    schema = T.StructType([*(rows.schema[c] for c in kept), *T._parse_datatype_string(added).fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = fingerprints(batch.column("text"))
            columns = [*(batch.column(c) for c in kept), own]
            for c in others:
                other = fingerprints(batch.column(c))
                columns += [other, pa.array(likeness(own, other))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
