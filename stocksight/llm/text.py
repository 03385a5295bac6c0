"""Vectorised word and n-gram hashing over Arrow string columns.

Texts are handled as the UTF-8 bytes that Arrow already holds. A column is cut
into slices of about a megabyte, so memory stays bounded by the slice (or by
one text where that is longer), and each slice is hashed with a fixed number
of NumPy passes instead of a Python step per word.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Fixed random 64-bit values, one per byte, so that hashes agree between tasks and runs.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240701)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_VALUES = _BYTE_VALUES[_LOWER]
EXACT_VALUES = _BYTE_VALUES

_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
_powers: dict[int, np.ndarray] = {}
#: Multiplier that orders the words of an n-gram.
STEP = 0xD6E8FEB86659FD93


def byte_class(inside: bytes | None = None, outside: bytes | None = None) -> np.ndarray:
    """Lookup table of the bytes that belong to words: those ``inside``, or all not ``outside``."""
    table = np.full(256, outside is not None)
    table[list(inside if inside is not None else outside)] = inside is not None
    return table


#: Words are runs of anything but a space or the control characters 9 to 13.
SPACED = byte_class(outside=b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class(inside=bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        out[0] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:n]


def release_memory() -> None:
    """Give memory that is no longer used back to the system: workers live on, and take turns at different work."""
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, offsets)``; nulls are empty texts.

    ``offsets`` has one entry more than the slice has rows and starts at 0.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
    release_memory()


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and per text the number of its first word (one entry more than texts)."""
    n = len(data)
    inside = table[data]
    before = np.empty(n, bool)
    after = np.empty(n, bool)
    if n:
        before[0] = after[-1] = False
        before[1:] = inside[:-1]
        after[:-1] = inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < n)]
        before[cuts] = False
        after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_sums(data: np.ndarray, values: np.ndarray = EXACT_VALUES) -> np.ndarray:
    """Sums that ``span_hash`` turns into the hash of any byte span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data)), dtype=np.uint64, out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[starts, ends)``; equal bytes have equal hashes."""
    h = (sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts]
    return mix(h + (ends - starts).astype(np.uint64) * np.uint64(STEP))


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with A-Z lower-cased, and the number of each text's first word."""
    starts, ends, first = find_words(data, offsets, table)
    return span_hash(prefix_sums(data, LOWER_VALUES), starts, ends), first


def run_sums(words: np.ndarray) -> np.ndarray:
    """Sums over word hashes that ``span_hash`` turns into the hash of any run of words."""
    out = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), dtype=np.uint64, out=out[1:])
    return out


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (``len(words) - n + 1`` of them).

    N-grams that reach into the next text are included; callers cut them off by
    the texts' first words.
    """
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.full(count, n, np.uint64)
    factor = 1
    for k in range(n):
        out += words[k : k + count] * np.uint64(factor)
        factor = factor * STEP % (1 << 64)
    return mix(out)
