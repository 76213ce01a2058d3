"""Words of whole texts as 64-bit hashes, computed with array arithmetic inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts come as one Arrow column; nothing here loops
over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE = 1 << 18  # bytes hashed at once: the work arrays then stay in the CPU cache
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte, zero for white space; ``lower`` gives A-Z the values of a-z."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[_IS_SPACE] = 0
    return values


_VALUES = {False: _byte_values(False), True: _byte_values(True)}
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** [0, n)`` modulo 2**64, kept between calls while small."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * _PIECE), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 4 * _PIECE:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and the n + 1 offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the first byte of every word."""
    begins = ~_IS_SPACE[data]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    at_head = begins[heads]
    begins[1:] &= _IS_SPACE[data[:-1]]
    begins[heads] = at_head
    return np.flatnonzero(begins)


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places of the last byte of every word."""
    inside = ~_IS_SPACE[data]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[tails] = inside[tails]
    return np.flatnonzero(ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word, and the n + 1 bounds of each row's words.

    ``lower`` treats A-Z as a-z; other letters stay as they are.
    """
    starts = word_starts(data, offsets)
    hashes = np.empty(len(starts), np.uint64)
    values = _VALUES[lower]
    i = 0
    while i < len(starts):
        j = int(np.searchsorted(starts, starts[i] + _PIECE))
        lo, hi = int(starts[i]), int(starts[j]) if j < len(starts) else len(data)
        part = values[data[lo:hi]]
        part *= _power_table(_BASE, hi - lo)[: hi - lo]
        at = starts[i:j] - lo
        # Dividing by the power at the word's start makes its hash independent of its place.
        hashes[i:j] = np.add.reduceat(part, at) * _power_table(_INVERSE, hi - lo)[at]
        i = j
    return mix(hashes), np.searchsorted(starts, offsets)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two word runs that follow each other."""
    return mix(left * np.uint64(0xA0761D6478BD642F) + (right ^ np.uint64(0xE7037ED1A0B428DB)))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by joining runs of half the length.

    Runs that cross from one row into the next are included; see ``inside``.
    """
    if size == 1:
        return words
    half = window_hashes(words, (size + 1) // 2)
    n, step = len(words) - size + 1, size - (size + 1) // 2
    if n <= 0:
        return np.zeros(0, np.uint64)
    return joined(half[:n], half[step:step + n])


def inside(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``size`` words that lie in one row, and each window's row."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    firsts = np.cumsum(counts) - counts
    return np.arange(len(rows)) - firsts[rows] + bounds[:-1][rows], rows


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``most`` bytes in each; a longer text stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the rows that have an id; other columns are left behind."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
