"""Word hashing over Arrow string columns, a whole batch at a time.

Texts are read as UTF-8 bytes with A-Z lower-cased.  A word is a maximal run
of bytes that are not separators; words never cross from one row to the next.
Each word becomes one 64-bit hash, so later steps (shingles, counts, suffixes)
work on flat integer arrays instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that end a word: space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct stay distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the rows' offsets into them; null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, dtype=np.uint64), dtype=np.uint64)


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each row the index of its first word (n_rows + 1 values)."""
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    total = np.cumsum(sizes)
    within = np.arange(total[-1]) - np.repeat(total - sizes, sizes)
    letters = LOWER[data[within + np.repeat(starts, sizes)]].astype(np.uint64) + np.uint64(1)
    letters *= _powers(int(sizes.max()))[within]
    return mix(np.add.reduceat(letters, total - sizes))


def hashed_rows(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, word hashes, word index per row) in blocks of bounded size.

    A row longer than a block forms a block of its own.
    """
    data, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, side="right")) - 1)
        part, own = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        starts, ends, index = word_spans(part, own, separators)
        yield low, high, hash_words(part, starts, ends), index
        low = high
