"""Vectorised views of text columns as UTF-8 bytes, words and hashed spans.

Tasks receive texts as Arrow columns.  The helpers here work on the bytes of
many texts at once with numpy, so no Python object is made per word.  White
space is the six ASCII characters 0x09-0x0D and 0x20 throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def text_blocks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column as ``(first_row, data, offsets)``.

    A block holds at most ``limit`` bytes, or one longer text.  Row ``i`` of
    the block is ``data[offsets[i]:offsets[i + 1]]``; null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class SpanHasher:
    """64-bit hashes of any spans of one block, from prefix sums: equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray):
        self._inverse = _powers(pow(_BASE, -1, 2**64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data) + 1)[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by start."""
        count = max(len(self._sums) - width, 0)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word (run without white space) of a block."""
    solid = ~SPACE[data]
    filled = np.flatnonzero(np.diff(offsets))
    before = np.zeros(len(data), dtype=bool)
    before[1:] = solid[:-1]
    before[offsets[filled]] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = solid[1:]
    after[offsets[filled + 1] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def word_windows(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows inside one row, and each window's first word."""
    if len(words) < width:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    starts = np.flatnonzero(rows[: len(rows) - width + 1] == rows[width - 1 :])
    hashes = np.zeros(len(starts), dtype=np.uint64)
    for k in range(width):
        hashes = mix(hashes + words[starts + k])
    return hashes, starts


def occurrence(keys: np.ndarray) -> np.ndarray:
    """For each key, how many equal keys stand before it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(keys)), 0))
    counts = np.empty(len(keys), dtype=np.int64)
    counts[order] = np.arange(len(keys)) - first
    return counts

