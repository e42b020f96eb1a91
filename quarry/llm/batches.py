"""Whole-batch work on UTF-8 text: word boundaries and rolling hashes with numpy.

Arrow keeps the texts of a batch in one buffer.  The helpers here cut that
buffer into slices of whole texts and work on all texts of a slice at once,
so memory follows the slice size or, if longer, the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Small enough for the arrays of a slice to stay in the processor's cache.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 20
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, text offsets); null counts as empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset
                                                           + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(first + 1, last), first + rows, len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] \
            - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of bytes other than blank, tab or line break."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= ~inside[:-1] | ~inside[1:]
    starts = np.flatnonzero(inside & edge[:-1])
    ends = np.flatnonzero(inside & edge[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def scramble(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            both = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                steps = np.full(max(n, 2 * len(cls.up)), base, np.uint64)
                steps[0] = 1
                both.append(np.multiply.accumulate(steps))
            cls.up, cls.down = both
        return cls.up, cls.down


class PrefixHash:
    """Polynomial prefix hashes of a sequence: any stretch is hashed in constant time."""

    def __init__(self, values: np.ndarray):
        up, self.down = Powers.upto(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def every(self, width: int) -> np.ndarray:
        """The hashes of all stretches of ``width``."""
        if len(self.sums) <= width:
            return self.sums[:0]
        return scramble((self.sums[width:] - self.sums[:-width])
                        * self.down[:len(self.sums) - width])


def byte_hash(data: np.ndarray) -> PrefixHash:
    return PrefixHash(_BYTE_VALUES[data])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    least, span = values, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    return np.minimum(least[:len(values) - width + 1], least[width - span:])


def text_array(data: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts between ``offsets`` with only the bytes marked in ``keep``."""
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets].astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[keep]))) \
        .cast(pa.string())
