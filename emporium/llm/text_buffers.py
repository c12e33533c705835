"""Arrow string columns as numpy byte arrays, for vectorised work inside Spark tasks.

Python loops over characters are far too slow for whole corpora, so the operators
work on the UTF-8 bytes of many texts at once. Slices bound the memory that the
temporary arrays take, however large an Arrow batch is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C55, -1, 1 << 64))


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a string column and each value's bounds; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of at most ``most`` bytes each; a longer row stands alone."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, bounds) for each slice of a string column."""
    data, bounds = string_buffer(column)
    for first, last in row_slices(bounds, most):
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the information of each 64-bit value over all of its bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """64-bit polynomial hashes of any byte ranges of one buffer, from running sums."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) + 1 > len(SpanHasher._powers):
            n = max(len(data) + 1, SLICE_BYTES + 1)
            SpanHasher._powers = _running_powers(_BASE, n)
            SpanHasher._inverses = _running_powers(_INVERSE, n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end]; ranges with equal bytes get equal values."""
        return mixed((self.sums[ends] - self.sums[starts]) * self._inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all ranges of ``length`` bytes, in order."""
        n = max(len(self.sums) - length, 0)
        return mixed((self.sums[length:] - self.sums[:n]) * self._inverses[:n])


def _running_powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)
