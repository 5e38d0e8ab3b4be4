"""Vectorised hashes of words, runs of words and runs of bytes over Arrow text columns.

Texts are read as the UTF-8 bytes Arrow already holds. A run's hash is a polynomial
modulo 2^64, taken as the difference of two prefix sums, so that hashing every
window of a text costs the same whatever the window's length. Word hashes are mixed
before they enter a sum, and results are mixed again, so that 64 bits spread evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a single longer text is worked on alone.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values; changes and returns `x`."""
    t = x >> np.uint64(30)
    x ^= t
    x *= np.uint64(0xBF58476D1CE4E5B9)
    np.right_shift(x, np.uint64(27), out=t)
    x ^= t
    x *= np.uint64(0x94D049BB133111EB)
    np.right_shift(x, np.uint64(31), out=t)
    x ^= t
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2^64; the longest table so far is kept up to a slice."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of values[start:end] for each pair of bounds."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(values)), out=total[1:])
    out = total[ends] - total[starts]
    out *= _power_table(_INVERSE, len(values) + 1)[starts]
    return mix(out)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """run_hashes of every run of `length` items, without the final mixing."""
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(values)), out=total[1:])
    out = total[length:] - total[:-length]
    out *= _power_table(_INVERSE, len(out))
    return out


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of stretches of a text column.

    A stretch holds at most `size` bytes unless it is one text. Nulls are empty texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield first, end, raw[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word bounds (starts, ends) in `data` and each text's first word number.

    A word is a longest run of bytes other than ASCII space, tab, line feed, vertical
    tab, form feed and carriage return; words never cross texts.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = inside[:-1] & ~inside[1:]
    cuts = offsets[1:][offsets[1:] > offsets[:-1]]
    stops[cuts] = inside[cuts - 1]
    return starts, np.flatnonzero(stops), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash, and each text's first word number (one more at the end)."""
    starts, ends, first = words(data, offsets)
    return run_hashes(data, starts, ends), first


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a window of `length` items starts and stays inside its text."""
    sizes = np.diff(first)
    room = np.repeat(first[1:], sizes) - np.arange(first[-1])
    return np.flatnonzero(room >= length)
