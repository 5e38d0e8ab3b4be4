"""Removing byte strings that start in more than one place, by matching hashes in two steps.

Every 400-byte string contains a place whose next 100 bytes have the least hash within
reach, and equal strings contain the same one. Only such places are matched at first,
which settles most text early: strings around a place that stands alone stand alone too.

The strings around the other places are then matched by one hash each, made from the
hashes of their four quarters. Hashes need no global order and mean the same in every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetscope.llm import hashing
from fleetscope.llm.repeats import resolve_repeats

WINDOW_BYTES = 400


def _reach(values: np.ndarray, width: int, better: np.ufunc, fill: int) -> np.ndarray:
    """The least (or greatest) of each `width` neighbours, from running ones in both directions."""
    n = len(values) - width + 1
    rows = np.full((-(-len(values) // width), width), fill, dtype=np.uint64)
    rows.reshape(-1)[: len(values)] = values
    onward = better.accumulate(rows, axis=1).reshape(-1)
    backward = better.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return better(backward[:n], onward[width - 1 : width - 1 + n])


class ByteWindows:
    """Windows of bytes; their length is four times that of the strings matched first."""

    def __init__(self, window: int):
        if window % 4 or window < 8:
            raise ValueError("a window's length must be a multiple of 4, and at least 8")
        self.window = window
        self.anchor = window // 4

    def items(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return data, offsets

    def anchors(self, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = hashing.rolling_hashes(values, self.anchor)
        width = self.window - self.anchor + 1
        if len(buckets) < width:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        least = _reach(buckets, width, np.minimum, (1 << 64) - 1)
        padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        at = np.flatnonzero(_reach(padded, width, np.maximum, 0) == buckets)
        at = at[at + self.anchor <= first[np.searchsorted(first, at, side="right")]]
        return at, hashing.mix(buckets[at])

    def windows(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.uint64)
        buckets, step = hashing.rolling_hashes(values, self.anchor), self.anchor

        def refined(at: np.ndarray, length: int) -> np.ndarray:
            if length == step:
                return buckets[at]
            out = hashing.mix(refined(at, length // 2))
            out += refined(at + length // 2, length // 2)
            return hashing.mix(out)

        return refined(starts, self.window)


def _render(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, first: np.ndarray, covered: np.ndarray) -> dict:
    keep = ~covered
    ends = np.append(0, np.cumsum(keep, dtype=np.int64))[offsets]
    kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[keep].tobytes())])
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins[cuts] = covered[cuts]
    stops = np.append(covered, False)
    stops[:-1] &= ~np.append(covered[1:], False)
    cuts = offsets[1:][np.diff(offsets) > 0] - 1
    stops[cuts] = covered[cuts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(starts - offsets[text], pa.int64()), pa.array(stops - offsets[text], pa.int64())], ["start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32()), spans)
    return {"kept": kept.cast(pa.binary()), "removed": lists, "n_bytes": pa.array(np.diff(offsets), pa.int64())}


def remove_repeated_bytes(docs: DataFrame, *, window: int = WINDOW_BYTES) -> DataFrame:
    """Take out of each text every byte inside a `window`-byte string that also starts anywhere else.

    Texts are their UTF-8 bytes. Strings never cross documents, may overlap, and are
    judged on the texts as given, so all copies go.

    Returns the columns of `docs` except `text`, and `n_bytes` (before), `removed` (the
    longest removed runs as [start, end) in bytes, in order) and `kept` (the remaining
    bytes; a cut can fall inside a character), which replace columns of those names. A
    null text counts as empty; texts shorter than a window stay whole; an empty table
    stays empty. Rows that repeat a document count as further places.
    """
    return resolve_repeats(docs, ByteWindows(window), _render, "kept binary, removed array<struct<start:bigint,end:bigint>>, n_bytes bigint")
