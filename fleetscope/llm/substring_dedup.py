"""Removing passages of words that stand in more than one place of a corpus.

A window of 35 words is compared with every other through anchors at the positions of
a difference cover: a set of residues such that any two positions, shifted by some
number below the period, both land on it. Two equal windows therefore always share an
anchor at the same place inside them, although fewer than a quarter of the positions
are looked at. Windows around shared anchors are then matched as wholes, by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetscope.llm import hashing
from fleetscope.llm.repeats import resolve_repeats

#: Residues modulo PERIOD whose differences give every residue.
COVER = (0, 1, 4, 14, 16)
PERIOD = 21
WINDOW_WORDS = 35


class WordWindows:
    def __init__(self, window: int):
        if window < PERIOD:
            raise ValueError(f"a window needs at least {PERIOD} words")
        self.window = window
        self.anchor = window - PERIOD + 1

    def items(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashing.word_hashes(data, offsets)

    def anchors(self, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = hashing.window_starts(first, self.anchor)
        begin = np.repeat(first[:-1], np.diff(first))[at] if len(at) else at
        at = at[np.isin(np.arange(PERIOD), COVER)[(at - begin) % PERIOD]]
        return at, hashing.run_hashes(values, at, at + self.anchor)

    def windows(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return hashing.run_hashes(values, starts, starts + self.window)


def _texts(raw: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept bytes of each text as a string column."""
    ends = np.append(0, np.cumsum(keep, dtype=np.int64))[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(raw[keep].tobytes())]).cast(pa.string())


def _render(single_spaced: bool):
    def render(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, first: np.ndarray, covered: np.ndarray) -> dict:
        starts, ends, _ = hashing.words(data, offsets)
        text_ends = np.repeat(offsets[1:], np.diff(first))
        if single_spaced:
            data = data.copy()
            spaced = ~covered & (ends < text_ends)
            last = np.full(len(offsets) - 1, -1)
            kept = np.flatnonzero(~covered)
            last[np.searchsorted(first, kept, side="right") - 1] = kept
            spaced[last[last >= 0]] = False
            data[ends[spaced]] = 32
            stops = ends + spaced
        else:
            stops = np.append(starts[1:], len(data)) if len(starts) else ends
            stops = np.minimum(stops, text_ends)
        edge = np.zeros(len(data) + 1, dtype=np.int8)
        if single_spaced:
            edge[starts[~covered]] += 1
            np.subtract.at(edge, stops[~covered], 1)
            keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
        else:
            edge[starts[covered]] += 1
            np.subtract.at(edge, stops[covered], 1)
            keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
        gone = np.append(0, np.cumsum(covered))[first]
        return {"text": _texts(data, keep, offsets), "n_words": pa.array(np.diff(first), pa.int64()), "n_removed": pa.array(np.diff(gone), pa.int64())}

    return render


def remove_repeated_passages(docs: DataFrame, *, window: int = WINDOW_WORDS, single_spaced: bool = False) -> DataFrame:
    """Take out of each text every word inside a `window`-word run that also starts anywhere else.

    Words are runs of characters other than ASCII white space and compare exactly. Runs
    never cross documents, may overlap, and are judged on the texts as given, so all
    copies of a passage go, whether in one document or several.

    Returns the columns of `docs` with the new `text`, and `n_words` and `n_removed`
    (words before, words removed), which replace columns of those names. What stays
    keeps its white space, or is joined by single spaces if `single_spaced`. A null text
    becomes empty; texts shorter than a window stay whole; an empty table stays empty.
    Rows that repeat a document count as further places.
    """
    return resolve_repeats(docs, WordWindows(window), _render(single_spaced), "text string, n_words bigint, n_removed bigint")
