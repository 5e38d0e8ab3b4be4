"""Token ids of whole text columns, one tokenizer call for each distinct word.

The tokenizer must treat white space only as a border between words, as vocabularies
with word ends do. A text's ids are then its words' ids in a row, and since most words
come again and again, looking them up is much cheaper than encoding each text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fleetscope.llm import hashing

#: Words remembered by a Python worker before it starts anew, about 50 bytes each.
REMEMBERED_WORDS = 1 << 21

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and c != 39]] = True


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """hashing.words, cut further where letters meet punctuation, as tokenizers do.

    Apostrophes stay with their neighbours, since some endings after them are words.
    """
    starts, ends, _ = hashing.words(data, offsets)
    letter, mark = _LETTER[data], _MARK[data]
    accented = np.zeros(len(data), dtype=bool)  # the second byte of a Latin-1 letter
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter |= accented
    cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    cuts = np.setdiff1d(cuts, offsets, assume_unique=False)
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


class _Known:
    """Words by hash: where their ids begin and how many they are."""

    def __init__(self) -> None:
        self.keys, self.begin, self.length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, begin: np.ndarray, length: np.ndarray) -> None:
        keys, begin, length = (np.concatenate(x) for x in ((self.keys, keys), (self.begin, begin), (self.length, length)))
        order = np.argsort(keys, kind="stable")
        self.keys, self.begin, self.length = keys[order], begin[order], length[order]

    def find(self, keys: np.ndarray, begin: np.ndarray, length: np.ndarray) -> None:
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[at] == keys
            begin[hit], length[hit] = self.begin[at[hit]], self.length[at[hit]]


class WordTokens:
    """A tokenizer and the ids of the words it has met."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known, self.recent = _Known(), _Known()
        self.ids, self.used = np.zeros(1 << 16, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32), 0

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        end = self.used + int(length.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(end - len(self.ids), len(self.ids) // 2), self.ids.dtype)])
        self.ids[self.used : end] = np.fromiter((i for x in ids for i in x), np.int64, end - self.used)
        self.recent.add(keys, self.used + np.cumsum(length) - length, length)
        self.used = end
        if len(self.recent.keys) > 1 << 16:
            self.known.add(self.recent.keys, self.recent.begin, self.recent.length)
            self.recent = _Known()

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin, length = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        self.known.find(keys, begin, length)
        self.recent.find(keys, begin, length)
        return begin, length

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Stretches of the column: all their ids, and where each text's begin (one more at the end)."""
        for _, _, data, offsets in hashing.text_slices(texts):
            starts, ends, first = _words(data, offsets)
            lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            keys, example, which = np.unique(hashing.run_hashes(lower, starts, ends), return_index=True, return_inverse=True)
            if len(self.known.keys) + len(keys) > REMEMBERED_WORDS:
                self.forget()
            begin, length = self.look_up(keys)
            if (new := begin < 0).any():
                raw = data.tobytes()
                self.learn(keys[new], [raw[starts[k] : ends[k]].decode() for k in example[new]])
                begin, length = self.look_up(keys)
            begin, length = begin[which], length[which]
            total = np.append(0, np.cumsum(length))
            yield self.ids[np.repeat(begin - total[:-1], length) + np.arange(total[-1])], total[first]


@cache
def word_tokens(path: str) -> WordTokens:
    """The tokenizer at `path`; a Python worker keeps it, with its words, from task to task."""
    return WordTokens(path)
