"""Language identification of mixed-language text.

A model holds, for every language, how likely each letter pair and triple is inside
words. The script of a word's letters first narrows down which languages can be meant;
the word's letters then score those. A path through all words of a text, which pays for
each change of language, labels spans; a text's language is that of most of its letters.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.memory import release_memory

#: First code point of Unicode ranges and the script of their letters.
SCRIPT_RANGES = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0x20000, "han"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))
UNKNOWN = "und"
#: Cells for hashed letter groups; a model takes 4 bytes for each cell and language.
CELLS = 1 << 16
#: What a change of language costs, as a difference of log likelihoods.
SWITCH_PENALTY = 12.0
#: Different labelled texts that a model is fitted on, about; languages share them evenly.
TRAINING_TEXTS = 4000
#: Texts that each language gets in any case, about, if it has so many.
LEAST_TEXTS = 50
#: Share of a language's letters from which on it counts as written in their script.
LEAST_OF_LANGUAGE = 0.005
_SLICE = 1 << 20

_tables: dict[str, np.ndarray] = {}


def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: whether it is a letter, its lower case, and its script's number."""
    if not _tables:
        size = 0x110000
        _tables["letter"] = np.fromiter((chr(c).isalpha() for c in range(size)), bool, size)
        _tables["lower"] = np.arange(size, dtype=np.uint32)
        for c in np.flatnonzero(_tables["letter"]).tolist():
            if len(low := chr(c).lower()) == 1:
                _tables["lower"][c] = ord(low)
        starts = [s for s, _ in SCRIPT_RANGES]
        number = np.zeros(size, np.uint8)
        for k, (start, name) in enumerate(SCRIPT_RANGES):
            number[start : (starts + [size])[k + 1]] = SCRIPTS.index(name)
        _tables["script"] = number
    return _tables["letter"], _tables["lower"], _tables["script"]


def script_of(letter: str) -> str:
    return SCRIPT_RANGES[bisect.bisect_right([s for s, _ in SCRIPT_RANGES], ord(letter)) - 1][1]


@dataclass
class Words:
    """The words (runs of letters) of several texts."""

    starts: np.ndarray  # in code points of all texts together
    ends: np.ndarray
    first: np.ndarray  # each text's first word, and one more at the end
    offsets: np.ndarray  # each text's first code point, and one more at the end
    script: np.ndarray
    cells: np.ndarray  # two for each code point: the pair and the triple that end there


def read_words(texts: list[str]) -> Words:
    letter, lower, script = _letters()
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.append(0, np.cumsum([len(t) + 1 for t in texts], dtype=np.int64))
    inside = np.append(False, letter[codes])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    low = np.where(inside[1:], lower[codes], 0).astype(np.uint32)
    before = np.append(np.uint32(0), low[:-1])
    pair = low * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77)
    triple = pair + np.append(np.uint32(0), before[:-1]) * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - CELLS.bit_length() + 1)
    cells = np.stack([(x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> shift for x in (pair, triple)])
    return Words(starts, ends, np.searchsorted(starts, offsets), offsets, script[codes[starts]] if len(starts) else np.zeros(0, np.uint8), cells)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # [language, cell] log likelihoods against the languages' mean
    written: np.ndarray  # [script, language] whether the language is written in the script

    def scores(self, words: Words) -> np.ndarray:
        """[word, language]: how well the word's letters fit; languages of other scripts are ruled out."""
        out = np.zeros((len(words.starts), len(self.languages)), np.float32)
        for k in range(len(self.languages)):
            total = np.append(0, np.cumsum(self.weights[k][words.cells[0]] + self.weights[k][words.cells[1]], dtype=np.float64))
            out[:, k] = total[np.minimum(words.ends + 1, words.cells.shape[1])] - total[words.starts]
        can = self.written[words.script]
        return np.where(can | ~can.any(axis=1, keepdims=True), out, out - 1000)

    def label(self, words: Words, penalty: float = SWITCH_PENALTY) -> np.ndarray:
        """Each word's language on the best path through its text; all texts advance together."""
        scores, counts = self.scores(words), np.diff(words.first)
        order = np.argsort(-counts, kind="stable")
        begin, counts = words.first[:-1][order], counts[order]
        best = np.zeros(len(scores), np.int16)
        stay = np.zeros(scores.shape, bool)
        active = np.searchsorted(-counts, -np.arange(1, (counts[0] if len(counts) else 0) + 1), side="right")
        value = np.zeros((len(counts), scores.shape[1]), np.float32)
        for step, n in enumerate(active):
            at, now = begin[:n] + step, value[:n]
            top = now.argmax(axis=1)
            most = now[np.arange(n), top][:, None]
            best[at] = top
            stay[at] = now >= most - penalty
            now -= most
            np.maximum(now, -penalty, out=now)
            now += scores[at]
        label = np.zeros(len(scores), np.int16)
        now = value.argmax(axis=1).astype(np.int16)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            at = begin[:n] + step
            label[at] = now[:n]
            now[:n] = np.where(stay[at, now[:n]], now[:n], best[at])
        return label


def _shares(sizes: dict[str, int], texts: int) -> dict[str, int]:
    """How many of its texts each language gives to `texts`: all, or as many as any other that doesn't give all."""
    shares, left = {}, texts
    for k, (language, size) in enumerate(sorted(sizes.items(), key=lambda item: (item[1], item[0]))):
        shares[language] = min(size, max(LEAST_TEXTS, left // (len(sizes) - k)))
        left = max(0, left - shares[language])
    return shares


def fit(docs: DataFrame, *, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from rows of (text, lang), those with null in either left out.

    About `texts` different texts are used, shared out evenly over the languages, so that
    a rare one is learned as well. A language's are those whose hash lies in its share of
    all hashes, so that the same table gives the same model and copies count once. Tables
    of no more different texts are used whole.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang").withColumn("hash", F.xxhash64("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    last = [(language, 2**64 * share // sizes[language] - 2**63 - 1) for language, share in _shares(sizes, texts).items()]
    drawn = F.broadcast(docs.sparkSession.createDataFrame(last, "lang string, last long"))
    rows = labelled.join(drawn, "lang").where("hash <= last").dropDuplicates(["hash", "lang"]).collect()
    languages = sorted({r["lang"] for r in rows})
    counts = np.full((len(languages), CELLS), 0.5)
    letters = np.zeros((len(SCRIPTS), len(languages)))
    for k, language in enumerate(languages):
        own = [r["text"] for r in rows if r["lang"] == language]
        for part in _slices(own):
            words = read_words(part)
            inside = np.zeros(words.cells.shape[1] + 2, np.int64)
            np.add.at(inside, words.starts, 1)
            np.add.at(inside, words.ends + 1, -1)
            inside = np.cumsum(inside)[: words.cells.shape[1]] > 0
            for cells in words.cells:
                counts[k] += np.bincount(cells[inside], minlength=CELLS)
            letters[:, k] += np.bincount(words.script, words.ends - words.starts, minlength=len(SCRIPTS))
    logs = np.log(counts / counts.sum(axis=1, keepdims=True)) if languages else counts
    share = letters / np.maximum(letters.sum(axis=0, keepdims=True), 1)
    return LanguageModel(languages, (logs - logs.mean(axis=0)).astype(np.float32) if languages else logs, share >= LEAST_OF_LANGUAGE)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > _SLICE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _describe(model: LanguageModel, texts: list[str], penalty: float) -> dict[str, pa.Array]:
    words = read_words(texts)
    label = model.label(words, penalty) if model.languages else np.zeros(len(words.starts), np.int16)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    letters = np.zeros((len(texts), max(1, len(model.languages))))
    np.add.at(letters, (text, label), words.ends - words.starts)
    some, top = letters.sum(axis=1), letters.argmax(axis=1)
    known = (some > 0) & bool(model.languages)
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    new = np.ones(len(label), bool)
    new[1:] = (label[1:] != label[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(label)) - 1 if len(begin) else begin
    base = words.offsets[text[begin]]
    spans = pa.StructArray.from_arrays([pa.array(words.starts[begin] - base), pa.array(words.ends[end] - base), pa.array(names[label[begin]] if model.languages else [UNKNOWN] * len(begin), pa.string())], ["start", "end", "lang"])
    return {
        "lang_pred": pa.array(names[np.where(known, top, len(names) - 1)], pa.string()),
        "score": pa.array(np.where(known, letters.max(axis=1) / np.maximum(some, 1), 0.0)),
        "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(text[begin], np.arange(len(texts) + 1)), pa.int32()), spans),
    }


def identify_languages(docs: DataFrame, model: LanguageModel, *, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """`docs` with lang_pred, score and spans, which replace columns of those names.

    lang_pred is the language of most letters, or "und" for null texts and texts without
    letters; score is its share of the letters (0 for "und"). spans lists the stretches of
    one language as (start, end, lang) in code points, from its first word to its last.
    Only the text counts; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CELLS weights for each language
    others = [c for c in docs.columns if c not in ("lang_pred", "score", "spans")]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, row = [t or "" for t in batch["text"].to_pylist()], 0
            for part in _slices(texts):
                made = _describe(shared.value, part, penalty)
                rows = batch.slice(row, len(part))
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in others), *made.values()], [*others, *made])
                row += len(part)
        release_memory()

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.select(*others).mapInArrow(identify, ", ".join([*fields, "lang_pred string", "score double", "spans array<struct<start:bigint,end:bigint,lang:string>>"]))
