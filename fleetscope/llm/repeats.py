"""Finding the runs of words or bytes that start in more than one place of a corpus.

Texts are dealt into blocks once. A block then answers three questions in turn, each
from that same shuffle:

1. which short anchors does it hold? Anchors lie at few positions, chosen so that two
   equal windows always share one;
2. around the anchors that also occur elsewhere, which full windows does it hold?
3. which of those windows also occur elsewhere, and so which items do they cover?

Between the questions only 64-bit hashes travel: each block sends its distinct hashes,
cut by value into buckets, and gets back one bit for each. However often a passage is
repeated, a block sends it once, so no bucket grows with the size of a group of copies.
Texts that are equal as a whole are recognised with the anchors; one of them speaks
for all in the second question.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import hashing
from fleetscope.llm.memory import release_memory

#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20
#: Bytes of text whose hashes share a bucket, on average.
BUCKET_BYTES = 2 << 20

ANCHORS, WINDOWS = 0, 1
_SENT = "bucket int, block int, kind int, hashes binary"
_ANSWERS = "block int, kind int, bucket int, elsewhere binary, first binary"


class Rule(Protocol):
    """What an item, an anchor and a window are. Items are words or bytes."""

    window: int
    anchor: int

    def items(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items' values and each text's first item number (one more at the end)."""

    def anchors(self, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors. Any two equal windows must share one."""

    def windows(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of the windows that start at the given positions."""


class _Hashes:
    """A block's distinct hashes of one kind, and which of them occur more than once."""

    def __init__(self, parts: list[np.ndarray], buckets: int):
        hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        hashes.sort()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = hashes[1:] != hashes[:-1]
        at = np.flatnonzero(new)
        self.values = hashes[at]
        self.repeated = np.diff(np.append(at, len(hashes))) > 1
        self.first = np.ones(len(at), dtype=bool)
        edges = np.array([(k << 64) // buckets for k in range(buckets)], dtype=np.uint64)
        self.cuts = np.append(np.searchsorted(self.values, edges), len(at))

    def rows(self, block: int, kind: int) -> pa.Table:
        filled = np.flatnonzero(np.diff(self.cuts))
        return pa.table({
            "bucket": pa.array(filled, pa.int32()),
            "block": pa.array([block] * len(filled), pa.int32()),
            "kind": pa.array([kind] * len(filled), pa.int32()),
            "hashes": pa.array([self.values[self.cuts[k] : self.cuts[k + 1]].tobytes() for k in filled], pa.binary()),
        })

    def hear(self, answers: pa.Table, kind: int) -> _Hashes:
        """Take in what the buckets answered."""
        for row in answers.filter(pc.equal(answers["kind"], kind)).to_pylist():
            at = slice(self.cuts[row["bucket"]], self.cuts[row["bucket"] + 1])
            n = at.stop - at.start
            self.repeated[at] |= np.unpackbits(np.frombuffer(row["elsewhere"], np.uint8), count=n).astype(bool)
            self.first[at] = np.unpackbits(np.frombuffer(row["first"], np.uint8), count=n).astype(bool)
        return self

    def look_up(self, hashes: np.ndarray, flags: np.ndarray) -> np.ndarray:
        return flags[np.searchsorted(self.values, hashes)]


def _answer(table: pa.Table) -> pa.Table:
    """Tell each block which of the hashes it sent to this bucket another block sent too.

    A hash that only one block sent gets `first`; of several senders, the lowest block.
    """
    table = table.sort_by([("kind", "ascending"), ("block", "ascending")])
    sent = [np.frombuffer(b.as_py(), np.uint64) for b in table["hashes"]]
    hashes = np.concatenate(sent)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    several = np.zeros(len(ranked), dtype=bool)
    several[1:] |= same
    several[:-1] |= same
    leads = np.ones(len(ranked), dtype=bool)
    leads[1:] = ~same
    elsewhere, first = np.empty_like(several), np.empty_like(leads)
    elsewhere[order], first[order] = several, leads
    cuts = np.cumsum([0, *map(len, sent)])
    pack = lambda flags: pa.array([np.packbits(flags[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
    return pa.table({"block": table["block"], "kind": table["kind"], "bucket": table["bucket"], "elsewhere": pack(elsewhere), "first": pack(first)})


class _Block:
    """One block's texts in an order that doesn't depend on how they arrived."""

    def __init__(self, table: pa.Table, rule: Rule, buckets: int):
        release_memory()  # of the block before
        self.rule, self.buckets = rule, buckets
        self.table = table.take(pc.sort_indices(table, [("text_key", "ascending"), ("row_key", "ascending")]))
        self.keys = hashing.mix(np.asarray(self.table["text_key"].combine_chunks()).astype(np.int64).view(np.uint64).copy())

    def slices(self) -> Iterator[tuple]:
        for a, b, data, offsets in hashing.text_slices(self.table["text"]):
            values, first = self.rule.items(data, offsets)
            yield a, b, data, offsets, values, first

    def anchors(self) -> _Hashes:
        return _Hashes([self.keys, *(self.rule.anchors(v, f)[1] for *_, v, f in self.slices())], self.buckets)

    def window_starts(self, values: np.ndarray, first: np.ndarray, a: int, b: int, anchors: _Hashes) -> np.ndarray:
        """Starts of the windows around anchors that occur elsewhere, in texts that speak for their copies."""
        rule = self.rule
        at, hashes = rule.anchors(values, first)
        at = at[anchors.look_up(hashes, anchors.repeated)]
        text = np.searchsorted(first, at, side="right") - 1
        low = np.maximum(at - (rule.window - rule.anchor), first[text])
        high = np.minimum(at, first[text + 1] - rule.window)
        speaks = anchors.look_up(self.keys[a:b], anchors.first)
        speaks[1:] &= self.keys[a + 1 : b] != self.keys[a : b - 1]
        if a:
            speaks[0] &= self.keys[a] != self.keys[a - 1]
        good = (low <= high) & speaks[text]
        low, high = low[good], high[good]
        edge = np.bincount(low, minlength=len(values) + 1) - np.bincount(high + 1, minlength=len(values) + 1)
        return np.flatnonzero(np.cumsum(edge)[:-1] > 0) if len(low) else low


def _ask_anchors(rule: Rule, buckets: int) -> Callable:
    def ask(table: pa.Table) -> pa.Table:
        return _Block(table, rule, buckets).anchors().rows(table["block"][0].as_py(), ANCHORS)

    return ask


def _ask_windows(rule: Rule, buckets: int) -> Callable:
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, rule, buckets)
        anchors = block.anchors().hear(answers, ANCHORS)
        hashes = [rule.windows(v, block.window_starts(v, f, a, b, anchors)) for a, b, _, _, v, f in block.slices()]
        return _Hashes(hashes, buckets).rows(table["block"][0].as_py(), WINDOWS)

    return ask


def _resolve(rule: Rule, buckets: int, render: Callable) -> Callable:
    def resolve(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, rule, buckets)
        anchors = block.anchors().hear(answers, ANCHORS)
        found = []
        for a, b, _, _, v, f in block.slices():
            starts = block.window_starts(v, f, a, b, anchors)
            found.append((starts, rule.windows(v, starts)))
        windows = _Hashes([h for _, h in found], buckets).hear(answers, WINDOWS)
        columns = []
        for (a, b, data, offsets, v, f), (starts, hashes) in zip(block.slices(), found, strict=True):
            starts = starts[windows.look_up(hashes, windows.repeated)]
            edge = np.zeros(len(v) + 1, dtype=np.int64)
            edge[starts] += 1
            edge[starts + rule.window] -= 1
            covered = np.cumsum(edge)[:-1] > 0
            copies = anchors.look_up(block.keys[a:b], anchors.repeated) & (np.diff(f) >= rule.window)
            covered |= np.repeat(copies, np.diff(f))
            columns.append(pa.table(render(data, offsets, v, f, covered)))
        return pa.concat_tables(columns).append_column("row", block.table["row"])

    return resolve


def resolve_repeats(docs: DataFrame, rule: Rule, render: Callable, schema: str, *, text: str = "text", key: str = "doc_id",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`docs` with the columns that `render` makes of each text and its covered items.

    render(bytes, offsets, item values, first items, covered) returns the columns that
    `schema` names, one value for each text; `covered` marks the items inside a window
    that also starts elsewhere. Columns of `docs` with those names are replaced. Null
    texts count as empty. Rows are dealt to blocks by `key`, which should differ
    between rows; repeated keys only make blocks uneven.
    """
    made = [part.split()[0] for part in schema.split(", ")]
    others = [c for c in docs.columns if c not in (text, *made)]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(size // block_bytes + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    buckets = size // BUCKET_BYTES + 1
    dealt = docs.select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_key"),
        F.xxhash64(*others).alias("row_key"),
        F.struct(*others).alias("row"),
    ).repartition(blocks, "block")

    def ask(answers: DataFrame, function: Callable, result: str) -> DataFrame:
        return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(function, result)

    anchors = dealt.groupBy("block").applyInArrow(_ask_anchors(rule, buckets), _SENT).groupBy("bucket").applyInArrow(_answer, _ANSWERS)
    windows = ask(anchors, _ask_windows(rule, buckets), _SENT).groupBy("bucket").applyInArrow(_answer, _ANSWERS)
    row = dealt.schema["row"].dataType.simpleString()
    done = ask(anchors.unionByName(windows), _resolve(rule, buckets, render), f"{schema}, row {row}")
    return done.select(*(F.col(f"row.`{c}`").alias(c) for c in others), *made)
