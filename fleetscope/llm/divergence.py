"""How far the sources of a corpus diverge from each other, and which terms set each apart.

Every language keeps the terms that enough of its documents hold. They are sorted and cut
into blocks, and each block becomes a minimal acyclic transducer, which turns a term into
its place among all kept terms of the language. The texts are then read again: each task
sends the terms it meets, with their counts, to their block, where a transducer recounts
them by place. From there on only numbers are compared, and places break ties as the
terms themselves would.

Each term's share in a source and in a whole language is smoothed and rounded to a whole
number of billionths, so that results are exact and don't depend on the order of sums.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm import hashing
from fleetscope.llm.links import written
from fleetscope.llm.transducer import Transducer
from fleetscope.operators.ordering import with_position

#: Documents of a language that a kept term stands in at least.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Terms in a block, and bytes of terms that one task streams through a block's transducer, about.
BLOCK_TERMS = 1 << 16
PART_BYTES = 8 << 20
#: Bytes of text whose terms are counted together before they are sent on.
COUNTED_BYTES = 4 << 20
#: Shares compared by one task at once: sources times terms.
COMPARED_CELLS = 1 << 22

#: Bytes of terms: letters, A-Z in lower case, and all that isn't ASCII. Others become spaces.
_TERM_BYTE = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)
_MACHINE = ("labels", "targets", "outputs", "accepts")


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """data[start:end] for each pair of bounds in a row, with `gap` spaces after each, and where each begins."""
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths + gap))
    out = np.full(offsets[-1], 32, np.uint8)
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(offsets[:-1], lengths) + step] = data[np.repeat(starts, lengths) + step]
    return out, offsets


@dataclass
class _Counted:
    """The distinct terms of each group of texts: data[start:end], and how often the group has it."""

    group: np.ndarray  # ascending
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    count: np.ndarray


def _counted_terms(texts: pa.Array, group: np.ndarray, per_document: bool) -> Iterator[_Counted]:
    """The terms of one stretch of texts after another; counts are occurrences, or documents if `per_document`."""
    for a, b, data, offsets in hashing.text_slices(texts, COUNTED_BYTES):
        data = _TERM_BYTE[data]
        starts, ends, first = hashing.words(data, offsets)
        _, example, term = np.unique(hashing.run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        text = np.repeat(np.arange(a, b), np.diff(first))
        if per_document:
            text, term = np.divmod(np.unique(text * len(example) + term), max(len(example), 1))
        cell, count = np.unique(group[text] * len(example) + term, return_counts=True)
        of, term = np.divmod(cell, max(len(example), 1))
        yield _Counted(of, data, starts[example[term]], ends[example[term]], count.astype(np.int64))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang = batch["lang"].dictionary_encode()
        for found in _counted_terms(batch["text"], np.asarray(lang.indices), True):
            data, offsets = _spaced(found.data, found.starts, found.ends, 0)
            terms = pa.Array.from_buffers(pa.large_string(), len(found.count), [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())])
            yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(found.group)), terms.cast(pa.string()), pa.array(found.count)], ["lang", "term", "documents"])


def _build(key: tuple, table: pa.Table) -> pa.Table:
    words = table.sort_by("place")["term"].cast(pa.binary()).to_pylist()
    machine = Transducer.of(words)
    columns = {name: [getattr(machine, name).tobytes()] for name in _MACHINE}
    return pa.table({"lang": pa.array([key[0].as_py()]), "block": pa.array([key[1].as_py()]), **{name: pa.array(value, pa.binary()) for name, value in columns.items()}})


def _deal(first_terms: dict[str, list[bytes]]):
    """Send every group's distinct terms and their counts to the blocks that could hold them, as text."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("block", pa.int64()), ("terms", pa.binary()), ("counts", pa.binary())])

    def blocks(found: _Counted, names: list[tuple[str, str]]) -> np.ndarray:
        block = np.zeros(len(found.group), np.int64)
        for k in np.unique(found.group):
            firsts = first_terms.get(names[k][0], ())
            if len(firsts) > 1:
                for at in np.flatnonzero(found.group == k):
                    block[at] = max(bisect_right(firsts, found.data[found.starts[at] : found.ends[at]].tobytes()) - 1, 0)
        return block

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number: dict[tuple[str, str], int] = {}
            both = zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True)
            group = np.array([number.setdefault(pair, len(number)) for pair in both], np.int64)
            names = list(number)
            for found in _counted_terms(batch["text"], group, False):
                block = blocks(found, names)
                order = np.lexsort((block, found.group))
                data, offsets = _spaced(found.data, found.starts[order], found.ends[order], 1)
                to = np.stack([found.group[order], block[order]])
                cuts = np.append(np.flatnonzero(np.append(True, (to[:, 1:] != to[:, :-1]).any(axis=0))), len(order)) if len(order) else [0]
                rows = []
                for a, b in pairwise(cuts):
                    lang, source = names[to[0, a]]
                    if lang in first_terms:
                        rows.append({"lang": lang, "source": source, "block": int(to[1, a]), "terms": data[offsets[a] : offsets[b]].tobytes(), "counts": found.count[order[a:b]].tobytes()})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return deal


def _recount(block_terms: int):
    """Occurrences by source and place, of the terms streamed to one block."""

    def recount(key: tuple, streams: pa.Table, machines: pa.Table) -> pa.Table:
        lang, block = key[0].as_py(), key[1].as_py()
        kinds = (np.int64, np.int64, np.int64, bool)
        machine = Transducer(*(np.frombuffer(machines[name][0].as_py(), kind) for name, kind in zip(_MACHINE, kinds, strict=True)))
        made: dict[str, np.ndarray] = {}
        for source, terms, counts in zip(streams["source"], streams["terms"], streams["counts"], strict=True):
            data = np.frombuffer(terms.as_py(), np.uint8)
            starts, ends, _ = hashing.words(data, np.array([0, len(data)]))
            place = machine.places(data, starts, ends)
            total = made.setdefault(source.as_py(), np.zeros(block_terms, np.int64))
            total[place[place >= 0]] += np.frombuffer(counts.as_py(), np.int64)[place >= 0]
        met = {source: np.flatnonzero(total) for source, total in made.items()}
        return pa.table({
            "lang": pa.array([lang] * sum(map(len, met.values())), pa.string()),
            "source": pa.array([source for source, places in met.items() for _ in places], pa.string()),
            "place": pa.array(np.concatenate([np.zeros(0, np.int64), *met.values()]) + block * block_terms),
            "count": pa.array(np.concatenate([np.zeros(0, np.int64), *(made[source][places] for source, places in met.items())])),
        })

    return recount


def kept_terms(texts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, place): each language's terms in at least so many of its documents, numbered from 0 in the order of their bytes."""
    documents = texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, documents bigint")
    kept = documents.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents).select("lang", "term")
    return with_position(kept, ["term"], ["lang"], "place").withColumn("place", F.col("place") - 1)


def recount(texts: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, place, count): how often each source holds each kept term, if it does."""
    blocks = kept.withColumn("block", F.expr(f"place div {BLOCK_TERMS}"))
    machines = written(blocks.groupBy("lang", "block").applyInArrow(_build, "lang string, block bigint, " + ", ".join(f"{name} binary" for name in _MACHINE)), "divergence")
    first_terms: dict[str, list[bytes]] = {}  # one for every BLOCK_TERMS terms
    for row in kept.where(f"place % {BLOCK_TERMS} = 0").orderBy("lang", "place").toLocalIterator():
        first_terms.setdefault(row["lang"], []).append(row["term"].encode("utf-8", "surrogatepass"))
    dealt = written(texts.mapInArrow(_deal(first_terms), "lang string, source string, block bigint, terms binary, counts binary"), "divergence")
    # A block's stream is cut into parts. A source stays in one of them unless it fills more.
    needed = lambda size: (size / PART_BYTES + 1).cast("int")
    sizes = dealt.groupBy("lang", "block", "source").agg(F.sum(F.octet_length("terms")).alias("size"))
    parts = written(sizes.groupBy("lang", "block").agg(needed(F.sum("size")).alias("parts")), "divergence")
    spread = sizes.select("lang", "block", "source", needed(F.col("size")).alias("spread")).join(parts, ["lang", "block"])
    part = F.pmod(F.pmod(F.xxhash64("source"), "parts") + F.pmod(F.xxhash64("terms"), "spread"), "parts").cast("int")
    streams = dealt.join(spread, ["lang", "block", "source"]).withColumn("part", part).drop("spread", "parts")
    machines = machines.join(parts.withColumnRenamed("parts", "copies"), ["lang", "block"]).withColumn("part", F.explode(F.expr("sequence(0, copies - 1)")))
    key = ("lang", "block", "part")
    counted = streams.groupBy(*key).cogroup(machines.groupBy(*key)).applyInArrow(_recount(BLOCK_TERMS), "lang string, source string, place bigint, count bigint")
    return counted.groupBy("lang", "source", "place").agg(F.sum("count").alias("count"))


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's smoothed share in billionths, rounded down, and one more."""
    big = lambda value: (F.col(value) if isinstance(value, str) else value).cast("decimal(28,0)")
    return F.lit(1).cast("long") + F.call_function("div", (big(count) + 2) * F.lit(10**9).cast("decimal(10,0)"), big(total) + big(terms) * 2)


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(width: int):
    """The differences of all pairs of a language's sources over one stretch of terms."""

    def compare(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
        lang, chunk = (k.as_py() for k in key)
        sources = sources.sort_by("source")
        terms = sources["terms"][0].as_py()
        share = np.repeat(np.asarray(sources["without"])[:, None], max(0, min(width, terms - chunk * width)), axis=1)
        if counts.num_rows:
            row = np.asarray(pc.index_in(counts["source"], sources["source"]))
            share[row, np.asarray(counts["place"]) - chunk * width] = np.asarray(counts["share"])
        names = sources["source"].to_pylist()
        value = [_difference(share[k], share[k + 1 :]).sum(axis=1) for k in range(len(names) - 1)]
        return pa.table({
            "lang": pa.array([lang] * (len(names) * (len(names) - 1) // 2), pa.string()),
            "source": pa.array([a for k, a in enumerate(names) for _ in names[k + 1 :]], pa.string()),
            "item": pa.array([b for k in range(len(names)) for b in names[k + 1 :]], pa.string()),
            "value": pa.array(np.concatenate([np.zeros(0, np.int64), *value])),
        })

    return compare


def audit_sources(docs: DataFrame, *, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    `docs` has text, lang and source; nulls count as ''. Terms are runs of letters and
    characters beyond ASCII, with A-Z in lower case; those in at least `least_documents`
    documents of a language are compared. Returns (lang, source, part, item, value, rank):

    * part "pair": for every other source of the language (item), the sum of the terms'
      differences (p - q)^2 / (p + q), where p and q are their shares in billionths;
    * part "term": the up to `top_terms` terms (item) that are more frequent in the source
      than in the language, with their difference.

    Ranks start at 1 for each source and part and follow falling values, then the items'
    bytes. Sources without terms are compared as well; in a language that keeps no terms
    all values are 0. A language's only source has no pairs. Repeated rows count each
    time, and an empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = written(kept_terms(texts, least_documents), "divergence")
    counts = written(recount(texts, kept), "divergence")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["total", "terms"])
    sources = written(sources, "divergence")
    shares = counts.join(sources, ["lang", "source"]).withColumn("share", _share("count", "total", "terms"))

    most = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(1, COMPARED_CELLS // most)
    chunks = sources.withColumn("without", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms")).otherwise(1))
    chunks = chunks.withColumn("chunk", F.explode(F.expr(f"sequence(0L, greatest(terms - 1, 0L) div {width})")))
    cells = shares.withColumn("chunk", F.expr(f"place div {width}")).select("lang", "chunk", "source", "place", "share")
    compared = cells.groupBy("lang", "chunk").cogroup(chunks.groupBy("lang", "chunk")).applyInArrow(_compare(width), "lang string, source string, item string, value bigint")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sides = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = pairs.select("lang", "value", F.explode(sides).alias("side")).select("lang", "side.source", "side.item", "value")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    whole = counts.groupBy("lang", "place").agg(F.sum("count").alias("whole"))
    of_lang = sources.groupBy("lang").agg(F.sum("total").alias("all"))
    apart = shares.join(whole, ["lang", "place"]).join(of_lang, "lang").withColumn("usual", _share("whole", "all", "terms")).where("share > usual")
    apart = apart.withColumn("value", F.expr("(share - usual) * (share - usual) div (share + usual)"))
    by_place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    best = apart.withColumn("rank", F.row_number().over(by_place)).where(F.col("rank") <= top_terms)
    terms = best.join(kept, ["lang", "place"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    return pairs.unionByName(terms)
