"""Packing tokenized documents into training sequences of a fixed length.

Packing is bulk-synchronous best fit. Every round sweeps from the longest length down,
and gives each document the tightest gap that is still free; a gap takes one document
a round. Filled gaps shrink, and the next round begins. When hardly anything fits, as
many empty sequences are opened as the remaining documents need at least.

Documents of equal length are interchangeable, and so are gaps of equal size. A round
therefore matches runs of equals, of which there are never more than the capacity
allows, and only then are documents looked at one by one: Spark sorts them by length,
and a document's rank among its equals says which place of the run is its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.links import written
from fleetscope.llm.tokens import word_tokens
from fleetscope.operators.ordering import with_position

CAPACITY = 4096
END_ID = 1
#: A round that places a smaller share of the remaining documents is followed by new sequences.
LEAST_PLACED = 0.002


def _pieces(tokenizer: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, out = 0, []
            for ids, first in word_tokens(tokenizer).encode(batch["text"]):
                for a, b in zip(first[:-1], first[1:], strict=True):
                    text = np.append(ids[a:b].astype("<u4"), np.uint32(end_id))
                    for piece, start in enumerate(range(0, len(text), capacity)):
                        part = text[start : start + capacity]
                        out.append((row, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes())))
                    row += 1
            rows, *columns = zip(*out, strict=True) if out else [()] * 5
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def token_pieces(docs: DataFrame, tokenizer: str, *, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as token ids with `end_id` after them, cut only where they exceed `capacity`.

    Returns a row for each piece: doc_id, piece (from 0), start (ids of the document
    before it), length, and ids_crc32, the checksum of its ids as little-endian 32-bit
    numbers. A null or empty text is `end_id` alone; repeated rows give repeated pieces.
    `tokenizer` is a vocabulary file that every machine has at that path.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_pieces(tokenizer, capacity, end_id), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for runs of documents of equal length: (length, first rank, end rank, first sequence, offset)."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    taken = np.zeros(capacity + 1, dtype=np.int64)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: runs of sequences
    lengths, places, opened, placed = np.arange(capacity + 1), [], 0, 0
    while n := int(left.sum()):
        if placed < max(1, LEAST_PLACED * n):
            more = -(-int(left @ lengths) // capacity)
            gaps[capacity].append((opened, opened + more))
            opened += more
        placed, free, shrunk = 0, [], []
        for size in range(capacity, 0, -1):
            free += [(size, *run) for run in gaps[size]]
            while left[size] and free:
                gap, a, b = free.pop()
                m = min(int(left[size]), b - a)
                places.append((size, int(taken[size]), int(taken[size]) + m, a, capacity - gap))
                taken[size] += m
                left[size] -= m
                placed += m
                shrunk.append((gap - size, a, a + m))
                if a + m < b:
                    free.append((gap, a + m, b))
        gaps = [[] for _ in range(capacity + 1)]
        for gap, a, b in free + shrunk:
            gaps[gap].append((a, b))
    return places


def pack(pieces: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with the sequence_id and offset of each, in as few sequences as best fit finds.

    `length` must be from 1 to `capacity`. In every sequence the pieces follow each
    other without gaps from offset 0. Equal rows get places of their own; an empty table
    stays empty. Columns named sequence_id and offset are replaced.
    """
    spark = pieces.sparkSession
    pieces = written(pieces.drop("sequence_id", "offset"), "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    before, start = {}, 0
    for length in sorted(counts, reverse=True):
        before[length] = start
        start += counts[length]
    places = [(length, before[length] + a + 1, before[length] + b, first - before[length] - a - 1, offset) for length, a, b, first, offset in best_fit(counts, capacity)]
    runs = spark.createDataFrame(places, "of_length long, low long, high long, shift long, offset long")
    ranked = with_position(pieces, [F.desc("length"), *(c for c in pieces.columns if c != "length")], name="rank_by_length")
    inside = (F.col("length") == F.col("of_length")) & F.col("rank_by_length").between(F.col("low"), F.col("high"))
    placed = ranked.join(F.broadcast(runs), inside)  # runs are bounded by the capacity
    return placed.select(*pieces.columns, (F.col("rank_by_length") + F.col("shift")).alias("sequence_id"), "offset")
