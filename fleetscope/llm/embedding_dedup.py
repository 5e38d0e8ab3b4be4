"""Near-duplicate embeddings by counting collisions on sorted random lines.

Vectors are scaled to length 1 and projected on many random lines. On a line, two
vectors collide if one lies in a window centred on the other; pairs of cosine 0.95
collide on about two lines of three, unrelated ones on one of six. A pair that collides
on enough lines is checked exactly. How many are enough follows from the recall wanted.

One line alone puts a fixed share of all vectors into every window, however many there
are. So each of several tables first deals the vectors into cells, by the pieces of some
further lines in which they lie, then sorts each cell along a line of its own and meets
only the pairs inside a window there. Cells take more lines the more vectors there are,
so that unrelated vectors in a cell stay as few, and the number of tables grows with them
(with about the fifth root of the vectors) so that as few close pairs are missed. A cell
crowded with vectors that really are close is cut into parts, compared two by two in
tasks of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import ceil, comb, erf, exp, log, log1p, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm import hashing
from fleetscope.llm.links import components, written

#: Width of the pieces that the lines of a cell are cut into.
PIECE = 2.4
#: Unrelated vectors that share a cell, on average.
CELL_ROWS = 64
#: Vectors in each part of a crowded cell.
PART_ROWS = 8192
COUNTED_LINES = 32
#: A window on the line that a cell is sorted by, in windows of the counted lines.
SORTED_WINDOW = 3
#: Share of pairs at the threshold that the cells may lose, and the collision count too.
MAY_MISS = 1e-5
_PAIRS_AT_ONCE = 1 << 16
_ROWS_AT_ONCE = 1 << 10


def window_and_count(cosine: float) -> tuple[float, int]:
    """Half the width of a window, and the least collisions of a pair that is looked at."""
    half = sqrt(2 - 2 * cosine) or 1e-3
    p = erf(1 / sqrt(2))
    lost, count = (1 - p) ** COUNTED_LINES, 0
    while lost <= MAY_MISS:
        count += 1
        lost += comb(COUNTED_LINES, count) * p**count * (1 - p) ** (COUNTED_LINES - count)
    return half, count


def _share_a_piece(distance: float) -> float:
    """How often two vectors this far apart lie in the same piece of a random line."""
    spread = distance / PIECE
    return erf(1 / (spread * sqrt(2))) - 2 * spread / sqrt(2 * pi) * (1 - exp(-1 / (2 * spread**2)))


def tables_and_lines(rows: int, cosine: float) -> tuple[int, int]:
    """How many tables are needed, and how many lines make a cell, for a number of vectors."""
    lines = max(1, ceil(log(max(rows, 1) / CELL_ROWS) / -log(_share_a_piece(sqrt(2)))))
    met = _share_a_piece(window_and_count(cosine)[0]) ** lines * erf(SORTED_WINDOW / sqrt(2))
    return ceil(log(MAY_MISS) / log1p(-met)), lines


class _Lines:
    """The random lines of all tables for vectors of one length."""

    def __init__(self, dimension: int, tables: int, lines: int):
        random = np.random.default_rng(dimension)
        self.counted = random.standard_normal((dimension, COUNTED_LINES)).astype(np.float32)
        self.sorted = random.standard_normal((dimension, tables))
        self.cut = random.standard_normal((dimension, tables * lines))
        self.borders = random.uniform(0, PIECE, tables * lines)
        self.shape = tables, lines

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """[vector, table]: the cell's hash, and the position on the line it is sorted by."""
        tables, lines = self.shape
        cells = np.tile(np.arange(tables, dtype=np.uint64), (len(vectors), 1))
        for start in range(0, len(vectors), _ROWS_AT_ONCE):
            some = slice(start, start + _ROWS_AT_ONCE)
            pieces = np.floor((vectors[some] @ self.cut + self.borders) / PIECE).astype(np.int64).view(np.uint64).reshape(-1, tables, lines)
            for k in range(lines):
                cells[some] = hashing.mix(cells[some] * np.uint64(0x9E3779B97F4A7C15) + pieces[:, :, k])
        return cells, vectors @ self.sorted


@cache
def _lines(dimension: int, tables: int, lines: int) -> _Lines:
    return _Lines(dimension, tables, lines)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _read(column: pa.Array, dimension: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, dimension)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; null if a vector can't be compared."""
    for batch in batches:
        out = []
        for vector in batch["vector"]:
            values = np.array([np.nan if x is None else x for x in vector.as_py() or ()], dtype=float)
            usable = len(values) and np.isfinite(values).all() and values.any()
            out.append((values / np.abs(values).max()).tobytes() if usable else None)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(out, pa.binary())], ["id", "vector"])


def _deal(tables: int, lines: int, carried: tuple[str, ...] = ()) -> Callable:
    """Each vector's cell and position in every table, with the `carried` columns."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v.as_py()) for v in batch["vector"]], dtype=np.int64)
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                cells, positions = _lines(int(length) // 8, tables, lines).places(_unit(_read(part["vector"], length // 8)))
                for table in range(tables):
                    made = [pa.array(cells[:, table].view(np.int64)), pa.array(positions[:, table]), pa.array([table] * len(part), pa.int32())]
                    yield pa.RecordBatch.from_arrays([*made, *(part[c] for c in carried)], ["cell", "position", "in_table", *carried])

    return deal


def _pairs(cell: np.ndarray, position: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of one cell at most `reach` apart, in bounded stretches; rows are sorted by cell and position."""
    apart = np.ptp(position) + 2 * reach + 1
    along = np.append(0, np.cumsum(cell[1:] != cell[:-1])) * apart + position
    later = np.searchsorted(along, along + reach, side="right") - np.arange(len(cell)) - 1
    total = np.append(0, np.cumsum(later))
    for start in range(0, int(total[-1]), _PAIRS_AT_ONCE):
        at = np.arange(start, min(start + _PAIRS_AT_ONCE, total[-1]))
        a = np.searchsorted(total, at, side="right") - 1
        yield a, a + 1 + at - total[a]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of a and b; `root` leads every row to its group's first one."""
    while (differ := root[a] != root[b]).any():
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _link(tables: int, lines: int, cosine: float) -> Callable:
    half, least = window_and_count(cosine)
    reach = SORTED_WINDOW * half

    def links(table: pa.Table, dimension: int) -> pa.Table:
        table = table.sort_by([("unit", "ascending"), ("position", "ascending")])
        reps, n, part, alone, in_table = (np.asarray(table[c]) for c in ("rep", "n", "part", "alone", "in_table"))
        vectors, own = _unit(_read(table["vector"], dimension)), _lines(dimension, tables, lines)
        counted = vectors.astype(np.float32) @ own.counted
        count, root = np.zeros(len(reps), np.int64), np.arange(len(reps))
        for a, b in _pairs(np.asarray(table["unit"]), np.asarray(table["position"]), reach + 1e-6):
            met = alone[a] | (part[a] != part[b])
            a, b = a[met], b[met]
            near = (np.abs(counted[a] - counted[b]) <= half).sum(axis=1) >= least
            a, b = a[near], b[near]
            alike = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
            a, b = a[alike], b[alike]
            if not len(a):
                continue
            # A pair can meet in several tables; the first of them counts it.
            rows, at = np.unique(np.concatenate([a, b]), return_inverse=True)
            cells, positions = own.places(vectors[rows])
            left, right = at[: len(a)], at[len(a) :]
            first = np.empty(len(a), dtype=bool)
            for start in range(0, len(a), _ROWS_AT_ONCE):
                some = slice(start, start + _ROWS_AT_ONCE)
                meets = (cells[left[some]] == cells[right[some]]) & (np.abs(positions[left[some]] - positions[right[some]]) <= reach)
                first[some] = meets.any(axis=1) & (meets.argmax(axis=1) == in_table[a[some]])
            a, b = a[first], b[first]
            np.add.at(count, a, n[b])
            np.add.at(count, b, n[a])
            root = _join(root, a, b)
        linked = np.flatnonzero(count)
        return pa.table({"rep": reps[linked], "links": count[linked], "to": reps[root[linked]]})

    def link(table: pa.Table) -> pa.Table:
        dimensions = np.asarray(table["dimension"])
        return pa.concat_tables(links(table.take(pa.array(np.flatnonzero(dimensions == d))), int(d)) for d in np.unique(dimensions))

    return link


def near_duplicate_vectors(vectors: DataFrame, *, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least `cosine` (0.95 or more).

    Returns (key, n_links, component_id, kept) for each row: how many other vectors it is
    linked to directly, the least key reachable by links, itself included, and whether
    that is its own. Equal vectors are linked. Vectors that are null, empty or zero, or
    hold nulls or numbers that aren't finite, are linked with nothing; nor are vectors of
    different lengths. Keys are whole numbers, not null, and differ between rows.
    """
    if not 0.95 <= cosine <= 1:
        raise ValueError("cosine must be from 0.95 to 1")
    packed = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    packed = written(packed.mapInArrow(_pack, "id bigint, vector binary"), "embeddings")
    equal = written(packed.where("vector is not null").groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("n")), "embeddings")
    rows, size = equal.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("vector")), F.lit(0))).first()
    tables, lines = tables_and_lines(rows, cosine)

    place = "cell bigint, position double, in_table int"
    cells = equal.select("vector").mapInArrow(_deal(tables, lines), place).groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    crowded = written(cells.where("parts > 1"), "embeddings")
    dealt = equal.mapInArrow(_deal(tables, lines, ("rep", "n", "vector")), f"{place}, rep bigint, n bigint, vector binary").join(crowded, "cell", "left")
    dealt = dealt.withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod(F.xxhash64("rep"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    slots = max(tables * size // (16 << 20) + 1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = dealt.select(
        F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other")).alias("unit"),
        (F.col("part") == F.col("other")).alias("alone"),
        (F.octet_length("vector") / 8).cast("int").alias("dimension"),
        "part", "position", "in_table", "rep", "n", "vector",
    ).withColumn("slot", F.pmod("unit", F.lit(slots)))
    found = written(dealt.groupBy("slot").applyInArrow(_link(tables, lines, cosine), "rep bigint, links bigint, to bigint"), "embeddings")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("to").alias("b")), "embeddings").withColumnRenamed("node", "rep")
    classes = equal.join(links, "rep", "left").join(groups, "rep", "left")
    rows = packed.join(classes, "vector", "left")
    component = F.coalesce("component", "rep", "id")
    return rows.select(F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
