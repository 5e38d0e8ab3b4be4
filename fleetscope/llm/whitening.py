"""Whitening embeddings: uncorrelated components of variance 1, largest variance first.

Spark sums up the vectors' mean and covariance in two passes; only the covariance matrix,
whose size depends on the vectors' length and not on their number, reaches the driver.
There the leading eigenvectors are found by contour integration (FEAST):

1. inertia counts tell how many eigenvalues lie above any number, and cut the spectrum
   at its gaps into intervals of a few eigenvalues each;
2. a circle around an interval is sampled at complex points z, and the solutions of
   (z - covariance) x = y, summed up, leave of any y only what belongs to the interval;
3. Rayleigh-Ritz extracts the eigenvectors from what is left, until they are exact to
   double precision and as many as were counted, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points on the upper half of a contour; the lower half mirrors them.
CONTOUR_POINTS = 12
#: Eigenvalues in one interval, unless they lie too close together to be cut apart.
INTERVAL_VALUES = 10
#: How many times its lower bound an interval's upper bound may be.
WIDEST = 4
#: Share of the total variance below which a component is only rounding error.
LEAST_SHARE = 1e-10
_ROUNDS = 40
_EPSILON = np.finfo(float).eps


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if not (length := np.linalg.norm(mirror)):
            continue
        mirror /= length
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


class Inertia:
    """Counts a symmetric matrix's eigenvalues above given numbers, by the signs of its pivots."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, self.beside = _tridiagonal(matrix)
        self.noise = 64 * _EPSILON * np.abs(np.trace(matrix))  # eigenvalues that differ by less count as equal
        self.least = max(np.abs(matrix).max(initial=0) * _EPSILON**2, np.finfo(float).tiny)

    def above(self, shifts: np.ndarray) -> np.ndarray:
        count, pivot = np.zeros(len(shifts), np.int64), np.ones(len(shifts))
        for k, value in enumerate(self.diagonal):
            pivot = value - shifts - (self.beside[k - 1] ** 2 / pivot if k else 0)
            pivot = np.where(np.abs(pivot) < self.least, -self.least, pivot)
            count += pivot > 0
        return count


def _intervals(inertia: Inertia, low: float, high: float, wanted: int) -> Iterator[tuple[float, float, int]]:
    """(low, high, eigenvalues between) from the top, until `wanted` are covered.

    Bounds are positive. Cuts lie in the middle of the widest gaps, and are made until an
    interval holds few eigenvalues, or only equal ones, and is not much wider than they are.
    """
    open_, covered = [(low, high)], 0
    while open_ and covered < wanted:
        low, high = open_.pop()
        (under, over), inside = inertia.above(np.array([low, high])), (low, high)
        while under > over and (under - over > INTERVAL_VALUES or high > WIDEST * low) and inside[1] - inside[0] > inertia.noise:
            grid = np.geomspace(*inside, 66)
            counts = inertia.above(grid)
            gaps = np.split(grid, np.flatnonzero(np.diff(counts)) + 1)
            gaps = [g for g in (gaps if high > WIDEST * low else gaps[1:-1]) if g[-1] - g[0] > inertia.noise]
            if gaps:
                widest = max(gaps, key=len)
                cut = np.sqrt(widest[0] * widest[-1])
                open_ += [(low, cut), (cut, high)]
                break
            first, last = np.flatnonzero(counts == under)[-1], np.flatnonzero(counts == over)[0]
            if (first, last) == (0, 65):
                inside = (grid[0], grid[0])  # spread too evenly to be cut
            else:
                inside = (grid[first], grid[last])
        else:
            if under > over:
                covered += under - over
                yield low, high, int(under - over)


def _eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Orthonormal eigenvectors of the `count` eigenvalues in an interval."""
    size = len(matrix)
    angle = (np.arange(CONTOUR_POINTS) + 0.5) * np.pi / CONTOUR_POINTS
    turn = (high - low) / 2 * np.exp(1j * angle)
    scale = np.abs(matrix).max() * size
    basis = np.random.default_rng(size).standard_normal((size, min(size, 2 * count + 8)))
    best, vectors = np.inf, basis
    for _ in range(_ROUNDS):
        kept = sum((t * np.linalg.solve(((low + high) / 2 + t) * np.eye(size) - matrix, basis)).real for t in turn)
        basis = np.linalg.qr(kept)[0]
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        inside = (values > low) & (values <= high)
        off = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0).max(initial=0)
        if inside.sum() == count:
            if off >= best / 2 and off <= 1e3 * _EPSILON * scale:  # as exact as rounding allows
                return vectors
            if off < best:
                best, vectors = off, basis[:, inside]
    if best <= 1e-10 * scale:
        return vectors
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but their vectors were not found")


def leading_components(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer than `components` come back if the others' variance is only rounding error.
    """
    total = float(np.trace(covariance))
    if not total > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    inertia = Inertia(covariance)
    low, high = LEAST_SHARE * total, 1.01 * total
    for _ in range(3):  # close in on the greatest eigenvalue, so that contours fit
        grid = np.geomspace(low, high, 66)
        high = grid[min(np.argmin(inertia.above(grid)) + 1, 65)]
    wanted = min(components, int(inertia.above(np.array([low]))[0]))
    found = [_eigenvectors_between(covariance, *interval) for interval in _intervals(inertia, low, high, wanted)]
    basis = np.linalg.qr(np.concatenate(found, axis=1))[0]
    values, rotation = np.linalg.eigh(basis.T @ covariance @ basis)
    first = np.argsort(-values, kind="stable")[:wanted]
    return values[first], (basis @ rotation)[:, first]


@dataclass
class Whitening:
    """What whitening needs to know of a table's vectors."""

    rows: int
    totals: np.ndarray  # the vectors' sum
    covariance: np.ndarray
    values: np.ndarray  # the components' variances, falling
    vectors: np.ndarray  # the components as columns

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.values / np.trace(self.covariance) if len(self.values) else self.values

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, taken off in two steps so that a large mean costs no digits."""
        whole = np.round(self.totals / max(self.rows, 1))
        return vectors - whole - (self.totals - whole * self.rows) / max(self.rows, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.vectors / np.sqrt(self.values))


def is_usable(vector: str) -> Column:
    """Whether a vector is there, and all its entries are there and finite."""
    return F.coalesce(F.forall(vector, lambda c: F.abs(c.cast("double")) < float("inf")), F.lit(False))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _summed(vectors: DataFrame, dimension: int, size: int, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `term`, an array of `size` numbers for a stretch of vectors, over all vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += term(_matrix(batch["vector"], dimension)).reshape(-1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    parts = vectors.mapInArrow(add_up, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[np.asarray(parts["place"])] = np.asarray(parts["value"])
    return out


def _comparable(vectors: DataFrame, vector: str) -> DataFrame:
    return vectors.where(is_usable(vector)).select(F.col(vector).cast("array<double>").alias("vector"))


def fit_whitening(vectors: DataFrame, *, components: int = 32, vector: str = "embedding") -> Whitening:
    """Learn the leading `components` of all usable vectors.

    Vectors that are null, or hold nulls or numbers that aren't finite, don't count; nor
    do vectors of another length than most have (of two equally common ones, the longer).
    Repeated rows count each time. There are fewer components if the vectors vary in
    fewer directions, and none for an empty table or equal vectors.
    """
    usable = _comparable(vectors, vector)
    most = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, rows = (most["size"], most["count"]) if most else (0, 0)
    model = Whitening(rows, np.zeros(size), np.zeros((size, size)), np.zeros(0), np.zeros((size, 0)))
    if size:
        usable = usable.where(F.size("vector") == size)
        model.totals = _summed(usable, size, size, lambda x: x.sum(axis=0))
        model.covariance = covariance_of(usable, size, size, rows, model.centred)
        model.values, model.vectors = leading_components(model.covariance, components)
    return model


def covariance_of(usable: DataFrame, dimension: int, size: int, rows: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    def products(x: np.ndarray) -> np.ndarray:
        x = centred(x)
        return x.T @ x

    return _summed(usable, dimension, size * size, products).reshape(size, size) / rows


def identity_error(vectors: DataFrame, model: Whitening, *, vector: str = "embedding") -> float:
    """How far the whitened vectors' covariance is from the identity at most, measured on all of them."""
    size, dimension = len(model.values), len(model.totals)
    if not size:
        return 0.0
    usable = _comparable(vectors, vector).where(F.size("vector") == dimension)
    return float(np.abs(covariance_of(usable, dimension, size, model.rows, model.apply) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, *, vector: str = "embedding") -> DataFrame:
    """The rows whose vector `model` can whiten, with the result as `whitened`, which replaces a column of that name.

    Left out are the rows that fit_whitening left out. Signs are the same for all rows.
    """
    others, dimension = [c for c in vectors.columns if c != "whitened"], len(model.totals)
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # a few matrices of the vectors' length

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = shared.value.apply(_matrix(batch["_usable"], dimension))
            ends = pa.array(np.arange(len(made) + 1) * made.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(made.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), lists], [*others, "whitened"])

    rows = vectors.where(is_usable(vector) & (F.size(vector) == dimension) & F.lit(dimension > 0))
    fields = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others]
    rows = rows.select(*others, F.col(vector).cast("array<double>").alias("_usable"))
    return rows.mapInArrow(apply, ", ".join([*fields, "whitened array<double>"]))
