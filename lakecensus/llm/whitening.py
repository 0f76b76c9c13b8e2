"""Whitening of embeddings: uncorrelated components of variance one, the strongest first.

The covariance is never formed. Blocks of centred rows are reduced to their
triangular QR factor R, and the factors of many blocks to one. Householder
reflections bring R to bidiagonal form, the dqds iteration finds its singular
values, and twisted factorisations the directions that belong to them. R has
as many rows as the vectors have entries, so the last steps are small whatever
the number of vectors.

Vectors hold whole numbers, so that sums are exact in whatever order they are added.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecensus.llm.batches import with_computed
from lakecensus.session import new_work_dir

EPS = float(np.finfo(float).eps)
FACTORS_AT_ONCE = 16  # tasks whose triangular factors one task brings together


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal, both without negative entries, and V, so that ``r`` is U B V' for an orthogonal U."""
    a, size = r.astype(float), len(r)
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The normal of the plane that mirrors ``x`` onto its first axis."""
        y = x.copy()
        y[0] += math.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(y)
        return y / length if length else y

    for i in range(size):
        y = mirror(a[i:, i])
        a[i:, i:] -= 2 * np.outer(y, y @ a[i:, i:])
        if i < size - 2:
            y = mirror(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ y, y)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ y, y)
    main, upper = np.diag(a).copy(), np.diag(a, 1).copy()
    column = 1.0
    for i in range(size):
        v[:, i] *= column
        row = math.copysign(1.0, main[i] * column)
        if i < size - 1:
            column = math.copysign(1.0, upper[i] * row)
    return np.abs(main), np.abs(upper), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None if the shift is above the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        top = d + off
        ratio = q[k + 1] / top
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e)


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A bound below the least value: a Newton step on the characteristic polynomial from zero."""
    p = q[-1]
    total = 1 / p if p else math.inf
    for k in range(len(e) - 1, -1, -1):
        p *= q[k] / (e[k] + p)
        total += 1 / p if p else math.inf
    return (1 - 1e-10) / total


def squared_singular_values(main: np.ndarray, upper: np.ndarray) -> list[float]:
    """Of a bidiagonal matrix, falling, by dqds: each to high relative accuracy."""
    found, open_parts = [], [((main ** 2).tolist(), (upper ** 2).tolist(), 0.0)]
    while open_parts:
        q, e, base = open_parts.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= (10 * EPS) ** 2 * (base + min(q[k], q[k + 1]))), None)
            if cut is not None:
                open_parts.append((q[:cut + 1], e[:cut], base))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] < q[-1]:  # the least values should gather at the end
                q, e = q[::-1], e[::-1]
            safe = _safe_shift(q, e)
            bold = q[-1] * (1 - 2 * math.sqrt(e[-1] / q[-1])) if q[-1] else 0.0
            for shift in [bold] * (bold > safe) + [safe, 0.0]:
                if after := _sweep(q, e, shift):
                    break
            (q, e), base = after, base + shift
        found.append(base + q[0])
    return sorted(found, reverse=True)


def directions(main: np.ndarray, upper: np.ndarray, values: list[float]) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix for its first squared singular values, as columns.

    B'B less a value is factorised from both ends. Where the two meet with
    the least remainder, the vector has a large entry, and the factors give
    the others. Of values that are almost equal, later vectors are made
    orthogonal to the earlier ones.
    """
    q, e, both, size = main ** 2, upper ** 2, main[:-1] * upper, len(main)
    tiny = EPS ** 2 * max(values[0], 1e-300)
    out: list[np.ndarray] = []
    for number, value in enumerate(values):
        down, up, rest = np.zeros(size), np.zeros(size), np.zeros(size)
        s = rest[0] = -value
        for i in range(size - 1):
            pivot = s + q[i] or tiny
            down[i] = both[i] / pivot
            s = rest[i + 1] = e[i] * s / pivot - value
        p = q[-1] - value
        rest[-1] += q[-1]
        for i in range(size - 2, -1, -1):
            p = p or tiny
            pivot = e[i] + p or tiny
            up[i + 1] = both[i] / pivot
            rest[i] += q[i] * p / pivot
            p = p * q[i] / pivot - value
        near = [z for z, other in zip(out, values) if abs(other - value) <= 1e-4 * values[0]]
        best, best_left = None, -1.0
        for twist in np.argsort(np.abs(rest))[:len(near) + 1]:
            z = np.zeros(size)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist + 1, size):
                z[i] = -up[i] * z[i - 1]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in near:
                    z -= (other @ z) * other
            left = np.linalg.norm(z)
            if left > best_left:
                best, best_left = z / (left or 1.0), left
            if left > 0.5:
                break
        out.append(best)
    return np.array(out).reshape(-1, size).T


@dataclass
class Whitening:
    """What is known of ``rows`` vectors: their sums, and the strongest directions with the variance along them."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.rows * vectors - self.sums) / self.rows

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.axes / np.sqrt(self.variances))

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.total_variance).tolist()


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy().reshape(-1, size)


def _rows(matrix: np.ndarray, name: str) -> pa.RecordBatch:
    flat = pa.array(matrix.ravel())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, matrix.shape[1], dtype=np.int32), flat)], names=[name])


def _total(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of``, which gives one row of numbers, over all blocks of vectors; Spark adds up the tasks' sums by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [of(m) for m in _matrices(batches, size)]
        if parts:
            yield _rows(np.sum(parts, axis=0).reshape(1, -1), "part")

    places = vectors.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("place", "part"))
    found = places.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").toArrow()
    return found["total"].to_numpy()


def _triangle(vectors: DataFrame, size: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The R factor of all centred vectors, up to signs of its rows."""

    def reduce(prepare: Callable[[np.ndarray], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r = np.empty((0, size))
            for matrix in _matrices(batches, size):
                r = np.linalg.qr(np.vstack([r, prepare(matrix)]), "r")
            if len(r):
                yield _rows(r, "r")

        return run

    # R'R adds up over blocks, so the rows of several factors can be brought together in any way.
    tasks, factors = vectors.rdd.getNumPartitions(), vectors.mapInArrow(reduce(centre), "r array<double>")
    while tasks > 1:
        tasks = -(-tasks // FACTORS_AT_ONCE)
        factors = factors.repartition(tasks).mapInArrow(reduce(lambda m: m), "r array<double>")
    rows = factors.toArrow()["r"]
    return np.linalg.qr(np.vstack([np.zeros((size, size)), *[np.array(r.as_py()).reshape(1, -1) for r in rows]]), "r")


def fit(vectors: DataFrame, components: int) -> tuple[Whitening | None, float | None]:
    """The whitening of the distinct values of the one column of ``vectors``, arrays of whole numbers, and its error.

    The error is the largest difference between an entry of the whitened
    vectors' covariance and the identity. Directions without variance
    are left out, so there may be fewer than ``components``; without any variance there
    is no whitening. Vectors that are null or empty, or of another length than most, don't count.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    vectors.toDF("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    lengths = distinct.groupBy(F.size("x").alias("size")).count().where("size > 0")
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return None, None
    size = usual["size"]
    distinct = distinct.where(F.size("x") == size)
    counted = _total(distinct, size, lambda m: np.append(m.sum(axis=0), len(m)), "long")
    found = Whitening(int(counted[-1]), counted[:-1], np.empty((size, 0)), np.empty(0), 0.0)
    main, upper, turn = bidiagonal(_triangle(distinct, size, found.centred))
    squares = squared_singular_values(main, upper)
    strong = [s for s in squares[:components] if s > (size * EPS) ** 2 * squares[0]]
    if not strong:
        return None, None
    found.total_variance = math.fsum(squares) / found.rows
    found.axes, found.variances = turn @ directions(main, upper, strong), np.array(strong) / found.rows
    products = _total(distinct, size, lambda m: (found.apply(m).T @ found.apply(m)).ravel(), "double")
    error = np.abs(products.reshape(len(strong), -1) / found.rows - np.eye(len(strong))).max()
    return found, float(error)


def with_whitened(df: DataFrame, column: str, by: Whitening) -> DataFrame:
    """``df`` with ``whitened``, the components of the vector in ``column``, and ``deviation``.

    ``deviation`` is the vector's squared distance from the mean, times the
    square of the number of rows fitted on, as an exact whole number; null where that exceeds a long.
    Rows without a vector of the fitted length are left out.
    """
    df = df.where(F.size(column) == len(by.sums))
    held = df.sparkSession.sparkContext.broadcast(by)

    def start():
        known = held.value

        def run(vectors: list[list[int]]) -> tuple[list, list]:
            matrix = np.array(vectors, np.int64)
            apart = known.rows * matrix - known.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            exact = (apart ** 2).sum(axis=1)
            return list(known.apply(matrix)), [int(d) if ok else None for d, ok in zip(exact, fits)]

        return run

    return with_computed(df, [column], "whitened array<double>, deviation long", start)
