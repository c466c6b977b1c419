"""Whitening vectors: uncorrelated components of unit variance.

The covariance matrix is never formed, since that would square the data's
condition number. Blocks of centred rows are reduced to triangular factors by
QR, and factors are merged in rounds until one is left. The driver, which holds
this one small matrix, makes it bidiagonal with Householder reflections. The
differential quotient-difference algorithm with shifts (dqds) finds its singular
values to high relative accuracy, and twisted factorisations give the vector of
each value. Tasks then project every row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.session import ship_package
from panelforge.sources.storage import cut_lineage

BLOCK_ROWS = 4096
MERGED = 32  # triangular factors that one task merges
EPS = np.finfo(float).eps
CLOSE = 1e-3  # relative gap below which vectors are made orthogonal explicitly


# ---------------------------------------------------------------- singular values and vectors


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right-hand rotation V of U'rV for a square
    ``r``, by Householder reflections from both sides."""
    a, n = r.astype(float).copy(), len(r)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, float]:
    """One transformation: new ``q`` and ``e``, the least pivot, and the sum of
    the pivots' reciprocals."""
    d = least = q[0] - shift
    total = 1 / d if d > 0 else np.inf
    new_q, new_e = [], []
    for i in range(len(e)):
        new_q.append(d + e[i])
        t = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(e[i] * t)
        d = d * t - shift
        least = min(least, d)
        total += 1 / d if d > 0 else np.inf
    return [*new_q, d], new_e, least, total


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling.

    Each shift is a bound below the least value left, so pivots stay positive
    and no digit is lost to cancellation. A matrix whose superdiagonal holds a
    negligible element falls into two."""
    found: list[float] = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while q:
            small = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (moved + min(q[i], q[i + 1])) or e[i] < 1e-290), None)
            if small is not None and small < len(e) - 1:
                parts.append((q[: small + 1], e[:small], moved))
                q, e = q[small + 1 :], e[small + 1 :]
                continue
            if not e or small is not None:
                found.append(moved + q.pop())
                e = e[:-1]
                continue
            q, e, least, total = _dqds(q, e, 0.0)
            # The reciprocals add up to the trace of the inverse.
            shift = 0.999999 / total if least > 0 else 0.0
            if shift > EPS * moved:
                new_q, new_e, least, _ = _dqds(q, e, shift)
                if least > 0:
                    q, e, moved = new_q, new_e, moved + shift
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> Callable[[np.ndarray | None], np.ndarray]:
    """Solver of (B'B - value) x = b for the bidiagonal B, from a factorisation
    that runs from both ends and meets where its pivot is least. Without b it
    gives the vector that the right-hand side at this place leads to."""
    n, q, e, cross = len(diagonal), diagonal**2, above**2, diagonal[:-1] * above
    tiny = EPS * EPS * max(value, 1e-290)
    s, p = np.full(n, -value), np.full(n, q[-1] - value)
    down, up, lower, upper = np.zeros(n), np.zeros(n), np.zeros(n - 1), np.zeros(n - 1)
    for i in range(n - 1):
        down[i] = s[i] + q[i] or tiny
        lower[i] = cross[i] / down[i]
        s[i + 1] = e[i] * s[i] / down[i] - value
    for i in range(n - 2, -1, -1):
        p[i + 1] = p[i + 1] or tiny
        up[i + 1] = e[i] + p[i + 1] or tiny
        upper[i] = cross[i] / up[i + 1]
        p[i] = p[i + 1] * q[i] / up[i + 1] - value
    pivot = s + p + value
    k = int(np.abs(pivot).argmin())
    scale = np.concatenate([down[:k], [pivot[k] or tiny], up[k + 1 :]])

    def solve(b: np.ndarray | None = None) -> np.ndarray:
        x = np.zeros(n)
        if b is None:
            x[k] = 1.0
        else:
            x[:] = b
            for i in range(k):
                x[i + 1] -= lower[i] * x[i]
            for i in range(n - 2, k - 1, -1):
                x[i] -= upper[i] * x[i + 1]
            x /= scale
        for i in range(k - 1, -1, -1):
            x[i] -= lower[i] * x[i + 1]
        for i in range(k, n - 1):
            x[i + 1] -= upper[i] * x[i]
        return x / np.linalg.norm(x)

    return solve


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit vector for each of the falling ``values``, as columns. Vectors of
    values that lie close together are found by repeated solves, each time made
    orthogonal to those before."""
    vectors = np.zeros((len(diagonal), len(values)))
    start = np.random.default_rng(0)
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE * values[i - 1]:
            first = i
        solve = _twisted(diagonal, above, value)
        x = solve()
        if i > first:
            near = vectors[:, first:i]
            x = start.standard_normal(len(x))
            for _ in range(4):
                x -= near @ (near.T @ x)
                x = solve(x)
            for _ in (1, 2):
                x -= near @ (near.T @ x)
                x /= np.linalg.norm(x)
        vectors[:, i] = x
    return vectors


# ---------------------------------------------------------------- merging rows


class Summary(NamedTuple):
    """Number and exact sums of some rows of whole numbers, and the triangular
    factor of the rows less their mean."""

    n: int
    sums: np.ndarray
    factor: np.ndarray


def merge(parts: list[Summary]) -> Summary:
    """One summary for the rows of several."""
    n, sums = sum(p.n for p in parts), sum(p.sums for p in parts)
    middle = sums / n
    # How far each part's mean lies from that of all counts once for each row.
    away = np.array([np.sqrt(p.n) * (p.sums / p.n - middle) for p in parts])
    return Summary(n, sums, np.linalg.qr(np.concatenate([*(p.factor for p in parts), away]), "r"))


def summarise(rows: np.ndarray) -> Summary:
    sums = rows.sum(0)
    return Summary(len(rows), sums, np.linalg.qr(rows - sums / len(rows), "r"))


def _packed(summary: Summary) -> pa.RecordBatch:
    whole = summary.sums.dtype.kind == "i"
    return pa.RecordBatch.from_pydict({"n": pa.array([summary.n], pa.int64()), "whole": [whole], "sums": [summary.sums.tobytes()], "factor": [summary.factor.tobytes()]})


def _unpacked(n: int, whole: bool, sums: bytes, factor: bytes) -> Summary:
    sums = np.frombuffer(sums, np.int64 if whole else float)
    return Summary(n, sums, np.frombuffer(factor).reshape(-1, len(sums)))


SUMMARY = "n long, whole boolean, sums binary, factor binary"


def summary_of(table: DataFrame, matrix: Callable[[pa.RecordBatch], np.ndarray]) -> Summary | None:
    """Summary of the rows that ``matrix`` makes of a table's batches; None
    without rows. Each task reduces its rows to one summary. These are merged in
    rounds, so neither a task nor the driver gets more than a few."""
    spark = table.sparkSession
    ship_package(spark)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = None
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                new = summarise(matrix(batch.slice(at, BLOCK_ROWS)))
                one = merge([one, new]) if one else new
        if one:
            yield _packed(one)

    def merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = None
        for batch in batches:
            for row in batch.to_pylist():
                one = merge([one, _unpacked(**row)]) if one else _unpacked(**row)
        if one:
            yield _packed(one)

    parts = cut_lineage(table.mapInArrow(reduce_rows, SUMMARY))
    while (left := parts.count()) > MERGED:
        parts = cut_lineage(parts.repartition(-(-left // MERGED)).mapInArrow(merge_rows, SUMMARY))
    found = [_unpacked(*r) for r in parts.collect()]
    return merge(found) if found else None


# ---------------------------------------------------------------- whitening


class Whitening(NamedTuple):
    """``n`` and exact ``sums`` of the vectors fitted to; ``values``, variances
    of the components, falling; ``total``, that of all dimensions together;
    ``directions``, unit vectors of the components as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    total: float
    directions: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.values)


def solve_whitening(summary: Summary, components: int) -> Whitening:
    """The largest components; fewer where the vectors vary in fewer directions."""
    width = len(summary.sums)
    square = np.zeros((width, width))
    square[: len(summary.factor)] = summary.factor[:width]
    diagonal, above, right = bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    real = values[:components]
    real = real[real > (EPS * width) ** 2 * values[0]] if len(real) and values[0] > 0 else real[:0]
    vectors = right @ right_vectors(diagonal, above, real)
    return Whitening(summary.n, summary.sums, real / summary.n, float((square**2).sum()) / summary.n, vectors)


def whole_numbers(vector: Column, factor: float, offset: int) -> Column:
    """floor(factor * x) + offset of a vector's entries; NULL if the vector is
    NULL or holds a NULL or a number that isn't finite."""
    entry = lambda x: x.cast("double")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(entry(x)) & (F.abs(entry(x)) < float("inf")))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(vector, lambda x: F.floor(entry(x) * factor) + offset))


def _matrix(width: int, fill: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        column = batch.column(1)
        sizes = np.diff(column.offsets.to_numpy())
        entries = column.flatten().to_numpy()
        if (sizes == width).all():
            return entries.reshape(len(batch), width)
        rows = np.full((len(batch), width), fill, np.int64)
        rows[np.arange(width) < sizes[:, None]] = entries
        return rows

    return matrix


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sum of (n * x - sums) ** 2 for each row; None beyond 64 bits."""
    largest = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest < 2**63:
        far = x * n - sums
        if int(np.abs(far).max(initial=0)) ** 2 * max(x.shape[1], 1) < 2**63:
            return (far**2).sum(1).tolist()
    far = x.astype(object) * n - sums.astype(object)
    return [s if s < 2**63 else None for s in map(int, (far**2).sum(1))]


def whiten(vectors: DataFrame, components: int, factor: float = 1024.0, offset: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per usable vector and component, from 1 by falling variance: the id,
    ``component``, ``n`` (vectors fitted to: all usable ones), ``deviation``,
    ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error``, how far the covariance matrix of the whitened rows is
    from the identity at most.

    Vectors count as whole numbers x, floor(factor * entry) + offset, with exact
    sums S; ``deviation`` is the sum of (n * x - S) ** 2 over the dimensions, NULL
    where it exceeds 64 bits. Vectors that are NULL or hold a NULL or a number
    that isn't finite are left out. Shorter vectors are filled up with zeros.
    Directions in which nothing varies are no components, so equal vectors and
    empty tables give no rows. Repeated rows stay repeated, and other columns are
    not read."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), factor, offset).alias("x")).where("x is not null")
    kind = vectors.select(F.col(id_col).alias("id")).schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = usable.agg(F.max(F.size("x"))).first()[0]
    matrix = _matrix(width or 0, offset)
    fitted = solve_whitening(summary_of(usable, matrix), components) if width else None
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    checked = summary_of(usable, lambda batch: fitted.apply(matrix(batch)))
    error = float(np.abs(checked.factor.T @ checked.factor / checked.n - np.eye(len(fitted.values))).max())
    explained, k = fitted.values / fitted.total, len(fitted.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = matrix(part)
                row = np.repeat(np.arange(len(x)), k)
                deviation = pa.array(squared_deviation(x, fitted.n, fitted.sums), pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "id": part.column(0).take(pa.array(row)),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(row), fitted.n)),
                    "deviation": deviation.take(pa.array(row)),
                    "whitened": fitted.apply(x).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(row), error),
                })

    return usable.mapInArrow(project, schema).withColumnRenamed("id", id_col)
