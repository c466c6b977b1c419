"""Least squares for every key of a table, from sums of products.

Spark adds up the products of all pairs of columns for each key, partly before
the shuffle, so a key may have any number of rows and none of them reaches
Python. What is left for a key, one small system of equations, is solved for many
keys together. Sums of two sets of rows are the sums of their union, so models
on growing sets of rows share one pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of its variance below which a column counts as a combination of others.
DEPENDENT = 1e-10


def product_sums(df: DataFrame, keys: Sequence[str], features: Mapping[str, Column], target: Column, *more: Column) -> DataFrame:
    """Per key: ``n`` rows, ``sums`` of the features and, last, the target, and
    ``products``, sums for each pair of these columns, by rows of the upper
    triangle. ``more`` are further aggregates. Rows with a NULL in a column take
    no part in the sums. Whole numbers give exact sums up to 2 ** 53."""
    columns = [*features.values(), target]
    names = [f"__{i}" for i in range(len(columns))]
    wide = df.withColumns({name: c.cast("double") for name, c in zip(names, columns)})
    known = F.lit(True)
    for name in names:
        known &= F.col(name).isNotNull()
    wide = wide.withColumns({name: F.when(known, F.col(name)) for name in names})
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    pairs = [total(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    return wide.groupBy(*keys).agg(F.count(names[0]).alias("n"), F.array(*[total(n) for n in names]).alias("sums"), F.array(*pairs).alias("products"), *more)


def square(products: np.ndarray, width: int) -> np.ndarray:
    """Symmetric matrices from rows of ``products``."""
    full = np.zeros((len(products), width, width))
    i, j = np.triu_indices(width)
    full[:, i, j] = products
    full[:, j, i] = products
    return full


def least_squares(n: np.ndarray, sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Intercept and coefficients of each key, rows of the result. Where columns
    depend on each other, of all best solutions it is the shortest one,
    intercept included."""
    size, width = sums.shape
    n = np.maximum(n, 1).astype(float)[:, None]
    # n² times the covariances: exact differences for whole numbers.
    spread = n[:, :, None] * square(products, width) - sums[:, :, None] * sums[:, None, :]
    inner, outer = spread[:, :-1, :-1], spread[:, :-1, -1]
    scale = np.sqrt(np.maximum(np.einsum("sii->si", inner), 0))
    scale[scale == 0] = 1
    values, vectors = np.linalg.eigh(inner / scale[:, :, None] / scale[:, None, :])
    free = values > DEPENDENT
    turned = (vectors.transpose(0, 2, 1) @ (outer / scale)[:, :, None])[:, :, 0]
    slopes = (vectors @ (np.where(free, turned, 0) / np.where(free, values, 1))[:, :, None])[:, :, 0] / scale
    middle = sums[:, :-1] / n
    level = sums[:, -1] / n[:, 0] - (middle * slopes).sum(1)
    for i in np.flatnonzero(~free.all(1)):
        # Moves that change no prediction: what they add to the slopes, the
        # intercept takes back.
        moves = vectors[i][:, ~free[i]] / scale[i][:, None]
        moves = np.concatenate([-middle[i][None] @ moves, moves])
        moves, _ = np.linalg.qr(moves)
        found = np.append(level[i], slopes[i])
        found -= moves @ (moves.T @ found)
        level[i], slopes[i] = found[0], found[1:]
    return np.concatenate([level[:, None], slopes], 1)
