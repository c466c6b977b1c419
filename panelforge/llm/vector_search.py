"""Exact search for the largest inner products.

Vectors are grouped by their nearest pivot. A summary of each group, its row
counts and largest distances by shell around the pivot, bounds every score that
a query can reach there, and gives a score that enough rows surely reach. A
query is sent only to the groups whose bound is not below it, and each group is
searched where its rows lie. Large groups are split, so copies of one vector do
not meet in one task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import ship_package
from panelforge.sources.storage import cut_lineage

# Pivots grow with the square root of the table, so groups grow no faster, and
# the driver holds few enough of them at any size.
MIN_PIVOTS, MAX_PIVOTS = 64, 4096
SHELLS = 64
GROUP_ROWS = 4096
BLOCK_SCORES = 1 << 22


def scaled(vector: Column, factor: float) -> Column:
    """Integers floor(factor * x) of a vector; NULL if it is NULL or empty or
    holds a NULL or a number that is not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x))
    return F.when(F.coalesce(usable, F.lit(False)) & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def matrix(rows) -> np.ndarray:
    """Vectors stored as bytes, shorter ones filled up with zeros."""
    sizes = {len(r) for r in rows}
    width = max(sizes, default=0)
    data = b"".join(rows) if len(sizes) == 1 else b"".join(r.ljust(width, b"\0") for r in rows)
    return np.frombuffer(data, np.int64).reshape(len(rows), width // 8)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is used where it is exact."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * max(width, 1)
    if largest < 2.0**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _grouped(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(``id``, ``v`` as bytes, ``cell``, ``distance`` to its pivot)."""
    centres = pivots.astype(float)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            packed = [np.asarray(x, np.int64).tobytes() for x in column.to_numpy(zero_copy_only=False)]
            m = matrix(packed).astype(float) if packed else np.zeros((0, 1))
            width = max(m.shape[1], centres.shape[1])
            m, c = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (m, centres))
            far = (m**2).sum(1)[:, None] - 2 * m @ c.T + (c**2).sum(1)
            cell = far.argmin(1) if len(m) else np.zeros(0, np.int64)
            distance = np.sqrt(((m - c[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), pa.array(cell.astype(np.int32)), pa.array(distance)], ["id", "v", "cell", "distance"])

    return vectors.mapInArrow(place, "id long, v binary, cell int, distance double")


def _needed_groups(queries: DataFrame, pivots: np.ndarray, shells: pd.DataFrame, k: int) -> DataFrame:
    """Each query once for every part of every group that may hold one of its
    ``k`` best rows."""
    cell = shells["cell"].to_numpy()
    shell_rows, reach = shells["n"].to_numpy(), shells["reach"].to_numpy()
    rows = np.bincount(cell, shell_rows, minlength=len(pivots))
    radius = np.zeros(len(pivots))
    np.maximum.at(radius, cell, reach)
    parts = np.ceil(rows / GROUP_ROWS).astype(int)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            q = matrix(batch.column(1).to_pylist())
            middle = products(q, pivots).astype(float)
            norm = np.sqrt((q.astype(float) ** 2).sum(1))[:, None]
            slack = 1e-9 * (1 + norm * np.sqrt((pivots.astype(float) ** 2).sum(1)).max())
            low = middle[:, cell] - norm * reach
            order = np.argsort(-low, axis=1)
            # One row more, since the query itself may be among them.
            enough = (np.cumsum(shell_rows[order], axis=1) <= k).sum(1)
            sure = np.append(np.take_along_axis(low, order, 1), np.full((len(q), 1), -np.inf), 1)[np.arange(len(q)), enough]
            who, where = np.nonzero((middle + norm * radius + slack >= sure[:, None]) & (rows > 0))
            times = parts[where]
            part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            taken = pa.array(np.repeat(who, times))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(taken), batch.column(1).take(taken), pa.array(np.repeat(where, times).astype(np.int32)), pa.array(part.astype(np.int32))], ["id", "v", "cell", "part"])

    return queries.mapInArrow(choose, "id long, v binary, cell int, part int")


def _search(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id", kind="stable")
            ids, data = rows["id"].to_numpy(), matrix(rows["v"].tolist())
            asked = queries["id"].to_numpy()
            wanted = matrix(queries["v"].tolist())
            step = max(1, BLOCK_SCORES // len(ids))
            for at in range(0, len(asked), step):
                score = products(wanted[at : at + step], data)
                for who, own in zip(asked[at : at + step], score):
                    others = ids != who
                    own, names = own[others], ids[others]
                    if len(own) > k:
                        edge = np.partition(own, len(own) - k)[len(own) - k]
                        above = np.flatnonzero(own > edge)
                        best = np.concatenate([above, np.flatnonzero(own == edge)[: k - len(above)]])
                        own, names = own[best], names[best]
                    found.append(pd.DataFrame({"query_id": who, "id": names, "score": own}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")

    return search


def largest_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", factor: float = 1024.0) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, all if
    there are fewer: ``query_id``, ``rank`` from 1, ``id_col``, ``score``.

    Components count as floor(factor * x). Equal scores go to the smaller id.
    Rows without an id or a usable vector take no part. A row is never a result
    for its own id; a query id that is repeated is asked once, with one of its
    vectors. An empty table gives an empty result."""
    ship_package(vectors.sparkSession)
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), factor).alias("v"), is_query.alias("asked")).where("id is not null and v is not null")
    wanted = min(MAX_PIVOTS, max(MIN_PIVOTS, math.isqrt(usable.count()) // 2))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(wanted).select("v").collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    pivots = matrix([np.asarray(r["v"], np.int64).tobytes() for r in sample])
    grouped = cut_lineage(_grouped(usable.select("id", "v"), pivots))
    width = float(np.sqrt((pivots.astype(float) ** 2).sum(1)).max()) * 4 / SHELLS + 1e-9
    shell = F.least(F.floor(F.col("distance") / width), F.lit(SHELLS - 1))
    shells = grouped.groupBy("cell", shell.alias("shell")).agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("reach")).toPandas()
    asked = usable.where("asked").select("id").distinct()
    queries = grouped.join(asked, "id", "left_semi").select("id", "v").dropDuplicates(["id"])
    parts = F.ceil(F.element_at(F.lit([float(x) for x in np.bincount(shells["cell"], shells["n"], minlength=len(pivots))]), F.col("cell") + 1) / GROUP_ROWS)
    split = grouped.select("id", "v", "cell", F.pmod(F.xxhash64("id"), parts.cast("long")).cast("int").alias("part"))
    sent = _needed_groups(queries, pivots, shells, k)
    best = sent.groupBy("cell", "part").cogroup(split.groupBy("cell", "part")).applyInPandas(_search(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
