"""Exact k nearest neighbours without comparing every query with every row.

Cuts at fixed values of single features divide the space into parts of a
bounded number of training rows. They are chosen on a hashed sample, so only
balance depends on it:

1. Every query is compared with the rows of its own part. Its k-th distance
   there bounds the distance of its true neighbours.
2. Queries that lie closer to a cut than this bound are sent to the parts behind
   it as well, and their nearest rows of all parts are merged.

Within a part, a task cuts its rows further in the same way and compares blocks
of queries with blocks of rows. Of equal vectors only the k smallest ids can be
neighbours, so the others are left out first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.operators.encode import hash_unit
from panelforge.session import ship_package
from panelforge.sources.storage import fresh_folder

SAMPLE_SEED = 17
# Training rows of a part, and rows sampled for each part to choose the cuts.
PART_ROWS = 50_000
SAMPLED_PER_PART = 64
# Rows of a block within a part, and queries compared with it at once.
BLOCK_ROWS = 64
BLOCK_QUERIES = 2048
# Cuts are only skipped beyond the bound by more than rounding.
SLACK = 1 + 1e-9


class Cuts:
    """A tree of cuts through ``rows``: each halves the widest feature's range,
    until no leaf holds more than ``most`` rows that differ."""

    def __init__(self, rows: np.ndarray, most: float):
        self.leaves: list[np.ndarray] = []
        dims, cuts, below, above = [], [], [], []
        waiting = [(np.arange(len(rows)), None, 0)]
        while waiting:
            inside, side, parent = waiting.pop()
            if side is not None:
                side[parent] = len(dims)
            here = rows[inside]
            low, high = (here.min(axis=0), here.max(axis=0)) if len(here) else (np.zeros(1), np.zeros(1))
            dim = int(np.argmax(high - low))
            below.append(-1)
            above.append(-1)
            if len(inside) <= most or not high[dim] > low[dim]:
                dims.append(-1)
                cuts.append(len(self.leaves))
                self.leaves.append(inside)
                continue
            cut = low[dim] + (high[dim] - low[dim]) / 2
            cut = cut if cut < high[dim] else low[dim]
            dims.append(dim)
            cuts.append(cut)
            under = here[:, dim] <= cut
            waiting += [(inside[under], below, len(dims) - 1), (inside[~under], above, len(dims) - 1)]
        self.dims, self.cuts = np.array(dims), np.array(cuts, dtype=float)
        self.below, self.above = np.array(below), np.array(above)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf where each point lies."""
        at = np.zeros(len(points), dtype=int)
        moving = np.arange(len(points))
        while True:
            moving = moving[self.dims[at[moving]] >= 0]
            if not len(moving):
                return self.cuts[at].astype(int)
            node = at[moving]
            under = points[moving, self.dims[node]] <= self.cuts[node]
            at[moving] = np.where(under, self.below[node], self.above[node])

    def within(self, points: np.ndarray, bound: np.ndarray):
        """Leaves with the points that no single cut keeps farther away than
        their ``bound``, which may shrink while the leaves are gone through."""
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, near = waiting.pop()
            if not len(near):
                continue
            if self.dims[node] < 0:
                yield int(self.cuts[node]), near
                continue
            past = points[near, self.dims[node]] - self.cuts[node]
            reach = bound[near] * SLACK
            waiting += [(self.below[node], near[past <= reach]), (self.above[node], near[-past <= reach])]


def _distances(points: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distances of all pairs; features that are equal in all of them add nothing."""
    total = np.zeros((len(points), len(rows)))
    for dim in np.nonzero((low != high) | (points != low).any(axis=0))[0]:
        apart = points[:, dim, None] - rows[None, :, dim]
        apart *= apart
        total += apart
    return np.sqrt(total, out=total)


def nearest_rows(rows: np.ndarray, points: np.ndarray, k: int, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances and positions of the k rows nearest to each point and not beyond
    its ``bound``, ties to the earlier row; missing ones are infinitely far."""
    best = np.full((len(points), k), np.inf)
    found = np.full((len(points), k), len(rows))
    bound = bound.copy()
    cuts = Cuts(rows, BLOCK_ROWS)
    blocks = [rows[inside] for inside in cuts.leaves]
    boxes = [(b.min(axis=0), b.max(axis=0)) for b in blocks] if len(rows) else []

    def compare(leaf: int, near: np.ndarray) -> None:
        for start in range(0, len(near), BLOCK_QUERIES):
            some = near[start:start + BLOCK_QUERIES]
            apart = _distances(points[some], blocks[leaf], *boxes[leaf])
            each, wanted = np.arange(len(some)), min(k, apart.shape[1])
            far, at = np.empty((len(some), wanted)), np.empty((len(some), wanted), dtype=int)
            for i in range(wanted):
                first = apart.argmin(axis=1)
                far[:, i], at[:, i] = apart[each, first], cuts.leaves[leaf][first]
                apart[each, first] = np.inf
            far, at = np.hstack([best[some], far]), np.hstack([found[some], at])
            order = np.lexsort((at, far), axis=1)[:, :k]
            best[some], found[some] = np.take_along_axis(far, order, 1), np.take_along_axis(at, order, 1)
            bound[some] = np.minimum(bound[some], best[some, -1])

    if not len(rows) or not len(points):
        return best, found
    own = cuts.leaf_of(points)
    order = np.argsort(own, kind="stable")
    for near in np.split(order, np.nonzero(np.diff(own[order]))[0] + 1):
        compare(own[near[0]], near)
    for leaf, near in cuts.within(points, bound):
        near = near[own[near] != leaf]
        low, high = boxes[leaf]
        gap = np.maximum(np.maximum(low - points[near], points[near] - high), 0.0)
        near = near[np.sqrt((gap * gap).sum(axis=1)) <= bound[near] * SLACK]
        compare(leaf, near)
    return best, found


def _matrix(column) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype("int32")), values)


def _in_parts(rows: DataFrame, cuts: Cuts, feats: str) -> DataFrame:
    """``rows`` with the number of the part where each lies."""

    def place(batches):
        for batch in batches:
            part = cuts.leaf_of(_matrix(batch.column(feats)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype("int32"))], [*batch.schema.names, "part"])

    return rows.mapInArrow(place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", part int")


def _search(train: DataFrame, queries: DataFrame, k: int, part_rows: int, cuts: Cuts | None) -> DataFrame:
    """The nearest rows of its part for every query (qid, qf, bound, part). With
    ``cuts``, also the other parts that may hold nearer ones, with the k-th distance."""

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        points = _matrix(asked["qf"])
        given = asked["bound"].to_numpy()
        best, found = nearest_rows(_matrix(rows["f"]), points, k, given)
        near = best <= given[:, None]
        near &= found < len(rows)
        at = pa.array(found[near])
        hits = pa.StructArray.from_arrays(
            [pa.array(best[near]), rows["id"].combine_chunks().take(at), rows["y"].combine_chunks().take(at)], ["dist", "nid", "label"]
        )
        out = {"qid": asked["qid"], "near": _lists(near.sum(axis=1), hits)}
        if cuts is not None:
            own = asked["part"].to_numpy()
            pairs = [(near[own[near] != leaf], leaf) for leaf, near in cuts.within(points, best[:, -1])]
            who = np.concatenate([np.zeros(0, dtype=int), *[w for w, _ in pairs]])
            leaf = np.concatenate([np.zeros(0, dtype=int), *[np.full(len(w), leaf) for w, leaf in pairs]])
            counts = np.bincount(who, minlength=len(points))
            out["parts"] = _lists(counts, pa.array(leaf[np.argsort(who, kind="stable")].astype("int32")))
            out["bound"] = pa.array(best[:, -1])
            again = pa.array(counts > 0)
            out["qf"] = pc.if_else(again, asked["qf"], pa.scalar(None, asked["qf"].type))
        return pa.table(out)

    # A part that many queries ask for is copied, so no task gets more of them than rows.
    shares = F.broadcast(queries.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("shares")))
    rows = train.join(shares, "part").select("id", "y", "f", "part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    asked = queries.join(shares, "part").withColumn("share", F.pmod(F.xxhash64("qid"), F.col("shares")).cast("int")).drop("shares")
    types = dict(train.dtypes)
    kind = f"qid {dict(queries.dtypes)['qid']}, near array<struct<dist:double,nid:{types['id']},label:{types['y']}>>"
    kind += ", parts array<int>, bound double, qf array<double>" if cuts is not None else ""
    return rows.groupBy("part", "share").cogroup(asked.groupBy("part", "share")).applyInArrow(compare, kind)


def knn_neighbours(
    train: DataFrame,
    query: DataFrame,
    k: int,
    id_col: str = "PassengerId",
    label: str = "Survived",
    feats: str = "features",
    n_pivots: int | None = None,
    cell_rows: int = PART_ROWS,
) -> DataFrame:
    """The k nearest training rows of every query row: (query id, rank,
    neighbour id, label, distance), ordered by (distance, neighbour id).

    The space is cut into parts of about ``cell_rows`` training rows, by cuts
    chosen on about ``n_pivots`` of them."""
    spark = train.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "neighbours")

    def stored(df: DataFrame, name: str) -> DataFrame:
        # Read back, each round plans its own steps only, not how features are made.
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = train.select(F.col(id_col).alias("id"), F.col(label).alias("y"), F.col(feats).alias("f"))
    copies = Window.partitionBy(F.xxhash64("f"), "f").orderBy("id")
    rows = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k).drop("copy"), "rows")
    n = rows.count()
    if n == 0:
        return spark.createDataFrame([], "qid long, rank int, nid long, label int, dist double")
    wanted = n_pivots or SAMPLED_PER_PART * -(-n // cell_rows)
    sample = []
    if n > cell_rows:
        sample = [r["f"] for r in rows.where(hash_unit("id", SAMPLE_SEED) < wanted / n).select("f").collect()]
    cuts = Cuts(np.array(sample) if sample else np.zeros((0, 1)), max(1.0, len(sample) * cell_rows / n))
    placed = _in_parts(rows, cuts, "f")
    queries = query.select(F.col(id_col).alias("qid"), F.col(feats).alias("qf"))
    asked = stored(_in_parts(queries, cuts, "qf"), "queries").withColumn("bound", F.lit(float("inf")))
    first = stored(_search(placed, asked, k, cell_rows, cuts), "first")
    near = first.select("qid", "near")
    more = first.where(F.size("parts") > 0)
    if not more.isEmpty():
        second = _search(placed, more.select("qid", "qf", "bound", F.explode("parts").alias("part")), k, cell_rows, None)
        merged = more.select("qid", "near").unionByName(second).groupBy("qid").agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k).alias("near")
        )
        near = first.where(F.size("parts") == 0).select("qid", "near").unionByName(merged)
    ranked = near.select("qid", F.posexplode("near").alias("rank", "hit"))
    return ranked.select(
        "qid", (F.col("rank") + 1).cast("int").alias("rank"), "hit.nid", F.col("hit.label").cast("int").alias("label"), "hit.dist"
    )
