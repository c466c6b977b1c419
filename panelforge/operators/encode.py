"""Encoders and splits: one-hot levels, standardisation, seeded splits."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.session import ship_package


def exact_names(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Build ``query(spark, ...)`` with column names told apart by case, as
    columns named for levels may differ in nothing else."""

    @wraps(query)
    def build(spark, *args, **kwargs):
        setting = "spark.sql.caseSensitive"
        before = spark.conf.get(setting)
        spark.conf.set(setting, "true")
        try:
            return query(spark, *args, **kwargs)
        finally:
            spark.conf.set(setting, before)

    return build


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row. The right
    side is one row by construction, so it is broadcast."""
    return df.join(F.broadcast(one_row), how="inner", on=F.lit(True))


def fit_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Distinct non-null levels of each column, sorted. Levels are bounded
    metadata (a vocabulary), so they are brought to the driver to name the
    encoded columns."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("r")
    ).select("r.c", "r.v")
    rows = long.where(F.col("v").isNotNull()).distinct().collect()
    out: dict[str, list] = {c: [] for c in cols}
    for r in rows:
        out[r["c"]].append(r["v"])
    for c in cols:
        out[c].sort()
    return out


def one_hot(df: DataFrame, levels: Mapping[str, Sequence], keep: bool = True) -> DataFrame:
    """One INT 0/1 column ``<col>_<level>`` per fitted level; NULL or an
    unseen value gives 0 in all of that column's indicators."""
    cols = {}
    for c, lv in levels.items():
        for v in lv:
            cols[f"{c}_{v}"] = F.coalesce((F.col(c).cast("string") == F.lit(str(v))).cast("int"), F.lit(0))
    out = df.withColumns(cols)
    return out if keep else out.drop(*levels.keys())


def named(column: str):
    """A column by its exact name, which may hold dots or backticks."""
    return F.col("`" + column.replace("`", "``") + "`")


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: mean and population sd of each column (sd 0 is replaced by 1).

    Each task sums up its rows as arrays, which costs far less for many columns
    than one aggregation with two figures for each of them."""
    ship_package(df.sparkSession)
    k = len(cols)

    def merged(parts):
        """Counts, means and sums of squared deviations of several parts as one."""
        n, mean, apart = np.zeros(k), np.zeros(k), np.zeros(k)
        for more, middle, spread in parts:
            total = n + more
            share = np.divide(more, total, out=np.zeros(k), where=total > 0)
            step = np.where(more > 0, middle - mean, 0.0)
            apart = apart + spread + step * step * n * share
            n, mean = total, mean + step * share
        return n, mean, apart

    def moments(batch):
        found = np.zeros((3, k))
        for i, column in enumerate(batch.columns):
            x = column.drop_null().to_numpy(zero_copy_only=False)
            if len(x):
                middle = x.mean()
                found[:, i] = len(x), middle, ((x - middle) ** 2).sum()
        return found

    def partial(batches):
        yield pa.RecordBatch.from_pydict({"moments": pa.array([np.concatenate(merged(map(moments, batches)))])})

    def combine(batches):
        rows = (np.array(row).reshape(3, k) for batch in batches for row in batch.column(0).to_pylist())
        n, mean, apart = merged(rows)
        sd = np.sqrt(apart / np.maximum(n, 1))
        out = {}
        for i in range(k):
            out[f"__mu{i}"] = pa.array([mean[i] if n[i] else None], "double")
            out[f"__sd{i}"] = pa.array([1.0 if sd[i] == 0 else sd[i]], "double")
        yield pa.RecordBatch.from_pydict(out)

    parts = df.select(*[named(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInArrow(partial, "moments array<double>")
    return parts.repartition(1).mapInArrow(combine, ", ".join(f"__mu{i} double, __sd{i} double" for i in range(k)))


def standardize(df: DataFrame, stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x − mean) / sd with statistics from ``fit_standardizer``."""
    joined = with_scalars(df, stats)
    new = {c: (named(c).cast("double") - F.col(f"__mu{i}")) / F.col(f"__sd{i}") for i, c in enumerate(cols)}
    return joined.select(*[new[c].alias(c) if c in new else named(c) for c in df.columns])


def hash_unit(id_col: str, seed: int):
    """A uniform number in [0, 1) from the id and the seed only, so a row's
    side never depends on partitioning, row order or other rows."""
    h = F.xxhash64(F.col(id_col).cast("long"), F.lit(int(seed)).cast("long"))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def random_split(df: DataFrame, id_col: str, test_share: float, seed: int, col: str = "split") -> DataFrame:
    """'test' for about ``test_share`` of rows, 'train' for the rest."""
    return df.withColumn(col, F.when(hash_unit(id_col, seed) < test_share, "test").otherwise("train"))
