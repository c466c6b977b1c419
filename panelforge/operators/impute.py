"""Imputers as fit / apply pairs: ``fit_*`` returns a statistics table (one
row per group), ``fill_*`` joins it to any frame. Statistics fitted on one
frame (the labelled rows) can then fill another (hold-out or scoring rows).

Statistics tables are small (one row per category or group); the joins are
plain equi-joins, and adaptive execution turns them into broadcast joins
after checking their measured size against the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fit_mode(df: DataFrame, keys: Sequence[str], col: str, where: Column | None = None, out: str = "mode") -> DataFrame:
    """Most frequent non-null ``col`` per ``keys`` group (ties to the smallest
    value). Counting is a partial-then-final aggregation on (keys, value), so
    a hot group never gathers its rows in one place."""
    keys = list(keys)
    src = df if where is None else df.where(where)
    counts = src.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__n"))
    pick = F.min_by(F.col(col), F.struct((-F.col("__n")).alias("__neg"), F.col(col).alias("__v")))
    if keys:
        return counts.groupBy(*keys).agg(pick.alias(out))
    return counts.agg(pick.alias(out))


def fit_mean(df: DataFrame, keys: Sequence[str], col: str, out: str = "mean") -> DataFrame:
    """Mean of non-null ``col`` per ``keys`` group."""
    return df.groupBy(*keys).agg(F.avg(F.col(col)).alias(out))


def fill_from(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    col: str,
    stat: str,
    when: Column | None = None,
    transform=None,
) -> DataFrame:
    """Replace NULL ``col`` (or rows matching ``when``) with the group's
    statistic; rows without a statistic keep their value. Present values
    never change unless ``when`` selects them."""
    keys = list(keys)
    cols = df.columns
    s = stats.select(*keys, F.col(stat).alias("__stat"))
    if keys:
        joined = df.join(s, keys, "left")
    else:
        from panelforge.operators.encode import with_scalars

        # Without keys the statistic is a single row, attached by broadcast.
        joined = with_scalars(df, s)
    value = F.col("__stat") if transform is None else transform(F.col("__stat"))
    target = F.col(col).isNull() if when is None else when
    filled = F.when(target & F.col("__stat").isNotNull(), value).otherwise(F.col(col))
    return joined.select(*[filled.cast(df.schema[col].dataType).alias(col) if c == col else F.col(c) for c in cols])


def fill_constant(df: DataFrame, value: float = 0.0, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL numeric values -> ``value``; text columns are untouched."""
    return df.fillna(value, subset=list(cols) if cols else None)


def fit_time_buckets(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    measures: Sequence[str],
    width: int = 14,
) -> tuple[DataFrame, DataFrame]:
    """Fit the bucket means of ``impute_time_buckets``.

    lo, hi = the least and greatest day of ``df``; span = hi − lo; n =
    floor(span / width) evenly spaced edges e_i = lo + i·span/(n − 1), shared
    by all groups. A bucket's mean per group and measure uses the rows
    strictly between its two edges. Edge tests compare (day − lo)·(n − 1)
    with i·span in exact integers.

    Returns a one-row bounds table and a (keys, bucket) -> means table.
    """
    keys = list(keys)
    bounds = df.agg(F.min(day).alias("__lo"), F.max(day).alias("__hi")).select(
        "__lo",
        (F.col("__hi") - F.col("__lo")).alias("__span"),
        F.floor((F.col("__hi") - F.col("__lo")) / F.lit(width)).cast("long").alias("__n"),
    )
    staged = _bucketed(df, bounds, day)
    m1 = F.col("__n") - 1
    inside = staged.where((F.col("__n") >= 2) & ~F.col("__edge") & (F.col("__b") >= 0) & (F.col("__b") < m1))
    means = inside.groupBy(*keys, F.col("__b").alias("__bucket")).agg(
        *[F.avg(F.col(m)).alias(f"__m_{i}") for i, m in enumerate(measures)]
    )
    return bounds, means


def _bucketed(df: DataFrame, bounds: DataFrame, day: str) -> DataFrame:
    from panelforge.operators.encode import with_scalars

    rel = (F.col(day) - F.col("__lo")).cast("long")
    m1 = F.col("__n") - 1
    span = F.col("__span").cast("long")
    # Bucket a row falls in, or whose lower edge it sits on: floor(rel·(n−1)/span).
    base = F.when(span > 0, F.floor(rel * m1 / span)).cast("long")
    on_edge = (span > 0) & ((rel * m1) % span == 0)
    return with_scalars(df, bounds).withColumns({"__b": base, "__edge": on_edge})


def apply_time_buckets(
    df: DataFrame,
    bounds: DataFrame,
    means: DataFrame,
    keys: Sequence[str],
    day: str,
    measures: Sequence[str],
) -> DataFrame:
    """Fill NULL measures with fitted bucket means: a row with e_i ≤ day ≤
    e_(i+1) takes the mean of the lowest such bucket that has one; other
    rows and present values are unchanged. Two equi-joins on (keys, bucket)
    look up the bucket below an edge and the bucket above it."""
    keys = list(keys)
    cols = df.columns
    staged = _bucketed(df, bounds, day)
    m1 = F.col("__n") - 1
    lower = means.select(
        *keys, (F.col("__bucket") + 1).alias("__b"), *[F.col(f"__m_{i}").alias(f"__lo_{i}") for i in range(len(measures))]
    )
    upper = means.select(
        *keys, F.col("__bucket").alias("__b"), *[F.col(f"__m_{i}").alias(f"__up_{i}") for i in range(len(measures))]
    )
    out = staged.join(lower, keys + ["__b"], "left").join(upper, keys + ["__b"], "left")
    valid_up = (F.col("__n") >= 2) & (F.col("__b") >= 0) & (F.col("__b") < m1)
    valid_lo = (F.col("__n") >= 2) & F.col("__edge") & (F.col("__b") >= 1) & (F.col("__b") <= m1)
    filled = {}
    for i, m in enumerate(measures):
        fill = F.coalesce(F.when(valid_lo, F.col(f"__lo_{i}")), F.when(valid_up, F.col(f"__up_{i}")))
        filled[m] = F.coalesce(F.col(m), fill.cast(df.schema[m].dataType))
    return out.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in cols])


def impute_time_buckets(
    df: DataFrame, keys: Sequence[str], day: str, measures: Sequence[str], width: int = 14
) -> DataFrame:
    """Fill missing measures with the group's mean over roughly ``width``-day
    buckets of an integer day index (fit and apply on the same rows)."""
    bounds, means = fit_time_buckets(df, keys, day, measures, width)
    return apply_time_buckets(df, bounds, means, keys, day, measures)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
