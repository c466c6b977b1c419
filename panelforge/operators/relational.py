"""Choosing, ordering and rounding rows, and SQL over named frames. Each is a
DataFrame -> DataFrame function written with the DataFrame API, so Catalyst can
push filters and prune columns through it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def filter_threshold(df: DataFrame, bounds: Mapping[str, float]) -> DataFrame:
    """Strict lower bounds on several columns."""
    cond = F.lit(True)
    for c, b in bounds.items():
        cond = cond & (F.col(c) > b)
    return df.where(cond)


def select_group(df: DataFrame, **key) -> DataFrame:
    """Rows of one composite key."""
    cond = F.lit(True)
    for c, v in key.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def date_slice(df: DataFrame, date: str, start=None, end=None) -> DataFrame:
    """Dates in [start, end], either end optional."""
    d = F.col(date)
    if start is not None:
        df = df.where(d >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(d <= F.lit(end).cast("date"))
    return df


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under an explicit order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """The newest row of each key (the newest date of a key is unique in a
    deduplicated panel)."""
    return deduplicate(df, keys, [F.col(date).desc()])


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """ORDER BY ... LIMIT n; add tie-breakers to ``order`` for a stable result."""
    return df.orderBy(*order).limit(n)


def sort_rows(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    return df.orderBy(*by)


def round_columns(df: DataFrame, cols: Sequence[str], digits: int) -> DataFrame:
    """Half-up rounding of many columns at once."""
    return df.withColumns({c: F.round(F.col(c), digits) for c in cols})


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over named frames registered as temporary views."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
