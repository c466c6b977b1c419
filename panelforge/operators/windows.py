"""Series shaping over long tables ``(keys..., date, value)``.

Every operator handles all series of a panel in one job. Windows are
partitioned by the series keys, so one hash exchange on the keys serves the
whole chain (gap filling, lags, rolling statistics, differences); a series is
at most a few thousand daily rows, so no window partition grows with the
number of series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.scalars import calendar_columns


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys: Sequence[str], date: str) -> Window:
    return Window.partitionBy(*keys).orderBy(date)


def cluster_by_series(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by the series keys once, so every later grouping,
    window or grouped kernel on those keys (or a superset) reuses the
    partitioning. The count is fixed (default: the session's shuffle
    partitions) so that adaptive coalescing cannot pack all series, and the
    per-series kernels that follow, into a single task."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *[F.col(k) for k in keys])


def resample_daily(
    df: DataFrame, keys: str | Sequence[str], date: str = "date", value: str = "sales"
) -> DataFrame:
    """Gap-free daily rows per series, from its first to its last date.

    ``df`` must hold at most one row per (keys, date). A missing day, or a
    NULL value, becomes 0. Each row is expanded to itself plus the empty days
    up to the next row of its series, so the job is one window over the keys
    and a generator, with no join against a calendar.
    """
    keys = _keys(keys)
    w = series_window(keys, date)
    nxt = F.lead(F.col(date)).over(w)
    staged = df.select(*keys, F.col(date), F.col(value), nxt.alias("__next"))
    day = F.explode(
        F.sequence(
            F.col(date),
            F.coalesce(F.date_sub(F.col("__next"), 1), F.col(date)),
            F.expr("INTERVAL 1 DAY"),
        )
    ).alias("__day")
    out = staged.select(*keys, F.col(date), F.col(value), day)
    zero = F.lit(0).cast(df.schema[value].dataType)
    filled = F.when(F.col("__day") == F.col(date), F.coalesce(F.col(value), zero)).otherwise(zero)
    return out.select(*keys, F.col("__day").alias(date), filled.alias(value))


def lag_features(
    df: DataFrame,
    keys: str | Sequence[str],
    date: str = "date",
    value: str = "sales",
    lags: Sequence[int] = range(1, 8),
    prefix: str = "lag_",
) -> DataFrame:
    """``lag_k`` = the series' value k rows earlier (NULL before its start).
    On a gap-free daily series a row is a day."""
    keys = _keys(keys)
    w = series_window(keys, date)
    return df.withColumns({f"{prefix}{k}": F.lag(F.col(value), k).over(w) for k in lags})


def difference(
    df: DataFrame,
    keys: str | Sequence[str],
    date: str = "date",
    value: str = "sales",
    lags: Sequence[int] = (1, 7),
    prefix: str = "diff_",
) -> DataFrame:
    """``diff_k`` = value − the value k rows earlier in the same series."""
    keys = _keys(keys)
    w = series_window(keys, date)
    return df.withColumns(
        {f"{prefix}{k}": F.col(value) - F.lag(F.col(value), k).over(w) for k in lags}
    )


def trailing_stats(
    df: DataFrame,
    keys: str | Sequence[str],
    date: str,
    value: str,
    size: int,
    stats: Sequence[str] = ("mean", "std"),
    suffix: str | None = None,
) -> DataFrame:
    """Statistics of the ``size`` rows ending at each row, that row included.

    A statistic is NULL unless the whole window lies inside the series.
    Mean and sample standard deviation come from differences of running sums
    (one pass per series whatever ``size`` is); for integral values the sums
    are exact 64-bit integers. ``max`` and ``min`` use a sliding frame.
    """
    keys = _keys(keys)
    suffix = f"_{size}" if suffix is None else suffix
    w = series_window(keys, date)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame = w.rowsBetween(1 - size, 0)
    full = F.row_number().over(w) >= size
    integral = isinstance(df.schema[value].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    v = F.col(value).cast("long") if integral else F.col(value).cast("double")
    s1 = F.sum(v).over(run)
    s2 = F.sum(v * v).over(run)
    tmp = df.withColumns({"__s1": s1, "__s2": s2})
    zero = F.lit(0).cast("long" if integral else "double")
    w1 = F.col("__s1") - F.coalesce(F.lag("__s1", size).over(w), zero)
    w2 = F.col("__s2") - F.coalesce(F.lag("__s2", size).over(w), zero)
    n = F.lit(size)
    out: dict[str, Column] = {}
    if "mean" in stats:
        out[f"mean{suffix}"] = F.when(full, w1.cast("double") / n)
    if "std" in stats:
        if size > 1:
            var = (n * w2 - w1 * w1).cast("double") / F.lit(float(size * (size - 1)))
            out[f"std{suffix}"] = F.when(full, F.sqrt(F.greatest(var, F.lit(0.0))))
        else:
            out[f"std{suffix}"] = F.lit(None).cast("double")
    if "max" in stats:
        out[f"max{suffix}"] = F.when(full, F.max(F.col(value)).over(frame))
    if "min" in stats:
        out[f"min{suffix}"] = F.when(full, F.min(F.col(value)).over(frame))
    return tmp.withColumns(out).drop("__s1", "__s2")


def temporal_split(
    df: DataFrame, date: str, cutoff: str | dt.date, overlap: bool = False, col: str = "split"
) -> DataFrame:
    """``train`` for dates up to ``cutoff``, ``test`` after it. With
    ``overlap`` the cutoff day also appears once more as ``test``."""
    c = F.lit(cutoff).cast("date")
    d = F.col(date)
    if not overlap:
        return df.withColumn(col, F.when(d <= c, F.lit("train")).otherwise(F.lit("test")))
    sides = F.when(d < c, F.array(F.lit("train"))).when(
        d == c, F.array(F.lit("train"), F.lit("test"))
    ).otherwise(F.array(F.lit("test")))
    return df.withColumn(col, F.explode(sides))


def extend_horizon(
    df: DataFrame,
    keys: str | Sequence[str],
    date: str,
    value: str,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Append one row per key and horizon date (value NULL, ``is_future``
    true) to the series rows, and add calendar fields to every row."""
    keys = _keys(keys)
    start_d = F.lit(start).cast("date")
    end_d = F.lit(end).cast("date")
    series = df.select(*keys).distinct()
    days = F.when(start_d <= end_d, F.sequence(start_d, end_d, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )
    future = series.select(
        *keys,
        F.explode(days).alias(date),
        F.lit(None).cast(df.schema[value].dataType).alias(value),
        F.lit(True).alias("is_future"),
    )
    past = df.select(*keys, date, value, F.lit(False).alias("is_future"))
    cal = calendar_columns(date)
    return past.unionByName(future).withColumns(
        {k: cal[k] for k in ("year", "month", "day", "weekday", "week")}
    )
