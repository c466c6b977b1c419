"""Running a kernel on many series at once.

A gap-free series becomes one row: its keys, first day and values in order. The
rows of a task reach the kernel in bounded batches, so it can work on all series
of a batch with the same array operations, and memory doesn't grow with the
number of series. What the kernel returns for a series is again one row, whose
arrays Spark turns into daily rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from panelforge.session import ship_package

SERIES_AT_ONCE = 64


def as_rows(df: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """``keys``, ``start`` and ``y`` (array<double>), one row for each series.
    A NULL value counts as 0. The table must hold one row for each day from a
    series' first to its last."""
    days = F.array_sort(F.collect_list(F.struct(F.col(date).alias("d"), F.coalesce(F.col(value), F.lit(0)).cast("double").alias("v"))))
    return df.groupBy(*keys).agg(F.min(date).alias("start"), days.alias("days")).select(*keys, "start", F.col("days.v").alias("y"))


def continued(rows: DataFrame, end) -> DataFrame:
    """Series of ``as_rows`` that end before ``end``, continued with 0."""
    missing = F.datediff(F.lit(end).cast("date"), F.date_add("start", F.size("y") - 1))
    return rows.withColumn("y", F.concat("y", F.array_repeat(F.lit(0.0), F.greatest(missing, F.lit(0)))))


def as_days(rows: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """Rows of ``as_rows`` as one row for each day again."""
    return rows.select(*keys, "start", F.posexplode("y").alias("__at", value)).select(*keys, F.date_add("start", F.col("__at")).alias(date), value)


def map_batches(table: DataFrame, keys: Sequence[str], kernel: Callable[[pa.RecordBatch], dict[str, list]], fields: str) -> DataFrame:
    """``keys`` and ``fields`` for each row; the kernel gets up to
    ``SERIES_AT_ONCE`` rows."""
    ship_package(table.sparkSession)
    keys = list(keys)
    more = T.StructType.fromDDL(fields)
    given = table.select(*keys, *[c for c in table.columns if c not in keys])
    schema = T.StructType([given.schema[k] for k in keys] + more.fields)
    kinds = [to_arrow_type(f.dataType) for f in more]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SERIES_AT_ONCE):
                part = batch.slice(at, SERIES_AT_ONCE)
                found = kernel(part)
                columns = [part.column(i) for i in range(len(keys))] + [pa.array(found[f.name], kind, from_pandas=True) for f, kind in zip(more, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[*keys, *more.names])

    return given.mapInArrow(run, schema)


def map_series(rows: DataFrame, keys: Sequence[str], kernel: Callable[[list[np.ndarray], list], dict[str, list]], fields: str) -> DataFrame:
    """``keys`` and ``fields`` for each row of ``as_rows``. The kernel gets the
    values and first days of up to ``SERIES_AT_ONCE`` series and returns for each
    field a list with one entry a series."""

    def run(part: pa.RecordBatch) -> dict[str, list]:
        values = part.column("y")
        return kernel([values[i].values.to_numpy() for i in range(len(part))], part.column("start").to_pylist())

    return map_batches(rows.select(*keys, "start", "y"), keys, run, fields)
