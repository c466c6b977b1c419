"""Grouped summaries and pivots: coverage of dates, label rates, breakdowns,
pivots and cross-tabulations. All are partial-then-final aggregations; pivots
take their column values as parameters so no extra job is needed to discover
them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_coverage(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """First and last date, span in days, distinct days, missing days and rows."""
    g = df.groupBy(*keys).agg(
        F.min(date).alias("first_date"), F.max(date).alias("last_date"), F.count_distinct(date).alias("n_days"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    span = F.datediff("last_date", "first_date")
    return g.select(*keys, "first_date", "last_date", span.cast("int").alias("span_days"), "n_days",
                    (span + 1 - F.col("n_days")).cast("long").alias("missing_days"), "n_rows")


def target_rate(df: DataFrame, dims: Sequence[str], label: str) -> DataFrame:
    """Mean of a 0/1 label per observed combination; rows with a NULL
    dimension are dropped."""
    return df.na.drop(subset=list(dims)).groupBy(*dims).agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias(f"{label}_rate")
    )


def class_breakdown(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Counts per (column, value, label), percent within label and the
    value's total over labels."""
    long = df.select(
        label,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("r"),
    ).select("r.column_name", "r.value", label).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value", label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "column_name", "value", label, "n",
        (100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("column_name", label))).alias("pct_of_label"),
        F.sum("n").over(Window.partitionBy("column_name", "value")).cast("long").alias("value_total"),
    )


def pivot_mean(df: DataFrame, index: Sequence[str], column: str, values: Sequence, value: str) -> DataFrame:
    """Mean of ``value`` spread over the given values of ``column``; a cell
    without rows is NULL."""
    return df.groupBy(*index).pivot(column, list(values)).agg(F.avg(value))


def pivot_multi(df: DataFrame, index: Sequence[str], columns: Sequence[str], values: Sequence[str], value: str) -> DataFrame:
    """Pivot with several column levels flattened as ``a_b`` names; rows
    with a NULL key are dropped first."""
    keyed = df.na.drop(subset=list(index) + list(columns)).withColumn("__cell", F.concat_ws("_", *columns))
    return keyed.groupBy(*index).pivot("__cell", list(values)).agg(F.avg(value))


def crosstab(df: DataFrame, row: str, column: str, values: Sequence) -> DataFrame:
    """Row counts per cell; an empty cell is NULL, not 0."""
    return df.groupBy(row).pivot(column, list(values)).agg(F.count(F.lit(1)))
