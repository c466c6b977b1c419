"""Joining values to the ranges they lie in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_ranges(points: DataFrame, ranges: DataFrame, value: str, low: str, high: str, keys: Sequence[str] = (), closed: bool = False) -> DataFrame:
    """Every row of ``points`` with each row of ``ranges`` of the same ``keys``
    where ``low <= value < high``, or ``<= high`` if ``closed``.

    Ranges may have any widths and overlap. The number line is cut into cells
    whose size is the next power of two above a range's width, so a range touches
    two cells at most, and a value looks in one cell for each size that occurs. The
    join is an equality on keys, size and cell; nothing is paired that isn't near.
    Dates count in days. Rows with a NULL value, bound or key match nothing."""
    keys = list(keys)
    shared = set(points.columns) & set(ranges.columns) - set(keys)
    if shared:
        raise ValueError(f"columns on both sides: {sorted(shared)}")

    def number(df: DataFrame, name: str):
        kind = df.schema[name].dataType.typeName()
        return F.unix_date(name).cast("double") if kind == "date" else F.col(name).cast("double")

    lo, hi = number(ranges, low), number(ranges, high)
    size = F.ceil(F.log2(F.greatest(hi - lo, F.lit(1e-300)))).cast("int")
    cell = lambda x, s: F.floor(x / F.pow(F.lit(2.0), s))
    sized = ranges.where(hi >= lo).withColumn("__size", size)
    # As many rows as there are different powers of two, a few dozen.
    sizes = [r[0] for r in sized.select("__size").distinct().collect()]
    touched = F.explode(F.array_distinct(F.array(cell(lo, F.col("__size")), cell(hi, F.col("__size"))))).alias("__cell")
    near = sized.select("*", touched)
    looked = points.withColumn("__size", F.explode(F.array(*[F.lit(s) for s in sizes]).cast("array<int>")))
    looked = looked.withColumn("__cell", cell(number(points, value), F.col("__size")))
    met = looked.join(near, [*keys, "__size", "__cell"])
    inside = F.col(value) <= F.col(high) if closed else F.col(value) < F.col(high)
    return met.where((F.col(low) <= F.col(value)) & inside).select(*points.columns, *[c for c in ranges.columns if c not in keys])
