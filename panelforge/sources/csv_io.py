"""Headed CSV sources and sinks.

Names hold commas and doubled quotes, so quotes are escaped by doubling
(``escape='"'``) on both write and read, and reads always take a declared
schema rather than inferring one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# NULL is written as this mark, so that it differs from an empty text. Spaces
# around a value are part of it, and a quoted value may hold line breaks.
FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write headed CSV parts. ``single_file`` is for small results only (it
    funnels all rows into one task); ``partition_by`` writes one folder per
    key value."""
    out = df.coalesce(1) if single_file else df
    w = out.write.mode(mode).options(**FORMAT).option("quoteAll", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, line_breaks: bool = True, base: str | None = None) -> DataFrame:
    """Read headed CSV with a declared schema (inference only when none is
    given, at the cost of an extra pass).

    Without ``line_breaks`` inside values, large files are divided among tasks.
    ``base`` is the folder below which folder names like ``year=2020`` are columns."""
    r = spark.read.options(**FORMAT).option("multiLine", str(line_breaks).lower())
    if base:
        r = r.option("basePath", base)
    if schema is None:
        return r.option("inferSchema", "true").csv(path)
    return r.option("enforceSchema", "false").schema(schema).option("mode", "FAILFAST").csv(path)
