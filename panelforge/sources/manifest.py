"""Station manifests and small name pairings.

The station × year manifest names the files a job wants. Joined to a listing of
the files there are, it tells which to read and which are missing, and one scan
covers them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def station_years(stations: DataFrame, years: Sequence[int], template: str | None = None) -> DataFrame:
    """Expand (station_id, Province) rows into one row per station and year,
    optionally with a file location from ``template`` (``{station}`` and
    ``{year}`` placeholders)."""
    out = stations.select("*", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"))
    if template:
        fmt = template.replace("{station}", "%1$s").replace("{year}", "%2$s")
        out = out.withColumn("location", F.format_string(fmt, F.col("station_id"), F.col("year")))
    return out


def list_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``path`` and ``location`` (its folder below ``folder``) of all files whose
    names match. No file is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    inside = F.element_at(F.split("path", F.lit(folder.rstrip("/").rsplit("/", 1)[-1] + "/"), 2), -1)
    return files.select("path", F.regexp_replace(inside, "/[^/]*$", "").alias("location"))


def match_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """The manifest's rows (with ``location``), one for each of their files in
    ``path``; where there is none, ``path`` is NULL."""
    return manifest.join(files, "location", "left")


def pair_by_rank(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Pair the k-th distinct value of ``left.name`` with the k-th of
    ``right.name``, both sorted by code point. Different list lengths fail
    the job with an error; no partial pairing is returned.

    The inputs are short name lists (one value per province), so numbering
    them with a global window is cheap.
    """
    def ranked(df: DataFrame, alias: str) -> DataFrame:
        d = df.where(F.col("name").isNotNull()).distinct()
        # Binary string order is code-point order.
        return d.select(F.row_number().over(Window.orderBy(F.col("name"))).alias("rank"), F.col("name").alias(alias))

    a = ranked(left, left_name)
    b = ranked(right, right_name)
    j = a.join(b, "rank", "full")
    mismatch = F.col(left_name).isNull() | F.col(right_name).isNull()
    err = F.raise_error(F.lit("the two name lists differ in length; refusing to pair part of them"))
    # Every column carries the check, so it holds whichever of them is used.
    return j.select(
        F.when(mismatch, err).otherwise(F.col("rank")).cast("int").alias("rank"),
        *[F.when(mismatch, err).otherwise(F.col(c)).cast("string").alias(c) for c in (left_name, right_name)],
    )


def members_by_group(df: DataFrame, key: str, member: str) -> DataFrame:
    """Distinct members per group, counted and listed in ascending order.
    Members are deduplicated by a distributed aggregation first; each group's
    list is then assembled from its distinct members only."""
    distinct = df.where(F.col(member).isNotNull()).select(key, member).distinct()
    return distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_stations"), F.sort_array(F.collect_list(member)).alias("members")
    )
