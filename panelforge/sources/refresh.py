"""Year-wise refresh of stored tables.

A stored table is a folder with a part for each year, partitioned by one more
key. A refresh writes new versions of some years beside the old ones. One small
file then names the current version of every year, and since it appears at once,
readers see the old table or the new one, never a mix, wherever a run stops.

Earlier versions stay in the folder: a reader that began before the switch can
finish, and nothing is deleted that another run has made. Two refreshes of one
folder must not run at the same time."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.sources.storage import matching_paths, path_exists

SWITCH = "number long, parts map<int,string>"


def _switches(spark: SparkSession, folder: str) -> tuple[int, dict[int, str]] | None:
    """Number and content of the last switch."""
    path = f"{folder}/switches"
    if not path_exists(spark, path):
        return None
    last = spark.read.schema(SWITCH).parquet(path).orderBy(F.desc("number")).first()
    return last and (last["number"], last["parts"])


def current_parts(spark: SparkSession, folder: str, sub_partition: str = "Province") -> dict[int, str]:
    """Folder of each stored year, below ``folder``. A table that was never
    refreshed has its years directly there."""
    found = _switches(spark, folder)
    if found:
        return found[1]
    plain = {p.rsplit("/", 2)[1] for p in matching_paths(spark, f"{folder}/year=*/{sub_partition}=*")}
    return {int(name.removeprefix("year=")): name for name in plain}


def overwrite_years(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    years: Sequence[int],
    schema: T.StructType,
    sub_partition: str = "Province",
) -> None:
    """Replace the stored ``years`` with ``rows`` of those years (``rows`` carries
    a ``year`` column). Other years are neither read nor written. A year without
    new rows is stored no longer."""
    years = [int(y) for y in years]
    before, parts = _switches(spark, folder), current_parts(spark, folder, sub_partition)
    version = f"version={uuid.uuid4().hex[:12]}"
    fields = [f for f in schema.names if f not in (sub_partition, "year")]
    new = rows.where(F.col("year").isin(years)).select(*fields, "year", F.lit(version.removeprefix("version=")).alias("version"), sub_partition)
    new.write.mode("append").partitionBy("year", "version", sub_partition).parquet(folder)
    for year in years:
        parts.pop(year, None)
        if path_exists(spark, f"{folder}/year={year}/{version}"):
            parts[year] = f"year={year}/{version}"
    # One row, so one file: it is there as a whole or not at all.
    switch = spark.createDataFrame([(before[0] + 1 if before else 1, parts)], SWITCH)
    switch.coalesce(1).write.mode("append").parquet(f"{folder}/switches")


def read_years(spark: SparkSession, folder: str, schema: T.StructType, sub_partition: str = "Province") -> DataFrame:
    """The current version of every stored year, with the columns of ``schema``."""
    found = spark.createDataFrame([], schema)
    for part in sorted(current_parts(spark, folder, sub_partition).values()):
        root = f"{folder}/{part}"
        stored = spark.read.schema(schema).option("basePath", root).parquet(f"{root}/{sub_partition}=*")
        found = found.unionByName(stored.select(*schema.names))
    return found
