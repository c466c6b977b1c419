"""Weather from raw files: one headed CSV file per station and year is read,
rolled up by province and day, and exported as CSV by year and province."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.plans import regional
from panelforge.sources import csv_io, manifest
from panelforge.sources.storage import cut_lineage

READING_SCHEMA = T.StructType(
    [T.StructField("date_time", T.StringType()), T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType())]
    + [T.StructField(n, T.StringType() if n == "spd_of_max_gust_kmh" else T.DoubleType()) for n, _ in regional.WEATHER_MEASURES]
    + [T.StructField("station_id", T.LongType()), T.StructField("year", T.IntegerType())]
)


LAYOUT = "station_id={station}/year={year}"


def wanted_files(spark: SparkSession, stations: DataFrame, raw_folder: str, years: Sequence[int]) -> DataFrame:
    """(station_id, year, path) of each wanted file; ``path`` is NULL where the
    file doesn't exist."""
    wanted = manifest.station_years(stations.select("station_id").distinct(), years, LAYOUT)
    return manifest.match_files(wanted, manifest.list_files(spark, raw_folder))


def collect_weather_files(
    spark: SparkSession, stations: DataFrame, raw_folder: str, folder: str, years: Sequence[int] = tuple(regional.YEARS)
) -> DataFrame:
    """Roll up the files below ``raw_folder`` (``station_id=<id>/year=<year>/``)
    of the given stations (``station_id``, ``Province``) and years.

    ``<folder>/missing`` lists wanted files that don't exist, as CSV;
    ``<folder>/provinces`` holds the export, which is read back and returned.
    Files that nobody wants are never opened, so a damaged one does no harm. The
    names of the wanted ones pass through the driver, which lists the files of any
    table it reads."""
    files = cut_lineage(wanted_files(spark, stations, raw_folder, years))
    csv_io.write_csv(files.where("path is null").select("station_id", "year"), f"{folder}/missing")
    paths = [r["path"] for r in files.where("path is not null").select("path").collect()]
    none = spark.createDataFrame([], READING_SCHEMA)
    readings = csv_io.read_csv(spark, paths, READING_SCHEMA, line_breaks=False, base=raw_folder) if paths else none
    rollup = regional.rollup_readings(regional.station_readings(readings, stations, years)).withColumn("year", F.year("Date"))
    export = f"{folder}/provinces"
    csv_io.write_csv(rollup.repartition("year", "Province"), export, partition_by=["year", "Province"])
    fields = [f for f in regional.ROLLUP_SCHEMA.fields if f.name != "Province"]
    schema = T.StructType([*fields, T.StructField("year", T.IntegerType()), regional.ROLLUP_SCHEMA["Province"]])
    return csv_io.read_csv(spark, export, schema).select(*regional.ROLLUP_SCHEMA.names)
