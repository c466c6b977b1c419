"""Province-day weather means maintained over a stream of station readings
that may arrive in any order, late, or more than once.

Readings are joined to the static station -> province table (a
stream-static join) and limited to some years and to days before ``as_of``. The stream keeps
one piece of state per (station, day) through a native streaming
deduplication with no watermark, so a reading that arrives again in a later
batch is dropped and late readings are always accepted. First arrivals go to
an append-only parquet sink, which shares the query checkpoint with the
state store (exactly once across stops and restarts). The means are the
averages of the non-null measures of the stored readings per (Province,
Date) (``read_means``). State is keyed per station-day, so no province,
however many stations it has, becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelforge.functions.scalars import to_double


def _reading_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("station_id", T.LongType()), T.StructField("Province", T.StringType()),
         T.StructField("Date", T.DateType())]
        + [T.StructField(n, T.DoubleType()) for n in names]
    )


def weather_rollup_stream(
    spark: SparkSession,
    source_dir: str,
    source_schema: T.StructType,
    stations: DataFrame,
    measures: Sequence[tuple[str, str]],
    years: Sequence[int],
    as_of: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the stream over station-reading parquet files in ``source_dir``.
    ``stations`` is a static (station_id, Province) table; ``measures`` maps
    raw reading columns to roll-up names."""
    rows = (
        spark.readStream.schema(source_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .where(F.col("year").isin(list(years)) & (F.col("date_time") < F.lit(as_of)))
    )
    readings = rows.join(stations, "station_id").select(
        "station_id", "Province", F.to_date("date_time").alias("Date"), *[to_double(m).alias(n) for m, n in measures]
    )
    first_seen = readings.dropDuplicates(["station_id", "Date"])
    return (
        first_seen.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_means(spark: SparkSession, sink_dir: str, names: Sequence[str]) -> DataFrame:
    d = spark.read.schema(_reading_schema(names)).parquet(sink_dir)
    return d.groupBy("Province", "Date").agg(*[F.avg(n).alias(n) for n in names])
