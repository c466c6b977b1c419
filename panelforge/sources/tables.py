"""Readers for the raw tables, with their declared schemas.

Every table lives as ``<tables_dir>/<name>.parquet``. Parquet carries its
own schema; the declared ``StructType`` s below are used where a table passes
through text (CSV stages) so types are never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEMAND = "store_item_demand"
PASSENGERS = "passengers"
HOLDOUT = "passengers_holdout"
CASES = "case_reports"
POPULATION = "province_population"
STATIONS = "station_inventory"
WEATHER = "station_weather"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; filters and projections applied
    later are pushed into this scan by the optimizer."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("PassengerId", T.LongType()),
        T.StructField("Survived", T.IntegerType()),
        T.StructField("Pclass", T.IntegerType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("Age", T.DoubleType()),
        T.StructField("SibSp", T.IntegerType()),
        T.StructField("Parch", T.IntegerType()),
        T.StructField("Ticket", T.StringType()),
        T.StructField("Fare", T.DoubleType()),
        T.StructField("Cabin", T.StringType()),
        T.StructField("Embarked", T.StringType()),
    ]
)

# Integer counts of the daily case reports, in their stored order.
CASE_INT_COLUMNS = [
    "numtoday", "numtotal", "numprob", "numdeaths", "numtested", "numrecover",
    "numactive", "numdeathstoday", "numtestedtoday", "numrecoveredtoday",
    "numtotal_last7", "numtotal_last14", "numdeaths_last7", "numdeaths_last14",
]
# Precomputed percentages, rates and trailing figures, in their stored order.
CASE_DOUBLE_COLUMNS = [
    "percentrecover", "percentoday", "percentdeath", "percentactive",
    "ratetested", "ratetotal", "ratedeaths", "rateactive", "ratetotal_last7",
    "ratetotal_last14", "ratedeaths_last7", "ratedeaths_last14",
    "avgtotal_last7", "avgincidence_last7", "avgdeaths_last7",
    "avgratedeaths_last7",
]
CASE_COLUMNS = ["pruid", "prname", "date"] + CASE_INT_COLUMNS + CASE_DOUBLE_COLUMNS

CASE_SCHEMA = T.StructType(
    [
        T.StructField("pruid", T.LongType()),
        T.StructField("prname", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in CASE_INT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in CASE_DOUBLE_COLUMNS]
)

# Age bands of the population table, youngest first.
POPULATION_AGE_COLUMNS = [
    "ans_0_4", "ans_5_9", "ans_10_14", "ans_15_19", "ans_20_24", "ans_25_29",
    "ans_30_34", "ans_35_39", "ans_40_44", "ans_45_49", "ans_50_54",
    "ans_55_59", "ans_60_64", "ans_65_69", "ans_70_74", "ans_75_79",
    "ans_80_84", "ans_85_89", "ans_90_94", "ans_95_99", "ans_100_et_plus",
]
