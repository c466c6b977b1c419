"""Passenger models on titles that make awkward column names."""

import pytest
from pyspark.sql import functions as F

from panelforge.plans import classification, passengers


@pytest.fixture(scope="module")
def tables(spark, sf001, tmp_path_factory):
    """The passengers, some of them with names made up for this test."""
    folder = str(tmp_path_factory.mktemp("titles"))
    awkward = F.element_at(F.array(F.lit("Poe, J.R Smith"), F.lit("Roe, mr. A"), F.lit("Doe, Mr. B")), (F.col("PassengerId") % 3 + 1).cast("int"))
    for name in ("passengers", "passengers_holdout"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        rows.withColumn("Name", F.when(F.col("PassengerId") % 5 == 0, awkward).otherwise(F.col("Name"))).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_titles_that_differ_in_case_have_their_own_columns(spark, tables):
    before = spark.conf.get("spark.sql.caseSensitive")
    encoded = passengers.passenger_one_hot(spark, tables)
    assert {"Title_Mr", "Title_mr", "Title_J."} <= set(encoded.columns)
    at = [encoded.columns.index(c) for c in ("Title_Mr", "Title_mr", "Title_J.")]
    assert all(sum(row[i] for i in at) <= 1 for row in encoded.collect())
    assert spark.conf.get("spark.sql.caseSensitive") == before


@pytest.mark.parametrize("query", [passengers.passenger_standardize, classification.logistic_survival, classification.svm_survival, classification.knn_survival])
def test_models_accept_any_title(spark, tables, query):
    assert query(spark, tables).count() > 0
