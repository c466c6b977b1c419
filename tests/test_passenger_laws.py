"""Laws of the passenger preparation: fills never change present values,
encodings are prefixed 0/1 columns, standardised labelled rows have mean 0
and population sd 1, and the split is repeatable and about 70/30."""

import math

import pytest
from pyspark.sql import functions as F

from panelforge.operators import encode
from panelforge.plans import passengers as pz
from panelforge.sources.tables import PASSENGER_SCHEMA


def test_fills_keep_present_values(spark, odd):
    raw = pz.passengers(spark, odd).select("PassengerId", F.col("Age").alias("a0"), F.col("Embarked").alias("e0"))
    age = pz.impute_age_by_band_mean(spark, odd).join(raw, "PassengerId")
    assert age.where(F.col("a0").isNotNull() & (F.col("a0") != F.col("Age"))).count() == 0
    emb = pz.impute_embarked_mode(spark, odd).join(raw, "PassengerId")
    assert emb.where(F.col("e0").isNotNull() & (F.col("e0") != F.col("Embarked"))).count() == 0
    assert emb.where(F.col("Embarked").isNull()).count() == 0


def test_one_hot_columns_are_exclusive(spark, sf001):
    enc = pz.passenger_one_hot(spark, sf001)
    sex = enc.select((F.col("Sex_female") + F.col("Sex_male")).alias("s")).distinct().collect()
    assert {r["s"] for r in sex} <= {0, 1}
    title_cols = [c for c in enc.columns if c.startswith("Title_")]
    sums = enc.select(sum(F.col(f"`{c}`") for c in title_cols).alias("t")).distinct().collect()
    assert {r["t"] for r in sums} <= {0, 1}


def test_standardized_labelled_rows_have_unit_scale(spark, sf001):
    rows = pz.passenger_standardize(spark, sf001).where(F.col("Survived").isNotNull())
    for c in ["Pclass", "Age", "SibSp", "Parch", "Fare"]:
        r = rows.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).first()
        assert abs(r["m"]) < 1e-9 and abs(r["s"] - 1) < 1e-9


def test_split_is_repeatable_and_about_seventy_thirty(spark, sf001):
    a = pz.passenger_random_split(spark, sf001)
    b = pz.passenger_random_split(spark, sf001).repartition(3)
    assert a.subtract(b).count() == 0
    n = a.count()
    share = a.where(F.col("split") == "test").count() / n
    assert abs(share - 0.3) <= 3 / math.sqrt(n)


def test_feature_preparation_has_no_nulls(spark, sf001):
    rows = pz.passenger_feature_preparation(spark, sf001)
    feats = [c for c in rows.columns if c not in ("PassengerId", "Survived")]
    assert rows.where(" OR ".join(f"`{c}` IS NULL" for c in feats)).count() == 0
    assert rows.where(F.col("Survived").isNull()).count() == pz.holdout(spark, sf001).count()


def test_prepared_rows_read_stored_fills(spark, tmp_path):
    """Later steps scan the filled rows instead of searching all names again."""
    # Made-up passengers.
    people = [
        (1, 1, 1, "Vale, Miss. Ada", "female", 30.0, 0, 0, "A 1", 80.0, "C5", "S"),
        (2, 0, 3, "Moor, Mr. Ben", "male", None, 1, 0, "A 2", 7.5, None, None),
        (3, 0, 3, "Reed, Mr. Cal", "male", 41.0, 0, 2, "A 3", 9.0, None, "S"),
    ]
    rows = spark.createDataFrame(people, PASSENGER_SCHEMA)
    rows.write.parquet(f"{tmp_path}/passengers.parquet")
    rows.drop("Survived").write.parquet(f"{tmp_path}/passengers_holdout.parquet")
    prep = pz.prepare(spark, str(tmp_path))
    files = prep.rows.inputFiles()
    assert files and all(prep.stats_folder in f for f in files)
    got = prep.rows.where("Survived is not null").select("PassengerId", "Age", "Title_Mr", "Title_Miss")
    assert sorted(map(tuple, got.collect())) == [(1, 30.0, 0, 1), (2, 35.5, 1, 0), (3, 41.0, 1, 0)]


def test_scaling_statistics_equal_built_in_ones(spark):
    rows = spark.range(1000).selectExpr(
        "if(id % 7 = 0, null, id * 0.37 + 1e6) AS a", "cast(id % 3 = 0 AS int) AS `b.c`", "5 AS same", "cast(null AS double) AS none"
    ).repartition(5)
    got = encode.fit_standardizer(rows, rows.columns).first()
    want = rows.selectExpr("avg(a)", "stddev_pop(a)", "avg(`b.c`)", "stddev_pop(`b.c`)").first()
    assert list(got)[:4] == pytest.approx(list(want), rel=1e-12)
    assert list(got)[4:] == [5.0, 1.0, None, 1.0]
