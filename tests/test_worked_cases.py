"""Small worked cases for the operators, on rows built here (including odd
ones: NULLs, ties, constants, edges)."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.scalars import bin_values, calendar_columns, extract_title, parse_date_strict, recode
from panelforge.operators import impute, profile, windows
from panelforge.plans.passengers import AGE_EDGES, AGE_LABELS


def test_rolling_stats_need_a_full_window(spark):
    df = spark.createDataFrame([(1, i + 1, float(i + 1)) for i in range(8)], "k int, t int, v double")
    out = windows.trailing_stats(df, ["k"], "t", "v", 7, stats=("mean", "std", "max", "min")).orderBy("t").collect()
    assert [r["mean_7"] for r in out[:6]] == [None] * 6
    assert [r["mean_7"] for r in out[6:]] == [4.0, 5.0]
    assert all(abs(r["std_7"] - 2.160247) < 1e-6 for r in out[6:])
    assert [r["max_7"] for r in out[6:]] == [7.0, 8.0]


def test_rolling_stats_integer_values_are_exact(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([3, -1, 4, 1, -5, 9, 2, 6])], "k int, t int, v int")
    out = windows.trailing_stats(df, ["k"], "t", "v", 7).orderBy("t").collect()
    assert out[6]["mean_7"] == pytest.approx(13 / 7)
    assert out[7]["mean_7"] == pytest.approx(16 / 7)


def test_resample_fills_empty_days_with_zero(spark):
    rows = [(1, dt.date(2020, 1, 1), 2), (1, dt.date(2020, 1, 1), 3), (1, dt.date(2020, 1, 3), 4),
            (2, dt.date(2020, 1, 5), None)]
    df = spark.createDataFrame(rows, "s int, date date, v int").groupBy("s", "date").agg(F.sum("v").alias("v"))
    out = windows.resample_daily(df, ["s"], "date", "v").orderBy("s", "date").collect()
    assert [(r["s"], r["date"].day, r["v"]) for r in out] == [(1, 1, 5), (1, 2, 0), (1, 3, 4), (2, 5, 0)]


def test_calendar_fields_use_iso_week_and_monday_one(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),)], "d date")
    r = df.select(*[c.alias(k) for k, c in calendar_columns("d").items()]).first()
    assert (r["year"], r["week"], r["month"], r["day"], r["weekday"], r["quarter"]) == (2016, 53, 1, 1, 5, 1)


def test_temporal_split_with_and_without_overlap(spark):
    days = spark.range(0, (dt.date(2017, 12, 31) - dt.date(2013, 1, 1)).days + 1).select(
        F.date_add(F.lit("2013-01-01").cast("date"), F.col("id").cast("int")).alias("date")
    )
    plain = windows.temporal_split(days, "date", "2017-09-30").groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in plain} == {"train": 1734, "test": 92}
    over = windows.temporal_split(days, "date", "2017-09-30", overlap=True).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in over} == {"train": 1734, "test": 93}


def test_age_bands_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 12.0, 12.5, 18.0, 65.0, 80.0, 81.0, None, -1.0]], "a double")
    got = [r[0] for r in df.select(bin_values("a", AGE_EDGES, AGE_LABELS)).collect()]
    assert got == ["Child", "Child", "Teen", "Teen", "Adult", "Senior", None, None, None]


def test_title_is_first_dotted_token(spark):
    names = ["Doe, Mr. A", "St. Clair, Mrs. B", "Poe, J.R Smith", "none", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(extract_title("n")).collect()] == ["Mr", "St", "J.", None, None]


def test_strict_date_parsing_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("2020-02-29",), (None,)], "t string").select(parse_date_strict("t")).collect()
    assert [r[0] for r in ok] == [dt.date(2020, 2, 29), None]
    bad = spark.createDataFrame([("2020-13-01",)], "t string").select(parse_date_strict("t"))
    with pytest.raises(Exception, match="2020-13-01"):
        bad.collect()


def test_mode_ignores_nulls_and_breaks_ties_low(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,)], "v string")
    assert impute.fit_mode(df, [], "v").first()["mode"] == "a"


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 10]], "x double")
    r = profile.describe_numeric(df, ["x"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 3.0, 5.5)
    b = profile.box_stats(df.withColumn("g", F.lit(1)), "g", "x").first()
    assert (b["q1"], b["median"], b["q3"], b["n_outliers"]) == (1.75, 3.0, 5.5, 0)


def test_profile_moments_are_bias_corrected(spark):
    df = spark.createDataFrame([(float(v), "a") for v in [1, 2, 4, 10]], "x double, s string")
    r = profile.profile_table(df, ["x"], ["s"]).where("column_name = 'x'").first()
    assert r["skewness"] == pytest.approx(1.469335, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(2.030769, abs=1e-6)


def test_correlation_of_a_constant_is_null_not_an_error(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "x double, y double")
    rows = {(r["col_a"], r["col_b"]): r["r"] for r in profile.correlation_matrix(df, ["x", "y"]).collect()}
    assert rows[("x", "y")] is None and rows[("y", "y")] == 1.0


def test_bucket_means_follow_the_edges(spark):
    rows = [("p", d, None if d in (5, 21, 42) else float(d)) for d in range(43)]
    df = spark.createDataFrame(rows, "p string, d int, v double")
    out = {r["d"]: r["v"] for r in impute.impute_time_buckets(df, ["p"], "d", ["v"], 14).collect()}
    assert out[5] == pytest.approx(205 / 19) and out[21] == pytest.approx(205 / 19)
    assert out[42] == pytest.approx(31.5)
    assert all(out[d] == float(d) for d in range(43) if d not in (5, 21, 42))


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [0, 1, 5, 9.99, 10, None]], "x double")
    out = {r["bin"]: r["n"] for r in profile.histogram(df, ["x"], 10).collect()}
    assert out[1] == 1 and out[2] == 1 and out[6] == 1 and out[10] == 2 and sum(out.values()) == 5


def test_value_counts_shares_add_to_one(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    rows = profile.value_counts(df, ["x"]).collect()
    assert math.isclose(sum(r["share"] for r in rows), 1.0)
    assert {r["value"]: r["n"] for r in rows} == {"1": 2, "2": 1}


def test_density_integrates_to_about_one(spark):
    rows = [("a", float(v)) for v in [1, 2, 2, 3, 7, 8]]
    df = spark.createDataFrame(rows, "g string, x double")
    out = sorted(profile.group_density(df, ["g"], "x", 100).collect(), key=lambda r: r["point"])
    step = out[1]["x"] - out[0]["x"]
    assert sum(r["density"] for r in out) * step == pytest.approx(1.0, abs=0.05)
    assert all(r["density"] >= 0 for r in out)


def test_types_of_daily_series(spark):
    s = T.StructType([T.StructField("date", T.DateType()), T.StructField("v", T.IntegerType())])
    df = spark.createDataFrame([(dt.date(2020, 1, 1), 1)], s).withColumn("k", F.lit(1))
    out = windows.resample_daily(df, ["k"], "date", "v")
    assert out.schema["v"].dataType == T.IntegerType()


def test_quartiles_and_distinct_counts_over_many_tasks(spark):
    values = np.random.default_rng(3).integers(-500, 500, 4001) / 8
    df = spark.createDataFrame([(float(v), None if v > 0 else str(v), None) for v in values], "x double, s string, none double").repartition(7)
    found = {r["column_name"]: r for r in profile.describe_numeric(df, ["x", "none"]).collect()}
    assert [found["x"][c] for c in ("q25", "q50", "q75")] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))
    assert found["none"]["count"] == 0 and found["none"]["q50"] is None
    counts = {r["column_name"]: r["n_distinct"] for r in profile.profile_table(df, ["x", "none"], ["s"]).collect()}
    assert counts == {"x": len(set(values)), "s": len(set(values[values <= 0])), "none": 0}


def test_recoding_does_not_cascade(spark):
    df = spark.createDataFrame([("NS",), ("QC",), ("XX",), (None,)], "c string")
    assert [r[0] for r in df.select(recode("c", {"NS": "QC", "QC": "ON"})).collect()] == ["QC", "ON", "XX", None]
