"""Generic relational and summary operators on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelforge.operators import relational as R
from panelforge.operators import summaries as S


@pytest.fixture
def panel(spark):
    rows = [("A", dt.date(2020, 1, 1), 1.0, 5), ("A", dt.date(2020, 1, 3), None, 7), ("B", dt.date(2020, 1, 2), 2.0, 1),
            (None, dt.date(2020, 1, 2), 3.0, 2), ("B", dt.date(2020, 1, 2), 2.0, 1)]
    return spark.createDataFrame(rows, "k string, d date, x double, n int")


def test_filters(panel):
    assert R.filter_threshold(panel, {"n": 1}).count() == 3
    assert R.select_group(panel, k="A", n=7).count() == 1
    assert R.date_slice(panel, "d", start="2020-01-02").count() == 4


def test_latest_and_top(panel):
    latest = {r["k"]: r["d"].day for r in R.latest_per_key(panel.where("k is not null"), ["k"], "d").collect()}
    assert latest == {"A": 3, "B": 2}
    top = R.top_n(panel, [F.col("n").desc(), F.col("k")], 2).collect()
    assert [r["n"] for r in top] == [7, 5]


def test_summaries(panel, spark):
    cov = {r["k"]: (r["span_days"], r["n_days"], r["missing_days"]) for r in S.date_coverage(panel, ["k"], "d").collect()}
    assert cov["A"] == (2, 2, 1)
    ct = S.crosstab(panel.where("k is not null"), "k", "n", [1, 5, 7]).orderBy("k").collect()
    assert (ct[0]["1"], ct[0]["5"], ct[1]["1"]) == (None, 1, 2)
    labelled = spark.createDataFrame([("m", 1, 1), ("m", 1, 0), ("f", 2, 1), (None, 1, 1)], "s string, c int, y int")
    rates = {(r["s"], r["c"]): r["y_rate"] for r in S.target_rate(labelled, ["s", "c"], "y").collect()}
    assert rates == {("m", 1): 0.5, ("f", 2): 1.0}
    pv = S.pivot_mean(labelled, ["c"], "s", ["f", "m"], "y").orderBy("c").collect()
    assert (pv[0]["f"], pv[0]["m"], pv[1]["f"]) == (None, 0.5, 1.0)
    br = S.class_breakdown(labelled, ["s"], "y").where("value = 'm' and y = 1").first()
    assert br["pct_of_label"] == pytest.approx(50.0) and br["value_total"] == 2


def test_order_rounding_and_sql(panel, spark):
    assert [r["n"] for r in R.sort_rows(panel, ["n"]).collect()] == [1, 1, 2, 5, 7]
    rounded = R.round_columns(spark.createDataFrame([(1.25, 2.345)], "a double, b double"), ["a", "b"], 1)
    assert tuple(rounded.first()) == (1.3, 2.3)
    assert R.sql_over_views(spark, "SELECT sum(n) AS n FROM rows", rows=panel).first()["n"] == 16
