"""Operators that keep their results while inputs grow wider or denser, against
brute force. All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from panelforge.models import classify
from panelforge.operators import profile
from panelforge.operators.ranges import join_ranges
from panelforge.plans import regional


def test_ranges_of_any_width_equal_brute_force(spark):
    pick = np.random.default_rng(1)
    ranges = [(i % 2, i, float(lo), float(lo + w)) for i, (lo, w) in enumerate(zip(pick.normal(0, 50, 80).round(1), np.tile([0, 0.5, 1, 3, 64, 200, 1e6, 1e-9], 10)))]
    ranges += [(0, 100, 5.0, 1.0), (0, 101, None, 3.0), (None, 102, 0.0, 9.0)]
    points = [(i % 2, i, float(v)) for i, v in enumerate([*pick.normal(0, 60, 150).round(1), ranges[2][2], ranges[2][3], -1e6])] + [(0, 900, None)]
    left = spark.createDataFrame(points, "k int, p int, v double")
    right = spark.createDataFrame(ranges, "k int, r int, lo double, hi double")
    for closed in (False, True):
        inside = lambda v, lo, hi: lo <= v < hi or (closed and v == hi and lo <= hi)
        want = sorted((p, r) for k, p, v in points for j, r, lo, hi in ranges if k == j and None not in (v, lo, hi) and inside(v, lo, hi))
        got = join_ranges(left, right, "v", "lo", "hi", ["k"], closed)
        assert sorted((r["p"], r["r"]) for r in got.collect()) == want and len(want) > 500
        assert "CartesianProduct" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()
    assert join_ranges(left, right.limit(0), "v", "lo", "hi", ["k"]).count() == 0


def test_ranges_of_dates(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    left = spark.createDataFrame([(day(i),) for i in range(40)], "d date")
    right = spark.createDataFrame([("a", day(3), day(10)), ("b", day(9), day(30))], "name string, first date, last date")
    got = [r["name"] for r in join_ranges(left, right, "d", "first", "last", closed=True).collect()]
    assert (got.count("a"), got.count("b")) == (8, 22)


def test_correlations_of_300_columns(spark):
    pick = np.random.default_rng(2)
    table = pd.DataFrame(pick.normal(size=(120, 300)) + pick.normal(size=(120, 1)) + 1e6, columns=[f"x{i}" for i in range(300)])
    table = table.mask(pick.random(table.shape) < 0.1)
    table["x7"], table["x8"] = 3.0, np.nan
    found = profile.wide_correlation_matrix(spark.createDataFrame(table), list(table.columns)).toPandas()
    assert len(found) == 300 * 300
    wide = found.pivot(index="col_a", columns="col_b", values="r").loc[table.columns, table.columns]
    assert wide[["x7", "x8"]].isna().all().all()
    rest = [c for c in table.columns if c not in ("x7", "x8")]
    assert np.abs(wide.loc[rest, rest].to_numpy() - table[rest].corr().to_numpy()).max() < 1e-8
    there = table.notna().astype(int)
    counts = found.pivot(index="col_a", columns="col_b", values="n_pairs").loc[table.columns, table.columns]
    assert (counts.to_numpy() == (there.T @ there).to_numpy()).all()
    few = table[["x1", "x2", "x7"]]
    narrow = profile.correlation_matrix(spark.createDataFrame(few).replace(float("nan"), None), list(few.columns)).toPandas().set_index(["col_a", "col_b"])
    both = found.set_index(["col_a", "col_b"]).loc[narrow.index]
    assert both["r"].to_numpy() == pytest.approx(narrow["r"].to_numpy(float), nan_ok=True)
    assert both["n_pairs"].tolist() == narrow["n_pairs"].tolist()


def test_shared_densities_stay_within_the_stated_error(spark):
    pick = np.random.default_rng(3)
    rows = [(g, float(v)) for g, n in (("a", 400), ("b", 30)) for v in pick.normal(5, 2, n)]
    df = spark.createDataFrame(rows, "g string, v double")
    exact, near = (profile.group_density(df, ["g"], "v", 50, cells).toPandas().sort_values(["g", "point"]) for cells in (None, 60))
    assert near["x"].to_numpy() == pytest.approx(exact["x"].to_numpy())
    for g, part in exact.groupby("g"):
        v = np.array([x for k, x in rows if k == g])
        h, w = v.std(ddof=1) * len(v) ** -0.2, (v.max() - v.min()) / 60
        off = np.abs(part["density"].to_numpy() - near[near["g"] == g]["density"].to_numpy())
        assert 0 < off.max() <= (w / h) ** 2 * 0.05 / h


def test_fits_that_share_passes_reach_each_optimum(spark):
    pick = np.random.default_rng(4)
    x = pick.normal(size=(300, 4)) * [1, 30, 0.1, 5]
    y = (x @ [2, 0.1, 5, -1] + pick.normal(size=300) > 0).astype(int)
    train = spark.createDataFrame([(v.tolist(), int(t)) for v, t in zip(x, y)], "features array<double>, Survived int")
    Cs = [0.001, 0.1, 1.0, 1000.0]
    for C, m in zip(Cs, classify.fit_logistics(train, Cs)):
        best = classify.logistic_objective(m.coef, m.intercept, x, y, C)
        p = 1 / (1 + np.exp(-(x @ m.coef + m.intercept)))
        slope = np.append(m.coef + C * x.T @ (p - y), C * (p - y).sum())
        assert np.abs(slope).max() < 1e-6 * max(1, C)
        for k in range(4):
            for step in (-1e-3, 1e-3):
                assert classify.logistic_objective(m.coef + step * np.eye(4)[k], m.intercept, x, y, C) > best


def test_any_sql_over_the_named_tables(spark, sf001):
    got = regional.query_tables(spark, sf001, "SELECT count(DISTINCT prname) AS n, count(DISTINCT Province) AS m FROM table_covid JOIN table_population USING (prname) LEFT JOIN table_weather ON Province = prname")
    assert tuple(got.first()) == (13, regional.weather_rollup(spark, sf001).select("Province").distinct().count())
