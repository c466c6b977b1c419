"""Forecasters of many series against brute force and independent solutions.
All series are made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.models import  keyed_regression, pooled
from panelforge.plans import forecasting
from panelforge.plans.demand import daily_series

KEYS = ["store", "item"]
START = dt.date(2015, 1, 1)
SCHEMA = "store long, item long, date date, sales long"


def sales(seed: int, n: int) -> np.ndarray:
    pick, t = np.random.default_rng(seed), np.arange(n)
    return np.maximum(0, np.round(30 + t / 100 + 8 * np.sin(2 * np.pi * t / 7) + 5 * np.sin(2 * np.pi * t / 365) + pick.normal(0, 4, n))).astype(int)


def panel(spark, series: dict[int, tuple[int, np.ndarray]]):
    rows = [(item % 2, item, START + dt.timedelta(days=first + i), int(v)) for item, (first, y) in series.items() for i, v in enumerate(y)]
    return spark.createDataFrame(rows, SCHEMA)


def test_keyed_regression_equals_the_shortest_solution(spark):
    pick = np.random.default_rng(4)
    x = pick.integers(0, 50, (60, 4)) + np.array([2015, 0, 0, 0])
    x[:20, 3] = x[:20, 1] * 2 - 7  # depends on another column
    x[20:40, 0] = 2017  # constant
    y = x @ [1, -2, 3, 1] + pick.integers(0, 9, 60)
    rows = [(k // 20, *map(int, v), int(t)) for k, (v, t) in enumerate(zip(x, y))] + [(0, None, 1, 1, 1, 1), (3, 1, 1, 1, 1, None)]
    table = spark.createDataFrame(rows, "k int, a long, b long, c long, d long, y long")
    sums = keyed_regression.product_sums(table, ["k"], {c: F.col(c) for c in "abcd"}, F.col("y")).orderBy("k").toPandas()
    found = keyed_regression.least_squares(*(np.array(sums[c].tolist()) for c in ("n", "sums", "products")))
    assert sums["n"].tolist() == [20, 20, 20, 0]
    for k in range(3):
        part = slice(20 * k, 20 * k + 20)
        want = np.linalg.lstsq(np.column_stack([np.ones(20), x[part]]), y[part], rcond=1e-10)[0]
        assert found[k] == pytest.approx(want, rel=1e-6, abs=1e-8)
    assert found[3].tolist() == [0] * 5


def second_pass(y: np.ndarray, first: np.ndarray, days, start: dt.date = START) -> list[float]:
    """The rewritten path by pandas, one day at a time."""
    def row(values: list[float], day: dt.date) -> list[float]:
        week = pd.Series(values[-7:])
        return [1, day.year, day.month, day.isoweekday(), values[-2], values[-3], values[-7], values[-8], week.mean(), week.max(), week.min(), week.std()]

    known = [row(list(y[: i + 1].astype(float)), start + dt.timedelta(days=i)) for i in range(7, len(y))]
    beta = np.linalg.lstsq(np.array(known), y[7:], rcond=None)[0]
    path = list(y.astype(float))
    for value, day in zip(first, days):
        path.append(float(np.array(row([*path, value], day)) @ beta))
    return path[len(y) :]


def test_pooled_model_learns_seasons_and_ignores_later_sales(spark):
    cutoff, horizon = START + dt.timedelta(days=1199), 30
    series = {i: (0, sales(i, 1230)) for i in range(6)} | {7: (1150, sales(7, 80)), 8: (900, sales(8, 330)), 9: (1205, sales(9, 25)), 10: (1199, sales(10, 31))}
    table = panel(spark, series)
    got = pooled.pooled_forecast(table, KEYS, "date", "sales", cutoff.isoformat(), horizon).toPandas().sort_values(["item", "date"], ignore_index=True)
    assert dict(got.groupby("item").size()) == {i: 30 for i in series if i != 9} and got.forecast.notna().all()
    other = table.withColumn("sales", F.when(F.col("date") > F.lit(cutoff), 999).otherwise(F.col("sales")))
    again = pooled.pooled_forecast(other, KEYS, "date", "sales", cutoff.isoformat(), horizon).toPandas().sort_values(["item", "date"], ignore_index=True)
    pd.testing.assert_frame_equal(got, again)
    off = naive = 0.0
    for i in range(6):
        y = series[i][1]
        off += np.abs(y[1200:] - got[got.item == i].forecast).sum()
        naive += np.abs(y[1200:] - y[1200 - 364 : 1230 - 364]).sum()
    assert off < 0.8 * naive
    alone = pooled.pooled_forecast(table.where("item = 10"), KEYS, "date", "sales", cutoff.isoformat(), horizon).toPandas()
    assert (alone.forecast == series[10][1][0]).all()


def test_pooled_forecast_beats_last_year_by_a_fifth(spark, sf001):
    found = forecasting.pooled_sales_forecast(spark, sf001).toPandas()
    assert found.forecast.notna().all() and (found.groupby(KEYS).size() == 92).all()
    known = daily_series(spark, sf001).toPandas()
    known["date"] = pd.to_datetime(known.date)
    found["date"] = pd.to_datetime(found.date)
    before = known.assign(date=known.date + pd.Timedelta(days=364)).rename(columns={"sales": "before"})
    both = found.merge(known, "left").merge(before, "left").fillna(0)
    assert (both.sales - both.forecast).abs().sum() <= 0.8 * (both.sales - both.before).abs().sum()
