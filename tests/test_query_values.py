"""Figures of the models, sweeps and leaderboards, calculated again by other
means from the rows that they were given."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelforge.operators import profile
from panelforge.plans import classification, demand, forecasting, passengers, regional
from panelforge.sources import storage
from panelforge.sources.storage import cut_lineage, fresh_folder


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    found = regional.clean(regional.integrated_panel(spark, sf001))
    return cut_lineage(found.rows), cut_lineage(found.scoring)


def test_case_correlations_and_screen(spark, sf001, cleaned):
    names = [*regional.PREDICTORS, regional.TARGET]
    want = cleaned[0].select(*names).toPandas().astype(float).corr()
    matrix = cut_lineage(regional.case_correlation_matrix(spark, sf001))
    for r in matrix.collect():
        other = want.loc[r["col_a"], r["col_b"]]
        assert (r["r"] is None and np.isnan(other)) or r["r"] == pytest.approx(other, abs=1e-9)
    for r in profile.correlation_screen(matrix, regional.TARGET, 0.25, 0.95).collect():
        own = want.loc[r["predictor"]]
        assert r["weak"] == (not abs(own[regional.TARGET]) >= 0.25)
        assert r["redundant_with"] == sorted(c for c in regional.PREDICTORS if c != r["predictor"] and abs(own[c]) >= 0.95)


def test_case_model_and_next_day(spark, sf001, cleaned):
    rows, scoring = cleaned
    split = regional.split_rows(rows).toPandas()
    design = lambda d: np.column_stack([np.ones(len(d)), d[regional.PREDICTORS].to_numpy(float)])
    train, test = split[split.split == "train"], split[split.split == "test"]
    beta = np.linalg.lstsq(design(train), train[regional.TARGET].to_numpy(float), rcond=None)[0]
    y = test[regional.TARGET].to_numpy(float)
    off = y - design(test) @ beta
    m = regional.regional_case_model(spark, sf001).first()
    assert (m["n_train"], m["n_test"]) == (len(train), len(test))
    assert (m["mae"], m["rmse"], m["r2"]) == pytest.approx((np.abs(off).mean(), np.sqrt((off**2).mean()), 1 - (off**2).sum() / ((y - y.mean()) ** 2).sum()), rel=1e-5)
    newest = scoring.toPandas().assign(date_num=split.date_num.max() + 1)
    want = dict(zip(newest.prname, design(newest) @ beta))
    got = {r["prname"]: r["prediction"] for r in regional.next_day_case_forecast(spark, sf001).collect()}
    assert got == pytest.approx(want, rel=1e-5)


def test_sweeps_and_classifiers(spark, sf0001):
    rows = classification._split(classification._standardized(spark, sf0001)[0]).select("PassengerId", "features", "Survived", "split").toPandas()
    rows = rows.sort_values("PassengerId")
    x, y, train = np.stack(rows.features), rows.Survived.to_numpy(), (rows.split == "train").to_numpy()
    far = np.sqrt(((x[:, None] - x[None, train]) ** 2).sum(2)).round(12)
    order = np.argsort(far, axis=1, kind="stable")
    for r in classification.knn_sweep(spark, sf0001).collect():
        side = train == (r["split"] == "train")
        guess = 2 * y[train][order[:, : r["k"]]].sum(1) > r["k"]
        assert r["n"] == side.sum() and r["accuracy"] == pytest.approx((guess == y)[side].mean(), abs=2.5 / side.sum())

    def accuracy(C: float, side: np.ndarray) -> float:
        b, one = np.zeros(x.shape[1] + 1), np.column_stack([x, np.ones(len(x))])
        penalty = np.diag([1.0] * x.shape[1] + [0.0])
        for _ in range(60):
            p = 1 / (1 + np.exp(-one[train] @ b))
            curve = C * (one[train].T * (p * (1 - p))) @ one[train] + penalty
            b = b - 0.5 * np.linalg.lstsq(curve, C * one[train].T @ (p - y[train]) + penalty @ b, rcond=None)[0]
        return float((((one @ b) > 0) == y)[side].mean())

    sweep = {(r["model"], r["C"], r["split"]): r for r in classification.regularization_sweep(spark, sf0001).collect()}
    assert len(sweep) == 24
    for C in classification.SWEEP_CS:
        for name in ("train", "test"):
            side = train == (name == "train")
            assert sweep["logistic", C, name]["n"] == sweep["svm", C, name]["n"] == side.sum()
            assert sweep["logistic", C, name]["accuracy"] == pytest.approx(accuracy(C, side), abs=1.5 / side.sum())
            assert sweep["svm", C, name]["accuracy"] > 0.5


def test_classification_metrics_and_approximate_quantiles(spark, sf001):
    people = passengers.passengers(spark, sf001).select("PassengerId", "Sex", "Survived").toPandas()
    people = people.merge(classification.sex_rule_split_predictions(spark, sf001).toPandas()[["PassengerId", "split"]])
    right = (people.Sex == "female") == (people.Survived == 1)
    for r in classification.classification_metrics(spark, sf001).collect():
        side = people.split == r["split"]
        assert (r["n"], r["accuracy"], r["error_rate"]) == pytest.approx((side.sum(), right[side].mean(), 1 - right[side].mean()))
    sales = demand.demand_panel_dedupe(spark, sf001).where("sales is not null").toPandas().groupby("store").sales
    values = {store: np.sort(v.to_numpy()) for store, v in sales}
    for r in demand.demand_quantiles_approx(spark, sf001).collect():
        v = values[r["store"]]
        low, high = (np.searchsorted(v, r["value"], side) / len(v) for side in ("left", "right"))
        assert low - 0.01 <= r["q"] <= high + 0.01


def test_demand_job_goes_on_where_it_stopped(spark, sf0001, monkeypatch):
    folder = fresh_folder(spark, "demand-job-test")
    whole = forecasting.forecast.holt_winters

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(forecasting.forecast, "holt_winters", stop)
    with pytest.raises(KeyboardInterrupt):
        forecasting.demand_forecast_leaderboard(spark, sf0001, folder)
    assert storage.path_exists(spark, f"{folder}/forecast/two_pass/_SUCCESS")
    monkeypatch.setattr(forecasting.forecast, "holt_winters", whole)
    monkeypatch.setattr(forecasting.forecast, "two_pass", stop)  # stored already
    again = forecasting.demand_forecast_leaderboard(spark, sf0001, folder).toPandas()
    monkeypatch.undo()
    other = forecasting.model_leaderboard(spark, sf0001).toPandas()
    keys = ["model", "store"]
    pd.testing.assert_frame_equal(again.sort_values(keys, ignore_index=True), other.sort_values(keys, ignore_index=True), check_exact=False, rtol=1e-9)
    assert set(again.model) == {"recursive_regression", "two_pass", "holt_winters", "sarima"} and F is not None
