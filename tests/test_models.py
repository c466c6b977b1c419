"""Model tests: brute-force or independent NumPy solutions, and planted
parameters recovered from series built here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelforge.models import classify


def _rows_with_ties(n, d, seed):
    rng = np.random.default_rng(seed)
    X = np.round(rng.normal(size=(n, d)), 1)
    X[5] = X[4]  # duplicate vectors give exact distance ties
    X[n // 2:n // 2 + 3] = X[n // 2]
    y = (rng.random(n) < 0.4).astype(int)
    return X, y


def _frame(spark, ids, X, y=None):
    rows = [(int(i), None if y is None else int(v), [float(a) for a in x])
            for i, x, v in zip(ids, X, y if y is not None else [None] * len(ids))]
    return spark.createDataFrame(rows, "PassengerId long, Survived int, features array<double>")


@pytest.mark.parametrize("k,n_pivots,cell_rows", [(1, None, 512), (3, 5, 512), (10, 40, 512), (3, 1, 3), (10, 2, 20)])
def test_knn_equals_brute_force(spark, k, n_pivots, cell_rows):
    X, y = _rows_with_ties(300, 4, 1)
    Q, _ = _rows_with_ties(80, 4, 2)
    Q[0] = X[4]  # a query that coincides with training rows
    train = _frame(spark, np.arange(300), X, y)
    query = _frame(spark, np.arange(1000, 1080), Q)
    got = classify.knn_neighbours(train, query, k, n_pivots=n_pivots, cell_rows=cell_rows).toPandas()
    for qi, q in enumerate(Q):
        d = np.sqrt(((X - q) ** 2).sum(axis=1))
        want = list(np.lexsort((np.arange(300), d))[:k])
        have = got[got.qid == 1000 + qi].sort_values("rank").nid.tolist()
        assert have == want, f"query {qi}"


def test_neighbours_across_many_parts_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    draw = lambda n: np.column_stack([rng.integers(0, 9, n), np.round(rng.lognormal(0, 1, n), 1), 40.0 * (rng.random((n, 2)) < 0.01)])
    X, Q = draw(3000), draw(900)
    X[:400] = X[0]  # more copies than a part holds
    train, query = _frame(spark, np.arange(3000), X, np.arange(3000) % 2), _frame(spark, np.arange(900), Q)
    got = classify.knn_neighbours(train, query, 4, cell_rows=100).toPandas().sort_values(["qid", "rank"])
    assert len(got) == 900 * 4
    for q, have in zip(Q, got.nid.to_numpy().reshape(900, 4)):
        assert have.tolist() == np.lexsort((np.arange(3000), np.sqrt(((X - q) ** 2).sum(axis=1))))[:4].tolist()


def test_knn_votes_tie_to_zero(spark):
    neigh = spark.createDataFrame([(1, 1, 10, 1, 0.1), (1, 2, 11, 0, 0.2)], "qid long, rank int, nid long, label int, dist double")
    assert classify.knn_vote(neigh, 2).first()["prediction"] == 0
    by_k = {r["k"]: r["prediction"] for r in classify.knn_votes_by_k(neigh, [1, 2]).collect()}
    assert by_k == {1: 1, 2: 0}


def _exact_logistic(X, y, C):
    Xa = np.column_stack([X, np.ones(len(X))])
    b = np.zeros(Xa.shape[1])
    R = np.eye(len(b))
    R[-1, -1] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xa @ b))
        step = np.linalg.solve(C * (Xa.T * (p * (1 - p))) @ Xa + R, C * Xa.T @ (p - y) + R @ b)
        b -= step
        if np.abs(step).max() < 1e-13:
            break
    return b


def _dual_cd_svm(X, y01, C, bias_scale=10.0, epochs=3000):
    """Linear SVM by dual coordinate descent, with the bias as a scaled extra
    feature so its penalty is negligible; used only as a reference here."""
    y = 2 * y01 - 1
    Xa = np.column_stack([X, np.full(len(X), bias_scale)])
    a = np.zeros(len(X))
    w = np.zeros(Xa.shape[1])
    qd = (Xa * Xa).sum(axis=1)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(X)):
            g = y[i] * (w @ Xa[i]) - 1
            new = min(max(a[i] - g / qd[i], 0.0), C)
            w += (new - a[i]) * y[i] * Xa[i]
            a[i] = new
    return w[:-1], w[-1] * bias_scale


def _labelled(spark, n=400, d=3, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, d))
    y = ((X @ np.array([1.5, -2.0, 0.5]) + rng.normal(scale=1.0, size=n)) > 0).astype(int)
    return X, y, _frame(spark, np.arange(n), X, y)


def test_logistic_matches_the_exact_optimum(spark):
    X, y, df = _labelled(spark)
    for C in (0.01, 1.0):
        m = classify.fit_logistic(df, C)
        b = _exact_logistic(X, y, C)
        p_ref = 1 / (1 + np.exp(-(X @ b[:-1] + b[-1])))
        scored = classify.score_logistic(m, df).toPandas().sort_values("PassengerId")
        assert np.max(np.abs(scored.probability.to_numpy() - p_ref) / p_ref) < 1e-6


def test_svm_objective_is_near_the_minimum(spark):
    X, y, df = _labelled(spark, n=200)
    C = 0.1
    m = classify.fit_svm(df, C)
    w_ref, b_ref = _dual_cd_svm(X, y, C)
    ours = classify.hinge_objective(m.coefficients.toArray(), m.intercept, X, y, C)
    ref = classify.hinge_objective(w_ref, b_ref, X, y, C)
    assert ours <= ref * 1.001


def test_svm_fits_share_few_passes(spark):
    X, y, df = _labelled(spark, n=300)
    Cs = [0.01, 1.0, 100.0]
    for C, m in zip(Cs, classify.fit_svms(df, Cs)):
        w, b = _dual_cd_svm(X, y, C, epochs=300)
        ours = classify.hinge_objective(m.coefficients.toArray(), m.intercept, X, y, C)
        assert ours <= classify.hinge_objective(w, b, X, y, C) * 1.001
        assert m.passes <= 80


def test_store_sarima_totals_add_up(spark, sf001):
    from panelforge.plans import forecasting

    out = forecasting.store_sarima_forecast(spark, sf001)
    stores = out.where("level = 'store'").groupBy("date").agg(F.sum("forecast").alias("s"), F.count("*").alias("n"))
    total = out.where("level = 'total'").select("date", F.col("forecast").alias("t"))
    rows = stores.join(total, "date").collect()
    assert len(rows) == 92
    assert all(r["t"] is None or abs(r["s"] - r["t"]) < 1e-6 * max(1.0, abs(r["t"])) for r in rows)
