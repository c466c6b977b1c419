"""Classifiers on feature arrays: exact k-nearest-neighbour voting, L2
logistic regression and a linear support-vector classifier. The neighbour search is in
``neighbours``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.models.neighbours import knn_neighbours
from panelforge.session import ship_package


def features_array(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return df.withColumn(out, F.array(*[F.col(f"`{c}`").cast("double") for c in cols]))


def knn_vote(neigh: DataFrame, k: int) -> DataFrame:
    """Majority label among the first k neighbours; a tied vote goes to 0."""
    return neigh.where(F.col("rank") <= k).groupBy("qid").agg(
        F.sum("label").alias("__s"), F.count(F.lit(1)).alias("__n")
    ).select("qid", F.when(2 * F.col("__s") > F.col("__n"), 1).otherwise(0).cast("int").alias("prediction"))


def knn_votes_by_k(neigh: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Predictions for every k in ``ks`` from one neighbour table: running
    vote counts over the neighbour rank."""
    w = Window.partitionBy("qid").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = neigh.select("qid", "rank", F.sum("label").over(w).alias("__s"))
    run = run.where(F.col("rank").isin(list(ks)))
    return run.select(
        "qid", F.col("rank").alias("k"), F.when(2 * F.col("__s") > F.col("rank"), 1).otherwise(0).cast("int").alias("prediction")
    )


class LogisticModel:
    """Coefficients and intercept of a fitted logistic regression."""

    def __init__(self, coef: np.ndarray, intercept: float, iterations: int):
        self.coef, self.intercept, self.iterations = coef, float(intercept), iterations

    def margin(self, feats: str = "features"):
        return linear_margin(self.coef, self.intercept, feats)


# Rows of a partition that a fit passes over again and again.
FIT_ROWS = 100_000


def training_rows(rows: DataFrame, label: str = "Survived", feats: str = "features") -> DataFrame:
    """What a fit reads of ``rows``, kept in memory or on disk in equal partitions
    of a bounded size, so no task holds up a pass. Features are only made once
    rows are spread; counting needs none of them."""
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // FIT_ROWS))
    spread = rows.select(feats, label).repartition(parts).persist()
    spread.count()
    return spread


def _summed(rows: DataFrame, label: str, feats: str, size: int, sums) -> np.ndarray:
    """``sums(X, y)`` added up over all rows in one pass, X with a last column
    of ones. Each partition emits one row of partial sums."""

    def partial(batches):
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                X = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                total += sums(np.column_stack([X, np.ones(len(X))]), batch.column(1).to_numpy(zero_copy_only=False).astype(float))
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total])})

    def combine(batches):
        yield pd.DataFrame({"sums": [sum((x for pdf in batches for x in pdf["sums"]), np.zeros(size))]})

    # Partial sums are one small row per partition; a shuffle to a single
    # partition adds them up while the pass over the rows stays parallel.
    # All of its output is read, as Spark ends a Python worker that is left halfway.
    parts = rows.select(feats, label).mapInArrow(partial, "sums array<double>")
    return np.array(parts.repartition(1).mapInPandas(combine, "sums array<double>").collect()[0]["sums"])


def _newton_sums(rows: DataFrame, betas: np.ndarray, label: str, feats: str):
    """Log-loss, gradient and Hessian at each of several ``betas`` (last entry
    the intercept), from one pass over the rows."""
    k, d = betas.shape

    def sums(X, y):
        f, g, H = np.zeros(k), np.zeros((k, d)), np.zeros((k, d, d))
        for i, b in enumerate(betas):
            m = X @ b
            p = 1.0 / (1.0 + np.exp(-m))
            f[i] = np.logaddexp(0, m).sum() - y @ m
            g[i] = X.T @ (p - y)
            H[i] = (X.T * (p * (1 - p))) @ X
        return np.concatenate([f, g.ravel(), H.ravel()])

    total = _summed(rows, label, feats, k * (1 + d + d * d), sums)
    return total[:k], total[k:k + k * d].reshape(k, d), total[k + k * d:].reshape(k, d, d)


def fit_logistics(train: DataFrame, Cs: Sequence[float], label: str = "Survived", feats: str = "features",
                  max_passes: int = 100, tol: float = 1e-10) -> list[LogisticModel]:
    """For each C, L2 logistic regression minimising C·Σ log(1 + exp(−y(w·x + b)))
    + ½‖w‖², the intercept not penalised, by Newton's method. One distributed pass
    sums what all fits that are still open need (dims² numbers each); the small
    solves run on the driver. A step that doesn't lower a fit's loss is halved.
    The optimum is unique, so the result does not depend on partitioning beyond
    rounding."""
    ship_package(train.sparkSession)
    d = int(train.select(F.size(feats).alias("d")).first()["d"]) + 1
    reg = np.eye(d)
    reg[-1, -1] = 0.0
    betas, steps, least = (np.zeros((len(Cs), d)) for _ in range(3))
    least = np.full(len(Cs), np.inf)
    passes, left = np.zeros(len(Cs), int), list(range(len(Cs)))
    for done in range(1, max_passes + 1):
        f, g, H = _newton_sums(train, betas[left] - steps[left], label, feats)
        still = []
        for at, i in enumerate(left):
            tried = betas[i] - steps[i]
            loss = Cs[i] * f[at] + 0.5 * float(tried @ reg @ tried)
            if not loss <= least[i] + 1e-12 * abs(least[i]) and least[i] < np.inf:
                steps[i] /= 2
                still.append(i)
                continue
            betas[i], least[i] = tried, loss
            slope, curve = Cs[i] * g[at] + reg @ tried, Cs[i] * H[at] + reg
            steps[i] = np.linalg.solve(curve, slope) if np.linalg.cond(curve) < 1e14 else np.linalg.lstsq(curve, slope, rcond=None)[0]
            if np.max(np.abs(steps[i])) <= tol * max(1.0, np.max(np.abs(tried))):
                betas[i], passes[i] = tried - steps[i], done
            else:
                still.append(i)
        left = still
        if not left:
            return [LogisticModel(b[:-1], b[-1], int(n)) for b, n in zip(betas, passes)]
    raise RuntimeError(f"the logistic regression has not converged after {max_passes} passes")


def fit_logistic(train: DataFrame, C: float, label: str = "Survived", feats: str = "features") -> LogisticModel:
    """``fit_logistics`` for a single C."""
    return fit_logistics(train, [C], label, feats)[0]


def linear_margin(coef: Sequence[float], intercept: float, feats: str = "features"):
    """w·x + b as a column."""
    w = F.array(*[F.lit(float(x)) for x in coef])
    dot = F.aggregate(F.zip_with(F.col(feats), w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return dot + F.lit(float(intercept))


class SvmModel:
    """Coefficients and intercept of a fitted linear support-vector classifier."""

    def __init__(self, beta: np.ndarray, passes: int):
        self.coefficients, self.intercept, self.passes = Vectors.dense(beta[:-1]), float(beta[-1]), passes


# Shares of a Newton step that are compared in each pass; the first is the whole step.
STEP_SHARES = np.array([1.0, 0.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.001, 2.0, 4.0])
# A smoothed hinge is sharpened by this factor once Newton's method can gain no more
# than this share of the smoothing error.
SHARPER, SETTLED = 5, 0.2


def _hinge_sums(rows: DataFrame, betas: np.ndarray, steps: np.ndarray, widths: np.ndarray, label: str, feats: str):
    """For each fit, from one pass: smoothed losses after each share of its step;
    after the whole step also hinge loss, gradient and Hessian."""
    k, d = betas.shape
    t = len(STEP_SHARES)

    def sums(X, y):
        out = np.zeros((k, t + 1 + d + d * d))
        side = 2 * y - 1
        for i, (b, step, u) in enumerate(zip(betas, steps, widths)):
            short, moved = 1 - side * (X @ b), side * (X @ step)
            for j, share in enumerate(STEP_SHARES if step.any() else STEP_SHARES[:1]):
                v = short + share * moved
                out[i, j] = (v + np.sqrt(v * v + 4 * u * u)).sum() / 2
            v = short + moved
            r = np.sqrt(v * v + 4 * u * u)
            slope = (1 + v / r) / 2
            out[i, t] = np.maximum(v, 0).sum()
            out[i, t + 1:t + 1 + d] = -(X.T @ (side * slope))
            out[i, t + 1 + d:] = ((X.T * (2 * u * u / r**3)) @ X).ravel()
        return out.ravel()

    total = _summed(rows, label, feats, k * (t + 1 + d + d * d), sums).reshape(k, -1)
    return total[:, :t], total[:, t], total[:, t + 1:t + 1 + d], total[:, t + 1 + d:].reshape(k, d, d)


def fit_svms(train: DataFrame, Cs: Sequence[float], label: str = "Survived", feats: str = "features", n: int | None = None,
             max_passes: int = 300, tol: float = 9e-4) -> list[SvmModel]:
    """For each C, the linear SVM minimising ½‖w‖² + C·Σ max(0, 1 − y(w·x + b)),
    the intercept not penalised. The hinge max(0, v) is smoothed to
    (v + √(v² + 4u²)) / 2, solved by Newton's method and sharpened by a smaller u.
    The smoothed hinge is at most u too high, so a fit ends when u for every row and
    what Newton's method may still gain are below ``tol`` of its loss. All fits that
    are still open share each pass over the rows."""
    ship_package(train.sparkSession)
    n = n or train.count()
    d = int(train.select(F.size(feats).alias("d")).first()["d"]) + 1
    reg = np.eye(d)
    reg[-1, -1] = 0.0
    betas, steps, widths = np.zeros((len(Cs), d)), np.zeros((len(Cs), d)), np.ones(len(Cs))
    fitted: list[SvmModel | None] = [None] * len(Cs)
    for done in range(1, max_passes + 1):
        left = [i for i, m in enumerate(fitted) if m is None]
        losses, hinge, g, H = _hinge_sums(train, betas[left], steps[left], widths[left], label, feats)
        for at, i in enumerate(left):
            C = Cs[i]
            if steps[i].any():
                ends = betas[i] - STEP_SHARES[:, None] * steps[i]
                loss = C * losses[at] + 0.5 * (ends[:, :-1] ** 2).sum(axis=1)
                best = int(np.argmin(loss))
                if loss[0] > loss[1] - 0.5 * (loss[1] - loss[best]):
                    # Another share does much better than the whole step.
                    betas[i], steps[i] = ends[best], 0.0
                    if best == 1:
                        widths[i] /= SHARPER
                    continue
            betas[i] = betas[i] - steps[i]
            slope, curve = C * g[at] + reg @ betas[i], C * H[at] + reg
            steps[i] = np.linalg.solve(curve + 1e-12 * np.trace(curve) * np.eye(d), slope)
            open_decrease = float(slope @ steps[i])
            least = C * hinge[at] + 0.5 * float(betas[i][:-1] @ betas[i][:-1])
            if C * n * widths[i] + open_decrease <= tol * least or widths[i] < 1e-9:
                fitted[i] = SvmModel(betas[i].copy(), done)
            elif open_decrease < SETTLED * widths[i] * C * n:
                # Close enough for this width: the next pass looks at a sharper hinge.
                steps[i], widths[i] = 0.0, widths[i] / SHARPER
        if all(fitted):
            return fitted
    raise RuntimeError(f"the support-vector classifier has not converged after {max_passes} passes")


def fit_svm(train: DataFrame, C: float, label: str = "Survived", feats: str = "features", n: int | None = None) -> SvmModel:
    """``fit_svms`` for a single C."""
    return fit_svms(train, [C], label, feats, n)[0]


def score_logistic(model: LogisticModel, rows: DataFrame, id_col: str = "PassengerId", feats: str = "features") -> DataFrame:
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-model.margin(feats)))
    return rows.select(id_col, p1.alias("probability"), F.when(p1 > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def score_svm(model: SvmModel, rows: DataFrame, id_col: str = "PassengerId", feats: str = "features") -> DataFrame:
    s = linear_margin(model.coefficients, model.intercept, feats)
    return rows.select(id_col, s.alias("score"), F.when(s > 0, 1).otherwise(0).cast("int").alias("prediction"))


def accuracy_by(pred: DataFrame, truth: DataFrame, id_col: str, label: str, by: Sequence[str]) -> DataFrame:
    """Per group: rows, share with prediction = label (NULL counts as wrong)
    and its complement, the error rate (the mean squared error of 0/1). Columns
    of ``by`` that the predictions lack are taken from ``truth``."""
    j = pred.join(truth.select(id_col, label, *[c for c in by if c not in pred.columns]), id_col)
    hit = F.coalesce((F.col("prediction") == F.col(label)).cast("double"), F.lit(0.0))
    return j.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).withColumn(
        "error_rate", 1 - F.col("accuracy")
    )


def hinge_objective(w: np.ndarray, b: float, X: np.ndarray, y01: np.ndarray, C: float) -> float:
    y = 2 * y01 - 1
    return 0.5 * float(w @ w) + C * float(np.maximum(0, 1 - y * (X @ w + b)).sum())


def logistic_objective(w: np.ndarray, b: float, X: np.ndarray, y01: np.ndarray, C: float) -> float:
    y = 2 * y01 - 1
    z = -y * (X @ w + b)
    return 0.5 * float(w @ w) + C * float(np.logaddexp(0, z).sum())
