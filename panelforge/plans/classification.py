"""Survival classifiers on the prepared passenger features: k-NN, L2
logistic regression and a linear SVM, their sweeps and accuracies.

Each query function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.models import classify
from panelforge.operators import encode
from panelforge.plans import passengers as pz
from panelforge.sources.storage import fresh_folder

KNN_K = 3
SWEEP_KS = list(range(1, 11))
LOGISTIC_C = 1.0
SVM_C = 0.1
SWEEP_CS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def _standardized(spark, tables_dir):
    prep = pz.prepare(spark, tables_dir)
    rows, feats = pz.standardized(prep)
    return classify.features_array(rows, feats), prep, feats


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("Survived").isNotNull())


def _holdout(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("Survived").isNull())


@encode.exact_names
def knn_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _, _ = _standardized(spark, tables_dir)
    neigh = classify.knn_neighbours(_labelled(rows), _holdout(rows), KNN_K)
    return classify.knn_vote(neigh, KNN_K).select(F.col("qid").alias("PassengerId"), "prediction")


def _split(rows: DataFrame) -> DataFrame:
    return encode.random_split(_labelled(rows), "PassengerId", pz.TEST_SHARE, pz.SPLIT_SEED)


@encode.exact_names
def knn_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _, _ = _standardized(spark, tables_dir)
    split = _split(rows).persist()
    train = split.where(F.col("split") == "train")
    neigh = classify.knn_neighbours(train, split, max(SWEEP_KS))
    preds = classify.knn_votes_by_k(neigh, SWEEP_KS).withColumnRenamed("qid", "PassengerId")
    return classify.accuracy_by(preds, split, "PassengerId", "Survived", ["k", "split"]).select(
        F.col("k").cast("int").alias("k"), "split", "n", "accuracy"
    )


@encode.exact_names
def logistic_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _, _ = _standardized(spark, tables_dir)
    train = classify.training_rows(_labelled(rows))
    model = classify.fit_logistic(train, LOGISTIC_C)
    return classify.score_logistic(model, _holdout(rows))


@encode.exact_names
def svm_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _, _ = _standardized(spark, tables_dir)
    train = classify.training_rows(_labelled(rows))
    model = classify.fit_svm(train, SVM_C)
    return classify.score_svm(model, _holdout(rows))


@encode.exact_names
def regularization_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both linear models for every C, fitted on one cached training side.
    All fits of a model share their passes over the rows. One more pass scores
    all twelve models."""
    rows, _, _ = _standardized(spark, tables_dir)
    split = _split(rows).persist()
    train = classify.training_rows(split.where(F.col("split") == "train"))
    fitted = [("logistic", C, m.coef, m.intercept) for C, m in zip(SWEEP_CS, classify.fit_logistics(train, SWEEP_CS))]
    fitted += [("svm", C, m.coefficients, m.intercept) for C, m in zip(SWEEP_CS, classify.fit_svms(train, SWEEP_CS))]
    guesses = [
        F.struct(F.lit(name).alias("model"), F.lit(float(C)).alias("C"), (classify.linear_margin(w, b) > 0).cast("int").alias("prediction"))
        for name, C, w, b in fitted
    ]
    each = split.select("split", "Survived", F.inline(F.array(*guesses)))
    hit = (F.col("prediction") == F.col("Survived")).cast("double")
    return each.groupBy("model", "C", "split").agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def sex_rule_split_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = pz.passengers(spark, tables_dir)
    pred = pz.sex_rule_predictions(lab).withColumnRenamed("Survived", "prediction")
    split = encode.random_split(lab, "PassengerId", pz.TEST_SHARE, pz.SPLIT_SEED).select("PassengerId", "split")
    return pred.join(split, "PassengerId")


def classification_metrics(spark: SparkSession, tables_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Accuracy and error rate per split of a prediction table (PassengerId,
    split, prediction); by default the sex rule's predictions."""
    pred = predictions if predictions is not None else sex_rule_split_predictions(spark, tables_dir)
    truth = pz.passengers(spark, tables_dir)
    return classify.accuracy_by(pred, truth, "PassengerId", "Survived", ["split"])


@encode.exact_names
def passenger_survival_classification(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The whole passenger job. Fill statistics, scaling statistics and the
    split are stored under ``folder``; four classifiers are fitted on the
    training side and scored on both sides."""
    folder = folder or fresh_folder(spark, "passenger-job")
    prep = pz.prepare(spark, tables_dir)
    feats = pz.feature_columns(prep.fills.levels)
    lab = _labelled(prep.rows)
    stats = encode.fit_standardizer(lab, feats)
    stats.write.mode("overwrite").parquet(f"{folder}/scaling")
    stats = spark.read.parquet(f"{folder}/scaling")
    split = encode.random_split(lab, "PassengerId", pz.TEST_SHARE, pz.SPLIT_SEED)
    # Stored with their features, rows need no join to know their side.
    split.write.mode("overwrite").parquet(f"{folder}/split")
    sides = spark.read.parquet(f"{folder}/split")
    kept = ["PassengerId", "Survived", "split", "features"]
    raw = classify.features_array(sides, feats).select(*kept)
    scaled = classify.features_array(encode.standardize(sides, stats, feats), feats).select(*kept)
    results = []
    for name, rows in (("knn_raw", raw), ("knn_scaled", scaled)):
        neigh = classify.knn_neighbours(rows.where(F.col("split") == "train"), rows, KNN_K)
        pred = classify.knn_vote(neigh, KNN_K).withColumnRenamed("qid", "PassengerId")
        results.append((name, pred))
    train = classify.training_rows(scaled.where(F.col("split") == "train"))
    lm = classify.fit_logistic(train, LOGISTIC_C)
    results.append(("logistic", classify.score_logistic(lm, scaled)))
    sm = classify.fit_svm(train, SVM_C)
    results.append(("svm", classify.score_svm(sm, scaled)))
    named = [pred.select("PassengerId", F.lit(name).alias("model"), "prediction") for name, pred in results]
    return classify.accuracy_by(reduce(DataFrame.unionByName, named), sides, "PassengerId", "Survived", ["model", "split"])
