"""Labelled passenger list: profiling, bands, titles, imputation in a fixed
order, encodings and the summaries behind the exploratory charts.

Every query function takes ``(spark, tables_dir)`` and reads ``passengers``
(and ``passengers_holdout`` where it scores new rows) from that folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.scalars import bin_values, extract_title, leading_code
from panelforge.operators import encode, impute, profile, summaries
from panelforge.sources import csv_io
from panelforge.sources.storage import cut_lineage, fresh_folder
from panelforge.sources.tables import HOLDOUT, PASSENGER_SCHEMA, PASSENGERS, read_table

# Age bands: edges and labels (right-closed, first band holds its lower edge).
AGE_EDGES = [0, 12, 18, 65, 80]
AGE_LABELS = ["Child", "Teen", "Adult", "Senior"]
# Fare bands.
FARE_EDGES = [0, 15, 30, 150, 550]
FARE_LABELS = ["LowPrice", "MiddlePrice", "HighPrice", "Suite"]
# Title refinements: (title, sex, age band) -> refined title.
TITLE_RULES = [
    ("Master", "male", "Child", "Boy"),
    ("Miss", "female", "Child", "Girl"),
    ("Mr", "male", "Senior", "Sr"),
    ("Mrs", "female", "Senior", "Srs"),
]
# Decks that may donate a deck to first-class passengers without a cabin.
DONOR_DECKS = ["A", "B", "C", "D", "E", "F", "T"]
PORTS = ["C", "Q", "S"]
NUMERIC = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
TEXT = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
BASE_FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare"]


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PASSENGERS)


def holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HOLDOUT)


# ---------------------------------------------------------------- columns


def with_bands(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"Cat_age": bin_values("Age", AGE_EDGES, AGE_LABELS), "Cat_fare": bin_values("Fare", FARE_EDGES, FARE_LABELS)}
    )


def refine_title(title, sex, band):
    expr = None
    for t, s, b, new in TITLE_RULES:
        cond = (title == t) & (sex == s) & (band == b)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return expr.otherwise(title)


def with_titles(df: DataFrame) -> DataFrame:
    """Title from the name, refined for children and seniors by the (not yet
    filled) age band, so a passenger without an age keeps the plain title."""
    # Two steps, so the name is searched once for all rules.
    plain = df.withColumn("Title", extract_title("Name"))
    return plain.withColumn("Title", refine_title(F.col("Title"), F.col("Sex"), F.col("Cat_age")))


def with_deck(df: DataFrame) -> DataFrame:
    return df.withColumn("deck", leading_code("Cabin", "n"))


# ---------------------------------------------------------------- fitted fills


@dataclass
class PassengerFills:
    """Statistics fitted on the labelled rows, applied to any rows."""

    embarked_mode: DataFrame  # one row: mode
    band_by_title: DataFrame  # Title -> mode
    age_by_band: DataFrame  # Cat_age -> mean
    deck_by_fare_class: DataFrame  # (Cat_fare, Pclass) -> mode
    levels: dict  # one-hot levels

    def save(self, folder: str) -> None:
        for name in ("embarked_mode", "band_by_title", "age_by_band", "deck_by_fare_class"):
            getattr(self, name).write.mode("overwrite").parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, levels: dict) -> "PassengerFills":
        return cls(*(spark.read.parquet(f"{folder}/{n}") for n in
                     ("embarked_mode", "band_by_title", "age_by_band", "deck_by_fare_class")), levels)


# Titles, bands and classes are few, so their statistics are sent to all rows. Rows
# never gather by title, which most of them share.


def fill_embarked(df: DataFrame, mode: DataFrame) -> DataFrame:
    return impute.fill_from(df, mode, [], "Embarked", "mode")


def fill_band(df: DataFrame, by_title: DataFrame) -> DataFrame:
    return impute.fill_from(df, F.broadcast(by_title), ["Title"], "Cat_age", "mode")


def fill_age(df: DataFrame, by_band: DataFrame) -> DataFrame:
    return impute.fill_from(df, F.broadcast(by_band), ["Cat_age"], "Age", "mean", transform=lambda m: F.round(m, 1))


def fill_deck(df: DataFrame, by_fare_class: DataFrame) -> DataFrame:
    return impute.fill_from(
        df, F.broadcast(by_fare_class), ["Cat_fare", "Pclass"], "deck", "mode", when=(F.col("Pclass") == 1) & (F.col("deck") == "n")
    )


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fit_fills(labelled: DataFrame, folder: str = "") -> tuple[PassengerFills, DataFrame]:
    """Fit every statistic on the labelled rows, each seeing the earlier
    fills it depends on: titles and the age-band mode use the raw bands, the
    age mean uses the filled bands, the deck mode the raw fare bands. Each
    statistics table is small and is stored under ``folder`` (or checkpointed
    without one), so the fill joins that follow read a stored table instead of
    nesting the fitting plan."""

    def kept(stats: DataFrame, name: str) -> DataFrame:
        return _stored(stats, f"{folder}/{name}") if folder else cut_lineage(stats)

    base = with_deck(with_titles(with_bands(labelled)))
    base = base.select("Sex", "Embarked", "Pclass", "Age", "Cat_age", "Cat_fare", "Title", "deck").persist()
    emb = kept(impute.fit_mode(base, [], "Embarked"), "embarked_mode")
    band = kept(impute.fit_mode(base, ["Title"], "Cat_age"), "band_by_title")
    banded = fill_band(base, band)
    age = kept(impute.fit_mean(banded.where(F.col("Cat_age").isNotNull()), ["Cat_age"], "Age"), "age_by_band")
    deck = impute.fit_mode(base, ["Cat_fare", "Pclass"], "deck", where=F.col("deck").isin(DONOR_DECKS))
    deck = kept(deck, "deck_by_fare_class")
    fills = PassengerFills(emb, band, age, deck, {})
    fills.levels = encode.fit_levels(fill_embarked(base, emb), ["Sex", "Embarked", "Pclass", "Title"])
    base.unpersist()
    return fills, apply_fills(labelled, fills)


def apply_fills(rows: DataFrame, fills: PassengerFills) -> DataFrame:
    df = with_bands(rows)
    df = fill_embarked(df, fills.embarked_mode)
    df = with_titles(df)
    df = fill_band(df, fills.band_by_title)
    df = fill_age(df, fills.age_by_band)
    df = with_deck(df)
    return fill_deck(df, fills.deck_by_fare_class)


def title_columns(levels: dict) -> list[str]:
    return [f"Title_{t}" for t in levels["Title"]]


def model_rows(filled: DataFrame, levels: dict) -> DataFrame:
    """Encode and keep the model features: class, age, relatives, fare and
    title indicators; a numeric feature still NULL becomes 0."""
    enc = encode.one_hot(filled, levels)
    survived = F.col("Survived") if "Survived" in filled.columns else F.lit(None).cast("int")
    feats = [F.coalesce(F.col(c), F.lit(0).cast(filled.schema[c].dataType)).alias(c) for c in BASE_FEATURES]
    titles = [F.col(f"`{c}`") for c in title_columns(levels)]
    return enc.select("PassengerId", survived.alias("Survived"), *feats, *titles)


def feature_columns(levels: dict) -> list[str]:
    return BASE_FEATURES + title_columns(levels)


@dataclass
class PreparedPassengers:
    rows: DataFrame  # labelled and hold-out rows, model features
    fills: PassengerFills
    stats_folder: str


def prepare(spark: SparkSession, tables_dir: str, store: bool = True) -> PreparedPassengers:
    """Fit the fills on ``passengers``, store them, and prepare both the
    labelled and hold-out rows with the stored statistics. The filled rows are
    stored as well, so titles and fills are worked out once for all later steps."""
    folder = fresh_folder(spark, "passenger-fills") if store else ""
    fills, _ = fit_fills(passengers(spark, tables_dir), folder)
    filled = []
    for name, rows in (("labelled", passengers(spark, tables_dir)), ("holdout", holdout(spark, tables_dir))):
        done = apply_fills(rows, fills).drop("Name", "Ticket", "Cabin")
        filled.append(model_rows(_stored(done, f"{folder}/{name}") if store else done, fills.levels))
    lab, hold = filled
    return PreparedPassengers(lab.unionByName(hold), fills, folder)


# ---------------------------------------------------------------- queries: columns and fills


def passenger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_bands(passengers(spark, tables_dir)).select("PassengerId", "Cat_age", "Cat_fare")


def passenger_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_titles(with_bands(passengers(spark, tables_dir))).select("PassengerId", "Title")


def impute_embarked_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = passengers(spark, tables_dir)
    return fill_embarked(df, impute.fit_mode(df, [], "Embarked")).select("PassengerId", "Embarked")


def _titled(spark, tables_dir):
    return with_titles(with_bands(passengers(spark, tables_dir)))


def impute_age_band_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _titled(spark, tables_dir)
    return fill_band(df, impute.fit_mode(df, ["Title"], "Cat_age")).select("PassengerId", "Title", "Cat_age")


def impute_age_by_band_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _titled(spark, tables_dir)
    df = fill_band(df, impute.fit_mode(df, ["Title"], "Cat_age"))
    means = impute.fit_mean(df.where(F.col("Cat_age").isNotNull()), ["Cat_age"], "Age")
    return fill_age(df, means).select("PassengerId", "Cat_age", "Age")


def deck_donor_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_deck(with_bands(passengers(spark, tables_dir)))
    modes = impute.fit_mode(df, ["Cat_fare", "Pclass"], "deck", where=F.col("deck").isin(DONOR_DECKS))
    return fill_deck(df, modes).select("PassengerId", "deck")


@encode.exact_names
def passenger_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = _titled(spark, tables_dir)
    hold = with_titles(with_bands(holdout(spark, tables_dir)))
    levels = encode.fit_levels(lab, ["Sex", "Embarked", "Pclass", "Title"])
    cols = ["PassengerId", "Sex", "Embarked", "Pclass", "Title"]
    both = lab.select(*cols).unionByName(hold.select(*cols))
    enc = encode.one_hot(both, levels, keep=False)
    return enc


@encode.exact_names
def passenger_feature_preparation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark, tables_dir).rows


def standardized(prep: PreparedPassengers) -> tuple[DataFrame, list[str]]:
    feats = feature_columns(prep.fills.levels)
    lab = prep.rows.where(F.col("Survived").isNotNull())
    stats = cut_lineage(encode.fit_standardizer(lab, feats))
    return encode.standardize(prep.rows, stats, feats), feats


@encode.exact_names
def passenger_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardized(prepare(spark, tables_dir))[0]


# Seed and test share of the labelled split.
SPLIT_SEED = 345
TEST_SHARE = 0.3


def passenger_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode.random_split(passengers(spark, tables_dir), "PassengerId", TEST_SHARE, SPLIT_SEED).select(
        "PassengerId", "split"
    )


# ---------------------------------------------------------------- queries: profiling


def passengers_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "passengers-csv")
    csv_io.write_csv(passengers(spark, tables_dir), folder)
    return csv_io.read_csv(spark, folder, PASSENGER_SCHEMA)


def passenger_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_audit(passengers(spark, tables_dir))


def passenger_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(passengers(spark, tables_dir), NUMERIC)


def passenger_categorical_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_categorical(passengers(spark, tables_dir), TEXT)


def passenger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_table(passengers(spark, tables_dir), NUMERIC, TEXT)


def passenger_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(passengers(spark, tables_dir), ["Age", "Fare"], 10)


def passenger_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(
        passengers(spark, tables_dir), ["Survived", "Pclass", "Sex", "SibSp", "Parch", "Embarked"]
    )


BREAKDOWN = ["Cat_age", "SibSp", "Parch", "Pclass", "Embarked", "Cat_fare"]


def survival_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.class_breakdown(with_bands(passengers(spark, tables_dir)), BREAKDOWN, "Survived")


def survival_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = summaries.target_rate(with_bands(passengers(spark, tables_dir)), ["Sex", "Cat_age", "Pclass", "Embarked"], "Survived")
    return rates.withColumnRenamed("Survived_rate", "survival_rate")


def survival_pivot_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_bands(passengers(spark, tables_dir))
    long = df.select(
        "Sex", "Survived",
        F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("string").alias("value")) for c in BREAKDOWN])).alias("r"),
    ).select("r.variable", "r.value", "Sex", "Survived").where(F.col("value").isNotNull())
    # Fixed pivot values: no extra job to discover them, and a sex without rows gives NULL.
    return summaries.pivot_mean(long, ["variable", "value"], "Sex", ["female", "male"], "Survived")


def survival_pivot_two_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    combos = [f"{a}_{p}" for a in AGE_LABELS for p in PORTS]
    df = with_bands(passengers(spark, tables_dir))
    return summaries.pivot_multi(df, ["Sex", "Pclass"], ["Cat_age", "Embarked"], combos, "Survived")


def deck_class_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = with_deck(passengers(spark, tables_dir))
    out = summaries.crosstab(df, "deck", "Pclass", [1, 2, 3])
    return out.select("deck", *[F.col(str(p)).cast("long").alias(f"pclass_{p}") for p in (1, 2, 3)])


def age_density_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.group_density(passengers(spark, tables_dir), ["Sex", "Parch", "Survived"], "Age", 100)


def passenger_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(
        passengers(spark, tables_dir), ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
    )


def sex_rule_predictions(rows: DataFrame) -> DataFrame:
    return rows.select("PassengerId", F.coalesce((F.col("Sex") == "female").cast("int"), F.lit(0)).alias("Survived"))


def sex_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the rule's accuracy on the labelled passengers."""
    lab = passengers(spark, tables_dir)
    pred = sex_rule_predictions(lab).withColumnRenamed("Survived", "prediction")
    return lab.select("PassengerId", "Survived").join(pred, "PassengerId").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("Survived")).cast("double")).alias("accuracy")
    )


def sex_rule_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the rule, written as headed CSV and read back;
    the rule's accuracy on the labelled list is stored beside them."""
    folder = fresh_folder(spark, "sex-rule")
    csv_io.write_csv(sex_rule_predictions(holdout(spark, tables_dir)), f"{folder}/predictions")
    csv_io.write_csv(sex_rule_accuracy(spark, tables_dir), f"{folder}/accuracy", single_file=True)
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("PassengerId", T.LongType()), T.StructField("Survived", T.IntegerType())])
    return csv_io.read_csv(spark, f"{folder}/predictions", schema)
