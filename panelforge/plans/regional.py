"""Regional daily cases joined with station weather and population, cleaned,
imputed and modelled to predict the next day's new cases per province.

Stages:

1. ``weather_rollup``: station-day readings -> province-day means, stored by
   year and province.
2. ``integrate``: case reports ⟗ population, ⋈ weather on (date, province).
3. ``clean``: population-rank province codes, a day index, the modelled
   provinces, positive targets after the first 40 days, bucket-mean fills of
   11 measures, remaining NULLs -> 0. The newest row of each province is
   prepared the same way as scoring input.
4. ``fit``: least squares of new cases on 11 predictors over an 80/20 split.
5. ``predict``: each modelled province's next day.

Each query function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.scalars import parse_date_strict, recode, to_double
from panelforge.operators import gap_filling, impute, profile, relational, summaries
from panelforge.operators.encode import with_scalars
from panelforge.sources import manifest
from panelforge.sources.refresh import overwrite_years, read_years
from panelforge.sources.storage import cut_lineage, fresh_folder, path_exists, stored_once
from panelforge.sources.tables import (
    CASE_COLUMNS,
    CASES,
    POPULATION,
    POPULATION_AGE_COLUMNS,
    STATIONS,
    WEATHER,
    read_table,
)

# Jurisdictions in the case reports that are not provinces.
NON_PROVINCES = ["All provinces", "Returning travellers"]
# Province codes of the population table and the names the case reports use.
PROVINCE_NAMES = {
    "AM": "Aldermoor",
    "BV": "Bracken Vale",
    "CC": "Carrow Coast",
    "DM": "Dunmere",
    "EH": "Eastholm",
    "FI": "Fenwick Isles",
    "GH": "Glenhaven",
    "HF": "Harrowfield",
    "IB": "Ironbridge",
    "JB": "Juniper Bay",
    "KP": "Kestrel Plains",
    "LM": "Lowmarch",
    "NR": "Northreach Territory",
}
# Readings on or after this day are not yet elapsed.
AS_OF = "2021-03-08"
YEARS = [2020, 2021]
# Station measures (raw name, roll-up name), in their stored order.
WEATHER_MEASURES = [
    ("max_temp_c", "MaxTemp"),
    ("min_temp_c", "MinTemp"),
    ("mean_temp_c", "MeanTemp"),
    ("heat_deg_days_c", "HeatDegDays"),
    ("cool_deg_days_c", "CoolDegDays"),
    ("total_rain_mm", "TotalRain"),
    ("total_precip_mm", "TotalPrecip"),
    ("snow_on_grnd_cm", "SnowOnGrnd"),
    ("dir_of_max_gust_10s_deg", "DirOfMaxGust"),
    ("spd_of_max_gust_kmh", "SpdOfMaxGust"),
]
ROLLUP_SCHEMA = T.StructType(
    [T.StructField("Province", T.StringType()), T.StructField("Date", T.DateType())]
    + [T.StructField(n, T.DoubleType()) for _, n in WEATHER_MEASURES]
)
# Measures filled by bucket means during cleaning.
IMPUTED = [
    "numrecover", "ratetested", "ratetotal", "ratedeaths", "numtestedtoday",
    "numrecoveredtoday", "numactive", "rateactive", "ratetotal_last7",
    "avgtotal_last7", "avgdeaths_last7",
]
# Model predictors and target.
PREDICTORS = [
    "pruid", "date_num", "numrecover", "ratetotal", "numrecoveredtoday",
    "numactive", "rateactive", "ratetotal_last7", "avgtotal_last7",
    "avgdeaths_last7", "MaxTemp",
]
TARGET = "numtoday"
MODEL_PROVINCES = 3  # the provinces with the most reported cases
MIN_DAY = 40  # early days with unreliable counts are dropped
BUCKET_DAYS = 14
SPLIT_SEED = 345
TEST_SHARE = 0.2


# ---------------------------------------------------------------- cases


def ingest_cases(raw: DataFrame) -> DataFrame:
    """Declared types, strict ISO dates, days published twice collapsed.

    Rows are grouped by (pruid, date text); exact repeats collapse, and a key
    whose rows differ fails the job with an error naming the key."""
    cols = [c for c in CASE_COLUMNS]
    row = F.struct(*[F.col(c) for c in cols])
    g = raw.groupBy("pruid", "date").agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    conflict = ~F.col("__lo").eqNullSafe(F.col("__hi"))
    message = F.concat(
        F.lit("conflicting case reports for pruid "), F.col("pruid").cast("string"), F.lit(" on "), F.col("date")
    )
    # The check sits inside a kept column, so the optimizer cannot prune it.
    checked_id = F.when(conflict, F.raise_error(message)).otherwise(F.col("pruid")).cast("long")
    flat = g.select(checked_id.alias("__pruid"), "__lo.*").drop("pruid").withColumnRenamed("__pruid", "pruid")
    return flat.select(*[parse_date_strict(F.col("date")).alias("date") if c == "date" else F.col(c) for c in cols])


def cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_cases(read_table(spark, tables_dir, CASES))


def case_reports_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases(spark, tables_dir)


def case_date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, CASES).withColumn("date", parse_date_strict("date"))
    return summaries.date_coverage(raw, ["prname"], "date")


# ---------------------------------------------------------------- stations and weather


def station_province_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = read_table(spark, tables_dir, STATIONS).select(F.col("province").alias("name"))
    rep = read_table(spark, tables_dir, CASES).where(~F.col("prname").isin(NON_PROVINCES)).select(
        F.col("prname").alias("name")
    )
    return manifest.pair_by_rank(inv, rep, "inventory_name", "case_name")


def stations_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    inv = read_table(spark, tables_dir, STATIONS)
    return manifest.members_by_group(inv, "province", "station_id").select(
        F.col("province").alias("Province"), "n_stations", F.col("members").alias("station_ids")
    )


def station_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station_id, Province) with the case-report spelling; stations listed
    twice count once."""
    inv = read_table(spark, tables_dir, STATIONS).select("station_id", "province").distinct()
    pairs = station_province_pairing(spark, tables_dir)
    return inv.join(pairs, inv["province"] == pairs["inventory_name"]).select(
        "station_id", F.col("case_name").alias("Province")
    )


def weather_readings(spark: SparkSession, tables_dir: str, years=YEARS, as_of: str = AS_OF) -> DataFrame:
    """Distinct station-day readings of inventory stations in the manifest
    years, before ``as_of``, with measures as doubles and the station's
    province attached."""
    return station_readings(read_table(spark, tables_dir, WEATHER), station_provinces(spark, tables_dir), years, as_of)


def station_readings(raw: DataFrame, stations: DataFrame, years=YEARS, as_of: str = AS_OF) -> DataFrame:
    """The same from any raw readings and (station_id, Province) rows."""
    files = manifest.station_years(stations, years)
    raw = raw.where(F.col("year").isin(list(years)))
    cols = ["station_id", "date_time", "year"] + [m for m, _ in WEATHER_MEASURES]
    # A reading row repeated exactly counts once (hash aggregation on the row).
    readings = raw.select(*cols).where(F.col("date_time") < F.lit(as_of)).distinct()
    joined = readings.join(files, ["station_id", "year"])
    return joined.select(
        "Province",
        F.to_date("date_time").alias("Date"),
        *[to_double(m).alias(n) for m, n in WEATHER_MEASURES],
    )


def rollup_readings(readings: DataFrame) -> DataFrame:
    """Province-day means of each measure over the province's readings
    (partial aggregation before the shuffle, so unequal provinces do not
    skew the exchange)."""
    return readings.groupBy("Province", "Date").agg(*[F.avg(n).alias(n) for _, n in WEATHER_MEASURES])


def weather_rollup(spark: SparkSession, tables_dir: str, years=YEARS) -> DataFrame:
    return rollup_readings(weather_readings(spark, tables_dir, years))


def store_rollup(rollup: DataFrame, folder: str) -> None:
    """Write the roll-up partitioned by year and province."""
    rollup.withColumn("year", F.year("Date")).write.mode("overwrite").partitionBy("year", "Province").parquet(folder)


def read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return read_years(spark, folder, ROLLUP_SCHEMA)


def weather_station_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = fresh_folder(spark, "weather-rollup")
    store_rollup(weather_rollup(spark, tables_dir), folder)
    return read_rollup(spark, folder)


def refresh_rollup(spark: SparkSession, tables_dir: str, folder: str, years) -> DataFrame:
    """Recompute the stored roll-up for flagged ``years`` only.

    Only these years are read. All of them are replaced at once when their new
    rows are complete, so a run that is stopped leaves the table as it was;
    other years are never touched. A rerun gives the same table.
    """
    fresh = weather_rollup(spark, tables_dir, list(years)).withColumn("year", F.year("Date"))
    overwrite_years(spark, fresh, folder, list(years), ROLLUP_SCHEMA)
    return read_rollup(spark, folder)


def weather_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a stored roll-up, then refresh only 2021 in place: the result is
    the whole folder read back."""
    folder = fresh_folder(spark, "weather-refresh")
    refresh_rollup(spark, tables_dir, folder, [2020, 2021])
    return refresh_rollup(spark, tables_dir, folder, [2021])


def weather_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, days and days with values per station and year. Rows are
    partitioned once by (station, year); both aggregation levels then run
    without another exchange."""
    raw = read_table(spark, tables_dir, WEATHER).select(
        "station_id", "year", F.to_date("date_time").alias("date"), "max_temp_c", "total_precip_mm",
        "spd_of_max_gust_kmh",
    )
    per_day = raw.repartition("station_id", "year").groupBy("station_id", "year", "date").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.col("max_temp_c").isNotNull().cast("int")).alias("__t"),
        F.max(F.col("total_precip_mm").isNotNull().cast("int")).alias("__p"),
        F.max(F.col("spd_of_max_gust_kmh").isNotNull().cast("int")).alias("__g"),
    )
    return per_day.groupBy("station_id", "year").agg(
        F.sum("__n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("__t").cast("long").alias("n_maxtemp"),
        F.sum("__p").cast("long").alias("n_precip"),
        F.sum("__g").cast("long").alias("n_gust"),
    )


# Measures whose gaps are filled from nearby stations.
SHARED_MEASURES = [
    "max_temp_c", "min_temp_c", "mean_temp_c", "heat_deg_days_c", "cool_deg_days_c", "total_rain_mm",
    "total_precip_mm", "snow_on_grnd_cm",
]


def weather_gap_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's daily readings, what is missing taken from the nearest
    station of its province that measured it that day."""
    stations = read_table(spark, tables_dir, STATIONS).select("station_id", "province", "latitude", "longitude").dropDuplicates(["station_id"])
    raw = read_table(spark, tables_dir, WEATHER).where(F.col("date_time") < F.lit(AS_OF))
    readings = raw.select("station_id", F.to_date("date_time").alias("date"), *SHARED_MEASURES).dropDuplicates(["station_id", "date"])
    return gap_filling.fill_from_nearest(cut_lineage(readings), stations, SHARED_MEASURES)


# ---------------------------------------------------------------- integration


def population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population with province names and a rank code (1 = most populous)."""
    pop = read_table(spark, tables_dir, POPULATION)
    named = pop.withColumn("Province", recode("province_avr", PROVINCE_NAMES))
    # The population table has one row per province (13 rows).
    rank = F.row_number().over(Window.orderBy(F.col("tous_ages").desc(), F.col("Province")))
    return named.withColumn("pop_rank", rank)


def integrate(case_rows: DataFrame, pop: DataFrame, rollup: DataFrame) -> DataFrame:
    """Province cases ⟗ population on the name, then ⋈ weather on (date,
    province). The inner join drops population-only rows, so the full join
    is written as the equivalent left join from cases; population and
    weather are small per-province tables."""
    c = case_rows.where(~F.col("prname").isin(NON_PROVINCES))
    pop_cols = ["tous_ages"] + POPULATION_AGE_COLUMNS + ["age_median", "pop_rank"]
    p = pop.select(F.col("Province").alias("__pname"), *pop_cols)
    cp = c.join(p, c["prname"] == p["__pname"], "left").drop("__pname")
    w = rollup.withColumnRenamed("Province", "__wprov").withColumnRenamed("Date", "__wdate")
    out = cp.join(w, (cp["date"] == w["__wdate"]) & (cp["prname"] == w["__wprov"]), "inner")
    return out.drop("__wprov", "__wdate")


def integrated_panel(spark: SparkSession, tables_dir: str, rollup: DataFrame | None = None) -> DataFrame:
    r = weather_rollup(spark, tables_dir) if rollup is None else rollup
    return integrate(cases(spark, tables_dir), population(spark, tables_dir), r)


def named_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The case, population and weather tables under the names that SQL uses.
    Provinces of the population table are named like those of the cases: codes and
    names, both sorted, pair up, and a different number of them is an error."""
    covid = cases(spark, tables_dir).where(~F.col("prname").isin(NON_PROVINCES))
    people = read_table(spark, tables_dir, POPULATION)
    pairs = manifest.pair_by_rank(people.select(F.col("province_avr").alias("name")), covid.select(F.col("prname").alias("name")), "province_avr", "prname")
    return {"table_covid": covid, "table_weather": weather_rollup(spark, tables_dir), "table_population": people.join(pairs.drop("rank"), "province_avr")}


def query_tables(spark: SparkSession, tables_dir: str, query: str) -> DataFrame:
    """The answer to any SQL over ``table_covid``, ``table_weather`` and
    ``table_population``."""
    return relational.sql_over_views(spark, query, **named_tables(spark, tables_dir))


WEEKLY_REPORT = """
WITH reported AS (
  SELECT prname, CAST(date_trunc('week', date) AS DATE) AS week, count(DISTINCT date) AS n_days, CAST(sum(numtoday) AS BIGINT) AS new_cases
  FROM table_covid GROUP BY 1, 2
), measured AS (
  SELECT Province AS prname, CAST(date_trunc('week', Date) AS DATE) AS week, avg(MeanTemp) AS mean_temp FROM table_weather GROUP BY 1, 2
), rates AS (
  SELECT r.*, CASE WHEN tous_ages <> 0 THEN 100000 * new_cases / tous_ages END AS per_100k, mean_temp
  FROM reported r JOIN table_population p ON r.prname = p.prname
  LEFT JOIN measured m ON r.prname = m.prname AND r.week = m.week
)
SELECT prname, week, n_days, new_cases, per_100k, mean_temp,
  CASE WHEN per_100k IS NOT NULL THEN CAST(rank() OVER (PARTITION BY week ORDER BY per_100k DESC NULLS LAST) AS INT) END AS rank
FROM rates
"""


def weekly_regional_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each province's weekly cases per 100,000 people, their rank among the
    provinces, and its mean temperature."""
    return query_tables(spark, tables_dir, WEEKLY_REPORT)


def latest_panel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row of each province of the integrated panel."""
    return latest_rows(integrated_panel(spark, tables_dir))


def cleaned_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that the case model is fitted on: numbered days and provinces,
    gaps filled."""
    return clean(integrated_panel(spark, tables_dir)).rows


def temperature_case_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Stored, as both matrices read it.
    panel = cut_lineage(integrated_panel(spark, tables_dir).select("prname", "MeanTemp", "numtoday"))
    per = profile.correlation_matrix(panel, ["MeanTemp", "numtoday"], by=["prname"])
    overall = profile.correlation_matrix(panel, ["MeanTemp", "numtoday"])
    pick = (F.col("col_a") == "MeanTemp") & (F.col("col_b") == "numtoday")
    return per.where(pick).select("prname", "n_pairs", "r").unionByName(
        overall.where(pick).select(F.lit(None).cast("string").alias("prname"), "n_pairs", "r")
    )


# ---------------------------------------------------------------- cleaning


@dataclass
class CleanPanel:
    rows: DataFrame  # model rows
    scoring: DataFrame  # newest row per modelled province, prepared alike


def modelled_provinces(panel: DataFrame, n: int = MODEL_PROVINCES) -> DataFrame:
    """The ``n`` provinces with the most reported new cases."""
    tot = panel.groupBy("prname").agg(F.sum("numtoday").alias("__t"))
    # One row per province (13 at most) is ranked.
    r = F.row_number().over(Window.orderBy(F.col("__t").desc(), F.col("prname")))
    return tot.withColumn("__r", r).where(F.col("__r") <= n).select("prname")


def latest_rows(panel: DataFrame) -> DataFrame:
    """The newest row of each province."""
    return relational.latest_per_key(panel, ["prname"], "date")


def model_filter(panel: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Rank codes, the day index (origin: the panel's first day, taken before
    any filter), the modelled provinces, positive targets after day 40, and
    the 11 imputed measures as doubles. ``rows`` (default: the panel) are the
    rows prepared; origin and provinces always come from the whole panel."""
    origin = panel.agg(F.min("date").alias("__origin"))
    keep = modelled_provinces(panel)
    src = panel if rows is None else rows
    out = with_scalars(src, origin).withColumn("date_num", F.datediff("date", "__origin").cast("int"))
    out = out.drop("__origin").withColumn("pruid", F.col("pop_rank").cast("long"))
    # At most a handful of province names: broadcast for the semi-join.
    out = out.join(F.broadcast(keep), "prname", "left_semi")
    out = relational.filter_threshold(out, {TARGET: 0, "date_num": MIN_DAY})
    return out.withColumns({m: F.col(m).cast("double") for m in IMPUTED})


def clean(panel: DataFrame) -> CleanPanel:
    """Model rows and scoring rows, filled with bucket means fitted on the
    model rows, then remaining numeric NULLs -> 0.

    The panel and the model rows are each read several times (origin,
    provinces, bucket fit, fill, scoring rows), so both are checkpointed to
    the shared checkpoint folder: later stages read small stored tables
    instead of re-running the joins, and lost executors cannot force a
    recomputation from the raw tables."""
    panel = cut_lineage(panel)
    model_rows = cut_lineage(model_filter(panel))
    bounds, means = impute.fit_time_buckets(model_rows, ["prname"], "date_num", IMPUTED, BUCKET_DAYS)
    filled = impute.apply_time_buckets(model_rows, bounds, means, ["prname"], "date_num", IMPUTED)
    newest = model_filter(panel, latest_rows(panel))
    scoring = impute.apply_time_buckets(newest, bounds, means, ["prname"], "date_num", IMPUTED)
    return CleanPanel(filled.fillna(0.0).fillna(0), scoring.fillna(0.0).fillna(0))


def case_bucket_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = model_filter(integrated_panel(spark, tables_dir)).select("prname", "date_num", *IMPUTED)
    return impute.impute_time_buckets(rows, ["prname"], "date_num", IMPUTED, BUCKET_DAYS)


def case_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(integrated_panel(spark, tables_dir)).rows
    return profile.correlation_matrix(rows, PREDICTORS + [TARGET])


def case_correlation_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_screen(case_correlation_matrix(spark, tables_dir), TARGET, 0.25, 0.95)


# ---------------------------------------------------------------- model


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """'test' for about 20% of rows, from a hash of (province, day) and the seed."""
    key = F.xxhash64(F.col("prname"), F.col("date_num").cast("long"), F.lit(int(seed)).cast("long"))
    u = F.pmod(key, F.lit(1 << 30)).cast("double") / float(1 << 30)
    return rows.withColumn("split", F.when(u < TEST_SHARE, "test").otherwise("train"))


def fit_model(rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Unpenalised least squares with an intercept (normal equations, solved
    from distributed Gram sums); returns the model and the test metrics."""
    split = split_rows(rows)
    assembler = VectorAssembler(inputCols=PREDICTORS, outputCol="features", handleInvalid="error")
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = Pipeline(stages=[assembler, lr]).fit(split.where(F.col("split") == "train").withColumn(
        TARGET, F.col(TARGET).cast("double")))
    scored = model.transform(split.where(F.col("split") == "test").withColumn(TARGET, F.col(TARGET).cast("double")))
    err = F.col(TARGET) - F.col("prediction")
    test_stats = scored.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("__sse"),
        (F.sum(F.col(TARGET) * F.col(TARGET)) - F.sum(TARGET) * F.sum(TARGET) / F.count(F.lit(1))).alias("__sst"),
    )
    counts = split.agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    metrics = with_scalars(counts, test_stats).select(
        "n_train", "n_test", "mae", "rmse", (F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("__sst"))).alias("r2")
    )
    return model, metrics


def regional_case_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean(integrated_panel(spark, tables_dir)).rows
    model, metrics = fit_model(rows)
    model.write().overwrite().save(fresh_folder(spark, "regional-model"))
    return metrics


def predict_next_day(model: PipelineModel, rows: DataFrame, scoring: DataFrame) -> DataFrame:
    """Score each province's newest row with the day index set to the
    greatest modelled day + 1; the other predictors keep their values."""
    nxt = rows.agg((F.max("date_num") + 1).cast("int").alias("__d"))
    s = with_scalars(scoring, nxt).withColumn("date_num", F.col("__d")).drop("__d")
    return model.transform(s).select("prname", "date_num", "prediction")


def next_day_case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean(integrated_panel(spark, tables_dir))
    model, _ = fit_model(c.rows)
    return predict_next_day(model, c.rows, c.scoring)


def least_squares(rows: DataFrame, predictors: list[str]) -> PipelineModel:
    """Least squares of new cases with an intercept and no penalty."""
    assembler = VectorAssembler(inputCols=predictors, outputCol="features", handleInvalid="error")
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, solver="normal", regParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(rows.withColumn(TARGET, F.col(TARGET).cast("double")))


def backtest(panel: DataFrame, rows: DataFrame) -> DataFrame:
    """Next-day predictions for the last fifth of the modelled days, by models
    of the days before it with and without weather, beside the cases that
    ``panel`` then reports. Both inputs should be stored; they are read often."""
    last = rows.agg((F.max("date_num") * 0.8).alias("__from"))
    dated = with_scalars(rows, last)
    train = cut_lineage(dated.where(F.col("date_num") < F.col("__from")).drop("__from"))
    tried = dated.where(F.col("date_num") >= F.col("__from")).drop("__from").withColumn("date_num", F.col("date_num") + 1)
    tried = tried.withColumn("date", F.date_add("date", 1))
    for name, predictors in (("prediction", PREDICTORS), ("prediction_no_weather", [p for p in PREDICTORS if p != "MaxTemp"])):
        scored = least_squares(train, predictors).transform(tried)
        tried = scored.withColumn("__p", F.col("prediction")).select(*tried.columns, F.col("__p").alias(f"__{name}"))
    found = tried.select("prname", "date", F.col("__prediction").alias("prediction"), F.col("__prediction_no_weather").alias("prediction_no_weather"))
    found = found.join(panel.select("prname", "date", F.col(TARGET).alias("actual")), ["prname", "date"])
    error = 100.0 * F.abs(F.col("actual") - F.col("prediction")) / F.col("actual")
    return found.select("prname", "date", "actual", "prediction", "prediction_no_weather", F.when(F.col("actual") > 0, error).alias("pct_error"))


def backtest_errors(found: DataFrame) -> DataFrame:
    """Each province's mean absolute error with and without weather."""
    errors = {n: F.avg(F.abs(F.col("actual") - F.col(p))) for n, p in (("mae", "prediction"), ("mae_no_weather", "prediction_no_weather"))}
    return found.groupBy("prname").agg(*[e.alias(n) for n, e in errors.items()])


def next_day_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backtest over the integrated panel. The errors by province are
    stored beside its rows."""
    panel = cut_lineage(integrated_panel(spark, tables_dir))
    folder = fresh_folder(spark, "case-backtest")
    backtest(panel, cut_lineage(clean(panel).rows)).write.parquet(f"{folder}/days")
    found = spark.read.parquet(f"{folder}/days")
    backtest_errors(found).write.parquet(f"{folder}/errors")
    return found


# ---------------------------------------------------------------- the stored job


class RegionalJob:
    """The whole regional job with every stage stored under ``folder``.

    A stage whose stored output is complete (its ``_SUCCESS`` marker exists)
    is read back instead of recomputed, so a rerun resumes from the last
    finished stage and gives the same rows as a run from the start.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str):
        self.spark, self.tables_dir, self.folder = spark, tables_dir, folder
        self._clean: CleanPanel | None = None

    def _stage(self, name: str, build, partition_by=()) -> DataFrame:
        return stored_once(self.spark, f"{self.folder}/{name}", build, partition_by)

    def rollup(self) -> DataFrame:
        self._stage(
            "weather_rollup",
            lambda: weather_rollup(self.spark, self.tables_dir).withColumn("year", F.year("Date")),
            ("year", "Province"),
        )
        return read_rollup(self.spark, f"{self.folder}/weather_rollup")

    def panel(self) -> DataFrame:
        return self._stage(
            "integrated_panel",
            lambda: integrate(cases(self.spark, self.tables_dir), population(self.spark, self.tables_dir), self.rollup()),
        )

    def cleaned(self) -> CleanPanel:
        def fresh() -> CleanPanel:
            self._clean = self._clean or clean(self.panel())
            return self._clean

        return CleanPanel(self._stage("model_rows", lambda: fresh().rows), self._stage("scoring_rows", lambda: fresh().scoring))

    def model(self) -> PipelineModel:
        path = f"{self.folder}/model"
        c = self.cleaned()
        if not path_exists(self.spark, f"{path}/metadata/_SUCCESS") or not path_exists(
            self.spark, f"{self.folder}/metrics/_SUCCESS"
        ):
            model, metrics = fit_model(c.rows)
            metrics.write.mode("overwrite").parquet(f"{self.folder}/metrics")
            model.write().overwrite().save(path)
        return PipelineModel.load(path)

    def metrics(self) -> DataFrame:
        self.model()
        return self.spark.read.parquet(f"{self.folder}/metrics")

    def predictions(self) -> DataFrame:
        c = self.cleaned()
        return self._stage("predictions", lambda: predict_next_day(self.model(), c.rows, c.scoring))


def regional_case_forecast_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    job = RegionalJob(spark, tables_dir, folder or fresh_folder(spark, "regional-job"))
    return job.predictions()
