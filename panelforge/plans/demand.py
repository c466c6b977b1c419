"""Store × item daily demand: panel cleaning, audits, daily series and their
features. Every function takes ``(spark, tables_dir)`` and reads
``store_item_demand`` from that folder.

Raw rows repeat, and some are restated with another figure, so the *demand
panel* keeps one row per (date, store, item) with the greatest non-null
sales. The *daily series* makes each store-item series gap-free, a missing
day or NULL counting as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.scalars import calendar_columns
from panelforge.operators import profile, windows
from panelforge.sources.tables import DEMAND, read_table

KEYS = ["date", "store", "item"]
SERIES = ["store", "item"]
# Training ends on this day; forecasts cover the rest of 2017.
CUTOFF = "2017-09-30"
FORECAST_END = "2017-12-31"
# Future days appended for scoring.
HORIZON = ("2018-01-01", "2018-03-31")


def raw_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DEMAND)


def dedupe_panel(raw: DataFrame) -> DataFrame:
    """One row per (date, store, item): the greatest non-null sales, NULL when
    all are NULL. Partial aggregation collapses repeats before the shuffle."""
    return raw.groupBy(*KEYS).agg(F.max("sales").alias("sales")).select(*KEYS, "sales")


def series_panel(raw: DataFrame) -> DataFrame:
    """The demand panel, hash-partitioned by series (store, item) so that the
    dedupe, gap filling and every per-series window share one exchange."""
    clustered = windows.cluster_by_series(raw.select(*KEYS, "sales"), SERIES)
    return clustered.groupBy(*SERIES, "date").agg(F.max("sales").alias("sales"))


def daily_series_of(raw: DataFrame) -> DataFrame:
    """Gap-free daily series per (store, item) from raw demand rows."""
    s = windows.resample_daily(series_panel(raw), SERIES, "date", "sales")
    return s.select("store", "item", "date", F.col("sales").cast("long").alias("sales"))


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_series_of(raw_demand(spark, tables_dir))


def demand_panel_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_panel(raw_demand(spark, tables_dir))


def demand_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_audit(raw_demand(spark, tables_dir), KEYS, "sales")


def demand_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_audit(raw_demand(spark, tables_dir), ["date", "store", "item", "sales"])


def demand_series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = series_panel(raw_demand(spark, tables_dir))
    out = panel.groupBy(*SERIES).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("sales").cast("long").alias("total_sales"),
    )
    span = F.datediff("last_date", "first_date")
    return out.select(
        *SERIES,
        "first_date",
        "last_date",
        span.cast("int").alias("span_days"),
        "n_days",
        (span + 1 - F.col("n_days")).cast("long").alias("missing_days"),
        F.coalesce(F.col("total_sales"), F.lit(0)).cast("long").alias("total_sales"),
    )


def demand_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over the raw table. Keys are collapsed once (partial aggregation
    with row counts); the smaller distinct counts then run over distinct keys."""
    keys = raw_demand(spark, tables_dir).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__n"))
    return keys.agg(
        F.sum("__n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_distinct("store").alias("n_stores"),
        F.count_distinct("item").alias("n_items"),
        F.count_distinct("store", "item").alias("n_series"),
        F.count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def daily_totals(panel: DataFrame) -> DataFrame:
    """Daily sums overall, by store and by item from one scan, as grouping
    sets. ``level`` names the grouping; NULL sales count as 0."""
    s = F.coalesce(F.col("sales"), F.lit(0)).cast("long")
    agg = panel.groupingSets([["date"], ["date", "store"], ["date", "item"]], "date", "store", "item").agg(
        F.sum(s).alias("sales"), F.grouping_id().alias("__g")
    )
    # grouping_id bits follow the grouping columns (date, store, item).
    level = F.when(F.col("__g") == 3, "total").when(F.col("__g") == 1, "store").otherwise("item")
    return agg.select(level.alias("level"), "store", "item", "date", F.col("sales").cast("long").alias("sales"))


def demand_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_totals(dedupe_panel(raw_demand(spark, tables_dir)))


def store_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = dedupe_panel(raw_demand(spark, tables_dir))
    per_store = panel.groupBy("store", "date").agg(
        F.sum(F.coalesce(F.col("sales"), F.lit(0)).cast("long")).alias("sales")
    )
    s = windows.resample_daily(per_store, ["store"], "date", "sales")
    w = Window.partitionBy("store").orderBy("date")
    s = s.withColumn("sales_lag7", F.lag("sales", 7).over(w))
    s = windows.trailing_stats(s, ["store"], "date", "sales", 7, stats=("mean",))
    return s.select("store", "date", "sales", "sales_lag7", F.col("mean_7").alias("mean7"))


def yearly_mean_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = daily_totals(dedupe_panel(raw_demand(spark, tables_dir))).where(F.col("level") != "total")
    return totals.groupBy("level", "store", "item", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("sales").alias("mean_daily_sales")
    )


def series_resample_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_series(spark, tables_dir)


def demand_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = dedupe_panel(raw_demand(spark, tables_dir))
    return panel.withColumns(calendar_columns("date"))


def series_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.lag_features(daily_series(spark, tables_dir), SERIES, "date", "sales", range(1, 8))


def series_rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = daily_series(spark, tables_dir)
    s = windows.trailing_stats(s, SERIES, "date", "sales", 7, stats=("mean", "max", "min", "std"))
    s = windows.trailing_stats(s, SERIES, "date", "sales", 365, stats=("mean", "std"))
    return s.select(*SERIES, "date", "sales", "mean_7", "max_7", "min_7", "std_7", "mean_365", "std_365")


def series_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.difference(daily_series(spark, tables_dir), SERIES, "date", "sales", (1, 7))


def demand_temporal_split(spark: SparkSession, tables_dir: str, overlap: bool = False) -> DataFrame:
    return windows.temporal_split(daily_series(spark, tables_dir), "date", CUTOFF, overlap=overlap)


def series_forecast_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.extend_horizon(daily_series(spark, tables_dir), SERIES, "date", "sales", *HORIZON)


def store_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(dedupe_panel(raw_demand(spark, tables_dir)), "store", "sales")


def demand_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_quantiles(
        dedupe_panel(raw_demand(spark, tables_dir)), "store", "sales", [0.01, 0.25, 0.5, 0.75, 0.99]
    )
