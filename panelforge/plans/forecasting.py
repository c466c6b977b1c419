"""Diagnostics and forecasts of every store-item demand series.

All queries start from the gap-free daily series (``plans.demand``), which is
hash-partitioned by (store, item) once; windows and per-series kernels reuse
that partitioning. Training ends on 2017-09-30 and the forecasts cover the
last quarter of 2017, which is then scored against the actual daily sales.
Each query function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.models import forecast, pooled, seasonal_arima, series_batches, similar, timeseries
from panelforge.operators import windows
from panelforge.plans.demand import CUTOFF, FORECAST_END, HORIZON, SERIES, daily_series, demand_daily_totals
from panelforge.sources.storage import cut_lineage, fresh_folder, stored_once

SEASON = 365
ACF_LAGS = 40
SARIMA_ORDER = (6, 1, 0)
SARIMA_SEASONAL = (3, 1, 0, 7)
# Weekly autoregressive orders that are compared; the longer one forecasts the
# coming quarter.
SEASONAL_ORDERS = (3, 6)
SIMILAR_ITEMS, SIMILAR_DAYS = 5, 365
QUARTER_ENDS = ["2015-12-31", "2016-03-31", "2016-06-30", "2016-09-30", "2016-12-31", "2017-03-31", "2017-06-30", "2017-09-30"]


def series_acf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.acf(daily_series(spark, tables_dir), SERIES, "date", "sales", ACF_LAGS)


def series_pacf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.pacf(series_acf(spark, tables_dir), SERIES)


def series_adf_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.adf(daily_series(spark, tables_dir), SERIES, "date", "sales")


def series_seasonal_decompose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.seasonal_decompose(daily_series(spark, tables_dir), SERIES, "date", "sales", SEASON)


def recursive_regression_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.recursive_regression(daily_series(spark, tables_dir), SERIES, "date", "sales", CUTOFF, FORECAST_END)


def two_pass_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.two_pass(daily_series(spark, tables_dir), SERIES, "date", "sales", CUTOFF, FORECAST_END)


def holt_winters_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.holt_winters(daily_series(spark, tables_dir), SERIES, "date", "sales", CUTOFF, FORECAST_END, SEASON)


def sarima_fit(spark: SparkSession, tables_dir: str, series: DataFrame | None = None) -> DataFrame:
    s = daily_series(spark, tables_dir) if series is None else series
    return forecast.sarima(s, SERIES, "date", "sales", CUTOFF, FORECAST_END, SARIMA_ORDER, SARIMA_SEASONAL)


def sarima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sarima_fit(spark, tables_dir)


def sarima_residual_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Five diagnostics read the residuals, so the models are fitted once and stored.
    fit = cut_lineage(sarima_fit(spark, tables_dir).where(F.col("step").isNull()))
    return timeseries.residual_diagnostics(fit, SERIES, "date", "residual", ACF_LAGS)


def seasonal_order_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series fitted with both weekly seasonal orders, their residuals and
    their forecast errors over the last quarter of 2017."""
    orders = {P: forecast.sarima_order(SARIMA_ORDER, (P, 1, 0, 7)) for P in SEASONAL_ORDERS}
    return forecast.compare_orders(daily_series(spark, tables_dir), SERIES, "date", "sales", CUTOFF, orders)


def next_quarter_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales from January to March 2018 of every series, every store and
    overall, by seasonal ARIMA on all days up to the end of 2017. A series that
    ended earlier counts as selling nothing since."""
    order = forecast.sarima_order(SARIMA_ORDER, (SEASONAL_ORDERS[-1], 1, 0, 7))
    steps = (dt.date.fromisoformat(HORIZON[1]) - dt.date.fromisoformat(FORECAST_END)).days
    rows = series_batches.continued(series_batches.as_rows(daily_series(spark, tables_dir), SERIES, "date", "sales"), FORECAST_END)

    def fit(series, starts):
        return {"forecast": [f.forecast for f in seasonal_arima.fit_series(series, order, steps)]}

    fitted = series_batches.map_series(rows, SERIES, fit, "forecast array<double>")
    return forecast.at_all_levels(forecast.forecast_days(fitted, SERIES, FORECAST_END))


def quarterly_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recursive regression fitted at eight past quarter ends and scored on
    the quarter after each, next to repeating the sales of 364 days earlier."""
    return forecast.backtest(daily_series(spark, tables_dir), SERIES, "date", "sales", QUARTER_ENDS, FORECAST_END)


def quarterly_backtest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall error of the quarterly forecasts, and of repeating last year's
    sales, at each quarter end, over the series that have both."""
    rows = quarterly_forecast_backtest(spark, tables_dir).where("naive_mae is not null")
    error = lambda c: F.sum(F.col(c) * F.col("n")) / F.sum("n")
    return rows.groupBy("origin").agg(F.count(F.lit(1)).alias("n_series"), error("mae").alias("mae"), error("naive_mae").alias("naive_mae"))


def pooled_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales of every series in the last quarter of 2017 by one model that is
    trained on all series together. A series that ended earlier counts as selling
    nothing since."""
    rows = series_batches.continued(series_batches.as_rows(daily_series(spark, tables_dir), SERIES, "date", "sales"), FORECAST_END)
    horizon = (dt.date.fromisoformat(FORECAST_END) - dt.date.fromisoformat(CUTOFF)).days
    return pooled.pooled_forecast(series_batches.as_days(rows, SERIES, "date", "sales"), SERIES, "date", "sales", CUTOFF, horizon)


def similar_selling_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five items whose sales move most closely with each item's own: by the
    correlation of their changes from one week to the next, over a year of common
    days at least."""
    totals = demand_daily_totals(spark, tables_dir).where("level = 'item'").select("item", "date", "sales")
    daily = windows.resample_daily(totals, ["item"], "date", "sales")
    changes = similar.weekly_changes(series_batches.as_rows(daily, ["item"], "date", "sales"))
    found = similar.closest(cut_lineage(changes), "item", SIMILAR_ITEMS, SIMILAR_DAYS)
    return found.select("item", "rank", F.col("other").alias("other_item"), "n_days", "r")


def store_sarima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal ARIMA fitted to each store's gap-free daily totals (all its
    items summed), forecast over the last quarter of 2017, with the store
    forecasts added up to an overall forecast per day. Rows: level 'store'
    or 'total', store (NULL for the total), date, step, forecast."""
    from panelforge.plans.demand import dedupe_panel, raw_demand

    panel = dedupe_panel(raw_demand(spark, tables_dir))
    per_store = panel.groupBy("store", "date").agg(F.sum(F.coalesce(F.col("sales"), F.lit(0)).cast("long")).alias("sales"))
    series = windows.resample_daily(windows.cluster_by_series(per_store, ["store"]), ["store"], "date", "sales")
    fit = forecast.sarima(series, ["store"], "date", "sales", CUTOFF, FORECAST_END, SARIMA_ORDER, SARIMA_SEASONAL)
    stores = cut_lineage(fit.where(F.col("step").isNotNull()).select("store", "date", "step", "forecast"))
    totals = forecast.bottom_up(stores.withColumn("item", F.lit(0)), "store", "date", "forecast", ["store", "item"])
    steps = stores.select("date", "step").distinct()
    return totals.join(steps, "date").select("level", "store", "date", "step", "forecast")


def bottom_up_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.bottom_up(cut_lineage(recursive_regression_forecast(spark, tables_dir)))


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = daily_series(spark, tables_dir)
    fc = forecast.recursive_regression(s, SERIES, "date", "sales", CUTOFF, FORECAST_END)
    return forecast.forecast_errors(fc, s.where(F.col("date") > CUTOFF), SERIES)


def forecast_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.scorecard(forecast_errors(spark, tables_dir), "store")


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive regression, its two-pass rewrite, Holt–Winters and seasonal
    ARIMA, scored and ranked per store and overall. The daily series feeds
    five consumers, so it is checkpointed once (keeping its partitioning by
    series) instead of being rebuilt from the raw rows for each."""
    s = cut_lineage(daily_series(spark, tables_dir))
    models = {
        "recursive_regression": forecast.recursive_regression(s, SERIES, "date", "sales", CUTOFF, FORECAST_END),
        "two_pass": forecast.two_pass(s, SERIES, "date", "sales", CUTOFF, FORECAST_END),
        "holt_winters": forecast.holt_winters(s, SERIES, "date", "sales", CUTOFF, FORECAST_END, SEASON),
        "sarima": sarima_fit(spark, tables_dir, s).where(F.col("step").isNotNull()),
    }
    return forecast.leaderboard(models, s.where(F.col("date") > CUTOFF), SERIES, "store")


def demand_forecast_leaderboard(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The whole demand job: daily series, the forecasts of four models, bottom-up
    totals and the ranked leaderboard. Each is stored below ``folder`` as soon as
    it is complete, and a job run again with the same folder goes on from there."""
    folder = folder or fresh_folder(spark, "demand-job")
    stored = lambda name, make: stored_once(spark, f"{folder}/{name}", make)
    s = windows.cluster_by_series(stored("daily_series", lambda: daily_series(spark, tables_dir)), SERIES)
    span = (SERIES, "date", "sales", CUTOFF, FORECAST_END)
    fits = {
        "recursive_regression": lambda: forecast.recursive_regression(s, *span),
        "two_pass": lambda: forecast.two_pass(s, *span),
        "holt_winters": lambda: forecast.holt_winters(s, *span, SEASON),
        "sarima": lambda: sarima_fit(spark, tables_dir, s).where(F.col("step").isNotNull()),
    }
    models = {name: stored(f"forecast/{name}", lambda fit=fit: fit().select(*SERIES, "date", "step", "forecast")) for name, fit in fits.items()}
    stored("bottom_up", lambda: forecast.bottom_up(models["recursive_regression"]))
    return stored("leaderboard", lambda: forecast.leaderboard(models, s.where(F.col("date") > CUTOFF), SERIES, "store"))
