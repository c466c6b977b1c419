"""Demand queries against their DuckDB reference SQL, on the sf0.01 tables and
on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest
from compare import assert_same_rows

from panelforge.plans import demand, demand_sql

CASES = [
    ("demand_panel_dedupe", demand_sql.DEMAND_PANEL),
    ("demand_duplicate_audit", demand_sql.DEMAND_DUPLICATE_AUDIT),
    ("demand_null_audit", demand_sql.DEMAND_NULL_AUDIT),
    ("demand_series_coverage", demand_sql.DEMAND_SERIES_COVERAGE),
    ("demand_distinct_counts", demand_sql.DEMAND_DISTINCT_COUNTS),
    ("demand_daily_totals", demand_sql.DEMAND_DAILY_TOTALS),
    ("store_daily_series", demand_sql.STORE_DAILY_SERIES),
    ("yearly_mean_daily_sales", demand_sql.YEARLY_MEAN_DAILY_SALES),
    ("series_resample_daily", demand_sql.SERIES_RESAMPLE_DAILY),
    ("demand_calendar_features", demand_sql.DEMAND_CALENDAR_FEATURES),
    ("series_lag_features", demand_sql.SERIES_LAG_FEATURES),
    ("series_rolling_stats", demand_sql.SERIES_ROLLING_STATS),
    ("series_differences", demand_sql.SERIES_DIFFERENCES),
    ("demand_temporal_split", demand_sql.DEMAND_TEMPORAL_SPLIT),
    ("series_forecast_horizon", demand_sql.SERIES_FORECAST_HORIZON),
    ("store_box_stats", demand_sql.STORE_BOX_STATS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(demand, name)(spark, sf001), sql, sf001, digits=5)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(demand, name)(spark, odd), sql, odd, digits=5)
