"""Regional queries against their DuckDB reference SQL."""

import os

import pytest
from compare import assert_same_rows

from panelforge.plans import regional, regional_sql as q

CASES = [
    ("case_reports_ingest", q.CASE_REPORTS_INGEST),
    ("case_date_coverage", q.CASE_DATE_COVERAGE),
    ("station_province_pairing", q.STATION_PROVINCE_PAIRING),
    ("stations_by_province", q.STATIONS_BY_PROVINCE),
    ("weather_station_coverage", q.WEATHER_STATION_COVERAGE),
    ("weather_station_rollup", q.WEATHER_STATION_ROLLUP),
    ("weather_incremental_refresh", q.WEATHER_INCREMENTAL_REFRESH),
    ("weekly_regional_report", q.WEEKLY_REGIONAL_REPORT),
    ("weather_gap_filling", q.WEATHER_GAP_FILLING),
    ("temperature_case_correlation", q.TEMPERATURE_CASE_CORRELATION),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, folder):
    tdir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(regional, name)(spark, tdir), sql, tdir, digits=6)
