"""Passenger queries against their DuckDB reference SQL, on the sf0.01 tables
and on the odd tables."""

import pytest
from compare import assert_same_rows

from panelforge.plans import passengers, passengers_sql as q

CASES = [
    ("passenger_bands", q.PASSENGER_BANDS),
    ("passenger_titles", q.PASSENGER_TITLES),
    ("impute_embarked_mode", q.IMPUTE_EMBARKED_MODE),
    ("impute_age_band_by_title", q.IMPUTE_AGE_BAND_BY_TITLE),
    ("impute_age_by_band_mean", q.IMPUTE_AGE_BY_BAND_MEAN),
    ("deck_donor_imputation", q.DECK_DONOR_IMPUTATION),
    ("passenger_null_audit", q.PASSENGER_NULL_AUDIT_FULL),
    ("passenger_numeric_summary", q.PASSENGER_NUMERIC_SUMMARY),
    ("passenger_categorical_summary", q.PASSENGER_CATEGORICAL_SUMMARY),
    ("passenger_histograms", q.PASSENGER_HISTOGRAMS),
    ("passenger_value_counts", q.PASSENGER_VALUE_COUNTS),
    ("survival_breakdown", q.SURVIVAL_BREAKDOWN),
    ("survival_rate_by_group", q.SURVIVAL_RATE_BY_GROUP),
    ("survival_pivot_by_sex", q.SURVIVAL_PIVOT_BY_SEX),
    ("survival_pivot_two_level", q.SURVIVAL_PIVOT_TWO_LEVEL),
    ("deck_class_crosstab", q.DECK_CLASS_CROSSTAB),
    ("age_density_by_group", q.AGE_DENSITY_BY_GROUP),
    ("passenger_correlation_matrix", q.PASSENGER_CORRELATION_MATRIX),
    ("sex_rule_baseline", q.SEX_RULE_BASELINE),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sql, folder):
    import os

    tdir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(getattr(passengers, name)(spark, tdir), sql, tdir, digits=6)
