"""Round trips through storage: CSV with awkward names, partitioned roll-up
refreshes, and the resumable regional job."""

import os

import pytest
from pyspark.sql import functions as F

from panelforge.operators.encode import fit_standardizer, standardize
from panelforge.plans import passengers, regional
from panelforge.sources import csv_io
from panelforge.sources.manifest import pair_by_rank
from panelforge.sources.storage import cut_lineage, fresh_folder
from panelforge.sources.tables import PASSENGER_SCHEMA


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=_key) == sorted(map(tuple, b.collect()), key=_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_round_trip_is_exact(spark, folder):
    tdir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    back = passengers.passengers_csv_roundtrip(spark, tdir)
    assert back.schema == PASSENGER_SCHEMA
    assert _same(back, passengers.passengers(spark, tdir))


def test_csv_keeps_quotes_commas_empty_text_and_nulls(spark):
    # Made-up names that stress quoting.
    rows = [(1, 'Smith, Mr. John ""Jack"" (Jones)', "", None), (2, 'O"Brien, Mrs. A, B', "x", 1.5)]
    df = spark.createDataFrame(rows, "id long, name string, note string, v double")
    path = fresh_folder(spark, "csv-test")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    got = sorted(map(tuple, back.collect()))
    assert got[0][1] == rows[0][1] and got[1][1] == rows[1][1]
    assert got[0][3] is None and got[1][3] == 1.5


def test_csv_keeps_spaces_line_breaks_and_empty_text(spark):
    # Made-up names.
    rows = [(1, " Poe, Mr. A ", "", 1.0), (2, "Roe,\nMrs. B", None, None), (3, None, " ", 2.0)]
    df = spark.createDataFrame(rows, "id long, name string, note string, v double")
    path = fresh_folder(spark, "csv-test")
    csv_io.write_csv(df, path)
    assert sorted(map(tuple, csv_io.read_csv(spark, path, df.schema).collect())) == rows


def test_name_lists_of_different_length_are_an_error(spark):
    names = lambda *n: spark.createDataFrame([(x,) for x in n], "name string")
    for column in ("a", "b"):
        with pytest.raises(Exception, match="differ in length"):
            pair_by_rank(names("x", "y"), names("X", "Y", "Z"), "a", "b").select(column).collect()


def test_standardizing_accepts_dots_in_column_names(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], ["Title_J."])
    assert sorted(r[0] for r in standardize(df, fit_standardizer(df, ["Title_J."]), ["Title_J."]).collect()) == [-1.0, 1.0]


def test_refresh_replaces_only_flagged_years(spark, sf001):
    folder = fresh_folder(spark, "refresh-test")
    full = regional.refresh_rollup(spark, sf001, folder, [2020, 2021])
    expected = regional.weather_rollup(spark, sf001)
    assert _same(full, expected)
    # Tamper with 2020 as if an older roll-up were stored, and add a stale 2021 province.
    y2020 = spark.read.parquet(f"{folder}/year=2020")
    tampered = y2020.withColumn("MaxTemp", F.lit(999.0)).withColumn("year", F.lit(2020))
    stale = y2020.limit(3).withColumn("year", F.lit(2021)).withColumn("Province", F.lit("Nowhere"))
    from panelforge.sources.refresh import overwrite_years

    staged = cut_lineage(tampered.unionByName(stale))
    overwrite_years(spark, staged, folder, [2020, 2021], regional.ROLLUP_SCHEMA)
    # Refreshing 2021 only: 2020 keeps the stored (tampered) rows, 2021 is rebuilt and the stale province is gone.
    out = regional.refresh_rollup(spark, sf001, folder, [2021])
    rows_2020 = out.where(F.year("Date") == 2020)
    assert rows_2020.where(F.col("MaxTemp") != 999.0).count() == 0
    assert out.where(F.col("Province") == "Nowhere").count() == 0
    assert _same(out.where(F.year("Date") == 2021), expected.where(F.year("Date") == 2021))
    # Running the same refresh again changes nothing.
    before = sorted(map(tuple, out.collect()), key=str)
    again = regional.refresh_rollup(spark, sf001, folder, [2021])
    assert sorted(map(tuple, again.collect()), key=str) == before


def test_a_stopped_refresh_leaves_the_old_year_whole(spark, sf001):
    folder = fresh_folder(spark, "stopped-refresh-test")
    before = sorted(map(tuple, regional.refresh_rollup(spark, sf001, folder, [2020, 2021]).collect()), key=str)
    from panelforge.sources.refresh import overwrite_years

    rows = regional.read_rollup(spark, folder).withColumn("year", F.year("Date"))
    # Made up for the test: a row in the middle of the year stops the job.
    stops = rows.withColumn("MaxTemp", F.when(F.dayofyear("Date") == 30, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("MaxTemp")))
    with pytest.raises(Exception, match="stopped"):
        overwrite_years(spark, stops, folder, [2021], regional.ROLLUP_SCHEMA)
    assert sorted(map(tuple, regional.read_rollup(spark, folder).collect()), key=str) == before


def test_refresh_reads_only_flagged_years(spark, sf001):
    plan = regional.weather_rollup(spark, sf001, [2021])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(year,2021)" in plan or "In(year, [2021])" in plan


def test_regional_job_resumes_from_stored_stages(spark, sf001):
    folder = fresh_folder(spark, "regional-job-test")
    first = regional.regional_case_forecast_job(spark, sf001, folder)
    rows1 = sorted(map(tuple, first.collect()))
    # A rerun over the same folder reads every stored stage back.
    rows2 = sorted(map(tuple, regional.regional_case_forecast_job(spark, sf001, folder).collect()))
    assert rows1 == rows2 and len(rows1) == 3
    metrics = regional.RegionalJob(spark, sf001, folder).metrics().first()
    assert metrics["n_train"] + metrics["n_test"] > 0
