"""Refreshes that switch versions at once, files read by manifest, and one rule for
the years of both roll-ups. All readings are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators.profile import histogram
from panelforge.plans import regional, weather_files
from panelforge.sources import refresh
from panelforge.sources.csv_io import write_csv
from panelforge.sources.storage import fresh_folder
from panelforge.streaming import weather_rollup

SCHEMA = T.StructType([T.StructField("Province", T.StringType()), T.StructField("Date", T.DateType()), T.StructField("Value", T.DoubleType())])


def table(spark, value: float, *names: str):
    rows = [(n, dt.date(y, 3, 1), value, y) for n in names for y in (2020, 2021)]
    return spark.createDataFrame(rows, "Province string, Date date, Value double, year int")


def stored(spark, folder: str) -> set:
    return {(r["Province"], r["Date"].year, r["Value"]) for r in refresh.read_years(spark, folder, SCHEMA).collect()}


def test_a_stop_at_any_step_leaves_one_version(spark, monkeypatch):
    folder = fresh_folder(spark, "versions-test")
    assert stored(spark, folder) == set()
    # A table in its plain layout, as another job wrote it.
    table(spark, 1.0, "A", "B c").write.partitionBy("year", "Province").parquet(folder)
    old = {(p, y, 1.0) for p in ("A", "B c") for y in (2020, 2021)}
    assert stored(spark, folder) == old

    # Stopped after the new rows of no, one or both years were looked up.
    whole = refresh.path_exists
    for step in range(5):
        calls = []

        def stop(*args, calls=calls, step=step):
            calls.append(args)
            if len(calls) > step:
                raise KeyboardInterrupt
            return whole(*args)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(refresh, "path_exists", stop)
            refresh.overwrite_years(spark, table(spark, 2.0, "A"), folder, [2020, 2021], SCHEMA)
            raise KeyboardInterrupt  # stopped after the switch
        seen = stored(spark, folder)
        assert seen in (old, {("A", 2020, 2.0), ("A", 2021, 2.0)})
    assert seen == {("A", 2020, 2.0), ("A", 2021, 2.0)}

    refresh.overwrite_years(spark, table(spark, 3.0, "C"), folder, [2021], SCHEMA)
    assert stored(spark, folder) == {("A", 2020, 2.0), ("C", 2021, 3.0)}
    refresh.overwrite_years(spark, table(spark, 3.0, "C").limit(0), folder, [2020], SCHEMA)
    assert stored(spark, folder) == {("C", 2021, 3.0)}


def readings(spark, rows):
    fields = weather_files.READING_SCHEMA
    made = [[d, int(d[5:7]), int(d[8:])] + ["7" if f.dataType == T.StringType() else v for f in fields.fields[3:-2]] + [s, int(d[:4])] for s, d, v in rows]
    return spark.createDataFrame(made, fields)


def test_only_wanted_files_are_read_and_absent_ones_reported(spark, tmp_path):
    raw = str(tmp_path / "raw files")
    rows = readings(spark, [(1, "2020-01-05", 1.0), (2, "2020-01-05", 3.0), (1, "2021-01-05", 5.0)])
    write_csv(rows.repartition("station_id", "year"), raw, partition_by=["station_id", "year"])
    names = ",".join(f.name for f in weather_files.READING_SCHEMA.fields[:-2])
    # Made up for the test: a damaged file of a station nobody wants, and one that holds no reading.
    for where, text in (("station_id=9/year=2020", 'x,y\n"broken'), ("station_id=2/year=2021", names + "\n")):
        file = tmp_path / "raw files" / where / "part.csv"
        file.parent.mkdir(parents=True)
        file.write_text(text)
    stations = spark.createDataFrame([(1, "North"), (2, "North"), (3, "South")], "station_id long, Province string")
    out = str(tmp_path / "out")
    got = weather_files.collect_weather_files(spark, stations, raw, out).select("Province", F.col("Date").cast("string"), "MeanTemp").collect()
    assert sorted(map(tuple, got)) == [("North", "2020-01-05", 2.0), ("North", "2021-01-05", 5.0)]
    missing = spark.read.option("header", "true").csv(f"{out}/missing").collect()
    assert sorted((r["station_id"], r["year"]) for r in missing) == [("3", "2020"), ("3", "2021")]


def test_stream_and_batch_keep_the_same_years(spark, tmp_path):
    rows = readings(spark, [(1, "2019-12-31", 9.0), (1, "2020-01-01", 1.0), (2, "2020-01-01", 2.0), (1, "2021-03-08", 9.0)])
    stations = spark.createDataFrame([(1, "North"), (2, "North")], "station_id long, Province string")
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    rows.write.parquet(source)
    measures = regional.WEATHER_MEASURES
    weather_rollup.weather_rollup_stream(spark, source, rows.schema, stations, measures, regional.YEARS, regional.AS_OF, sink, str(tmp_path / "state")).awaitTermination()
    streamed = weather_rollup.read_means(spark, sink, [n for _, n in measures]).collect()
    batch = regional.rollup_readings(regional.station_readings(rows, stations)).collect()
    assert list(map(tuple, streamed)) == list(map(tuple, batch)) and len(batch) == 1


def test_bins_hold_values_between_their_edges(spark):
    values = [2.0, 74.0, 9.2, 16.4, 73.99] + [2 + 7.2 * k for k in range(11)]
    found = histogram(spark.createDataFrame([(v,) for v in values], "v double"), ["v"], 10).collect()
    for r in found:
        last = r["bin"] == 10
        w = (74.0 - 2.0) / 10
        lo, hi = 2.0 + (r["bin"] - 1) * w, 2.0 + r["bin"] * w
        assert r["n"] == sum(lo <= v < hi or (last and v >= hi) for v in values)


@pytest.mark.parametrize("bins", [3, 7])
def test_bins_hold_every_value_once(spark, bins):
    values = [0.1 * k for k in range(100)]
    found = histogram(spark.createDataFrame([(v,) for v in values], "v double"), ["v"], bins).collect()
    assert sum(r["n"] for r in found) == 100
