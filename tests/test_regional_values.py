"""Values of the regional backtest and of the collected weather files."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.plans import regional, weather_files
from panelforge.sources.csv_io import write_csv
from panelforge.sources.storage import cut_lineage, fresh_folder
from panelforge.sources.tables import WEATHER, read_table


def test_backtest_equals_least_squares_by_hand(spark, sf001):
    panel = cut_lineage(regional.integrated_panel(spark, sf001))
    rows = cut_lineage(regional.clean(panel).rows)
    found = regional.backtest(panel, rows).toPandas().set_index(["prname", "date"]).sort_index()
    known, cases = rows.toPandas(), panel.select("prname", "date", "numtoday").toPandas().set_index(["prname", "date"])["numtoday"]
    start = 0.8 * known["date_num"].max()
    train, tried = known[known["date_num"] < start], known[known["date_num"] >= start].copy()
    tried["date_num"] += 1
    tried["date"] = [d + np.timedelta64(1, "D").astype("timedelta64[D]").item() for d in tried["date"]]
    tried = tried[[k in cases.index for k in zip(tried["prname"], tried["date"])]].set_index(["prname", "date"]).sort_index()
    assert list(found.index) == list(tried.index) and len(found) > 0
    for column, names in (("prediction", regional.PREDICTORS), ("prediction_no_weather", regional.PREDICTORS[:-1])):
        with_one = lambda d: np.column_stack([np.ones(len(d)), d[names].to_numpy(float)])
        beta = np.linalg.lstsq(with_one(train), train["numtoday"].to_numpy(float), rcond=None)[0]
        assert found[column].to_numpy() == pytest.approx(with_one(tried) @ beta, rel=1e-4, abs=1e-3)
    assert list(found["actual"]) == list(cases.loc[found.index])


def test_collected_files_equal_the_rollup_and_missing_ones_are_listed(spark, sf001):
    raw, out = fresh_folder(spark, "raw-files"), fresh_folder(spark, "export")
    readings = read_table(spark, sf001, WEATHER).select(*weather_files.READING_SCHEMA.names)
    stations = regional.station_provinces(spark, sf001)
    one = readings.join(stations, "station_id").agg(F.min("station_id")).first()[0]
    kept = readings.where(~((F.col("station_id") == one) & (F.col("year") == 2020)))
    write_csv(kept.repartition("station_id", "year"), raw, partition_by=["station_id", "year"])
    expected = regional.rollup_readings(regional.station_readings(kept, stations))
    for _ in range(2):  # running again doubles nothing
        found = weather_files.collect_weather_files(spark, stations, raw, out)
        rows = [sorted(([str(v) if i < 2 else v for i, v in enumerate(r)] for r in d.collect()), key=lambda r: r[:2]) for d in (found, expected)]
        assert len(rows[0]) == len(rows[1])
        for a, b in zip(*rows):
            assert a[:2] == b[:2] and [x is None for x in a] == [x is None for x in b]
            assert [x for x in a[2:] if x is not None] == pytest.approx([x for x in b[2:] if x is not None])
    missing = {(r["station_id"], r["year"]) for r in spark.read.option("header", "true").csv(f"{out}/missing").collect()}
    assert (str(one), "2020") in missing and (str(one), "2021") not in missing
