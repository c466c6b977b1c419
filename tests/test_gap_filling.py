from __future__ import annotations

import time

import numpy as np

from panelforge.operators import gap_filling


def test_nearest_station_equals_brute_force():
    pick = np.random.default_rng(5)
    lat, lon = pick.uniform(44, 60, 900).round(1), pick.uniform(-130, -60, 900).round(1)
    lat[:300], lon[:300] = lat[300:600], lon[300:600]  # several stations in one place
    has = pick.random(900) < 0.4
    wanted, donors = np.flatnonzero(~has), np.flatnonzero(has)
    found = gap_filling.nearest(gap_filling.on_sphere(lat, lon), wanted, donors)
    a, b = np.radians(lat), np.radians(lon)
    for i, got in zip(wanted, found):
        h = np.sin((a[donors] - a[i]) / 2) ** 2 + np.cos(a[i]) * np.cos(a[donors]) * np.sin((b[donors] - b[i]) / 2) ** 2
        assert got == donors[np.round(2 * gap_filling.EARTH_METRES * np.arcsin(np.sqrt(h))).argmin()]


def test_large_province_is_filled_in_time(spark):
    n = 12_000
    stations = spark.range(n).selectExpr("id station_id", "'A' province", "45 + (id * 7919 % 10007) / 1000 latitude", "-90 + (id * 104729 % 20011) / 1000 longitude")
    readings = spark.range(n).selectExpr("id station_id", "date '2021-01-01' date", "if(id % 2 = 0, double(id), null) a", "if(id % 3 = 0, double(id), null) b")
    start = time.monotonic()
    rows = gap_filling.fill_from_nearest(readings, stations, ["a", "b"]).selectExpr("count(a)", "count(b)", "sum(size(filled))").first()
    assert tuple(rows) == (n, n, n // 2 + n * 2 // 3)
    assert time.monotonic() - start < 20  # comparing all pairs takes minutes
