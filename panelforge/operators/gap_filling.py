"""Filling missing station readings from the nearest station that has them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.session import ship_package

EARTH_METRES = 6_371_000.0
# Stations that are searched for together, and slack for rounded distances.
NEIGHBOURS = 64
SLACK = 2 / EARTH_METRES


def on_sphere(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Points of the unit sphere, one row each."""
    lat, lon = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight distance of each point of ``a`` from each of ``b``."""
    return np.sqrt(sum((a[:, i, None] - b[None, :, i]) ** 2 for i in range(3)))


def _close_together(points: np.ndarray, which: np.ndarray) -> Iterator[np.ndarray]:
    """``which`` in groups of up to ``NEIGHBOURS`` points near each other."""
    if len(which) <= NEIGHBOURS:
        yield which
        return
    own = points[which]
    order = np.argsort(own[:, np.ptp(own, 0).argmax()], kind="stable")
    for half in np.array_split(which[order], 2):
        yield from _close_together(points, half)


def nearest(points: np.ndarray, wanted: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the nearest of ``donors``, both positions in
    ``points``, by great-circle distance in whole metres; of equally near ones the
    first. Points close together share one look at all donors: what is nearest to
    one of them can't be much farther from their middle than the donor nearest to
    that."""
    found = np.empty(len(points), int)
    there = points[donors]
    for group in _close_together(points, wanted):
        here = points[group]
        middle = here.mean(0, keepdims=True)
        far = _apart(middle, there)[0]
        near = np.flatnonzero(far <= far.min() + 2 * _apart(middle, here).max() + SLACK)
        metres = np.floor(2 * EARTH_METRES * np.arcsin(np.minimum(_apart(here, there[near]) / 2, 1)) + 0.5)
        found[group] = donors[near[metres.argmin(1)]]
    return found[wanted]


def fill_from_nearest(readings: DataFrame, stations: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``readings`` (``station_id``, ``date``, measures) with each missing measure
    taken from the nearest station of the same ``province`` that has it on that
    day, and ``filled``, the sorted names of the measures taken. Equally near
    stations give way to the smaller id. Filled values are never passed on.

    ``stations`` holds ``station_id``, ``province``, ``latitude`` and ``longitude``
    once each. The readings of a province and day meet in one group, which is as
    large as the province has stations; no pairs of stations are formed in Spark."""
    ship_package(readings.sparkSession)
    measures = list(measures)
    known = readings.join(stations.select("station_id", "province", "latitude", "longitude"), "station_id").select(
        "station_id", "date", "province", "latitude", "longitude", *[F.col(m).cast("double").alias(m) for m in measures])
    taken = [f"__taken_{m}" for m in measures]
    kept = ["station_id", "date", *measures]
    schema = T.StructType([known.schema[c] for c in kept] + [T.StructField(t, T.DoubleType()) for t in taken])

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("station_id").combine_chunks()
        points = on_sphere(*(table[c].to_numpy().astype(float) for c in ("latitude", "longitude")))
        columns = []
        for m in measures:
            there = table[m].is_valid().to_numpy()
            wanted, donors = np.flatnonzero(~there), np.flatnonzero(there)
            values = np.zeros(len(points))
            some = len(wanted) and len(donors) and key[0].is_valid
            if some:
                values[wanted] = table[m].to_numpy()[nearest(points, wanted, donors)]
            columns.append(pa.array(values, mask=there if some else np.ones(len(points), bool)))
        return pa.table([*(table[c] for c in kept), *columns], names=[*kept, *taken])

    out = known.groupBy("province", "date").applyInArrow(fill, schema)
    names = F.array(*[F.when(F.col(t).isNotNull(), F.lit(m)) for m, t in sorted(zip(measures, taken))])
    return out.select("station_id", "date", *[F.coalesce(m, t).alias(m) for m, t in zip(measures, taken)], F.array_compact(names).alias("filled"))
