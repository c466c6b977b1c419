"""One forecasting model for all series together.

What a day sells is regressed on the same weekdays one and two years earlier, on
the same weekdays of the last weeks known, and on the series' level now and a year
ago. All series share the coefficients, so a short or noisy one borrows what the
others show. Every input lies at least ``horizon`` days before its day, in training
as in forecasting, so no day of the forecast period is ever used."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.models import keyed_regression

AROUND = 3  # weeks before and after that a weekday's mean takes in
QUARTER, YEAR = 91, 364


def _inputs(df: DataFrame, keys: Sequence[str], date: str, value: str, horizon: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(date)
    running = df.withColumns({"__sum": F.sum(F.col(value).cast("double")).over(order.rowsBetween(Window.unboundedPreceding, 0)), "__n": F.row_number().over(order)})

    def weekday(days: int) -> Column:
        """Mean of the same weekday in the weeks around ``days`` ago."""
        found = [F.lag(value, days - 7 * k).over(order) for k in range(-AROUND, AROUND + 1)]
        there = sum((x.isNotNull().cast("int") for x in found), F.lit(0))
        return F.when(there > 0, sum((F.coalesce(x, F.lit(0)) for x in found), F.lit(0)) / there)

    def level(days: int, width: int) -> Column:
        """Mean of ``width`` days, or as many as there are, up to ``days`` ago."""
        before = F.coalesce(F.lag("__sum", days + width).over(order), F.lit(0.0))
        return (F.lag("__sum", days).over(order) - before) / F.least(F.col("__n") - days, F.lit(width))

    recent = -(-horizon // 7) * 7 + 7 * AROUND
    return running.withColumns({
        "__year": weekday(YEAR), "__two_years": weekday(2 * YEAR), "__weeks": weekday(recent),
        "__now": level(horizon, QUARTER), "__then": level(horizon + YEAR, QUARTER), "__long": level(horizon, YEAR),
    })


def pooled_forecast(df: DataFrame, keys: Sequence[str], date: str, value: str, cutoff: str, horizon: int) -> DataFrame:
    """``keys``, ``date`` and ``forecast`` for the days after the cutoff in ``df``,
    which holds each series without gaps to the last of these days.

    Series that start after the cutoff have no rows. One too short for all inputs
    gets its mean of the same weekdays a year ago, else its recent level, else the
    mean of its days up to the cutoff."""
    last, names = F.lit(cutoff).cast("date"), ["__year", "__two_years", "__weeks", "__now", "__then", "__long"]
    known = _inputs(df.where(F.col(date) <= last), keys, date, value, horizon)
    sums = keyed_regression.product_sums(known, [], {n: F.col(n) for n in names}, F.col(value)).first()
    level, *slopes = keyed_regression.least_squares(*(np.array([sums[c]], float) for c in ("n", "sums", "products")))[0]
    combined = sum((F.lit(float(b)) * F.col(n) for b, n in zip(slopes, names)), F.lit(float(level)))
    if not sums["n"]:
        combined = F.lit(None).cast("double")
    own = F.avg(F.when(F.col(date) <= last, F.col(value))).over(Window.partitionBy(*keys))
    rows = _inputs(df, keys, date, value, horizon).withColumn("__own", own).where((F.col(date) > last) & F.col("__own").isNotNull())
    return rows.select(*keys, date, F.coalesce(combined, "__year", "__now", "__own").alias("forecast"))
