"""Compare a Spark DataFrame with rows computed by DuckDB over the same
parquet tables: equal as multisets after rounding doubles."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "store_item_demand", "passengers", "passengers_holdout", "case_reports",
    "province_population", "station_inventory", "station_weather",
]


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, tdir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tdir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _rows(records, digits):
    return sorted(
        (tuple(_norm(x, digits) for x in r) for r in records),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def assert_same_rows(spark_df, sql: str, tdir: str, digits: int = 6, columns=None) -> None:
    cols = list(columns or spark_df.columns)
    got = _rows([tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()], digits)
    ref = duckdb_rows(sql, tdir)
    ref = ref.astype(object).where(pd.notna(ref), None)
    want = _rows([tuple(r) for r in ref[cols].itertuples(index=False)], digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
