"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["lap_times", "race_calendar", "car_telemetry"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT or (not isinstance(v, (str, bytes, tuple)) and pd.isna(v) is True):
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(float(a)) or math.isinf(float(b)):
            return float(a) == float(b)
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key: list[str], columns: list[str] | None = None):
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    columns = columns or list(got.columns)
    assert list(got.columns) == columns, (list(got.columns), columns)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, missing
    g = sorted(rows(got, columns), key=lambda r: tuple(str(x) for x in r[:len(key)]))
    k_idx = [columns.index(k) for k in key]
    g = sorted(rows(got, columns), key=lambda r: tuple(str(r[i]) for i in k_idx))
    wv = sorted(rows(want, columns), key=lambda r: tuple(str(r[i]) for i in k_idx))
    assert len(g) == len(wv), (len(g), len(wv))
    for a, b in zip(g, wv):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
    return len(g)
