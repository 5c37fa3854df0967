"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["wine_readings", "lab_uploads", "iris_measurements", "wine_predictions",
          "iris_predictions", "wine_requests", "expectation_rules", "class_bounds"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm_value(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def normalise(df: pd.DataFrame, columns, digits: int = 6) -> list[tuple]:
    rows = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, digits):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 10 ** (-digits) * max(1.0, abs(a), abs(b)) * 1.5
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= 10 ** (-digits) * max(1.0, abs(a), abs(b))
    return a == b


def _rows_close(g, w, digits):
    return len(g) == len(w) and all(_close(a, b, digits) for a, b in zip(g, w))


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, ordered: bool = False):
    got_pd = spark_df.toPandas()
    want_pd = duck(data_dir, sql)
    columns = list(got_pd.columns)
    assert list(want_pd.columns) == columns, (list(want_pd.columns), columns)
    if ordered:
        got = [tuple(_norm_value(v, digits) for v in r) for r in got_pd.itertuples(index=False, name=None)]
        want = [tuple(_norm_value(v, digits) for v in r) for r in want_pd.itertuples(index=False, name=None)]
    else:
        got, want = normalise(got_pd, columns, digits), normalise(want_pd, columns, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if not _rows_close(g, w, digits)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
