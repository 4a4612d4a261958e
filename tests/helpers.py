"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v, digits):
    if v is None:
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
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timedelta):
        return v
    if v is pd.NaT or (not isinstance(v, (str, bytes)) and pd.isna(v) is True):
        return None
    if isinstance(v, dt.date):
        return v
    return v


def rows_of(df: pd.DataFrame, columns, digits: int) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6, columns=None):
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    assert list(got.columns) == list(expected.columns) or set(columns) <= set(expected.columns), (
        list(got.columns),
        list(expected.columns),
    )
    a = sorted(rows_of(got, columns, digits), key=_key)
    b = sorted(rows_of(expected, columns, digits), key=_key)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}")
