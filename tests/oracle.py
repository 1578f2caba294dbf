"""Helpers that compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, digits: int = 9):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, (np.floating,)):
        return normalize(float(value), digits)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(pdf: pd.DataFrame, columns, digits: int = 9) -> collections.Counter:
    out = collections.Counter()
    for record in pdf[list(columns)].itertuples(index=False, name=None):
        out[tuple(normalize(v, digits) for v in record)] += 1
    return out


def spark_rows(df, digits: int = 9) -> tuple[list[str], collections.Counter]:
    out = collections.Counter()
    for row in df.collect():
        out[tuple(normalize(v.asDict(recursive=True) if hasattr(v, "asDict") else v, digits)
                  for v in row)] += 1
    return df.columns, out


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> int:
    columns, got = spark_rows(spark_df, digits)
    expected_pdf = con.execute(sql).df()
    expected = rows_of(expected_pdf, columns, digits)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
            f"missing {missing}; extra {extra}")
    return sum(got.values())
