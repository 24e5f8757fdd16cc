"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import numpy as np

TABLES = ["plan_files", "plan_rows", "lecturers", "students", "disciplines", "semesters", "sections",
          "themes", "activities", "change_log", "etl_errors", "job_events"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, np.floating)):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(norm(v) for v in r) for r in s_rows]
    d = [tuple(norm(v) for v in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s, key=_sort_key), sorted(d, key=_sort_key)
    assert len(s) == len(d), (len(s), len(d))
    for a, b in zip(s, d):
        assert a == b, (a, b)
