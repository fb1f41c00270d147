"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb


def _norm(v, digits: int = 9):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def duck_rows(sql: str, tables_dir: str, tables=None):
    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(tables_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 9, tables=None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir, tables)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s = sorted((tuple(_norm(v, digits) for v in r) for r in s_rows), key=_key)
    d = sorted((tuple(_norm(v, digits) for v in r) for r in d_rows), key=_key)
    assert len(s) == len(d), (len(s), len(d))
    diffs = [(a, b) for a, b in zip(s, d) if a != b]
    assert not diffs, diffs[:5]
