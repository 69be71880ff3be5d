"""Helpers to compare DataFrames with SQL statements run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from wardline.sources.schemas import EXTRA_TABLE_NAMES, TABLE_NAMES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES + EXTRA_TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, expected_rows, columns=None):
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected_rows)
    if got != want:
        only_got = list((got - want).elements())[:5]
        only_want = list((want - got).elements())[:5]
        raise AssertionError(f"{sum(got.values())} vs {sum(want.values())} rows; extra {only_got}; missing {only_want}")
    if columns is not None:
        assert list(df.columns) == list(columns)


def assert_matches_sql(df, data_dir: str, sql: str):
    rel = duck(data_dir).sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    assert_same_rows(df, rel.fetchall())
