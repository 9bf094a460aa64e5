"""Comparing a Spark result with the reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

INPUT_TABLES = ["mock_records", "load_files", "prior_customers", "prior_sellers"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.quantize(decimal.Decimal("0.01")) if v.as_tuple().exponent < -2 else v)
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time() else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, ordered_prefix: int = 0):
    """Same columns and the same multiset of rows; optionally the same first rows in order."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    ns, nd = normalize(s_rows), normalize(d_rows)
    for a, b in zip(ns, nd):
        assert a == b, (a, b)
    if ordered_prefix:
        head_s = [tuple(_norm(v) for v in r) for r in s_rows[:ordered_prefix]]
        head_d = [tuple(_norm(v) for v in r) for r in d_rows[:ordered_prefix]]
        assert head_s == head_d
