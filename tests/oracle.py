"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v), str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("num", round(v, 9), None)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v), str(decimal.Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def _key(row):
    return tuple(_norm(v) for v in row)


def normalized_rows(rows, ordered=False):
    out = [_key(r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Return (spark_rows, duckdb_rows) normalised for equality checks."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    return normalized_rows(got, ordered), normalized_rows(want, ordered)
