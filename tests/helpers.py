"""Comparison helpers for tests: rows as sorted bags of plain values."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import Row


def normalise(v):
    if isinstance(v, Row):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    return v


def bag(rows) -> list:
    return sorted((normalise(r) for r in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
