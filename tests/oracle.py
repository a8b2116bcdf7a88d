"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = tables or [f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(df, sql: str, data_dir: str) -> int:
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.select(*cols).collect()]
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp:
        extra = list((b_got - b_exp).items())[:5]
        missing = list((b_exp - b_got).items())[:5]
        raise AssertionError(
            f"rows differ: got {len(got)}, expected {len(expected)}; "
            f"extra {extra}; missing {missing}")
    return len(got)
