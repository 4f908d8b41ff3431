"""Compare a job's DataFrame with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["order_headers", "order_details", "products", "customers", "employees", "suppliers",
          "categories", "shippers", "customers_crud", "orders_crud", "crud_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_equal(actual: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a == e:
        return True, ""
    missing = list((e - a).items())[:5]
    extra = list((a - e).items())[:5]
    return False, f"{sum(a.values())} rows vs {sum(e.values())} expected; missing {missing}; extra {extra}"


def assert_matches(df, sql: str, data_dir: str, expect_rows: bool = True, columns=None):
    con = duck(data_dir)
    rel = con.sql(sql)
    expected = rel.fetchall()
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    assert df.columns == [c for c in rel.columns], (df.columns, rel.columns)
    actual = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(actual, expected)
    assert ok, msg
    if expect_rows:
        assert actual, "empty result"
