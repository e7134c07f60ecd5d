"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_orders", "order_items", "order_payments", "order_reviews", "buyers", "merchants",
          "products", "geolocation", "category_names", "load_config", "buyer_late_changes"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6f}")
                 for v in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False, tol: float = 1e-9):
    names, expected = duckdb_rows(sql, data_dir)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert all(_same(a, b, tol) for a, b in zip(g, e)), f"row {i}: {g} != {e}"
