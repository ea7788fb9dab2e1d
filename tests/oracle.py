"""Compare a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "tracking_events",
    "domain_events",
    "shoppers",
    "shop_orders",
    "order_lines",
    "payments",
    "settlements",
    "catalog_products",
    "price_list",
    "stock_levels",
    "product_reviews",
    "return_requests",
    "warehouses",
    "support_tickets",
    "reference_records",
    "service_records",
)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if hasattr(v, "asDict"):
        return ("struct", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("struct", tuple(_norm(x) for x in v.values()))
    return ("v", v)


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if a[0] in ("list", "struct"):
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) if v is not None else None for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) if v is not None else None for v in r) for r in rel.fetchall()]


def _rounded(row):
    out = []
    for v in row:
        if v is not None and v[0] == "num":
            out.append(("num", round(v[1], 6)))
        else:
            out.append(v)
    return tuple(out)


def assert_same(df, con, sql: str, name: str = "") -> int:
    got = rows_of_spark(df)
    cols, want = rows_of_sql(con, sql)
    assert list(df.columns) == list(cols), f"{name}: columns {df.columns} != {cols}"
    assert len(got) == len(want), f"{name}: {len(got)} rows != {len(want)} rows"
    got.sort(key=lambda r: _sort_key(_rounded(r)))
    want.sort(key=lambda r: _sort_key(_rounded(r)))
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{name}: row {g} != {w}"
    return len(got)
