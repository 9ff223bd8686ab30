"""Run a query's DuckDB statement and compare it with Spark's rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ("accounts", "products", "shop_orders", "order_lines", "status_updates", "return_requests",
              "store_purchases")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return ("str", str(value))


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_canon(v) for v in row) for row in rows)


def diff(expected, actual, limit: int = 5) -> str:
    """A short description of rows present on one side only."""
    from collections import Counter
    e, a = Counter(canonical(expected)), Counter(canonical(actual))
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    if not missing and not extra:
        return ""
    return (f"expected {sum(e.values())} rows, got {sum(a.values())}; "
            f"missing {missing}; unexpected {extra}")
