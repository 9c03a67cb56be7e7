"""Result comparison shared by the tests: order-insensitive, exact on decimals."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "gl_entry", "account", "company", "cost_center", "fiscal_year", "currency_exchange", "prepared_report",
    "events", "documents", "benchmark", "lineitem", "part")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows(spark_rows), rows(duck_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a, only_b = sorted(sa - sb, key=str)[:limit], sorted(sb - sa, key=str)[:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
