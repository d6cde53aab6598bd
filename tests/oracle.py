"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "raw_feed", "allow_list", "staged_review", "product_category", "product", "product_item",
    "site_user", "shopping_cart", "user_payment_method", "shop_order", "feed_delivery",
]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return _norm(list(v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(df, con, sql: str, float_tol: float = 1e-6) -> tuple[int, int, list]:
    """Return (spark count, duck count, sample of mismatching rows)."""
    cols, a = spark_rows(df)
    b = duck_rows(con, sql, cols)
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if len(sa) == len(sb) and all(_close(x, y, float_tol) for x, y in zip(sa, sb)):
        return len(a), len(b), []
    from collections import Counter

    ca, cb = Counter(sa), Counter(sb)
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return len(a), len(b), [("spark", r) for r in only_a] + [("duck", r) for r in only_b]


def _close(x, y, tol):
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, float):
            if abs(p - q) > tol * max(1.0, abs(p), abs(q)):
                return False
        elif p != q:
            return False
    return True
