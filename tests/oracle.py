"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["organizations", "campaigns", "flights", "ledger_accounts", "journal_lines", "revenue_deltas",
          "pixel_hits", "ad_impressions", "served_flights", "ad_zones", "audience_exposures", "category_tree", "ledger_inbox"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, float_digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", str(v)) for v in row)


def normalise(rows, float_digits=6):
    out = [tuple(_norm(v, float_digits) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(df, sql, tables_dir, float_digits=6, con=None):
    con = con or duck(tables_dir)
    got = normalise(spark_rows(df), float_digits)
    want = normalise(duck_rows(con, sql), float_digits)
    cols = df.columns
    ddesc = [d[0] for d in con.execute(sql).description]
    assert cols == ddesc, f"columns differ: {cols} vs {ddesc}"
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:5]
        only_w = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark: {only_g}; only oracle: {only_w}")
