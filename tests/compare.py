"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

FEEDS = ("item_logs", "promotions", "purchase_logs", "purchase_arrivals")


def duck(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (t for t in FEEDS if os.path.exists(f"{feeds_dir}/{t}.parquet")):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feeds_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, drop=("loaded_timestamp",)):
    cols = [c for c in df.columns if c not in drop]
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_sql(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(spark_df, con, sql, drop=("loaded_timestamp",)):
    """(only in Spark, only in SQL) multisets of normalised rows."""
    cols, a = rows_of_spark(spark_df, drop)
    b = rows_of_sql(con, sql, cols)
    return a - b, b - a
