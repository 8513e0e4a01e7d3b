"""Helpers comparing a Spark result with DuckDB expected-result SQL over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("raw_listings", "listing_pages", "crawl_runs", "listing_reviews")


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    names = df.columns
    return names, [tuple(r) for r in df.collect()]


def same_rows(df, sql: str, folder: str):
    """Return (ok, message) comparing row multisets and column names."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, folder)
    if list(s_names) != list(d_names):
        return False, f"columns differ: {s_names} vs {d_names}"
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, f"{len(s_rows)} vs {len(d_rows)} rows; only spark {only_s}; only duckdb {only_d}"
