"""Helpers for comparing a Spark job with its expected result in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "access_records", "app_log_lines", "news_lines", "comments", "watch_terms", "lexicon",
    "tagged_records", "visit_docs", "profile_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm_value(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def sql_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def compare(spark_df, con, sql: str) -> tuple[Counter, Counter]:
    """``(only_in_spark, only_in_sql)`` as multisets of normalised rows."""
    cols = spark_df.columns
    a = norm_rows(tuple(r) for r in spark_df.collect())
    b = norm_rows(sql_rows(con, sql, cols))
    return a - b, b - a
