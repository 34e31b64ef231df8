"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("search_responses", "staged_posts", "post_scores", "stream_records", "mart_history",
          "lexicon_terms")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, limit_report: int = 5) -> None:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit_report]}"


def check_against_sql(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Assert the DataFrame's rows equal the SQL's rows; returns the row count."""
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    assert [c for c in df.columns] == [c for c in rel.columns], (df.columns, rel.columns)
    expected = rel.fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, ordered=ordered)
    return len(actual)
