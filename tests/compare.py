"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

STAR_TABLES = ("event_log", "fact_event", "dim_user", "dim_event_type", "staging_events", "web_event")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in STAR_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return f"{value:.2f}"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return int(value)
    return value


def canonical(rows) -> list[tuple]:
    keyed = [tuple(normal(v) for v in row) for row in rows]
    return sorted(keyed, key=lambda r: tuple((v is None, str(v)) for v in r))


def is_ordered(sql: str) -> bool:
    """True when the statement ends with its own ORDER BY (not one inside a window or subquery)."""
    return re.search(r"ORDER BY [^()]*(LIMIT \d+)?\s*$", sql.strip()) is not None


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    columns, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    rows = spark_df.collect()
    got = canonical(rows)
    want = canonical(expected)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
    if is_ordered(sql):
        in_order = [tuple(normal(v) for v in row) for row in rows]
        assert in_order == [tuple(normal(v) for v in row) for row in expected]
