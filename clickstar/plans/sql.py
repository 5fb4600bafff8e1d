"""Running caller-supplied SQL over views of the star tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.activity import DAILY_ACTIVE_USERS_SQL
from clickstar.operators.events import TOP_EVENT_TYPES_SQL
from clickstar.operators.funnels import SESSION_FUNNEL_SQL
from clickstar.operators.retention import DAY7_RETENTION_SQL

# Daily active users, as the query runner's default statement.
DEFAULT_QUERY = "SELECT date, COUNT(DISTINCT user_id) AS dau FROM fact_event GROUP BY date ORDER BY date"

# Quoted text, a comment, a semicolon, or anything up to the next of them.
_PIECE = re.compile(
    r"""(?P<quoted>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|(?P<comment>--[^\n]*|/\*.*?\*/)|(?P<end>;)|[^'"`;/-]+|.""", re.S
)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], query: str = DEFAULT_QUERY) -> DataFrame:
    """Register each table as a temporary view under its name and run ``query`` in Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def split_statements(text: str) -> list[str]:
    """The statements of an SQL file: they end at a semicolon outside quotes and comments, or with the file."""
    statements, current, has_code = [], "", False
    for piece in _PIECE.finditer(text + ";"):
        if not piece["end"]:
            current += piece[0]
            has_code |= not piece["comment"] and not piece[0].isspace()
            continue
        if has_code:
            statements.append(current.strip())
        current, has_code = "", False
    return statements


def read_sql_file(spark: SparkSession, path: str | None = None) -> str:
    """The text of a UTF-8 file that Spark can reach; by default the daily reports that come with the package."""
    if path is None:
        return resources.files("clickstar.plans").joinpath("daily_reports.sql").read_text("utf-8")
    return spark.read.text(path, wholetext=True).first()[0]


def run_statements(spark: SparkSession, tables: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Run all statements of ``text`` in order; one row per result row, with its columns as text.

    ``statement_no`` counts from 1. Statements that return nothing, such as CREATE TEMPORARY
    VIEW, take effect for those after them.
    """
    results = [spark.createDataFrame([], "statement_no int, row_values array<string>")]
    for number, statement in enumerate(split_statements(text), 1):
        result = run_sql(spark, tables if number == 1 else {}, statement)
        if result.columns:
            named = result.toDF(*(f"c{i}" for i in range(len(result.columns))))
            values = F.array(*(F.col(c).cast("string") for c in named.columns))
            results.append(named.select(F.lit(number).alias("statement_no"), values.alias("row_values")))
    return reduce(DataFrame.union, results)


# Checking SQL (DuckDB dialect): the default file's four reports, one after the other.
RUN_QUERY_FILE_SQL = f"""
SELECT 1 AS statement_no, [date::VARCHAR, dau::VARCHAR] AS row_values FROM ({DAILY_ACTIVE_USERS_SQL})
UNION ALL SELECT 2, [date::VARCHAR, event_type, cnt::VARCHAR] FROM ({TOP_EVENT_TYPES_SQL})
UNION ALL SELECT 3, [day0::VARCHAR, retained_after_7d::VARCHAR, cohort_size::VARCHAR, retention_pct::DECIMAL(20,2)::VARCHAR]
FROM ({DAY7_RETENTION_SQL})
UNION ALL SELECT 4, [n_view_sessions::VARCHAR, n_cart_sessions::VARCHAR, n_purchase_sessions::VARCHAR,
                     view_to_cart_pct::DECIMAL(20,2)::VARCHAR, cart_to_purchase_pct::DECIMAL(20,2)::VARCHAR]
FROM ({SESSION_FUNNEL_SQL})
"""
