"""Requests about personal data: hand over or erase every stored row of given users."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickstar.functions.parsing import parse_whole_number

#: The tables that hold rows about users.
USER_TABLES = ("event_log", "staging_events", "fact_event", "web_event", "dim_user")


def user_of(table: DataFrame) -> Column:
    """The user id of each row. Raw text counts when it is a whole number, however it is written."""
    user_id = F.col("user_id")
    return parse_whole_number(user_id) if isinstance(table.schema["user_id"].dataType, StringType) else user_id


def _are_theirs(table: DataFrame, user_ids: Iterable[int]) -> Column:
    return F.coalesce(user_of(table).isin(*set(user_ids)), F.lit(False))


def export_user_data(tables: Mapping[str, DataFrame], user_ids: Iterable[int]) -> DataFrame:
    """Every row of the users in each table: their id, the table's name, and all columns as text."""
    found = []
    for name, table in tables.items():
        rows = table.where(_are_theirs(table, user_ids))
        values = F.array(*(F.col(c).cast("string") for c in table.columns))
        found.append(rows.select(user_of(table).alias("user_id"), F.lit(name).alias("table_name"), values.alias("row_values")))
    return reduce(DataFrame.union, found)


def erase_users(spark: SparkSession, paths: Sequence[str], user_ids: Iterable[int], target: str) -> list[str]:
    """Erase the users' rows from a Parquet table; returns the paths that make up the table afterwards.

    ``paths`` are the table's files or folders (without partition columns in folder names).
    Only files that hold rows of the users are written anew, to the new folder ``target``;
    the others stay where they are and appear in the result. No file is changed or removed:
    once readers use the new paths, the owner of the table deletes the files that are no
    longer among them. Users without rows leave the table as it is.
    """
    table = spark.read.parquet(*paths)
    theirs = _are_theirs(table, user_ids)
    # Spark writes the same path with one slash or three after the scheme.
    files = {re.sub("^([a-z0-9]+):/+", "\\1:/", path): unquote(path) for path in table.inputFiles()}
    found = table.where(theirs).select(F.regexp_replace("_metadata.file_path", "^([a-z0-9]+):/+", "$1:/")).distinct()
    holding = {files.pop(row[0]) for row in found.collect()}
    if not holding:
        return list(paths)
    spark.read.schema(table.schema).parquet(*sorted(holding)).where(~theirs).write.parquet(target)
    return [*files.values(), target]


def erase_from_tables(spark: SparkSession, tables: Mapping[str, Sequence[str]], user_ids: Iterable[int], target: str) -> DataFrame:
    """``erase_users`` for several tables, given by name with their paths; how many rows went and stayed.

    Each table's new files go to a folder named after it below ``target``. Row counts come
    from the files' footers.
    """
    report = []
    for name, paths in tables.items():
        left = erase_users(spark, paths, user_ids, f"{target}/{name}")
        before, after = (spark.read.parquet(*version).count() for version in (paths, left))
        report.append((name, before - after, after))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")


# Checking SQL (DuckDB dialect) for user 4242.
_THEIR_LOG_ROWS = r"REGEXP_FULL_MATCH(TRIM(user_id, E' \t\n\r\f\v'), '\+?0*4242(\.0+)?')"

ERASE_USERS_SQL = f"""
WITH marked AS (
  SELECT 'event_log' AS table_name, COALESCE({_THEIR_LOG_ROWS}, FALSE) AS theirs FROM event_log
  UNION ALL SELECT 'staging_events', COALESCE(user_id = 4242, FALSE) FROM staging_events
  UNION ALL SELECT 'fact_event', COALESCE(user_id = 4242, FALSE) FROM fact_event
  UNION ALL SELECT 'web_event', COALESCE(user_id = 4242, FALSE) FROM web_event
  UNION ALL SELECT 'dim_user', COALESCE(user_id = 4242, FALSE) FROM dim_user)
SELECT table_name, COUNT(*) FILTER (WHERE theirs) AS rows_removed, COUNT(*) FILTER (WHERE NOT theirs) AS rows_left
FROM marked GROUP BY table_name
"""

EXPORT_USER_DATA_SQL = f"""
SELECT 4242::BIGINT AS user_id, 'event_log' AS table_name,
       [event_id::VARCHAR, user_id, session_id, event_type, timestamp, country, value, batch_id::VARCHAR, source_file] AS row_values
FROM event_log WHERE {_THEIR_LOG_ROWS}
UNION ALL
SELECT user_id, 'staging_events', [event_id::VARCHAR, user_id::VARCHAR, session_id, event_type, event_timestamp::VARCHAR, country, value::VARCHAR]
FROM staging_events WHERE user_id = 4242
UNION ALL
SELECT user_id, 'fact_event', [event_key::VARCHAR, event_id::VARCHAR, user_id::VARCHAR, event_type, event_type_id::VARCHAR, session_id,
                               event_ts::VARCHAR, date::VARCHAR, country, value::VARCHAR]
FROM fact_event WHERE user_id = 4242
UNION ALL
SELECT user_id, 'web_event', [event_key::VARCHAR, event_id::VARCHAR, user_id::VARCHAR, event_type, event_type_id::VARCHAR, session_id,
                              event_ts::VARCHAR, date::VARCHAR, country, value::VARCHAR]
FROM web_event WHERE user_id = 4242
UNION ALL
SELECT user_id, 'dim_user', [user_id::VARCHAR, country] FROM dim_user WHERE user_id = 4242
"""
