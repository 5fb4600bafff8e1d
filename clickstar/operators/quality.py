"""Integrity and data-quality reports over the star tables.

Parquet files enforce no keys, so uniqueness and foreign keys are checked with
aggregations and anti-joins. Reports never collect rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.sources.tables import written


def _key_report(df: DataFrame, table: str, column: str) -> DataFrame:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where(F.col(column).isNull() | (F.col("occurrences") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"),
        "occurrences",
    )


def check_key_uniqueness(fact: DataFrame, dim_user: DataFrame, dim_event_type: DataFrame) -> DataFrame:
    """Null or repeated values of every key column of the star, with their row counts."""
    reports = [
        _key_report(fact, "fact_event", "event_key"),
        _key_report(fact, "fact_event", "event_id"),
        _key_report(dim_user, "dim_user", "user_id"),
        _key_report(dim_event_type, "dim_event_type", "event_type_id"),
        _key_report(dim_event_type, "dim_event_type", "event_type"),
    ]
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def find_orphan_facts(fact: DataFrame, dim_user: DataFrame, dim_event_type: DataFrame) -> DataFrame:
    """Fact rows whose non-null user or event type id has no dimension row."""
    rows = fact.select("event_key", "user_id", "event_type_id")
    # Distinct fact users are checked first, so a user with a huge share of rows
    # is one row in that join; only the (usually few) missing users are joined
    # back to the facts, where adaptive execution broadcasts them when small.
    unknown_users = (
        rows.where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .join(dim_user.select("user_id"), "user_id", "left_anti")
    )
    types = dim_event_type.select("event_type_id").distinct()
    missing_user = (
        rows.join(unknown_users, "user_id", "left_semi")
        .select("event_key", F.lit("user").alias("missing"), "user_id", "event_type_id")
    )
    missing_type = (
        rows.where(F.col("event_type_id").isNotNull())
        .join(types, "event_type_id", "left_anti")
        .select("event_key", F.lit("event_type").alias("missing"), "user_id", "event_type_id")
    )
    return missing_user.unionByName(missing_type)


_VERSION_COLUMNS = ["user_id", "event_type", "session_id", "event_ts", "country", "value"]


def _repeated_events(fact: DataFrame) -> DataFrame:
    """Non-null event ids of several rows, with their number of ``copies`` and first and last key.

    Reads two columns and is written, so that what follows can be planned by its true size:
    few repeats are broadcast, and the wide fact rows then stay where they are.
    """
    ids = fact.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("event_key").alias("first_key"), F.max("event_key").alias("last_key")
    )
    return written(ids.where(F.col("copies") > 1), "repeated-events")


def duplicate_events_report(fact: DataFrame) -> DataFrame:
    """Client event ids held by several fact rows, how many copies and how many differ.

    Only rows of repeated ids are grouped per (event_id, version), where grouping treats
    nulls as equal; partial aggregation absorbs ids with very many copies.
    """
    repeated = _repeated_events(fact)
    held = fact.select("event_id", *_VERSION_COLUMNS).join(repeated, "event_id", "left_semi")
    versions = held.distinct().groupBy("event_id").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(versions, "event_id").select("event_id", "copies", "versions", "first_key", "last_key")


def dedupe_fact_events(fact: DataFrame) -> DataFrame:
    """``fact`` with one row per non-null event id: the copy with the smallest event key.

    Rows with a null event id all stay. Event keys must be unique.
    """
    first = _repeated_events(fact).select("event_id", "first_key")
    marked = fact.join(first, "event_id", "left")
    return marked.where("first_key is null or event_key = first_key").select(*fact.columns)


def cross_user_sessions(fact: DataFrame) -> DataFrame:
    """Non-null session ids whose rows carry more than one distinct user."""
    per_user = (
        fact.where(F.col("session_id").isNotNull())
        .groupBy("session_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )
    sessions = per_user.groupBy("session_id").agg(
        F.count("user_id").alias("users"),
        F.sum("events").cast("bigint").alias("events"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return sessions.where(F.col("users") > 1)


DELIVERY_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})/[^/]*$"


def late_arrivals_report(cleaned: DataFrame) -> DataFrame:
    """Per delivery, events dated before or after the delivery date and how late they were.

    ``cleaned`` holds cleaned rows with their ``batch_id`` and ``source_file``; the
    delivery date is the ``YYYY-MM-DD`` folder holding the file.
    """
    dated = cleaned.select(
        "batch_id",
        F.try_to_date(F.regexp_extract("source_file", DELIVERY_DATE_PATTERN, 1), "yyyy-MM-dd").alias(
            "delivery_date"
        ),
        F.to_date("event_timestamp").alias("event_date"),
    )
    per_batch = dated.groupBy("batch_id").agg(
        F.max("delivery_date").alias("delivery_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("event_date") < F.col("delivery_date")).alias("late_rows"),
        F.count_if(F.col("event_date") > F.col("delivery_date")).alias("early_rows"),
        F.max(
            F.when(
                F.col("event_date") < F.col("delivery_date"),
                F.datediff("delivery_date", "event_date"),
            )
        ).alias("_max_late"),
        F.min("event_date").alias("oldest_event_date"),
    )
    return per_batch.select(
        "batch_id",
        "delivery_date",
        "n_rows",
        "late_rows",
        "early_rows",
        F.coalesce(F.col("_max_late"), F.lit(0)).cast("int").alias("max_days_late"),
        "oldest_event_date",
    ).orderBy("batch_id")


# Checking SQL (DuckDB dialect) over views named after the star tables.

CHECK_KEY_UNIQUENESS_SQL = """
WITH checks AS (
  SELECT 'fact_event' AS table_name, 'event_key' AS column_name, CAST(event_key AS VARCHAR) AS key_value,
         COUNT(*) AS occurrences, event_key IS NULL AS is_null FROM fact_event GROUP BY event_key
  UNION ALL
  SELECT 'fact_event', 'event_id', CAST(event_id AS VARCHAR), COUNT(*), event_id IS NULL
  FROM fact_event GROUP BY event_id
  UNION ALL
  SELECT 'dim_user', 'user_id', CAST(user_id AS VARCHAR), COUNT(*), user_id IS NULL
  FROM dim_user GROUP BY user_id
  UNION ALL
  SELECT 'dim_event_type', 'event_type_id', CAST(event_type_id AS VARCHAR), COUNT(*), event_type_id IS NULL
  FROM dim_event_type GROUP BY event_type_id
  UNION ALL
  SELECT 'dim_event_type', 'event_type', event_type, COUNT(*), event_type IS NULL
  FROM dim_event_type GROUP BY event_type)
SELECT table_name, column_name, key_value, CAST(occurrences AS BIGINT) AS occurrences
FROM checks WHERE is_null OR occurrences > 1
"""

FIND_ORPHAN_FACTS_SQL = """
SELECT event_key, 'user' AS missing, user_id, event_type_id FROM fact_event f
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_user u WHERE u.user_id = f.user_id)
UNION ALL
SELECT event_key, 'event_type', user_id, event_type_id FROM fact_event f
WHERE event_type_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_event_type t WHERE t.event_type_id = f.event_type_id)
"""

DUPLICATE_EVENTS_REPORT_SQL = """
SELECT event_id, COUNT(*) AS copies,
       COUNT(DISTINCT (user_id, event_type, session_id, event_ts, country, value)) AS versions,
       MIN(event_key) AS first_key, MAX(event_key) AS last_key
FROM fact_event WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1
"""

DEDUPE_FACT_EVENTS_SQL = """
SELECT * FROM fact_event
WHERE event_id IS NULL
   OR event_key = (SELECT MIN(event_key) FROM fact_event g WHERE g.event_id = fact_event.event_id)
"""

CROSS_USER_SESSIONS_SQL = """
SELECT session_id, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events,
       MIN(event_ts) AS first_ts, MAX(event_ts) AS last_ts
FROM fact_event WHERE session_id IS NOT NULL GROUP BY session_id
HAVING COUNT(DISTINCT user_id) > 1
"""
