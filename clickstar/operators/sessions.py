"""Sessions rebuilt from pauses in each user's activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.time import wall_seconds


def sessionize(fact: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per user and session; a pause longer than ``gap`` (a second at least) begins a new one.

    Time is cut into slots as long as the gap. Rows of a user in one slot always share a
    session, so only the slots' first and last times are put in order. A user thus has as
    many rows there as the history has slots, however many events they have. Rows without a
    user or a time take no part.
    """
    width = int(gap.total_seconds())
    if width < 1:
        raise ValueError("the gap must be a second or longer")
    known = fact.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    slots = known.groupBy("user_id", F.floor(wall_seconds(F.col("event_ts")) / width).alias("slot"), "session_id").agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"), F.count(F.lit(1)).alias("events")
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first_ts") - F.lag("last_ts").over(in_order)
    begins = F.when(pause.isNull() | (pause > F.lit(gap)), F.col("first_ts"))
    sessions = (
        slots.groupBy("user_id", "slot")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .withColumn("begins", begins)
        .select("user_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("start_ts"))
    )
    # Client sessions are counted after their rows from several slots have become one.
    return (
        slots.join(sessions, ["user_id", "slot"])
        .groupBy("user_id", "start_ts", "session_id")
        .agg(F.max("last_ts").alias("end_ts"), F.sum("events").alias("events"))
        .groupBy("user_id", "start_ts")
        .agg(F.max("end_ts").alias("end_ts"), F.sum("events").alias("events"), F.count("session_id").alias("client_sessions"))
    )


# Checking SQL (DuckDB dialect): every row compared with the one before it.
SESSIONIZE_EVENTS_SQL = """
WITH marked AS (
  SELECT *, COALESCE(event_ts - LAG(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 30 MINUTE, TRUE) AS begins
  FROM fact_event WHERE user_id IS NOT NULL),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY event_ts) AS n FROM marked)
SELECT user_id, MIN(event_ts) AS start_ts, MAX(event_ts) AS end_ts, COUNT(*) AS events,
       COUNT(DISTINCT session_id) AS client_sessions
FROM numbered GROUP BY user_id, n
"""
