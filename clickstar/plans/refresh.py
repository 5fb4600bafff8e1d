"""Incremental refresh of a stored daily-active-users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.operators.activity import daily_active_users
from clickstar.operators.cleaning import CLEANED_ROWS_SQL

DAILY_USERS = T.StructType([T.StructField("dau", T.LongType()), T.StructField("date", T.DateType())])


def store_daily_active_users(fact: DataFrame, path: str) -> None:
    """Write the full daily-active-users table as a new folder, one partition per date."""
    daily_active_users(fact).write.mode("errorifexists").partitionBy("date").parquet(path)


def refresh_daily_active_users(fact: DataFrame, delivery: DataFrame, path: str) -> None:
    """Restate only the dates a delivery touches in the stored table at ``path``.

    ``fact`` holds the loaded facts (without the delivery), ``delivery`` the
    delivery's cleaned rows. For every touched date the count is recomputed from
    the facts of that date (pruned by date) plus the delivery, and written with
    dynamic partition overwrite, so other dates are not rewritten and retrying the
    same delivery gives the same table.
    """
    incoming = delivery.select("user_id", F.to_date("event_timestamp").alias("date"))
    # A list of dates, one per day at most, lets the scan skip the files of all others.
    touched = [row.date for row in incoming.select("date").distinct().collect()]
    old = fact.where(F.col("date").isin(touched)).select("user_id", "date")
    restated = (
        old.unionByName(incoming)
        .groupBy("date")
        .agg(F.countDistinct("user_id").alias("dau"))
    )
    (
        restated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    """The stored daily-active-users table, ordered by date."""
    return spark.read.schema(DAILY_USERS).parquet(path).select("date", "dau").orderBy("date")


# Checking SQL (DuckDB dialect): daily active users over the loaded facts plus
# the cleaned rows of the delivery in ``event_log``.
INCREMENTAL_METRIC_REFRESH_SQL = (
    CLEANED_ROWS_SQL
    + """
SELECT date, COUNT(DISTINCT user_id) AS dau FROM (
  SELECT user_id, date FROM fact_event
  UNION ALL
  SELECT user_id, CAST(event_timestamp AS DATE) FROM cleaned)
GROUP BY date ORDER BY date
"""
)
