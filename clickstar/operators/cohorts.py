"""Weekly cohorts of new users: the revenue they bring in, and how the active base grows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.rates import rounded_ratio


def monday_of(date: Column) -> Column:
    """The Monday that begins the week of ``date``."""
    return F.trunc(date, "week")


def _weeks(first: Column, last: Column) -> Column:
    """One row per Monday from ``first`` to ``last``."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))


def cohort_lifetime_value(fact: DataFrame) -> DataFrame:
    """Net revenue of each weekly cohort up to each week since its users first came.

    Every cohort has a row for every week up to the table's latest, quiet weeks included.
    Rows are summed per user and week first, so a very active user costs one row per week.
    """
    weekly = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id", monday_of(F.col("date")).alias("week"))
        .agg(F.sum("value").alias("value"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    sums = weekly.groupBy("cohort_week", "week").agg(
        F.sum("value").alias("value"), F.count_if(F.col("week") == F.col("cohort_week")).alias("users")
    )
    latest = fact.agg(F.max(monday_of(F.col("date")))).scalar()
    cohorts = sums.where("week = cohort_week").select("cohort_week", "users", _weeks(F.col("cohort_week"), latest).alias("week"))
    so_far = Window.partitionBy("cohort_week").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum("value").over(so_far), F.lit(0)).cast("decimal(20,2)")
    return cohorts.join(sums.drop("users"), ["cohort_week", "week"], "left").select(
        "cohort_week",
        F.floor(F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        "users",
        total.alias("cumulative_value"),
        rounded_ratio(total * 100, F.col("users"), scale=1).alias("value_per_user"),
    )


def user_growth_accounting(fact: DataFrame) -> DataFrame:
    """Each week's active users, split by whether they are new, stayed or came back; and who left.

    Every week between the first and the last has a row. A user counts as churned in the week
    after one in which they were active.
    """
    in_order = Window.partitionBy("user_id").orderBy("week")
    active = (
        fact.where(F.col("user_id").isNotNull())
        .select("user_id", monday_of(F.col("date")).alias("week"))
        .distinct()
        .withColumn("before", F.date_diff("week", F.lag("week").over(in_order)))
        .withColumn("after", F.date_diff(F.lead("week").over(in_order), "week"))
    )
    counts = active.groupBy("week").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(F.col("before") == 7).alias("retained_users"),
        F.count_if(F.col("before") > 7).alias("resurrected_users"),
        F.count_if(F.col("after").isNull() | (F.col("after") > 7)).alias("leaving"),
    )
    span = fact.agg(F.min(monday_of(F.col("date"))).alias("first"), F.max(monday_of(F.col("date"))).alias("last"))
    left = counts.select(F.date_add("week", 7).alias("week"), F.col("leaving").alias("churned_users"))
    weeks = span.where("first is not null").select(_weeks(F.col("first"), F.col("last")).alias("week"))
    return weeks.join(counts.drop("leaving"), "week", "left").join(left, "week", "left").na.fill(0)


# Checking SQL (DuckDB dialect).
COHORT_LIFETIME_VALUE_SQL = """
WITH cohorts AS (
  SELECT user_id, CAST(DATE_TRUNC('week', MIN(date)) AS DATE) AS cohort_week FROM fact_event
  WHERE user_id IS NOT NULL GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS users FROM cohorts GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, users, CAST(UNNEST(RANGE(0, 1 + DATE_DIFF('day', cohort_week, (SELECT MAX(date) FROM fact_event)) // 7)) AS INT) AS week_no
  FROM sizes),
totals AS (
  SELECT g.cohort_week, g.week_no, g.users,
         CAST(COALESCE((SELECT SUM(value) FROM fact_event f JOIN cohorts c USING (user_id)
                        WHERE c.cohort_week = g.cohort_week AND f.date < g.cohort_week + 7 * (g.week_no + 1)), 0) AS DECIMAL(20,2)) AS total
  FROM grid g)
SELECT cohort_week, week_no, users, total AS cumulative_value,
       SIGN(total) * CAST((200 * ABS(total) + users)::BIGINT // (2 * users) AS DOUBLE) / 100 AS value_per_user
FROM totals
"""

USER_GROWTH_ACCOUNTING_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(DATE_TRUNC('week', date) AS DATE) AS week FROM fact_event WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, MIN(week) AS first_week FROM active GROUP BY user_id),
weeks AS (
  SELECT CAST(UNNEST(GENERATE_SERIES(DATE_TRUNC('week', MIN(date)), DATE_TRUNC('week', MAX(date)), INTERVAL 7 DAY)) AS DATE) AS week
  FROM fact_event),
states AS (
  SELECT w.week, f.user_id, f.first_week = w.week AS is_new,
         EXISTS (FROM active a WHERE a.user_id = f.user_id AND a.week = w.week) AS now,
         EXISTS (FROM active a WHERE a.user_id = f.user_id AND a.week = w.week - 7) AS before
  FROM weeks w LEFT JOIN firsts f ON f.first_week <= w.week)
SELECT week, COUNT(*) FILTER (WHERE now) AS active_users, COUNT(*) FILTER (WHERE now AND is_new) AS new_users,
       COUNT(*) FILTER (WHERE now AND before) AS retained_users,
       COUNT(*) FILTER (WHERE now AND NOT before AND NOT is_new) AS resurrected_users,
       COUNT(*) FILTER (WHERE before AND NOT now) AS churned_users
FROM states GROUP BY week
"""
