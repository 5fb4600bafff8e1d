"""Active-user metrics over ``fact_event``.

Distinct counts are taken over user-days: ``(user_id, date)`` pairs are
deduplicated with map-side partial aggregation first, so a user with millions of
events per day (a monitoring account, a bot) costs one row per day downstream.
Windows are partitioned by user, whose user-day count is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_days(fact: DataFrame) -> DataFrame:
    """Distinct ``(user_id, date)`` pairs, null users included."""
    return fact.select("user_id", "date").distinct()


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Distinct non-null users per date that has rows, ordered by date."""
    return (
        fact.groupBy("date")
        .agg(F.countDistinct("user_id").alias("dau"))
        .orderBy("date")
    )


def preview_daily_active_users(fact: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``daily_active_users``: its earliest dates."""
    return daily_active_users(fact).limit(n)


def dau_by_country(fact: DataFrame) -> DataFrame:
    """Distinct users per date and per country reported with the events (null is a group)."""
    return fact.groupBy("date", "country").agg(F.countDistinct("user_id").alias("dau"))


def _daily_and_trailing_users(fact: DataFrame, days: int) -> DataFrame:
    """``date``, ``dau`` and ``trailing``, the distinct users of the ``days`` days up to each date that has rows.

    Each user-day covers the dates from itself up to the day before the user's next
    active day, capped at ``days - 1`` days ahead, so no (user, date) pair is emitted
    twice and one scan gives both counts. Null users cover only their own dates and
    are not counted.
    """
    longest = F.date_add("date", days - 1)
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    last = F.when(F.col("user_id").isNull(), F.col("date")).otherwise(F.least(longest, F.date_sub(following, 1)))
    spans = user_days(fact).select("user_id", F.col("date").alias("active"), last.alias("last"))
    covered = spans.select("user_id", "active", F.explode(F.sequence("active", "last")).alias("date"))
    own = F.col("active") == F.col("date")
    counts = covered.groupBy("date").agg(
        F.count(F.when(own, F.col("user_id"))).alias("dau"), F.count("user_id").alias("trailing"), F.bool_or(own).alias("has_rows")
    )
    return counts.where("has_rows").drop("has_rows")


def trailing_active_users(fact: DataFrame, days: int, name: str) -> DataFrame:
    """Distinct users active in the ``days`` days ending on each date that has rows."""
    return _daily_and_trailing_users(fact, days).select("date", F.col("trailing").alias(name)).orderBy("date")


def weekly_active_users(fact: DataFrame) -> DataFrame:
    """Distinct users active in the trailing seven days ending on each date."""
    return trailing_active_users(fact, 7, "wau")


def monthly_active_users(fact: DataFrame) -> DataFrame:
    """Distinct users active in the trailing thirty days ending on each date."""
    return trailing_active_users(fact, 30, "mau")


def dau_mau_ratio(fact: DataFrame) -> DataFrame:
    """Daily stickiness: ``dau / mau`` as an unrounded fraction."""
    counts = _daily_and_trailing_users(fact, 30).withColumnRenamed("trailing", "mau")
    stickiness = F.col("dau") / F.nullif(F.col("mau"), F.lit(0))
    return counts.select("date", "dau", "mau", stickiness.cast("double").alias("stickiness")).orderBy("date")


def new_vs_returning_users(fact: DataFrame) -> DataFrame:
    """Each day's active users split into first-time and returning users."""
    days = user_days(fact)
    first_date = F.min("date").over(Window.partitionBy("user_id"))
    flagged = days.select(
        "date",
        "user_id",
        (F.col("user_id").isNotNull() & (F.col("date") == first_date)).alias("is_new"),
    )
    counts = flagged.groupBy("date").agg(
        F.count("user_id").alias("active_users"),
        F.count_if("is_new").alias("new_users"),
    )
    return counts.select(
        "date",
        "active_users",
        "new_users",
        (F.col("active_users") - F.col("new_users")).alias("returning_users"),
    ).orderBy("date")


def top_users_per_day(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most rows on each date, ties by user id ascending.

    Spark inserts a per-partition group limit before the shuffle, so only up to
    ``k`` candidates per date and partition cross the network.
    """
    counts = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("date", "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    order = Window.partitionBy("date").orderBy(F.desc("events"), F.asc("user_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "date", "user_id", "events", F.col("rank").cast("int").alias("rank")
    ).orderBy("date", "rank")


def user_activity_summary(fact: DataFrame) -> DataFrame:
    """One profile row per non-null user: activity span, volume, days, sessions, purchases, net value.

    Rows are first reduced to one per (user, date, session), so the distinct
    counts of the second step run over far fewer rows than the events.
    """
    per_session_day = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "date", "session_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.sum("value").alias("net_value"),
        )
    )
    return per_session_day.groupBy("user_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").cast("bigint").alias("events"),
        F.countDistinct("date").alias("active_days"),
        F.countDistinct("session_id").alias("sessions"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("net_value"), F.lit(0)).cast("decimal(20,2)").alias("net_value"),
    )


# Checking SQL (DuckDB dialect) over a view named ``fact_event``; tests compare
# each operator with the statement named after it.

DAILY_ACTIVE_USERS_SQL = """
SELECT date, COUNT(DISTINCT user_id) AS dau
FROM fact_event GROUP BY date ORDER BY date
"""

PREVIEW_DAILY_ACTIVE_USERS_SQL = """
SELECT date, COUNT(DISTINCT user_id) AS dau
FROM fact_event GROUP BY date ORDER BY date LIMIT 10
"""

DAU_BY_COUNTRY_SQL = """
SELECT date, country, COUNT(DISTINCT user_id) AS dau
FROM fact_event GROUP BY date, country
"""

WEEKLY_ACTIVE_USERS_SQL = """
WITH days AS (SELECT DISTINCT date FROM fact_event),
     active AS (SELECT DISTINCT user_id, date FROM fact_event WHERE user_id IS NOT NULL)
SELECT d.date, CAST(COUNT(DISTINCT a.user_id) AS BIGINT) AS wau
FROM days d LEFT JOIN active a ON a.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date ORDER BY d.date
"""

MONTHLY_ACTIVE_USERS_SQL = """
WITH days AS (SELECT DISTINCT date FROM fact_event),
     active AS (SELECT DISTINCT user_id, date FROM fact_event WHERE user_id IS NOT NULL)
SELECT d.date, CAST(COUNT(DISTINCT a.user_id) AS BIGINT) AS mau
FROM days d LEFT JOIN active a ON a.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date ORDER BY d.date
"""

DAU_MAU_RATIO_SQL = """
WITH days AS (SELECT date, COUNT(DISTINCT user_id) AS dau FROM fact_event GROUP BY date),
     active AS (SELECT DISTINCT user_id, date FROM fact_event WHERE user_id IS NOT NULL),
     monthly AS (
       SELECT d.date, d.dau, COUNT(DISTINCT a.user_id) AS mau
       FROM days d LEFT JOIN active a ON a.date BETWEEN d.date - 29 AND d.date
       GROUP BY d.date, d.dau)
SELECT date, CAST(dau AS BIGINT) AS dau, CAST(mau AS BIGINT) AS mau,
       CAST(dau AS DOUBLE) / NULLIF(mau, 0) AS stickiness
FROM monthly ORDER BY date
"""

NEW_VS_RETURNING_USERS_SQL = """
WITH firsts AS (SELECT user_id, MIN(date) AS first_date FROM fact_event
                WHERE user_id IS NOT NULL GROUP BY user_id),
     days AS (SELECT DISTINCT user_id, date FROM fact_event)
SELECT d.date,
       COUNT(d.user_id) AS active_users,
       CAST(COUNT(*) FILTER (WHERE d.date = f.first_date) AS BIGINT) AS new_users,
       COUNT(d.user_id) - CAST(COUNT(*) FILTER (WHERE d.date = f.first_date) AS BIGINT) AS returning_users
FROM days d LEFT JOIN firsts f ON d.user_id = f.user_id
GROUP BY d.date ORDER BY d.date
"""

TOP_USERS_PER_DAY_SQL = """
SELECT date, user_id, events, CAST(rank AS INTEGER) AS rank FROM (
  SELECT date, user_id, COUNT(*) AS events,
         ROW_NUMBER() OVER (PARTITION BY date ORDER BY COUNT(*) DESC, user_id ASC) AS rank
  FROM fact_event WHERE user_id IS NOT NULL GROUP BY date, user_id)
WHERE rank <= 10 ORDER BY date, rank
"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, MIN(event_ts) AS first_ts, MAX(event_ts) AS last_ts,
       COUNT(*) AS events, COUNT(DISTINCT date) AS active_days,
       COUNT(DISTINCT session_id) AS sessions,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(20,2)) AS net_value
FROM fact_event WHERE user_id IS NOT NULL GROUP BY user_id
"""
