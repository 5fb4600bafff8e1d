"""Cohort retention over user-days.

All variants deduplicate events to ``(user_id, date)`` pairs first and then use
a window partitioned by user and ordered by day number, with a range frame that
looks a fixed number of days ahead. That is one shuffle of user-days and no
self-join; the per-user frame is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.rates import percent

def _day():
    return F.unix_date(F.col("date"))


def _by_user_days():
    return Window.partitionBy("user_id").orderBy(_day())


def _active_on(offset_from: int, offset_to: int):
    """True when the same user has a row between ``offset_from`` and ``offset_to`` days later."""
    hits = F.count(F.lit(1)).over(_by_user_days().rangeBetween(offset_from, offset_to))
    return F.col("user_id").isNotNull() & (hits > 0)


def day_n_retention(fact: DataFrame, days: int = 7) -> DataFrame:
    """For each date, how many of its active users are active again exactly ``days`` later.

    Users join the cohort of every date they are active. Dates whose follow-up
    day lies beyond the data still appear, with 0 retained.
    """
    flagged = fact.select("user_id", "date").distinct().select(
        "date", "user_id", _active_on(days, days).alias("retained")
    )
    counts = flagged.groupBy(F.col("date").alias("day0")).agg(
        F.count_if("retained").alias("retained_after_7d"),
        F.count("user_id").alias("cohort_size"),
    )
    return counts.select(
        "day0",
        "retained_after_7d",
        "cohort_size",
        percent(F.col("retained_after_7d"), F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("day0")


def rolling_retention(fact: DataFrame, days: int = 7) -> DataFrame:
    """For each date, how many of its active users come back on any of the next ``days`` days."""
    flagged = (
        fact.where(F.col("user_id").isNotNull())
        .select("user_id", "date")
        .distinct()
        .select("date", "user_id", _active_on(1, days).alias("returned"))
    )
    counts = flagged.groupBy(F.col("date").alias("day0")).agg(
        F.count("user_id").alias("cohort_size"),
        F.count_if("returned").alias("returned"),
    )
    return counts.select(
        "day0",
        "cohort_size",
        "returned",
        percent(F.col("returned"), F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("day0")


def new_user_retention(fact: DataFrame, days: int = 7) -> DataFrame:
    """Of the users first seen on each date, how many are active exactly ``days`` later."""
    first_date = F.min("date").over(Window.partitionBy("user_id"))
    flagged = (
        fact.where(F.col("user_id").isNotNull())
        .select("user_id", "date")
        .distinct()
        .select(
            "date",
            "user_id",
            (F.col("date") == first_date).alias("is_first"),
            _active_on(days, days).alias("retained"),
        )
        .where("is_first")
    )
    counts = flagged.groupBy(F.col("date").alias("day0")).agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if("retained").alias("retained_after_7d"),
    )
    return counts.select(
        "day0",
        "new_users",
        "retained_after_7d",
        percent(F.col("retained_after_7d"), F.col("new_users")).alias("retention_pct"),
    ).orderBy("day0")


def retention_curve(fact: DataFrame, max_days: int = 30) -> DataFrame:
    """Day-N retention for every date with rows and every N from 1 to ``max_days``.

    Each user-day collects the day numbers of the same user's activity in the
    following ``max_days`` days (at most ``max_days`` values), which become the
    offsets N at which that user counts as retained.
    """
    active = fact.where(F.col("user_id").isNotNull()).select("user_id", "date").distinct()
    ahead = active.select(
        "date",
        _day().alias("_day"),
        F.collect_list(_day()).over(_by_user_days().rangeBetween(1, max_days)).alias("_ahead"),
    )
    offsets = ahead.select(
        "date", F.explode(F.transform("_ahead", lambda d: d - F.col("_day"))).alias("day_n")
    )
    retained = offsets.groupBy(F.col("date").alias("day0"), "day_n").agg(
        F.count(F.lit(1)).alias("retained")
    )
    cohorts = fact.select("user_id", "date").distinct().groupBy(F.col("date").alias("day0")).agg(
        F.count("user_id").alias("cohort_size")
    )
    grid = cohorts.select(
        "day0", "cohort_size", F.explode(F.sequence(F.lit(1), F.lit(max_days))).alias("day_n")
    )
    joined = grid.join(retained, ["day0", "day_n"], "left")
    return joined.select(
        "day0",
        F.col("day_n").cast("int").alias("day_n"),
        "cohort_size",
        F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"),
        percent(F.coalesce(F.col("retained"), F.lit(0)), F.col("cohort_size")).alias(
            "retention_pct"
        ),
    ).orderBy("day0", "day_n")


def retention_by_country(fact: DataFrame, dim_user: DataFrame, days: int = 7) -> DataFrame:
    """Day-``days`` retention split by each user's stored country.

    Users without a ``dim_user`` row, or with a null country, form one null group.
    The join with the dimension is hash-partitioned on ``user_id``, which the
    per-user window then reuses without another shuffle.
    """
    active = fact.where(F.col("user_id").isNotNull()).select("user_id", "date").distinct()
    with_country = active.join(dim_user.select("user_id", "country"), "user_id", "left")
    flagged = with_country.select(
        "date", "country", "user_id", _active_on(days, days).alias("retained")
    )
    counts = flagged.groupBy(F.col("date").alias("day0"), "country").agg(
        F.count("user_id").alias("cohort_size"),
        F.count_if("retained").alias("retained_after_7d"),
    )
    return counts.select(
        "day0",
        "country",
        "cohort_size",
        "retained_after_7d",
        percent(F.col("retained_after_7d"), F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("day0", F.asc_nulls_last("country"))


# Checking SQL (DuckDB dialect) over views named ``fact_event`` and ``dim_user``.
# Percentages use integer arithmetic to round half up exactly.

DAY7_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date FROM fact_event),
     marked AS (SELECT date, EXISTS (FROM active AS later WHERE later.user_id = active.user_id
                                     AND later.date = active.date + 7) AS came_back FROM active),
     counted AS (SELECT date AS day0, SUM(came_back::INT)::BIGINT AS retained_after_7d, COUNT(*) AS cohort_size
                 FROM marked GROUP BY ALL)
SELECT *, CAST((20000 * retained_after_7d + cohort_size) // (2 * cohort_size) AS DOUBLE) / 100 AS retention_pct
FROM counted ORDER BY day0
"""

ROLLING_RETENTION_7D_SQL = """
WITH days AS (SELECT DISTINCT user_id, date FROM fact_event WHERE user_id IS NOT NULL),
     flagged AS (
       SELECT c.date AS day0, c.user_id,
              EXISTS (SELECT 1 FROM days d WHERE d.user_id = c.user_id
                      AND d.date BETWEEN c.date + 1 AND c.date + 7) AS back
       FROM days c),
     agg AS (SELECT day0, COUNT(*) AS cohort_size, COUNT(*) FILTER (WHERE back) AS returned
             FROM flagged GROUP BY day0)
SELECT day0, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(returned AS BIGINT) AS returned,
       CAST((20000 * returned + cohort_size) // NULLIF(2 * cohort_size, 0) AS DOUBLE) / 100 AS retention_pct
FROM agg ORDER BY day0
"""

NEW_USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, date FROM fact_event WHERE user_id IS NOT NULL),
     firsts AS (SELECT user_id, MIN(date) AS day0 FROM days GROUP BY user_id),
     agg AS (
       SELECT f.day0, COUNT(*) AS new_users, COUNT(d.user_id) AS retained_after_7d
       FROM firsts f LEFT JOIN days d ON d.user_id = f.user_id AND d.date = f.day0 + 7
       GROUP BY f.day0)
SELECT day0, CAST(new_users AS BIGINT) AS new_users, CAST(retained_after_7d AS BIGINT) AS retained_after_7d,
       CAST((20000 * retained_after_7d + new_users) // NULLIF(2 * new_users, 0) AS DOUBLE) / 100 AS retention_pct
FROM agg ORDER BY day0
"""

RETENTION_CURVE_SQL = """
WITH days AS (SELECT DISTINCT user_id, date FROM fact_event),
     cohorts AS (SELECT date AS day0, COUNT(user_id) AS cohort_size FROM days GROUP BY date),
     grid AS (SELECT day0, cohort_size, CAST(n AS INTEGER) AS day_n
              FROM cohorts, range(1, 31) AS r(n)),
     hits AS (
       SELECT c.date AS day0, CAST(d.date - c.date AS INTEGER) AS day_n, COUNT(*) AS retained
       FROM days c JOIN days d ON c.user_id = d.user_id
        AND d.date BETWEEN c.date + 1 AND c.date + 30
       GROUP BY 1, 2)
SELECT g.day0, g.day_n, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(COALESCE(h.retained, 0) AS BIGINT) AS retained,
       CAST((20000 * COALESCE(h.retained, 0) + g.cohort_size) // NULLIF(2 * g.cohort_size, 0) AS DOUBLE) / 100
         AS retention_pct
FROM grid g LEFT JOIN hits h ON g.day0 = h.day0 AND g.day_n = h.day_n
ORDER BY g.day0, g.day_n
"""

RETENTION_BY_COUNTRY_SQL = """
WITH days AS (SELECT DISTINCT f.user_id, f.date, u.country
              FROM fact_event f LEFT JOIN dim_user u ON f.user_id = u.user_id
              WHERE f.user_id IS NOT NULL),
     agg AS (
       SELECT c.date AS day0, c.country, COUNT(*) AS cohort_size, COUNT(d.user_id) AS retained_after_7d
       FROM days c LEFT JOIN (SELECT DISTINCT user_id, date FROM days) d
         ON c.user_id = d.user_id AND d.date = c.date + 7
       GROUP BY c.date, c.country)
SELECT day0, country, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(retained_after_7d AS BIGINT) AS retained_after_7d,
       CAST((20000 * retained_after_7d + cohort_size) // NULLIF(2 * cohort_size, 0) AS DOUBLE) / 100 AS retention_pct
FROM agg ORDER BY day0, country ASC NULLS LAST
"""
