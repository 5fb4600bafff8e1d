"""Revenue metrics from event values: purchases are positive, refunds negative.

Sums are exact decimals with two places (``decimal(20,2)``), 0.00 when empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.rates import rounded_ratio

PURCHASE = "purchase"
REFUND = "refund"


def _money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(20,2)")


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Daily purchase count, gross revenue, refunds and net revenue."""
    is_purchase = F.col("event_type") == PURCHASE
    is_refund = F.col("event_type") == REFUND
    return (
        fact.groupBy("date")
        .agg(
            F.count_if(is_purchase).alias("purchases"),
            _money(F.sum(F.when(is_purchase, F.col("value")))).alias("gross_revenue"),
            _money(F.sum(F.when(is_refund, F.col("value")))).alias("refunds"),
            _money(F.sum("value")).alias("net_revenue"),
        )
        .orderBy("date")
    )


def revenue_by_country(fact: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and net revenue per reported country (null is a group).

    Rows are reduced per (country, user) first; buyers are then counted without a
    distinct aggregate.
    """
    per_user = fact.groupBy("country", "user_id").agg(
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
        F.sum("value").alias("net"),
    )
    return per_user.groupBy("country").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.count_if(F.col("user_id").isNotNull() & (F.col("purchases") > 0)).alias("buyers"),
        _money(F.sum("net")).alias("net_revenue"),
    )


def average_revenue_per_user(fact: DataFrame) -> DataFrame:
    """Daily net revenue, daily active users and their ratio rounded to cents."""
    per_user = fact.groupBy("date", "user_id").agg(F.sum("value").alias("net"))
    daily = per_user.groupBy("date").agg(
        F.count("user_id").alias("dau"),
        _money(F.sum("net")).alias("net_revenue"),
    )
    cents = (F.col("net_revenue") * 100).cast("decimal(38,0)")
    return daily.select(
        "date", "dau", "net_revenue", rounded_ratio(cents, F.col("dau"), scale=1).alias("arpu")
    ).orderBy("date")


def purchase_value_percentiles(fact: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of purchase amounts per date.

    Continuous percentiles with linear interpolation. Spark's exact percentile
    keeps one counter per distinct amount, merged map-side, so memory follows the
    number of distinct cent amounts, not the number of purchases.
    """
    values = fact.where((F.col("event_type") == PURCHASE) & F.col("value").isNotNull())
    stats = values.groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile(F.col("value").cast("double"), [0.5, 0.9, 0.99]).alias("_p"),
    )
    return stats.select(
        "date",
        "purchases",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    ).orderBy("date")


def time_to_first_purchase(fact: DataFrame) -> DataFrame:
    """For each buyer, seconds from their first event to their first purchase."""
    per_user = (
        fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.min(F.when(F.col("event_type") == PURCHASE, F.col("event_ts"))).alias(
                "first_purchase_ts"
            ),
        )
    )
    return per_user.where(F.col("first_purchase_ts").isNotNull()).select(
        "user_id",
        "first_ts",
        "first_purchase_ts",
        F.timestamp_diff("SECOND", F.col("first_ts"), F.col("first_purchase_ts")).alias(
            "seconds_to_purchase"
        ),
    )


# Checking SQL (DuckDB dialect) over a view named ``fact_event``.

DAILY_REVENUE_SQL = """
SELECT date,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(value) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(COALESCE(SUM(value) FILTER (WHERE event_type = 'refund'), 0) AS DECIMAL(20,2)) AS refunds,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(20,2)) AS net_revenue
FROM fact_event GROUP BY date ORDER BY date
"""

REVENUE_BY_COUNTRY_SQL = """
SELECT country,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buyers,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(20,2)) AS net_revenue
FROM fact_event GROUP BY country
"""

AVERAGE_REVENUE_PER_USER_SQL = """
WITH daily AS (
  SELECT date, COUNT(DISTINCT user_id) AS dau,
         CAST(COALESCE(SUM(value), 0) AS DECIMAL(20,2)) AS net_revenue
  FROM fact_event GROUP BY date)
SELECT date, CAST(dau AS BIGINT) AS dau, net_revenue,
       CAST(sign(CAST(net_revenue * 100 AS BIGINT))
            * ((2 * abs(CAST(net_revenue * 100 AS BIGINT)) + dau) // NULLIF(2 * dau, 0)) AS DOUBLE) / 100 AS arpu
FROM daily ORDER BY date
"""

PURCHASE_VALUE_PERCENTILES_SQL = """
SELECT date, COUNT(*) AS purchases,
       quantile_cont(CAST(value AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(value AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(value AS DOUBLE), 0.99) AS p99
FROM fact_event WHERE event_type = 'purchase' AND value IS NOT NULL
GROUP BY date ORDER BY date
"""

TIME_TO_FIRST_PURCHASE_SQL = """
SELECT user_id, MIN(event_ts) AS first_ts,
       MIN(event_ts) FILTER (WHERE event_type = 'purchase') AS first_purchase_ts,
       CAST(date_diff('second', MIN(event_ts), MIN(event_ts) FILTER (WHERE event_type = 'purchase')) AS BIGINT)
         AS seconds_to_purchase
FROM fact_event WHERE user_id IS NOT NULL GROUP BY user_id
HAVING COUNT(*) FILTER (WHERE event_type = 'purchase') > 0
"""
