"""Approximate distinct counts and quantiles in small fixed memory.

Distinct users and sessions use HyperLogLog sketches: per-day sketches are a
few kilobytes whatever the volume, merge map-side, and union across days, so
trailing-window counts never revisit the events. Quantiles use Spark's
``percentile_approx`` with a rank-error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: 2^14 buckets, about 0.8 % standard error.
SKETCH_LG_K = 14
# Relative standard deviation asked of approx_count_distinct.
COUNT_RSD = 0.01


def approx_daily_active_users(fact: DataFrame) -> DataFrame:
    """Estimated distinct non-null users per date."""
    return (
        fact.groupBy("date")
        .agg(F.approx_count_distinct("user_id", COUNT_RSD).cast("double").alias("dau_estimate"))
        .orderBy("date")
    )


def approx_daily_sessions(fact: DataFrame) -> DataFrame:
    """Estimated distinct non-null session ids per date."""
    return (
        fact.groupBy("date")
        .agg(
            F.approx_count_distinct("session_id", COUNT_RSD).cast("double").alias(
                "sessions_estimate"
            )
        )
        .orderBy("date")
    )


def daily_user_sketches(fact: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the non-null users of each date with rows.

    A date whose rows all lack a user gets a null sketch.
    """
    return fact.groupBy("date").agg(
        F.hll_sketch_agg(F.col("user_id"), SKETCH_LG_K).alias("sketch")
    )


def approx_weekly_active_users(fact: DataFrame, days: int = 7) -> DataFrame:
    """Estimated distinct users in the ``days`` days ending on each date, from merged day sketches.

    Each day's sketch is sent to the ``days`` dates whose window contains it and
    unioned there; only dates that have rows are reported.
    """
    sketches = daily_user_sketches(fact)
    spread = sketches.where(F.col("sketch").isNotNull()).select(
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("date"),
        "sketch",
    )
    merged = spread.groupBy("date").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    dates = sketches.select("date")
    return (
        dates.join(merged, "date", "left")
        .select(
            "date",
            F.coalesce(F.hll_sketch_estimate("sketch").cast("double"), F.lit(0.0)).alias(
                "wau_estimate"
            ),
        )
        .orderBy("date")
    )


def approx_day7_retention(fact: DataFrame, days: int = 7) -> DataFrame:
    """Day-``days`` retention estimated from per-day user sketches.

    The retained users of day d are the intersection of the user sets of d and
    d + ``days``, estimated by inclusion-exclusion: |A| + |B| - |A ∪ B|, clipped
    to [0, |A|]. Dates whose follow-up day has no data get 0.
    """
    sketches = daily_user_sketches(fact)
    later = sketches.select(
        F.date_sub("date", days).alias("date"), F.col("sketch").alias("later_sketch")
    )
    joined = sketches.join(later, "date", "left")
    cohort = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))
    follow = F.coalesce(F.hll_sketch_estimate("later_sketch"), F.lit(0))
    both = F.when(
        F.col("sketch").isNotNull() & F.col("later_sketch").isNotNull(),
        F.hll_sketch_estimate(F.hll_union("sketch", "later_sketch", True)),
    )
    # least/greatest skip nulls, so a missing follow-up day must be handled first.
    retained = F.when(
        both.isNotNull(), F.greatest(F.lit(0), F.least(cohort, cohort + follow - both))
    ).otherwise(F.lit(0))
    result = joined.select(
        F.col("date").alias("day0"),
        F.coalesce(retained, F.lit(0)).cast("double").alias("retained_estimate"),
        cohort.cast("double").alias("cohort_estimate"),
    )
    return result.select(
        "day0",
        "retained_estimate",
        "cohort_estimate",
        F.round(
            F.col("retained_estimate") * 100 / F.nullif(F.col("cohort_estimate"), F.lit(0.0)), 2
        ).alias("retention_pct_estimate"),
    ).orderBy("day0")


def approx_purchase_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile purchase amounts per date with rank error about 1/accuracy.

    The returned values are amounts that occur in that date's purchases.
    """
    values = fact.where((F.col("event_type") == "purchase") & F.col("value").isNotNull())
    stats = values.groupBy("date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return stats.select(
        "date",
        "purchases",
        F.col("_q")[0].alias("q50"),
        F.col("_q")[1].alias("q90"),
        F.col("_q")[2].alias("q99"),
    ).orderBy("date")
