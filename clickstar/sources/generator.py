"""A distributed generator of synthetic raw event rows.

Rows are drawn from ``spark.range``; every random draw is a hash of the event id,
the seed and a per-column salt, so the rows do not depend on the number of
partitions or on which executor computes them, and any row count can be made
without a single-machine step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Event types and their probabilities.
EVENT_TYPES = (("view", 0.60), ("click", 0.25), ("add_to_cart", 0.07), ("purchase", 0.05), ("signup", 0.03))
# Countries and their probabilities.
COUNTRIES = (("IN", 0.50), ("US", 0.20), ("GB", 0.15), ("CA", 0.10), ("AU", 0.05))
USER_IDS = (1, 200_000)  # uniform, upper bound excluded
SESSION_IDS = (1, 300_000)  # uniform, upper bound excluded
SPAN_SECONDS = 60 * 60 * 24 * 30  # event times spread over 30 days from the start
PURCHASE_MEAN = 80.0  # mean of the exponential purchase amount
NULL_TYPE_RATE = 0.001  # share of rows whose event type is blanked

_UNIT = float(1 << 53)


def uniform(event_id: Column, seed: int, salt: int) -> Column:
    """A repeatable draw in [0, 1) from the event id, the seed and a salt."""
    return F.pmod(F.xxhash64(event_id, F.lit(seed), F.lit(salt)), F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def uniform_int(u: Column, low: int, high: int) -> Column:
    """An integer in [low, high) from a uniform draw ``u``."""
    return (F.lit(low) + F.floor(u * F.lit(high - low))).cast("bigint")


def weighted_choice(u: Column, choices: Sequence[tuple[str, float]]) -> Column:
    """The choice whose cumulative probability interval holds ``u``."""
    result = None
    cumulative = 0.0
    for value, weight in choices[:-1]:
        cumulative += weight
        result = (F.when(u < cumulative, F.lit(value)) if result is None else result.when(u < cumulative, F.lit(value)))
    return result.otherwise(F.lit(choices[-1][0]))


def exponential(u: Column, mean: float) -> Column:
    """An exponential draw with the given mean from a uniform draw ``u``."""
    return -F.lit(mean) * F.log1p(-u)


def generate_events(
    spark: SparkSession,
    n_rows: int = 100_000,
    start: dt.datetime | None = None,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``n_rows`` raw events in the delivered file layout (all text, as a CSV would hold).

    Columns: event_id, user_id, session_id, event_type, timestamp (ISO-8601 with
    ``Z``), country, value. Purchases carry an exponential amount rounded to cents
    (half to even); other rows carry 0.0. About 0.1 % of rows get a null type,
    after their amount is set. ``start`` defaults to 30 days before now (UTC).
    """
    if start is None:
        start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(days=30)
    ids = spark.range(1, n_rows + 1, numPartitions=partitions)
    event_id = F.col("id")
    event_type = weighted_choice(uniform(event_id, seed, 2), EVENT_TYPES)
    offset = uniform_int(uniform(event_id, seed, 3), 0, SPAN_SECONDS)
    ts = F.timestamp_add("SECOND", offset, F.lit(start).cast("timestamp_ntz"))
    amount = F.when(
        event_type == "purchase", F.bround(exponential(uniform(event_id, seed, 6), PURCHASE_MEAN), 2)
    ).otherwise(F.lit(0.0))
    kept_type = F.when(uniform(event_id, seed, 7) >= NULL_TYPE_RATE, event_type)
    return ids.select(
        event_id.alias("event_id"),
        uniform_int(uniform(event_id, seed, 1), *USER_IDS).cast("string").alias("user_id"),
        uniform_int(uniform(event_id, seed, 4), *SESSION_IDS).cast("string").alias("session_id"),
        kept_type.alias("event_type"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("timestamp"),
        weighted_choice(uniform(event_id, seed, 5), COUNTRIES).alias("country"),
        amount.cast("string").alias("value"),
    )
