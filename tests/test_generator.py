"""The synthetic event generator: shape, ranges, frequencies and repeatability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickstar.operators.cleaning import clean_events
from clickstar.sources.generator import generate_events

START = dt.datetime(2024, 1, 1)


def test_rows_are_repeatable_and_independent_of_partitions(spark):
    a = generate_events(spark, 5000, START, partitions=2).collect()
    b = generate_events(spark, 5000, START, partitions=9).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_ranges_and_frequencies(spark):
    n = 200_000
    df = generate_events(spark, n, START, partitions=8).withColumn("batch_id", F.lit(1)).withColumn(
        "source_file", F.lit("landing/events/2024-01-31/gen.csv")
    )
    cleaned = clean_events(df)
    assert cleaned.count() == n
    stats = cleaned.agg(
        F.min("user_id"), F.max("user_id"), F.min("event_timestamp"), F.max("event_timestamp")
    ).first()
    assert stats[0] >= 1 and stats[1] < 200_000
    assert stats[2] >= START and stats[3] < START + dt.timedelta(days=30)
    shares = {r.event_type: r["count"] / n for r in df.groupBy("event_type").count().collect()}
    assert abs(shares["view"] - 0.6 * 0.999) < 0.01
    assert abs(shares["purchase"] - 0.05 * 0.999) < 0.005
    assert 0.0005 < shares[None] < 0.0015
    purchases = cleaned.where("event_type = 'purchase'").agg(F.avg("value")).first()[0]
    assert 75 < float(purchases) < 85
    assert cleaned.where("event_type <> 'purchase' AND value <> 0").count() == 0
