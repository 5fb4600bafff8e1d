"""The stored daily-active-users table: only touched dates change, and a retry changes nothing."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from clickstar.operators.cleaning import clean_events
from clickstar.plans import refresh
from clickstar.sources.tables import read_table


def as_dict(df):
    return {r.date: r.dau for r in df.collect()}


def test_refresh_restates_touched_dates_once(spark, sf001):
    fact = read_table(spark, sf001, "fact_event")
    delivery = clean_events(read_table(spark, sf001, "event_log"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dau"
    refresh.store_daily_active_users(fact, path)
    before = as_dict(refresh.read_daily_active_users(spark, path))

    refresh.refresh_daily_active_users(fact, delivery, path)
    once = as_dict(refresh.read_daily_active_users(spark, path))
    refresh.refresh_daily_active_users(fact, delivery, path)
    twice = as_dict(refresh.read_daily_active_users(spark, path))
    assert once == twice

    touched = {r.d for r in delivery.select(F.to_date("event_timestamp").alias("d")).distinct().collect()}
    assert all(once[d] == before[d] for d in before if d not in touched)
    combined = fact.select("user_id", "date").unionByName(
        delivery.select("user_id", F.to_date("event_timestamp").alias("date"))
    )
    expected = as_dict(combined.groupBy("date").agg(F.countDistinct("user_id").alias("dau")))
    assert once == expected
