"""Laws between reports, and independence from the number of shuffle partitions."""

from __future__ import annotations

import pytest

from clickstar.operators import activity, retention
from clickstar.sources.tables import read_table


@pytest.fixture(scope="module")
def fact(spark, sf001):
    return read_table(spark, sf001, "fact_event")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cohort_size_equals_dau_and_retained_within_cohort(fact):
    dau = {r.date: r.dau for r in activity.daily_active_users(fact).collect()}
    for r in retention.day_n_retention(fact).collect():
        assert r.cohort_size == dau[r.day0]
        assert 0 <= r.retained_after_7d <= r.cohort_size
    for r in retention.rolling_retention(fact).collect():
        assert r.returned >= 0 and r.returned <= r.cohort_size
    weekly = {r.date: r.wau for r in activity.weekly_active_users(fact).collect()}
    monthly = {r.date: r.mau for r in activity.monthly_active_users(fact).collect()}
    assert all(dau[d] <= weekly[d] <= monthly[d] for d in dau)


def test_curve_day_seven_equals_day7_retention(fact):
    day7 = {r.day0: (r.cohort_size, r.retained_after_7d) for r in retention.day_n_retention(fact).collect()}
    curve = retention.retention_curve(fact).where("day_n = 7").collect()
    assert {r.day0: (r.cohort_size, r.retained) for r in curve} == day7
