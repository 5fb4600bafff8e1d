"""Quality reports find violations planted in small tables built by the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from clickstar.operators import cleaning, quality
from clickstar.schemas import DIM_EVENT_TYPE, DIM_USER, EVENT_LOG, FACT_EVENT

T0 = dt.datetime(2024, 1, 1, 9)
ZERO = decimal.Decimal("0.00")


def fact_row(key, event_id, user, type_id, session="s"):
    return (key, event_id, user, "view", type_id, session, T0, T0.date(), "IN", ZERO)


def test_keys_and_orphans(spark):
    # Made-up star with a repeated key, a repeated event id, a null user key and missing dimension rows.
    fact = spark.createDataFrame(
        [fact_row(1, 10, 1, 1), fact_row(1, 11, 2, 1), fact_row(2, 11, 3, 9), fact_row(3, 12, 1, None)],
        FACT_EVENT,
    )
    users = spark.createDataFrame([(1, "IN"), (2, "US"), (None, "GB"), (2, "CA")], DIM_USER)
    types = spark.createDataFrame([(1, "view"), (2, "view")], DIM_EVENT_TYPE)
    found = {
        (r.table_name, r.column_name, r.key_value, r.occurrences)
        for r in quality.check_key_uniqueness(fact, users, types).collect()
    }
    assert found == {
        ("fact_event", "event_key", "1", 2),
        ("fact_event", "event_id", "11", 2),
        ("dim_user", "user_id", None, 1),
        ("dim_user", "user_id", "2", 2),
        ("dim_event_type", "event_type", "view", 2),
    }
    orphans = {(r.event_key, r.missing) for r in quality.find_orphan_facts(fact, users, types).collect()}
    assert orphans == {(2, "user"), (2, "event_type")}


def test_domains_and_quarantine_reasons(spark):
    # Made-up raw rows, one per kind of problem.
    rows = [
        (1, "7", "s", "view", "2024-01-01T00:00:00Z", "IN", "1.00"),
        (2, None, "s", "view", "2024-01-01T00:00:00Z", "IN", "1.00"),
        (3, "1e6", "s", "view", "2024-01-01T00:00:00Z", "IN", "1.00"),
        (4, "7", "s", "view", "2024-02-30T00:00:00Z", "IN", "1.00"),
        (5, "7", "s" * 256, "view", "2024-01-01T00:00:00Z", "IN", "1.00"),
        (6, "7", "s", "view", "2024-01-01T00:00:00Z", "IN", "123456789.5"),
        (7, "7", "s", "x" * 101, "2024-01-01T00:00:00Z", "c" * 101, "abc"),
    ]
    raw = spark.createDataFrame([r + (1, "landing/events/2024-01-02/f.csv") for r in rows], EVENT_LOG)
    reasons = {r.event_id: r.reason for r in cleaning.quarantine(raw).collect()}
    assert reasons == {2: "missing_user", 3: "bad_user", 4: "bad_timestamp", 5: "too_long", 6: "bad_value", 7: "too_long"}
    assert [r.event_id for r in cleaning.clean_events(raw).collect()] == [1]
    problems = {(r.event_id, r.column_name, r.problem) for r in cleaning.check_value_domains(raw).collect()}
    assert problems == {
        (3, "user_id", "bad_user"),
        (5, "session_id", "too_long"),
        (6, "value", "bad_value"),
        (7, "event_type", "too_long"),
        (7, "country", "too_long"),
        (7, "value", "bad_value"),
    }


def test_repeated_events_keep_their_first_row(spark):
    # Made-up facts: one id with very many equal copies, one with two versions, single and null ids.
    rows = [fact_row(key, 5, 1, 1) for key in range(100, 400)]
    rows += [fact_row(7, 6, 1, 1), fact_row(3, 6, 2, None, None), fact_row(1, 8, 1, 1), fact_row(2, None, 1, 1), fact_row(4, None, 1, 1)]
    fact = spark.createDataFrame(rows, FACT_EVENT)
    assert sorted(r.event_key for r in quality.dedupe_fact_events(fact).collect()) == [1, 2, 3, 4, 100]
    assert {tuple(r) for r in quality.duplicate_events_report(fact).collect()} == {(5, 300, 1, 100, 399), (6, 2, 2, 3, 7)}
    assert quality.dedupe_fact_events(fact.where("event_key < 5")).count() == 4
