"""Sketch estimates against exact counts, components against union-find, transitions against a scan."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from clickstar.operators import activity, approx, events, graph
from clickstar.sources.tables import read_table


def fact(spark, data_root, folder="sf0.01"):
    return read_table(spark, os.path.join(data_root, folder), "fact_event")


def test_daily_and_weekly_estimates_within_five_percent(spark, data_root):
    f = fact(spark, data_root)
    exact = {r.date: r.dau for r in activity.daily_active_users(f).collect()}
    for r in approx.approx_daily_active_users(f).collect():
        assert abs(r.dau_estimate - exact[r.date]) <= 0.05 * exact[r.date]
    weekly = {r.date: r.wau for r in activity.weekly_active_users(f).collect()}
    estimates = approx.approx_weekly_active_users(f).collect()
    assert {r.date for r in estimates} == set(weekly)
    for r in estimates:
        assert abs(r.wau_estimate - weekly[r.date]) <= 0.05 * weekly[r.date]


def test_session_estimates_within_five_percent(spark, data_root):
    f = fact(spark, data_root)
    exact = {
        r.date: r.n
        for r in f.groupBy("date").agg(F.countDistinct("session_id").alias("n")).collect()
    }
    for r in approx.approx_daily_sessions(f).collect():
        assert abs(r.sessions_estimate - exact[r.date]) <= 0.05 * max(exact[r.date], 1)


def test_quantiles_are_values_within_rank_error(spark, data_root):
    f = fact(spark, data_root)
    values: dict = {}
    for r in f.where("event_type = 'purchase' AND value IS NOT NULL").select("date", "value").collect():
        values.setdefault(r.date, []).append(float(r.value))
    for r in approx.approx_purchase_value_quantiles(f).collect():
        day = sorted(values[r.date])
        assert r.purchases == len(day)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert v in day
            below = sum(x < v for x in day) / len(day)
            at_or_below = sum(x <= v for x in day) / len(day)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def union_find_components(pairs, users):
    parent = {u: u for u in users}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    by_session: dict = {}
    for session, user in pairs:
        by_session.setdefault(session, []).append(user)
    for members in by_session.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {u: find(u) for u in users}
    smallest: dict = {}
    for u, root in roots.items():
        smallest[root] = min(smallest.get(root, u), u)
    sizes = Counter(roots.values())
    return {u: (smallest[roots[u]], sizes[roots[u]]) for u in users}


def test_components_match_union_find(spark, data_root):
    for folder in ("sf0.01", "odd"):
        f = fact(spark, data_root, folder)
        rows = f.select("session_id", "user_id").collect()
        users = {r.user_id for r in rows if r.user_id is not None}
        pairs = {(r.session_id, r.user_id) for r in rows if r.user_id is not None and r.session_id is not None}
        expected = union_find_components(sorted(pairs), users)
        got = {r.user_id: (r.component_id, r.component_size) for r in graph.user_session_components(f).collect()}
        assert got == expected


def test_transitions_survive_sessions_split_over_many_partitions(spark, data_root):
    f = fact(spark, data_root, "sf0.001")
    rows = sorted(
        (r.session_id, r.event_ts, r.event_key, r.event_type)
        for r in f.where("session_id IS NOT NULL").collect()
    )
    expected = Counter(
        (a[3], b[3]) for a, b in zip(rows, rows[1:]) if a[0] == b[0]
    )
    for partitions in (1, 7, 200):
        got = {
            (r.event_type, r.next_event_type): r.transitions
            for r in events.session_next_event_counts(f, partitions=partitions).collect()
        }
        assert got == dict(expected)


def test_sketch_retention_close_to_exact(spark, data_root):
    from clickstar.operators import retention

    f = fact(spark, data_root)
    exact = {r.day0: r for r in retention.day_n_retention(f).collect()}
    for r in approx.approx_day7_retention(f).collect():
        e = exact[r.day0]
        assert abs(r.cohort_estimate - e.cohort_size) <= 0.05 * e.cohort_size
        assert abs(r.retained_estimate - e.retained_after_7d) <= 0.05 * e.cohort_size + 1


def test_one_session_of_very_many_users_is_one_component(spark):
    # Made-up links: one session shared by 5,000 users, a chain of 40 users, and one user alone.
    rows = [("hub", user) for user in range(1000, 6000)] + [("own", 7)]
    rows += [(f"s{i}", user) for i in range(39) for user in (100 + i, 101 + i)]
    f = spark.createDataFrame(rows, "session_id string, user_id bigint")
    sizes = {(r.component_id, r.component_size) for r in graph.user_session_components(f).collect()}
    assert sizes == {(1000, 5000), (100, 40), (7, 1)}
