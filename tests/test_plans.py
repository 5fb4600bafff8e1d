"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from clickstar import jobs

ANALYSES = [
    "daily_active_users",
    "top_event_types",
    "day7_retention",
    "session_funnel",
    "weekly_active_users",
    "monthly_active_users",
    "new_vs_returning_users",
    "retention_curve",
    "rolling_retention_7d",
    "new_user_retention",
    "daily_event_counts",
    "user_activity_summary",
    "session_summary",
    "ordered_session_funnel",
    "daily_revenue",
    "revenue_by_country",
    "top_users_per_day",
    "time_to_first_purchase",
    "dedupe_fact_events",
    "duplicate_events_report",
    "cross_user_sessions",
    "clean_events",
]


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is an ordering, i.e. with no partition keys."""
    specs = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    return [spec for spec in specs if " ASC" in spec or " DESC" in spec]


def test_the_window_check_sees_a_global_window(spark, sf0001):
    # Key numbering takes a running total over one row per input partition on purpose.
    assert unpartitioned_windows(formatted_plan(jobs.assign_event_keys(spark, sf0001)))


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_global_window(spark, sf0001, name):
    plan = formatted_plan(getattr(jobs, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert not unpartitioned_windows(plan)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("daily_active_users", {"user_id", "date"}),
        ("session_funnel", {"event_type", "session_id"}),
        ("day7_retention", {"user_id", "date"}),
        ("top_event_types", {"event_type", "date"}),
    ],
)
def test_scans_read_only_needed_columns(spark, sf0001, name, columns):
    plan = formatted_plan(getattr(jobs, name)(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read <= columns, (read, columns)


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf0001):
    for name in ("top_event_types", "top_users_per_day"):
        assert "WindowGroupLimit" in formatted_plan(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["dau_mau_ratio", "weekly_active_users", "monthly_active_users"])
def test_trailing_counts_scan_the_facts_once(spark, sf0001, name):
    assert len(re.findall(r"ReadSchema", formatted_plan(getattr(jobs, name)(spark, sf0001)))) == 1


def test_few_repeated_events_leave_fact_rows_where_they_are(spark, sf0001):
    plan = formatted_plan(jobs.dedupe_fact_events(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "Arguments: hashpartitioning" not in plan
