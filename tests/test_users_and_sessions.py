"""Sessions, cohorts, country history, SQL files and personal data on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import cohorts, sessions
from clickstar.plans import personal_data, sql
from clickstar.schemas import FACT_EVENT
from clickstar.session import new_work_folder

T = dt.datetime


def facts(spark, rows):
    """Made-up fact rows from (user_id, session_id, event_type, event_ts, value)."""
    full = [(n, n, u, kind, None, s, ts, ts.date(), None, value) for n, (u, s, kind, ts, value) in enumerate(rows, 1)]
    return spark.createDataFrame(full, FACT_EVENT)


def test_only_a_pause_longer_than_the_gap_splits_a_session(spark):
    times = [T(2024, 1, 1, 23, 50), T(2024, 1, 2, 0, 20), T(2024, 1, 2, 0, 50, 1), T(2024, 1, 2, 0, 50, 1)]
    rows = [(1, s, "view", ts, None) for s, ts in zip(("a", None, "b", "c"), times)] + [(None, "a", "view", times[0], None)]
    found = sorted(map(tuple, sessions.sessionize(facts(spark, rows)).collect()))
    assert found == [(1, times[0], times[1], 2, 1), (1, times[2], times[3], 2, 2)]


def test_sessions_of_a_dominant_user_add_up_and_never_overlap(spark):
    draw = random.Random(3)
    start = T(2024, 3, 1)
    rows = [(7 if draw.random() < 0.5 else draw.randint(10, 40), str(draw.randint(1, 9)), "view", start + dt.timedelta(seconds=draw.randint(0, 10**6)), None) for _ in range(3000)]
    fact = facts(spark, rows).repartition(16)
    found = sorted(map(tuple, sessions.sessionize(fact, dt.timedelta(minutes=7)).collect()))
    assert sum(row[3] for row in found) == len(rows)
    for (user, _, end, *_), (following, begin, *_) in zip(found, found[1:]):
        assert user != following or begin - end > dt.timedelta(minutes=7)
    with pytest.raises(ValueError):
        sessions.sessionize(fact, dt.timedelta(0))


VALUES = [
    (1, None, "purchase", T(2024, 1, 3), Decimal("10.00")),
    (1, None, "refund", T(2024, 1, 16), Decimal("-3.35")),
    (2, None, "view", T(2024, 1, 7), None),
    (3, None, "purchase", T(2024, 1, 8), Decimal("0.50")),
    (None, None, "purchase", T(2024, 1, 23), Decimal("99.00")),
]


def test_cohorts_keep_a_row_for_quiet_weeks(spark):
    found = sorted(map(tuple, cohorts.cohort_lifetime_value(facts(spark, VALUES)).collect()))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    ten, left, half = Decimal("10.00"), Decimal("6.65"), Decimal("0.50")
    assert found == [
        (first, 0, 2, ten, 5.0), (first, 1, 2, ten, 5.0), (first, 2, 2, left, 3.33), (first, 3, 2, left, 3.33),
        (second, 0, 1, half, 0.5), (second, 1, 1, half, 0.5), (second, 2, 1, half, 0.5),
    ]


def test_growth_accounting_explains_each_week(spark):
    found = sorted(map(tuple, cohorts.user_growth_accounting(facts(spark, VALUES)).collect()))
    days = [dt.date(2024, 1, 1 + 7 * week) for week in range(4)]
    assert found == [(days[0], 2, 2, 0, 0, 0), (days[1], 1, 1, 0, 0, 2), (days[2], 1, 0, 0, 1, 1), (days[3], 0, 0, 0, 0, 1)]
    assert cohorts.user_growth_accounting(facts(spark, [])).count() == 0


def test_statements_end_at_semicolons_outside_quotes_and_comments():
    text = """-- a; comment
SELECT ';' AS a, "it\\"s;" AS b

FROM t /* ; */ WHERE x - 1 / 2 > 0;
;  -- nothing here;
SELECT `odd;name` FROM t
"""
    first, second = sql.split_statements(text)
    assert first.startswith("-- a; comment") and first.endswith("> 0")
    assert second.endswith("SELECT `odd;name` FROM t")
    assert sql.split_statements("\n -- only a comment") == []


def test_a_callers_sql_file_with_a_join_and_a_view(spark, tmp_path):
    tables = {
        "fact_event": facts(spark, VALUES),
        "dim_user": spark.createDataFrame([(1, "IN"), (2, None)], "user_id bigint, country string"),
    }
    path = tmp_path / "own.sql"
    path.write_text(
        "CREATE OR REPLACE TEMPORARY VIEW buyers AS SELECT user_id FROM fact_event WHERE event_type = 'purchase';\n"
        "SELECT * FROM dim_user WHERE false;\n"
        "SELECT d.user_id, d.country, d.country, 'é;' FROM dim_user d LEFT JOIN buyers b ON b.user_id = d.user_id ORDER BY 1",
        "utf-8",
    )
    found = sql.run_statements(spark, tables, sql.read_sql_file(spark, str(path))).collect()
    assert [(r.statement_no, list(r.row_values)) for r in found] == [(3, ["1", "IN", "IN", "é;"]), (3, ["2", None, None, "é;"])]


def test_erasing_rewrites_only_files_that_hold_the_users(spark):
    folder = new_work_folder(spark, "erase-test")
    users = spark.range(100).select(F.col("id").cast("string").alias("user_id"), F.lit("x").alias("note"))
    more = spark.createDataFrame([(" 7.0 ", "padded"), ("7x", "junk"), (None, "none")], "user_id string, note string")
    users.union(more).repartitionByRange(8, "user_id").write.parquet(folder)
    before = spark.read.parquet(folder)
    left = personal_data.erase_users(spark, [folder], [7, 7, 1000], f"{folder}-new")
    assert len(left) > len(before.inputFiles()) // 2 and left[-1] == f"{folder}-new"
    after = spark.read.parquet(*left)
    assert {r.user_id for r in before.exceptAll(after).collect()} == {"7", " 7.0 "}
    assert (before.count(), after.count()) == (103, 101)
    assert personal_data.erase_users(spark, left, [7], f"{folder}-again") == left


def test_exported_rows_are_those_that_erasing_removes(spark, sf0001):
    exported = {r.table_name: r["count"] for r in jobs.export_user_data(spark, sf0001).groupBy("table_name").count().collect()}
    removed = {r.table_name: r.rows_removed for r in jobs.erase_users(spark, sf0001).collect() if r.rows_removed}
    assert exported == removed
