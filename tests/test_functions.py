"""Parsing, rounding and CSV round trips on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from pyspark.sql import functions as F

from clickstar.functions import parse_amount, parse_event_timestamp, parse_whole_number, percent
from clickstar.schemas import EVENT_LOG
from clickstar.sources import csv as csv_files
from clickstar.sources.csv import read_csv, write_csv

T = dt.datetime


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r.x for r in df.select(expr(F.col("t")).alias("x")).collect()]


def test_timestamps(spark):
    cases = {
        "2024-01-02T02:00:00+05:30": T(2024, 1, 1, 20, 30),
        "2024-01-01T23:59:59.600Z": T(2024, 1, 2, 0, 0, 0),
        "2024-01-01T10:00:00.499999Z": T(2024, 1, 1, 10, 0, 0),
        "2024-01-01 10:00:00": T(2024, 1, 1, 10, 0, 0),
        "2024-01-01": T(2024, 1, 1),
        "2024-01-01T10:00:00-05:00": T(2024, 1, 1, 15, 0, 0),
        "2026-02-30T10:00:00Z": None,
        "2024-01-01T10:00:00.1234567Z": None,
        "10:00:00": None,
        "now": None,
        "": None,
        "1762041600": None,
        "2026/11/03 10:00": None,
        "2024-01-01T24:00:00Z": None,
    }
    assert one_column(spark, list(cases), parse_event_timestamp) == list(cases.values())


def test_timestamps_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert one_column(spark, ["2024-01-01T10:00:00Z"], parse_event_timestamp) == [T(2024, 1, 1, 10)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_user_ids_and_amounts(spark):
    users = ["7.0", " 1006576 ", "+7", "007", "1e6", "anonymous", "-", "null", "7.5", "99999999999999999999", None]
    assert one_column(spark, users, parse_whole_number) == [7, 1006576, 7, 7, None, None, None, None, None, None, None]
    amounts = one_column(spark, ["1.005", "-1.005", "10.655", "1e5", "abc", None], parse_amount)
    assert amounts == [decimal.Decimal("1.01"), decimal.Decimal("-1.01"), decimal.Decimal("10.66"), None, None, None]


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (201, 20000), (1, 0), (2, 3)], "a long, b long")
    got = [r.p for r in df.select(percent(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [3.13, 14.38, 1.01, None, 66.67]


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with commas, quotes, line breaks, padding and non-ASCII text.
    rows = [
        (1, " 7 ", 's,1', 'say "hi"', "2024-01-01T00:00:00Z", "IN", "0.0", 5, "a\nb"),
        (2, None, "", "clíck", None, "", None, 5, "f"),
    ]
    df = spark.createDataFrame(rows, EVENT_LOG)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_csv(df, path)
    back = sorted(map(tuple, read_csv(spark, path, EVENT_LOG).collect()))
    assert back[0] == rows[0]
    assert back[1] == (2, None, None, "clíck", None, None, None, 5, "f")


def test_one_task_writes_a_large_table_as_several_csv_files(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_ROWS", 4)
    rows = [(n, str(n), "s", "view\n", "2024-01-01T00:00:00Z", "IN", "0.0", 5, "f") for n in range(10)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_csv(spark.createDataFrame(rows, EVENT_LOG).coalesce(1), path)
    back = read_csv(spark, path, EVENT_LOG)
    assert len(back.inputFiles()) == 3
    assert sorted(map(tuple, back.collect())) == rows
