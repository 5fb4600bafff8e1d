"""Jobs whose key assignment is open: every other column matches SQL, keys fill the promised range."""

from __future__ import annotations

import os

import duckdb
import pytest

from clickstar import jobs
from clickstar.operators.cleaning import CLEAN_EVENTS_SQL


def greatest_key(folder):
    con = duckdb.connect()
    return con.execute(f"SELECT COALESCE(MAX(event_key), 0) FROM '{folder}/fact_event.parquet'").fetchall()[0][0]


def test_keys_are_reproducible_on_recomputation(spark, sf001):
    # A recomputed task reads the same rows in the same order, so it hands out the same keys.
    first = sorted(map(tuple, jobs.assign_event_keys(spark, sf001).collect()), key=str)
    again = sorted(map(tuple, jobs.assign_event_keys(spark, sf001).collect()), key=str)
    assert first == again
