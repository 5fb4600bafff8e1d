"""The command-line entry runs a job and writes its result to a new folder."""

from __future__ import annotations

import tempfile

import pytest

from clickstar.__main__ import available_jobs, main


def test_every_job_is_available():
    names = available_jobs()
    assert {"daily_active_users", "load_star", "stream_session_funnel", "churn_prediction"} <= set(names)


def test_writes_a_result_and_refuses_to_replace_it(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dau"
    main(["daily_active_users", sf0001, "--output", out, "--master", "local[2]"])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["daily_active_users", sf0001, "--output", out, "--master", "local[2]"])
