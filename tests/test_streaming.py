"""Streams over a landing folder: results equal the batch jobs, also across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from clickstar import jobs
from clickstar.operators import activity
from clickstar.operators.cleaning import clean_events
from clickstar.streaming import jobs as stream_jobs
from clickstar.streaming.sources import read_event_stream

from rows import DELIVERY_A, DELIVERY_B, raw_rows


def land(spark, folder, rows, batch_id, name):
    raw_rows(spark, rows, batch_id).coalesce(1).write.parquet(os.path.join(folder, name))


def landing_with_first_delivery(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "landing")
    land(spark, landing, DELIVERY_A, 1, "d1")
    return folder, landing


def as_facts(cleaned):
    return cleaned.select(
        "user_id", "session_id", "event_type", F.to_date("event_timestamp").alias("date")
    )


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_daily_active_users_survives_a_restart(spark):
    folder, landing = landing_with_first_delivery(spark)
    checkpoint, output = f"{folder}/ck", f"{folder}/out"
    stream_jobs.stream_daily_active_users(
        read_event_stream(spark, f"{landing}/*", max_files_per_trigger=1), checkpoint, output
    )
    land(spark, landing, DELIVERY_B, 2, "d2")
    result = stream_jobs.stream_daily_active_users(
        read_event_stream(spark, f"{landing}/*", max_files_per_trigger=1), checkpoint, output
    )
    raw = raw_rows(spark, DELIVERY_A, 1).unionByName(raw_rows(spark, DELIVERY_B, 2))
    expected = activity.daily_active_users(as_facts(clean_events(raw)))
    assert sorted_rows(result) == sorted_rows(expected)


def test_dedupe_keeps_one_row_per_event_id_across_deliveries(spark):
    folder, landing = landing_with_first_delivery(spark)
    stream_jobs.stream_dedupe_events(
        read_event_stream(spark, f"{landing}/*"), f"{folder}/ck", f"{folder}/out"
    )
    land(spark, landing, DELIVERY_B, 2, "d2")
    result = stream_jobs.stream_dedupe_events(
        read_event_stream(spark, f"{landing}/*"), f"{folder}/ck", f"{folder}/out"
    )
    ids = [r.event_id for r in result.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 14, 15]


def test_changelog_sink_keeps_latest_rows_across_compactions(spark):
    from pyspark.sql import types as T

    from clickstar.streaming.sinks import ChangelogSink

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sink"
    sink = ChangelogSink(path, schema, ["k"], compact_every=2)
    updates = {
        0: [("a", 1), (None, 1)],
        1: [("a", 2), ("b", 1)],
        2: [("c", 5)],
        3: [("b", 7)],
        4: [("a", 9)],
        5: [(None, 3)],
    }
    for epoch, rows in updates.items():
        sink(spark.createDataFrame(rows, schema), epoch)
    # A replayed epoch rewrites its own folder and changes nothing.
    sink(spark.createDataFrame(updates[5], schema), 5)
    current = {r.k: r.n for r in sink.current(spark).collect()}
    assert current == {"a": 9, "b": 7, "c": 5, None: 3}
    assert os.path.isdir(f"{path}/_bases/base=4")


def test_stream_jobs_read_a_table_that_is_a_file_or_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf0001}/event_log.parquet").repartition(3).write.parquet(f"{folder}/event_log.parquet")
    job = jobs.stream_top_event_types
    whole = sorted_rows(job(spark, sf0001))
    assert whole and whole == sorted_rows(job(spark, folder))
