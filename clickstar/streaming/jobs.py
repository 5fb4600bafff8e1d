"""Streaming versions of the load and the live metrics.

Every job takes a stream of raw event rows (see ``read_event_stream``), a
checkpoint folder and an output folder, runs until the available input is
processed, and returns its result table. Rows are cleaned by the batch rules.
No watermark is set, because late events of any age must still count; the
state therefore keeps one entry per distinct key (user-day, session-step,
event id), which the RocksDB state store keeps on disk at scale.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.rates import percent
from clickstar.functions.time import floor_to_hour
from clickstar.operators.cleaning import CLEANED_ROWS_SQL, clean_events
from clickstar.operators.events import rank_event_types
from clickstar.operators.funnels import DEFAULT_STEPS, funnel_sql
from clickstar.plans.warehouse import StarWarehouse
from clickstar.schemas import STAGING_EVENTS
from clickstar.streaming.sinks import ChangelogSink


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_aggregate(
    stream: DataFrame, checkpoint: str, output: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    """Run an update-mode aggregation into a changelog sink; its current table."""
    sink = ChangelogSink(output, schema, keys)
    _run(stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return sink.current(stream.sparkSession)


def stream_load_star(stream: DataFrame, warehouse: StarWarehouse, checkpoint: str) -> DataFrame:
    """Load each micro-batch into ``warehouse`` as one incremental load; the facts appended.

    A micro-batch replayed after a restart carries the same epoch id and the same
    files, so its load id is already recorded (nothing is loaded twice) or its
    partial output is overwritten (nothing is lost). Load ids begin with the id that
    Spark keeps in the checkpoint, so several streams can feed one warehouse.
    """
    spark = stream.sparkSession

    def prefix() -> str:
        return f"stream-{json.loads(spark.read.text(f'{checkpoint}/metadata').first()[0])['id']}-"

    def load(batch: DataFrame, epoch_id: int) -> None:
        warehouse.load(batch, f"{prefix()}{epoch_id:012d}")

    _run(stream.writeStream.foreachBatch(load), checkpoint)
    return warehouse.loaded_facts(prefix())


def stream_daily_active_users(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Distinct users per event date, kept current as events of any age arrive."""
    pairs = clean_events(stream).select(F.to_date("event_timestamp").alias("date"), "user_id")
    counts = pairs.dropDuplicates(["date", "user_id"]).groupBy("date").agg(
        F.count(F.lit(1)).alias("dau")
    )
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("dau", T.LongType())])
    return _run_aggregate(counts, checkpoint, output, schema, ["date"]).orderBy("date")


def stream_top_event_types(stream: DataFrame, checkpoint: str, output: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent types per event date, from continuously updated counts."""
    counts = (
        clean_events(stream)
        .groupBy(F.to_date("event_timestamp").alias("date"), "event_type")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    schema = T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("cnt", T.LongType()),
        ]
    )
    current = _run_aggregate(counts, checkpoint, output, schema, ["date", "event_type"])
    return rank_event_types(current, n)


def stream_session_funnel(
    stream: DataFrame, checkpoint: str, output: str, steps: Sequence[str] = DEFAULT_STEPS
) -> DataFrame:
    """The unordered session funnel over all events streamed so far.

    The state holds one entry per (step, session) reached; rows of no step
    collapse into one marker entry, which tells an empty stream (all null) from
    a stream without any step (zeros).
    """
    s1, s2, s3 = steps
    cleaned = clean_events(stream)
    step = (
        F.when(F.col("event_type") == s1, 1)
        .when(F.col("event_type") == s2, 2)
        .when(F.col("event_type") == s3, 3)
        .otherwise(0)
    )
    marked = cleaned.select(
        step.alias("step"), F.when(step > 0, F.col("session_id")).alias("session_id")
    )
    counts = marked.dropDuplicates(["step", "session_id"]).groupBy("step").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    schema = T.StructType(
        [T.StructField("step", T.IntegerType()), T.StructField("sessions", T.LongType())]
    )
    current = _run_aggregate(counts, checkpoint, output, schema, ["step"])

    def reached(k: int):
        return F.coalesce(F.sum(F.when(F.col("step") == k, F.col("sessions"))), F.lit(0))

    totals = current.agg(
        F.count(F.lit(1)).alias("_keys"),
        reached(1).alias("v"),
        reached(2).alias("c"),
        reached(3).alias("p"),
    )
    any_rows = F.col("_keys") > 0
    return totals.select(
        F.when(any_rows, F.col("v")).cast("bigint").alias("n_view_sessions"),
        F.when(any_rows, F.col("c")).cast("bigint").alias("n_cart_sessions"),
        F.when(any_rows, F.col("p")).cast("bigint").alias("n_purchase_sessions"),
        F.when(any_rows, percent(F.col("c"), F.col("v"))).alias("view_to_cart_pct"),
        F.when(any_rows, percent(F.col("p"), F.col("c"))).alias("cart_to_purchase_pct"),
    )


def stream_event_counts_per_minute(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Rows per one-minute event-time window and event type; late rows count in their window."""
    counts = (
        clean_events(stream)
        .groupBy(F.window("event_timestamp", "1 minute").start.alias("window_start"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("events", T.LongType()),
        ]
    )
    return _run_aggregate(counts, checkpoint, output, schema, ["window_start", "event_type"])


def stream_hourly_revenue(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Purchases and net revenue per event hour, kept current as events arrive."""
    sums = (
        clean_events(stream)
        .groupBy(floor_to_hour(F.col("event_timestamp")).alias("hour"))
        .agg(
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("net_revenue"),
        )
    )
    schema = T.StructType(
        [
            T.StructField("hour", T.TimestampNTZType()),
            T.StructField("purchases", T.LongType()),
            T.StructField("net_revenue", T.DecimalType(20, 2)),
        ]
    )
    return _run_aggregate(sums, checkpoint, output, schema, ["hour"]).orderBy("hour")


def stream_dedupe_events(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Each client event id passed on once, however late its copies arrive.

    Output goes to a Parquet file sink, whose commit log makes every
    micro-batch's files visible exactly once.
    """
    unique = clean_events(stream).dropDuplicates(["event_id"])
    _run(unique.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint)
    spark: SparkSession = stream.sparkSession
    return spark.read.schema(STAGING_EVENTS).parquet(output)


# Checking SQL (DuckDB dialect) over a view named ``event_log``: what each
# stream holds once the whole table has streamed.

STREAM_DAILY_ACTIVE_USERS_SQL = (
    CLEANED_ROWS_SQL
    + """
SELECT CAST(event_timestamp AS DATE) AS date, COUNT(DISTINCT user_id) AS dau
FROM cleaned GROUP BY 1 ORDER BY 1
"""
)

STREAM_TOP_EVENT_TYPES_SQL = (
    CLEANED_ROWS_SQL
    + """
SELECT date, event_type, cnt FROM (
  SELECT CAST(event_timestamp AS DATE) AS date, event_type, COUNT(*) AS cnt,
         ROW_NUMBER() OVER (PARTITION BY CAST(event_timestamp AS DATE)
                            ORDER BY COUNT(*) DESC, event_type ASC NULLS LAST) AS rn
  FROM cleaned GROUP BY 1, 2)
WHERE rn <= 3 ORDER BY date, cnt DESC, event_type ASC NULLS LAST
"""
)

STREAM_SESSION_FUNNEL_SQL = CLEANED_ROWS_SQL + funnel_sql("cleaned")

STREAM_EVENT_COUNTS_PER_MINUTE_SQL = (
    CLEANED_ROWS_SQL
    + """
SELECT date_trunc('minute', event_timestamp) AS window_start, event_type, COUNT(*) AS events
FROM cleaned GROUP BY 1, 2
"""
)

STREAM_HOURLY_REVENUE_SQL = (
    CLEANED_ROWS_SQL
    + """
SELECT date_trunc('hour', event_timestamp) AS hour,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(value), 0) AS DECIMAL(20,2)) AS net_revenue
FROM cleaned GROUP BY 1 ORDER BY 1
"""
)
