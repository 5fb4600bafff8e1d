"""Event-type counts by day and hour, top types and in-session transitions."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.time import floor_to_hour
from clickstar.session import shared_folder


def top_event_types(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent event types of each date with their row counts.

    Null is a type of its own; ties are broken by type text ascending (code-point
    order), null last. Only the first ``n`` groups per date survive the
    per-partition group limit, so the ranking shuffle stays small.
    """
    counts = fact.groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("cnt"))
    return rank_event_types(counts, n)


def rank_event_types(counts: DataFrame, n: int = 3) -> DataFrame:
    """Keep the ``n`` largest ``cnt`` per date from (date, event_type, cnt) rows, in report order."""
    order = Window.partitionBy("date").orderBy(F.desc("cnt"), F.asc_nulls_last("event_type"))
    ranked = counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n)
    return ranked.orderBy("date", "_rank").select("date", "event_type", "cnt")


def daily_event_counts(fact: DataFrame) -> DataFrame:
    """Rows and distinct users per (date, event_type)."""
    per_user = fact.groupBy("date", "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("date", "event_type").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("user_id").alias("users"),
    )


def hourly_event_counts(fact: DataFrame) -> DataFrame:
    """Rows per clock hour of ``event_ts`` and event type."""
    return fact.groupBy(floor_to_hour(F.col("event_ts")).alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


_TRANSITION_SCHEMA = (
    "kind string, part int, session_id string, event_type string, "
    "next_event_type string, transitions bigint"
)


def _transitions_counter():
    """Per-partition counter of consecutive type pairs in rows sorted by session and time.

    It also emits the partition's first and last row, so pairs that straddle a
    partition boundary can be joined up afterwards. Built as a closure so that
    executors receive it by value and need not import this package.
    """

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas
        from pyspark import TaskContext

        def plain(value):
            return None if value is None or (isinstance(value, float) and pandas.isna(value)) else value

        part = TaskContext.get().partitionId()
        first = None
        last = None
        pair_frames = []
        for batch in batches:
            if batch.empty:
                continue
            sessions = batch["session_id"].to_numpy()
            types = batch["event_type"].astype(object).to_numpy()
            if first is None:
                first = (sessions[0], types[0])
            if last is not None and last[0] == sessions[0]:
                pair_frames.append(pandas.DataFrame({"a": [last[1]], "b": [types[0]]}))
            same = sessions[1:] == sessions[:-1]
            pair_frames.append(pandas.DataFrame({"a": types[:-1][same], "b": types[1:][same]}))
            last = (sessions[-1], types[-1])
        rows = []
        if pair_frames:
            pairs = pandas.concat(pair_frames, ignore_index=True)
            if not pairs.empty:
                counted = pairs.groupby(["a", "b"], dropna=False).size().reset_index(name="n")
                for a, b, n in counted.itertuples(index=False):
                    rows.append(("pair", part, None, plain(a), plain(b), int(n)))
        if first is not None:
            rows.append(("first", part, first[0], plain(first[1]), None, 0))
            rows.append(("last", part, last[0], plain(last[1]), None, 0))
        yield pandas.DataFrame(
            rows,
            columns=["kind", "part", "session_id", "event_type", "next_event_type", "transitions"],
        )

    return count_partition


def session_next_event_counts(fact: DataFrame, partitions: int | None = None) -> DataFrame:
    """How often each event type is directly followed by each other type within a session.

    Rows of non-null sessions are ordered by (event_ts, event_key). Instead of a
    window per session, which would put one huge session into one task, rows are
    range-partitioned on (session_id, event_ts, event_key): a long session spreads
    over several sorted partitions, each counts its own consecutive pairs, and the
    few pairs that straddle partition boundaries are restored from each
    partition's first and last row.
    """
    spark = fact.sparkSession
    shared_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["session_id", "event_ts", "event_key"]
    ordered = (
        fact.where(F.col("session_id").isNotNull())
        .select("session_id", "event_ts", "event_key", "event_type")
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
    )
    # The per-partition result is tiny (type pairs plus two rows per partition);
    # a reliable checkpoint keeps the Python pass from running once per branch below.
    counted = ordered.mapInPandas(_transitions_counter(), _TRANSITION_SCHEMA).checkpoint()
    inner = counted.where(F.col("kind") == "pair").select(
        "event_type", "next_event_type", "transitions"
    )
    edges = counted.where(F.col("kind") != "pair").select(
        "part", "kind", "session_id", "event_type"
    )
    # Two rows per non-empty partition: ordering them by partition, first before
    # last, puts each partition's last row right before the next partition's first.
    along = Window.orderBy("part", "kind")
    linked = edges.select(
        "kind",
        "session_id",
        "event_type",
        F.lead("kind").over(along).alias("next_kind"),
        F.lead("session_id").over(along).alias("next_session"),
        F.lead("event_type").over(along).alias("next_event_type"),
    )
    straddling = linked.where(
        (F.col("kind") == "last")
        & (F.col("next_kind") == "first")
        & (F.col("session_id") == F.col("next_session"))
    ).select("event_type", "next_event_type", F.lit(1).cast("bigint").alias("transitions"))
    return (
        inner.unionByName(straddling)
        .groupBy("event_type", "next_event_type")
        .agg(F.sum("transitions").cast("bigint").alias("transitions"))
    )


# Checking SQL (DuckDB dialect) over a view named ``fact_event``.

TOP_EVENT_TYPES_SQL = """
WITH counted AS (SELECT date, event_type, COUNT(*) AS cnt FROM fact_event GROUP BY ALL)
SELECT * FROM counted
WHERE (SELECT COUNT(*) FROM counted AS other
       WHERE other.date = counted.date
         AND (other.cnt > counted.cnt
              OR other.cnt = counted.cnt AND COALESCE(other.event_type < counted.event_type, other.event_type IS NOT NULL))) < 3
ORDER BY date, cnt DESC, event_type ASC NULLS LAST
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT date, event_type, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM fact_event GROUP BY date, event_type
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', event_ts) AS hour, event_type, COUNT(*) AS events
FROM fact_event GROUP BY 1, 2
"""

SESSION_NEXT_EVENT_COUNTS_SQL = """
WITH ordered AS (
  SELECT event_type,
         LEAD(event_type) OVER (PARTITION BY session_id ORDER BY event_ts, event_key) AS next_event_type,
         ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY event_ts DESC, event_key DESC) AS from_end
  FROM fact_event WHERE session_id IS NOT NULL)
SELECT event_type, next_event_type, COUNT(*) AS transitions
FROM ordered WHERE from_end > 1 GROUP BY event_type, next_event_type
"""
