"""Steps the corpus operators share: order-preserving partitions, bounded batches, written tables."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BYTES = 8 << 20


def set_apart(df: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns, and all others in one struct ``others``, where their names can't clash with new columns."""
    others = [F.col(f"`{name}`") for name in df.columns if name not in used]
    return df.select(*used, F.struct(F.lit(True).alias("set_apart"), *others).alias("others"))


def put_back(columns: list[str], used: list[str]) -> list[Column]:
    """Selects ``columns`` again after ``set_apart`` with the same ``used`` ones."""
    return [F.col(name) if name in used else F.col("others")[name].alias(name) for name in columns]


#: Dictionaries that Python workers fill while they run tasks of one stage.
KEPT_WITHIN_STAGE: list[dict] = []
_last_stage: list[int | None] = [None]


def release_memory() -> None:
    """Return freed memory to the system; Python workers live on between tasks and would keep it.

    When a worker comes to another stage, it also forgets what it kept within the last one.
    """
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _last_stage[0]:
        _last_stage[0] = stage
        for kept in KEPT_WITHIN_STAGE:
            kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut so that ``column`` holds about ``limit`` bytes each; one longer value stays whole."""
    release_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        slots = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(slots, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
        del batch
    release_memory()


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8 bytes; a null text is empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold only whole groups, from batches sorted by ``key``.

    The last group of a batch waits for the next batch, so memory holds one batch
    and one group.
    """
    release_memory()
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if len(changes):
            yield pa.Table.from_batches([*waiting, batch.slice(0, changes[-1])])
            waiting = []
            batch = batch.slice(changes[-1])
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)
    waiting.clear()
    release_memory()


def top_rows(df: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their int ``rank``.

    Groups are cut once within runs of 256 tasks, so the last step sees few rows of each.
    """
    near = df.withColumn("tasks", F.floor(F.spark_partition_id() / 256))
    for group in ([*groups, "tasks"], groups):
        near = near.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return near.drop("tasks")


def with_ordered_part(df: DataFrame, key: str = "doc_id", column: str = "part") -> tuple[DataFrame, int]:
    """``df`` with an int ``column`` that rises with ``key`` and splits the rows evenly; and the number of parts.

    There are as many parts as shuffle partitions. Their limits are approximate
    quantiles of ``key``, so only one number per part reaches the driver. Rows
    without a key are in part 0.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = df.select(F.col(key).cast("double").alias("key")).where("key is not null")
    limits = known.approxQuantile("key", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [float("-inf"), *sorted(set(limits)), float("inf")]
    place = f"{column}_key"
    keyed = df.withColumn(place, F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    if len(splits) < 3:
        return keyed.withColumn(column, F.lit(0)).drop(place), 1
    cut = Bucketizer(splits=splits, inputCol=place, outputCol=column).transform(keyed)
    return cut.withColumn(column, F.col(column).cast("int")).drop(place), len(splits) - 1
