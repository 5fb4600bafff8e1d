"""Raw event files read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.schemas import EVENT_LOG


def read_event_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw event Parquet files that land in ``folder``, with the declared schema.

    ``folder`` may hold wildcards; ``max_files_per_trigger`` bounds the size of each micro-batch. The stream's
    checkpoint records which files each micro-batch read, so a restart resumes
    exactly after the last finished one.
    """
    reader = spark.readStream.schema(EVENT_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
