"""Header CSV folders of raw events.

Null and empty text are both written as an empty field and both read back as
null; everything else (spaces at either end, commas, quotes, line breaks,
non-ASCII text) round-trips unchanged. Reading always uses a declared schema.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Rows in one written file at most: a file whose fields may span lines is read by a single task.
FILE_ROWS = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new folder of header CSV files at ``path`` (which must not exist)."""
    (
        df.write.mode("errorifexists")
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("maxRecordsPerFile", FILE_ROWS)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read a header CSV folder with ``schema``; quoted fields may span lines.

    Each file is parsed by one task, so a folder of many files is read in parallel.
    """
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV folder whose files may have the columns of ``schema`` in any order.

    Each file's own header says where its columns are; further columns are left out. The
    result also has the file's path as ``source_file``. A file that lacks a column stops the
    job, and so does a record that doesn't parse.
    """
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place")
    lines = spark.read.text(path).select("value", "_metadata.file_path", place)
    files = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("header"))
    headers = [row.header for row in files.select("header").distinct().collect()]
    parts = [spark.createDataFrame([], StructType([*schema.fields, StructField("source_file", StringType())]))]
    for header in headers:
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        if len(set(names)) < len(names) or not set(schema.names) <= set(names):
            raise ValueError(f"the header {header!r} does not name each of {schema.names} once")
        columns = StructType([schema[name] if name in schema.names else StructField(name, StringType()) for name in names])
        # Only with mixed headers are files read by name; their paths are percent-encoded.
        own = path if len(headers) == 1 else [unquote(row[0]) for row in files.where(files.header == header).select("file_path").collect()]
        parts.append(read_csv(spark, own, columns).select(*schema.names, F.col("_metadata.file_path").alias("source_file")))
    return parts[1] if len(parts) == 2 else reduce(DataFrame.unionAll, parts)


# Checking SQL (DuckDB dialect): what a CSV round trip of ``event_log`` returns,
# with empty text read back as null.
EVENT_LOG_CSV_ROUND_TRIP_SQL = """
SELECT event_id, NULLIF(user_id, '') AS user_id, NULLIF(session_id, '') AS session_id,
       NULLIF(event_type, '') AS event_type, NULLIF(timestamp, '') AS timestamp,
       NULLIF(country, '') AS country, NULLIF(value, '') AS value, batch_id,
       NULLIF(source_file, '') AS source_file
FROM event_log
"""
