"""Reading the project's tables from a folder of Parquet files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.schemas import TABLES
from clickstar.session import new_work_folder


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one of the project's tables with its declared schema.

    Filters and column selections on the result are pushed into the Parquet scan.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    A lost executor never repeats its work, and joins with it are planned by its true size.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
