"""An idempotent sink for streaming aggregates in update mode.

Each micro-batch's updated rows are written below ``<path>/epoch=<id>``,
replacing that folder if the micro-batch is replayed after a failure. The
current table keeps, for every key, the row of its latest epoch. Every
``compact_every`` epochs the current table is also written as a base snapshot
below ``<path>/_bases/base=<id>``; reads then start from the newest base and
merge only the epochs after it, so their cost stays bounded however long the
stream runs. Writes touch only the changed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _missing(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


class ChangelogSink:
    """``foreachBatch`` target that records updated aggregate rows per epoch."""

    def __init__(
        self, path: str, schema: T.StructType, keys: Sequence[str], compact_every: int | None = 100
    ):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")
        if self.compact_every and epoch_id > 0 and epoch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, epoch_id)

    def _files(self, folder: str, column: str) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(column, T.LongType())])

    def _read(self, spark: SparkSession, folder: str, column: str) -> DataFrame | None:
        try:
            return spark.read.schema(self._files(folder, column)).parquet(folder)
        except AnalysisException as error:
            if _missing(error):
                return None
            raise

    def compact(self, spark: SparkSession, epoch_id: int) -> None:
        """Write the table as of ``epoch_id`` as a base snapshot for later reads."""
        current = self._merge(spark, through=epoch_id)
        current.write.mode("overwrite").parquet(f"{self.path}/_bases/base={epoch_id}")

    def _merge(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        bases = self._read(spark, f"{self.path}/_bases", "base")
        newest_base = None
        if bases is not None:
            newest = bases.select("base").distinct()
            if through is not None:
                newest = newest.where(F.col("base") <= through)
            newest_base = newest.agg(F.max("base")).first()[0]
        versions = self._read(spark, self.path, "epoch")
        parts = []
        if newest_base is not None:
            parts.append(
                bases.where(F.col("base") == newest_base).withColumnRenamed("base", "epoch")
            )
        if versions is not None:
            after = versions
            if newest_base is not None:
                after = after.where(F.col("epoch") > newest_base)
            if through is not None:
                after = after.where(F.col("epoch") <= through)
            parts.append(after)
        if not parts:
            return spark.createDataFrame([], self.schema)
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = merged.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("epoch")).alias("_row")
        )
        return latest.select(*self.keys, *[F.col(f"_row.{v}").alias(v) for v in values]).select(
            *self.schema.fieldNames()
        )

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row per key; an empty table when nothing was written yet."""
        return self._merge(spark)
