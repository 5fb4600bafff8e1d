"""Session helpers: a configured local session and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = "local[*]", app_name: str = "clickstar", **conf: str) -> SparkSession:
    """Create a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time;
    skew-join handling splits hot keys. Streaming state lives in RocksDB, so state
    larger than memory spills to local disk and is checkpointed incrementally.
    Extra ``conf`` entries override the defaults.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that persist tables or cut lineage write below it, so every executor can
    read what another wrote.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/clickstar/{job}-{uuid.uuid4().hex[:12]}"
