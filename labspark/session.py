"""Spark session settings and the shared working folder.

Jobs that write (snapshots, stream checkpoints, iteration state) write below
the folder named by the session's ``spark.checkpoint.dir``.  On a cluster that
is a shared file system that every executor can reach; the library never
picks a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, exact decimal arithmetic that
# fails on overflow, and adaptive execution for partition sizing, skewed joins
# and runtime broadcast decisions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The tables take a few bytes a row when compressed, so a task of Spark's default size would hold tens of millions
    # of rows in memory; these sizes make larger tables more tasks, not larger ones.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # What a stream must remember lies on disk, so it can outgrow the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "labspark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime-settable session settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured for this session, or an error when there is none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder that every executor can reach"
        )
    return root.rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the session's shared folder."""
    return f"{checkpoint_root(spark)}/labspark/{purpose}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession, purpose: str) -> str:
    """The folder below the shared folder where a job keeps its tables, the same in every run."""
    return f"{checkpoint_root(spark)}/labspark/{purpose}"
