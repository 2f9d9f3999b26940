"""Session helpers: building a session, scratch folders and lineage cuts."""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vitrina", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` unset and size
    ``spark.sql.shuffle.partitions`` to the data; the defaults here turn on
    adaptive execution (partition coalescing, skew-join splitting), Arrow
    transfer for the Python page parser and the RocksDB state store, which
    keeps streaming deduplication state on local disk.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the one named for checkpoints.

    Without it, a session on one machine uses its warehouse folder.  On a
    cluster no other folder is sure to be shared, so the job fails instead of
    writing to each machine's own disk.
    """
    root = checkpoint_root(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for job outputs.

    Loads, exports and streams write their tables and progress logs here.
    The folder name is unique per call, so reruns never collide.
    """
    return f"{output_root(spark)}/vitrina/{label}-{uuid.uuid4().hex[:12]}"


def collection_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A lasting folder for what is loaded from ``data_dir``.

    The path is the same on every run: loads append to what earlier ones left,
    and streams find their progress.
    """
    return f"{output_root(spark)}/vitrina/collections/{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def export_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared checkpoint folder for a named export.

    Unlike ``scratch_dir`` the path is the same on every run, so a rerun
    overwrites the previous export.
    """
    return f"{output_root(spark)}/vitrina/exports/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for frames that are used again.

    The frame is written once to the shared checkpoint folder and read back, so
    a lost executor never forces the upstream parse to run again.  Reading packs
    small files together, so loops don't pile up partitions.  On a cluster
    without a checkpoint folder the frame is only persisted.
    """
    spark = df.sparkSession
    if checkpoint_root(spark) or spark.sparkContext.master.startswith("local"):
        path = scratch_dir(spark, "stored")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism when
    the setting is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return int(value)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
