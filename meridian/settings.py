"""Run-wide settings and the small amount of session plumbing the jobs need."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import SparkSession

# Reporting date used when a caller gives none. It is fixed, not "today", so
# that every report over the same extracts is reproducible; jobs that load a
# warehouse take the run date explicitly.
DEFAULT_AS_OF = date(2026, 1, 1)

# The source systems store text in columns of at most 50 characters.
TEXT_LIMIT = 50

# Label for values that a decoding rule does not recognise.
UNKNOWN = "N/A"


def build_session(app_name: str = "meridian", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution stays on (partition coalescing, skew-join splitting,
    runtime broadcast of small join sides); time zone is UTC because every
    timestamp the warehouse stores is zone-less. On a cluster, leave
    ``master`` unset and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The bronze load writes loaded and rejected rows of each task to two
        # partition folders at once instead of sorting the rows by folder.
        .config("spark.sql.maxConcurrentOutputFileWriters", "2")
        # Streaming state (every distinct sales line for dedup) lives in
        # RocksDB on local disk, checkpointed, instead of the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Operators that must freeze an intermediate result (dense keys, iterative
    clustering) and jobs that need scratch space write below it, because it is
    the one location every executor of the cluster can reach.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        # Unset: use the setting if given after start-up, else a folder in
        # the session's warehouse, which is shared storage on a cluster.
        conf = spark.conf.get("spark.checkpoint.dir", None)
        target = conf or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(target)
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/meridian-{label}-{uuid.uuid4().hex[:12]}"
