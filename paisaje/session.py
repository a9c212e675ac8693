"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every job relies on: ANSI arithmetic, UTC timestamps and adaptive
#: execution (runtime partition coalescing, skew-join splitting and
#: broadcast conversion of join sides whose measured size is small).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: Context-level settings applied when a session is created: checkpoints of
#: dropped DataFrames are removed, and streaming state lives in RocksDB on
#: local disk rather than in executor memory (exact de-duplication keeps
#: every document id).
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "paisaje", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_CONF, **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; the library never invents a
    machine-local folder.  The RDD checkpoint directory is aligned with it so
    that ``DataFrame.checkpoint`` writes to the same shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files on disk when they end.

    Spark otherwise keeps them until the driver collects garbage, so the files
    of one step lie beside those of the next.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def job_folder(spark: SparkSession, purpose: str, *scope: str) -> str:
    """Stable folder under the checkpoint root for one job and input scope.

    ``scope`` (typically the source folder) is hashed so that two source
    snapshots never share a warehouse or a streaming checkpoint.
    """
    key = "\x00".join(os.fspath(s) for s in scope)
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/paisaje/{purpose}/{digest}"
