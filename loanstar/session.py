"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "loanstar", **conf) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    Streaming aggregation state (per-loan alert keys that grow with the
    number of loans) is kept in RocksDB rather than on the JVM heap. Pass `master=None` and
    `shuffle_partitions=None` to keep what spark-submit or the cluster sets.
    Other settings are keyword arguments with dots written as double
    underscores (`spark__sql__x="1"` sets `spark.sql.x`).
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by `spark.checkpoint.dir`.

    Jobs that cut lineage or store intermediate tables write below it, so the
    data survives the loss of any executor.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for checkpoints and job output"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
