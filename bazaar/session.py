"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution with skew-join
# splitting, and Arrow for the few pandas/Arrow steps.
JOB_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Target bytes per task for scans and shuffles: large enough to amortise task
# overhead, small enough that a sort or hash aggregate fits in executor memory.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_settings(input_bytes: int, executor_cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for a run reading `input_bytes` on `executor_cores` cores in total.

    Shuffle partitions start at one per `partition_bytes` of input (at least two
    waves of tasks); adaptive execution then coalesces small partitions and splits
    skewed join partitions above five times the median.
    """
    partitions = max(2 * executor_cores, -(-input_bytes // partition_bytes))
    return {
        **JOB_SETTINGS,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


# Rows of a few ids take less than ten bytes when compressed, but fifty and more in a sort or
# hash table. Tasks sized for wide rows would hold tens of millions of them.
NARROW_ROWS: dict[str, str] = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24m",
}


@contextmanager
def sized_for_narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Within this block, queries that run get tasks small enough to sort or group rows of a few ids in memory."""
    before = {key: spark.conf.get(key, None) for key in NARROW_ROWS}
    for key, value in NARROW_ROWS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("bazaar")
    settings = {**JOB_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                "spark.ui.enabled": "false", **extra}
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, registered for checkpoint().

    On a cluster every executor must reach it. Without that setting a folder below the
    warehouse serves, which executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
