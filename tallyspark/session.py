"""Spark session helpers.

Library functions never create a session themselves; they take the caller's ``SparkSession``.
``build_session`` is a convenience for scripts and tests, with the settings every analysis here
relies on: adaptive execution (coalescing and skew-join splitting), UTC session time and no UI.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Session key naming the folder where jobs that persist a table write it.
OUTPUT_DIR_KEY = "spark.tallyspark.outputDir"


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoints written during a run (e.g. percentile histograms) are removed by Spark once
        # nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (per-visit and per-customer aggregates) lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of Parquet input.

    Scans are cut into splits of ``target_partition_bytes``. Shuffles start with one partition per
    such split (at least 200); adaptive execution then coalesces them
    towards the same size, and splits a skewed partition once it is five times the median and above
    that size. Each task therefore handles about one split's worth of rows, which fits executor
    memory without spilling, whatever the total. Pass the result as ``extra`` to ``build_session``.
    """
    splits = max(200, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(splits),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(splits),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints and persisted tables below it, so every executor sees them
    and they survive the loss of any one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is configured."""
    try:
        return shared_dir(spark)
    except ValueError:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a persisted table: ``spark.tallyspark.outputDir`` if set, else below the
    shared checkpoint folder."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not base:
        base = os.path.join(shared_dir(spark), "tallyspark_tables")
    return os.path.join(base, name)
