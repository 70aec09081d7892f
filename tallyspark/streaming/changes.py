"""Change tables: per-batch upserts that stay correct when a micro-batch is replayed."""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tallyspark.session import output_dir
from tallyspark.sources.tables import SCHEMAS, table_path

BATCH = "batch_id"
VERSION = "_version"


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a table folder's ``<name>.parquet`` (a file, or a directory of part files) as a file
    stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(source_dir, name)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def job_paths(spark: SparkSession, name: str, source_dir: str) -> tuple[str, str]:
    """Change-table and checkpoint folders for a stream over ``source_dir``.

    Both are stable across restarts, so a restarted job resumes where it stopped, and they sit side
    by side below one folder: the checkpoint records which input the table already holds, so the
    two must never be separated (a checkpoint without its table would skip input for good).
    """
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    base = output_dir(spark, f"{name}/{tag}")
    return os.path.join(base, "table"), os.path.join(base, "_checkpoint")


def append_version(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append ``df`` under the time of this write, so that later writes sort higher."""
    df.withColumn(VERSION, F.lit(time.time_ns() // 1000)).write.mode("append").partitionBy(VERSION, *partition_by).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch's rows under partition ``batch_id`` as a new version.

    A batch replayed after a failure is appended again rather than overwritten; the replay holds the
    same rows (the state store restarts from the previous batch), and readers take each key's row
    from the latest batch and, within it, the latest write. Nothing is deleted.
    """
    append_version(df.withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH])


def _snapshots_path(path: str) -> str:
    return os.path.join(os.path.dirname(path.rstrip("/")), "snapshots")


def _snapshot_batch(spark: SparkSession, path: str):
    """The batch id of the newest compaction snapshot of the change table, or None."""
    try:
        return spark.read.parquet(_snapshots_path(path)).agg(F.max(BATCH)).first()[0]
    except AnalysisException:
        return None


def compact_changes(spark: SparkSession, path: str, key: str, columns: list[str]) -> int | None:
    """Store the current table as a snapshot under the newest batch id, so later reads skip every
    older batch. Returns that batch id (None for an empty table).

    The snapshot is appended as the newest write of that batch, so it wins over the batch's own
    rows, and every later batch still wins over it; nothing is deleted. Run it between
    micro-batches (for example from a scheduled job) while the stream keeps appending.
    """
    try:
        top = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    except AnalysisException:
        return None
    if top is None:
        return None
    current = latest(spark, path, key, columns)
    write_batch(current, path, top)
    append_version(spark.range(1).select(F.lit(top).cast("long").alias(BATCH)), _snapshots_path(path), [])
    return top


def latest(spark: SparkSession, path: str, key: str, columns: list[str], schema=None) -> DataFrame:
    """The current table: for each key, its row from the latest batch and latest write of that
    batch (a partial aggregate, so keys updated in many batches are reduced map-side). Before any
    batch has been stored the table is empty, with ``schema`` when given."""
    try:
        changes = spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    since = _snapshot_batch(spark, path)
    if since is not None:
        # A snapshot holds every key as of its batch: older batches are pruned from the read.
        changes = changes.filter(F.col(BATCH) >= F.lit(since))
    values = [c for c in columns if c != key]
    when = F.struct(F.col(BATCH), F.col(VERSION))
    best = changes.groupBy(key).agg(F.max_by(F.struct(*values), when).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*columns)
