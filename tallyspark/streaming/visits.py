"""The visit table, maintained continuously from a stream of page events.

Events are de-duplicated on (visit_id, sequence_number) and aggregated per visit in the state
store, so late and repeated events update their visit's running aggregate exactly as the batch
job would compute it. Each micro-batch emits the visits it changed (update mode); the user and
campaign lookups (static tables) are attached in ``foreachBatch`` and the rows upserted into the
visit change table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.clickstream import CART_ADD, CLICK, IMPRESSION, PAGE_VIEW, PURCHASE, VISIT_COLUMNS, finish_visits
from tallyspark.sources import read_table
from tallyspark.streaming.changes import compact_changes, job_paths, latest, stream_table, write_batch


def visit_updates(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Running per-visit aggregates over a (streaming) event DataFrame."""
    t = F.col("event_type")
    ev = events.dropDuplicates(["visit_id", "sequence_number"]).join(
        pages.select("page_id", "page_name"), "page_id", "left")
    return ev.groupBy("visit_id").agg(
        F.min_by("cookie_id", "sequence_number").alias("cookie_id"),
        F.min("event_time").alias("visit_start_time"),
        F.count_if(t == PAGE_VIEW).alias("page_views"),
        F.count_if(t == CART_ADD).alias("cart_adds"),
        F.max((t == PURCHASE).cast("int")).alias("purchase"),
        F.count_if(t == IMPRESSION).alias("impressions"),
        F.count_if(t == CLICK).alias("clicks"),
        F.array_sort(F.collect_list(F.when(t == CART_ADD, F.struct("sequence_number", "page_name")))).alias("_cart"))


def start_visit_stream(events: DataFrame, users: DataFrame, pages: DataFrame, campaigns: DataFrame,
                       table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                       compact_every: int | None = None):
    """Start the streaming query; with ``compact_every``, the change table is compacted after
    every that many batches. Returns the ``StreamingQuery``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(finish_visits(batch, users, campaigns), table, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, table, "visit_id", VISIT_COLUMNS)

    writer = (visit_updates(events, pages).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_visits(spark: SparkSession, table: str) -> DataFrame:
    return latest(spark, table, "visit_id", VISIT_COLUMNS)


def visit_summary_stream_job(spark: SparkSession, source_dir: str, max_files: int | None = None,
                             compact_every: int | None = None) -> DataFrame:
    """Process every page event available in ``source_dir`` (resuming from the checkpoint of an
    earlier run) and return the current visit table."""
    table, checkpoint = job_paths(spark, "visit_summary_stream", source_dir)
    events = stream_table(spark, source_dir, "page_events", max_files)
    q = start_visit_stream(events, read_table(spark, source_dir, "users"), read_table(spark, source_dir, "page_hierarchy"),
                           read_table(spark, source_dir, "campaigns"), table, checkpoint,
                           compact_every=compact_every)
    q.awaitTermination()
    return current_visits(spark, table)
