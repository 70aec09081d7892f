"""Account balances kept current from a stream of ledger transactions.

Per customer the state store keeps the signed running sum, the row count and the latest
transaction date. Addition is order-free, so rows arriving late or out of date order give the same
final balances; each micro-batch upserts the customers it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.ledger import signed_amount
from tallyspark.streaming.changes import compact_changes, job_paths, latest, stream_table, write_batch

BALANCE_COLUMNS = ["customer_id", "balance", "txns", "last_txn_date"]


def balance_updates(txns: DataFrame) -> DataFrame:
    return txns.groupBy("customer_id").agg(
        F.sum(signed_amount()).alias("balance"), F.count(F.lit(1)).alias("txns"),
        F.max("txn_date").alias("last_txn_date"))


def start_balance_stream(txns: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None, compact_every: int | None = None):
    """Start the streaming query; with ``compact_every``, the change table is compacted after
    every that many batches. Returns the ``StreamingQuery``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*BALANCE_COLUMNS), table, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_changes(batch.sparkSession, table, "customer_id", BALANCE_COLUMNS)

    writer = (balance_updates(txns).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_balances(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """The latest balance of every customer; empty (with ``schema``) before any batch is stored."""
    return latest(spark, table, "customer_id", BALANCE_COLUMNS, schema)


def running_balance_stream_job(spark: SparkSession, source_dir: str, max_files: int | None = None,
                               compact_every: int | None = None) -> DataFrame:
    """Process every transaction available in ``source_dir`` (resuming from the checkpoint of an
    earlier run) and return the current balances."""
    table, checkpoint = job_paths(spark, "running_balance_stream", source_dir)
    txns = stream_table(spark, source_dir, "customer_transactions", max_files)
    q = start_balance_stream(txns, table, checkpoint, compact_every=compact_every)
    q.awaitTermination()
    return current_balances(spark, table, balance_updates(txns).select(*BALANCE_COLUMNS).schema)


RUNNING_BALANCE_STREAM_SQL = """
SELECT customer_id,
       CAST(SUM(CASE lower(trim(txn_type)) WHEN 'deposit' THEN COALESCE(txn_amount, 0)
                WHEN 'purchase' THEN -COALESCE(txn_amount, 0) WHEN 'withdrawal' THEN -COALESCE(txn_amount, 0) ELSE 0 END) AS BIGINT) AS balance,
       COUNT(*) AS txns, MAX(txn_date) AS last_txn_date
FROM customer_transactions GROUP BY 1
"""
