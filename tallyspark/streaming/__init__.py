"""Structured Streaming versions of the visit table and the account balances.

Both read their event table as a file stream with a declared schema, keep running per-key state
in Spark's checkpointed state store, and publish each micro-batch's updated rows to a change table
partitioned by batch id. Writing a batch replaces only that batch's partition, so a batch replayed
after a failure rewrites the same rows instead of adding them twice; the current table is the
latest row per key across the change partitions (:func:`tallyspark.streaming.changes.latest`).
"""
