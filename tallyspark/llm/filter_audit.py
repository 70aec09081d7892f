"""How filters interact: what each removes, in every order in which they could be applied.

A document's removal step in an order is the least position of a filter that it fails. With a matrix of masks
(0 for a failed filter, infinity for a passed one) and a matrix of positions, the inverse of each order, that is
their product with minimum in place of sum and sum in place of product. Documents that fail the same filters go
at the same step, so they are counted first: a part of the corpus takes at most one row per mask, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.texts import read_texts, stored

#: Bit i of a mask stands for the filter FILTERS[i]: too short, repetitive, shouting, marked up, or a copy.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

_NO_ID = -1 << 63
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: str) -> int:
    """The mask of the filters that a text fails by itself, all but the one for copies."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    fails = (len(words) < MIN_WORDS,
             100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * len(text),
             len(data.translate(None, SYMBOLS)) < len(data))
    return sum(fail << i for i, fail in enumerate(fails))


def text_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, digest) of each document, by its ``source`` and ``text``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, texts = batch.columns
            texts = texts.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [ids, parts, pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([sha256(text.encode("utf-8", "surrogatepass")).digest() for text in texts], pa.binary())],
                names=["doc_id", "part", "failed", "digest"])

    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(check, "doc_id long, part string, failed int, digest binary")


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each mask and each order the least position of a failed filter; one past the last where none fails."""
    filters = positions.shape[1]
    bits = masks[:, None] >> np.arange(filters) & 1
    costs = np.where(bits == 1, 0, filters + 1)
    return np.minimum((costs[:, None, :] + positions).min(axis=2), filters + 1)


def interactions(masks: np.ndarray, counts: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """A row per order and step, for documents counted by mask: all of them, good ones and toxic ones."""
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    positions = np.argsort(orders, axis=1) + 1
    lost = np.zeros((len(orders), size + 2, counts.shape[1]), np.int64)
    np.add.at(lost, (np.arange(len(orders)), removal_steps(masks, positions)), counts[:, None, :])
    removed = lost[:, 1:size + 1, 0]
    failing = np.array([counts[masks >> i & 1 == 1, 0].sum() for i in range(size)])
    alone = np.array([counts[masks == 1 << i, 0].sum() for i in range(size)])
    over_orders = np.bincount(orders.ravel(), removed.ravel(), size).astype(np.int64)
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1), len(orders)),
        "kept": (counts[:, 0].sum() - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
        "redundant": (failing[orders] - removed).ravel(), "unique_fails": alone[orders].ravel(),
        "good_lost": lost[:, 1:size + 1, 1].ravel(), "toxic_lost": lost[:, 1:size + 1, 2].ravel(),
        "shapley": over_orders[orders].ravel()})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each part of the corpus, at each step of each order of the filters.

    A part is a value of ``source``, null counting as empty. A document is a copy if one with a smaller doc_id has
    the same text; a null text counts as empty, and a null doc_id as the smallest. Repeated rows count each, and
    are no copies of each other. A document that several labels call good or toxic counts once. An empty table
    has no parts and gives no rows.
    """
    def audit(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = interactions(rows["failed"].to_numpy(), rows[["n", "good", "toxic"]].to_numpy())
        found.insert(0, "part", part[0])
        return found

    rows = stored(text_masks(docs), "filter-masks")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    failed = F.when(F.col("first"), F.col("failed")).otherwise(F.col("failed").bitwiseOR(F.lit(COPY)))
    cells = (rows.join(first, ["doc_id", "digest"], "left").join(judged, "doc_id", "left")
             .groupBy("part", failed.alias("failed"))
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return cells.groupBy("part").applyInPandas(audit, AUDIT)


def audit_filters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the five filters interact on every source of the documents."""
    return audit_filters(read_texts(spark, source_dir, "documents"), read_texts(spark, source_dir, "labels"))
