"""Removing repeated strings of 100 bytes or more from a corpus, but for their first occurrence."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.repeats import Windows, covered, identified, repeated
from tallyspark.llm.texts import read_texts

LENGTH = 100
ANCHOR_BYTES = (40, 80)

_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def byte_codes(text: str) -> np.ndarray:
    return _BYTE_CODES[np.frombuffer(utf8(text), np.uint8)]


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH, anchors: tuple[int, ...] = ANCHOR_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text as UTF-8 without its repeated bytes.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a document with a smaller
    doc_id, or before it in its own. Strings are judged on the input and stay within a document. A null
    text counts as empty and a null doc_id as the smallest. Rows of one doc_id with equal texts are one
    document and give equal rows; those with different texts are documents in an order of their own.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, counts in batch.itertuples(index=False):
                data = np.frombuffer(utf8(text), np.uint8)
                gone = covered(len(data), starts, counts, length)
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc_id, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = identified(docs)
    earlier = F.col("first") < F.struct("doc_id", "version", "start")
    runs = repeated(texts, Windows(length, anchors, byte_codes), earlier)
    kept = (texts.join(runs, ["doc_id", "version"], "left").select("doc_id", "text", "starts", "counts")
            .mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
    return kept.withColumn("doc_id", F.expr("nullif(doc_id, -9223372036854775808)"))


def repeated_bytes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is repeated in each document, and a digest of what is left."""
    kept = without_repeated_bytes(read_texts(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
