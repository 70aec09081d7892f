"""Removing passages of 50 words or more that an earlier document has.

Documents are cut into blocks where their content says so, each indexed under the first document that has it.
A passage can begin or end inside a block, so beside blocks that are repeated each window of words is looked
up by itself. What repeated blocks and windows cover is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.repeats import Windows, covered, identified, repeated
from tallyspark.llm.texts import read_texts

WINDOW_WORDS = 50
ANCHOR_WORDS = (12, 36)


def text_words(text: str) -> list[bytes]:
    """The words of a text in UTF-8; bytes are split at ASCII white space only."""
    return text.encode("utf-8", "surrogatepass").split()


def word_codes(text: str) -> np.ndarray:
    words = text_words(text)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def without_repeated_phrases(docs: DataFrame, length: int = WINDOW_WORDS, anchors: tuple[int, ...] = ANCHOR_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): the words of each text, joined by spaces, without repeated passages.

    A word goes if ``length`` words in a row over it also stand in a document with a smaller doc_id. Passages
    are judged on the input. A null text has no words and a null doc_id counts as the smallest. Rows of one
    doc_id are never compared with each other, and equal ones give equal rows.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, counts in batch.itertuples(index=False):
                words = text_words(text)
                gone = covered(len(words), starts, counts, length)
                kept = [words[i] for i in np.flatnonzero(~gone).tolist()] if gone.any() else words
                rows.append((doc_id, len(words), int(gone.sum()), b" ".join(kept)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    texts = identified(docs)
    runs = repeated(texts, Windows(length, anchors, word_codes), F.col("first.doc_id") < F.col("doc_id"))
    kept = (texts.join(runs, ["doc_id", "version"], "left").select("doc_id", "text", "starts", "counts")
            .mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept binary"))
    return kept.withColumn("doc_id", F.expr("nullif(doc_id, -9223372036854775808)"))


def repeated_phrases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document are repeated, and a digest of what is left."""
    kept = without_repeated_phrases(read_texts(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
