"""Training text from raw documents: sound, one of each group of near copies, free of benchmark items and
credentials, and encoded.

Each stage takes the session, the documents that the one before it kept, and the folder of tables. What
it returns is written to the shared folder and read back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, decontaminate, quality, secret_scan, similar_texts
from tallyspark.llm.spans import vocabulary_file
from tallyspark.llm.texts import read_texts, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_texts(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id."""
    return similar_texts.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_texts(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts, and count their characters anew."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and a check that they decode to its bytes.

    Ids are stored before they are decoded. A task that did both would hold two Python workers, and Spark
    keeps workers, with the memory that they have taken, for the stages of later runs.
    """
    ranks = vocabulary_file(bpe.RANKS)
    ids = stored(bpe.encode(docs, ranks), "encoded")
    return ids.select("doc_id", "ids", F.sha2(bpe.decode_ids("ids", ranks), 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``."""
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
