"""Byte-level BPE encoding and decoding, with long texts encoded chunk by chunk on many tasks.

A long text is cut into chunks that overlap. Each chunk is split into spans from its own start, which
may lie inside a word, so its first boundaries can be wrong. But what follows a boundary depends only
on the text behind it: from the first boundary that two neighbouring chunks share in their overlap,
both split alike. The text is cut there, and each piece is encoded on its own. Chunks whose overlap
has no such boundary, as in a word longer than it, are joined and encoded together.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.spans import SPACE, WordEncoder, vocabulary_file
from tallyspark.llm.texts import read_texts, small_batches

#: How text is split before merging, which belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"

#: A word with the space before it, or a run of white space. What follows one depends on nothing before it.
SPAN = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
IDS = T.ArrayType(T.IntegerType())

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


@cache
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    """Arrays of ids as one column."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def encode_texts(text: Column | str, ranks_path: str) -> Column:
    """The ids of each text, encoded whole; null for a null text."""
    @F.arrow_udf(IDS)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = load_ranks(ranks_path)
        coder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        words = WordEncoder(coder.encode_ordinary, np.array([len(t) for t in sorted(ranks, key=ranks.get)]))
        for texts in small_batches(batches):
            yield id_lists(words([text or "" for text in texts.to_pylist()]))

    return F.when(F.col(text).isNotNull() if isinstance(text, str) else text.isNotNull(), encode(text))


def decode_ids(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that each list of ids stands for: those of its tokens, one after another."""
    @F.arrow_udf(T.BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in load_ranks(ranks_path).items()}
        for lists in small_batches(batches):
            ends = lists.offsets.to_numpy().tolist()
            ids = lists.values.to_numpy(zero_copy_only=False)
            yield pa.array([b"".join(map(tokens.__getitem__, ids[start:end].tolist()))
                            for start, end in zip(ends, ends[1:])], pa.binary())

    return decode(ids)


@F.arrow_udf(IDS)
def boundaries(chunks: pa.Array) -> pa.Array:
    """Where the words of a chunk end, but for one that reaches the chunk's end, which may go on behind it."""
    return id_lists([np.array([m.end() for m in SPAN.finditer(chunk) if m.end() < len(chunk) and not m[0].isspace()],
                              np.int32) for chunk in chunks.to_pylist()])


def cut_long_texts(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(row, piece, text): pieces of each text that can be encoded apart, in the order of ``piece``."""
    chunks = (docs.select("row", "text", F.explode(F.expr(f"sequence(0, length(text) - 1, {chunk})")).alias("at"))
              .select("row", "at", F.substring("text", F.col("at") + 1, F.lit(chunk + overlap)).alias("chunk"))
              .repartition("row", "at")
              .withColumn("ends", boundaries("chunk")))
    text_order = Window.partitionBy("row").orderBy("at")
    ends = chunks.select(
        "row", "at", F.substring("chunk", 1, chunk).alias("own"),
        F.transform(F.filter("ends", lambda e: e >= chunk), lambda e: e - chunk).alias("tail"),
        F.filter("ends", lambda e: e < overlap).alias("head"))
    # Characters of this chunk's own part that the piece before it takes: up to the first shared boundary.
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(text_order)))
    cut = ends.withColumn("cut", shared).withColumn("piece", F.count("cut").over(text_order))
    parts = F.array(
        F.struct((F.col("piece") - F.col("cut").isNotNull().cast("int")).alias("piece"),
                 F.expr("substring(own, 1, coalesce(cut, 0))").alias("part")),
        F.struct("piece", F.expr("substring(own, coalesce(cut, 0) + 1)").alias("part")))
    return (cut.select("row", "at", F.posexplode(parts).alias("side", "p"))
            .groupBy("row", "p.piece")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "side", "p.part"))),
                                          lambda x: x["part"]), "").alias("text")))


def encode(docs: DataFrame, ranks_path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, ids): one row for each row of ``docs``, repeated ones included. A null text has no ids."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= chunk).select("doc_id", encode_texts("text", ranks_path).alias("ids"))
    long = rows.where(F.length("text") > chunk).withColumn("row", F.struct("doc_id", F.monotonically_increasing_id()))
    pieces = cut_long_texts(long, chunk, overlap).select("row", "piece", encode_texts("text", ranks_path).alias("ids"))
    joined = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    return short.union(joined.select("row.doc_id", F.flatten("pieces.ids")))


def id_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of each text's ids and of the bytes they decode to."""
    ids = encode(docs, ranks_path)
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", ranks_path), 256).alias("decoded_sha256"))


def id_digests_job(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document."""
    return id_digests(read_texts(spark, source_dir, "documents"), ranks_path or vocabulary_file(RANKS))
