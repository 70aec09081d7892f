"""Token ids in files of Simple-8b words, in the order of the documents.

A 64-bit word holds a selector of 4 bits and 60 bits of ids. The selector says how many ids share
them: 60 ids of 1 bit, down to 3 of 20 or 2 of 30. The escape is the last selector, one id on its own,
for what no shared word can hold. Every ``GROUP`` ids start a new word whose offset the block keeps, so
groups are packed side by side and can be unpacked apart.

The files are Parquet, one row a block: any store that Spark writes to will do, a lost task's output is
never seen, and a block says which documents it has. Files follow each other by ``part``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tallyspark.llm.bpe import PATTERN
from tallyspark.llm.spans import KnownIds, WordEncoder, ids_in, ids_of_parts, joined, vocabulary_file
from tallyspark.llm.texts import new_path, read_texts

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

#: Ids in a word by selector; they share 60 bits evenly.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
GROUP = 1024
BLOCK_IDS = 1 << 18

BLOCKS = ("part int, block int, start long, doc_ids array<long>, n_ids array<long>, "
          "word_offsets array<int>, words binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ``ids``, and the offset of the first word of each group. An id may have 60 bits."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> 60):
        raise ValueError("ids must have 0 to 60 bits")
    n = len(ids)
    left = np.minimum(n, (np.arange(n) // GROUP + 1) * GROUP) - np.arange(n)
    take, most, width = np.ones(n, np.int64), ids.astype(np.int64), 1
    for count in COUNTS[-2::-1].tolist():  # what fits with many ids in a word also fits with fewer
        step, width = count - width, count
        most = np.maximum(most[:-step], most[step:]) if len(most) > step else most[:0]
        fits = np.flatnonzero((most < 1 << 60 // count) & (left[:len(most)] >= count))
        if not len(fits):
            break
        take[fits] = count
    starts = np.zeros(n, bool)
    at = np.arange(0, n, GROUP)
    while len(at):  # every group takes one word a step
        starts[at] = True
        left_in_group, taken = left[at], take[at]
        at = (at + taken)[left_in_group > taken]
    first = np.flatnonzero(starts)
    words = np.empty(len(first), np.uint64)
    for selector, count in enumerate(COUNTS.tolist()):
        own = np.flatnonzero(take[first] == count)
        word = np.full(len(own), selector << 60, np.uint64)
        for k in range(count if len(own) else 0):
            word |= ids[first[own] + k].astype(np.uint64) << np.uint64(k * (60 // count))
        words[own] = word
    return words, np.searchsorted(first, np.arange(0, n, GROUP)).astype(np.int32)


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids in ``words``, all of a block or those from one group's offset to another's."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    ends = np.cumsum(counts)
    ids = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
    for selector, count in enumerate(COUNTS.tolist()):
        own = np.flatnonzero(selectors == selector)
        bits = 60 // count
        for k in range(count if len(own) else 0):
            ids[ends[own] - count + k] = (words[own] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return ids


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a vocabulary: its own if that is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


@cache
def load_encoder(path: str) -> WordEncoder:
    """An encoder by the tokenizer at ``path``; tasks that follow each other in one process share it and its words.

    Splitting texts takes the tokenizer longer than merging. So Latin texts are split beforehand, and each
    distinct part is given to a copy of it that only merges.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
    tokenizer, merger = Tokenizer.from_file(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = merger.encode_special_tokens = True
    merger.pre_tokenizer = CharDelimiterSplit(" ")
    token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, rank in tokenizer.get_vocab().items():  # each character of a token stands for a byte
        token_bytes[rank] = len(token)
    split, letters = regex.compile(PATTERN).findall, byte_letters()

    def encode(text: str, by: Tokenizer = tokenizer) -> list[int]:
        return by.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def merge(parts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        data = joined(parts, "\0").encode().decode("latin-1").translate(letters).replace(letters[0], " ")
        return ids_of_parts(parts, encode(data, merger), token_bytes)

    known = KnownIds(merge)

    def encode_latin(text: str) -> Sequence[int]:
        if "\0" in text:
            return encode(text)
        parts = pa.array(split(text), pa.large_string()).dictionary_encode()
        return ids_in(known(parts.dictionary).take(parts.indices))[0]

    return WordEncoder(encode, token_bytes, encode_latin)


def write_ids(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the ids of each text, and an end id, to ``path`` in ascending order of doc_id.

    A null text has only the end id. Rows of one doc_id stay apart, in the order of their texts; those
    without a doc_id come first. An empty table gives files without blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_path)
        part, block, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def packed() -> pa.RecordBatch:
            words, offsets = pack(np.concatenate(held))
            row = [part, block, start, doc_ids, [len(ids) for ids in held], offsets, words.tobytes()]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)],
                                              names=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            texts = encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.int32(END_ID)))
                size += len(ids) + 1
                if size >= BLOCK_IDS:
                    yield packed()
                    block, start = block + 1, start + size
                    doc_ids, held, size = [], [], 0
        if held:
            yield packed()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's ids as little-endian 32-bit integers, and how many ids precede them."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(np.frombuffer(row["words"], np.uint64)).astype("<u4").tobytes()
                ends = np.cumsum([0, *row["n_ids"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["start"] + row["before"]),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())],
                    names=["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One short row a file goes through this window and to every task. There are as many files as the shuffle
    # that wrote them had partitions: 400,000 of them, for 100 TB, take under 10 MB.
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (blocks.join(F.broadcast(before), "part").select("start", "before", "doc_ids", "n_ids", "words")
            .mapInArrow(documents, "doc_id long, start long, ids binary"))


def packed_ids_job(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None,
                   path: str | None = None) -> DataFrame:
    """Write the ids of every document, read the files back, and give each document's place, length and checksum."""
    path = path or new_path(spark, "token-ids")
    write_ids(read_texts(spark, source_dir, "documents"), tokenizer_path or vocabulary_file(TOKENIZER), path)
    return read_ids(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
