"""Quality rules: word statistics, and zstandard compression ratios held to bands by text length.

Text that repeats itself compresses too well, and encoded or random data hardly at all. How well
sound prose compresses depends on how much of it the compressor has seen, so the limits of the whole
text follow its length; chunks of one fixed size share one band, and show a bad part that a long text
would average out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.texts import WORD, read_texts

#: Bytes from which a band holds, and the least and greatest ratio of original to compressed size.
#: From about a megabyte on, the ratio of clean text no longer rises.
TEXT_BANDS = ((0, 1.05, 1.95), (700, 1.2, 2.12), (1500, 1.35, 2.3), (4000, 1.4, 2.55), (16000, 1.4, 2.7),
              (100_000, 1.4, 2.8), (500_000, 1.4, 2.9))
CHUNK_BYTES = 4096
CHUNK_BAND = (1.4, 2.3)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

RESULT = (T.StructType().add("n_words", "long").add("word_chars", "long").add("n_symbols", "long")
          .add("n_dup_lines", "long").add("n_repeat_words", "long").add("base_failed", "boolean")
          .add("text_ratio", "double").add("min_chunk_ratio", "double").add("max_chunk_ratio", "double")
          .add("kept", "boolean"))

_SYMBOLS = str.maketrans("", "", "#*$%&|<>")


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    if len(words) < 4:
        return 0
    codes: dict[str, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(lines) - len(set(lines))


def within(ratio: float, band: tuple[float, float]) -> bool:
    return band[0] <= ratio <= band[1]


def text_quality(text: str | None, pack: zstandard.ZstdCompressor) -> tuple:
    """The fields of ``RESULT`` for one text.

    Chunks are always full: the last one ends with the text and may overlap the one before. A text shorter than a
    chunk has no chunk ratios.
    """
    text = text or ""
    words = WORD.findall(text)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    data = text.encode("utf-8", "surrogatepass")
    ratio = len(data) / len(pack.compress(data))
    starts = [*range(0, len(data) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and len(data) % CHUNK_BYTES:
        starts.append(len(data) - CHUNK_BYTES)
    chunks = [CHUNK_BYTES / len(pack.compress(data[at:at + CHUNK_BYTES])) for at in starts]
    band = next(band[1:] for band in reversed(TEXT_BANDS) if len(data) >= band[0])
    kept = not failed and within(ratio, band) and all(within(c, CHUNK_BAND) for c in chunks)
    return (len(words), sum(map(len, words)), len(text) - len(text.translate(_SYMBOLS)), repeated_lines(text), repeats,
            failed, ratio, min(chunks, default=None), max(chunks, default=None), kept)


@F.pandas_udf(RESULT)
def _quality(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    pack = zstandard.ZstdCompressor(level=3)
    for batch in texts:
        yield pd.DataFrame([text_quality(text, pack) for text in batch], columns=RESULT.names)


def quality(text: Column | str) -> Column:
    """A struct of word statistics, compression ratios and the verdict ``kept`` for each text.

    A null text counts as empty. Texts of under 50 words, and those of which more than half the words
    stand in repeated three-word windows, are rejected before the bands are looked at. Each row is
    judged by itself, so repeated rows get equal verdicts and an empty table gives an empty result.
    """
    return _quality(text)


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows whose text passes, with all their columns."""
    return docs.where(quality(docs["text"])["kept"])


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_texts(spark, source_dir, "documents")
    return docs.select("doc_id", quality("text").alias("q")).select("doc_id", "q.*")
