"""Finding every window of a fixed length that also starts earlier in a corpus.

A text is a sequence of units, bytes or words, each with a 64-bit code. Comparing all windows would move
many times the text between machines, so it is cut into blocks first. Every window has an anchor: of the
short runs of units in it, that with the least code. Neighbouring windows mostly share theirs; those that do
are a block. Equal windows have equal anchors, wherever they stand. So

* a block whose anchor occurs once in the corpus holds no repeated window;
* of blocks that are alike from end to end, all windows of all but the first are repeated;
* only where different blocks share an anchor, at the ends of repeated passages, windows are looked at again,
  in smaller blocks with longer anchors, and at last singly.

Codes are 64-bit hashes and stand for what they hash. All grouping is by aggregates that combine before
the shuffle, and joins of stored tables, which Spark splits where a key is frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.texts import remove, stored

_FACTOR, _FOLD = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)
#: Bits of a position in a stretch of text; longer texts are taken in stretches.
_PLACE_BITS = 22
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Codes for pairs of codes."""
    codes = left * _FACTOR
    codes += right
    codes ^= codes >> _FOLD
    return codes


def window_codes(units: np.ndarray, length: int) -> np.ndarray:
    """A code for each ``length`` units in a row, put together from runs of 1, 2, 4 ... units."""
    count = len(units) - length + 1
    if count <= 0:
        return units[:0]
    codes, done, runs, width = None, 0, units, 1
    while True:
        if length & width:
            part = runs[done:done + count]
            codes = part if codes is None else joined(codes, part)
            done += width
        if done == length:
            return codes * _FACTOR
        runs = joined(runs[:-width], runs[width:])
        width *= 2


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


@dataclass(frozen=True)
class Windows:
    """``length`` units make a window, and first ``anchors[0]``, then ``anchors[1]`` and so on an anchor.

    ``units`` gives the codes of a text's units.
    """

    length: int
    anchors: tuple[int, ...]
    units: Callable[[str], np.ndarray]

    def blocks(self, text: str, anchor: int, starts: list[int] | None, counts: list[int] | None) -> tuple[np.ndarray, ...]:
        """Of each block of a text: its first window, its number of windows, and the codes of anchor and content.

        Only the windows in the given runs are looked at, or all of them.
        """
        units, found = self.units(text), []
        wanted = np.ones(len(units), bool) if starts is None else covered(len(units), np.array(starts), np.array(counts), 1)
        stretch = int(_PLACE) + 1 - self.length
        for at in range(0, max(1, len(units) - self.length + 1), stretch):
            part = units[at:at + stretch + self.length - 1]
            codes, short = window_codes(part, self.length), window_codes(part, anchor)
            if not len(codes):
                continue
            places = np.arange(len(short), dtype=np.uint64)
            anchors = least(short & ~_PLACE | places, self.length - anchor + 1) & _PLACE
            own = wanted[at:at + len(codes)]
            first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (own[1:] != own[:-1])))
            last = np.append(first[1:], len(codes)) - 1
            first, last = first[own[first]], last[own[first]]
            content = joined(joined(codes[first], codes[last]), (last - first).astype(np.uint64))
            found.append((first + at, last - first + 1, short[anchors[first].astype(np.int64)], content))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 4


def identified(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text), without nulls. Rows of one doc_id with different texts are told apart by version."""
    return docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc_id"), F.hash("text").alias("version"),
                       F.coalesce("text", F.lit("")).alias("text"))


def _batch(columns: dict[str, tuple[pa.DataType, list[np.ndarray]]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([np.empty(0, np.int64), *parts]).astype(kind.to_pandas_dtype()), kind)
         for kind, parts in columns.values()], names=list(columns))


def corpus_blocks(docs: DataFrame, windows: Windows, anchor: int) -> DataFrame:
    """(doc_id, version, start, n, anchor, content): the blocks of every text, or of its runs (starts, counts)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, texts, *runs = batch.to_pydict().values()
            runs = zip(*runs) if runs else [(None, None)] * len(ids)
            found = [windows.blocks(text, anchor, *run) for text, run in zip(texts, runs)]
            sizes = [len(x[0]) for x in found]
            starts, counts, anchors, contents = map(list, zip(*found)) if found else ([],) * 4
            yield _batch({"doc_id": (pa.int64(), [np.repeat(np.array(ids, np.int64), sizes)]),
                          "version": (pa.int32(), [np.repeat(np.array(versions, np.int64), sizes)]),
                          "start": (pa.int32(), starts), "n": (pa.int32(), counts),
                          "anchor": (pa.int64(), [x.view(np.int64) for x in anchors]),
                          "content": (pa.int64(), [x.view(np.int64) for x in contents])})

    return docs.mapInArrow(cut, "doc_id long, version int, start int, n int, anchor long, content long")


def single_windows(docs: DataFrame, windows: Windows) -> DataFrame:
    """(doc_id, version, start, code): each window in the runs (starts, counts) of every text."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"doc_id": (pa.int64(), []), "version": (pa.int32(), []), "start": (pa.int32(), []), "code": (pa.int64(), [])}
            for doc_id, version, text, starts, counts in zip(*batch.to_pydict().values()):
                codes = window_codes(windows.units(text), windows.length).view(np.int64)
                own = np.flatnonzero(covered(len(codes), np.array(starts), np.array(counts), 1))
                for name, values in (("doc_id", np.full(len(own), doc_id)), ("version", np.full(len(own), version)),
                                     ("start", own), ("code", codes[own])):
                    rows[name][1].append(values)
            yield _batch(rows)

    return docs.mapInArrow(each, "doc_id long, version int, start int, code long")


def text_runs(rows: DataFrame) -> DataFrame:
    """(doc_id, version, starts, counts): the rows (start, n) of each text together."""
    runs = rows.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    return runs.select("doc_id", "version", F.col("runs.start").alias("starts"), F.col("runs.n").alias("counts"))


def first_rows(rows: DataFrame, key: str) -> DataFrame:
    """For each ``key`` that several rows have, the earliest of them as ``first``."""
    return (rows.groupBy(key).agg(F.min(F.struct("doc_id", "version", "start")).alias("first"), F.count("*").alias("rows"))
            .where("rows > 1").drop("rows"))


def repeated(docs: DataFrame, windows: Windows, earlier: Column) -> DataFrame:
    """(doc_id, version, starts, counts): runs of windows that also start earlier, for each text with any.

    ``docs`` comes from ``identified``. ``earlier`` says whether ``first``, a struct of doc_id, version and
    start, counts as earlier than a row with these columns.
    """
    looked_at, runs, found = docs, None, []
    run = ["doc_id", "version", "start", "n"]
    for anchor in windows.anchors:
        blocks = corpus_blocks(looked_at, windows, anchor)
        shared = stored(blocks.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
        blocks = stored(blocks.join(shared, "anchor"), "shared-blocks")
        remove(shared, *([runs] if runs else []))
        first = stored(first_rows(blocks, "content"), "first-blocks")
        known = blocks.join(first, "content", "left").withColumn("known", F.coalesce(earlier, F.lit(False)))
        found.append(stored(known.where("known").select(run), "repeated-blocks"))
        mixed = blocks.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b").select("anchor")
        mixed = stored(mixed, "mixed-anchors")
        runs = stored(text_runs(known.where("not known").join(mixed, "anchor")), "open-runs")
        remove(blocks, first, mixed)
        looked_at = (docs.dropDuplicates(["doc_id", "version"]).join(runs, ["doc_id", "version"])
                     .select("doc_id", "version", "text", "starts", "counts"))
    singles = stored(single_windows(looked_at, windows), "single-windows")
    first = stored(first_rows(singles, "code"), "first-windows")
    late = singles.join(first, "code").where(earlier).select("doc_id", "version", "start", F.lit(1).alias("n"))
    found.append(stored(late, "repeated-windows"))
    remove(runs, singles, first)
    return text_runs(reduce(DataFrame.union, found))


def covered(size: int, starts: np.ndarray | None, counts: np.ndarray | None, length: int) -> np.ndarray:
    """Which of ``size`` units lie in a window of the runs."""
    if starts is None:
        return np.zeros(size, bool)
    opened = np.bincount(starts, minlength=size + 1)
    closed = np.bincount(starts + counts - 1 + length, minlength=size + 1)
    return np.cumsum(opened - closed)[:-1] > 0
