"""Finding benchmark passages in documents, with some characters changed, added or missing.

An item too short for an edit is looked for as it is, as whole words.
An item with an error budget of k edits is cut into k + 1 pieces. Wherever the item stands with at most k
edits, one piece at least is untouched, so exact hits of pieces find every place worth a look. There,
Myers' bit-parallel recurrence gives the edit distance, a whole column of the table at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.texts import read_texts

#: One edit for so many characters of an item.
CHARS_PER_EDIT = 20
#: Characters of items searched for at once. More items take more passes over the documents.
BLOCK_CHARS = 10_000_000

LEAKS = "doc_id long, item_id long, distance int"


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str) -> list[tuple[int, str]]:
    """The offset and text of each of the budget-plus-one pieces of an item."""
    n = len(item) // CHARS_PER_EDIT + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:])]


def character_masks(item: str) -> dict[str, int]:
    """For each character the bits of the places where the item has it."""
    masks: dict[str, int] = defaultdict(int)
    for place, char in enumerate(item):
        masks[char] |= 1 << place
    return dict(masks)


def least_distance(item: str, masks: dict[str, int], text: str) -> int:
    """The least edit distance between the item and any part of ``text``."""
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down = every, 0  # places where a column of the table rises or falls by one
    score = best = len(item)
    for char in text:
        same = masks.get(char, 0)
        across = (((same & up) + up) ^ up) | same
        rises, falls = down | ~(across | up) & every, up & across
        if rises & top:
            score += 1
        elif falls & top:
            score -= 1
            best = min(best, score)
        rises, falls = rises << 1 & every, falls << 1 & every
        same |= down
        up, down = falls | ~(same | rises) & every, rises & same
    return best


def within_word(text: str, start: int, end: int) -> bool:
    """Whether a word goes on before or after a part of ``text``."""
    return text[start:start + 1].isalnum() and text[max(0, start - 1):start].isalnum() or (
        text[end - 1:end].isalnum() and text[end:end + 1].isalnum())


class ItemSearch:
    """Looks for a set of items in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, text, character_masks(text)) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, text) in enumerate(items):
            for offset, piece in pieces(text):
                places[piece].append((number, offset))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def __call__(self, text: str) -> dict[int, int]:
        """The distance of each item found in ``text`` within its budget."""
        starts = {(number, end + 1 - length - offset)
                  for end, (length, found) in self.pieces.iter(text) for number, offset in found}
        best: dict[int, int] = {}
        for number, start in sorted(starts):
            item_id, item, masks = self.items[number]
            budget = len(item) // CHARS_PER_EDIT
            if not budget and within_word(text, start, start + len(item)):
                continue
            if best.get(item_id) != 0:
                distance = least_distance(item, masks, text[max(0, start - budget):start + len(item) + budget])
                if distance <= min(budget, best.get(item_id, budget)):
                    best[item_id] = distance
        return best


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, read from Spark one partition at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").distinct().toLocalIterator():
        if item := plain(text):
            block.append((item_id, item))
            size += len(item)
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    yield block


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance): the items that each document holds, in any case and spacing.

    Documents without an item have no row, and so have null or empty texts. Repeated rows of a document
    repeat its rows. Each block of items costs one pass over the documents, without a shuffle.
    """
    def searched(items: list[tuple[int, str]]):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = ItemSearch(items)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(*batch.to_pydict().values()) for hit in find(plain(text)).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32()))],
                    names=["doc_id", "item_id", "distance"])
        return search

    texts = docs.select("doc_id", "text").where("text is not null")
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for items in item_blocks(benchmark):
        if items:
            found = found.union(texts.mapInArrow(searched(items), LEAKS))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item, with all their columns. Rows without a doc_id are kept."""
    held = leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(held, docs["doc_id"] == held["_leaking"], "left_anti")


def leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return leaks(read_texts(spark, source_dir, "documents"), read_texts(spark, source_dir, "benchmark"))
