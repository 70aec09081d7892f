"""Groups of near-duplicate texts: an exact Jaccard join on five-word shingles, with adaptive prefixes.

Two sets that share 80% of their union also share shingles among the rarest fifth of each, their prefix. A
prefix that is ``k - 1`` shingles longer must share ``k`` of them. Where the shingles of a prefix are frequent,
one in common says little and brings many candidates, so such texts get longer prefixes and need more matches.
How frequent shingles are is estimated from counters that many share, filled from all texts.

Texts with one set of shingles are taken as one. A shingle that thousands of near copies share isn't
turned into all their pairs: everyone is compared with the member that has most in common with others, and
once they are linked no further pair among them can change a group. Only what is still apart goes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.phrase_dedup import word_codes
from tallyspark.llm.repeats import window_codes
from tallyspark.llm.texts import read_texts, remove, small_batches, stored

SHINGLE_WORDS = 5
PERCENT = 80
COUNTER_BITS = 22
COUNTER_SLICES = 256
MOST_MATCHES = 4
#: Rounds in which the members of a shingle are compared with one of them, before those still apart are paired.
CENTRES = 4


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingle codes of a text, sorted. A to Z count as lower case."""
    codes = word_codes((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
    return np.unique(window_codes(codes, min(SHINGLE_WORDS, len(codes)))) if len(codes) else codes


def slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def frequencies(docs: DataFrame) -> np.ndarray:
    """For each slot, about how many texts have a shingle in it. The result has one fixed size for any input."""
    width = (1 << COUNTER_BITS) // COUNTER_SLICES

    def sliced(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()),
                                           pa.array([c.tobytes() for c in counts.values()], pa.binary())], names=["slice", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                np.add.at(counts, slots(shingles(text)), 1)
        for number, part in enumerate(counts.reshape(COUNTER_SLICES, width)):
            yield sliced({number: part})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(*batch.to_pydict().values()):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts, np.int32)
        yield sliced(sums)

    table = "slice int, counts binary"
    sums = docs.select("text").mapInArrow(count, table).repartition("slice").mapInArrow(add, table)
    result = np.zeros((COUNTER_SLICES, width), np.int32)
    for row in sums.collect():
        result[row.slice] = np.frombuffer(row.counts, np.int32)
    return result.ravel()


def prefix(codes: np.ndarray, counts: np.ndarray, chance: float) -> tuple[int, np.ndarray]:
    """The matches that a set asks for, and the shingles among which they must be, the rarest ones.

    ``chance`` is what a slot of ``counts`` has of other shingles on average.
    """
    often = counts[slots(codes)]
    order = np.lexsort((codes, often))
    need = -(-PERCENT * len(codes) // 100)
    candidates = np.maximum(often[order[:len(codes) - need + 1]] - 2 * chance - 1, 0).mean()
    matches = min(1 + int(np.log2(1 + candidates) / 2), MOST_MATCHES, need)
    return matches, codes[order[:len(codes) - need + matches]]


def parities(codes: np.ndarray) -> np.ndarray:
    """A bit for each slot of the codes: whether the set has an odd number of them there."""
    odd = np.bincount((codes >> np.uint64(64 - 10)).astype(np.int64), minlength=1 << 10) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def text_sets(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, set_id, matches, prefix, odd) of each text; equal sets have equal ids, an empty one has none."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = counts.mean()
        for batch in small_batches(batches):
            ids, texts = batch.to_pydict().values()
            sets = [shingles(text) for text in texts]
            found = [prefix(codes, counts, chance) if len(codes) else (0, codes) for codes in sets]
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(codes) for codes in sets], pa.int64()),
                pa.array([set_id(codes) for codes in sets], pa.int64()), pa.array([m for m, _ in found], pa.int32()),
                pa.array([codes.view(np.int64) for _, codes in found], pa.list_(pa.int64())),
                pa.array([parities(codes) for codes in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "matches", "prefix", "odd"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_id long, matches int, prefix array<long>, odd array<long>")


def set_id(codes: np.ndarray) -> int | None:
    if not len(codes):
        return None
    mixed = codes * (codes >> np.uint64(31) | np.uint64(1))
    return int((mixed ^ mixed >> np.uint64(29)).sum(dtype=np.uint64).view(np.int64))


def distinct_sets(sets: DataFrame) -> DataFrame:
    """(set_id, one, n_shingles, matches, prefix, odd): one row for all texts with the same set, and a doc_id of theirs."""
    same = (F.any_value(c).alias(c) for c in ("n_shingles", "matches", "prefix", "odd"))
    return sets.groupBy("set_id").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("one"), *same)


def members(sets: DataFrame) -> DataFrame:
    """(token, set_id, n, shared): the prefix shingles that several sets have; ``shared`` counts a set's own."""
    tokens = sets.select(F.explode("prefix").alias("token"), "set_id", F.col("n_shingles").alias("n"))
    several = (tokens.groupBy("token").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a != b").select("token"))
    several = stored(several, "shared-shingles")
    own = stored(tokens.join(several, "token").distinct(), "prefixes")
    result = stored(own.join(own.groupBy("set_id").agg(F.count("*").alias("shared")), "set_id"), "members")
    remove(several, own)
    return result


def whole_sets(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, codes): the whole sets with the ids in ``wanted``, each from one doc_id; its rows may repeat a set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [shingles(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([set_id(codes) for codes in found], pa.int64()),
                                              pa.array([codes.view(np.int64) for codes in found], pa.list_(pa.int64()))], names=["set_id", "codes"])

    one = sets.join(wanted, "set_id")
    texts = docs.join(one.select("one").distinct(), F.coalesce(docs["doc_id"], F.lit(-1)) == F.col("one")).select("text")
    return texts.mapInArrow(rows, "set_id long, codes array<long>").where("set_id is not null")


def may_be_similar(n_a: Column, odd_a: Column, n_b: Column, odd_b: Column) -> Column:
    """False only for sets that can't share enough: by their sizes, or as their slots differ more often than their shingles may."""
    differ = reduce(Column.__add__, [F.bit_count(odd_a[i].bitwiseXOR(odd_b[i])) for i in range(16)])
    return (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * PERCENT) & (differ * (100 + PERCENT) <= (n_a + n_b) * (100 - PERCENT))


def similar(docs: DataFrame, sets: DataFrame, pairs: DataFrame, own: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set ids that share enough: first of their prefixes, then of the sets themselves.

    Whole sets are large, so only those of pairs that pass the first check are made. Few different ``b`` are best.
    """
    def sided(table: DataFrame, side: str) -> DataFrame:
        return table.select(*(F.col(c).alias(side if c == "set_id" else f"{c}_{side}") for c in table.columns))

    sides = pairs.join(sided(own, "a"), "a").join(sided(own, "b"), "b")
    close = stored(sides.where(may_be_similar(*map(F.col, ("n_a", "odd_a", "n_b", "odd_b"))))
                   .where(F.size(F.array_intersect("tokens_a", "tokens_b")) >= F.least("matches_a", "matches_b")).select("a", "b"), "close-pairs")
    wanted = close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct()
    whole = stored(whole_sets(docs, sets, wanted), "whole-sets")
    # Compared row by row: batches of pairs would hold a frequent set once for each of its pairs.
    compared = close.join(sided(whole, "a"), "a").join(sided(whole, "b"), "b")
    both, sizes = (n.cast("long") for n in (F.size(F.array_intersect("codes_a", "codes_b")), F.size("codes_a") + F.size("codes_b")))
    links = stored(compared.where(both * (100 + PERCENT) >= sizes * PERCENT).select("a", "b"), "links")
    remove(close, whole)
    return links


def set_components(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) for the distinct ``sets`` that are linked with others."""
    apart = members(sets)
    tokens = apart.groupBy("set_id").agg(F.collect_list("token").alias("tokens"))
    about = sets.select("set_id", F.col("n_shingles").alias("n"), "matches", "odd")
    own = stored(tokens.join(about, "set_id"), "own-prefixes")
    apart = apart.withColumn("component", F.col("set_id"))
    links = sets.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).where("false")
    groups = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    for last in [False] * CENTRES + [True]:
        centre = F.max(F.struct("shared", "set_id", "n", "component"))
        split = apart.groupBy("token").agg(centre.alias("centre"), F.min("component").alias("x"), F.max("component").alias("y"))
        open_tokens = stored(split.where("x != y").select("token", "centre"), "open-shingles")
        if open_tokens.isEmpty():
            break
        if last:
            rest = apart.join(open_tokens, "token", "left_semi").join(own.select("set_id", "odd"), "set_id")
            rest = stored(rest.select("token", "set_id", "n", "component", "odd"), "still-apart")
            others = rest.select("token", F.struct("set_id", "n", "component", "odd").alias("centre"))
            met = rest.join(others, "token").where("centre.set_id < set_id").where(
                may_be_similar(F.col("n"), F.col("odd"), F.col("centre.n"), F.col("centre.odd")))
        else:
            met = apart.join(open_tokens, "token")
        met = met.where(F.col("centre.component") != F.col("component"))
        pairs = stored(met.select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).distinct(), "pairs")
        links = links.union(similar(docs, sets, pairs, own))
        groups = components(links)
        if not last:
            left = apart.join(open_tokens, "token").where("set_id != centre.set_id").drop("centre", "component")
            apart = stored(left.join(groups, left["set_id"] == groups["node"], "left")
                           .select("token", "set_id", "n", "shared", F.coalesce("component", "set_id").alias("component")), "members")
        remove(pairs)
    return groups


def similar_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): each row of ``docs`` with the smallest doc_id of its group.

    Texts of under five words have one shingle, all their words. A null text or one without words is in no
    group but its own. Rows without a doc_id have null as their group's unless another row has an id.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(text_sets(docs, frequencies(docs)), "text-sets")
    different = stored(distinct_sets(sets.where("set_id is not null")), "distinct-sets")
    groups = set_components(docs, different)
    remove(different)
    named = sets.select("doc_id", "n_shingles", "set_id").join(groups, sets["set_id"] == groups["node"], "left")
    named = stored(named.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group")), "named-groups")
    remove(sets)
    first = stored(named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first")), "group-ids")
    return named.join(first, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is their group's, with all columns. Of equal rows one stays.

    Rows without a doc_id can't be told apart, and stay.
    """
    first = similar_texts(docs).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .union(docs.where("doc_id is null")))


def similar_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_texts(read_texts(spark, source_dir, "documents"))
