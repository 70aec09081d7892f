"""Reusable operators against brute-force answers on small built inputs, including hot keys that
span every input partition, identical copies and NULLs."""

import datetime as dt
import random
from functools import partial

from pyspark.sql import functions as F

from tallyspark.operators import (
    asof_first, exact_percentiles, few_value_percentiles, first_per_group, interval_label, number_within, regex_clean, running_total, top_k,
    value_shapes,
)


def test_number_within_splits_a_hot_key_and_its_copies(spark):
    # Key 0 holds most rows, half of them identical copies; every partition holds part of it.
    # Small thresholds make key 0 hot and cut its copies into pieces; the input is also given
    # round-robin repartitioned, whose row placement differs between evaluations.
    df = (spark.range(0, 20000, numPartitions=8)
          .select(F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 97 + 1).alias("k"),
                  F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("v")))
    for source in (df, df.repartition(9)):
        out = number_within(source, ["k"], [F.col("v")], "n", hot_rows=1000, buckets=16, piece_rows=500)
        assert out.count() == 20000
        def counts(d):
            return sorted((r.k, -1 if r.v is None else r.v, r["count"]) for r in d.groupBy("k", "v").count().collect())
        assert counts(out) == counts(df)
        per_key = out.groupBy("k").agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("lo"),
                                       F.max("n").alias("hi"), F.count_distinct("n").alias("distinct"))
        bad = per_key.filter((F.col("lo") != 1) | (F.col("hi") != F.col("rows")) | (F.col("distinct") != F.col("rows")))
        assert bad.count() == 0
        assert per_key.filter("k = 0").first().rows == 14000


def test_number_within_follows_order_and_keeps_null_keys(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "c"), (2, "z"), (2, "z"), (None, "q"), (None, "p")],
                               "k INT, v STRING")
    got = sorted(((r.k or 0), r.v, r.n) for r in number_within(df.repartition(3), ["k"], [F.col("v")], "n").collect())
    assert got == [(0, "p", 1), (0, "q", 2), (1, "a", 1), (1, "b", 2), (1, "c", 3), (2, "z", 1), (2, "z", 2)]


def test_first_per_group_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 5), rng.randint(0, 20), rng.choice([None, "x", "y"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k INT, t INT, label STRING")
    got = {r.k: (r.t, r.label) for r in first_per_group(df, ["k"], [F.col("t"), F.col("label")], ["t", "label"]).collect()}
    for k in {r[0] for r in rows}:
        # Spark orders NULL first in ascending struct comparison.
        best = min((t, (lab is not None, lab or "")) for kk, t, lab in rows if kk == k)
        assert got[k] == (best[0], best[1][1] if best[1][0] else None)


def test_asof_first_after_and_before(spark):
    d = dt.date
    facts = spark.createDataFrame(
        [(1, d(2020, 1, 1), "a"), (1, d(2020, 1, 5), "b"), (1, d(2020, 1, 5), "c"), (1, d(2020, 2, 1), "d"),
         (2, d(2020, 1, 1), "e")], "k INT, day DATE, item STRING")
    anchors = spark.createDataFrame([(1, d(2020, 1, 3)), (2, d(2020, 1, 1)), (3, d(2020, 1, 1))], "k INT, anchor DATE")
    after = {r.k: r.item for r in asof_first(facts, anchors, "k", "day", "anchor", ["item"],
                                             tie_fields=[F.col("item")]).collect()}
    assert after == {1: "b"}                       # strictly after; tie on the day broken by item
    before = {r.k: r.item for r in asof_first(facts, anchors, "k", "day", "anchor", ["item"], after=False,
                                              tie_fields=[F.col("item")]).collect()}
    assert before == {1: "a"}                      # key 2 has no fact strictly before its anchor


def test_interval_label_picks_lowest_priority_range(spark):
    ts = dt.datetime
    ranges = spark.createDataFrame(
        [(2, "late", ts(2020, 1, 1), ts(2020, 1, 31, 23, 59)), (1, "early", ts(2020, 1, 10), ts(2020, 1, 12)),
         (3, "gap", ts(2020, 3, 1), ts(2020, 3, 1, 12))], "p INT, name STRING, s TIMESTAMP_NTZ, e TIMESTAMP_NTZ")
    points = spark.createDataFrame(
        [(1, ts(2020, 1, 11)), (2, ts(2020, 1, 20)), (3, ts(2020, 3, 1, 13)), (4, None), (5, ts(2020, 1, 12))],
        "id INT, t TIMESTAMP_NTZ")
    got = {r.id: r.lab for r in interval_label(points, "t", ranges, "s", "e", "p", "name", "lab").collect()}
    assert got == {1: "early", 2: "late", 3: None, 4: None, 5: "early"}


def test_running_total_shares_ties_and_top_k_numbers_rows(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (1, 2, 4), (2, 1, 1)], "k INT, o INT, v INT")
    got = sorted((r.k, r.o, r.v, r.total) for r in running_total(df, ["k"], "o", "v", "total").collect())
    assert got == [(1, 1, 5, 5), (1, 2, 3, 12), (1, 2, 4, 12), (2, 1, 1, 1)]
    top = [(r.rank, r.v) for r in top_k(df, [F.col("v").desc(), F.col("k"), F.col("o")], 2).collect()]
    assert top == [(1, 5), (2, 4)]


def test_regex_clean_replaces_or_extracts(spark):
    df = spark.createDataFrame([(1, "7.9km", " 41 mins"), (2, None, "null"), (3, "km", "")],
                               "id INT, distance STRING, duration STRING")
    replaced = {r.id: (r.distance, r.duration) for r in regex_clean(df, ["distance", "duration"], "[^0-9.]").collect()}
    assert replaced == {1: ("7.9", "41"), 2: (None, ""), 3: ("", "")}
    extracted = {r.id: r.distance for r in regex_clean(df, ["distance"], r"^([0-9]+(\.[0-9]+)?)", group=1).collect()}
    assert extracted == {1: "7.9", 2: None, 3: None}


def test_value_shapes_counts_each_spelling(spark):
    # Made-up raw courier text in the spellings the shapes report groups together.
    df = spark.createDataFrame([("31km",), ("8.7 km",), ("46km",), (None,), ("null",), ("null",)], "distance STRING")
    got = sorted((r.shape or "", r.rows, r.example or "") for r in value_shapes(df, ["distance"]).collect())
    assert got == [("", 1, ""), ("9.9 a", 1, "8.7 km"), ("9a", 2, "31km"), ("a", 2, "null")]


def _spark_percentiles(df, keys, value, ps):
    q = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(p) for p in ps]))
    got = df.groupBy(*keys).agg(q.alias("q")).collect()
    return {tuple(r[k] for k in keys): [round(x, 9) for x in r.q] for r in got if r.q is not None}


def test_exact_percentiles_match_spark_percentile(spark):
    # A hot group with many distinct values, repeated values, a NULL key, NULL values and a
    # one-row group; few buckets so that every group spans several.
    rng = random.Random(11)
    rows = [("hot", rng.randint(0, 5000) / 4) for _ in range(3000)]
    rows += [("rep", float(v)) for v in [1, 1, 1, 2, 2, 9]] + [(None, 3.5), (None, 7.0), ("one", 42.0)]
    rows += [("hot", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    ps = [0.25, 0.5, 0.8, 0.95]
    expected = _spark_percentiles(df, ["g"], "v", ps)
    for found in (partial(exact_percentiles, buckets=8), few_value_percentiles):
        got = found(df, ["g"], "v", ps, ["a", "b", "c", "d"]).collect()
        assert {(r.g,): [round(r[c], 9) for c in "abcd"] for r in got} == expected


def test_exact_percentiles_without_keys(spark):
    df = spark.range(0, 1001, numPartitions=4).select((F.col("id") * 3 % 1001).alias("v"))
    for found in (partial(exact_percentiles, buckets=16), few_value_percentiles):
        got = found(df, [], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).first()
        assert (got.p25, got.p50, got.p75) == (250.0, 500.0, 750.0)
