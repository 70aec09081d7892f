"""Exact continuous percentiles, by what is known of the values.

* ``few_value_percentiles`` is for values from a bounded domain, such as days or ages: Spark's
  ``percentile`` over counts per value, which are reduced before the shuffle. A task holds one
  counter for each distinct value of a group.
* ``exact_percentiles`` is for values without such a bound, such as amounts. A quantile sketch, which
  is small and combines before the shuffle, gives two values per percentile that enclose it. Values
  below the first are only counted, those above the second are left out, and the few between are put
  in order, so a task orders a small share of its group.

Both give linear interpolation at position ``p * (n - 1)`` of the ascending values, one row per
``keys`` group with a non-NULL ``value``: percentile ``ps[i]`` is the double column
``out_cols[i]``. NULL values are ignored and NULL keys form a group of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_group"


def _histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(``_group``, ``_v``, ``_c``): how often each group has each value."""
    group = F.struct(*keys) if keys else F.lit(0)
    v = F.col(value).cast("double")
    return df.filter(v.isNotNull()).groupBy(group.alias(_GROUP), v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def few_value_percentiles(df: DataFrame, keys: list[str], value: str, ps: list[float], out_cols: list[str]) -> DataFrame:
    """Exact percentiles of values from a bounded domain."""
    q = F.percentile(F.col("_v"), F.array(*[F.lit(float(p)) for p in ps]), F.col("_c"))
    return (_histogram(df, keys, value).groupBy(_GROUP).agg(q.alias("_q"))
            .select(*[F.col(f"{_GROUP}.{k}").alias(k) for k in keys], *[F.col("_q")[i].alias(c) for i, c in enumerate(out_cols)]))


def exact_percentiles(df: DataFrame, keys: list[str], value: str, ps: list[float], out_cols: list[str],
                      buckets: int = 512) -> DataFrame:
    """Exact percentiles of any values. A task orders about ``2 / buckets`` of its group's values.

    The enclosing values are a bucket away from the percentile, ten times what the sketch may be off. Groups of
    a few buckets' worth of rows, where a rank more or less counts, are ordered whole.
    """
    group = F.struct(*keys) if keys else F.lit(0)
    values = df.select(group.alias(_GROUP), F.col(value).cast("double").alias("_v")).filter("_v IS NOT NULL")
    cuts = [min(max(p + side / buckets, 0.0), 1.0) for p in ps for side in (-1, 1)]
    sketch = values.groupBy(_GROUP).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", cuts, 10 * buckets).alias("_cuts"))
    enough = F.col("_n") >= 4 * buckets
    enclosed = F.array(*(F.struct(
        F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("pos"),
        F.when(enough & F.lit(p > 1 / buckets), F.col("_cuts")[2 * i]).alias("low"),
        F.when(enough & F.lit(p < 1 - 1 / buckets), F.col("_cuts")[2 * i + 1]).alias("high")) for i, p in enumerate(ps)))
    sought = sketch.select(_GROUP, enclosed.alias("_sought"))
    low, high = F.col("_p.low"), F.col("_p.high")
    counted = (values.join(sought if keys else F.broadcast(sought), _GROUP)
               .select(_GROUP, "_v", F.explode("_sought").alias("_p"))
               .filter(high.isNull() | (F.col("_v") <= high))
               .groupBy(_GROUP, "_p.i", "_p.pos", F.when(low.isNull() | (F.col("_v") >= low), F.col("_v")).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(_GROUP, "i").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_upto", F.sum("_c").over(upto))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("_c")), F.col("_v")))

    part = F.col("pos") - F.floor("pos")
    found = (ranked.groupBy(_GROUP, "i", "pos").agg(at(F.floor("pos")).alias("_lo"), at(F.ceil("pos")).alias("_hi"))
             .select(_GROUP, "i", F.when(part == 0, F.col("_lo")).otherwise((1 - part) * F.col("_lo") + part * F.col("_hi")).alias("_q")))
    wide = found.groupBy(_GROUP).agg(*[F.max(F.when(F.col("i") == i, F.col("_q"))).alias(c) for i, c in enumerate(out_cols)])
    return wide.select(*[F.col(f"{_GROUP}.{k}").alias(k) for k in keys], *out_cols)
