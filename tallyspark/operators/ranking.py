"""Top-k overall and best row per group.

``top_k`` sorts and limits, which Spark plans as ``TakeOrderedAndProject``: each task keeps its own
best k rows and only those reach the final merge, so the sort never gathers the whole input in one
place. The rank column is numbered on those k rows only.

``first_per_group`` picks one row per key with ``min`` over a struct whose fields are the sort
keys. That is an ordinary aggregate with a map-side partial step, so a key holding a third of all
rows is reduced inside each task before the shuffle instead of landing whole in one task.

``number_within`` numbers the rows of each key 1..n without sending a hot key's rows (or a pile of
identical copies) to one task: such a group is split into content-hash buckets and a small table of
per-bucket totals supplies offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (which must break every tie), numbered from 1.

    ``k=None`` keeps every row; use it only on aggregated, bounded inputs.
    """
    ordered = df.orderBy(*order)
    if k is not None:
        ordered = ordered.limit(k)
    # The window runs over at most k rows here (or an aggregated table when k is None).
    numbered = ordered.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *[c for c in df.columns])


def first_per_group(df: DataFrame, keys: list[str], sort_fields: list[Column],
                    value_fields: list[str], descending: bool = False) -> DataFrame:
    """One row per ``keys``: the values of the row that is smallest (or largest) by
    ``sort_fields``, compared left to right. Ties beyond the sort fields must not matter.

    Implemented as ``min``/``max`` of a struct, a partial-aggregating hash aggregate.
    """
    fields = [f.alias(f"_s{i}") for i, f in enumerate(sort_fields)] + [F.col(v).alias(v) for v in value_fields]
    pick = F.max if descending else F.min
    picked = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in value_fields])


def best_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int = 1) -> DataFrame:
    """The best ``k`` rows per group by ``order``; Spark limits each group before the shuffle
    (``WindowGroupLimit``)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def number_within(df: DataFrame, keys: list[str], order: list[Column], out_col: str,
                  hot_rows: int = 1_000_000, buckets: int = 1024, piece_rows: int = 1 << 20) -> DataFrame:
    """Add ``out_col``: the rows of each ``keys`` group numbered 1..n with no gaps, in ``order``
    (then by every column; identical rows are interchangeable). NULL keys form a group.

    Every step is a deterministic function of the rows, so a re-run task or a re-evaluated branch
    always agrees with the rest of the plan:

    * identical rows are collapsed to (row, copies) with a map-side aggregate;
    * groups above ``hot_rows`` rows (at most rows / ``hot_rows`` of them) are split into
      ``buckets`` content-hash buckets, and rows with more than ``piece_rows`` copies into pieces,
      so such a group is numbered in many tasks; the numbers then follow ``order`` within each
      bucket only. Smaller groups stay in one bucket and are numbered exactly in ``order``;
    * per-bucket totals give each bucket its offset, a running sum inside the bucket gives each
      row its first number, and each piece expands to its copies with consecutive numbers.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m")).withColumn("_gk", F.struct(*keys))
    sizes = counted.groupBy("_gk").agg(F.sum("_m").alias("_size"))
    # At most rows / hot_rows groups are hot; adaptive execution broadcasts this table by its
    # measured size at run time, with no separate job to count it first.
    hot = sizes.filter(F.col("_size") > hot_rows).select("_gk", F.lit(True).alias("_hot"))
    pieces = (counted.join(hot, "_gk", "left")
              .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.floor((F.col("_m") - 1) / piece_rows).cast("long"))))
              .withColumn("_len", F.least(F.col("_m") - F.col("_piece") * piece_rows, F.lit(piece_rows).cast("long")))
              .withColumn("_bk", F.when(F.col("_hot"), F.pmod(F.xxhash64(*cols, "_piece"), F.lit(buckets)))
                          .otherwise(F.lit(0).cast("long"))))
    shares = pieces.groupBy("_gk", "_bk").agg(F.sum("_len").alias("_n"))
    earlier = Window.partitionBy("_gk").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.select("_gk", "_bk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = (Window.partitionBy("_gk", "_bk").orderBy(*order, *[F.col(c) for c in cols], "_piece")
              .rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("_before") + F.coalesce(F.sum("_len").over(within), F.lit(0)) + 1
    starts = pieces.join(offsets, ["_gk", "_bk"]).withColumn("_first", first)
    last = (F.col("_first") + F.col("_len") - 1).cast("int")
    numbers = F.explode(F.sequence(F.col("_first").cast("int"), last))
    return starts.select(*cols, numbers.alias(out_col))
