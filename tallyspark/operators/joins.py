"""Join operators Spark does not name directly.

* ``asof_first``: for each key, the first (or last) fact strictly after (or before) a per-key
  anchor date, as an equi-join plus an aggregate over a struct (no window, no per-key sort).
* ``interval_label``: label a timestamp with the lowest-id range that holds it. The ranges are
  expanded to the calendar days they cover and joined on the day, an equi-join, so no nested-loop
  or Cartesian plan appears however many ranges there are; a day's candidates are then tested
  against the exact bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asof_first(facts: DataFrame, anchors: DataFrame, key: str, fact_time: str, anchor_time: str,
               values: list[str], after: bool = True, tie_fields: list[Column] | None = None) -> DataFrame:
    """Per ``key`` in ``anchors``: the earliest fact strictly after the anchor (``after=True``) or
    the latest strictly before it, with ``values`` of the row picked. Ties on the time are broken
    by ``tie_fields`` ascending.
    """
    joined = facts.join(anchors, key, "inner")
    cond = F.col(fact_time) > F.col(anchor_time) if after else F.col(fact_time) < F.col(anchor_time)
    ties = tie_fields or []
    if after:
        sort = [F.col(fact_time)] + ties
        agg = F.min
    else:
        # latest date first, then the smallest tie value: negate nothing, compare in two steps
        sort = [F.col(fact_time)]
        agg = F.max
    picked = joined.filter(cond)
    if after or not ties:
        fields = [s.alias(f"_s{i}") for i, s in enumerate(sort)] + [F.col(v).alias(v) for v in values]
        out = picked.groupBy(key, anchor_time).agg(agg(F.struct(*fields)).alias("_b"))
        return out.select(key, anchor_time, *[F.col(f"_b.{v}").alias(v) for v in values])
    # before with ties: find the latest time, then the smallest tie among rows at that time
    latest = picked.groupBy(key, anchor_time).agg(F.max(fact_time).alias("_t"))
    at_latest = picked.join(latest, [key, anchor_time]).filter(F.col(fact_time) == F.col("_t"))
    fields = [s.alias(f"_s{i}") for i, s in enumerate(ties)] + [F.col(v).alias(v) for v in values]
    out = at_latest.groupBy(key, anchor_time).agg(F.min(F.struct(*fields)).alias("_b"))
    return out.select(key, anchor_time, *[F.col(f"_b.{v}").alias(v) for v in values])


def interval_label(points: DataFrame, time_col: str, ranges: DataFrame, start: str, end: str,
                   priority: str, label: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the ``label`` of the range with the lowest ``priority`` whose closed
    interval ``[start, end]`` holds ``time_col``; NULL when none does. One output row per input row.
    """
    days = (ranges
            .select(F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_day"),
                    F.struct(F.col(priority).alias("p"), F.col(start).alias("s"),
                             F.col(end).alias("e"), F.col(label).alias("l")).alias("_r"))
            .groupBy("_day").agg(F.array_sort(F.collect_list("_r")).alias("_cands")))
    with_day = points.withColumn("_day", F.to_date(time_col))
    joined = with_day.join(days, "_day", "left")
    t = F.col(time_col)
    hits = F.filter(F.col("_cands"), lambda r: (r["s"] <= t) & (t <= r["e"]))
    return joined.withColumn(out_col, F.get(hits, 0)["l"]).drop("_day", "_cands")
