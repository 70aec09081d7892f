"""Ordered window operators over entity series (running totals and moving averages).

Inputs are expected to be pre-aggregated to one row per entity and period, which bounds the rows
a single window partition sees by the number of periods, not by the raw row count of a busy key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], order: str, value: str, out_col: str) -> DataFrame:
    """Cumulative sum of ``value`` per ``keys`` in ``order``; tied order values share the total
    (the RANGE frame)."""
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out_col, F.sum(value).over(w))


def _weighted(df: DataFrame, keys: list[str], order: str, value: str, weights: list[float], out_col: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order)
    num: Column = F.lit(0.0)
    den: Column = F.lit(0.0)
    for i, wt in enumerate(weights):
        v = F.col(value) if i == 0 else F.lag(value, i).over(w)
        num = num + F.coalesce(v.cast("double") * F.lit(float(wt)), F.lit(0.0))
        den = den + F.when(v.isNotNull(), F.lit(float(wt))).otherwise(F.lit(0.0))
    return df.withColumn(out_col, F.when(den > 0, num / den))


def moving_average(df: DataFrame, keys: list[str], order: str, value: str, n: int, out_col: str = "sma") -> DataFrame:
    """Mean of this row and up to ``n - 1`` preceding rows present (fewer at the start)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - n, 0)
    return df.withColumn(out_col, F.avg(F.col(value).cast("double")).over(w))


def weighted_moving_average(df: DataFrame, keys: list[str], order: str, value: str,
                            weights: list[float], out_col: str = "wma") -> DataFrame:
    """``sum(weight_i · value_i) / sum(weight_i)`` over the rows present; ``weights[0]`` is the
    current row, ``weights[1]`` the one before, and so on."""
    return _weighted(df, keys, order, value, weights, out_col)


def exponential_moving_average(df: DataFrame, keys: list[str], order: str, value: str,
                               alpha: float = 0.5, n: int = 4, out_col: str = "ema") -> DataFrame:
    """Weights ``(1 - alpha)^i`` for the row ``i`` back, ``i < n``, normalised over rows present."""
    return _weighted(df, keys, order, value, [(1.0 - alpha) ** i for i in range(n)], out_col)
