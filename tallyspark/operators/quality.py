"""Data-quality reports and table-wide cleaning: repeated rows, per-group summary statistics,
pattern rewriting of text columns and a profile of raw text values by shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import text_shape
from tallyspark.operators.quantiles import exact_percentiles


def duplicate_report(df: DataFrame, cols: list[str] | None = None, count_col: str = "copies") -> DataFrame:
    """One row per distinct combination of ``cols`` occurring more than once, with its count.

    Grouping treats NULLs as equal. The count aggregates map-side before the shuffle, so a value
    repeated millions of times costs one partial count per task.
    """
    cols = cols or df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
              .filter(F.col(count_col) > 1))


def summary_statistics(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: rows, NULL values, and over non-NULL values min, max, mean, sample standard
    deviation and exact median.

    The moments are one partial aggregate; the median comes from ``exact_percentiles`` (which never
    holds a whole group in one task) and is joined back on the keys, NULL keys included.
    """
    v = F.col(value)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.min(v).alias("min_amount"),
        F.max(v).alias("max_amount"),
        F.avg(v.cast("double")).alias("mean"),
        F.stddev_samp(v.cast("double")).alias("stddev"),
    ).alias("_s")
    med = exact_percentiles(df, keys, value, [0.5], ["median"])
    med = med.select(*[F.col(k).alias(f"_m{i}") for i, k in enumerate(keys)], "median")
    on = [F.col(f"_s.{k}").eqNullSafe(F.col(f"_m{i}")) for i, k in enumerate(keys)]
    return stats.join(med, on, "left").select(*[F.col(f"_s.{c}") for c in stats.columns], "median")


def regex_clean(df: DataFrame, cols: list[str], pattern: str, replacement: str = "",
                group: int | None = None) -> DataFrame:
    """Rewrite the text columns ``cols`` by the regular expression ``pattern`` (Java syntax).

    With ``group`` set, a value becomes that capture group of its first match, NULL when nothing
    matches; otherwise every match is replaced by ``replacement``. Other columns are unchanged.
    """
    def clean(c):
        v = F.col(c).cast("string")
        if group is not None:
            return F.when(v.rlike(pattern), F.regexp_extract(v, pattern, group))
        return F.regexp_replace(v, pattern, replacement)
    return df.withColumns({c: clean(c) for c in cols})


def key_matches(child: DataFrame, parent: DataFrame) -> DataFrame:
    """One row on how the only column of ``child`` refers to that of ``parent``: rows, rows without a key, rows
    and distinct keys missing from the parent, and parent keys that no child row has.

    Both sides are counted per key before they meet, so a key of many rows is one row in the join.
    """
    rows = child.toDF("_k").groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.toDF("_p").where("_p IS NOT NULL").distinct()
    both = rows.join(keys, F.col("_k") == F.col("_p"), "full")
    orphan = F.col("_k").isNotNull() & F.col("_p").isNull()
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("_n"))), F.lit(0)).cast("long")
    return both.agg(
        total(F.lit(True)).alias("rows"), total(F.col("_k").isNull()).alias("null_rows"),
        total(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"),
        F.count_if(F.col("_p").isNotNull() & F.col("_k").isNull()).alias("unused_keys"))


def value_shapes(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per (column, shape) of the raw text in ``cols``: the number of rows with a value of
    that shape and the smallest such value as an example (shape and example are NULL for NULLs).

    Columns are unpivoted row by row and counted with a partial aggregate, so the report costs one
    pass and a shuffle of at most one row per task and shape.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
    long = df.select(F.explode(cells).alias("_c")).select("_c.column", "_c.value")
    return long.groupBy("column", text_shape("value").alias("shape")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("example"))
