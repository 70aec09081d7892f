"""Monthly panel quality and coverage.

Inputs: ``panel`` (``interest_id STRING, month_year STRING`` as ``MM-yyyy``, one row per interest
and month, the month sometimes missing) and ``lookup`` (``id BIGINT, created_at TIMESTAMP``, the
interest catalog). Panel ids are text and compare with lookup ids as integers; the key is cast
once on the panel side so the join is a plain equi-join.

Coverage is the number of distinct months an interest appears in. The distribution and its
cumulative share run over one row per coverage value (a handful), so the unpartitioned window
there never sees the panel itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions import pct
from tallyspark.sources import write_table


def parse_month(c="month_year") -> Column:
    """Month text ``MM-yyyy`` (or ``MM-yy``) as the first day of that month."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.trim(col)
    return F.coalesce(F.try_to_date(F.concat(F.lit("01-"), text), "dd-MM-yyyy"),
                      F.try_to_date(F.concat(F.lit("01-"), text), "dd-MM-yy"))


def typed_panel(panel: DataFrame) -> DataFrame:
    """The raw panel with ``month_year`` read as a date (NULL where missing)."""
    return panel.select("interest_id", parse_month("month_year").alias("month_year"))


def clean_interest_metrics(panel: DataFrame) -> DataFrame:
    """Panel rows with a month, the month typed as its first day."""
    return typed_panel(panel).filter(F.col("month_year").isNotNull())


def dropped_interest_metrics(panel: DataFrame) -> DataFrame:
    """One row: how many panel rows the cleaning drops, as they have no month."""
    return typed_panel(panel).agg(F.count_if(F.col("month_year").isNull()).alias("dropped_rows"))


def write_clean_interest_metrics(panel: DataFrame, path: str, dropped_path: str) -> DataFrame:
    """Store the cleaned panel and, beside it, the number of rows dropped."""
    write_table(dropped_interest_metrics(panel), dropped_path)
    return write_table(clean_interest_metrics(panel), path)


def records_per_month(panel: DataFrame) -> DataFrame:
    """Rows per month, the missing month first."""
    counts = typed_panel(panel).groupBy("month_year").agg(F.count(F.lit(1)).alias("records"))
    return counts.orderBy(F.asc_nulls_first("month_year"))


def null_month_rate(panel: DataFrame) -> DataFrame:
    t = typed_panel(panel)
    counts = t.agg(F.count_if(F.col("month_year").isNull()).alias("null_rows"), F.count(F.lit(1)).alias("_all"))
    return counts.select("null_rows", pct("null_rows", "_all").alias("pct"))


def _panel_key(clean: DataFrame) -> DataFrame:
    return clean.withColumn("_id", F.col("interest_id").try_cast("bigint"))


def orphan_keys(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct ids found only in the panel and only in the lookup (two anti-joins)."""
    panel_ids = _panel_key(clean).select("_id", "interest_id").distinct()
    lookup_ids = lookup.select(F.col("id").alias("_id")).distinct()
    panel_only = panel_ids.join(lookup_ids, "_id", "left_anti").agg(F.count_distinct("interest_id").alias("ids"))
    lookup_only = lookup_ids.join(panel_ids.filter(F.col("_id").isNotNull()), "_id", "left_anti").agg(
        F.count(F.lit(1)).alias("ids"))
    return (panel_only.select(F.lit("panel_only").alias("side"), "ids")
            .unionByName(lookup_only.select(F.lit("lookup_only").alias("side"), "ids")))


def lookup_key_counts(lookup: DataFrame) -> DataFrame:
    return lookup.agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("records"))


def _enriched(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    return _panel_key(clean).join(lookup.select(F.col("id").alias("_id"), "created_at"), "_id", "inner")


def enrich_metrics(clean: DataFrame, lookup: DataFrame, interest: int = 22) -> DataFrame:
    e = _panel_key(clean).filter(F.col("_id") == interest).join(
        lookup.filter(F.col("id") == interest).select(F.col("id").alias("_id"), "created_at"), "_id", "inner")
    return e.select("interest_id", "month_year", "created_at")


def metrics_before_creation(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    early = _enriched(clean, lookup).filter(F.col("month_year").cast("timestamp_ntz") < F.col("created_at"))
    return early.agg(F.count(F.lit(1)).alias("early_rows"), F.count_distinct("interest_id").alias("interests"))


def interest_months(clean: DataFrame) -> DataFrame:
    """Per interest, its number of distinct months, and of rows."""
    return clean.groupBy("interest_id").agg(F.count_distinct("month_year").alias("total_months"), F.count(F.lit(1)).alias("rows"))


def present_every_month(clean: DataFrame) -> DataFrame:
    total = clean.agg(F.count_distinct("month_year")).scalar()
    return interest_months(clean).filter(F.col("total_months") == total).select("interest_id")


def _distribution(interests: DataFrame) -> DataFrame:
    """Interests and rows by number of months, with the share of interests that are covered as well or better."""
    per = interests.groupBy("total_months").agg(F.count(F.lit(1)).alias("interests"), F.sum("rows").alias("rows"))
    # One row per distinct month count: the unpartitioned windows see a few dozen rows at most.
    down = Window.orderBy(F.col("total_months").desc()).rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy()
    return (per.withColumn("cumulative_interests", F.sum("interests").over(down))
            .withColumn("cumulative_pct", pct(F.col("cumulative_interests"), F.sum("interests").over(every))))


def coverage_distribution(clean: DataFrame) -> DataFrame:
    return _distribution(interest_months(clean)).select("total_months", "interests", "cumulative_interests", "cumulative_pct")


def _cutoff(threshold: float) -> Column:
    """The most months that still cover the threshold, as an aggregate of the distribution."""
    return F.max(F.when(F.col("cumulative_pct") >= threshold, F.col("total_months")))


def coverage_cutoff(clean: DataFrame, threshold: float = 90) -> DataFrame:
    """The coverage cutoff and what removing interests below it would remove. The panel is read once: all figures
    come from its distribution, which has a row per number of months."""
    dist = _distribution(interest_months(clean)).withColumn("cutoff", _cutoff(threshold).over(Window.partitionBy()))
    below = F.col("total_months") < F.col("cutoff")

    def total(column: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))

    return dist.agg(F.max("cutoff").alias("cutoff"), total("interests", below).alias("interests_removed"),
                    total("rows", below).alias("rows_removed"), total("interests", ~below).alias("interests_kept"))


def interests_after_cutoff(clean: DataFrame, threshold: float = 90) -> DataFrame:
    """Interests per month without those below the cutoff. The panel is reduced once, to the months of each interest."""
    months = clean.groupBy("interest_id").agg(F.collect_set("month_year").alias("months"), F.count(F.lit(1)).alias("rows"))
    # An interest has at most one entry per calendar month.
    interests = months.withColumn("total_months", F.size("months").cast("long"))
    cut = _distribution(interests).agg(_cutoff(threshold)).scalar()
    return (interests.filter((F.col("total_months") >= cut) & F.col("interest_id").isNotNull())
            .select(F.explode("months").alias("month_year")).groupBy("month_year").agg(F.count(F.lit(1)).alias("interests")))
