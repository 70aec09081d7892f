"""Weekly sales feed: cleaning, reporting and before/after impact of a change.

Input: the raw feed ``raw`` (``week_date`` as ``d/m/yy`` text, ``region, platform, segment,
customer_type, transactions, sales``). ``clean_weekly_sales`` types and enriches it once; every
report runs on its output. Rows that repeat are separate rows.

Impact windows are stated as date ranges around a baseline Monday (``[b − 7n, b − 1]`` and
``[b, b + 7n − 1]``), which Spark evaluates as plain range filters; per-year comparisons use ISO
week numbers. All the windows of one report are computed with conditional sums in a single
aggregation pass rather than one scan per window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import month_start, pct, rounded_ratio, rounded_units, sql_pct, sql_ratio, weekday_name
from tallyspark.operators import exponential_moving_average, moving_average, weighted_moving_average
from tallyspark.session import output_dir
from tallyspark.sources import read_text_table, write_table

BASELINE = dt.date(2020, 6, 15)
DIMENSIONS = ["region", "platform", "age_band", "demographic", "customer_type"]


def _parsed(raw: DataFrame, week_rule: str = "iso") -> DataFrame:
    d = F.try_to_date(F.col("week_date"), "d/M/yy")
    if week_rule == "iso":
        week = F.weekofyear(d)
    elif week_rule == "ordinal":
        week = F.floor((F.dayofyear(d) - 1) / 7).cast("int") + 1
    else:
        raise ValueError(f"week_rule must be 'iso' or 'ordinal', not {week_rule!r}")
    seg = F.col("segment")
    seg_missing = seg.isNull() | (F.lower(F.trim(seg)) == "null")
    segment = F.when(seg_missing, F.lit("unknown")).otherwise(seg)
    age_digit = F.substring(segment, 2, 1)
    age_band = (F.when(age_digit == "1", "Young Adults").when(age_digit == "2", "Middle Aged")
                 .when(age_digit.isin("3", "4"), "Retirees").otherwise("unknown"))
    letter = F.substring(segment, 1, 1)
    demographic = F.when(letter == "C", "Couples").when(letter == "F", "Families").otherwise("unknown")
    return raw.select(
        F.col("week_date").alias("_raw_week_date"),
        d.alias("week_date"), week.cast("int").alias("week_number"),
        F.month(d).cast("int").alias("month_number"), F.year(d).cast("int").alias("calendar_year"),
        "region", "platform", segment.alias("segment"), age_band.alias("age_band"),
        demographic.alias("demographic"), "customer_type", "transactions", "sales",
        rounded_ratio("sales", "transactions", 2).alias("avg_transaction"))


def clean_weekly_sales(raw: DataFrame, week_rule: str = "iso") -> DataFrame:
    """Typed weekly rows with week number, month, year, age band, demographic and average sale.
    Rows whose date does not parse are left out (see :func:`weekly_sales_rejects`)."""
    return _parsed(raw, week_rule).filter(F.col("week_date").isNotNull()).drop("_raw_week_date")


def weekly_sales_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows whose ``week_date`` does not parse as ``d/m/yy``, with the reason."""
    bad = F.try_to_date(F.col("week_date"), "d/M/yy").isNull()
    return raw.filter(bad).withColumn(
        "reason", F.when(F.col("week_date").isNull(), "missing week_date")
                   .otherwise("week_date is not d/m/yy"))


def write_clean_weekly_sales(raw: DataFrame, clean_path: str, rejects_path: str,
                             week_rule: str = "iso") -> DataFrame:
    write_table(weekly_sales_rejects(raw), rejects_path)
    return write_table(clean_weekly_sales(raw, week_rule), clean_path)


CLEAN_WEEKLY_SALES_SQL = """
SELECT CAST(try_strptime(week_date, '%d/%m/%y') AS DATE) AS week_date,
       CAST(weekofyear(try_strptime(week_date, '%d/%m/%y')) AS INT) AS week_number,
       CAST(month(try_strptime(week_date, '%d/%m/%y')) AS INT) AS month_number,
       CAST(year(try_strptime(week_date, '%d/%m/%y')) AS INT) AS calendar_year,
       region, platform, seg AS segment,
       CASE substr(seg, 2, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees'
            WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
       CASE substr(seg, 1, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
       customer_type, transactions, sales,
       CASE WHEN transactions = 0 THEN NULL ELSE (2 * sales::HUGEINT * 100 + transactions) // (2 * transactions) / 100.0 END AS avg_transaction
FROM (SELECT *, CASE WHEN segment IS NULL OR lower(trim(segment)) = 'null' THEN 'unknown' ELSE segment END AS seg
      FROM weekly_sales)
WHERE try_strptime(week_date, '%d/%m/%y') IS NOT NULL
"""
_CLEAN = f"({CLEAN_WEEKLY_SALES_SQL})"


# ---------------------------------------------------------------- reports

def reporting_weekdays(weekly: DataFrame) -> DataFrame:
    return weekly.select(weekday_name("week_date").alias("weekday")).distinct()


def missing_weeks(weekly: DataFrame, last: int = 52) -> DataFrame:
    spark = weekly.sparkSession
    weeks = spark.range(1, last + 1).select(F.col("id").cast("int").alias("week_number"))
    seen = weekly.select("week_number").distinct()
    return weeks.join(seen, "week_number", "left_anti")


def transactions_by_year(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("calendar_year").agg(F.sum("transactions").cast("long").alias("transactions"))


def sales_by_region_month(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("region", month_start("week_date").alias("month")).agg(
        F.sum("sales").cast("long").alias("sales"))


def transactions_by_platform(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("platform").agg(F.sum("transactions").cast("long").alias("transactions"))


def platform_share(weekly: DataFrame) -> DataFrame:
    per = weekly.groupBy("calendar_year", "month_number", "platform").agg(F.sum("sales").cast("long").alias("sales"))
    w = Window.partitionBy("calendar_year", "month_number")
    return (per.withColumn("month_sales", F.sum("sales").over(w).cast("long"))
            .withColumn("pct", pct("sales", "month_sales")))


def demographic_share(weekly: DataFrame) -> DataFrame:
    per = weekly.groupBy("calendar_year", "demographic").agg(F.sum("sales").cast("long").alias("sales"))
    w = Window.partitionBy("calendar_year")
    return (per.withColumn("year_sales", F.sum("sales").over(w).cast("long"))
            .withColumn("pct", pct("sales", "year_sales")))


def segment_contribution(weekly: DataFrame, platform: str = "Store") -> DataFrame:
    per = (weekly.filter(F.col("platform") == platform).groupBy("age_band", "demographic")
           .agg(F.sum("sales").cast("long").alias("sales")))
    # One row per (age band, demographic) pair: a handful of rows.
    w = Window.orderBy(F.col("sales").desc(), "age_band", "demographic")
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def average_transaction_size(weekly: DataFrame) -> DataFrame:
    cents = rounded_units("sales", "transactions", 2)
    per = weekly.groupBy("calendar_year", "platform").agg(
        F.sum(cents).alias("_cents"), F.count(cents).alias("_rows"),
        F.sum("sales").alias("_sales"), F.sum("transactions").alias("_txns"))
    return per.select("calendar_year", "platform",
                      rounded_ratio("_cents", F.col("_rows") * 100, 2).alias("avg_of_rows"),
                      rounded_ratio("_sales", "_txns", 2).alias("weighted_avg"))


REPORTING_WEEKDAYS_SQL = f"SELECT DISTINCT dayname(week_date) AS weekday FROM {_CLEAN}"
MISSING_WEEKS_SQL = f"""
SELECT CAST(w AS INT) AS week_number FROM range(1, 53) r(w) WHERE w NOT IN (SELECT week_number FROM {_CLEAN})
"""
TRANSACTIONS_BY_YEAR_SQL = f"SELECT calendar_year, CAST(SUM(transactions) AS BIGINT) AS transactions FROM {_CLEAN} GROUP BY 1"
SALES_BY_REGION_MONTH_SQL = f"""
SELECT region, date_trunc('month', week_date)::DATE AS month, CAST(SUM(sales) AS BIGINT) AS sales FROM {_CLEAN} GROUP BY 1, 2
"""
TRANSACTIONS_BY_PLATFORM_SQL = f"SELECT platform, CAST(SUM(transactions) AS BIGINT) AS transactions FROM {_CLEAN} GROUP BY 1"
PLATFORM_SHARE_SQL = f"""
WITH p AS (SELECT calendar_year, month_number, platform, CAST(SUM(sales) AS BIGINT) AS sales FROM {_CLEAN} GROUP BY 1, 2, 3)
SELECT *, CAST(SUM(sales) OVER (PARTITION BY calendar_year, month_number) AS BIGINT) AS month_sales,
       {sql_pct('sales', 'SUM(sales) OVER (PARTITION BY calendar_year, month_number)')} AS pct FROM p
"""
DEMOGRAPHIC_SHARE_SQL = f"""
WITH p AS (SELECT calendar_year, demographic, CAST(SUM(sales) AS BIGINT) AS sales FROM {_CLEAN} GROUP BY 1, 2)
SELECT *, CAST(SUM(sales) OVER (PARTITION BY calendar_year) AS BIGINT) AS year_sales,
       {sql_pct('sales', 'SUM(sales) OVER (PARTITION BY calendar_year)')} AS pct FROM p
"""
SEGMENT_CONTRIBUTION_SQL = f"""
SELECT age_band, demographic, CAST(SUM(sales) AS BIGINT) AS sales,
       CAST(ROW_NUMBER() OVER (ORDER BY SUM(sales) DESC, age_band, demographic) AS INT) AS rank
FROM {_CLEAN} WHERE platform = 'Store' GROUP BY 1, 2
"""
AVERAGE_TRANSACTION_SIZE_SQL = f"""
SELECT calendar_year, platform, {sql_ratio('SUM(avg_transaction * 100)', 'COUNT(avg_transaction) * 100')} AS avg_of_rows,
       {sql_ratio('SUM(sales)', 'SUM(transactions)')} AS weighted_avg
FROM {_CLEAN} GROUP BY 1, 2
"""


# ---------------------------------------------------------------- impact

def _window_sums(weekly: DataFrame, baseline: dt.date, n: int):
    b = F.lit(baseline)
    before = F.col("week_date").between(F.date_sub(b, 7 * n), F.date_sub(b, 1))
    after = F.col("week_date").between(b, F.date_add(b, 7 * n - 1))
    return before, after


def _change(df: DataFrame) -> DataFrame:
    return (df.withColumn("change", F.col("after") - F.col("before"))
              .withColumn("pct", pct("change", "before")))


def impact_weeks(weekly: DataFrame, baseline: dt.date = BASELINE, n: int = 4) -> DataFrame:
    """Sales in the ``n`` weeks before and from ``baseline``, the change and percent change."""
    before, after = _window_sums(weekly, baseline, n)
    zero = F.lit(0).cast("long")
    sums = weekly.agg(F.coalesce(F.sum(F.when(before, F.col("sales"))), zero).cast("long").alias("before"),
                      F.coalesce(F.sum(F.when(after, F.col("sales"))), zero).cast("long").alias("after"))
    return _change(sums)


def impact_4_weeks(weekly: DataFrame, baseline: dt.date = BASELINE) -> DataFrame:
    return impact_weeks(weekly, baseline, 4)


def impact_12_weeks(weekly: DataFrame, baseline: dt.date = BASELINE) -> DataFrame:
    return impact_weeks(weekly, baseline, 12)


def impact_by_year(weekly: DataFrame, baseline: dt.date = BASELINE, widths=(4, 12)) -> DataFrame:
    """Per calendar year and width n: sales in ISO weeks ``[b − n, b − 1]`` and ``[b, b + n − 1]``
    around the baseline's ISO week ``b``; years need rows on both sides."""
    b = baseline.isocalendar()[1]
    wk = F.col("week_number")
    aggs = []
    for n in widths:
        bef = wk.between(b - n, b - 1)
        aft = wk.between(b, b + n - 1)
        aggs += [F.sum(F.when(bef, F.col("sales"))).alias(f"b{n}"), F.count_if(bef).alias(f"nb{n}"),
                 F.sum(F.when(aft, F.col("sales"))).alias(f"a{n}"), F.count_if(aft).alias(f"na{n}")]
    per = weekly.groupBy("calendar_year").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("weeks"), F.col(f"b{n}").cast("long").alias("before"),
                              F.col(f"a{n}").cast("long").alias("after"),
                              ((F.col(f"nb{n}") > 0) & (F.col(f"na{n}") > 0)).alias("_both"))
                     for n in widths])
    out = per.select("calendar_year", F.explode(rows).alias("r")).select("calendar_year", "r.*")
    return _change(out.filter("_both").drop("_both"))


def impact_by_dimension(weekly: DataFrame, baseline: dt.date = BASELINE, n: int = 12,
                        dims=tuple(DIMENSIONS)) -> DataFrame:
    """Before, after, change and percent per value of each dimension, with 12-week windows.
    Rows are restricted to the two windows first, then unpivoted to (dimension, value)."""
    before, after = _window_sums(weekly, baseline, n)
    inside = weekly.filter(before | after).select(
        F.when(before, F.col("sales")).alias("_b"), F.when(after, F.col("sales")).alias("_a"),
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                            for d in dims])).alias("dv"))
    zero = F.lit(0).cast("long")
    per = inside.groupBy("dv.dimension", "dv.value").agg(
        F.coalesce(F.sum("_b"), zero).cast("long").alias("before"),
        F.coalesce(F.sum("_a"), zero).cast("long").alias("after"))
    return _change(per)


def _impact_sql(n: int) -> str:
    return f"""
WITH s AS (SELECT CAST(COALESCE(SUM(sales) FILTER (WHERE week_date BETWEEN DATE '2020-06-15' - {7 * n} AND DATE '2020-06-15' - 1), 0) AS BIGINT) AS before,
                  CAST(COALESCE(SUM(sales) FILTER (WHERE week_date BETWEEN DATE '2020-06-15' AND DATE '2020-06-15' + {7 * n - 1}), 0) AS BIGINT) AS after
           FROM {_CLEAN})
SELECT before, after, after - before AS change, {sql_pct('after - before', 'before')} AS pct FROM s
"""


IMPACT_4_WEEKS_SQL = _impact_sql(4)
IMPACT_12_WEEKS_SQL = _impact_sql(12)
IMPACT_BY_YEAR_SQL = f"""
WITH w AS (SELECT * FROM (VALUES (4), (12)) v(n)),
s AS (SELECT calendar_year, n AS weeks,
             CAST(SUM(sales) FILTER (WHERE week_number BETWEEN 25 - n AND 24) AS BIGINT) AS before,
             CAST(SUM(sales) FILTER (WHERE week_number BETWEEN 25 AND 24 + n) AS BIGINT) AS after,
             COUNT(*) FILTER (WHERE week_number BETWEEN 25 - n AND 24) AS nb,
             COUNT(*) FILTER (WHERE week_number BETWEEN 25 AND 24 + n) AS na
      FROM {_CLEAN}, w GROUP BY 1, 2)
SELECT calendar_year, CAST(weeks AS INT) AS weeks, before, after, after - before AS change,
       {sql_pct('after - before', 'before')} AS pct FROM s WHERE nb > 0 AND na > 0
"""
IMPACT_BY_DIMENSION_SQL = f"""
WITH c AS (SELECT *, week_date BETWEEN DATE '2020-06-15' - 84 AND DATE '2020-06-15' - 1 AS bf,
                  week_date BETWEEN DATE '2020-06-15' AND DATE '2020-06-15' + 83 AS af FROM {_CLEAN}),
u AS (SELECT 'region' AS dimension, region AS value, sales, bf, af FROM c
      UNION ALL SELECT 'platform', platform, sales, bf, af FROM c
      UNION ALL SELECT 'age_band', age_band, sales, bf, af FROM c
      UNION ALL SELECT 'demographic', demographic, sales, bf, af FROM c
      UNION ALL SELECT 'customer_type', customer_type, sales, bf, af FROM c),
s AS (SELECT dimension, value, CAST(COALESCE(SUM(sales) FILTER (WHERE bf), 0) AS BIGINT) AS before,
             CAST(COALESCE(SUM(sales) FILTER (WHERE af), 0) AS BIGINT) AS after
      FROM u WHERE bf OR af GROUP BY 1, 2)
SELECT dimension, value, before, after, after - before AS change, {sql_pct('after - before', 'before')} AS pct FROM s
"""


# ---------------------------------------------------------------- moving averages

def region_weekly_totals(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("region", "week_date").agg(F.sum("sales").cast("long").alias("sales"))


def sales_moving_average(weekly: DataFrame, n: int = 4) -> DataFrame:
    """Per region, the mean of this week's sales and up to ``n − 1`` earlier reported weeks."""
    return moving_average(region_weekly_totals(weekly), ["region"], "week_date", "sales", n, "sma")


def sales_weighted_moving_average(weekly: DataFrame, weights=(4, 3, 2, 1)) -> DataFrame:
    return weighted_moving_average(region_weekly_totals(weekly), ["region"], "week_date", "sales",
                                   list(weights), "wma")


def sales_exponential_moving_average(weekly: DataFrame, alpha: float = 0.5, n: int = 4) -> DataFrame:
    return exponential_moving_average(region_weekly_totals(weekly), ["region"], "week_date", "sales",
                                      alpha, n, "ema")


_TOTALS = f"(SELECT region, week_date, CAST(SUM(sales) AS BIGINT) AS sales FROM {_CLEAN} GROUP BY 1, 2)"
MOVING_AVERAGE_SQL = f"""
SELECT region, week_date, sales, AVG(sales) OVER (PARTITION BY region ORDER BY week_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS sma
FROM {_TOTALS}
"""


def _weighted_sql(weights, col):
    parts, dens = [], []
    for i, wt in enumerate(weights):
        v = "sales" if i == 0 else f"LAG(sales, {i}) OVER w"
        parts.append(f"COALESCE({wt} * {v}, 0)")
        dens.append(f"CASE WHEN {v} IS NULL THEN 0 ELSE {wt} END")
    return (f"SELECT region, week_date, sales, ({' + '.join(parts)}) / ({' + '.join(dens)}) AS {col} "
            f"FROM {_TOTALS} WINDOW w AS (PARTITION BY region ORDER BY week_date)")


WEIGHTED_MOVING_AVERAGE_SQL = _weighted_sql([4, 3, 2, 1], "wma")
EXPONENTIAL_MOVING_AVERAGE_SQL = _weighted_sql([1.0, 0.5, 0.25, 0.125], "ema")


# ---------------------------------------------------------------- jobs over a table folder

def _weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_weekly_sales(read_text_table(spark, source_dir, "weekly_sales", ["week_date"]))


def clean_weekly_sales_job(spark, source_dir, target: str | None = None):
    """Clean the raw feed and store the clean table and its rejects (replacing earlier runs)."""
    raw = read_text_table(spark, source_dir, "weekly_sales", ["week_date"])
    base = target or output_dir(spark, "weekly_sales")
    return write_clean_weekly_sales(raw, base + "/clean", base + "/rejects")


def reporting_weekdays_job(spark, source_dir):
    return reporting_weekdays(_weekly(spark, source_dir))


def missing_weeks_job(spark, source_dir):
    return missing_weeks(_weekly(spark, source_dir))


def transactions_by_year_job(spark, source_dir):
    return transactions_by_year(_weekly(spark, source_dir))


def sales_by_region_month_job(spark, source_dir):
    return sales_by_region_month(_weekly(spark, source_dir))


def transactions_by_platform_job(spark, source_dir):
    return transactions_by_platform(_weekly(spark, source_dir))


def platform_share_job(spark, source_dir):
    return platform_share(_weekly(spark, source_dir))


def demographic_share_job(spark, source_dir):
    return demographic_share(_weekly(spark, source_dir))


def segment_contribution_job(spark, source_dir):
    return segment_contribution(_weekly(spark, source_dir))


def average_transaction_size_job(spark, source_dir):
    return average_transaction_size(_weekly(spark, source_dir))


def impact_4_weeks_job(spark, source_dir):
    return impact_4_weeks(_weekly(spark, source_dir))


def impact_12_weeks_job(spark, source_dir):
    return impact_12_weeks(_weekly(spark, source_dir))


def impact_by_year_job(spark, source_dir):
    return impact_by_year(_weekly(spark, source_dir))


def impact_by_dimension_job(spark, source_dir):
    return impact_by_dimension(_weekly(spark, source_dir))


def moving_average_job(spark, source_dir):
    return sales_moving_average(_weekly(spark, source_dir))


def weighted_moving_average_job(spark, source_dir):
    return sales_weighted_moving_average(_weekly(spark, source_dir))


def exponential_moving_average_job(spark, source_dir):
    return sales_exponential_moving_average(_weekly(spark, source_dir))
