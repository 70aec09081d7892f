"""Subscription lifecycle and billing.

Input: ``subs`` (``customer_id, plan_id, start_date``), a plan-change log in which each row starts a
plan that lasts until the customer's next row. Exact repeated rows count once.

Plan names and prices are a fixed catalog, looked up with a literal map expression instead of a
join. Ordered windows are per customer over distinct rows, of which a customer has at most one per
day, so no window partition grows with the table.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import month_start, pct, rounded_ratio, sql_pct, sql_ratio
from tallyspark.session import output_dir
from tallyspark.sources import read_table, write_table

# The plan catalog: id, name and price (churn has no price).
PLANS = [
    (0, "trial", Decimal("0.00")),
    (1, "basic monthly", Decimal("9.90")),
    (2, "pro monthly", Decimal("19.90")),
    (3, "pro annual", Decimal("199.00")),
    (4, "churn", None),
]
TRIAL, BASIC, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4


def plan_name(c="plan_id") -> Column:
    m = F.create_map(*[x for pid, name, _ in PLANS for x in (F.lit(pid), F.lit(name))])
    return m[F.col(c) if isinstance(c, str) else c]


def plan_price(c="plan_id") -> Column:
    m = F.create_map(*[x for pid, _, price in PLANS
                       for x in (F.lit(pid), F.lit(price).cast("decimal(5,2)"))])
    return m[F.col(c) if isinstance(c, str) else c]


def _ordered(subs: DataFrame) -> DataFrame:
    """Distinct rows with the previous and next plan and the row's position per customer."""
    w = Window.partitionBy("customer_id").orderBy("start_date")
    return (subs.distinct()
            .withColumn("prev_plan", F.lag("plan_id").over(w))
            .withColumn("prev_start", F.lag("start_date").over(w))
            .withColumn("next_plan", F.lead("plan_id").over(w))
            .withColumn("next_start", F.lead("start_date").over(w))
            .withColumn("pos", F.row_number().over(w)))


def customer_journey(subs: DataFrame, ids=(1, 2, 11, 13, 15, 16, 18, 19)) -> DataFrame:
    return (subs.filter(F.col("customer_id").isin(list(ids))).distinct()
            .select("customer_id", "start_date", "plan_id", plan_name().alias("plan_name"),
                    plan_price().alias("price")))


def subscriber_count(subs: DataFrame) -> DataFrame:
    return subs.agg(F.count_distinct("customer_id").alias("customers"))


def monthly_trial_starts(subs: DataFrame) -> DataFrame:
    trials = subs.filter(F.col("plan_id") == TRIAL).distinct()
    return trials.groupBy(month_start("start_date").alias("month")).agg(F.count(F.lit(1)).alias("trials"))


def plan_starts_after(subs: DataFrame, year: int = 2020) -> DataFrame:
    later = subs.filter(F.col("start_date") > F.lit(dt.date(year, 12, 31))).distinct()
    return later.groupBy("plan_id").agg(F.count(F.lit(1)).alias("starts")).select(
        "plan_id", plan_name().alias("plan_name"), "starts")


def churn_rate(subs: DataFrame) -> DataFrame:
    counts = subs.agg(
        F.count_distinct(F.when(F.col("plan_id") == CHURN, F.col("customer_id"))).alias("churned"),
        F.count_distinct("customer_id").alias("customers"))
    return counts.select("churned", "customers", pct("churned", "customers", 1).alias("churn_pct"))


def churn_after_trial(subs: DataFrame) -> DataFrame:
    o = _ordered(subs)
    flag = (F.col("pos") == 1) & (F.col("plan_id") == TRIAL) & (F.col("next_plan") == CHURN)
    counts = o.agg(F.count_distinct(F.when(flag, F.col("customer_id"))).alias("churned"),
                   F.count_distinct("customer_id").alias("_all"))
    return counts.select("churned", pct("churned", "_all", 0).alias("pct"))


def plan_after_trial(subs: DataFrame) -> DataFrame:
    o = _ordered(subs)
    total = subs.agg(F.count_distinct("customer_id")).scalar()
    chosen = o.filter(F.col("prev_plan") == TRIAL).groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    return chosen.select("plan_id", "customers", pct(F.col("customers"), total).alias("pct"))


def plan_mix_as_of(subs: DataFrame, as_of: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Each customer's plan on ``as_of`` (their latest row on or before it), counted per plan."""
    seen = subs.filter(F.col("start_date") <= F.lit(as_of))
    latest = seen.groupBy("customer_id").agg(F.max_by("plan_id", "start_date").alias("plan_id"))
    per = latest.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy()
    # The window spans one row per plan.
    return per.select("plan_id", "customers", pct(F.col("customers"), F.sum("customers").over(w)).alias("pct"))


def subscription_movements(subs: DataFrame) -> DataFrame:
    """Paying customers at each month's start and end, and how many started, moved up or down, or stopped.

    Only plans at the ends of months count: what is undone within a month doesn't show.
    """
    history = Window.partitionBy("customer_id").orderBy("month")
    paid = lambda plan: F.coalesce(plan.isin(BASIC, PRO_MONTHLY, PRO_ANNUAL), F.lit(False))
    before, now = F.col("before"), F.col("now")
    changes = (subs.groupBy("customer_id", month_start("start_date").alias("month"))
               .agg(F.max_by("plan_id", "start_date").alias("now"))
               .withColumn("before", F.lag("now").over(history))
               .groupBy("month").agg(F.count_if(~paid(before) & paid(now)).alias("started"),
                                     F.count_if(paid(before) & paid(now) & (now > before)).alias("upgraded"),
                                     F.count_if(paid(before) & paid(now) & (now < before)).alias("downgraded"),
                                     F.count_if(paid(before) & ~paid(now)).alias("stopped")))
    months = changes.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # One row a month goes through this window.
    closing = F.sum(F.col("started") - F.col("stopped")).over(Window.orderBy("month"))
    return (months.join(changes, "month", "left").na.fill(0).withColumn("closing", closing)
            .select("month", (F.col("closing") - F.col("started") + F.col("stopped")).alias("opening"),
                    "started", "upgraded", "downgraded", "stopped", "closing"))


SUBSCRIPTION_MOVEMENTS_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(start_date)), date_trunc('month', MAX(start_date)),
                                                   INTERVAL 1 MONTH)) AS DATE) AS month FROM subscriptions),
ends AS (SELECT m.month, c.customer_id,
                (SELECT arg_max(plan_id, start_date) FROM subscriptions s
                 WHERE s.customer_id = c.customer_id AND s.start_date < m.month) AS b,
                (SELECT arg_max(plan_id, start_date) FROM subscriptions s
                 WHERE s.customer_id = c.customer_id AND s.start_date < m.month + INTERVAL 1 MONTH) AS n
         FROM months m, (SELECT DISTINCT customer_id FROM subscriptions) c),
paid AS (SELECT *, COALESCE(b IN (1, 2, 3), FALSE) AS pb, COALESCE(n IN (1, 2, 3), FALSE) AS pn FROM ends)
SELECT month, COUNT(*) FILTER (pb) AS opening, COUNT(*) FILTER (NOT pb AND pn) AS started,
       COUNT(*) FILTER (pb AND pn AND n > b) AS upgraded, COUNT(*) FILTER (pb AND pn AND n < b) AS downgraded,
       COUNT(*) FILTER (pb AND NOT pn) AS stopped, COUNT(*) FILTER (pn) AS closing
FROM paid GROUP BY month
"""


def annual_upgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    o = _ordered(subs)
    hit = (F.col("plan_id") == PRO_ANNUAL) & (F.col("pos") > 1) & (F.year("start_date") == year)
    return o.agg(F.count_distinct(F.when(hit, F.col("customer_id"))).alias("customers"))


def _annual_days(subs: DataFrame) -> DataFrame:
    d = subs.distinct()
    first = d.groupBy("customer_id").agg(F.min("start_date").alias("_first"))
    return (d.filter(F.col("plan_id") == PRO_ANNUAL).join(first, "customer_id")
            .select(F.datediff("start_date", "_first").alias("days")))


def days_to_annual(subs: DataFrame) -> DataFrame:
    return _annual_days(subs).agg(rounded_ratio(F.sum("days"), F.count(F.lit(1)), 2).alias("avg_days"),
                                  F.count(F.lit(1)).alias("upgrades"))


def days_to_annual_buckets(subs: DataFrame, width: int = 30) -> DataFrame:
    b = _annual_days(subs).select(F.floor(F.col("days") / width).cast("int").alias("bucket"))
    lo = F.col("bucket") * width
    return b.groupBy("bucket").agg(F.count(F.lit(1)).alias("upgrades")).select(
        "bucket", F.concat_ws("-", lo.cast("string"), (lo + width).cast("string")).alias("period"), "upgrades")


def plan_downgrades(subs: DataFrame, year: int = 2020, src: int = PRO_MONTHLY, dst: int = BASIC) -> DataFrame:
    o = _ordered(subs)
    hit = (F.col("plan_id") == dst) & (F.col("prev_plan") == src) & (F.year("start_date") == year)
    return o.agg(F.count_distinct(F.when(hit, F.col("customer_id"))).alias("customers"))


# ---------------------------------------------------------------- payments

def _months_apart(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def payment_schedule(subs: DataFrame, year: int = 2020) -> DataFrame:
    """Every payment dated in ``year``.

    Each paid plan row (1 to 3) opens a spell ending at the customer's next row, whatever its
    plan, or never. Payments fall on the spell's anchor plus k months (annual: 12k), always counted
    from the anchor, strictly before the spell ends. The anchor is the start date, except that an
    annual plan following pro monthly starts at the first pro monthly billing date on or after its
    start. The first payment of a pro plan directly after basic monthly is reduced by the basic
    price, unless it falls on a basic billing date (that period was never paid).

    Spells are expanded with ``sequence`` only over the months that can land in ``year``, so the
    expansion is bounded by the year, not by how long ago a spell began.
    """
    basic_price = PLANS[BASIC][2]
    o = _ordered(subs).filter(F.col("plan_id").isin(BASIC, PRO_MONTHLY, PRO_ANNUAL))
    start, prev_start = F.col("start_date"), F.col("prev_start")
    k0 = F.greatest(F.lit(0), _months_apart(start, prev_start) - 1)
    candidates = F.transform(F.sequence(k0, k0 + 2), lambda k: F.add_months(prev_start, k))
    after_pro = F.filter(candidates, lambda d: d >= start)[0]
    anchor = F.when((F.col("plan_id") == PRO_ANNUAL) & (F.col("prev_plan") == PRO_MONTHLY), after_pro).otherwise(start)
    step = F.when(F.col("plan_id") == PRO_ANNUAL, 12).otherwise(1)
    year_start, year_end = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    spells = o.select("customer_id", "plan_id", "prev_plan", "prev_start",
                      anchor.alias("anchor"), step.alias("step"), F.col("next_start").alias("spell_end"))
    # k range whose dates can fall in the year: from the first k reaching January to the last
    # k not past December (each widened by one for month-end rounding, then filtered exactly).
    a = F.col("anchor")
    k_first = F.greatest(F.lit(0), F.floor((_months_apart(year_start, a) - 1) / F.col("step")).cast("int"))
    k_last = F.floor((_months_apart(year_end, a) + 1) / F.col("step")).cast("int")
    payments = (spells.filter(k_last >= 0)
                .withColumn("k", F.explode(F.sequence(k_first, F.greatest(k_first, k_last))))
                .withColumn("payment_date", F.add_months(a, F.col("k") * F.col("step")))
                .filter((F.col("payment_date") >= year_start) & (F.col("payment_date") <= year_end)
                        & (F.col("spell_end").isNull() | (F.col("payment_date") < F.col("spell_end")))))
    on_basic_date = F.add_months(F.col("prev_start"), _months_apart(F.col("payment_date"), F.col("prev_start"))) \
        == F.col("payment_date")
    credit = ((F.col("k") == 0) & F.col("plan_id").isin(PRO_MONTHLY, PRO_ANNUAL) & (F.col("prev_plan") == BASIC)
              & ~on_basic_date)
    price = plan_price().cast("decimal(18,2)")
    amount = F.when(credit, price - F.lit(basic_price).cast("decimal(18,2)")).otherwise(price)
    w = Window.partitionBy("customer_id").orderBy("payment_date")
    return payments.select(
        "customer_id", "plan_id", plan_name().alias("plan_name"), "payment_date",
        amount.cast("decimal(18,2)").alias("amount"),
        F.row_number().over(w).cast("int").alias("payment_order"))


def write_payment_schedule(subs: DataFrame, path: str, year: int = 2020) -> DataFrame:
    """Store the year's payments under ``path``, partitioned by year; re-running a year
    replaces only that year's payments. Returns the stored payments of the year."""
    p = payment_schedule(subs, year).withColumn("payment_year", F.lit(year))
    return write_table(p, path, "payment_year").drop("payment_year")


_DISTINCT_SQL = "(SELECT DISTINCT * FROM subscriptions)"
_ORDERED_SQL = f"""
(SELECT *, LAG(plan_id) OVER w AS prev_plan, LEAD(plan_id) OVER w AS next_plan, ROW_NUMBER() OVER w AS pos
 FROM {_DISTINCT_SQL} WINDOW w AS (PARTITION BY customer_id ORDER BY start_date))
"""
_PLAN_NAME_SQL = "CASE plan_id WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END"
CUSTOMER_JOURNEY_SQL = f"""
SELECT customer_id, start_date, plan_id, {_PLAN_NAME_SQL} AS plan_name,
       CAST(CASE plan_id WHEN 0 THEN 0 WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 199.00 END AS DECIMAL(5,2)) AS price
FROM {_DISTINCT_SQL} WHERE customer_id IN (1, 2, 11, 13, 15, 16, 18, 19)
"""
SUBSCRIBER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_id) AS customers FROM subscriptions"
MONTHLY_TRIAL_STARTS_SQL = f"""
SELECT date_trunc('month', start_date)::DATE AS month, COUNT(*) AS trials FROM {_DISTINCT_SQL} WHERE plan_id = 0 GROUP BY 1
"""
PLAN_STARTS_AFTER_SQL = f"""
SELECT plan_id, {_PLAN_NAME_SQL} AS plan_name, COUNT(*) AS starts FROM {_DISTINCT_SQL}
WHERE start_date > DATE '2020-12-31' GROUP BY plan_id
"""
CHURN_RATE_SQL = f"""
SELECT COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS churned, COUNT(DISTINCT customer_id) AS customers,
       {sql_pct('COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 4)', 'COUNT(DISTINCT customer_id)', 1)} AS churn_pct
FROM subscriptions
"""
CHURN_AFTER_TRIAL_SQL = f"""
SELECT COUNT(*) AS churned, {sql_pct('COUNT(*)', '(SELECT COUNT(DISTINCT customer_id) FROM subscriptions)', 0)} AS pct
FROM {_ORDERED_SQL} WHERE pos = 1 AND plan_id = 0 AND next_plan = 4
"""
PLAN_AFTER_TRIAL_SQL = f"""
SELECT plan_id, COUNT(*) AS customers,
       {sql_pct('COUNT(*)', '(SELECT COUNT(DISTINCT customer_id) FROM subscriptions)')} AS pct
FROM {_ORDERED_SQL} WHERE prev_plan = 0 GROUP BY plan_id
"""
PLAN_MIX_AS_OF_SQL = f"""
WITH l AS (SELECT customer_id, arg_max(plan_id, start_date) AS plan_id FROM subscriptions
           WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id)
SELECT plan_id, COUNT(*) AS customers, {sql_pct('COUNT(*)', '(SELECT COUNT(*) FROM l)')} AS pct FROM l GROUP BY plan_id
"""
ANNUAL_UPGRADES_SQL = f"""
SELECT COUNT(DISTINCT customer_id) AS customers FROM {_ORDERED_SQL}
WHERE plan_id = 3 AND pos > 1 AND year(start_date) = 2020
"""
_ANNUAL_DAYS_SQL = f"""
(SELECT s.start_date - f.first_day AS days FROM {_DISTINCT_SQL} s
 JOIN (SELECT customer_id, MIN(start_date) AS first_day FROM subscriptions GROUP BY 1) f USING (customer_id)
 WHERE s.plan_id = 3)
"""
DAYS_TO_ANNUAL_SQL = f"""
SELECT {sql_ratio('SUM(days)', 'COUNT(*)')} AS avg_days, COUNT(*) AS upgrades FROM {_ANNUAL_DAYS_SQL}
"""
DAYS_TO_ANNUAL_BUCKETS_SQL = f"""
SELECT CAST(days // 30 AS INT) AS bucket, CAST(days // 30 * 30 AS VARCHAR) || '-' || CAST(days // 30 * 30 + 30 AS VARCHAR) AS period,
       COUNT(*) AS upgrades FROM {_ANNUAL_DAYS_SQL} GROUP BY 1, 2
"""
PLAN_DOWNGRADES_SQL = f"""
SELECT COUNT(DISTINCT customer_id) AS customers FROM {_ORDERED_SQL}
WHERE plan_id = 1 AND prev_plan = 2 AND year(start_date) = 2020
"""


# ---------------------------------------------------------------- jobs over a table folder

def _subs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "subscriptions")


def customer_journey_job(spark, source_dir):
    return customer_journey(_subs(spark, source_dir))


def subscriber_count_job(spark, source_dir):
    return subscriber_count(_subs(spark, source_dir))


def monthly_trial_starts_job(spark, source_dir):
    return monthly_trial_starts(_subs(spark, source_dir))


def plan_starts_after_job(spark, source_dir):
    return plan_starts_after(_subs(spark, source_dir))


def churn_rate_job(spark, source_dir):
    return churn_rate(_subs(spark, source_dir))


def churn_after_trial_job(spark, source_dir):
    return churn_after_trial(_subs(spark, source_dir))


def plan_after_trial_job(spark, source_dir):
    return plan_after_trial(_subs(spark, source_dir))


def plan_mix_as_of_job(spark, source_dir):
    return plan_mix_as_of(_subs(spark, source_dir))


def subscription_movements_job(spark, source_dir):
    return subscription_movements(_subs(spark, source_dir))


def annual_upgrades_job(spark, source_dir):
    return annual_upgrades(_subs(spark, source_dir))


def days_to_annual_job(spark, source_dir):
    return days_to_annual(_subs(spark, source_dir))


def days_to_annual_buckets_job(spark, source_dir):
    return days_to_annual_buckets(_subs(spark, source_dir))


def plan_downgrades_job(spark, source_dir):
    return plan_downgrades(_subs(spark, source_dir))


def payment_schedule_job(spark, source_dir, year: int = 2020, target: str | None = None):
    """Build and store the payments table for ``year`` (under the session's output folder unless
    ``target`` is given) and return that year's payments."""
    return write_payment_schedule(_subs(spark, source_dir), target or output_dir(spark, "payments"), year)


PAYMENT_SCHEDULE_SQL = """
WITH o AS (SELECT customer_id, plan_id, start_date,
                  LAG(plan_id) OVER w AS prev_plan, LAG(start_date) OVER w AS prev_start,
                  LEAD(start_date) OVER w AS spell_end
           FROM (SELECT DISTINCT * FROM subscriptions) WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
s AS (SELECT o.*, CASE WHEN plan_id = 3 AND prev_plan = 2 THEN
                    (SELECT MIN(CAST(prev_start + INTERVAL (k) MONTH AS DATE)) FROM range(0, 400) r(k)
                     WHERE CAST(prev_start + INTERVAL (k) MONTH AS DATE) >= start_date)
                  ELSE start_date END AS anchor
      FROM o WHERE plan_id IN (1, 2, 3)),
p AS (SELECT s.*, k, CAST(anchor + INTERVAL (k * CASE WHEN plan_id = 3 THEN 12 ELSE 1 END) MONTH AS DATE) AS payment_date
      FROM s, range(0, 400) r(k)),
kept AS (SELECT * FROM p WHERE year(payment_date) = 2020 AND (spell_end IS NULL OR payment_date < spell_end))
SELECT customer_id, plan_id, CASE plan_id WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' ELSE 'pro annual' END AS plan_name,
       payment_date,
       CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 ELSE 199.00 END
            - CASE WHEN k = 0 AND plan_id IN (2, 3) AND prev_plan = 1 AND NOT EXISTS (
                  SELECT 1 FROM range(0, 400) r(j) WHERE CAST(prev_start + INTERVAL (j) MONTH AS DATE) = payment_date)
                   THEN 9.90 ELSE 0 END AS DECIMAL(18,2)) AS amount,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY payment_date) AS INT) AS payment_order
FROM kept
"""
