"""Allocation spells and account balances.

Inputs: ``nodes`` (``customer_id, region_id, node_id, start_date, end_date``; the open last spell
ends on 9999-12-31) and ``txns`` (``customer_id, txn_date, txn_type, txn_amount``).

Transaction types are compared trimmed and lower-cased. Deposits add their amount, purchases and
withdrawals subtract it, and a NULL amount adds 0. Identical transactions are separate rows.

Plan shape for balances: a busy account can hold a large share of all rows, so nothing here
orders raw rows per customer. Rows are first summed per customer and day (or month), a map-side
partial aggregate, and the ordered windows then run over at most one row per day per customer.
Per-row results are joined back on (customer, day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import month_start, pct, rounded_ratio, rounded_units, sql_pct, sql_ratio
from tallyspark.operators import few_value_percentiles, summary_statistics as _summary
from tallyspark.sources import read_table

OPEN_END = dt.date(9999, 12, 31)


def normalise_type(c="txn_type") -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def signed_amount() -> Column:
    t = normalise_type()
    amount = F.coalesce(F.col("txn_amount").cast("long"), F.lit(0).cast("long"))
    return (F.when(t == "deposit", amount)
             .when(t.isin("purchase", "withdrawal"), -amount)
             .otherwise(F.lit(0).cast("long")))


# ---------------------------------------------------------------- allocation spells

def node_count(nodes: DataFrame) -> DataFrame:
    return nodes.agg(F.count_distinct("node_id").alias("nodes"),
                     F.count_distinct("region_id", "node_id").alias("region_node_pairs"))


def nodes_per_region(nodes: DataFrame) -> DataFrame:
    spells = nodes.distinct()
    return spells.groupBy("region_id").agg(F.count(F.lit(1)).alias("allocations"),
                                           F.count_distinct("node_id").alias("nodes"))


def customers_per_region(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("region_id").agg(F.count_distinct("customer_id").alias("customers"))


def spell_days(nodes: DataFrame, include_open: bool = False) -> DataFrame:
    """Distinct spells with their length in days. Open spells are left out, or with
    ``include_open`` end on the latest real end date in the table."""
    spells = nodes.distinct()
    is_open = F.col("end_date") == F.lit(OPEN_END)
    if include_open:
        last = spells.filter(~is_open).agg(F.max("end_date")).scalar()
        spells = spells.withColumn("end_date", F.when(is_open, last).otherwise(F.col("end_date")))
    else:
        spells = spells.filter(~is_open)
    return spells.withColumn("days", F.datediff("end_date", "start_date"))


def node_stays(nodes: DataFrame) -> DataFrame:
    """Unbroken stays on one node: spells on it that follow each other without a day between them.

    An open stay has no length, and a customer's last stay no next node.
    """
    spells = Window.partitionBy("customer_id").orderBy("start_date")
    goes_on = ((F.col("region_id") == F.lag("region_id").over(spells)) & (F.col("node_id") == F.lag("node_id").over(spells))
               & (F.datediff("start_date", F.lag("end_date").over(spells)) == 1))
    begins = F.when(goes_on, 0).otherwise(1)
    stays = (nodes.select("customer_id", "region_id", "node_id", "start_date", "end_date").distinct()
             .withColumn("_begins", begins).withColumn("_stay", F.sum("_begins").over(spells))
             .groupBy("customer_id", "_stay", "region_id", "node_id")
             .agg(F.max_by("end_date", "start_date").alias("end_date"), F.min("start_date").alias("start_date"),
                  F.count(F.lit(1)).alias("spells")))
    return stays.select(
        "customer_id", "region_id", "node_id", "start_date", "end_date", "spells",
        F.when(F.col("end_date") != F.lit(OPEN_END), F.datediff("end_date", "start_date")).cast("long").alias("days"),
        F.lead("node_id").over(spells).alias("next_node_id"))


NODE_STAYS_SQL = """
WITH s AS (SELECT *, CASE WHEN region_id = LAG(region_id) OVER w AND node_id = LAG(node_id) OVER w
                           AND date_diff('day', LAG(end_date) OVER w, start_date) = 1 THEN 0 ELSE 1 END AS begins
           FROM (SELECT DISTINCT * FROM customer_nodes) WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
n AS (SELECT *, SUM(begins) OVER (PARTITION BY customer_id ORDER BY start_date) AS stay FROM s),
g AS (SELECT customer_id, region_id, node_id, MIN(start_date) AS start_date, arg_max(end_date, start_date) AS end_date,
             COUNT(*) AS spells FROM n GROUP BY customer_id, stay, region_id, node_id)
SELECT *, CASE WHEN end_date <> DATE '9999-12-31' THEN date_diff('day', start_date, end_date) END AS days,
       LEAD(node_id) OVER (PARTITION BY customer_id ORDER BY start_date) AS next_node_id FROM g
"""


def mean_spell_days(nodes: DataFrame, include_open: bool = False) -> DataFrame:
    s = spell_days(nodes, include_open)
    return s.agg(rounded_ratio(F.sum("days"), F.count(F.lit(1)), 2).alias("avg_days"),
                 F.count(F.lit(1)).alias("spells"))


def spell_percentiles(nodes: DataFrame, ps=(0.5, 0.8, 0.95)) -> DataFrame:
    """Exact continuous percentiles of closed spell length per region. Lengths are whole days, so
    a region's spells are counted per length before they meet in one task."""
    return few_value_percentiles(spell_days(nodes), ["region_id"], "days", list(ps),
                                 [f"p{round(p * 100)}" for p in ps])


def approx_spell_percentiles(nodes: DataFrame, ps=(0.5, 0.8, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from a mergeable quantile sketch; the rank error is at most
    ``1 / accuracy`` of the group size. For spell tables too large for exact percentiles."""
    q = F.percentile_approx("days", [float(p) for p in ps], accuracy)
    return (spell_days(nodes).groupBy("region_id").agg(q.alias("q"))
            .select("region_id", *[F.col("q")[i].cast("double").alias(f"p{round(p * 100)}")
                                   for i, p in enumerate(ps)]))


NODE_COUNT_SQL = """
SELECT COUNT(DISTINCT node_id) AS nodes, COUNT(DISTINCT (region_id, node_id)) AS region_node_pairs FROM customer_nodes
"""
NODES_PER_REGION_SQL = """
SELECT region_id, COUNT(*) AS allocations, COUNT(DISTINCT node_id) AS nodes
FROM (SELECT DISTINCT * FROM customer_nodes) GROUP BY region_id
"""
CUSTOMERS_PER_REGION_SQL = """
SELECT region_id, COUNT(DISTINCT customer_id) AS customers FROM customer_nodes GROUP BY region_id
"""
_CLOSED_SQL = """(SELECT DISTINCT * FROM customer_nodes WHERE end_date <> DATE '9999-12-31')"""
MEAN_SPELL_DAYS_SQL = f"""
SELECT {sql_ratio('SUM(end_date - start_date)', 'COUNT(*)')} AS avg_days, COUNT(*) AS spells FROM {_CLOSED_SQL}
"""
SPELL_PERCENTILES_SQL = f"""
SELECT region_id, quantile_cont(end_date - start_date, 0.5)::DOUBLE AS p50,
       quantile_cont(end_date - start_date, 0.8)::DOUBLE AS p80,
       quantile_cont(end_date - start_date, 0.95)::DOUBLE AS p95
FROM {_CLOSED_SQL} GROUP BY region_id
"""


# ---------------------------------------------------------------- transactions

def totals_by_txn_type(txns: DataFrame) -> DataFrame:
    return (txns.groupBy(normalise_type().alias("txn_type"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.coalesce(F.sum(F.col("txn_amount").cast("long")), F.lit(0).cast("long")).alias("amount")))


def summary_statistics(txns: DataFrame) -> DataFrame:
    """Rows, NULL amounts, min, max, mean, sample deviation and median amount per type."""
    return _summary(txns.withColumn("txn_type", normalise_type()), ["txn_type"], "txn_amount")


def deposit_profile(txns: DataFrame) -> DataFrame:
    """Mean deposit count per depositor, and mean of each depositor's rounded mean deposit."""
    deposits = txns.filter(normalise_type() == "deposit")
    per = deposits.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        rounded_units(F.sum(F.col("txn_amount").cast("long")), F.count("txn_amount"), 2).alias("m_cents"))
    return per.agg(rounded_ratio(F.sum("n"), F.count(F.lit(1)), 2).alias("avg_deposits"),
                   rounded_ratio(F.sum("m_cents"), F.count("m_cents") * 100, 2).alias("avg_amount"))


def monthly_active_customers(txns: DataFrame) -> DataFrame:
    """Per month, customers with more than one deposit and exactly one purchase or exactly one
    withdrawal that month."""
    t = normalise_type()
    per = (txns.groupBy("customer_id", month_start("txn_date").alias("month"))
           .agg(F.count_if(t == "deposit").alias("d"), F.count_if(t == "purchase").alias("p"),
                F.count_if(t == "withdrawal").alias("w")))
    active = (F.col("d") > 1) & ((F.col("p") == 1) | (F.col("w") == 1))
    return per.groupBy("month").agg(F.count_if(active).alias("customers"))


def monthly_net_flow(txns: DataFrame) -> DataFrame:
    return (txns.groupBy("customer_id", month_start("txn_date").alias("month"))
            .agg(F.sum(signed_amount()).alias("net_flow"), F.count(F.lit(1)).alias("txns")))


def closing_balance(txns: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Net change and cumulative closing balance per customer and month.

    With ``fill_gaps`` every month from the customer's first to the last month in the data is
    present (quiet months with a net change of 0). The window runs over one row per month.
    """
    per = (txns.groupBy("customer_id", month_start("txn_date").alias("month"))
           .agg(F.sum(signed_amount()).alias("net_change")))
    if fill_gaps:
        last = per.agg(F.max("month")).scalar()
        spans = (per.groupBy("customer_id").agg(F.min("month").alias("_first"))
                 .select("customer_id", F.explode(F.sequence(F.col("_first"), last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
        per = spans.join(per, ["customer_id", "month"], "left").withColumn(
            "net_change", F.coalesce("net_change", F.lit(0).cast("long")))
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("closing_balance", F.sum("net_change").over(w))


def balance_growth_share(txns: DataFrame, threshold: float = 5) -> DataFrame:
    """Share of all customers whose closing balance ever rose by more than ``threshold`` percent
    from one month with transactions to the next. Growth is measured against the absolute
    balance, and a zero balance has no growth."""
    cb = closing_balance(txns)
    w = Window.partitionBy("customer_id").orderBy("month")
    nxt = F.lead("closing_balance").over(w)
    cur = F.col("closing_balance")
    rose = (cur != 0) & nxt.isNotNull() & ((nxt - cur) * F.lit(100) > F.lit(threshold) * F.abs(cur))
    flagged = cb.withColumn("_rose", rose).groupBy("customer_id").agg(F.bool_or("_rose").alias("_any"))
    return flagged.agg(F.count_if("_any").alias("customers"), F.count(F.lit(1)).alias("_all")).select(
        "customers", pct("customers", "_all").alias("pct"))


def _daily(txns: DataFrame) -> DataFrame:
    """One row per customer and day: signed net, row count and end-of-day balance."""
    daily = (txns.groupBy("customer_id", "txn_date")
             .agg(F.sum(signed_amount()).alias("day_net"), F.count(F.lit(1)).alias("day_rows")))
    w = Window.partitionBy("customer_id").orderBy("txn_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum("day_net").over(w))


def running_balance(txns: DataFrame) -> DataFrame:
    """Every transaction row with the customer's balance at the end of its day."""
    daily = _daily(txns).select("customer_id", "txn_date", "balance")
    rows = txns.select("customer_id", "txn_date", normalise_type().alias("txn_type"), "txn_amount")
    return rows.join(daily, ["customer_id", "txn_date"], "left").select(
        "customer_id", "txn_date", "txn_type", "txn_amount", "balance")


def running_balance_stats(txns: DataFrame) -> DataFrame:
    """Min, mean and max of the running balance over a customer's transaction rows (busy days
    weigh by their row count), computed from the daily table without expanding rows."""
    d = _daily(txns)
    return d.groupBy("customer_id").agg(
        F.min("balance").alias("min_balance"),
        (F.sum(F.col("balance") * F.col("day_rows")) / F.sum("day_rows")).alias("avg_balance"),
        F.max("balance").alias("max_balance"))


def allocation_options(txns: DataFrame) -> DataFrame:
    """Monthly storage to provision under three policies, summed over customers:

    1. the balance at the end of the previous month (0 in the customer's first month),
    2. the mean end-of-day balance over the 30 days ending on the month's last day (days before
       the customer's first transaction do not count),
    3. the month's highest end-of-day balance,

    each floored at 0. Every customer has an end-of-day balance for each day from their first
    transaction to the last day of the data's final month.

    The balance is constant between transaction days, so instead of a customers × days spine the
    plan works on balance runs: each transaction day opens a run lasting until the next one. A run
    is expanded only to the months whose 30-day window it touches (a few per run), and each month's
    figures are sums over runs, weighted by the days of overlap.
    """
    daily = _daily(txns)
    end = txns.agg(F.last_day(F.max("txn_date"))).scalar()
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    runs = (daily.withColumn("_end", end)
            .withColumn("_first", F.min("txn_date").over(Window.partitionBy("customer_id")))
            .withColumn("run_end", F.coalesce(F.date_sub(F.lead("txn_date").over(w), 1), F.col("_end")))
            .select("customer_id", "_first", "_end", F.col("txn_date").alias("run_start"), "run_end", "balance"))
    months = runs.withColumn("month", F.explode(F.sequence(
        F.trunc("run_start", "month"),
        F.trunc(F.least(F.date_add("run_end", 29), F.col("_end")), "month"),
        F.expr("INTERVAL 1 MONTH"))))
    last = F.last_day("month")
    win_start = F.greatest(F.date_sub(last, 29), F.col("_first"))
    overlap = F.greatest(F.lit(0), F.datediff(F.least("run_end", last), F.greatest("run_start", win_start)) + 1)
    in_month = (F.col("run_start") <= last) & (F.col("run_end") >= F.col("month"))
    at_end = (F.col("run_start") <= last) & (F.col("run_end") >= last)
    per = months.groupBy("customer_id", "month").agg(
        F.max(F.when(in_month, F.col("balance"))).alias("peak"),
        F.max(F.when(at_end, F.col("balance"))).alias("month_end"),
        F.sum(F.col("balance") * overlap).alias("weighted"),
        F.first(F.datediff(last, win_start) + 1).alias("window_days"))
    per = per.filter(F.col("peak").isNotNull())
    mw = Window.partitionBy("customer_id").orderBy("month")
    zero = F.lit(0).cast("long")
    opts = per.select(
        "month",
        F.greatest(zero, F.coalesce(F.lag("month_end").over(mw), zero)).alias("o1"),
        F.greatest(F.lit(0.0), F.col("weighted") / F.col("window_days")).alias("o2"),
        F.greatest(zero, F.col("peak")).alias("o3"))
    return opts.groupBy("month").agg(F.sum("o1").alias("option_1"), F.sum("o2").alias("option_2"),
                                     F.sum("o3").alias("option_3"))


_SIGNED_SQL = """
(SELECT customer_id, txn_date, lower(trim(txn_type)) AS txn_type, txn_amount,
        CASE lower(trim(txn_type)) WHEN 'deposit' THEN COALESCE(txn_amount, 0)
             WHEN 'purchase' THEN -COALESCE(txn_amount, 0) WHEN 'withdrawal' THEN -COALESCE(txn_amount, 0)
             ELSE 0 END AS amt
 FROM customer_transactions)
"""
TOTALS_BY_TXN_TYPE_SQL = """
SELECT lower(trim(txn_type)) AS txn_type, COUNT(*) AS txns, CAST(COALESCE(SUM(txn_amount), 0) AS BIGINT) AS amount
FROM customer_transactions GROUP BY 1
"""
SUMMARY_STATISTICS_SQL = """
SELECT lower(trim(txn_type)) AS txn_type, COUNT(*) AS rows, COUNT(*) - COUNT(txn_amount) AS nulls,
       MIN(txn_amount) AS min_amount, MAX(txn_amount) AS max_amount, AVG(txn_amount) AS mean,
       STDDEV_SAMP(txn_amount) AS stddev, quantile_cont(txn_amount, 0.5)::DOUBLE AS median
FROM customer_transactions GROUP BY 1
"""
DEPOSIT_PROFILE_SQL = f"""
WITH per AS (SELECT customer_id, COUNT(*) AS n,
                    CASE WHEN COUNT(txn_amount) > 0 THEN (2 * SUM(txn_amount)::HUGEINT * 100 + COUNT(txn_amount)) // (2 * COUNT(txn_amount)) END AS m_cents
             FROM customer_transactions WHERE lower(trim(txn_type)) = 'deposit' GROUP BY customer_id)
SELECT {sql_ratio('SUM(n)', 'COUNT(*)')} AS avg_deposits, {sql_ratio('SUM(m_cents)', 'COUNT(m_cents) * 100')} AS avg_amount FROM per
"""
MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH per AS (SELECT customer_id, date_trunc('month', txn_date)::DATE AS month,
                    COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'deposit') AS d,
                    COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'purchase') AS p,
                    COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'withdrawal') AS w
             FROM customer_transactions GROUP BY 1, 2)
SELECT month, COUNT(*) FILTER (WHERE d > 1 AND (p = 1 OR w = 1)) AS customers FROM per GROUP BY month
"""
MONTHLY_NET_FLOW_SQL = f"""
SELECT customer_id, date_trunc('month', txn_date)::DATE AS month, CAST(SUM(amt) AS BIGINT) AS net_flow, COUNT(*) AS txns
FROM {_SIGNED_SQL} GROUP BY 1, 2
"""
CLOSING_BALANCE_SQL = f"""
WITH m AS (SELECT customer_id, date_trunc('month', txn_date)::DATE AS month, CAST(SUM(amt) AS BIGINT) AS net_change
           FROM {_SIGNED_SQL} GROUP BY 1, 2)
SELECT customer_id, month, net_change,
       CAST(SUM(net_change) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS closing_balance FROM m
"""
BALANCE_GROWTH_SHARE_SQL = f"""
WITH m AS (SELECT customer_id, date_trunc('month', txn_date)::DATE AS month, SUM(amt) AS net_change
           FROM {_SIGNED_SQL} GROUP BY 1, 2),
c AS (SELECT customer_id, month, SUM(net_change) OVER (PARTITION BY customer_id ORDER BY month) AS cb FROM m),
g AS (SELECT customer_id, cb, LEAD(cb) OVER (PARTITION BY customer_id ORDER BY month) AS nx FROM c),
f AS (SELECT customer_id, BOOL_OR(cb <> 0 AND nx IS NOT NULL AND (nx - cb) * 100 > 5 * abs(cb)) AS up FROM g GROUP BY 1)
SELECT COUNT(*) FILTER (WHERE up) AS customers,
       {sql_pct('COUNT(*) FILTER (WHERE up)', '(SELECT COUNT(DISTINCT customer_id) FROM customer_transactions)')} AS pct FROM f
"""
RUNNING_BALANCE_SQL = f"""
WITH d AS (SELECT customer_id, txn_date, SUM(amt) AS net FROM {_SIGNED_SQL} GROUP BY 1, 2),
b AS (SELECT customer_id, txn_date, SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance FROM d)
SELECT s.customer_id, s.txn_date, s.txn_type, s.txn_amount, CAST(b.balance AS BIGINT) AS balance
FROM {_SIGNED_SQL} s JOIN b USING (customer_id, txn_date)
"""
RUNNING_BALANCE_STATS_SQL = f"""
WITH r AS (SELECT customer_id, SUM(amt) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance FROM {_SIGNED_SQL})
SELECT customer_id, CAST(MIN(balance) AS BIGINT) AS min_balance, AVG(balance) AS avg_balance,
       CAST(MAX(balance) AS BIGINT) AS max_balance FROM r GROUP BY 1
"""
ALLOCATION_OPTIONS_SQL = f"""
WITH d AS (SELECT customer_id, txn_date, SUM(amt) AS net FROM {_SIGNED_SQL} GROUP BY 1, 2),
f AS (SELECT customer_id, MIN(txn_date) AS first_day FROM d GROUP BY 1),
e AS (SELECT last_day(MAX(txn_date)) AS end_day FROM customer_transactions),
spine AS (SELECT f.customer_id, f.first_day, CAST(g.day AS DATE) AS day
          FROM f, e, generate_series(f.first_day::TIMESTAMP, e.end_day::TIMESTAMP, INTERVAL 1 DAY) g(day)),
bal AS (SELECT s.customer_id, s.first_day, s.day,
               SUM(COALESCE(d.net, 0)) OVER (PARTITION BY s.customer_id ORDER BY s.day) AS balance
        FROM spine s LEFT JOIN d ON d.customer_id = s.customer_id AND d.txn_date = s.day),
avg30 AS (SELECT *, AVG(balance) OVER (PARTITION BY customer_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS a30 FROM bal),
per AS (SELECT customer_id, date_trunc('month', day)::DATE AS month, MAX(balance) AS peak,
               MAX(CASE WHEN day = last_day(day) THEN balance END) AS month_end,
               MAX(CASE WHEN day = last_day(day) THEN a30 END) AS a30
        FROM avg30 GROUP BY 1, 2),
opt AS (SELECT month, GREATEST(0, COALESCE(LAG(month_end) OVER (PARTITION BY customer_id ORDER BY month), 0)) AS o1,
               GREATEST(0, a30) AS o2, GREATEST(0, peak) AS o3 FROM per)
SELECT month, CAST(SUM(o1) AS BIGINT) AS option_1, SUM(o2) AS option_2, CAST(SUM(o3) AS BIGINT) AS option_3
FROM opt GROUP BY month
"""


# ---------------------------------------------------------------- jobs over a table folder

def _nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_nodes")


def _txns(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_transactions")


def node_count_job(spark, source_dir):
    return node_count(_nodes(spark, source_dir))


def nodes_per_region_job(spark, source_dir):
    return nodes_per_region(_nodes(spark, source_dir))


def customers_per_region_job(spark, source_dir):
    return customers_per_region(_nodes(spark, source_dir))


def node_stays_job(spark, source_dir):
    return node_stays(_nodes(spark, source_dir))


def mean_spell_days_job(spark, source_dir):
    return mean_spell_days(_nodes(spark, source_dir))


def spell_percentiles_job(spark, source_dir):
    return spell_percentiles(_nodes(spark, source_dir))


def approx_spell_percentiles_job(spark, source_dir):
    return approx_spell_percentiles(_nodes(spark, source_dir))


def totals_by_txn_type_job(spark, source_dir):
    return totals_by_txn_type(_txns(spark, source_dir))


def summary_statistics_job(spark, source_dir):
    return summary_statistics(_txns(spark, source_dir))


def deposit_profile_job(spark, source_dir):
    return deposit_profile(_txns(spark, source_dir))


def monthly_active_customers_job(spark, source_dir):
    return monthly_active_customers(_txns(spark, source_dir))


def monthly_net_flow_job(spark, source_dir):
    return monthly_net_flow(_txns(spark, source_dir))


def closing_balance_job(spark, source_dir):
    return closing_balance(_txns(spark, source_dir))


def balance_growth_share_job(spark, source_dir):
    return balance_growth_share(_txns(spark, source_dir))


def running_balance_job(spark, source_dir):
    return running_balance(_txns(spark, source_dir))


def running_balance_stats_job(spark, source_dir):
    return running_balance_stats(_txns(spark, source_dir))


def allocation_options_job(spark, source_dir):
    return allocation_options(_txns(spark, source_dir))
