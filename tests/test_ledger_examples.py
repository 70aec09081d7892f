"""Balance analyses on small hand-made ledgers (same-day and identical rows, quiet months,
zero and negative balances)."""

import datetime as dt

from tallyspark.plans import ledger as g

D = dt.date


def _txns(spark, rows):
    return spark.createDataFrame(rows, "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT")


def test_same_day_rows_show_end_of_day_balance(spark):
    rows = [(1, D(2020, 1, 2), "deposit", 100), (1, D(2020, 1, 2), " Purchase ", 30),
            (1, D(2020, 1, 2), "purchase", 30), (1, D(2020, 1, 5), "withdrawal", None)]
    got = sorted((r.txn_date, r.txn_type, r.balance) for r in g.running_balance(_txns(spark, rows)).collect())
    assert got == [(D(2020, 1, 2), "deposit", 40), (D(2020, 1, 2), "purchase", 40), (D(2020, 1, 2), "purchase", 40),
                   (D(2020, 1, 5), "withdrawal", 40)]
    stats = g.running_balance_stats(_txns(spark, rows)).first()
    assert (stats.min_balance, stats.avg_balance, stats.max_balance) == (40, 40.0, 40)


def test_closing_balance_quiet_month_and_years_apart(spark):
    rows = [(1, D(2020, 1, 10), "deposit", 312), (1, D(2020, 3, 3), "purchase", 952),
            (1, D(2021, 1, 3), "deposit", 10), (2, D(2021, 1, 9), "deposit", 5)]
    plain = sorted((r.customer_id, r.month, r.net_change, r.closing_balance)
                   for r in g.closing_balance(_txns(spark, rows)).collect())
    assert plain == [(1, D(2020, 1, 1), 312, 312), (1, D(2020, 3, 1), -952, -640),
                     (1, D(2021, 1, 1), 10, -630), (2, D(2021, 1, 1), 5, 5)]
    filled = g.closing_balance(_txns(spark, rows), fill_gaps=True)
    assert filled.filter("customer_id = 1").count() == 13
    assert filled.filter("customer_id = 1 AND month = DATE'2020-02-01'").first().closing_balance == 312


def test_growth_share_skips_zero_and_uses_absolute_base(spark):
    rows = [(1, D(2020, 1, 1), "deposit", 100), (1, D(2020, 2, 1), "deposit", 6),      # +6% growth
            (2, D(2020, 1, 1), "purchase", 100), (2, D(2020, 2, 1), "purchase", 10),   # deeper debt
            (3, D(2020, 1, 1), "deposit", 0), (3, D(2020, 2, 1), "deposit", 50),       # zero base
            (4, D(2020, 1, 1), "purchase", 100), (4, D(2020, 2, 1), "deposit", 200)]   # -100 to +100
    row = g.balance_growth_share(_txns(spark, rows)).first()
    assert (row.customers, row.pct) == (2, 50.0)


def test_allocation_options_small_case(spark):
    rows = [(1, D(2020, 1, 30), "deposit", 100), (1, D(2020, 2, 2), "purchase", 150)]
    got = {r.month: (r.option_1, r.option_2, r.option_3) for r in g.allocation_options(_txns(spark, rows)).collect()}
    # January: balances 100 on 30th and 31st; February: 100 on 1st, -50 from the 2nd.
    assert got[D(2020, 1, 1)] == (0, 100.0, 100)
    feb_window = [100, 100, 100] + [-50] * 27        # Jan 31 back 29 days is Jan 2, from first day Jan 30
    assert got[D(2020, 2, 1)][0] == 100
    assert abs(got[D(2020, 2, 1)][1] - max(0.0, sum(feb_window[-30:]) / 30)) < 1e-9
    assert got[D(2020, 2, 1)][2] == 100


def test_monthly_active_customers(spark):
    rows = [(1, D(2020, 1, 1), "deposit", 1), (1, D(2020, 1, 2), "deposit", 1), (1, D(2020, 1, 3), "purchase", 1),
            (2, D(2020, 1, 1), "deposit", 1), (2, D(2020, 1, 9), "withdrawal", 1),
            (3, D(2020, 2, 1), "DEPOSIT", 1), (3, D(2020, 2, 1), "deposit", 1), (3, D(2020, 2, 5), "withdrawal", 1),
            (3, D(2020, 2, 6), "withdrawal", 1)]
    got = {r.month: r.customers for r in g.monthly_active_customers(_txns(spark, rows)).collect()}
    assert got == {D(2020, 1, 1): 1, D(2020, 2, 1): 0}


def test_spells_open_and_repeated(spark):
    rows = [(1, 1, 1, D(2020, 1, 1), D(2020, 1, 5)), (1, 1, 1, D(2020, 1, 1), D(2020, 1, 5)),
            (1, 1, 1, D(2020, 1, 6), D(2020, 1, 20)), (1, 1, 2, D(2020, 1, 21), D(9999, 12, 31))]
    nodes = spark.createDataFrame(rows, "customer_id BIGINT, region_id INT, node_id INT, start_date DATE, end_date DATE")
    closed = g.mean_spell_days(nodes).first()
    assert (closed.avg_days, closed.spells) == (9.0, 2)
    with_open = g.mean_spell_days(nodes, include_open=True).first()
    # the open spell ends on the latest real end date, the day before it starts: -1 day
    assert (with_open.avg_days, with_open.spells) == (5.67, 3)
