"""Payment schedule and plan-change analyses on small hand-made histories."""

import datetime as dt
from decimal import Decimal

from tallyspark.plans import subscriptions as s

D = dt.date


def _subs(spark, rows):
    return spark.createDataFrame(rows, "customer_id BIGINT, plan_id INT, start_date DATE")


def _payments(spark, rows, year=2020):
    out = s.payment_schedule(_subs(spark, rows), year).orderBy("customer_id", "payment_date").collect()
    return [(r.customer_id, r.plan_id, r.payment_date, r.amount, r.payment_order) for r in out]


def test_churn_ends_billing(spark):
    rows = [(1, 0, D(2020, 1, 1)), (1, 1, D(2020, 1, 8)), (1, 4, D(2020, 3, 20)), (1, 4, D(2020, 3, 20))]
    assert [p[2] for p in _payments(spark, rows)] == [D(2020, 1, 8), D(2020, 2, 8), D(2020, 3, 8)]


def test_upgrade_credit_off_and_on_billing_date(spark):
    rows = [(2, 1, D(2020, 1, 8)), (2, 2, D(2020, 3, 15)),
            (3, 1, D(2020, 1, 8)), (3, 2, D(2020, 3, 8))]
    got = [p for p in _payments(spark, rows) if p[2] <= D(2020, 4, 15)]
    assert (2, 2, D(2020, 3, 15), Decimal("10.00"), 4) in got
    assert (2, 2, D(2020, 4, 15), Decimal("19.90"), 5) in got
    assert (3, 2, D(2020, 3, 8), Decimal("19.90"), 3) in got


def test_pro_monthly_to_annual_waits_for_the_next_billing_date(spark):
    rows = [(4, 0, D(2020, 1, 3)), (4, 2, D(2020, 1, 10)), (4, 3, D(2020, 3, 5))]
    assert _payments(spark, rows) == [
        (4, 2, D(2020, 1, 10), Decimal("19.90"), 1), (4, 2, D(2020, 2, 10), Decimal("19.90"), 2),
        (4, 3, D(2020, 3, 10), Decimal("199.00"), 3)]


def test_basic_to_annual_gets_the_credit(spark):
    rows = [(5, 1, D(2020, 1, 8)), (5, 3, D(2020, 4, 20))]
    assert _payments(spark, rows)[-1] == (5, 3, D(2020, 4, 20), Decimal("189.10"), 5)


def test_month_end_anchor_and_year_end(spark):
    rows = [(6, 1, D(2020, 10, 31))]
    assert [p[2] for p in _payments(spark, rows)] == [D(2020, 10, 31), D(2020, 11, 30), D(2020, 12, 31)]
    rows = [(7, 1, D(2020, 1, 31)), (7, 4, D(2020, 5, 1))]
    assert [p[2] for p in _payments(spark, rows)] == [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30)]


def test_plans_begun_before_the_year_keep_billing(spark):
    rows = [(8, 1, D(2019, 11, 15)), (8, 4, D(2020, 2, 20))]
    assert [p[2] for p in _payments(spark, rows)] == [D(2020, 1, 15), D(2020, 2, 15)]
    assert [p[4] for p in _payments(spark, rows)] == [1, 2]


def test_nothing_is_billed_on_or_after_churn(spark):
    rows = [(9, 1, D(2020, 1, 8)), (9, 4, D(2020, 2, 8))]
    assert [p[2] for p in _payments(spark, rows)] == [D(2020, 1, 8)]


def test_downgrade_counts_across_new_year_with_history_before_it(spark):
    rows = [(1, 0, D(2019, 12, 20)), (1, 2, D(2019, 12, 27)), (1, 1, D(2020, 1, 3)),
            (2, 2, D(2020, 1, 1)), (2, 1, D(2021, 1, 5))]
    assert s.plan_downgrades(_subs(spark, rows), 2020).first()[0] == 1
    assert s.plan_downgrades(_subs(spark, rows), 2021).first()[0] == 1


def test_churn_straight_after_trial(spark):
    rows = [(1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)), (2, 0, D(2020, 1, 1)), (2, 1, D(2020, 1, 8)),
            (3, 0, D(2020, 1, 1)), (3, 4, D(2020, 1, 8)), (3, 4, D(2020, 1, 8))]
    row = s.churn_after_trial(_subs(spark, rows)).first()
    assert (row.churned, row.pct) == (2, 67.0)
