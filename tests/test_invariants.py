"""Properties every result must have, checked on the sf0.01 and odd tables: money adds up, funnel
outcomes cover every cart add, balances end at the signed total, shares sum to 100, nothing is
billed after churn, and a different input partitioning changes no result."""

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import clickstream, delivery, ledger, retail, subscriptions, weekly_sales
from tallyspark.sources import read_table

SCALES = ["sf001", "odd_dir"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", SCALES)
def test_gross_is_net_plus_discount(spark, request, which):
    folder = request.getfixturevalue(which)
    seg = retail.segment_totals_job(spark, folder)
    off = seg.filter(F.abs(F.col("gross") - F.col("discount") - F.col("net")) > 0.01)
    assert off.count() == 0
    # Segments hold catalog products only; lines of unknown products make up the rest of the gross.
    lines = read_table(spark, folder, "basket_lines")
    catalog = read_table(spark, folder, "product_details").select(F.col("product_id").alias("prod_id"))
    unknown = retail.gross_revenue(lines.join(catalog, "prod_id", "left_anti")).first().gross or 0
    total = seg.agg(F.sum("gross")).first()[0] or 0
    everything = retail.gross_revenue(lines).first().gross
    assert abs(float(total) + float(unknown) - float(everything)) <= 0.01 * (seg.count() + 1)


@pytest.mark.parametrize("which", SCALES)
def test_every_cart_add_is_purchased_or_abandoned(spark, request, which):
    folder = request.getfixturevalue(which)
    funnel = clickstream.product_funnel(read_table(spark, folder, "page_events"),
                                        read_table(spark, folder, "page_hierarchy"))
    assert funnel.filter(F.col("cart_adds") != F.col("purchased") + F.col("abandoned")).count() == 0
    by_cat = clickstream.category_funnel(funnel).agg(*[F.sum(c) for c in ["views", "cart_adds", "purchased"]]).first()
    by_product = funnel.agg(*[F.sum(c) for c in ["views", "cart_adds", "purchased"]]).first()
    assert tuple(by_cat) == tuple(by_product)


@pytest.mark.parametrize("which", SCALES)
def test_balances_end_at_the_signed_total(spark, request, which):
    folder = request.getfixturevalue(which)
    txns = read_table(spark, folder, "customer_transactions")
    totals = {r.customer_id: r.t for r in txns.groupBy("customer_id").agg(F.sum(ledger.signed_amount()).alias("t")).collect()}
    closing = ledger.closing_balance(txns)
    last = closing.groupBy("customer_id").agg(F.max_by("closing_balance", "month").alias("b")).collect()
    assert {r.customer_id: r.b for r in last} == totals
    running = ledger.running_balance(txns)
    final = running.groupBy("customer_id").agg(F.max_by("balance", "txn_date").alias("b")).collect()
    assert {r.customer_id: r.b for r in final if r.customer_id in totals} == \
        {c: t for c, t in totals.items() if c in {r.customer_id for r in final}}


@pytest.mark.parametrize("which", SCALES)
def test_shares_sum_to_one_hundred(spark, request, which):
    folder = request.getfixturevalue(which)
    cats = retail.category_revenue_share_job(spark, folder)
    n = cats.count()
    assert abs(cats.agg(F.sum("gross_pct")).first()[0] - 100) <= 0.01 * n
    months = weekly_sales.platform_share_job(spark, folder).groupBy("calendar_year", "month_number").agg(
        F.sum("pct").alias("s"), F.count(F.lit(1)).alias("n"))
    assert months.filter(F.abs(F.col("s") - 100) > 0.01 * F.col("n")).count() == 0


@pytest.mark.parametrize("which", SCALES)
def test_nothing_is_billed_on_or_after_churn(spark, request, which):
    folder = request.getfixturevalue(which)
    subs = read_table(spark, folder, "subscriptions")
    churn = subs.filter(F.col("plan_id") == subscriptions.CHURN).groupBy("customer_id").agg(
        F.min("start_date").alias("churned_on"))
    pays = subscriptions.payment_schedule(subs, 2020)
    late = pays.join(churn, "customer_id").filter(F.col("payment_date") >= F.col("churned_on"))
    assert late.count() == 0
    assert pays.filter(F.col("plan_id").isin(subscriptions.TRIAL, subscriptions.CHURN)).count() == 0


def test_partitioning_changes_no_result(spark, sf001):
    lines = read_table(spark, sf001, "basket_lines")
    products = read_table(spark, sf001, "product_details")
    assert _rows(retail.segment_totals(lines, products)) == _rows(retail.segment_totals(lines.repartition(7), products))
    txns = read_table(spark, sf001, "customer_transactions")
    assert _rows(ledger.closing_balance(txns)) == _rows(ledger.closing_balance(txns.repartition(5, "txn_date")))
    events = read_table(spark, sf001, "page_events")
    pages = read_table(spark, sf001, "page_hierarchy")
    assert _rows(clickstream.product_funnel(events, pages)) == \
        _rows(clickstream.product_funnel(events.repartition(6), pages))


def test_line_numbering_under_any_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "customer_orders")
    cols = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
    one = delivery.clean_customer_orders(raw)
    many = delivery.clean_customer_orders(raw.repartition(9))
    assert _rows(one.select(*cols)) == _rows(many.select(*cols))
    gaps = many.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("hi"),
                                        F.count_distinct("line_no").alias("d"))
    assert gaps.filter((F.col("n") != F.col("hi")) | (F.col("n") != F.col("d"))).count() == 0
