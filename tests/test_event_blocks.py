"""Repeated events count once, and removing them takes a row per block of a visit, not one per event."""

import pytest

from tallyspark.plans import clickstream as c


@pytest.fixture(scope="module")
def events(spark):
    """Made up for the test: a long visit that buys and a short one that doesn't, every event logged twice."""
    long = [("a", n, 1 + n % 3, 2 if n % 5 == 0 else 1) for n in range(-20, 300)] + [("a", 300, 9, 3)]
    short = [("b", 1, 1, 1), ("b", 2, 1, 2), ("b", 3, 2, 1)]
    return spark.createDataFrame((long + short) * 2, "visit_id string, sequence_number int, page_id int, event_type int").repartition(5)


@pytest.fixture(scope="module")
def funnel(spark, events):
    pages = spark.createDataFrame([(1, "One", 11, "x"), (2, "Two", 12, "x"), (3, "Three", 13, "y"), (4, "Four", 14, "y"), (9, "Paid", None, None)],
                                  "page_id int, page_name string, product_id int, product_category string")
    return c.product_funnel(events, pages)


def test_a_block_of_a_visit_takes_one_row(events):
    blocks = c.event_blocks(events)
    assert blocks.count() == 2 + 19 + 1
    got = sorted(tuple(r) for r in c.page_and_type(blocks, "visit_id").collect())
    assert got == sorted(tuple(r) for r in events.distinct().select("visit_id", "page_id", "event_type").collect())


def test_product_funnel(funnel):
    assert sorted(tuple(r)[:1] + tuple(r)[3:] for r in funnel.collect()) == [
        (11, 86, 22, 21, 1), (12, 86, 22, 22, 0), (13, 86, 21, 21, 0), (14, 0, 0, 0, 0)]


def test_category_funnel(funnel):
    assert sorted(tuple(r) for r in c.category_funnel(funnel).collect()) == [("x", 172, 44, 43, 1), ("y", 86, 21, 21, 0)]


def test_funnel_conversion(funnel):
    assert tuple(c.funnel_conversion(funnel).first()) == (25.19, 98.48)


def test_funnel_leaders(funnel):
    assert {r.metric: r.product_id for r in c.funnel_leaders(funnel).collect()} == {
        "views": 11, "cart_adds": 11, "purchased": 12, "abandon_ratio": 11, "view_to_purchase_pct": 12}


def test_top_purchased_products(funnel):
    assert [(r.product_id, r.purchased) for r in c.top_purchased_products(funnel).orderBy("rank").collect()] == [(12, 22), (11, 21), (13, 21)]
