"""Retail analyses against their reference SQL, on the sf0.01 tables and the odd tables."""

import pytest

from tallyspark.plans import retail as r
from tests.oracle import assert_same, duck

CASES = [
    (r.sales_report_job, r.SALES_REPORT_SQL),
    (r.quantity_sold_job, r.QUANTITY_SOLD_SQL),
    (r.gross_revenue_job, r.GROSS_REVENUE_SQL),
    (r.total_discount_job, r.TOTAL_DISCOUNT_SQL),
    (r.transaction_count_job, r.TRANSACTION_COUNT_SQL),
    (r.products_per_transaction_job, r.PRODUCTS_PER_TRANSACTION_SQL),
    (r.revenue_quartiles_job, r.REVENUE_QUARTILES_SQL),
    (r.average_discount_job, r.AVERAGE_DISCOUNT_SQL),
    (r.member_split_job, r.MEMBER_SPLIT_SQL),
    (r.revenue_by_membership_job, r.REVENUE_BY_MEMBERSHIP_SQL),
    (r.product_penetration_job, r.PRODUCT_PENETRATION_SQL),
    (r.top_products_job, r.TOP_PRODUCTS_SQL),
    (r.segment_totals_job, r.SEGMENT_TOTALS_SQL),
    (r.category_totals_job, r.CATEGORY_TOTALS_SQL),
    (r.segment_best_seller_job, r.SEGMENT_BEST_SELLER_SQL),
    (r.category_best_seller_job, r.CATEGORY_BEST_SELLER_SQL),
    (r.product_revenue_share_job, r.PRODUCT_REVENUE_SHARE_SQL),
    (r.segment_revenue_share_job, r.SEGMENT_REVENUE_SHARE_SQL),
    (r.category_revenue_share_job, r.CATEGORY_REVENUE_SHARE_SQL),
    (r.basket_triples_job, r.BASKET_TRIPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    n = assert_same(job(spark, folder), duck(folder), sql)
    assert n > 0


def test_basket_triples_match_brute_force(spark):
    import itertools
    from tallyspark.plans import retail as r
    # Two 6-product baskets and one 4-product basket.
    names = [f"p{i}" for i in range(8)]
    products = spark.createDataFrame([(n, n) for n in names], "product_id STRING, product_name STRING")
    baskets = {"t1": names[:6], "t2": names[2:8], "t3": names[:4]}
    lines = spark.createDataFrame([(t, p, 1) for t, ps in baskets.items() for p in ps] + [("t1", "p0", 0)],
                                  "txn_id STRING, prod_id STRING, qty INT")
    got = {(x.product_1, x.product_2, x.product_3): x.transactions
           for x in r.basket_triples(lines, products, k=None).collect()}
    want = {}
    for ps in baskets.values():
        for tri in itertools.combinations(sorted(ps), 3):
            want[tri] = want.get(tri, 0) + 1
    assert got == want


def test_basket_triples_tell_products_of_one_name_apart(spark):
    from tallyspark.plans import retail as r
    products = spark.createDataFrame([("a", "Sock"), ("b", "Sock"), ("c", "Hat")], "product_id STRING, product_name STRING")
    lines = spark.createDataFrame([("t", p, 1) for p in "abc"], "txn_id STRING, prod_id STRING, qty INT")
    assert [tuple(x) for x in r.basket_triples(lines, products).collect()] == [(1, "Hat", "Sock", "Sock", 1)]


def test_equally_common_triples_go_by_their_names_first(spark):
    """The id of the first product must not count before the names of the others."""
    from tallyspark.plans import retail as r
    products = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b", "B"), ("c", "C"), ("d", "D")], "product_id STRING, product_name STRING")
    baskets = {"t1": ("a1", "c", "d"), "t2": ("a2", "b", "d")}
    lines = spark.createDataFrame([(t, p, 1) for t, ps in baskets.items() for p in ps], "txn_id STRING, prod_id STRING, qty INT")
    assert [tuple(x) for x in r.basket_triples(lines, products).collect()] == [(1, "A", "B", "D", 1)]


@pytest.mark.parametrize("k", [1, 3, 20, 500])
def test_most_common_triples_of_large_baskets(spark, k):
    """Common and rare products mixed, so that most pairs are too rare for the top."""
    import itertools
    import random
    from collections import Counter
    from tallyspark.plans import retail as r
    pick = random.Random(k)
    names = [f"p{i:02}" for i in range(40)]
    baskets = {f"t{t}": {min(int(pick.expovariate(0.12)), 39) for _ in range(pick.randint(1, 14))} for t in range(60)}
    products = spark.createDataFrame([(n, n) for n in names], "product_id STRING, product_name STRING")
    lines = spark.createDataFrame([(t, names[p], 1) for t, ps in baskets.items() for p in ps], "txn_id STRING, prod_id STRING, qty INT")
    counts = Counter(triple for ps in baskets.values() for triple in itertools.combinations(sorted(names[p] for p in ps), 3))
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
    assert [((x.product_1, x.product_2, x.product_3), x.transactions) for x in r.basket_triples(lines, products, k).orderBy("rank").collect()] == want
