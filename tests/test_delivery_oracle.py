"""Delivery analyses against their reference SQL."""

import pytest

from tallyspark.plans import delivery as d
from tests.oracle import assert_same, duck

CASES = [
    (d.relationship_report_job, d.RELATIONSHIP_REPORT_SQL),
    (d.regex_clean_job, d.REGEX_CLEAN_SQL),
    (d.clean_runner_orders_job, d.CLEAN_RUNNER_ORDERS_SQL),
    (d.raw_value_shapes_job, d.RAW_VALUE_SHAPES_SQL),
    (d.items_ordered_job, d.ITEMS_ORDERED_SQL),
    (d.unique_orders_job, d.UNIQUE_ORDERS_SQL),
    (d.deliveries_per_courier_job, d.DELIVERIES_PER_COURIER_SQL),
    (d.delivered_by_pizza_job, d.DELIVERED_BY_PIZZA_SQL),
    (d.customer_pizza_counts_job, d.CUSTOMER_PIZZA_COUNTS_SQL),
    (d.largest_delivery_job, d.LARGEST_DELIVERY_SQL),
    (d.changed_vs_unchanged_job, d.CHANGED_VS_UNCHANGED_SQL),
    (d.delivered_with_both_changes_job, d.DELIVERED_WITH_BOTH_CHANGES_SQL),
    (d.top_extra_job, d.TOP_EXTRA_SQL),
    (d.top_exclusion_job, d.TOP_EXCLUSION_SQL),
    (d.hourly_volume_job, d.HOURLY_VOLUME_SQL),
    (d.weekday_volume_job, d.WEEKDAY_VOLUME_SQL),
    (d.delivered_revenue_job, d.DELIVERED_REVENUE_SQL),
    (d.revenue_with_extras_job, d.REVENUE_WITH_EXTRAS_SQL),
    (d.net_after_courier_pay_job, d.NET_AFTER_COURIER_PAY_SQL),
    (d.courier_pickup_time_job, d.COURIER_PICKUP_TIME_SQL),
    (d.order_prep_time_job, d.ORDER_PREP_TIME_SQL),
    (d.prep_time_by_size_job, d.PREP_TIME_BY_SIZE_SQL),
    (d.average_distance_job, d.AVERAGE_DISTANCE_SQL),
    (d.duration_spread_job, d.DURATION_SPREAD_SQL),
    (d.delivery_speed_job, d.DELIVERY_SPEED_SQL),
    (d.courier_success_rate_job, d.COURIER_SUCCESS_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_clean_customer_orders_keeps_lines_and_numbers_them(spark, request, which):
    folder = request.getfixturevalue(which)
    got = d.clean_customer_orders_job(spark, folder)
    rest = got.drop("line_no")
    assert_same(rest, duck(folder), f"SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time FROM {d._LINES_SQL}")
    bad = got.groupBy("order_id").agg({"line_no": "max", "*": "count"}).toDF("order_id", "mx", "n").filter("mx <> n")
    assert bad.count() == 0
    assert got.groupBy("order_id", "line_no").count().filter("count > 1").count() == 0
