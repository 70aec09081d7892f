"""Menu analyses on small hand-made order lines (repeated exclusions, doubled extras, unknown
topping ids, missing markers)."""

import datetime as dt

import pytest

from tallyspark.plans import delivery as d

T = dt.datetime(2020, 1, 1, 18, 0)


def _lines(spark):
    rows = [
        (1, 101, 1, "4", "1, 5", T),           # extra already in the recipe counts twice
        (2, 102, 2, "null", "", T),            # missing markers: no changes
        (3, 101, 1, "2, 6, 2", "99", T),       # repeated exclusion, topping id not in the catalog
        (3, 101, 1, "2, 6, 2", "99", T),       # identical line, a separate item
    ]
    return spark.createDataFrame(
        rows, "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, extras STRING, "
              "order_time TIMESTAMP_NTZ")


# A made-up menu. Topping 7 is on no recipe, and nobody orders pizza 3.
RECIPES = [(1, "Harbour", "2,3,5"), (2, "Orchard", " 3, 6"), (3, "Plain", "3")]
TOPPINGS = [(1, "Anchovy"), (2, "capers"), (3, "Mozzarella"), (4, "Olive"), (5, "Prawn"), (6, "Walnut"), (7, "Fig")]


@pytest.fixture
def menu(spark):
    return (spark.createDataFrame(RECIPES, "pizza_id BIGINT, pizza_name STRING, toppings STRING"),
            spark.createDataFrame(TOPPINGS, "topping_id BIGINT, topping_name STRING"))


def test_line_labels(spark, menu):
    got = sorted((r.order_id, r.line_no, r.label) for r in d.order_line_labels(d.clean_customer_orders(_lines(spark)), *menu).collect())
    assert got == [(1, 1, "Harbour - Exclude Olive - Extra Anchovy, Prawn"), (2, 1, "Orchard"),
                   (3, 1, "Harbour - Exclude capers, Walnut - Extra topping 99"),
                   (3, 2, "Harbour - Exclude capers, Walnut - Extra topping 99")]


def test_line_ingredients(spark, menu):
    lines = d.clean_customer_orders(_lines(spark))
    got = {r.order_id: r.ingredients for r in d.order_line_ingredients(lines, *menu).collect()}
    assert got == {1: "Harbour: Anchovy, capers, Mozzarella, 2xPrawn", 2: "Orchard: Mozzarella, Walnut",
                   3: "Harbour: Mozzarella, Prawn, topping 99"}


def test_recipes_and_extended_catalog(spark, menu):
    lines = _lines(spark)
    assert sorted(tuple(r) for r in d.recipe_ingredients(lines, *menu).collect()) == [
        (1, "Harbour", "capers, Mozzarella, Prawn", 3), (2, "Orchard", "Mozzarella, Walnut", 1)]
    got = {r.pizza_id: tuple(r)[1:] for r in d.extend_catalog(lines, *menu).collect()}
    assert got[4] == ("Supreme", "Anchovy, capers, Fig, Mozzarella, Olive, Prawn, Walnut", 0)
    assert got[3] == ("Plain", "Mozzarella", 0)


def test_common_ingredients_look_at_every_recipe(menu):
    assert [tuple(r) for r in d.common_ingredients(*menu).collect()] == [(3, "Mozzarella")]


def _couriers(spark):
    # Made-up courier rows: orders 1 and 3 arrive, 2 is cancelled.
    rows = [(1, 5, "2020-01-01 18:12:30", "6 km", "24 mins", ""), (2, 5, None, None, None, "Customer Cancellation"),
            (3, 6, "2020-01-01 18:30:00", "5", "15", None)]
    return d.clean_runner_orders(spark.createDataFrame(
        rows, "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, duration STRING, cancellation STRING"))


def test_ingredient_usage_counts_delivered_items(spark, menu):
    got = {r.topping_id: r.units for r in d.ingredient_usage(d.parse_order_lines(_lines(spark)), _couriers(spark), *menu).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 5: 4, 99: 2}


def test_ratings_and_report(spark):
    ratings = spark.createDataFrame([(1, 4, "warm"), (1, 4, "warm"), (2, 5, None), (3, 9, "?"), (3, None, None)],
                                    "order_id BIGINT, rating INT, comment STRING")
    couriers = _couriers(spark)
    assert [tuple(r) for r in d.order_ratings(ratings, couriers).collect()] == [(1, 4, "warm")]
    assert sorted((r.order_id, r.reason) for r in d.rating_rejects(ratings, couriers).collect()) == [
        (2, "order not delivered"), (3, "rating outside 1-5"), (3, "rating outside 1-5")]
    report = [r.asDict() for r in d.delivery_report(_lines(spark), couriers, ratings).collect()]
    assert len(report) == 1
    assert (report[0]["wait_min"], report[0]["duration_min"], float(report[0]["km_per_hour"]), report[0]["items"]) == (12, 24, 15.0, 1)


def test_largest_delivery(spark):
    assert [tuple(r) for r in d.largest_delivery(_lines(spark), _couriers(spark)).collect()] == [(2, 1)]
    assert [tuple(r) for r in d.largest_delivery(_lines(spark).limit(0), _couriers(spark)).collect()] == [(None, 0)]


def test_weekly_signups(spark):
    day = dt.date
    rows = [(1, day(2021, 3, 1)), (1, day(2021, 3, 1)), (2, day(2021, 3, 7)), (3, day(2021, 3, 8)), (4, None)]
    runners = spark.createDataFrame(rows, "runner_id BIGINT, registration_date DATE")
    assert sorted(tuple(r) for r in d.weekly_signups(runners, day(2021, 3, 1)).collect()) == [
        (0, day(2021, 3, 1), 2), (1, day(2021, 3, 8), 1)]
