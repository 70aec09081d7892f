"""Food delivery: order lines, couriers, recipes and pricing.

Inputs: ``lines`` (customer_orders: ``order_id, customer_id, pizza_id, exclusions, extras,
order_time``; one row per item, identical rows are separate items) and ``runs`` (runner_orders:
raw courier text per order). Both arrive dirty; :func:`clean_runner_orders` and
:func:`clean_customer_orders` type them once, and every report reads their output. An order is
delivered when its cleaned courier row exists and has no cancellation.

The menu (``names``, ``recipes``, ``toppings``) is a small catalog. Per-line ingredient work maps
topping ids to names with higher-order array functions over a one-row catalog map that is
broadcast after a size check, so order lines are never exploded and re-grouped just to look up
names.

Plan shape: reports that need "delivered" semi-join the lines to delivered order ids (a shuffle
on ``order_id``); per-order figures aggregate lines per order first, then join the courier row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import id_list, leading_decimal, leading_integer, missing_as_null, month_start, \
    rounded_ratio, rounded_units, sql_pct, sql_ratio, weekday_name, weekday_sunday_zero
from tallyspark.operators import key_matches, number_within, regex_clean, top_k, value_shapes
from tallyspark.session import output_dir
from tallyspark.sources import read_table, read_text_table, write_table

VEGETARIAN = 2
# Item prices: the vegetarian pizza and every other pizza.
VEGETARIAN_PRICE, STANDARD_PRICE = 10, 12
PICKUP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


# ---------------------------------------------------------------- cleaning

def _runner_fields(runs: DataFrame) -> DataFrame:
    pickup_text = missing_as_null("pickup_time")
    distance_text = missing_as_null("distance")
    duration_text = missing_as_null("duration")
    pickup = F.when(pickup_text.rlike(PICKUP_PATTERN), pickup_text.try_cast("timestamp_ntz"))
    return runs.dropDuplicates(["order_id"]).select(
        "order_id", "runner_id",
        pickup_text.alias("_pickup_text"), distance_text.alias("_distance_text"),
        duration_text.alias("_duration_text"),
        pickup.alias("pickup_time"), leading_decimal(distance_text).alias("distance_km"),
        leading_integer(duration_text).alias("duration_min"),
        missing_as_null("cancellation").alias("cancellation"))


def clean_runner_orders(runs: DataFrame) -> DataFrame:
    """One typed courier row per order: pickup time, distance in km, duration in whole minutes,
    cancellation text and a delivered flag. Exact repeated rows count once."""
    f = _runner_fields(runs)
    return f.select("order_id", "runner_id", "pickup_time", "distance_km", "duration_min", "cancellation",
                    F.col("cancellation").isNull().alias("delivered"))


def runner_order_rejects(runs: DataFrame) -> DataFrame:
    """Values present in the raw courier rows that do not parse: order id, column and text."""
    f = _runner_fields(runs)
    checks = F.array(
        F.struct(F.lit("pickup_time").alias("column"), F.col("_pickup_text").alias("value"),
                 (F.col("_pickup_text").isNotNull() & F.col("pickup_time").isNull()).alias("bad")),
        F.struct(F.lit("distance").alias("column"), F.col("_distance_text").alias("value"),
                 (F.col("_distance_text").isNotNull() & F.col("distance_km").isNull()).alias("bad")),
        F.struct(F.lit("duration").alias("column"), F.col("_duration_text").alias("value"),
                 (F.col("_duration_text").isNotNull() & F.col("duration_min").isNull()).alias("bad")))
    return (f.select("order_id", F.explode(F.filter(checks, lambda c: c["bad"])).alias("r"))
            .select("order_id", "r.column", "r.value"))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exclusions and extras as integer id arrays (empty when missing); every
    row stays. Reports that never address a single line read this, without line numbers."""
    return lines.select("order_id", "customer_id", "pizza_id", id_list("exclusions").alias("exclusions"),
                        id_list("extras").alias("extras"), "order_time")


def clean_customer_orders(lines: DataFrame) -> DataFrame:
    """Order lines with exclusions and extras as integer id arrays (empty when missing) and a
    line number 1..n within each order; identical lines stay separate and are interchangeable."""
    parsed = parse_order_lines(lines)
    order = [F.col(c) for c in ("customer_id", "pizza_id", "order_time", "exclusions", "extras")]
    return number_within(parsed, ["order_id"], order, "line_no").select(
        "order_id", "line_no", "customer_id", "pizza_id", "exclusions", "extras", "order_time")


def write_clean_runner_orders(runs: DataFrame, path: str, rejects_path: str) -> DataFrame:
    write_table(runner_order_rejects(runs), rejects_path)
    return write_table(clean_runner_orders(runs), path)


_RUNS_SQL = """
(SELECT order_id, runner_id,
        CASE WHEN regexp_full_match(p, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') THEN try_cast(p AS TIMESTAMP) END AS pickup_time,
        try_cast(NULLIF(regexp_extract(d, '^([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS distance_km,
        try_cast(NULLIF(regexp_extract(u, '^([0-9]+)', 1), '') AS INT) AS duration_min,
        c AS cancellation, c IS NULL AS delivered
 FROM (SELECT DISTINCT ON (order_id) order_id, runner_id,
              CASE WHEN trim(pickup_time) = '' OR lower(trim(pickup_time)) = 'null' THEN NULL ELSE trim(pickup_time) END AS p,
              CASE WHEN trim(distance) = '' OR lower(trim(distance)) = 'null' THEN NULL ELSE trim(distance) END AS d,
              CASE WHEN trim(duration) = '' OR lower(trim(duration)) = 'null' THEN NULL ELSE trim(duration) END AS u,
              CASE WHEN trim(cancellation) = '' OR lower(trim(cancellation)) = 'null' THEN NULL ELSE trim(cancellation) END AS c
       FROM runner_orders))
"""
CLEAN_RUNNER_ORDERS_SQL = f"SELECT * FROM {_RUNS_SQL}"


def _ids_sql(col: str) -> str:
    return (f"list_filter(list_transform(list_filter(list_transform(string_split(COALESCE(CASE WHEN lower(trim({col})) = 'null' "
            f"THEN NULL ELSE {col} END, ''), ','), lambda t: trim(t)), lambda t: t <> ''), lambda t: try_cast(t AS INT)), "
            f"lambda x: x IS NOT NULL)")


_LINES_SQL = f"""
(SELECT order_id, customer_id, pizza_id, {_ids_sql('exclusions')} AS exclusions, {_ids_sql('extras')} AS extras, order_time
 FROM customer_orders)
"""
CLEAN_CUSTOMER_ORDERS_SQL = f"""
SELECT order_id, CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY customer_id, pizza_id, order_time, exclusions, extras) AS INT) AS line_no,
       customer_id, pizza_id, exclusions, extras, order_time FROM {_LINES_SQL}
"""


# Raw text columns of the two feeds, profiled by ``raw_value_shapes``.
RAW_TEXT_COLUMNS = {"customer_orders": ["exclusions", "extras"],
                    "runner_orders": ["pickup_time", "distance", "duration", "cancellation"]}


def raw_value_shapes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """How the raw text of both feeds is written: per table, column and shape (digit runs as 9,
    letter runs as a), the rows and the smallest example. It shows at a glance which spellings of
    missing values, units and lists the cleaning steps must handle."""
    return (value_shapes(lines, RAW_TEXT_COLUMNS["customer_orders"]).withColumn("table", F.lit("customer_orders"))
            .unionByName(value_shapes(runs, RAW_TEXT_COLUMNS["runner_orders"]).withColumn("table", F.lit("runner_orders")))
            .select("table", "column", "shape", "rows", "example"))


def _shapes_sql(table: str, cols: list[str]) -> str:
    shape = "regexp_replace(regexp_replace(v, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g')"
    cells = " UNION ALL ".join(f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS v FROM {table}" for c in cols)
    return (f"SELECT '{table}' AS \"table\", col AS \"column\", {shape} AS shape, COUNT(*) AS rows, MIN(v) AS example "
            f"FROM ({cells}) GROUP BY col, shape")


RAW_VALUE_SHAPES_SQL = " UNION ALL ".join(_shapes_sql(t, cs) for t, cs in RAW_TEXT_COLUMNS.items())


REGEX_CLEAN_SQL = """
SELECT order_id, runner_id, CAST(pickup_time AS VARCHAR) AS pickup_time,
       regexp_replace(distance, '[^0-9.]', '', 'g') AS distance,
       regexp_replace(duration, '[^0-9.]', '', 'g') AS duration, cancellation
FROM runner_orders
"""

# Pairs of a child and a parent column that joins between the delivery tables rely on.
RELATIONSHIPS = (("customer_orders.order_id", "runner_orders.order_id"),
                 ("customer_orders.pizza_id", "pizza_recipes.pizza_id"),
                 ("runner_orders.runner_id", "runners.runner_id"),
                 ("ratings.order_id", "customer_orders.order_id"))


def _relationship_sql(child: str, parent: str) -> str:
    (c, k), (p, q) = child.split("."), parent.split(".")
    orphan = f"{k} IS NOT NULL AND {k} NOT IN (SELECT {q} FROM {p} WHERE {q} IS NOT NULL)"
    return (f"SELECT '{child}' AS child, '{parent}' AS parent, COUNT(*) AS rows, COUNT(*) - COUNT({k}) AS null_rows, "
            f"COUNT(*) FILTER ({orphan}) AS orphan_rows, COUNT(DISTINCT {k}) FILTER ({orphan}) AS orphan_keys, "
            f"(SELECT COUNT(DISTINCT {q}) FROM {p} WHERE {q} NOT IN (SELECT {k} FROM {c} WHERE {k} IS NOT NULL)) AS unused_keys "
            f"FROM {c}")


RELATIONSHIP_REPORT_SQL = " UNION ALL ".join(_relationship_sql(*r) for r in RELATIONSHIPS)


# ---------------------------------------------------------------- orders and items

def delivered_lines(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    """Order lines of delivered orders (a semi-join; lines keep their multiplicity)."""
    ok = couriers.filter(F.col("delivered")).select("order_id")
    return lines.join(ok, "order_id", "left_semi")


def items_ordered(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("items"))


def unique_orders(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"))


def deliveries_per_courier(couriers: DataFrame) -> DataFrame:
    return (couriers.filter(F.col("delivered")).groupBy("runner_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders")))


def delivered_by_pizza(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    return delivered_lines(lines, couriers).groupBy("pizza_id").agg(F.count(F.lit(1)).alias("items"))


def customer_pizza_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("items"))


def largest_delivery(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    per = delivered_lines(lines, couriers).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    sizes = per.groupBy("n").agg(F.count(F.lit(1)).alias("orders"))
    top = sizes.agg(F.max(F.struct("n", "orders")).alias("top"))
    return top.select(F.col("top.n").alias("max_items"), F.coalesce("top.orders", F.lit(0).cast("long")).alias("orders_with_max"))


def changed_vs_unchanged(clean_lines: DataFrame, couriers: DataFrame) -> DataFrame:
    changed = (F.size("exclusions") > 0) | (F.size("extras") > 0)
    return (delivered_lines(clean_lines, couriers).groupBy("customer_id")
            .agg(F.count_if(changed).alias("changed"), F.count_if(~changed).alias("unchanged")))


def delivered_with_both_changes(clean_lines: DataFrame, couriers: DataFrame) -> DataFrame:
    both = (F.size("exclusions") > 0) & (F.size("extras") > 0)
    return delivered_lines(clean_lines, couriers).agg(F.count_if(both).alias("items"))


def _top_topping(clean_lines: DataFrame, col: str) -> DataFrame:
    ids = clean_lines.select(F.explode(col).alias("topping_id"))
    counts = ids.groupBy("topping_id").agg(F.count(F.lit(1)).alias("times"))
    return top_k(counts, [F.col("times").desc(), F.col("topping_id")], 1).drop("rank")


def top_extra(clean_lines: DataFrame) -> DataFrame:
    return _top_topping(clean_lines, "extras")


def top_exclusion(clean_lines: DataFrame) -> DataFrame:
    return _top_topping(clean_lines, "exclusions")


def hourly_volume(lines: DataFrame, by_date: bool = True) -> DataFrame:
    day = F.to_date("order_time") if by_date else F.lit(None).cast("date")
    return (lines.groupBy(day.alias("order_date"), F.hour("order_time").cast("int").alias("order_hour"))
            .agg(F.count(F.lit(1)).alias("items")))


def weekday_volume(lines: DataFrame) -> DataFrame:
    return (lines.groupBy(weekday_name("order_time").alias("weekday"),
                          weekday_sunday_zero("order_time").alias("weekday_no"))
            .agg(F.count(F.lit(1)).alias("items")))


def _price() -> Column:
    return F.when(F.col("pizza_id") == VEGETARIAN, VEGETARIAN_PRICE).otherwise(STANDARD_PRICE).cast("long")


def delivered_revenue(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    d = delivered_lines(lines, couriers)
    return d.agg(F.coalesce(F.sum(_price()), F.lit(0).cast("long")).alias("revenue"),
                 F.count(F.lit(1)).alias("items"))


def revenue_with_extras(clean_lines: DataFrame, couriers: DataFrame, fee: int = 1) -> DataFrame:
    d = delivered_lines(clean_lines, couriers)
    zero = F.lit(0).cast("long")
    out = d.agg(F.coalesce(F.sum(_price()), zero).alias("_r"),
                F.coalesce(F.sum(F.size("extras")), zero).cast("long").alias("extras_charged"))
    return out.select((F.col("_r") + F.col("extras_charged") * fee).alias("revenue"), "extras_charged")


def net_after_courier_pay(lines: DataFrame, couriers: DataFrame, per_km: str = "0.30") -> DataFrame:
    """Delivered revenue, courier pay (``per_km`` × distance, rounded per order) and the net."""
    revenue = delivered_lines(lines, couriers).agg(
        F.coalesce(F.sum(_price()), F.lit(0).cast("long")).cast("decimal(18,2)").alias("revenue"))
    pay_per_order = F.round(F.lit(per_km).cast("decimal(10,4)") * F.col("distance_km").cast("decimal(18,6)"), 2)
    pay = couriers.filter(F.col("delivered")).agg(
        F.coalesce(F.sum(pay_per_order), F.lit(0)).cast("decimal(18,2)").alias("courier_pay"))
    courier_pay = pay.scalar()
    return revenue.select("revenue", courier_pay.alias("courier_pay"),
                          (F.col("revenue") - courier_pay).cast("decimal(18,2)").alias("net"))


def _order_times(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"),
                                         F.count(F.lit(1)).alias("items"),
                                         F.min("customer_id").alias("customer_id"))


def _wait_minutes() -> Column:
    return F.expr("timestampdiff(MINUTE, order_time, pickup_time)")


def courier_pickup_time(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    """Mean whole minutes from order to pickup per courier, each delivered order once; NULL for
    couriers with no timed delivery."""
    orders = _order_times(lines).select("order_id", "order_time")
    timed = (couriers.filter(F.col("delivered") & F.col("pickup_time").isNotNull())
             .join(orders, "order_id").select("runner_id", _wait_minutes().alias("wait")))
    per = timed.groupBy("runner_id").agg(F.avg("wait").alias("avg_wait_min"), F.count(F.lit(1)).alias("orders"))
    return (couriers.select("runner_id").distinct().join(per, "runner_id", "left")
            .select("runner_id", "avg_wait_min", F.coalesce("orders", F.lit(0).cast("long")).alias("orders")))


def order_prep_time(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    orders = _order_times(lines)
    return (couriers.filter(F.col("delivered") & F.col("pickup_time").isNotNull())
            .join(orders, "order_id")
            .select("order_id", "items", _wait_minutes().cast("long").alias("prep_min")))


def prep_time_by_size(lines: DataFrame, couriers: DataFrame) -> DataFrame:
    return order_prep_time(lines, couriers).groupBy("items").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("prep_min").alias("avg_prep_min"))


def average_distance(lines: DataFrame, couriers: DataFrame, by: str = "customer") -> DataFrame:
    """Mean delivered distance per customer (or per order), each order once, 2 places."""
    done = couriers.filter(F.col("delivered") & F.col("distance_km").isNotNull()).select("order_id", "distance_km")
    if by == "customer":
        owners = lines.select("order_id", "customer_id").distinct()
        keyed = done.join(owners, "order_id")
        key = "customer_id"
    elif by == "order":
        keyed, key = done, "order_id"
    else:
        raise ValueError(f"by must be 'customer' or 'order', not {by!r}")
    km = F.col("distance_km").cast("decimal(18,6)")
    return keyed.groupBy(key).agg(rounded_ratio(F.sum(km), F.count(F.lit(1)), 2, scale=6).alias("avg_distance_km"),
                                  F.count(F.lit(1)).alias("orders"))


def duration_spread(couriers: DataFrame) -> DataFrame:
    d = couriers.filter(F.col("delivered") & F.col("duration_min").isNotNull())
    return d.agg(F.max("duration_min").alias("longest_min"), F.min("duration_min").alias("shortest_min"),
                 (F.max("duration_min") - F.min("duration_min")).alias("spread_min"))


def delivery_speed(couriers: DataFrame) -> DataFrame:
    d = couriers.filter(F.col("delivered") & F.col("distance_km").isNotNull() & (F.col("duration_min") > 0))
    km = F.col("distance_km").cast("decimal(18,6)")
    return d.select("order_id", "runner_id", "distance_km", "duration_min",
                    rounded_ratio(km, F.col("duration_min"), 2, scale=6).alias("km_per_min"),
                    rounded_ratio(km * 60, F.col("duration_min"), 2, scale=6).alias("km_per_hour"))


def courier_success_rate(couriers: DataFrame) -> DataFrame:
    per = couriers.groupBy("runner_id").agg(F.count(F.lit(1)).alias("assigned"),
                                            F.count_if("delivered").alias("delivered"))
    return per.withColumn("success_pct", F.floor(F.col("delivered") * 100 / F.col("assigned")).cast("long"))


_DELIVERED_SQL = f"(SELECT order_id FROM {_RUNS_SQL} WHERE delivered)"
ITEMS_ORDERED_SQL = "SELECT COUNT(*) AS items FROM customer_orders"
UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_id) AS customers FROM customer_orders"
DELIVERIES_PER_COURIER_SQL = f"SELECT runner_id, COUNT(*) AS delivered_orders FROM {_RUNS_SQL} WHERE delivered GROUP BY 1"
DELIVERED_BY_PIZZA_SQL = f"""
SELECT pizza_id, COUNT(*) AS items FROM customer_orders WHERE order_id IN {_DELIVERED_SQL} GROUP BY 1
"""
CUSTOMER_PIZZA_COUNTS_SQL = "SELECT customer_id, pizza_id, COUNT(*) AS items FROM customer_orders GROUP BY 1, 2"
LARGEST_DELIVERY_SQL = f"""
WITH p AS (SELECT order_id, COUNT(*) AS n FROM customer_orders WHERE order_id IN {_DELIVERED_SQL} GROUP BY 1)
SELECT MAX(n) AS max_items, COUNT(*) FILTER (WHERE n = (SELECT MAX(n) FROM p)) AS orders_with_max FROM p
"""
CHANGED_VS_UNCHANGED_SQL = f"""
SELECT customer_id, COUNT(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS changed,
       COUNT(*) FILTER (WHERE NOT (len(exclusions) > 0 OR len(extras) > 0)) AS unchanged
FROM {_LINES_SQL} WHERE order_id IN {_DELIVERED_SQL} GROUP BY 1
"""
DELIVERED_WITH_BOTH_CHANGES_SQL = f"""
SELECT COUNT(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0) AS items FROM {_LINES_SQL}
WHERE order_id IN {_DELIVERED_SQL}
"""


def _top_topping_sql(col: str) -> str:
    return f"""
SELECT CAST(t AS INT) AS topping_id, COUNT(*) AS times FROM (SELECT unnest({col}) AS t FROM {_LINES_SQL})
GROUP BY 1 ORDER BY times DESC, topping_id LIMIT 1
"""


TOP_EXTRA_SQL = _top_topping_sql("extras")
TOP_EXCLUSION_SQL = _top_topping_sql("exclusions")
HOURLY_VOLUME_SQL = """
SELECT CAST(order_time AS DATE) AS order_date, CAST(hour(order_time) AS INT) AS order_hour, COUNT(*) AS items
FROM customer_orders GROUP BY 1, 2
"""
WEEKDAY_VOLUME_SQL = """
SELECT dayname(order_time) AS weekday, CAST(dayofweek(order_time) AS INT) AS weekday_no, COUNT(*) AS items
FROM customer_orders GROUP BY 1, 2
"""
DELIVERED_REVENUE_SQL = f"""
SELECT CAST(COALESCE(SUM(CASE WHEN pizza_id = 2 THEN 10 ELSE 12 END), 0) AS BIGINT) AS revenue, COUNT(*) AS items
FROM customer_orders WHERE order_id IN {_DELIVERED_SQL}
"""
REVENUE_WITH_EXTRAS_SQL = f"""
SELECT CAST(COALESCE(SUM(CASE WHEN pizza_id = 2 THEN 10 ELSE 12 END + len(extras)), 0) AS BIGINT) AS revenue,
       CAST(COALESCE(SUM(len(extras)), 0) AS BIGINT) AS extras_charged
FROM {_LINES_SQL} WHERE order_id IN {_DELIVERED_SQL}
"""
NET_AFTER_COURIER_PAY_SQL = f"""
WITH r AS (SELECT CAST(COALESCE(SUM(CASE WHEN pizza_id = 2 THEN 10 ELSE 12 END), 0) AS DECIMAL(18,2)) AS revenue
           FROM customer_orders WHERE order_id IN {_DELIVERED_SQL}),
p AS (SELECT CAST(COALESCE(SUM(ROUND(0.30 * CAST(distance_km AS DECIMAL(18,6)), 2)), 0) AS DECIMAL(18,2)) AS courier_pay
      FROM {_RUNS_SQL} WHERE delivered)
SELECT revenue, courier_pay, CAST(revenue - courier_pay AS DECIMAL(18,2)) AS net FROM r, p
"""
_ORDERS_SQL = "(SELECT order_id, MIN(order_time) AS order_time, COUNT(*) AS items FROM customer_orders GROUP BY 1)"
_WAIT_SQL = "CAST(floor(epoch(pickup_time - order_time) / 60) AS BIGINT)"
COURIER_PICKUP_TIME_SQL = f"""
WITH t AS (SELECT r.runner_id, {_WAIT_SQL} AS wait FROM {_RUNS_SQL} r JOIN {_ORDERS_SQL} o USING (order_id)
           WHERE r.delivered AND r.pickup_time IS NOT NULL)
SELECT a.runner_id, AVG(t.wait) AS avg_wait_min, COUNT(t.wait) AS orders
FROM (SELECT DISTINCT runner_id FROM {_RUNS_SQL}) a LEFT JOIN t USING (runner_id) GROUP BY 1
"""
ORDER_PREP_TIME_SQL = f"""
SELECT r.order_id, o.items, {_WAIT_SQL} AS prep_min FROM {_RUNS_SQL} r JOIN {_ORDERS_SQL} o USING (order_id)
WHERE r.delivered AND r.pickup_time IS NOT NULL
"""
PREP_TIME_BY_SIZE_SQL = f"SELECT items, COUNT(*) AS orders, AVG(prep_min) AS avg_prep_min FROM ({ORDER_PREP_TIME_SQL}) GROUP BY 1"
AVERAGE_DISTANCE_SQL = f"""
SELECT o.customer_id, {sql_ratio('SUM(CAST(r.distance_km AS DECIMAL(18,6)))', 'COUNT(*)', 2, scale=6)} AS avg_distance_km,
       COUNT(*) AS orders
FROM {_RUNS_SQL} r JOIN (SELECT DISTINCT order_id, customer_id FROM customer_orders) o USING (order_id)
WHERE r.delivered AND r.distance_km IS NOT NULL GROUP BY 1
"""
DURATION_SPREAD_SQL = f"""
SELECT MAX(duration_min) AS longest_min, MIN(duration_min) AS shortest_min, MAX(duration_min) - MIN(duration_min) AS spread_min
FROM {_RUNS_SQL} WHERE delivered AND duration_min IS NOT NULL
"""
DELIVERY_SPEED_SQL = f"""
SELECT order_id, runner_id, distance_km, duration_min,
       {sql_ratio('CAST(distance_km AS DECIMAL(18,6))', 'duration_min', 2, scale=6)} AS km_per_min,
       {sql_ratio('CAST(distance_km AS DECIMAL(18,6)) * 60', 'duration_min', 2, scale=6)} AS km_per_hour
FROM {_RUNS_SQL} WHERE delivered AND distance_km IS NOT NULL AND duration_min > 0
"""
COURIER_SUCCESS_RATE_SQL = f"""
SELECT runner_id, COUNT(*) AS assigned, COUNT(*) FILTER (WHERE delivered) AS delivered,
       CAST(100 * COUNT(*) FILTER (WHERE delivered) // COUNT(*) AS BIGINT) AS success_pct
FROM {_RUNS_SQL} GROUP BY 1
"""


# ---------------------------------------------------------------- menu and ingredients

_NO_IDS = "array<int>"


def pizza_menu(recipes: DataFrame) -> DataFrame:
    """One row per pizza: id, name and standard recipe as an id array."""
    return recipes.select("pizza_id", "pizza_name", F.coalesce(id_list("toppings"), F.array().cast(_NO_IDS)).alias("recipe"))


def _fallback_name(i: Column) -> Column:
    return F.concat(F.lit("topping "), i.cast("string"))


def with_topping_names(df: DataFrame, columns: dict[str, str], toppings: DataFrame) -> DataFrame:
    """Add, for each ``out: ids`` pair in ``columns``, an array of the topping names of the id
    array ``ids`` in the same order (unknown ids read 'topping <id>').

    Orders repeat the same few lists, so each distinct list is named once, and rows look theirs up.
    """
    cat = toppings.select(F.col("topping_id").alias("_tid"), F.col("topping_name").alias("_tname"))
    for out, ids in columns.items():
        lists = df.filter(F.size(ids) > 0).select(F.col(ids).alias("_list")).distinct()
        name = F.struct("_pos", F.coalesce("_tname", _fallback_name(F.col("_tid"))).alias("n"))
        named = (lists.select("_list", F.posexplode("_list").alias("_pos", "_tid")).join(cat, "_tid", "left")
                 .groupBy("_list").agg(F.array_sort(F.collect_list(name)).alias("_named")))
        df = (df.join(named, F.col(ids) == F.col("_list"), "left")
              .withColumn(out, F.coalesce(F.transform("_named", lambda x: x["n"]), F.array().cast("array<string>")))
              .drop("_list", "_named"))
    return df


def _alphabetical(names: Column) -> Column:
    keyed = F.transform(F.array_distinct(names), lambda n: F.struct(F.lower(n).alias("k"), n.alias("n")))
    return F.transform(F.array_sort(keyed), lambda x: x["n"])


def recipe_ingredients(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each ordered pizza's standard ingredient names, alphabetical and joined by ', ', with the
    number of items ordered."""
    ordered = lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("items"))
    menu = ordered.join(pizza_menu(recipes), "pizza_id", "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast(_NO_IDS)))
    named = with_topping_names(menu, {"_names": "recipe"}, toppings)
    return named.select("pizza_id", "pizza_name", F.array_join(_alphabetical(F.col("_names")), ", ").alias("ingredients"),
                        "items")


def common_ingredients(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Toppings that every standard recipe has, ordered or not (relational division: as many
    recipes hold the topping as there are)."""
    parts = recipes.select("pizza_id", F.explode(F.array_distinct(id_list("toppings"))).alias("topping_id"))
    total = recipes.agg(F.count_distinct("pizza_id")).scalar()
    per = parts.groupBy("topping_id").agg(F.count_distinct("pizza_id").alias("_in"))
    return (per.filter(F.col("_in") == total)
            .join(toppings, "topping_id", "left").select("topping_id", "topping_name"))


def _with_menu(clean_lines: DataFrame, recipes: DataFrame) -> DataFrame:
    return clean_lines.join(pizza_menu(recipes), "pizza_id", "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast(_NO_IDS))).withColumn(
        "pizza_name", F.coalesce("pizza_name", F.concat(F.lit("pizza "), F.col("pizza_id").cast("string"))))


def order_line_labels(clean_lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """'Name - Exclude a, b - Extra c, d' per order line; the parts appear only when non-empty
    and list each topping once, in written order."""
    lines = _with_menu(clean_lines, recipes).withColumn("_x", F.array_distinct("exclusions")) \
        .withColumn("_e", F.array_distinct("extras"))
    named = with_topping_names(lines, {"_xn": "_x", "_en": "_e"}, toppings)
    label = F.concat_ws(
        " - ", F.col("pizza_name"),
        F.when(F.size("_x") > 0, F.concat(F.lit("Exclude "), F.array_join("_xn", ", "))),
        F.when(F.size("_e") > 0, F.concat(F.lit("Extra "), F.array_join("_en", ", "))))
    return named.select("order_id", "line_no", "customer_id", "pizza_id", label.alias("label"))


def _line_ingredient_ids() -> Column:
    """Recipe minus exclusions plus extras (an extra already in the recipe appears twice)."""
    return F.concat(F.array_except(F.col("recipe"), F.col("exclusions")), F.col("extras"))


def order_line_ingredients(clean_lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each line's ingredients: recipe minus exclusions plus extras, alphabetical, an ingredient
    present twice shown as '2xName'. Counted per line with array functions, no explode."""
    lines = _with_menu(clean_lines, recipes).withColumn("_ids", _line_ingredient_ids())
    lines = lines.withColumn("_u", F.array_distinct("_ids")).withColumn(
        "_c", F.transform("_u", lambda i: F.size(F.filter(F.col("_ids"), lambda j: j == i))))
    named = with_topping_names(lines, {"_n": "_u"}, toppings)
    pairs = F.transform(F.arrays_zip(F.col("_n").alias("n"), F.col("_c").alias("c")),
                        lambda z: F.struct(F.lower(z["n"]).alias("k"), z["n"].alias("n"), z["c"].alias("c")))
    text = F.transform(F.array_sort(pairs),
                       lambda x: F.when(x["c"] > 1, F.concat(x["c"].cast("string"), F.lit("x"), x["n"])).otherwise(x["n"]))
    return named.select("order_id", "line_no", "pizza_id",
                        F.concat_ws(": ", F.col("pizza_name"), F.array_join(text, ", ")).alias("ingredients"))


def ingredient_usage(clean_lines: DataFrame, couriers: DataFrame, recipes: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """Total units of each ingredient in delivered items (recipe minus exclusions plus extras)."""
    d = _with_menu(delivered_lines(clean_lines, couriers), recipes)
    used = d.select(F.explode(_line_ingredient_ids()).alias("topping_id"))
    per = used.groupBy("topping_id").agg(F.count(F.lit(1)).alias("units"))
    return per.join(toppings, "topping_id", "left").select("topping_id", "topping_name", "units")


def extend_catalog(lines: DataFrame, recipes: DataFrame, toppings: DataFrame,
                   new_name: str = "Supreme") -> DataFrame:
    """Add a pizza whose recipe is every topping and list the menu: id, name, ingredient names
    and items ordered so far (0 for the new pizza)."""
    every = toppings.agg(F.array_join(F.array_sort(F.collect_list("topping_id")).cast("array<string>"), ", ")).scalar()
    new = recipes.agg((F.max("pizza_id") + 1).alias("pizza_id"), F.lit(new_name).alias("pizza_name"), every.alias("toppings"))
    all_recipes = recipes.select("pizza_id", "pizza_name", "toppings").unionByName(new)
    counts = lines.groupBy("pizza_id").agg(F.count(F.lit(1)).alias("items"))
    menu = pizza_menu(all_recipes).join(counts, "pizza_id", "left")
    named = with_topping_names(menu, {"_names": "recipe"}, toppings)
    return named.select("pizza_id", "pizza_name", F.array_join(_alphabetical(F.col("_names")), ", ").alias("ingredients"),
                        F.coalesce("items", F.lit(0).cast("long")).alias("items"))


# ---------------------------------------------------------------- couriers and ratings

def weekly_signups(runners: DataFrame, origin: dt.date) -> DataFrame:
    """Couriers signing up per 7-day period counted from ``origin``. A courier counts once, and one
    without a sign-up date not at all."""
    week = F.floor(F.datediff("registration_date", F.lit(origin)) / 7).cast("int")
    return (runners.where("registration_date is not null").distinct().groupBy(week.alias("week")).agg(F.count(F.lit(1)).alias("runners"))
            .select("week", F.date_add(F.lit(origin), F.col("week") * 7).alias("week_start"), "runners"))


def order_ratings(ratings: DataFrame, couriers: DataFrame) -> DataFrame:
    """Valid ratings (1 to 5) of delivered orders, one per order."""
    ok = couriers.filter(F.col("delivered")).select("order_id")
    return (ratings.filter(F.col("rating").between(1, 5)).dropDuplicates(["order_id"])
            .join(ok, "order_id", "left_semi").select("order_id", F.col("rating").cast("int").alias("rating"), "comment"))


def rating_rejects(ratings: DataFrame, couriers: DataFrame) -> DataFrame:
    ok = couriers.filter(F.col("delivered")).select("order_id", F.lit(True).alias("_ok"))
    r = ratings.join(ok, "order_id", "left")
    return r.filter(~F.col("rating").between(1, 5) | F.col("rating").isNull() | F.col("_ok").isNull()).select(
        "order_id", "rating", F.when(F.col("_ok").isNull(), "order not delivered").otherwise("rating outside 1-5").alias("reason"))


def write_order_ratings(ratings: DataFrame, couriers: DataFrame, path: str, rejects_path: str) -> DataFrame:
    write_table(rating_rejects(ratings, couriers), rejects_path)
    return write_table(order_ratings(ratings, couriers), path)


def delivery_report(lines: DataFrame, couriers: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rated delivery: customer, order, courier, rating, order and pickup times, whole
    minutes to pickup, duration, average km/h and item count."""
    orders = _order_times(lines)
    rated = order_ratings(ratings, couriers)
    km = F.col("distance_km").cast("decimal(18,6)")
    return (rated.join(couriers, "order_id").join(orders, "order_id")
            .select("customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
                    _wait_minutes().cast("long").alias("wait_min"), "duration_min",
                    F.when(F.col("duration_min") > 0, rounded_ratio(km * 60, F.col("duration_min"), 2, scale=6)).alias("km_per_hour"),
                    "items"))


# ---------------------------------------------------------------- jobs over a table folder

def _raw_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_text_table(spark, source_dir, "runner_orders",
                           ["pickup_time", "distance", "duration", "cancellation"])


def couriers_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_runner_orders(_raw_runs(spark, source_dir))


def lines_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "customer_orders")


def clean_lines_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_customer_orders(lines_from(spark, source_dir))


def parsed_lines_from(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_order_lines(lines_from(spark, source_dir))


def clean_runner_orders_job(spark, source_dir, target: str | None = None):
    """Clean the raw courier rows; store the table and the rejected values (replacing earlier runs)."""
    base = target or output_dir(spark, "runner_orders")
    return write_clean_runner_orders(_raw_runs(spark, source_dir), base + "/clean", base + "/rejects")


def clean_customer_orders_job(spark, source_dir, target: str | None = None):
    """Clean the order lines and store them (replacing an earlier run)."""
    return write_table(clean_lines_from(spark, source_dir), target or output_dir(spark, "customer_orders"))


def raw_value_shapes_job(spark, source_dir):
    return raw_value_shapes(lines_from(spark, source_dir), _raw_runs(spark, source_dir))


def regex_clean_job(spark, source_dir, columns=("distance", "duration"), pattern: str = "[^0-9.]",
                    replacement: str = ""):
    """The raw courier table with every match of ``pattern`` replaced: by default, units are taken off."""
    return regex_clean(_raw_runs(spark, source_dir), list(columns), pattern, replacement)


def relationship_report_job(spark, source_dir, relationships=RELATIONSHIPS):
    """How well the keys of each (child, parent) pair of ``table.column`` names match, one row a pair."""
    def report(child: str, parent: str) -> DataFrame:
        keys = [read_table(spark, source_dir, table).select(column)
                for table, column in (child.split("."), parent.split("."))]
        return key_matches(*keys).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*")
    return reduce(DataFrame.unionByName, [report(*pair) for pair in relationships])


def items_ordered_job(spark, source_dir):
    return items_ordered(lines_from(spark, source_dir))


def unique_orders_job(spark, source_dir):
    return unique_orders(lines_from(spark, source_dir))


def deliveries_per_courier_job(spark, source_dir):
    return deliveries_per_courier(couriers_from(spark, source_dir))


def delivered_by_pizza_job(spark, source_dir):
    return delivered_by_pizza(lines_from(spark, source_dir), couriers_from(spark, source_dir))


def customer_pizza_counts_job(spark, source_dir):
    return customer_pizza_counts(lines_from(spark, source_dir))


def largest_delivery_job(spark, source_dir):
    return largest_delivery(lines_from(spark, source_dir), couriers_from(spark, source_dir))


def changed_vs_unchanged_job(spark, source_dir):
    return changed_vs_unchanged(parsed_lines_from(spark, source_dir), couriers_from(spark, source_dir))


def delivered_with_both_changes_job(spark, source_dir):
    return delivered_with_both_changes(parsed_lines_from(spark, source_dir), couriers_from(spark, source_dir))


def top_extra_job(spark, source_dir):
    return top_extra(parsed_lines_from(spark, source_dir))


def top_exclusion_job(spark, source_dir):
    return top_exclusion(parsed_lines_from(spark, source_dir))


def hourly_volume_job(spark, source_dir):
    return hourly_volume(lines_from(spark, source_dir))


def weekday_volume_job(spark, source_dir):
    return weekday_volume(lines_from(spark, source_dir))


def delivered_revenue_job(spark, source_dir):
    return delivered_revenue(lines_from(spark, source_dir), couriers_from(spark, source_dir))


def revenue_with_extras_job(spark, source_dir):
    return revenue_with_extras(parsed_lines_from(spark, source_dir), couriers_from(spark, source_dir))


def net_after_courier_pay_job(spark, source_dir):
    return net_after_courier_pay(lines_from(spark, source_dir), couriers_from(spark, source_dir))


def courier_pickup_time_job(spark, source_dir):
    return courier_pickup_time(lines_from(spark, source_dir), couriers_from(spark, source_dir))


def order_prep_time_job(spark, source_dir):
    return order_prep_time(lines_from(spark, source_dir), couriers_from(spark, source_dir))


def prep_time_by_size_job(spark, source_dir):
    return prep_time_by_size(lines_from(spark, source_dir), couriers_from(spark, source_dir))


def average_distance_job(spark, source_dir):
    return average_distance(lines_from(spark, source_dir), couriers_from(spark, source_dir))


def duration_spread_job(spark, source_dir):
    return duration_spread(couriers_from(spark, source_dir))


def delivery_speed_job(spark, source_dir):
    return delivery_speed(couriers_from(spark, source_dir))


def courier_success_rate_job(spark, source_dir):
    return courier_success_rate(couriers_from(spark, source_dir))


def _recipes(spark, source_dir):
    return read_table(spark, source_dir, "pizza_recipes")


def _toppings(spark, source_dir):
    return read_table(spark, source_dir, "pizza_toppings")


def _ratings(spark, source_dir):
    return read_table(spark, source_dir, "ratings")


def common_ingredients_job(spark, source_dir):
    return common_ingredients(_recipes(spark, source_dir), _toppings(spark, source_dir))


def recipe_ingredients_job(spark, source_dir):
    return recipe_ingredients(lines_from(spark, source_dir), _recipes(spark, source_dir), _toppings(spark, source_dir))


def order_line_labels_job(spark, source_dir):
    return order_line_labels(clean_lines_from(spark, source_dir), _recipes(spark, source_dir), _toppings(spark, source_dir))


def order_line_ingredients_job(spark, source_dir):
    return order_line_ingredients(clean_lines_from(spark, source_dir), _recipes(spark, source_dir), _toppings(spark, source_dir))


def ingredient_usage_job(spark, source_dir):
    return ingredient_usage(parsed_lines_from(spark, source_dir), couriers_from(spark, source_dir),
                            _recipes(spark, source_dir), _toppings(spark, source_dir))


def extend_catalog_job(spark, source_dir):
    return extend_catalog(lines_from(spark, source_dir), _recipes(spark, source_dir), _toppings(spark, source_dir))


def order_ratings_job(spark, source_dir, target: str | None = None):
    """Store the valid ratings of delivered orders, and beside them the rejected ones with the reason."""
    base = target or output_dir(spark, "order_ratings")
    return write_order_ratings(_ratings(spark, source_dir), couriers_from(spark, source_dir), base + "/ratings", base + "/rejects")


def delivery_report_job(spark, source_dir):
    return delivery_report(lines_from(spark, source_dir), couriers_from(spark, source_dir), _ratings(spark, source_dir))


def weekly_signups_job(spark, source_dir, origin: dt.date = dt.date(2019, 7, 1)):
    return weekly_signups(read_table(spark, source_dir, "runners"), origin)
