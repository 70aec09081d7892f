"""Clickstream: visits, funnels and campaigns from a site event log.

Inputs: ``events`` (``visit_id, cookie_id, page_id, event_type, sequence_number, event_time``),
``users`` (``user_id, cookie_id, start_date``; one user per cookie), ``pages`` (the page
hierarchy with product ids and categories) and ``campaigns`` (``campaign_id, campaign_name,
start_date, end_date``).

Event types: 1 page view, 2 add to cart, 3 purchase, 4 ad impression, 5 ad click. Rows repeated on
(visit, sequence number) are one event; counts use :func:`event_blocks` or :func:`distinct_events`, while
per-visit flags (which repeats cannot change) read the raw log and skip that shuffle.

Plan shape: the visit table and the funnels are one aggregation per visit, with a map-side partial
step, so a crawler cookie making a large share of all rows costs one partial row per visit and
task. Ordered cart lists are collected per visit, bounded by that visit's cart adds. Page and
campaign lookups are joined after aggregation or broadcast after Spark's size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import month_start, pct, rounded_ratio, sql_pct, sql_ratio
from tallyspark.operators import interval_label, top_k
from tallyspark.session import output_dir
from tallyspark.sources import read_table, write_table

PAGE_VIEW, CART_ADD, PURCHASE, IMPRESSION, CLICK = 1, 2, 3, 4, 5
# Display names of the event codes.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
CHECKOUT_PAGE = 12
VISIT_COLUMNS = ["visit_id", "user_id", "visit_start_time", "page_views", "cart_adds", "purchase",
                 "campaign_name", "impressions", "clicks", "cart_products"]


# Sequence numbers that share a row in event_blocks; a power of two.
BLOCK_EVENTS = 16


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per (visit_id, sequence_number) with ``columns``; repeats are copies of one event.

    Filter ``events`` first: what is left after that, and these columns only, go through the shuffle.
    """
    return events.select("visit_id", "sequence_number", *columns).distinct()


def event_blocks(events: DataFrame) -> DataFrame:
    """(visit_id, events): page and type of each event once, those of neighbouring sequence numbers in one array.

    A task that removes repeats keeps one row per block of a visit in memory, not one per event, and a very
    long visit is still spread over tasks. :func:`page_and_type` reads the array's values.
    """
    number = F.col("sequence_number")
    event = F.shiftleft(F.col("page_id").cast("long"), 32).bitwiseOR(
        F.col("event_type").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    slots = [F.max(F.when(number.bitwiseAND(F.lit(BLOCK_EVENTS - 1)) == i, event)).alias(f"_{i}") for i in range(BLOCK_EVENTS)]
    blocks = events.groupBy("visit_id", F.floor(number / BLOCK_EVENTS).alias("_block")).agg(*slots)
    return blocks.select("visit_id", F.array_compact(F.array(*[f"_{i}" for i in range(BLOCK_EVENTS)])).alias("events"))


def page_and_type(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row per event of ``blocks`` with ``page_id``, ``event_type`` and ``columns``."""
    each = blocks.select(*columns, F.explode("events").alias("_event"))
    return each.select(*columns, F.shiftright("_event", 32).cast("int").alias("page_id"),
                       F.shiftright(F.shiftleft("_event", 32), 32).cast("int").alias("event_type"))


def _is(t: int):
    return F.col("event_type") == t


# ---------------------------------------------------------------- users and visits

def user_count(users: DataFrame) -> DataFrame:
    return users.agg(F.count_distinct("user_id").alias("users"))


def cookies_per_user(users: DataFrame) -> DataFrame:
    per = users.groupBy("user_id").agg(F.count_distinct("cookie_id").alias("n"))
    return per.agg(rounded_ratio(F.sum("n"), F.count(F.lit(1)), 0).cast("long").alias("avg_cookies"),
                   F.avg("n").alias("avg_cookies_exact"))


def monthly_visits(events: DataFrame) -> DataFrame:
    first = events.groupBy("visit_id").agg(F.min("event_time").alias("t"))
    return first.groupBy(month_start("t").alias("month")).agg(F.count(F.lit(1)).alias("visits"))


def events_by_type(events: DataFrame) -> DataFrame:
    names = F.create_map(*[x for k, v in EVENT_NAMES.items() for x in (F.lit(k), F.lit(v))])
    per = page_and_type(event_blocks(events)).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    return per.select("event_type", names[F.col("event_type")].alias("event_name"), "events")


def purchase_visit_rate(events: DataFrame) -> DataFrame:
    per = events.groupBy("visit_id").agg(F.bool_or(_is(PURCHASE)).alias("p"))
    out = per.agg(F.count(F.lit(1)).alias("visits"), F.count_if("p").alias("purchase_visits"))
    return out.select("visits", "purchase_visits", pct("purchase_visits", "visits", 0).cast("long").alias("pct"))


def checkout_abandon_rate(events: DataFrame, checkout_page: int = CHECKOUT_PAGE) -> DataFrame:
    per = events.groupBy("visit_id").agg(
        F.bool_or(_is(PAGE_VIEW) & (F.col("page_id") == checkout_page)).alias("c"),
        F.bool_or(_is(PURCHASE)).alias("p"))
    out = per.agg(F.count_if(F.col("c") & ~F.col("p")).alias("abandoned"), F.count(F.lit(1)).alias("_all"))
    return out.select("abandoned", pct("abandoned", "_all").alias("pct"))


def approx_daily_visitors(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct cookies and visits per day from mergeable HyperLogLog sketches.

    Each task builds one compact sketch per day and the sketches merge after the shuffle, so
    memory per day is fixed (2^lg_config_k registers) however many events or cookies it has. With
    ``lg_config_k=14`` the relative standard error is about 0.8%, so estimates stay well within
    5% of the exact counts.
    """
    return events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cookie_id", lg_config_k)).cast("long").alias("cookies"),
        F.hll_sketch_estimate(F.hll_sketch_agg("visit_id", lg_config_k)).cast("long").alias("visits"))


def event_duplicates(events: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows repeated exactly in the event log, with their number of occurrences."""
    from tallyspark.operators import duplicate_report
    return duplicate_report(events, cols or list(events.columns))


USER_COUNT_SQL = "SELECT COUNT(DISTINCT user_id) AS users FROM users"
COOKIES_PER_USER_SQL = f"""
WITH p AS (SELECT user_id, COUNT(DISTINCT cookie_id) AS n FROM users GROUP BY 1)
SELECT CAST({sql_ratio('SUM(n)', 'COUNT(*)', 0)} AS BIGINT) AS avg_cookies, AVG(n) AS avg_cookies_exact FROM p
"""
MONTHLY_VISITS_SQL = """
SELECT date_trunc('month', t)::DATE AS month, COUNT(*) AS visits
FROM (SELECT visit_id, MIN(event_time) AS t FROM page_events GROUP BY 1) GROUP BY 1
"""
_EVENTS_SQL = "(SELECT DISTINCT ON (visit_id, sequence_number) * FROM page_events)"
EVENTS_BY_TYPE_SQL = f"""
SELECT event_type, CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase'
       WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name, COUNT(*) AS events
FROM {_EVENTS_SQL} GROUP BY 1
"""
PURCHASE_VISIT_RATE_SQL = f"""
WITH v AS (SELECT visit_id, BOOL_OR(event_type = 3) AS p FROM page_events GROUP BY 1)
SELECT COUNT(*) AS visits, COUNT(*) FILTER (WHERE p) AS purchase_visits,
       CAST({sql_pct('COUNT(*) FILTER (WHERE p)', 'COUNT(*)', 0)} AS BIGINT) AS pct FROM v
"""
CHECKOUT_ABANDON_RATE_SQL = f"""
WITH v AS (SELECT visit_id, BOOL_OR(event_type = 1 AND page_id = 12) AS c, BOOL_OR(event_type = 3) AS p
           FROM page_events GROUP BY 1)
SELECT COUNT(*) FILTER (WHERE c AND NOT p) AS abandoned, {sql_pct('COUNT(*) FILTER (WHERE c AND NOT p)', 'COUNT(*)')} AS pct FROM v
"""
DUPLICATE_REPORT_SQL = """
SELECT visit_id, cookie_id, page_id, event_type, sequence_number, event_time, COUNT(*) AS copies
FROM page_events GROUP BY ALL HAVING COUNT(*) > 1
"""


# ---------------------------------------------------------------- pages and funnels

def _page_counts(events: DataFrame) -> DataFrame:
    ev = page_and_type(event_blocks(events.filter(F.col("event_type").isin(PAGE_VIEW, CART_ADD))))
    return ev.groupBy("page_id").agg(F.count_if(_is(PAGE_VIEW)).alias("views"),
                                     F.count_if(_is(CART_ADD)).alias("cart_adds"))


def top_pages(events: DataFrame, pages: DataFrame, k: int | None = 3, types=(PAGE_VIEW,)) -> DataFrame:
    per = (page_and_type(event_blocks(events.filter(F.col("event_type").isin(list(types)))))
           .groupBy("page_id").agg(F.count(F.lit(1)).alias("views")))
    named = per.join(pages.select("page_id", "page_name"), "page_id", "left").select("page_id", "page_name", "views")
    return top_k(named, [F.col("views").desc(), F.col("page_id")], k)


def category_engagement(events: DataFrame, pages: DataFrame) -> DataFrame:
    per = _page_counts(events).join(pages.select("page_id", "product_category"), "page_id", "left")
    return per.groupBy("product_category").agg(F.sum("views").cast("long").alias("views"),
                                               F.sum("cart_adds").cast("long").alias("cart_adds"))


def product_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per product page: views, cart adds, and cart adds bought (their visit has a purchase) or
    abandoned. Products nobody saw get zeros."""
    buyers = events.filter(_is(PURCHASE)).select("visit_id").distinct().withColumn("_bought", F.lit(True))
    # A join, unlike a window, lets Spark split the blocks of a very long visit over tasks.
    blocks = event_blocks(events.filter(F.col("event_type").isin(PAGE_VIEW, CART_ADD))).join(buyers, "visit_id", "left")
    bought = F.col("_bought").isNotNull()
    counts = page_and_type(blocks, "_bought").groupBy("page_id").agg(
        F.count_if(_is(PAGE_VIEW)).alias("views"), F.count_if(_is(CART_ADD)).alias("cart_adds"),
        F.count_if(_is(CART_ADD) & bought).alias("purchased"), F.count_if(_is(CART_ADD) & ~bought).alias("abandoned"))
    zero = F.lit(0).cast("long")
    products = pages.filter(F.col("product_id").isNotNull()).select("page_id", "product_id", "page_name", "product_category")
    return (products.join(counts, "page_id", "left")
            .select("product_id", "page_name", "product_category",
                    *[F.coalesce(c, zero).alias(c) for c in ["views", "cart_adds", "purchased", "abandoned"]]))


def category_funnel(funnel: DataFrame) -> DataFrame:
    return funnel.groupBy("product_category").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["views", "cart_adds", "purchased", "abandoned"]])


def top_purchased_products(funnel: DataFrame, k: int | None = 3) -> DataFrame:
    return top_k(funnel.select("product_id", "page_name", "purchased"),
                 [F.col("purchased").desc(), F.col("product_id")], k)


def funnel_leaders(funnel: DataFrame) -> DataFrame:
    """For each funnel metric, the product with the highest value (ties by product id)."""
    d = F.col("views").cast("double")
    metrics = F.array(
        F.struct(F.lit("views").alias("metric"), F.col("views").cast("double").alias("value")),
        F.struct(F.lit("cart_adds").alias("metric"), F.col("cart_adds").cast("double").alias("value")),
        F.struct(F.lit("purchased").alias("metric"), F.col("purchased").cast("double").alias("value")),
        F.struct(F.lit("abandon_ratio").alias("metric"),
                 F.when(F.col("cart_adds") > 0, F.col("abandoned") / F.col("cart_adds")).alias("value")),
        F.struct(F.lit("view_to_purchase_pct").alias("metric"),
                 F.when(F.col("views") > 0, F.col("purchased") * 100.0 / d).alias("value")))
    long = (funnel.select("product_id", "page_name", F.explode(metrics).alias("m"))
            .select("m.metric", "product_id", "page_name", "m.value").filter(F.col("value").isNotNull()))
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("product_id"))
    return long.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    v2c = F.when(F.col("views") > 0, F.col("cart_adds") * 100.0 / F.col("views"))
    c2p = F.when(F.col("cart_adds") > 0, F.col("purchased") * 100.0 / F.col("cart_adds"))
    return funnel.agg(F.round(F.avg(v2c), 2).alias("view_to_cart_pct"),
                      F.round(F.avg(c2p), 2).alias("cart_to_purchase_pct"))


TOP_PAGES_SQL = f"""
WITH c AS (SELECT page_id, COUNT(*) AS views FROM {_EVENTS_SQL} WHERE event_type = 1 GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, page_id) AS INT) AS rank, c.page_id, h.page_name, views
FROM c LEFT JOIN page_hierarchy h USING (page_id) ORDER BY views DESC, c.page_id LIMIT 3
"""
CATEGORY_ENGAGEMENT_SQL = f"""
SELECT h.product_category, COUNT(*) FILTER (WHERE e.event_type = 1) AS views, COUNT(*) FILTER (WHERE e.event_type = 2) AS cart_adds
FROM {_EVENTS_SQL} e LEFT JOIN page_hierarchy h USING (page_id) GROUP BY 1
"""
PRODUCT_FUNNEL_SQL = f"""
WITH e AS {_EVENTS_SQL},
v AS (SELECT visit_id, BOOL_OR(event_type = 3) AS bought FROM e GROUP BY 1),
c AS (SELECT page_id, COUNT(*) FILTER (WHERE event_type = 1) AS views, COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds FROM e GROUP BY 1),
o AS (SELECT e.page_id, COUNT(*) FILTER (WHERE v.bought) AS purchased, COUNT(*) FILTER (WHERE NOT v.bought) AS abandoned
      FROM e JOIN v USING (visit_id) WHERE e.event_type = 2 GROUP BY 1)
SELECT h.product_id, h.page_name, h.product_category, COALESCE(c.views, 0) AS views, COALESCE(c.cart_adds, 0) AS cart_adds,
       COALESCE(o.purchased, 0) AS purchased, COALESCE(o.abandoned, 0) AS abandoned
FROM page_hierarchy h LEFT JOIN c USING (page_id) LEFT JOIN o USING (page_id) WHERE h.product_id IS NOT NULL
"""
CATEGORY_FUNNEL_SQL = f"""
SELECT product_category, CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(cart_adds) AS BIGINT) AS cart_adds,
       CAST(SUM(purchased) AS BIGINT) AS purchased, CAST(SUM(abandoned) AS BIGINT) AS abandoned
FROM ({PRODUCT_FUNNEL_SQL}) GROUP BY 1
"""
TOP_PURCHASED_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY purchased DESC, product_id) AS INT) AS rank, product_id, page_name, purchased
FROM ({PRODUCT_FUNNEL_SQL}) ORDER BY purchased DESC, product_id LIMIT 3
"""
FUNNEL_LEADERS_SQL = f"""
WITH f AS ({PRODUCT_FUNNEL_SQL}),
m AS (SELECT 'views' AS metric, product_id, page_name, CAST(views AS DOUBLE) AS value FROM f
      UNION ALL SELECT 'cart_adds', product_id, page_name, CAST(cart_adds AS DOUBLE) FROM f
      UNION ALL SELECT 'purchased', product_id, page_name, CAST(purchased AS DOUBLE) FROM f
      UNION ALL SELECT 'abandon_ratio', product_id, page_name, abandoned / cart_adds FROM f WHERE cart_adds > 0
      UNION ALL SELECT 'view_to_purchase_pct', product_id, page_name, purchased * 100.0 / views FROM f WHERE views > 0)
SELECT metric, product_id, page_name, value FROM m
QUALIFY ROW_NUMBER() OVER (PARTITION BY metric ORDER BY value DESC, product_id) = 1
"""
FUNNEL_CONVERSION_SQL = f"""
SELECT ROUND(AVG(CASE WHEN views > 0 THEN cart_adds * 100.0 / views END), 2) AS view_to_cart_pct,
       ROUND(AVG(CASE WHEN cart_adds > 0 THEN purchased * 100.0 / cart_adds END), 2) AS cart_to_purchase_pct
FROM ({PRODUCT_FUNNEL_SQL})
"""


# ---------------------------------------------------------------- visit table

def visit_summary(events: DataFrame, users: DataFrame, pages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per visit: user, start time, event counts, purchase flag, campaign and the names
    of the pages added to the cart, in sequence order (repeats kept)."""
    ev = distinct_events(events, "cookie_id", "page_id", "event_type", "event_time").join(pages.select("page_id", "page_name"), "page_id", "left")
    visits = ev.groupBy("visit_id").agg(
        F.min_by("cookie_id", "sequence_number").alias("cookie_id"),
        F.min("event_time").alias("visit_start_time"),
        F.count_if(_is(PAGE_VIEW)).alias("page_views"),
        F.count_if(_is(CART_ADD)).alias("cart_adds"),
        F.max(_is(PURCHASE).cast("int")).alias("purchase"),
        F.count_if(_is(IMPRESSION)).alias("impressions"),
        F.count_if(_is(CLICK)).alias("clicks"),
        F.array_sort(F.collect_list(F.when(_is(CART_ADD), F.struct("sequence_number", "page_name")))).alias("_cart"))
    return finish_visits(visits, users, campaigns)


def finish_visits(visits: DataFrame, users: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attach the user and campaign to per-visit aggregates and format the cart list.

    Repeated users rows are copies. ``distinct`` on both columns leaves the join its own shuffle, so that
    Spark can split the visits of a busy cookie over tasks.
    """
    owners = users.select("cookie_id", "user_id").distinct()
    names = F.transform(F.col("_cart"), lambda x: x["page_name"])
    with_user = (visits.join(owners, "cookie_id", "left")
                 .withColumn("cart_products", F.when(F.size("_cart") > 0, F.array_join(names, ", "))))
    labelled = interval_label(with_user, "visit_start_time", campaigns, "start_date", "end_date",
                              "campaign_id", "campaign_name", "campaign_name")
    return labelled.select(*VISIT_COLUMNS)


VISIT_SUMMARY_SQL = f"""
WITH e AS {_EVENTS_SQL},
v AS (SELECT visit_id, arg_min(cookie_id, sequence_number) AS cookie_id, MIN(event_time) AS visit_start_time,
             COUNT(*) FILTER (WHERE event_type = 1) AS page_views, COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds,
             CAST(MAX(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS INT) AS purchase,
             COUNT(*) FILTER (WHERE event_type = 4) AS impressions, COUNT(*) FILTER (WHERE event_type = 5) AS clicks
      FROM e GROUP BY 1),
c AS (SELECT e.visit_id, string_agg(h.page_name, ', ' ORDER BY e.sequence_number) AS cart_products
      FROM e LEFT JOIN page_hierarchy h USING (page_id) WHERE e.event_type = 2 GROUP BY 1),
u AS (SELECT DISTINCT cookie_id, user_id FROM users)
SELECT v.visit_id, u.user_id, v.visit_start_time, v.page_views, v.cart_adds, v.purchase,
       (SELECT campaign_name FROM campaigns k WHERE k.start_date <= v.visit_start_time AND v.visit_start_time <= k.end_date
        ORDER BY campaign_id LIMIT 1) AS campaign_name,
       v.impressions, v.clicks, c.cart_products
FROM v LEFT JOIN u USING (cookie_id) LEFT JOIN c USING (visit_id)
"""


def campaign_report(visits: DataFrame) -> DataFrame:
    """Per campaign and response to its adverts: visits, users, cart adds and purchases, and by how many points
    the purchase rate exceeds that of visits that saw no advert."""
    response = F.when(F.col("clicks") > 0, "clicked").when(F.col("impressions") > 0, "seen").otherwise("none")
    groups = (visits.groupBy("campaign_name", response.alias("response"))
              .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users"),
                   F.sum("cart_adds").alias("cart_adds"), F.sum("purchase").cast("long").alias("purchases"))
              .withColumn("purchase_pct", pct("purchases", "visits")))
    # A campaign has at most three rows in this window.
    unseen = F.max(F.when(F.col("response") == "none", F.col("purchase_pct"))).over(Window.partitionBy("campaign_name"))
    return groups.withColumn("uplift", F.round(F.col("purchase_pct") - unseen, 2))


CAMPAIGN_REPORT_SQL = f"""
WITH g AS (SELECT campaign_name, CASE WHEN clicks > 0 THEN 'clicked' WHEN impressions > 0 THEN 'seen' ELSE 'none' END AS response,
                  COUNT(*) AS visits, COUNT(DISTINCT user_id) AS users, CAST(SUM(cart_adds) AS BIGINT) AS cart_adds,
                  CAST(SUM(purchase) AS BIGINT) AS purchases, {sql_pct('SUM(purchase)', 'COUNT(*)')} AS purchase_pct
           FROM ({VISIT_SUMMARY_SQL}) GROUP BY 1, 2)
SELECT g.*, ROUND(g.purchase_pct - n.purchase_pct, 2) AS uplift
FROM g LEFT JOIN g n ON g.campaign_name IS NOT DISTINCT FROM n.campaign_name AND n.response = 'none'
"""


# ---------------------------------------------------------------- jobs over a table folder

def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "page_events")


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "page_hierarchy")


def user_count_job(spark, source_dir):
    return user_count(read_table(spark, source_dir, "users"))


def cookies_per_user_job(spark, source_dir):
    return cookies_per_user(read_table(spark, source_dir, "users"))


def monthly_visits_job(spark, source_dir):
    return monthly_visits(_events(spark, source_dir))


def events_by_type_job(spark, source_dir):
    return events_by_type(_events(spark, source_dir))


def purchase_visit_rate_job(spark, source_dir):
    return purchase_visit_rate(_events(spark, source_dir))


def checkout_abandon_rate_job(spark, source_dir):
    return checkout_abandon_rate(_events(spark, source_dir))


def approx_daily_visitors_job(spark, source_dir):
    return approx_daily_visitors(_events(spark, source_dir))


def duplicate_report_job(spark, source_dir):
    return event_duplicates(_events(spark, source_dir))


def top_pages_job(spark, source_dir):
    return top_pages(_events(spark, source_dir), _pages(spark, source_dir))


def category_engagement_job(spark, source_dir):
    return category_engagement(_events(spark, source_dir), _pages(spark, source_dir))


def _funnel(spark, source_dir):
    return product_funnel(_events(spark, source_dir), _pages(spark, source_dir))


def product_funnel_job(spark, source_dir, target: str | None = None):
    """Build and store the product funnel table (replacing an earlier run)."""
    return write_table(_funnel(spark, source_dir), target or output_dir(spark, "product_funnel"))


def category_funnel_job(spark, source_dir, target: str | None = None):
    """Build and store the category funnel table (replacing an earlier run)."""
    return write_table(category_funnel(_funnel(spark, source_dir)), target or output_dir(spark, "category_funnel"))


def top_purchased_products_job(spark, source_dir):
    return top_purchased_products(_funnel(spark, source_dir))


def funnel_leaders_job(spark, source_dir):
    return funnel_leaders(_funnel(spark, source_dir))


def funnel_conversion_job(spark, source_dir):
    return funnel_conversion(_funnel(spark, source_dir))


def campaign_report_job(spark, source_dir):
    return campaign_report(visit_summary(_events(spark, source_dir), read_table(spark, source_dir, "users"),
                                         _pages(spark, source_dir), read_table(spark, source_dir, "campaigns")))


def visit_summary_job(spark, source_dir, target: str | None = None):
    """Build and store the visit table (replacing an earlier run) and return it."""
    visits = visit_summary(_events(spark, source_dir), read_table(spark, source_dir, "users"),
                           _pages(spark, source_dir), read_table(spark, source_dir, "campaigns"))
    return write_table(visits, target or output_dir(spark, "visit_summary"))
