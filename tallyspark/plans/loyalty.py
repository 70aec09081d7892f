"""Customer spend and loyalty points for a shop with a members' programme.

Inputs: ``sales`` (``customer_id, order_date, product_id``; one row per purchase, identical rows
are separate purchases), ``menu`` (``product_id, price, bonus``; ``bonus`` marks the product that
earns double points) and ``members`` (``customer_id, join_date``).

"First" and "last" picks are aggregates over a struct of (date, product id) rather than ranked
windows: they combine map-side, so a customer with a huge purchase history is reduced inside
each task before the shuffle, and ties on a date go to the smallest product id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import top_k

_EPOCH = dt.date(1970, 1, 1)


def purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases with their price and bonus flag; rows without a menu match or with a missing
    value are dropped."""
    p = sales.join(menu.select("product_id", "price", "bonus"), "product_id", "inner")
    return p.dropna(subset=["customer_id", "order_date", "product_id", "price"])


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    return purchases(sales, menu).groupBy("customer_id").agg(F.sum("price").alias("spend"))


def customer_visit_days(sales: DataFrame, menu: DataFrame) -> DataFrame:
    return purchases(sales, menu).groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))


def first_purchase(sales: DataFrame, menu: DataFrame) -> DataFrame:
    p = purchases(sales, menu)
    first = p.groupBy("customer_id").agg(F.min(F.struct("order_date", "product_id")).alias("_f"))
    return first.select("customer_id", F.col("_f.order_date").alias("first_date"), F.col("_f.product_id").alias("product_id"))


def best_seller(sales: DataFrame, menu: DataFrame) -> DataFrame:
    counts = purchases(sales, menu).groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"))
    return top_k(counts, [F.col("purchases").desc(), F.col("product_id")], 1).drop("rank")


def favourite_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    counts = purchases(sales, menu).groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("purchases"))
    best = counts.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("purchases")).alias("neg"), F.col("product_id"), F.col("purchases"))).alias("_b"))
    return best.select("customer_id", F.col("_b.product_id").alias("product_id"), F.col("_b.purchases").alias("purchases"))


def _member_purchases(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    return purchases(sales, menu).join(members.select("customer_id", "join_date"), "customer_id", "inner")


def first_after_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, the earliest purchase strictly after joining and its smallest product id."""
    p = _member_purchases(sales, menu, members).filter(F.col("order_date") > F.col("join_date"))
    first = p.groupBy("customer_id", "join_date").agg(F.min(F.struct("order_date", "product_id")).alias("_f"))
    return first.select("customer_id", "join_date", F.col("_f.order_date").alias("order_date"),
                        F.col("_f.product_id").alias("product_id"))


def last_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member, the latest purchase date strictly before joining and the smallest product id
    bought that day (the date is negated so one ``min`` picks both)."""
    p = _member_purchases(sales, menu, members).filter(F.col("order_date") < F.col("join_date"))
    key = F.struct((-F.datediff("order_date", F.lit(_EPOCH))).alias("neg_day"), "order_date", "product_id")
    last = p.groupBy("customer_id", "join_date").agg(F.min(key).alias("_l"))
    return last.select("customer_id", "join_date", F.col("_l.order_date").alias("order_date"),
                       F.col("_l.product_id").alias("product_id"))


def spend_before_joining(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    p = _member_purchases(sales, menu, members).filter(F.col("order_date") < F.col("join_date"))
    return p.groupBy("customer_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("spend"))


def _multiplier(bonus: Column, factor: float) -> Column:
    return F.when(F.coalesce(bonus, F.lit(False)), F.lit(factor)).otherwise(F.lit(1.0))


def loyalty_points(sales: DataFrame, menu: DataFrame, rate: float = 10, bonus: float = 2) -> DataFrame:
    """``rate`` points per unit of price, multiplied by ``bonus`` on bonus products."""
    p = purchases(sales, menu)
    return p.groupBy("customer_id").agg(
        F.sum(F.col("price") * F.lit(float(rate)) * _multiplier(F.col("bonus"), bonus)).alias("points"))


def welcome_points(sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = 7,
                   rate: float = 10, bonus: float = 2) -> DataFrame:
    """Members' points up to the last day of their join month (inclusive): double for every
    purchase in the first ``days`` days from joining or on a bonus product, never more."""
    p = _member_purchases(sales, menu, members).filter(F.col("order_date") <= F.last_day("join_date"))
    welcome = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", days - 1))
    doubled = welcome | F.coalesce(F.col("bonus"), F.lit(False))
    factor = F.when(doubled, F.lit(float(bonus))).otherwise(F.lit(1.0))
    return p.groupBy("customer_id").agg(F.sum(F.col("price") * F.lit(float(rate)) * factor).alias("points"))
