"""Retail revenue and basket analysis over transaction lines.

Inputs: ``lines`` with ``prod_id, qty, price DECIMAL, discount INT (percent), member BOOLEAN,
txn_id`` (one row per product line of a transaction; identical rows are separate lines) and
``products`` (the product catalog with segment and category).

Money is exact: per line ``gross = qty · price``, ``discount = gross · discount / 100`` and
``net = gross − discount``, summed as decimals and rounded half up only at the end.

Plan shape: every catalog-level report first aggregates lines per product (a partial, map-side
aggregate that shrinks billions of lines to one row per product per task), and only then joins the
catalog and rolls up to segment or category. The catalog join therefore touches one row per
product, and Spark broadcasts the catalog after checking its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions import money, month_start, pct, rounded_ratio, sql_pct, sql_ratio
from tallyspark.operators import exact_percentiles, top_k
from tallyspark.session import output_dir
from tallyspark.sources import read_table, write_table


def _gross():
    return F.col("qty") * F.col("price")


def _discount():
    return _gross() * F.col("discount") / F.lit(100)


def line_amounts(lines: DataFrame) -> DataFrame:
    """Add exact ``gross``, ``discount_amount`` and ``net`` to each line."""
    return (lines.withColumn("gross", _gross())
                 .withColumn("discount_amount", _discount())
                 .withColumn("net", _gross() - _discount()))


def product_sums(lines: DataFrame) -> DataFrame:
    """Per ``prod_id``: summed qty, gross, discount and net, exact."""
    return (line_amounts(lines).groupBy("prod_id")
            .agg(F.sum("qty").cast("long").alias("qty"),
                 F.sum("gross").alias("gross"),
                 F.sum("discount_amount").alias("discount"),
                 F.sum("net").alias("net")))


def _known(lines: DataFrame, products: DataFrame, cols: list[str]) -> DataFrame:
    """Per-product sums of lines whose product is in the catalog, with catalog columns."""
    catalog = products.select(F.col("product_id").alias("prod_id"), *cols)
    return product_sums(lines).join(catalog, "prod_id", "inner")


def _transactions(lines: DataFrame) -> DataFrame:
    """One row per transaction: member flag (NULL counts as non-member), discount and net."""
    return (line_amounts(lines).groupBy("txn_id")
            .agg(F.coalesce(F.bool_or(F.col("member")), F.lit(False)).alias("member"),
                 F.sum("discount_amount").alias("discount"),
                 F.sum("net").alias("net")))


def _grain(lines: DataFrame, grain: str) -> DataFrame:
    if grain == "transaction":
        return _transactions(lines)
    if grain == "line":
        return (line_amounts(lines)
                .select(F.coalesce(F.col("member"), F.lit(False)).alias("member"),
                        F.col("discount_amount").alias("discount"), "net"))
    raise ValueError(f"grain must be 'transaction' or 'line', not {grain!r}")


# ---------------------------------------------------------------- totals

def quantity_sold(lines: DataFrame) -> DataFrame:
    """Quantity per product plus one overall row whose ``prod_id`` is NULL."""
    per = lines.groupBy("prod_id").agg(F.sum("qty").cast("long").alias("qty"))
    total = lines.agg(F.sum("qty").cast("long").alias("qty")).select(
        F.lit(None).cast("string").alias("prod_id"), "qty")
    return per.unionByName(total)


def gross_revenue(lines: DataFrame) -> DataFrame:
    return lines.agg(money(F.sum(_gross())).alias("gross"))


def total_discount(lines: DataFrame) -> DataFrame:
    return lines.agg(money(F.sum(_discount())).alias("discount"))


def transaction_count(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count_distinct("txn_id").alias("transactions"))


def products_per_transaction(lines: DataFrame) -> DataFrame:
    per_txn = lines.groupBy("txn_id").agg(F.count_distinct("prod_id").alias("n"))
    return per_txn.agg(F.avg("n").alias("avg_products"))


QUANTITY_SOLD_SQL = """
SELECT prod_id, CAST(SUM(qty) AS BIGINT) AS qty FROM basket_lines GROUP BY prod_id
UNION ALL SELECT NULL, CAST(SUM(qty) AS BIGINT) FROM basket_lines
"""
GROSS_REVENUE_SQL = "SELECT CAST(SUM(qty * price) AS DECIMAL(18,2)) AS gross FROM basket_lines"
TOTAL_DISCOUNT_SQL = """
SELECT CAST(ROUND(SUM(qty * price * discount * 0.01), 2) AS DECIMAL(18,2)) AS discount FROM basket_lines
"""
TRANSACTION_COUNT_SQL = "SELECT COUNT(DISTINCT txn_id) AS transactions FROM basket_lines"
PRODUCTS_PER_TRANSACTION_SQL = """
SELECT AVG(n) AS avg_products FROM (SELECT txn_id, COUNT(DISTINCT prod_id) AS n FROM basket_lines GROUP BY txn_id)
"""


# ---------------------------------------------------------------- per transaction

def revenue_quartiles(lines: DataFrame, grain: str = "transaction") -> DataFrame:
    """Continuous 25th, 50th and 75th percentiles of net revenue per transaction (or line).

    All nets form one group, so the exact percentiles are found bucket by bucket
    (``exact_percentiles``) rather than by one task holding every distinct net.
    """
    return exact_percentiles(_grain(lines, grain), [], "net", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def average_discount(lines: DataFrame, grain: str = "transaction") -> DataFrame:
    g = _grain(lines, grain)
    return g.agg(rounded_ratio(F.sum("discount"), F.count(F.lit(1)), 2, scale=6).alias("avg_discount"))


def member_split(lines: DataFrame, grain: str = "transaction") -> DataFrame:
    """Transactions by members (``member`` true) and by everyone else, with percentages."""
    g = _grain(lines, grain)
    if grain == "transaction":
        counts = g.agg(F.count_if(F.col("member")).alias("t"), F.count(F.lit(1)).alias("n"))
    else:
        counts = (lines.select("txn_id", F.coalesce("member", F.lit(False)).alias("member"))
                  .agg(F.count_distinct(F.when(F.col("member"), F.col("txn_id"))).alias("t"),
                       F.count_distinct(F.when(~F.col("member"), F.col("txn_id"))).alias("f"),
                       F.count_distinct("txn_id").alias("n")))
    false_count = F.col("n") - F.col("t") if grain == "transaction" else F.col("f")
    both = counts.select(F.explode(F.array(
        F.struct(F.lit(True).alias("member"), F.col("t").alias("transactions"), F.col("n").alias("n")),
        F.struct(F.lit(False).alias("member"), false_count.alias("transactions"), F.col("n").alias("n")),
    )).alias("r")).select("r.*")
    return both.select("member", "transactions", pct("transactions", "n").alias("pct"))


def revenue_by_membership(lines: DataFrame, grain: str = "transaction") -> DataFrame:
    g = _grain(lines, grain)
    return g.groupBy("member").agg(
        rounded_ratio(F.sum("net"), F.count(F.lit(1)), 2, scale=6).alias("avg_net"))


_TXN_SQL = """
(SELECT txn_id, COALESCE(BOOL_OR(member), false) AS member,
        SUM(qty * price * discount * 0.01) AS discount,
        SUM(qty * price - qty * price * discount * 0.01) AS net
 FROM basket_lines GROUP BY txn_id)
"""
REVENUE_QUARTILES_SQL = f"""
SELECT quantile_cont(CAST(net AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(net AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(net AS DOUBLE), 0.75) AS p75 FROM {_TXN_SQL}
"""
AVERAGE_DISCOUNT_SQL = f"""
SELECT {sql_ratio('SUM(discount)', 'COUNT(*)', 2, scale=6)} AS avg_discount FROM {_TXN_SQL}
"""
MEMBER_SPLIT_SQL = f"""
WITH t AS {_TXN_SQL}, m AS (SELECT * FROM (VALUES (true), (false)) v(member))
SELECT m.member, COUNT(t.txn_id) AS transactions,
       {sql_pct('COUNT(t.txn_id)', '(SELECT COUNT(*) FROM t)')} AS pct
FROM m LEFT JOIN t ON t.member = m.member GROUP BY m.member
"""
REVENUE_BY_MEMBERSHIP_SQL = f"""
SELECT member, {sql_ratio('SUM(net)', 'COUNT(*)', 2, scale=6)} AS avg_net FROM {_TXN_SQL} GROUP BY member
"""


# ---------------------------------------------------------------- catalog reports

def product_penetration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of all transactions holding each catalog product with a line of qty >= 1."""
    total = lines.agg(F.count_distinct("txn_id")).scalar()
    held = (lines.filter(F.col("qty") >= 1).groupBy("prod_id")
            .agg(F.count_distinct("txn_id").alias("transactions")))
    catalog = products.select(F.col("product_id").alias("prod_id"), "product_name")
    return (held.join(catalog, "prod_id")
            .select(F.col("prod_id").alias("product_id"), "product_name", "transactions",
                    pct(F.col("transactions"), total).alias("pct")))


def top_products(lines: DataFrame, products: DataFrame, k: int | None = 3) -> DataFrame:
    """Products ranked by gross revenue, ties by product id; the first ``k`` (all when None)."""
    per = _known(lines, products, ["product_name"]).select(
        F.col("prod_id").alias("product_id"), "product_name", money("gross").alias("gross"))
    return top_k(per, [F.col("gross").desc(), F.col("product_id").asc()], k)


def _level_totals(lines, products, key, name):
    per = _known(lines, products, [key, name])
    return (per.groupBy(key, name)
            .agg(F.sum("qty").cast("long").alias("qty"), money(F.sum("gross")).alias("gross"),
                 money(F.sum("discount")).alias("discount"), money(F.sum("net")).alias("net")))


def segment_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    return _level_totals(lines, products, "segment_id", "segment_name")


def category_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    return _level_totals(lines, products, "category_id", "category_name")


def _best_seller(lines, products, key, name):
    per = _known(lines, products, [key, name, "product_name"])
    w = Window.partitionBy(key).orderBy(F.col("qty").desc(), F.col("prod_id").asc())
    best = per.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return best.select(key, name, F.col("prod_id").alias("product_id"), "product_name", "qty",
                       money("gross").alias("gross"), money("net").alias("net"))


def segment_best_seller(lines: DataFrame, products: DataFrame) -> DataFrame:
    return _best_seller(lines, products, "segment_id", "segment_name")


def category_best_seller(lines: DataFrame, products: DataFrame) -> DataFrame:
    return _best_seller(lines, products, "category_id", "category_name")


def product_revenue_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's gross as a share of its segment's gross and of all catalog gross."""
    per = _known(lines, products, ["segment_id", "product_name"])
    seg = Window.partitionBy("segment_id")
    every = Window.partitionBy()
    # The windows run over one row per catalog product, already aggregated.
    return per.select(
        "segment_id", F.col("prod_id").alias("product_id"), "product_name",
        money("gross").alias("gross"), money("net").alias("net"),
        pct(F.col("gross"), F.sum("gross").over(seg), scale=2).alias("pct_of_segment"),
        pct(F.col("gross"), F.sum("gross").over(every), scale=2).alias("pct_of_total"))


def segment_revenue_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    per = _known(lines, products, ["category_id", "segment_id", "segment_name"])
    seg = per.groupBy("category_id", "segment_id", "segment_name").agg(
        F.sum("gross").alias("gross"), F.sum("net").alias("net"))
    cat = Window.partitionBy("category_id")
    every = Window.partitionBy()
    return seg.select(
        "category_id", "segment_id", "segment_name",
        money("gross").alias("gross"), money("net").alias("net"),
        pct(F.col("gross"), F.sum("gross").over(cat), scale=2).alias("pct_of_category"),
        pct(F.col("gross"), F.sum("gross").over(every), scale=2).alias("pct_of_total"))


def category_revenue_share(lines: DataFrame, products: DataFrame) -> DataFrame:
    per = _known(lines, products, ["category_id", "category_name"])
    cat = per.groupBy("category_id", "category_name").agg(
        F.sum("gross").alias("gross"), F.sum("net").alias("net"))
    every = Window.partitionBy()
    return cat.select(
        "category_id", "category_name", money("gross").alias("gross"), money("net").alias("net"),
        pct(F.col("gross"), F.sum("gross").over(every), scale=2).alias("gross_pct"),
        pct(F.col("net"), F.sum("net").over(every), scale=6).alias("net_pct"))


_KNOWN_SQL = """
(SELECT p.product_id, p.product_name, p.segment_id, p.segment_name, p.category_id, p.category_name,
        CAST(SUM(l.qty) AS BIGINT) AS qty, SUM(l.qty * l.price) AS gross,
        SUM(l.qty * l.price * l.discount * 0.01) AS discount,
        SUM(l.qty * l.price - l.qty * l.price * l.discount * 0.01) AS net
 FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
 GROUP BY ALL)
"""
PRODUCT_PENETRATION_SQL = f"""
SELECT p.product_id, p.product_name, COUNT(DISTINCT l.txn_id) AS transactions,
       {sql_pct('COUNT(DISTINCT l.txn_id)', '(SELECT COUNT(DISTINCT txn_id) FROM basket_lines)')} AS pct
FROM basket_lines l JOIN product_details p ON l.prod_id = p.product_id
WHERE l.qty >= 1 GROUP BY p.product_id, p.product_name
"""
TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY gross DESC, product_id) AS INT) AS rank, product_id, product_name,
       CAST(gross AS DECIMAL(18,2)) AS gross
FROM {_KNOWN_SQL} ORDER BY gross DESC, product_id LIMIT 3
"""
SEGMENT_TOTALS_SQL = f"""
SELECT segment_id, segment_name, CAST(SUM(qty) AS BIGINT) AS qty, CAST(ROUND(SUM(gross), 2) AS DECIMAL(18,2)) AS gross,
       CAST(ROUND(SUM(discount), 2) AS DECIMAL(18,2)) AS discount, CAST(ROUND(SUM(net), 2) AS DECIMAL(18,2)) AS net
FROM {_KNOWN_SQL} GROUP BY segment_id, segment_name
"""
CATEGORY_TOTALS_SQL = f"""
SELECT category_id, category_name, CAST(SUM(qty) AS BIGINT) AS qty, CAST(ROUND(SUM(gross), 2) AS DECIMAL(18,2)) AS gross,
       CAST(ROUND(SUM(discount), 2) AS DECIMAL(18,2)) AS discount, CAST(ROUND(SUM(net), 2) AS DECIMAL(18,2)) AS net
FROM {_KNOWN_SQL} GROUP BY category_id, category_name
"""
SEGMENT_BEST_SELLER_SQL = f"""
SELECT segment_id, segment_name, product_id, product_name, qty,
       CAST(ROUND(gross, 2) AS DECIMAL(18,2)) AS gross, CAST(ROUND(net, 2) AS DECIMAL(18,2)) AS net
FROM {_KNOWN_SQL} QUALIFY ROW_NUMBER() OVER (PARTITION BY segment_id ORDER BY qty DESC, product_id) = 1
"""
CATEGORY_BEST_SELLER_SQL = f"""
SELECT category_id, category_name, product_id, product_name, qty,
       CAST(ROUND(gross, 2) AS DECIMAL(18,2)) AS gross, CAST(ROUND(net, 2) AS DECIMAL(18,2)) AS net
FROM {_KNOWN_SQL} QUALIFY ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY qty DESC, product_id) = 1
"""
PRODUCT_REVENUE_SHARE_SQL = f"""
SELECT segment_id, product_id, product_name, CAST(ROUND(gross, 2) AS DECIMAL(18,2)) AS gross,
       CAST(ROUND(net, 2) AS DECIMAL(18,2)) AS net,
       {sql_pct('gross', 'SUM(gross) OVER (PARTITION BY segment_id)', scale=2)} AS pct_of_segment,
       {sql_pct('gross', 'SUM(gross) OVER ()', scale=2)} AS pct_of_total
FROM {_KNOWN_SQL}
"""
SEGMENT_REVENUE_SHARE_SQL = f"""
WITH s AS (SELECT category_id, segment_id, segment_name, SUM(gross) AS gross, SUM(net) AS net
           FROM {_KNOWN_SQL} GROUP BY ALL)
SELECT category_id, segment_id, segment_name, CAST(ROUND(gross, 2) AS DECIMAL(18,2)) AS gross,
       CAST(ROUND(net, 2) AS DECIMAL(18,2)) AS net,
       {sql_pct('gross', 'SUM(gross) OVER (PARTITION BY category_id)', scale=2)} AS pct_of_category,
       {sql_pct('gross', 'SUM(gross) OVER ()', scale=2)} AS pct_of_total
FROM s
"""
CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS (SELECT category_id, category_name, SUM(gross) AS gross, SUM(net) AS net
           FROM {_KNOWN_SQL} GROUP BY ALL)
SELECT category_id, category_name, CAST(ROUND(gross, 2) AS DECIMAL(18,2)) AS gross,
       CAST(ROUND(net, 2) AS DECIMAL(18,2)) AS net,
       {sql_pct('gross', 'SUM(gross) OVER ()', scale=2)} AS gross_pct,
       {sql_pct('net', 'SUM(net) OVER ()', scale=6)} AS net_pct
FROM c
"""


# ---------------------------------------------------------------- baskets

def _basket_pairs(baskets: DataFrame) -> DataFrame:
    """(b, p1, p2): every two products of a basket, in order, with the basket."""
    firsts = baskets.select("b", F.posexplode("b").alias("i", "p1"))
    return firsts.select("b", "p1", F.explode(F.slice("b", F.col("i") + 2, F.size("b"))).alias("p2"))


def _least_top_count(baskets: DataFrame, pairs: DataFrame, k: int) -> Column:
    """A count that the ``k`` most common triples reach: the k-th best of those that hold one of the ``k`` most common pairs."""
    common = pairs.orderBy(F.col("n").desc(), "p1", "p2").limit(k).select("p1", "p2")
    thirds = (_basket_pairs(baskets).join(common, ["p1", "p2"])
              .select("p1", "p2", F.explode(F.array_except("b", F.array("p1", "p2"))).alias("p3")))
    # A triple with two common pairs is counted once for either, with equal results.
    known = (thirds.groupBy("p1", "p2", "p3").agg(F.count(F.lit(1)).alias("n"))
             .select(F.array_sort(F.array("p1", "p2", "p3")).alias("triple"), "n").distinct())
    best = known.orderBy(F.col("n").desc()).limit(k)
    return best.agg(F.when(F.count(F.lit(1)) == k, F.min("n")).otherwise(1)).scalar()


def basket_triples(lines: DataFrame, products: DataFrame, k: int | None = 1) -> DataFrame:
    """Most common unordered triples of distinct catalog products bought in one transaction; all of them without ``k``.

    A triple is never more common than its rarest pair. So pairs are counted first, and only triples whose three
    pairs are common enough for the top ``k`` are made from a basket. Products count with a quantity of 1 or more.
    """
    catalog = products.select(F.col("product_id").alias("prod_id"), "product_name")
    items = lines.filter(F.col("qty") >= 1).select("txn_id", "prod_id").join(catalog, "prod_id")
    baskets = items.groupBy("txn_id").agg(F.array_sort(F.collect_set(F.struct("product_name", "prod_id"))).alias("b"))
    baskets = baskets.filter(F.size("b") >= 3)
    pairs = _basket_pairs(baskets).groupBy("p1", "p2").agg(F.count(F.lit(1)).alias("n"))
    if k is not None:
        pairs = pairs.where(F.col("n") >= _least_top_count(baskets, pairs, k))
    partners = pairs.groupBy("p1").agg(F.collect_set("p2").alias("partners"))

    def with_partners(rest: Column) -> Column:
        return F.array_intersect(rest, "partners")

    firsts = (baskets.select("b", F.posexplode("b").alias("i", "p1")).join(partners, "p1")
              .select("p1", with_partners(F.slice("b", F.col("i") + 2, F.size("b"))).alias("rest")).where(F.size("rest") >= 2))
    seconds = firsts.select("p1", "rest", F.posexplode("rest").alias("j", "p2"))
    triples = (seconds.join(partners.withColumnRenamed("p1", "p2"), "p2")
               .select("p1", "p2", F.explode(with_partners(F.slice("rest", F.col("j") + 2, F.size("rest")))).alias("p3")))
    counts = triples.groupBy("p1", "p2", "p3").agg(F.count(F.lit(1)).alias("transactions"))
    names, ids = ([F.col(f"p{i}.{c}") for i in (1, 2, 3)] for c in ("product_name", "prod_id"))
    ranked = top_k(counts, [F.col("transactions").desc(), *names, *ids], k)
    return ranked.select("rank", *(F.col(f"p{i}.product_name").alias(f"product_{i}") for i in (1, 2, 3)), "transactions")


BASKET_TRIPLES_SQL = """
WITH b AS (SELECT DISTINCT l.txn_id, (p.product_name, p.product_id) AS n FROM basket_lines l
           JOIN product_details p ON l.prod_id = p.product_id WHERE l.qty >= 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, a.n[1], b2.n[1], c.n[1], a.n, b2.n, c.n) AS INT) AS rank,
       a.n[1] AS product_1, b2.n[1] AS product_2, c.n[1] AS product_3, COUNT(*) AS transactions
FROM b a JOIN b b2 ON a.txn_id = b2.txn_id AND a.n < b2.n JOIN b c ON a.txn_id = c.txn_id AND b2.n < c.n
GROUP BY a.n, b2.n, c.n ORDER BY transactions DESC, a.n[1], b2.n[1], c.n[1], a.n, b2.n, c.n LIMIT 1
"""


# ---------------------------------------------------------------- jobs over a table folder

def sales_report(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales of everything, each category, segment and product, and the change of net sales from the
    month before (a month without sales counts as 0; the first month has no change)."""
    levels = F.explode(F.array(
        F.struct(F.lit("total").alias("level"), F.lit("all").alias("id"), F.lit("all").alias("name")),
        *[F.struct(F.lit(level).alias("level"), F.col(f"{level}_id").cast("string").alias("id"),
                   F.col(f"{level}_name").alias("name")) for level in ("category", "segment", "product")]))
    names = products.select(levels.alias("m")).groupBy("m.level", "m.id").agg(F.min("m.name").alias("name"))
    catalog = products.select(F.col("product_id").alias("prod_id"), "product_id", "product_name", "category_id",
                              "category_name", "segment_id", "segment_name")
    known = (line_amounts(lines).withColumn("month", month_start("start_txn_time")).join(catalog, "prod_id"))
    members = (known.select("month", "txn_id", "qty", "gross", "discount_amount", "net", levels.alias("m"))
               .groupBy("month", "m.level", "m.id")
               .agg(F.count_distinct("txn_id").alias("transactions"), F.sum("qty").cast("long").alias("qty"),
                    money(F.sum("gross")).alias("gross"), money(F.sum("discount_amount")).alias("discount"),
                    money(F.sum("net")).alias("net")))
    # A member has one row a month in this window.
    earlier = Window.partitionBy("level", "id").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    before = F.when(follows, F.lag("net").over(earlier)).otherwise(F.lit(0))
    first = known.agg(F.min("month")).scalar()
    change = F.when(F.col("month") > first, F.col("net") - before).cast("decimal(18,2)")
    return (members.withColumn("net_change", change).join(names, ["level", "id"])
            .select("month", "level", "id", "name", "transactions", "qty", "gross", "discount", "net", "net_change"))


SALES_REPORT_SQL = """
WITH levels AS (
  SELECT product_id, 'total' AS level, 'all' AS id, 'all' AS name FROM product_details
  UNION ALL SELECT product_id, 'category', CAST(category_id AS VARCHAR), category_name FROM product_details
  UNION ALL SELECT product_id, 'segment', CAST(segment_id AS VARCHAR), segment_name FROM product_details
  UNION ALL SELECT product_id, 'product', product_id, product_name FROM product_details),
names AS (SELECT level, id, MIN(name) AS name FROM levels GROUP BY ALL),
m AS (SELECT CAST(date_trunc('month', start_txn_time) AS DATE) AS month, level, id, COUNT(DISTINCT txn_id) AS transactions,
             CAST(SUM(qty) AS BIGINT) AS qty, CAST(SUM(qty * price) AS DECIMAL(18,2)) AS gross,
             CAST(SUM(qty * price * discount) * 0.01 AS DECIMAL(18,2)) AS discount,
             CAST(SUM(qty * price * (100 - discount)) * 0.01 AS DECIMAL(18,2)) AS net
      FROM basket_lines JOIN levels ON prod_id = product_id GROUP BY ALL)
SELECT m.month, level, id, name, m.transactions, m.qty, m.gross, m.discount, m.net,
       CASE WHEN m.month > (SELECT MIN(month) FROM m) THEN m.net - COALESCE(p.net, 0) END AS net_change
FROM m JOIN names USING (level, id) LEFT JOIN m p USING (level, id)
WHERE p.month = m.month - INTERVAL 1 MONTH
UNION ALL
SELECT m.month, level, id, name, m.transactions, m.qty, m.gross, m.discount, m.net,
       CASE WHEN m.month > (SELECT MIN(month) FROM m) THEN m.net END AS net_change
FROM m JOIN names USING (level, id)
WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.level = m.level AND p.id = m.id AND p.month = m.month - INTERVAL 1 MONTH)
"""


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "basket_lines")


def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "product_details")


def quantity_sold_job(spark, source_dir):
    return quantity_sold(_lines(spark, source_dir))


def gross_revenue_job(spark, source_dir):
    return gross_revenue(_lines(spark, source_dir))


def total_discount_job(spark, source_dir):
    return total_discount(_lines(spark, source_dir))


def transaction_count_job(spark, source_dir):
    return transaction_count(_lines(spark, source_dir))


def products_per_transaction_job(spark, source_dir):
    return products_per_transaction(_lines(spark, source_dir))


def revenue_quartiles_job(spark, source_dir):
    return revenue_quartiles(_lines(spark, source_dir))


def average_discount_job(spark, source_dir):
    return average_discount(_lines(spark, source_dir))


def member_split_job(spark, source_dir):
    return member_split(_lines(spark, source_dir))


def revenue_by_membership_job(spark, source_dir):
    return revenue_by_membership(_lines(spark, source_dir))


def product_penetration_job(spark, source_dir):
    return product_penetration(_lines(spark, source_dir), _catalog(spark, source_dir))


def top_products_job(spark, source_dir):
    return top_products(_lines(spark, source_dir), _catalog(spark, source_dir))


def sales_report_job(spark, source_dir, target: str | None = None):
    """Build and store the monthly report (replacing an earlier run) and return it."""
    report = sales_report(_lines(spark, source_dir), _catalog(spark, source_dir))
    return write_table(report, target or output_dir(spark, "sales_report"))


def segment_totals_job(spark, source_dir):
    return segment_totals(_lines(spark, source_dir), _catalog(spark, source_dir))


def category_totals_job(spark, source_dir):
    return category_totals(_lines(spark, source_dir), _catalog(spark, source_dir))


def segment_best_seller_job(spark, source_dir):
    return segment_best_seller(_lines(spark, source_dir), _catalog(spark, source_dir))


def category_best_seller_job(spark, source_dir):
    return category_best_seller(_lines(spark, source_dir), _catalog(spark, source_dir))


def product_revenue_share_job(spark, source_dir):
    return product_revenue_share(_lines(spark, source_dir), _catalog(spark, source_dir))


def segment_revenue_share_job(spark, source_dir):
    return segment_revenue_share(_lines(spark, source_dir), _catalog(spark, source_dir))


def category_revenue_share_job(spark, source_dir):
    return category_revenue_share(_lines(spark, source_dir), _catalog(spark, source_dir))


def basket_triples_job(spark, source_dir):
    return basket_triples(_lines(spark, source_dir), _catalog(spark, source_dir))
