"""Shop order headers and order lines: per-user counts, basket sizes, reconciliation,
product lists and order sequences.

All ids are strings as exported; numbers that order things (order number, cart
position, product and order ids) are compared as integers. Lines are
pre-aggregated per order before they meet the headers, so the header join is
one row per order on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import is_blank, parse_finite
from skein.operators.ordering import WindowSpec, ordered_window
from skein.sources.tables import read_table


def orders_per_user(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))


def lines_per_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                         F.count_distinct("product_id").alias("products"))


def items_per_order(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean products per order, orders without lines counting 0, plus the joined-row ratio."""
    per_order = orders.select("order_id", "user_id").join(
        lines_per_order(lines).select("order_id", "lines"), "order_id", "left")
    n = F.coalesce(F.col("lines"), F.lit(0))
    agg = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(n).cast("long").alias("lines"),
        F.count_if(n == 0).alias("_empty"))
    return agg.select("user_id", "orders", "lines",
                      (F.col("lines") / F.col("orders")).alias("avg_items"),
                      (F.col("lines") / (F.col("lines") + F.col("_empty"))).alias("matched_ratio"))


def order_line_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order id from either side: header present, its user, line and product counts."""
    heads = orders.select("order_id", "user_id", F.lit(True).alias("_h"))
    out = heads.join(lines_per_order(lines), "order_id", "full")
    return out.select("order_id", F.coalesce("_h", F.lit(False)).alias("has_header"), "user_id",
                      F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      F.coalesce("products", F.lit(0)).cast("long").alias("products"))


def frequent_shoppers(orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Users with more than ``min_orders`` orders and their mean days between orders."""
    gap = F.when(~is_blank("days_since_prior_order"), parse_finite("days_since_prior_order"))
    agg = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.avg(gap).alias("avg_gap"))
    return agg.where(F.col("orders") > min_orders)


def user_product_lists(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user: products with repeats, distinct products (both in integer order), joined text."""
    joined = lines.select("order_id", "product_id").join(orders.select("order_id", "user_id"),
                                                         "order_id")
    keyed = F.struct(F.col("product_id").try_cast("long").alias("k"), F.col("product_id").alias("p"))
    agg = joined.groupBy("user_id").agg(F.sort_array(F.collect_list(keyed)).alias("_s"))
    all_p = F.transform("_s", lambda s: s["p"])
    return agg.select("user_id", all_p.alias("all_products")).select(
        "user_id", "all_products", F.array_distinct("all_products").alias("distinct_products")
    ).withColumn("product_text", F.array_join("distinct_products", ","))


def first_product_per_order(lines: DataFrame) -> DataFrame:
    """The line with the smallest cart position per order (smallest product id on ties)."""
    key = F.struct(F.col("add_to_cart_order").try_cast("int").alias("pos"),
                   F.col("product_id").try_cast("long").alias("pid"), F.col("product_id").alias("p"))
    first = lines.groupBy("order_id").agg(F.min(key).alias("_f"))
    return first.select("order_id", F.col("_f.p").alias("product_id"),
                        F.col("_f.pos").alias("add_to_cart_order"))


def order_sequence_neighbors(orders: DataFrame) -> DataFrame:
    """Previous and next order of the same user, and the weekday of the previous one."""
    keyed = orders.select("order_id", "user_id", "order_dow",
                          F.col("order_number").try_cast("int").alias("order_number"),
                          F.col("order_id").try_cast("long").alias("_oid"))
    order = [F.col("order_number").asc(), F.col("_oid").asc(), F.col("order_id").asc()]
    out = ordered_window(keyed, ["user_id"], order, order, [
        WindowSpec("prev_order_id", "lag", "order_id", 1),
        WindowSpec("next_order_id", "lead", "order_id", 1),
        WindowSpec("prev_dow", "lag", "order_dow", 1, "-1"),
    ])
    return out.select("order_id", "user_id", "order_number", "prev_order_id", "next_order_id",
                      "prev_dow")


def _orders(spark, d):
    return read_table(spark, d, "shop_orders")


def _lines(spark, d):
    return read_table(spark, d, "order_products")


def q_orders_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders per shop user."""
    return orders_per_user(_orders(spark, tables_dir))


def q_items_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean products per order per user, with the joined-row ratio."""
    return items_per_order(_orders(spark, tables_dir), _lines(spark, tables_dir))


def q_order_line_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order id from headers or lines, with its line and product counts."""
    return order_line_reconciliation(_orders(spark, tables_dir), _lines(spark, tables_dir))


def q_frequent_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with more than ten orders and their mean gap in days."""
    return frequent_shoppers(_orders(spark, tables_dir))


def q_user_product_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, products bought with repeats, distinct, and joined as text."""
    return user_product_lists(_orders(spark, tables_dir), _lines(spark, tables_dir))


def q_first_product_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first product put into the cart of every order."""
    return first_product_per_order(_lines(spark, tables_dir))


def q_order_sequence_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the same user's previous and next order."""
    return order_sequence_neighbors(_orders(spark, tables_dir))


ORDERS_PER_USER_SQL = "SELECT user_id, count(*) AS orders FROM shop_orders GROUP BY user_id"

ITEMS_PER_ORDER_SQL = """
WITH l AS (SELECT order_id, count(*) AS n FROM order_products GROUP BY order_id),
j AS (SELECT o.user_id, coalesce(l.n, 0) AS n FROM shop_orders o LEFT JOIN l USING (order_id))
SELECT user_id, count(*) AS orders, sum(n)::BIGINT AS lines, sum(n) / count(*) AS avg_items,
       sum(n) / (sum(n) + count(*) FILTER (WHERE n = 0)) AS matched_ratio
FROM j GROUP BY user_id"""

ORDER_LINE_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products
           FROM order_products GROUP BY order_id)
SELECT coalesce(o.order_id, l.order_id) AS order_id, o.order_id IS NOT NULL AS has_header, o.user_id,
       coalesce(l.lines, 0)::BIGINT AS lines, coalesce(l.products, 0)::BIGINT AS products
FROM shop_orders o FULL JOIN l ON o.order_id = l.order_id"""

FREQUENT_SHOPPERS_SQL = r"""
SELECT user_id, count(*) AS orders,
       avg(CASE WHEN regexp_matches(days_since_prior_order, '\S')
                 AND regexp_matches(days_since_prior_order,
                                    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(days_since_prior_order AS DOUBLE) END) AS avg_gap
FROM shop_orders GROUP BY user_id HAVING count(*) > 10"""

USER_PRODUCT_LISTS_SQL = """
WITH j AS (SELECT o.user_id, p.product_id FROM order_products p JOIN shop_orders o USING (order_id))
SELECT user_id, list(product_id ORDER BY TRY_CAST(product_id AS BIGINT), product_id) AS all_products,
       list(DISTINCT product_id ORDER BY TRY_CAST(product_id AS BIGINT), product_id) AS distinct_products,
       array_to_string(list(DISTINCT product_id ORDER BY TRY_CAST(product_id AS BIGINT), product_id), ',')
         AS product_text
FROM j GROUP BY user_id"""

FIRST_PRODUCT_PER_ORDER_SQL = """
SELECT order_id, arg_min(product_id, (TRY_CAST(add_to_cart_order AS INTEGER),
                                      TRY_CAST(product_id AS BIGINT), product_id)) AS product_id,
       min(TRY_CAST(add_to_cart_order AS INTEGER)) AS add_to_cart_order
FROM order_products GROUP BY order_id"""

ORDER_SEQUENCE_NEIGHBORS_SQL = """
SELECT order_id, user_id, TRY_CAST(order_number AS INTEGER) AS order_number,
  lag(order_id) OVER w AS prev_order_id, lead(order_id) OVER w AS next_order_id,
  lag(order_dow, 1, '-1') OVER w AS prev_dow
FROM shop_orders
WINDOW w AS (PARTITION BY user_id ORDER BY TRY_CAST(order_number AS INTEGER),
             TRY_CAST(order_id AS BIGINT), order_id)"""
