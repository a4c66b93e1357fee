"""What shoppers put into one order together, as rules for cross-selling.

A basket is the set of products of one order. Products too rare to stand in any
rule are dropped before baskets are gathered: those that stay are few, so that
even the basket of an endless order is short.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.sources.tables import read_table


def frequent_sets(lines: DataFrame, percent: int = 1) -> tuple[DataFrame, int]:
    """``products, baskets`` of every product set that ``percent`` of all baskets hold whole, and the number of baskets.

    ``products`` is sorted. Repeated lines count once; a line without a product or order is ignored.
    """
    held = lines.select("order_id", "product_id").dropna().distinct()
    total = held.select("order_id").distinct().count()
    needed = max(-(-total * percent // 100), 1)
    common = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed)
    baskets = held.join(common.select("product_id"), "product_id", "left_semi").groupBy("order_id").agg(
        F.collect_list("product_id").alias("items")).checkpoint()
    # The support is a share of these baskets; half a basket less keeps rounding from asking for one more.
    share = (needed - 0.5) / max(baskets.count(), 1)
    found = FPGrowth(itemsCol="items", minSupport=min(share, 1.0)).fit(baskets).freqItemsets
    return found.select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets")).checkpoint(), total


def basket_rules(lines: DataFrame, percent: int = 1) -> DataFrame:
    """``if_bought, then_bought, baskets, confidence, lift`` for every frequent set and each of its products.

    ``confidence`` is the share of the baskets with ``if_bought`` that also hold
    ``then_bought``; ``lift`` says how many times more often that is than in all baskets.
    """
    sets, total = frequent_sets(lines, percent)
    rules = sets.where(F.size("products") > 1).select("products", "baskets", F.explode("products").alias("then_bought"))
    rules = rules.withColumn("others", F.array_remove("products", F.col("then_bought")))
    having = sets.select(F.col("products").alias("others"), F.col("baskets").alias("with_others"))
    alone = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("then_bought"), F.col("baskets").alias("with_it"))
    confidence = F.col("baskets") / F.col("with_others")
    return rules.join(having, "others").join(alone, "then_bought").select(
        F.array_join("others", ",").alias("if_bought"), "then_bought", "baskets", confidence.alias("confidence"),
        (confidence / (F.col("with_it") / F.lit(total))).alias("lift"))


def q_basket_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in at least one percent of all orders, as rules."""
    return basket_rules(read_table(spark, tables_dir, "order_products"))


BASKET_RULES_SQL = """
WITH RECURSIVE held AS (SELECT DISTINCT order_id, product_id FROM order_products),
total AS (SELECT count(DISTINCT order_id) AS n FROM held),
single AS (SELECT product_id, list(order_id) AS orders FROM held GROUP BY product_id
           HAVING 100 * count(*) >= (SELECT n FROM total)),
sets AS (
  SELECT [product_id] AS products, orders FROM single
  UNION ALL
  SELECT list_append(s.products, f.product_id), list_intersect(s.orders, f.orders)
  FROM sets s JOIN single f ON f.product_id > s.products[-1]
  WHERE 100 * len(list_intersect(s.orders, f.orders)) >= (SELECT n FROM total)),
counted AS (SELECT products, len(orders) AS baskets FROM sets),
rules AS (SELECT products, baskets, unnest(products) AS then_bought FROM counted WHERE len(products) > 1),
split AS (SELECT *, list_filter(products, lambda p: p <> then_bought) AS others FROM rules)
SELECT array_to_string(r.others, ',') AS if_bought, r.then_bought, r.baskets, r.baskets / o.baskets AS confidence,
       (r.baskets / o.baskets) / (t.baskets / (SELECT n FROM total)) AS lift
FROM split r JOIN counted o ON o.products = r.others JOIN counted t ON t.products = [r.then_bought]"""
