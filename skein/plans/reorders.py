"""What users buy again: the chance that a user's next order holds a product they already know.

A logistic regression learns from every order marked ``train`` how the user's
earlier (``prior``) orders tell which known products return. All its inputs come
from prior orders, so the lines of an order to be scored are never looked at.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import parse_finite
from skein.sources.tables import read_table

INPUTS = ["share", "times", "idle", "streak", "product_return", "orders"]


def known_products(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per user and product of their prior orders, with the model's inputs.

    ``share`` of the orders since the first one with the product that hold it, how many
    ``times`` it was bought, ``idle`` orders since, whether the last order had it
    (``streak``), how often buyers of the product return to it, and the user's ``orders``.
    """
    prior = orders.where("eval_set = 'prior'").select("order_id", "user_id", parse_finite("order_number").alias("number"))
    bought = lines.select("order_id", "product_id").distinct().join(prior, "order_id").groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("number").alias("first"), F.max("number").alias("last"))
    users = prior.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_orders"), F.max("number").alias("latest"))
    products = bought.groupBy("product_id").agg(
        ((F.count_if(F.col("n") > 1) + 1) / (F.count(F.lit(1)) + 2)).alias("product_return"))
    idle = F.coalesce(F.col("latest") - F.col("last"), F.lit(0.0))
    span = F.coalesce(F.col("latest") - F.col("first"), F.lit(0.0)) + 1
    return bought.join(users, "user_id").join(products, "product_id").select(
        "user_id", "product_id", (F.col("n") / F.greatest(span, "n")).alias("share"), F.log1p("n").alias("times"),
        F.log1p(idle).alias("idle"), (idle == 0).cast("double").alias("streak"), "product_return",
        F.log1p("user_orders").alias("orders"))


def next_order_reorders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, user_id, product_id, probability`` for each test order and known product of its user.

    Repeated lines count once and lines without an order header are ignored. The
    probability is NULL if there is no train order to learn from.
    """
    known = known_products(orders, lines)
    asked = orders.where("eval_set IN ('train', 'test')").select("order_id", "user_id", "eval_set")
    cases = VectorAssembler(inputCols=INPUTS, outputCol="features").transform(asked.join(known, "user_id")).select(
        "order_id", "user_id", "product_id", "eval_set", "features").checkpoint()
    test = cases.where("eval_set = 'test'")
    bought = lines.select("order_id", "product_id", F.lit(1.0).alias("label")).distinct()
    train = cases.where("eval_set = 'train'").join(bought, ["order_id", "product_id"], "left").fillna(0.0, ["label"])
    if train.isEmpty():
        return test.select("order_id", "user_id", "product_id", F.lit(None).cast("double").alias("probability"))
    model = LogisticRegression(family="binomial", regParam=1e-4).fit(train)
    return model.transform(test).select("order_id", "user_id", "product_id",
                                        vector_to_array("probability")[1].alias("probability"))


def q_next_order_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products each user will buy again in their next order."""
    return next_order_reorders(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_products"))
