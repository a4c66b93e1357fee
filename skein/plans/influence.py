"""How influential each account is in the follow network (PageRank).

An account passes its influence on to those it follows, in equal parts. The
influence of accounts that follow nobody goes to all accounts alike, which only
scales every value by the same factor. So the repeated steps leave it out and
solve ``y = 1 + damping * (sum of y / follows over all followers)``; influences
are ``y`` divided by its sum.

Only accounts that follow somebody pass anything on, so the steps run on those
alone; all others get their value in one last step. After each step all values
are scaled so that their sum solves the equation, which leaves few steps to do.

Every join is a merge join. The values of all accounts are small enough to be
broadcast for a long time, but each step would send them through the driver anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.plans.friends import follow_edges
from skein.session import scratch_folder, scratch_path
from skein.sources.tables import read_table

DAMPING = 0.85


def _step(values: DataFrame, edges: DataFrame, accounts: DataFrame, damping: float) -> DataFrame:
    """``account, y, before``: the next value of each account and the one it had."""
    passed = edges.join(values.select("account", "y").hint("merge"), "account").select(
        F.col("friend").alias("account"), (F.col("y") * F.col("share")).alias("got"), F.lit(0.0).alias("y"))
    return passed.unionByName(accounts).groupBy("account").agg(
        (F.sum("got") * damping + 1).alias("y"), F.max("y").alias("before"))


def account_influence(lists: DataFrame, damping: float = DAMPING, tolerance: float = 1e-6) -> DataFrame:
    """``account, influence`` for every user and every name in a list; influences sum to 1.

    Repeated names and the user's own name in a list count for nothing. Values
    solve the equation within a relative error of ``tolerance``. No accounts, no rows.
    """
    spark = lists.sparkSession
    result = scratch_path(spark, "influence")
    with scratch_folder(spark, "influence-steps") as base:
        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{base}/{name}")
            return spark.read.parquet(f"{base}/{name}")

        pairs = follow_edges(lists).where("user_name != friend")
        follows = stored(pairs.groupBy("user_name").agg((1 / F.count(F.lit(1))).alias("share")), "follows")
        edges = stored(pairs.join(follows.hint("merge"), "user_name").select(F.col("user_name").alias("account"), "friend", "share"), "edges")
        passing = follows.select(F.col("user_name").alias("account"))
        inner = stored(edges.join(passing.select(F.col("account").alias("friend")).hint("merge"), "friend", "left_semi"), "inner")
        values, step, change = passing.withColumn("y", F.lit(1.0)), 0, 1.0
        # What is still wrong after a step is at most damping / (1 - damping) of its change.
        while change * damping > tolerance / 2 * (1 - damping):
            known = values.select("account", F.lit(0.0).alias("got"), "y")
            values = stored(_step(values, inner, known, damping), f"step{step}")
            n, rise = values.agg(F.count(F.lit(1)), F.sum(F.col("y") - F.col("before"))).first()
            scale = n / (n - rise) if n else 1.0
            values = values.select("account", ((F.col("y") - 1) * scale + 1).alias("y"), (F.col("before") * scale).alias("before"))
            change = values.agg(F.max(F.abs(F.col("y") - F.col("before")) / F.col("y"))).first()[0] or 0.0
            step += 1
        named = lists.select(F.col("user_name").alias("account")).unionByName(
            lists.select(F.explode("friends").alias("account"))).dropna().distinct()
        everyone = stored(_step(values, edges, named.select("account", F.lit(0.0).alias("got"), F.lit(0.0).alias("y")), damping), "all")
        total = everyone.agg(F.sum("y")).first()[0]
        everyone.select("account", (F.col("y") / F.lit(total)).alias("influence")).write.parquet(result)
    return spark.read.parquet(result)


def q_account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The influence of every account, where influential followers count more."""
    return account_influence(read_table(spark, tables_dir, "friend_list"))
