"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import scratch_path


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or not larger) neighbours to its smallest neighbour."""
    if larger:
        around = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(least.toDF("a", "b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``), with the smallest node as root.

    Alternates two steps that replace a node's links by links to its smallest
    neighbour until nothing changes, about log(nodes) times. Every step is
    aggregations and joins and is stored, so lost executors cost one step. Steps
    go to ``folder``, or else to a new one that stays.
    """
    spark = edges.sparkSession
    folder, steps = folder or scratch_path(spark, "components"), count()

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = f"{folder}/step={next(steps)}"
        df.write.parquet(path)
        df = spark.read.parquet(path)
        return df, tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = stored(edges.select("a", "b").where("a != b").distinct())
    before = None
    while state != before:
        before = state
        edges, state = stored(_star(_star(edges, True), False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
