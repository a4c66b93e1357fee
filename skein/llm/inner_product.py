"""Exact top-k search by inner product with a ball tree per shard.

A node of the tree knows its centre and radius, so no vector in it can score
more than the query's product with the centre plus the query's length times the
radius. A query takes leaves by that upper bound, highest first, and stops when
the next bound is below its kth score so far. Every query first searches one
shard; the kth score found there is the least that any other shard must beat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.vector_shards import LEAF, best_of, build_shards, query_blocks, search_shards, usable, visit_leaves
from skein.sources.tables import read_table


def ball_tree(matrix: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, list[list[int]]]:
    """Leaves, every node's centre and radius, and for each leaf the nodes on its path."""
    leaves, paths, centres, radii = [], [], [], []
    todo = [(np.arange(len(matrix)), [])]
    while todo:
        rows, path = todo.pop()
        points = matrix[rows]
        centre = points.mean(0)
        away = np.linalg.norm(points - centre, axis=1)
        centres.append(centre)
        radii.append(away.max())
        path = [*path, len(centres) - 1]
        if len(rows) <= LEAF:
            leaves.append(rows)
            paths.append(path)
            continue
        one = points[away.argmax()]
        two = points[np.linalg.norm(points - one, axis=1).argmax()]
        half = np.argpartition(points @ (two - one), len(rows) // 2)
        todo += [(rows[half[:len(rows) // 2]], path), (rows[half[len(rows) // 2:]], path)]
    return leaves, np.array(centres), np.array(radii), paths


def search_balls(k: int):
    def search(queries, floor, matrix, tree):
        leaves, centres, radii, paths = tree
        bounds = queries @ centres.T + np.linalg.norm(queries, axis=1)[:, None] * radii
        bounds = bounds + np.abs(bounds) * 1e-9 + 1e-6  # rounding must not hide a tie
        most = np.stack([bounds[:, path].min(1) for path in paths], axis=1)

        def going(active, leaf, kth):
            return most[active, leaf] >= kth

        return visit_leaves(queries, matrix, leaves, (-most).argsort(1), going, k + 1, floor)

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products per query.

    Both tables have ``vec_id`` and ``vector`` of whole numbers, small enough
    that scores stay below 2**53. A vector is never its own result. Null ids,
    and vectors that are null, empty or not finite take no part; vectors of
    another length are not compared. Repeated rows count once, ties go to the
    smaller id, and fewer than ``k`` candidates give fewer rows.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<double>")).where(
            F.col("id").isNotNull() & usable(F.col("vector")))

    shards = build_shards(clean(vectors), k, ball_tree)
    queries = clean(queries).distinct()
    first = query_blocks(queries.withColumn("floor", F.lit(float("-inf"))))
    start = best_of(search_shards(shards, first, k, search_balls(k), "long", home=True), k)
    floors = start.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    known = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    return best_of(search_shards(shards, query_blocks(known), k, search_balls(k), "long"), k)


def q_top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.when(usable(F.col("embedding")), steps)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", finite.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
