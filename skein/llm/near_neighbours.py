"""Approximate nearest neighbours by cosine through low-dimensional projections.

Every unit vector is projected onto a few Gaussian directions and indexed by a
kd-tree there. For a query, tree leaves are taken in order of projected distance
and their vectors verified with the true cosine. The ratio of projected to true
squared distance follows a chi-square distribution, so once the next leaf is so
far that a closer neighbour would land there only with a small chance, the
query stops.
"""

from __future__ import annotations

from math import factorial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.vector_shards import LEAF, best_of, build_shards, query_blocks, search_shards, usable, visit_leaves
from skein.sources.tables import read_table

DIRECTIONS = 8  # even, for the closed form of the chi-square distribution
#: The accepted chance that a nearer neighbour lies beyond the point of stopping.
MISS_CHANCE = 0.02


def directions(dim: int) -> np.ndarray:
    return np.random.default_rng(dim).normal(size=(dim, DIRECTIONS))


def chi_square_tail(x: np.ndarray) -> np.ndarray:
    """The chance of a chi-square value above ``x`` with ``DIRECTIONS`` degrees of freedom."""
    half = np.minimum(x, 1400) / 2
    return np.exp(-half) * sum(half ** i / factorial(i) for i in range(DIRECTIONS // 2))


def kd_tree(matrix: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Leaves of projected unit vectors with each leaf's lower and upper corner."""
    points = matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ directions(matrix.shape[1])
    leaves, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        half = np.argpartition(points[rows, axis], len(rows) // 2)
        todo += [rows[half[:len(rows) // 2]], rows[half[len(rows) // 2:]]]
    return leaves, np.array([points[r].min(0) for r in leaves]), np.array([points[r].max(0) for r in leaves])


def search_projected(k: int, miss_chance: float):
    def search(queries, floor, matrix, tree):
        leaves, low, high = tree
        queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        at = (queries @ directions(queries.shape[1]))[:, None]
        far = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(2)

        def going(active, leaf, kth):
            true = np.where(np.isfinite(kth), np.maximum(2 - 2 * kth, 1e-12), np.inf)
            return chi_square_tail(far[active, leaf] / true) > miss_chance

        unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        return visit_leaves(queries, unit, leaves, far.argsort(1), going, k + 1, floor)

    return search


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, k: int = 5, miss_chance: float = MISS_CHANCE) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` nearest found in ``vectors``.

    Both tables have ``vec_id, embedding``. A vector is never its own neighbour.
    Null ids, and vectors that are null, empty, zero or not finite take no part;
    vectors of another length are not compared. Repeated rows count once, and
    ties go to the smaller id. Fewer than ``k`` candidates give fewer rows.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).where(
            F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    shards = build_shards(clean(vectors), k, kd_tree)
    blocks = query_blocks(clean(queries).distinct().withColumn("floor", F.lit(float("-inf"))))
    return best_of(search_shards(shards, blocks, k, search_projected(k, miss_chance), "double"), k)


def q_nearest_by_cosine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"))
