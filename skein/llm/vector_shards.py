"""Search a stated set of query vectors against all vectors, shard by shard.

Vectors are dealt into shards of bounded size by a hash; each shard builds its
own tree and is stored once. Query blocks of bounded size visit every shard, and
each visit returns a query's best few, so what is shuffled is queries times
shards, never pairs of vectors. Equal vectors are stored once with their
smallest ids, so a very common vector is as cheap as any other.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import scratch_path

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
LEAF = 128
#: Leaves that a query visits before its bound is looked at again.
STRIDE = 4


def usable(vector: Column) -> Column:
    """Vectors that are not null or empty and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def build_shards(vectors: DataFrame, k: int, build: Callable[[np.ndarray], object]) -> DataFrame:
    """``dim, shard, shards, tree``: one stored row per shard of ``vectors`` (``id, vector``).

    ``build`` makes a shard's tree from its matrix, whose rows are in order of
    their smallest ids. Vectors of different length
    never share a shard.
    """
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = vectors.withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).withColumn("dim", F.size("vector"))
    sizes = distinct.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / SHARD_VECTORS).cast("int").alias("shards"))
    dealt = distinct.join(sizes, "dim").withColumn("shard", F.pmod(F.xxhash64("vector"), "shards").cast("int"))

    def make(key, table):
        table = table.take(pa.compute.sort_indices(pa.compute.list_element(table.column("ids"), 0)))
        matrix = np.array(table.column("vector").to_pylist(), float)
        ids = np.full((len(matrix), k + 1), -1, np.int64)
        copies = np.zeros(len(matrix), np.int64)
        for row, found in enumerate(table.column("ids").to_pylist()):
            ids[row, :len(found)], copies[row] = found, len(found)
        tree = pickle.dumps((matrix, ids, copies, build(matrix)))
        whole = [pa.array([x.as_py()], pa.int32()) for x in (key[0], key[1], table.column("shards")[0])]
        return pa.table([*whole, pa.array([tree], pa.binary())], names=["dim", "shard", "shards", "tree"])

    path = scratch_path(vectors.sparkSession, "vector-shards")
    dealt.groupBy("dim", "shard").applyInArrow(make, "dim int, shard int, shards int, tree binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def query_blocks(queries: DataFrame) -> DataFrame:
    """``dim, block, queries``: ``queries`` (``id, vector, floor``) gathered in bounded blocks."""
    queries = queries.withColumn("dim", F.size("vector"))
    sizes = queries.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("_blocks"))
    return queries.join(sizes, "dim").groupBy("dim", F.pmod(F.xxhash64("id"), "_blocks").alias("block")).agg(
        F.collect_list(F.struct("id", "vector", "floor")).alias("queries"))


def visit_leaves(queries: np.ndarray, points: np.ndarray, leaves: list[np.ndarray], order: np.ndarray,
                 going: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], k: int,
                 floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each query's ``k`` largest inner products and their rows, leaf by leaf in ``order``; ties go to the first rows.

    Every few leaves, ``going(active, next_leaf, kth)`` says which of the active
    queries must go on, given the next leaf and the kth score so far.
    """
    best = np.full((len(queries), k), -np.inf)
    rows = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for step in range(0, len(leaves), STRIDE):
        kth = np.maximum(best[active, -1], floor[active])
        active = active[going(active, order[active, step], kth)]
        if not len(active):
            break
        wanted = order[active, step:step + STRIDE]
        for leaf in np.unique(wanted):
            who = active[(wanted == leaf).any(1)]
            scores = np.concatenate([best[who], queries[who] @ points[leaves[leaf]].T], axis=1)
            found = np.concatenate([rows[who], np.broadcast_to(leaves[leaf], (len(who), len(leaves[leaf])))], axis=1)
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]  # the kth score comes last
            last = np.take_along_axis(scores, top[:, -1:], 1)
            cut = (scores == last).sum(1) > (np.take_along_axis(scores, top, 1) == last).sum(1)
            if cut.any():  # equal scores were cut: keep the first rows, which have the smallest ids
                top[cut] = np.lexsort((found[cut], -scores[cut]), axis=1)[:, :k]
            best[who], rows[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
    return best, rows


def search_shards(shards: DataFrame, blocks: DataFrame, k: int, search, score_type: str, home: bool = False) -> DataFrame:
    """``query_id, vec_id, score`` of each query's best ``k`` per shard, equal vectors' ids included.

    ``search(queries, floor, matrix, tree)`` returns scores and rows. With
    ``home``, a block visits one shard only.
    """
    shard_count = shards.select("dim", "shards").distinct()
    visits = F.sequence(F.lit(0), F.col("shards") - 1)
    if home:
        visits = F.array(F.pmod(F.col("block"), F.col("shards")).cast("int"))
    visiting = blocks.join(shard_count, "dim").select("dim", "queries", F.explode(visits).alias("shard"))
    joined = visiting.join(shards.select("dim", "shard", "tree"), ["dim", "shard"]).select("queries", "tree")

    def run(batches):
        for batch in batches:
            for asked, tree in zip(batch.column(0), batch.column(1)):
                matrix, ids, copies, index = pickle.loads(tree.as_py())
                names = asked.values.field("id").to_numpy()
                queries = asked.values.field("vector").flatten().to_numpy().reshape(len(names), -1)
                floor = asked.values.field("floor").to_numpy(zero_copy_only=False)
                scores, rows = search(queries, floor, matrix, index)
                q, c = np.nonzero(rows >= 0)
                row = rows[q, c]
                who = np.repeat(np.arange(len(row)), copies[row])
                nth = np.arange(len(who)) - np.repeat(np.cumsum(copies[row]) - copies[row], copies[row])
                found, query = ids[row[who], nth], names[q[who]]
                keep = found != query
                yield pa.RecordBatch.from_arrays([
                    pa.array(query[keep]), pa.array(found[keep]),
                    pa.array(scores[q, c][who][keep]).cast(pa.int64() if score_type == "long" else pa.float64())],
                    names=["query_id", "vec_id", "score"])

    return joined.mapInArrow(run, f"query_id long, vec_id long, score {score_type}")


def best_of(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores per query, ties to the smaller id."""
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
