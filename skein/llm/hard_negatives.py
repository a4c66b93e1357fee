"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

An anchor's positives are the best-scoring rows of its own label. Each opens a
window of scores, and the best rows of other labels inside it are its negatives.

Pairs of rows are scored inside tasks that read all vectors in order, against a
bounded number of anchors at a time. A task only passes on what can still
matter: its best few rows for each anchor, then its best few for each window.
These pairs are packed into keys of anchor, falling score and id. One shuffle by
anchor with a sort by key inside each partition (``repartition`` and
``sortWithinPartitions``, which Spark runs as one secondary sort) brings them in
the order in which an iterator opens windows and emits their negatives. It
holds a few open windows, never an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.best_rows import best_rows
from skein.llm.vector_shards import usable
from skein.operators.ordering import top_k_per_group
from skein.session import scratch_path, shuffle_partitions

#: Numbers in the vectors of the anchors that are scored at once: 8 MB.
ANCHOR_NUMBERS = 1 << 20
#: Pairs that a task scores at once.
PAIRS = 1 << 22
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Anchors:
    """A bounded number of anchors with vectors of one length."""

    def __init__(self, ids: list[int], labels: list[int], vectors: list[list[int]]):
        order = np.argsort(ids)
        self.ids, self.labels = np.array(ids, np.int64)[order], np.array(labels, np.int64)[order]
        self.vectors = np.array(vectors, float)[order]

    def scored(self, batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows in slices: their ids, which of them have an anchor's label, and every anchor's score."""
        size = max(PAIRS // len(self.ids), 1)
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                vectors = part.column(2).flatten().to_numpy().reshape(part.num_rows, -1)
                rows = np.unique(np.column_stack([part.column(0).to_numpy(), part.column(1).to_numpy(), vectors]), axis=0)
                scores = (self.vectors @ rows[:, 2:].T.astype(float)).astype(np.int64)
                yield rows[:, 0], rows[:, 1] == self.labels[:, None], scores


def _highest(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest wanted scores in each row, equal ones from the left."""
    width = scores.shape[1]
    keys = np.where(wanted, scores * width + np.arange(width)[::-1], np.iinfo(np.int64).min)
    top = np.argpartition(keys, -k, axis=1)[:, -k:] if k < width else np.broadcast_to(np.arange(width), scores.shape)
    row = np.repeat(np.arange(len(scores)), top.shape[1])
    kept = wanted[row, top.ravel()]
    return row[kept], top.ravel()[kept]


def _pairs(anchors: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchors), *map(pa.array, found[1:])], names=["anchor_id", "score", "id"])


def best_positives(vectors: DataFrame, anchors: Anchors, k: int) -> DataFrame:
    """``anchor_id, score, id``: the ``k`` best other rows with an anchor's label."""
    def run(batches):
        found = np.empty((3, 0), np.int64)
        for ids, same, scores in anchors.scored(batches):
            at, row = _highest(scores, same & (ids != anchors.ids[:, None]), k)
            found = np.unique(np.concatenate([found, [at, scores[at, row], ids[row]]], axis=1), axis=1)
            found, _ = best_rows(found, k)
        yield _pairs(anchors.ids[found[0]], found)

    found = vectors.mapInArrow(run, "anchor_id long, score long, id long").distinct()
    return top_k_per_group(found, ["anchor_id"], [F.desc("score"), F.asc("id")], k).drop("rank")


def window_negatives(vectors: DataFrame, anchors: Anchors, positives: np.ndarray, has: np.ndarray, k: int, low: int,
                     high: int) -> DataFrame:
    """``anchor_id, score, id``: each task's ``k`` best rows of another label in every window.

    ``positives`` has the scores of each anchor's positives, where ``has`` is true.
    """
    def run(batches):
        windows = positives.shape[1]
        found = np.empty((3, 0), np.int64)
        for ids, same, scores in anchors.scored(batches):
            new = []
            for nth in range(windows):
                positive = positives[:, nth, None]
                inside = (100 * scores >= low * positive) & (100 * scores <= high * positive) & has[:, nth, None]
                at, row = _highest(scores, inside & ~same & (ids != anchors.ids[:, None]), k)
                new.append([at * windows + nth, scores[at, row], ids[row]])
            found = np.unique(np.concatenate([found, *map(np.array, new)], axis=1), axis=1)
            found, _ = best_rows(found, k)
        found[0] //= windows
        found = np.unique(found, axis=1)
        yield _pairs(anchors.ids[found[0]], found)

    return vectors.mapInArrow(run, "anchor_id long, score long, id long")


def emit_windows(pairs: DataFrame, k: int, low: int, high: int) -> DataFrame:
    """The mined rows, from pairs in the order of their ``key``: anchor, falling score, positives first, id."""
    def rows(batches):
        anchor = before = None
        windows = []  # of the current anchor: positive, its score, negatives so far
        for batch in batches:
            key = batch.column(0)
            for now in zip(*(key.field(i).to_pylist() for i in range(4))):
                if now == before:
                    continue  # a repeated row
                before = now
                if now[0] != anchor:
                    anchor, windows = now[0], []
                score, other = -now[1], now[3]
                if not now[2]:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    if window[2] < k and low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        yield anchor, window[0], window[2], other, window[1], score

    def run(batches):
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = [column.split()[0] for column in MINED.split(", ")]
        some = []
        for row in rows(batches):
            some.append(row)
            if len(some) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], names=names)
                some = []
        if some:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), kinds)], names=names)

    return pairs.mapInArrow(run, MINED)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id, label, vector``, where vectors hold whole numbers
    and scores, their inner products, stay below 2**40. For each of an anchor's
    best ``positives`` other rows of its label, the best ``negatives`` rows of
    other labels whose score is between ``low`` and ``high`` percent of the
    positive's. Equal scores are ranked by id; fewer rows give fewer results. Rows
    with a null id or label, and vectors that are null, empty or not finite, take
    no part; vectors of another length are not compared. Repeated rows count
    once. Of anchors that share an id, the least label and vector counts. Other
    columns are ignored, and empty tables give no rows.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("vector")
        return df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(vector)).select(
            F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), vector.cast("array<long>"))

    base = scratch_path(spark, "hard-negatives")
    clean(vectors).write.parquet(f"{base}/vectors")
    vectors = spark.read.parquet(f"{base}/vectors")
    asked = clean(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    asked.select("id", "row.*", F.size("row.vector").alias("dim")).write.parquet(f"{base}/anchors")
    anchors = spark.read.parquet(f"{base}/anchors")
    for dim, count in anchors.groupBy("dim").count().collect():  # one row for each length of vectors
        compared = vectors.where(F.size("vector") == dim)
        passes = -(-count * dim // ANCHOR_NUMBERS)
        for nth in range(passes):
            some = anchors.where((F.col("dim") == dim) & (F.pmod(F.xxhash64("id"), F.lit(passes)) == nth)).collect()
            if not some:
                continue
            asking = Anchors(*([row[c] for row in some] for c in ("id", "label", "vector")))
            near = best_positives(compared, asking, positives).collect()  # a few rows for each of these anchors
            scores, has = np.zeros((2, len(some), positives), np.int64)
            for row in near:
                at = np.searchsorted(asking.ids, row["anchor_id"])
                scores[at, has[at].sum()], has[at, has[at].sum()] = row["score"], 1
            found = window_negatives(compared, asking, scores, has.astype(bool), negatives, low, high)
            near = spark.createDataFrame(near, found.schema).withColumn("is_negative", F.lit(False))
            near.union(found.withColumn("is_negative", F.lit(True))).write.mode("append").parquet(f"{base}/pairs")
    pairs = spark.createDataFrame([], "anchor_id long, score long, id long, is_negative boolean")
    if not anchors.isEmpty():
        pairs = spark.read.schema(pairs.schema).parquet(f"{base}/pairs")
    key = F.struct("anchor_id", (-F.col("score")).alias("falling"), "is_negative", "id").alias("key")
    ordered = pairs.repartition(shuffle_partitions(spark), "anchor_id").select(key).sortWithinPartitions("key")
    return emit_windows(ordered, negatives, low, high)
