"""Rank documents for text queries by shared terms, through buckets of similar length.

A document is a sparse vector: for each term of the queries, how much the term
counts in it (its impact). A score is the inner product of these impacts with
the query's term weights, so vectors that are short cannot score high.

1. One pass over the texts counts the queries' terms in every document. Totals
   over all documents give the term weights and each document's impacts.
2. Spark orders the vectors by length, longest first, in ranges. A search takes
   them in buckets of similar length.
3. By the Cauchy-Schwarz inequality, a bucket cannot hold a result for a query
   if the product of both lengths is below the query's kth score so far.
4. Inside a bucket, the query's heaviest coordinates are added up, and the same
   inequality bounds what the others can add. Documents whose bound reaches the
   kth score are scored exactly, in integers.

The first bucket of every range is searched first, in one job; the kth scores
found there are the least that all other buckets must reach.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.best_rows import best_rows
from skein.llm.word_hashes import PUNCTUATION, words_of
from skein.operators.ordering import top_k_per_group
from skein.session import scratch_path, shuffle_partitions
from skein.sources.tables import read_table

#: Documents in a bucket: a power of two.
BUCKET = 1024
#: The coordinates of a query that are added up before the rest is bounded.
HEAVIEST = 8
#: About so many terms of queries are searched at once; more queries take several passes.
TERMS_AT_ONCE = 1 << 16
#: Rounding may not hide a result.
SLACK = 1 + 1e-9


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct terms of each query, as hashes."""
    def run(batches):
        for batch in batches:
            for found in words_of(batch.column(1), PUNCTUATION):
                ids = batch.column(0).slice(found.first, len(found.counts))
                rows = np.repeat(np.arange(len(found.counts)), found.counts)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(found.hashes().view(np.int64))],
                                                 names=["item_id", "term"])

    return queries.mapInArrow(run, "item_id long, term long").distinct()


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, times`` of each document with a term.

    ``n`` counts all its terms with repeats; ``terms`` are places in the sorted
    ``vocabulary``.
    """
    def run(batches):
        for batch in batches:
            for found in words_of(batch.column(1), PUNCTUATION):
                size, h = len(found.counts), found.hashes()
                place = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
                known = vocabulary[place] == h
                row = np.repeat(np.arange(size), found.counts)[known]
                pairs, times = np.unique(row * len(vocabulary) + place[known], return_counts=True)
                row, term = np.divmod(pairs, len(vocabulary))
                ends = pa.array(np.searchsorted(row, np.arange(size + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term, times)]
                counted = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(found.first, size), pa.array(found.counts, pa.int64()), *lists],
                    names=["doc_id", "n", "terms", "times"])
                yield counted.filter(pa.array(found.counts > 0))

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def term_weights(held_by: np.ndarray, documents: int) -> np.ndarray:
    """The weight of terms that ``held_by`` of all documents hold: the rarer, the heavier."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held_by.tolist()], np.int64)


def impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, total: int) -> DataFrame:
    """``doc_id, length, terms, impacts``: longer documents need more repeats for the same impact."""
    def run(batches):
        for batch in batches:
            n = batch.column(1).to_numpy()
            scale = 50 + 50 * n * documents // total
            terms = batch.column(2)
            at = terms.offsets.to_numpy()
            place, times = terms.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), np.diff(at))
            impact = 1_000_000_000 * times // (1000 * times + 20 * scale[row])
            squares = np.bincount(row, weights[place] * impact.astype(float) ** 2, len(n))
            impacts = pa.ListArray.from_arrays(pa.array(at - at[0], pa.int32()), pa.array(impact, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.sqrt(squares)), terms, impacts],
                                             names=["doc_id", "length", "terms", "impacts"])

    return counted.mapInArrow(run, "doc_id long, length double, terms array<int>, impacts array<int>").where("length > 0")


def _spans(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[0], first[0] + 1, ...``: ``count`` numbers from each ``first``, one after another."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Queries:
    """Some queries' terms, and the best documents found for each so far."""

    def __init__(self, item: np.ndarray, term: np.ndarray, weights: np.ndarray, k: int, floor: np.ndarray):
        """``item`` (from 0) and ``term`` give the queries' terms, ``floor`` the least score of interest."""
        order = np.lexsort([term, -weights[term], item])
        self.item, self.term, self.k, self.floor = item[order], term[order], k, floor.copy()
        self.weight, self.weights = weights[self.term], weights
        self.count = np.bincount(item, minlength=len(floor))
        self.start = np.cumsum(self.count) - self.count
        heavy = np.arange(len(item)) - self.start[self.item] < HEAVIEST
        self.heavy = np.flatnonzero(heavy)
        self.length = np.sqrt(np.bincount(self.item, self.weight, len(floor)))
        self.rest = np.sqrt(np.bincount(self.item, self.weight * ~heavy, len(floor)))
        self.found = np.empty((3, 0), np.int64)  # query, score, document

    def search(self, docs: np.ndarray, length: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Look through one bucket; document ``i`` has the coordinates from ``ends[i]`` to ``ends[i + 1]``."""
        asking = self.length * length.max() * SLACK >= self.floor
        if not asking.any():
            return
        row = np.repeat(np.arange(len(docs)), np.diff(ends))
        by_term = np.argsort(terms, kind="stable")
        sorted_terms = terms[by_term]
        heavy = self.heavy[asking[self.item[self.heavy]]]
        lo = np.searchsorted(sorted_terms, self.term[heavy])
        count = np.searchsorted(sorted_terms, self.term[heavy], "right") - lo
        hit = by_term[_spans(lo, count)]
        cell = np.repeat(self.item[heavy], count) * len(docs) + row[hit]
        added = np.repeat(self.weight[heavy], count) * impacts[hit].astype(float)
        shape = len(self.floor), len(docs)
        summed = np.bincount(cell, added, shape[0] * shape[1]).reshape(shape)
        squares = np.bincount(cell, added * impacts[hit], shape[0] * shape[1]).reshape(shape)
        others = np.sqrt(np.maximum(length ** 2 * SLACK - squares, 0))
        bound = (summed + self.rest[:, None] * others) * SLACK
        query, doc = np.nonzero((bound >= self.floor[:, None]) & asking[:, None])
        if len(query):
            self._keep(query, self._scores(query, doc, row * len(self.weights) + terms, impacts), docs[doc])

    def _scores(self, query: np.ndarray, doc: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """The exact scores of pairs; ``keys`` number the coordinates by document and term, in order."""
        count = self.count[query]
        at = _spans(self.start[query], count)
        wanted = np.repeat(doc, count) * len(self.weights) + self.term[at]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        parts = np.where(keys[place] == wanted, self.weight[at] * impacts[place].astype(np.int64), 0)
        return np.add.reduceat(parts, np.cumsum(count) - count)

    def _keep(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        """Add results and keep each query's best ``k``, ties to the smaller document id."""
        new = np.array([query, score, doc])[:, score >= self.floor[query]]
        self.found, nth = best_rows(np.concatenate([self.found, new], axis=1), self.k)
        last = self.found[:, nth == self.k - 1]
        self.floor[last[0]] = np.maximum(self.floor[last[0]], last[1])


def _search(vectors: DataFrame, items: np.ndarray, item: np.ndarray, term: np.ndarray, weights: np.ndarray, k: int,
            floor: np.ndarray) -> DataFrame:
    """``item_id, doc_id, score``: each task's best ``k`` documents for every query."""
    def run(batches):
        queries = Queries(item, term, weights, k, floor)
        for batch in batches:
            for first in range(0, batch.num_rows, BUCKET):
                part = batch.slice(first, BUCKET)
                ends = part.column(2).offsets.to_numpy()
                queries.search(part.column(0).to_numpy(), part.column(1).to_numpy(), ends - ends[0],
                               part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy())
        query, score, doc = queries.found
        yield pa.RecordBatch.from_arrays([pa.array(items[query]), pa.array(doc), pa.array(score)],
                                         names=["item_id", "doc_id", "score"])

    return vectors.select("doc_id", "length", "terms", "impacts").mapInArrow(run, "item_id long, doc_id long, score long")


def _rank_some(docs: DataFrame, item: np.ndarray, term: np.ndarray, k: int) -> DataFrame:
    """The best documents of a bounded number of queries, given by ids and hashed terms."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    vocabulary, term = np.unique(term.view(np.uint64), return_inverse=True)
    items, item = np.unique(item, return_inverse=True)
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    documents, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for place, count in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row a term
        held_by[place] = count
    weights = term_weights(held_by, documents)

    number = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # of a row within its range
    order = [F.desc("length"), F.asc("doc_id")]
    vectors = impact_vectors(counted, weights, documents, total).repartitionByRange(
        shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    vectors = stored(vectors.withColumn("is_first", number < BUCKET), "impact-vectors")
    floor = np.ones(len(items), np.int64)
    first = stored(_search(vectors.where("is_first"), items, item, term, weights, k, floor), "first-buckets")
    kth = top_k_per_group(first, ["item_id"], [F.desc("score"), F.asc("doc_id")], k).where(F.col("rank") == k)
    for row in kth.collect():  # at most one row a query
        floor[np.searchsorted(items, row["item_id"])] = row["score"]
    return first.union(_search(vectors.where("not is_first"), items, item, term, weights, k, floor))


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` for each of ``queries``.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; other
    columns are ignored. Terms are runs of letters and digits, where every
    character beyond ASCII counts as a letter and A-Z as a-z. A document that
    shares no term of any weight is no result, so a query may have fewer than
    ``k``. Equal scores are ranked by document id. Rows without an id take no
    part; null and empty texts have no terms. Query rows with the same id are one
    query with all their terms; document rows are documents of their own, even if
    they repeat an id. Empty tables give no rows.
    """
    spark = docs.sparkSession

    def clean(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(name).cast("long"), F.col("text").cast("string")).where(F.col(name).isNotNull())

    docs, path = clean(docs, "doc_id"), scratch_path(spark, "query-terms")
    query_terms(clean(queries, "item_id")).write.parquet(path)
    terms = spark.read.parquet(path)
    passes = math.ceil(terms.count() / TERMS_AT_ONCE)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for nth in range(passes):
        some = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == nth).toPandas()
        if len(some):
            found = found.union(_rank_some(docs, some["item_id"].to_numpy(), some["term"].to_numpy(), k))
    ranked = top_k_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def q_ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
