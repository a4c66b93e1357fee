"""Lexical search against scores worked out document by document."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.llm import lexical_search
from skein.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def scores_one_by_one(docs, queries, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None and terms(text)]
    total = sum(c.total() for _, c in counts)
    found = []
    for item in sorted({item for item, _ in queries if item is not None}):
        asked = {t for i, text in queries if i == item for t in terms(text)}
        ranked = []
        for doc, count in counts:
            scale = 50 + 50 * count.total() * len(counts) // total
            score = 0
            for term in asked & set(count):
                held_by = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held_by + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 20 * scale))
            if score > 0:
                ranked.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(ranked)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def docs():
    words = "alpha beta Gamma delta épée 東京 one two three four".split()
    texts = [" ".join(words[(i * j) % 10] for j in range(1, 2 + i % 9)) for i in range(60)]
    odd = [None, "", " \n", "...", "ALPHA-beta;alpha", "x" * 5000, "gamma " * 3000]
    return list(enumerate(texts + texts[:20] + odd)) + [(None, "alpha")]  # copies tie, and go by id


QUERIES = [(3, "alpha, beta! alpha"), (1, "épée 東京"), (7, "Four two"), (8, None), (9, ""), (10, "unheard"), (None, "one"),
           (11, "alpha beta gamma delta épée 東京 one two three four x"), (7, "three")]


@pytest.mark.parametrize("bucket", [4, 1024])
def test_ranks_equal_scores_worked_out_one_by_one(spark, docs, monkeypatch, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "HEAVIEST", 2)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("not a score"))
    found = ranked_documents(table, spark.createDataFrame(QUERIES, "item_id long, text string"), 5)
    assert sorted(map(tuple, found.collect())) == scores_one_by_one(docs, QUERIES, 5)


def test_more_queries_take_several_passes(spark, docs, monkeypatch):
    table = spark.createDataFrame(docs[:30], "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 8)
    found = ranked_documents(table, queries, 3)
    assert sorted(map(tuple, found.collect())) == scores_one_by_one(docs[:30], QUERIES, 3)


def test_no_documents_or_no_queries_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_documents(none, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert ranked_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"),
                            none.withColumnRenamed("doc_id", "item_id")).count() == 0
