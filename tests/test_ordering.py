"""The range-sliced window operator must equal plain windows, including hot groups."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from skein.operators.ordering import WindowSpec, ordered_window, top_k_per_group
from skein.operators.ranks import rank_values


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # one hot group with most rows, a few small ones, repeated order values and NULL values
        g = "hot" if i % 10 < 7 else f"g{i % 13}"
        v = None if i % 97 == 0 else rnd.randint(-5, 40)
        rows.append((g, rnd.randint(0, 60), rnd.randint(0, 3), v))
    return rows


def test_ordered_window_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "g string, k int, t int, v int")
    tie = [F.col("k").asc()]
    order = [F.col("k").asc(), F.col("t").asc(), F.col("v").asc_nulls_first()]
    got = ordered_window(df, ["g"], tie, order, [
        WindowSpec("rn", "row_number"), WindowSpec("rk", "rank"), WindowSpec("dr", "dense_rank"),
        WindowSpec("srows", "sum_rows", "v"), WindowSpec("srange", "sum_range", "v"),
        WindowSpec("srem", "sum_remaining", "v"), WindowSpec("lag1", "lag", "v", 1),
        WindowSpec("lag2", "lag", "v", 2, -1), WindowSpec("lead1", "lead", "v", 1),
        WindowSpec("lead2", "lead", "v", 2), WindowSpec("mx", "max_before", "v")],
        num_partitions=11)
    w = Window.partitionBy("g").orderBy(*order)
    wt = Window.partitionBy("g").orderBy(*tie)
    exp = df.select(
        "g", "k", "t", "v", F.row_number().over(w).alias("rn"), F.rank().over(wt).alias("rk"),
        F.dense_rank().over(wt).alias("dr"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("srows"),
        F.sum("v").over(wt.rangeBetween(Window.unboundedPreceding, 0)).alias("srange"),
        F.sum("v").over(w.rowsBetween(0, Window.unboundedFollowing)).alias("srem"),
        F.lag("v", 1).over(w).alias("lag1"), F.lag("v", 2, -1).over(w).alias("lag2"),
        F.lead("v", 1).over(w).alias("lead1"), F.lead("v", 2).over(w).alias("lead2"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"))
    cols = exp.columns
    key = ["g", "rn"]
    a = [tuple(r) for r in got.select(*cols).orderBy(*key).collect()]
    b = [tuple(r) for r in exp.orderBy(*key).collect()]
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:3]


def test_rank_ties(spark):
    df = spark.createDataFrame([(i, i % 17) for i in range(500)], "id int, s int")
    got = {r["id"]: r["rank"] for r in rank_values(df, "s").collect()}
    for i in range(500):
        assert got[i] == 1 + sum(1 for j in range(500) if j % 17 > i % 17)


def test_a_value_of_most_rows_is_ranked_as_one_row(spark):
    rows = [("a", 0.0)] * 900 + [("a", 2.0), ("a", -0.0), ("a", None), ("a", float("nan")), (None, 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    found = rank_values(df, "v", ["g"], "r", "d").distinct().collect()
    assert {(r.g, str(r.v).lstrip("-"), r.r, r.d) for r in found} == {
        ("a", "nan", 1, 1), ("a", "2.0", 2, 2), ("a", "0.0", 3, 3), ("a", "None", 904, 4), (None, "7.0", 1, 1), (None, "5.0", 2, 2)}


def test_top_k_per_group_keeps_all_when_k_is_zero(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "g string, v int")
    assert top_k_per_group(df, ["g"], [F.col("v").desc()], 0).count() == 3
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 1).collect()
    assert sorted((r["g"], r["v"]) for r in top) == [("a", 2), ("b", 3)]


def test_ordered_window_on_empty_input_keeps_its_columns(spark):
    df = spark.createDataFrame([], "g string, k int, v int")
    order = [F.col("k").asc()]
    out = ordered_window(df, ["g"], order, order, [
        WindowSpec("rn", "row_number"), WindowSpec("s", "sum_rows", "v"),
        WindowSpec("p", "lag", "v", 1, 0), WindowSpec("n", "lead", "v", 1)])
    assert out.columns == ["g", "k", "v", "rn", "s", "p", "n"] and out.count() == 0
    assert rank_values(df, "k").count() == 0


def test_suffix_columns_allows_a_self_join(spark):
    from skein.operators.joins import suffix_columns
    df = spark.createDataFrame([(1, "a"), (2, "a")], "id int, k string")
    pairs = df.join(suffix_columns(df), F.col("k") == F.col("kCopy")).where(F.col("id") < F.col("idCopy"))
    assert [(r.id, r.idCopy) for r in pairs.collect()] == [(1, 2)]
