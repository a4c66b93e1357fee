"""k-means over feature vectors, nearest-centre assignment, and pair distances.

Lloyd iterations: every round is one distributed pass that assigns each
point to its nearest centre and averages points per cluster with map-side
partial sums. Only the k centres (k x dims numbers) come back to the driver,
and they go out again as literals inside the next round's expression, so
nothing that grows with the data is collected or broadcast. The valid points
are persisted for the rounds and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.ordering import global_row_number
from skein.sources.tables import read_table

K = 3
DIMS = 8
MAX_ROUNDS = 100
TOLERANCE = 0.01
SEED = 7


def valid_points(points: DataFrame, dims: int = DIMS) -> DataFrame:
    """Rows whose features hold exactly ``dims`` numbers; repeats stay as separate points."""
    return points.where(F.col("features").isNotNull() & (F.size("features") == dims)
                        & ~F.exists("features", lambda x: x.isNull()))


def squared_distance(features: Column, center: list[float]) -> Column:
    terms = [(features[j] - F.lit(float(c))) * (features[j] - F.lit(float(c)))
             for j, c in enumerate(center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest(features: Column, centers: list[list[float]]) -> Column:
    """``struct(d2, id)`` of the nearest centre by squared distance; ties go to the lower id."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(features, c).alias("d2"), F.lit(i).alias("id"))
        for i, c in enumerate(centers)]))


def _means(df: DataFrame, key: Column, dims: int) -> dict[int, tuple[list[float], int]]:
    rows = df.groupBy(key.alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.col("features")[j]).alias(f"_m{j}") for j in range(dims)]).collect()
    return {r["_c"]: ([r[f"_m{j}"] for j in range(dims)], r["_n"]) for r in rows}


def initial_centers(points: DataFrame, k: int, seed: int, dims: int) -> list[list[float]]:
    """Means of k seeded pseudo-random groups of the points."""
    for attempt in range(10):
        group = F.pmod(F.xxhash64("point_id", F.lit(seed + attempt)), F.lit(k))
        means = _means(points, group, dims)
        if len(means) == k:
            return [means[i][0] for i in range(k)]
    raise ValueError("fewer distinct points than clusters")


def kmeans_fit(points: DataFrame, k: int = K, max_rounds: int = MAX_ROUNDS,
               tol: float = TOLERANCE, seed: int = SEED, dims: int = DIMS) -> DataFrame:
    """``(cluster_id, center, size, rounds)`` after Lloyd rounds until the summed L1
    movement of all centres falls below ``tol``. An empty cluster keeps its centre."""
    spark = points.sparkSession
    pts = valid_points(points, dims).select("point_id", "features").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        centers = initial_centers(pts, k, seed, dims)
        sizes = [0] * k
        rounds = 0
        for rounds in range(1, max_rounds + 1):
            means = _means(pts, nearest(F.col("features"), centers)["id"], dims)
            new = [means[i][0] if i in means else centers[i] for i in range(k)]
            sizes = [means[i][1] if i in means else 0 for i in range(k)]
            moved = sum(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
            centers = new
            if moved < tol:
                break
    finally:
        pts.unpersist()
    rows = [(i, [float(x) for x in centers[i]], int(sizes[i]), rounds) for i in range(k)]
    return spark.createDataFrame(
        rows, "cluster_id int, center array<double>, size bigint, rounds int")


def kmeans_assign(points: DataFrame, centers: DataFrame, dims: int = DIMS) -> DataFrame:
    """Nearest centre and its Euclidean distance for every valid point row."""
    rows = centers.orderBy("cluster_id").collect()  # k rows
    ids = [r["cluster_id"] for r in rows]
    best = nearest(F.col("features"), [list(r["center"]) for r in rows])
    out = valid_points(points, dims).select("point_id", best.alias("_b"))
    cluster = F.element_at(F.array(*[F.lit(i) for i in ids]), F.col("_b.id") + 1)
    return out.select("point_id", cluster.cast("int").alias("cluster_id"),
                      F.sqrt("_b.d2").alias("distance"))


def pair_metrics(a: Column, b: Column) -> dict[str, Column]:
    """Euclidean (rounded up to 2 places), Manhattan and cosine over the shorter length."""
    n = F.least(F.size(a), F.size(b))
    sa, sb = F.slice(a, 1, n), F.slice(b, 1, n)

    def total(arr):
        return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)

    sq = total(F.zip_with(sa, sb, lambda x, y: (x - y) * (x - y)))
    ab = total(F.zip_with(sa, sb, lambda x, y: F.abs(x - y)))
    dot = total(F.zip_with(sa, sb, lambda x, y: x * y))
    na = F.sqrt(total(F.transform(sa, lambda x: x * x)))
    nb = F.sqrt(total(F.transform(sb, lambda x: x * x)))
    ok = a.isNotNull() & b.isNotNull() & (n > 0)
    norms = na * nb
    return {
        "euclid": F.when(ok, F.ceil(F.sqrt(sq), 2).cast("double")),
        "manhattan": F.when(ok, ab),
        "cosine": F.when(ok & (norms > 0), dot / norms),
    }


def next_point_pairs(points: DataFrame) -> DataFrame:
    """Each distinct point id paired with the next one in id order, with distances."""
    distinct = points.dropDuplicates(["point_id"]).select("point_id", "features")
    numbered = global_row_number(distinct, [F.col("point_id").asc()], out="_g")
    a = numbered.select(F.col("_g").alias("_g"), F.col("point_id").alias("a"),
                        F.col("features").alias("_fa"))
    b = numbered.select((F.col("_g") - 1).alias("_g"), F.col("point_id").alias("b"),
                        F.col("features").alias("_fb"))
    pairs = a.join(b, "_g")
    m = pair_metrics(F.col("_fa"), F.col("_fb"))
    return pairs.select("a", "b", m["euclid"].alias("euclid"), m["manhattan"].alias("manhattan"),
                        m["cosine"].alias("cosine"))


def _points(spark, d):
    return read_table(spark, d, "feature_points")


def q_kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three k-means centres of the feature vectors."""
    return kmeans_fit(_points(spark, tables_dir))


def q_kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest fitted centre of every point."""
    pts = _points(spark, tables_dir)
    return kmeans_assign(pts, kmeans_fit(pts))


def q_point_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean, Manhattan and cosine scores of consecutive points."""
    return next_point_pairs(_points(spark, tables_dir))


POINT_PAIR_DISTANCES_SQL = """
WITH d AS (SELECT DISTINCT ON (point_id) point_id, features FROM feature_points),
p AS (SELECT point_id AS a, features AS fa, lead(point_id) OVER (ORDER BY point_id) AS b,
             lead(features) OVER (ORDER BY point_id) AS fb FROM d),
q AS (SELECT a, b, fa, fb, least(len(fa), len(fb)) AS n FROM p WHERE b IS NOT NULL),
m AS (SELECT a, b, n, fa IS NOT NULL AND fb IS NOT NULL AND n > 0 AS ok,
        list_sum(list_transform(range(1, n + 1), lambda i: (fa[i] - fb[i]) * (fa[i] - fb[i]))) AS sq,
        list_sum(list_transform(range(1, n + 1), lambda i: abs(fa[i] - fb[i]))) AS ab,
        list_sum(list_transform(range(1, n + 1), lambda i: fa[i] * fb[i])) AS dot,
        sqrt(list_sum(list_transform(range(1, n + 1), lambda i: fa[i] * fa[i]))) AS na,
        sqrt(list_sum(list_transform(range(1, n + 1), lambda i: fb[i] * fb[i]))) AS nb FROM q)
SELECT a, b,
  CASE WHEN ok THEN CAST(ceil(CAST(sqrt(sq) AS DECIMAL(38,12)) * 100) / 100 AS DOUBLE) END AS euclid,
  CASE WHEN ok THEN CAST(ab AS DOUBLE) END AS manhattan,
  CASE WHEN ok AND na * nb > 0 THEN dot / (na * nb) END AS cosine
FROM m"""
