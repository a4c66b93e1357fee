"""Whom to follow: the users whose follow lists share the most names with a user's own.

Forming every pair of users that share a name costs the square of a popular
account's followers. Here only names with few followers form pairs. Users are
then grouped by the popular names they list: all members of a group share
equally many popular names with any other user, so groups are compared instead
of users. A group stops at the number of shared names that already gives
enough candidates, since users who share fewer can never come first, and takes
no more members of another group than it needs. The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.operators.ordering import WindowSpec, ordered_window, top_k_per_group
from skein.operators.pair_blocks import coded_lists, compare_in_blocks, pair_sums
from skein.plans.friends import EDGES_CTE_SQL, follow_edges
from skein.sources.tables import read_table

#: Followers from which a name counts as popular; a name below it forms at most the square of this many pairs.
POPULAR = 256


def _level(place):
    """0 for place 1, 1 for place 2, 2 for places 3 and 4, and so on: places 1 to 2**n are levels 0 to n."""
    return F.ceil(F.log2(place)).cast("int")


def _shared_rare(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Pairs that share a rare name, with all names they share."""
    rare = edges.where("not popular").select("friend", "user_name")
    pairs = rare.join(rare.withColumnRenamed("user_name", "suggestion"), "friend").where("user_name <> suggestion")
    counted = pairs.groupBy("user_name", "suggestion").agg(F.count(F.lit(1)).alias("rare"))
    own = users.select("user_name", F.col("stars").alias("_own"))
    other = users.select(F.col("user_name").alias("suggestion"), F.col("stars").alias("_other"))
    common = F.col("rare") + F.size(F.array_intersect("_own", "_other"))
    return counted.join(own, "user_name").join(other, "suggestion").select("user_name", "suggestion", common.alias("common"))


def _shared_stars(left: pa.Table, right: pa.Table, same: bool) -> Iterator[pa.RecordBatch]:
    """How many popular names every two teams share, for each of the two; a team shares all of its names with itself."""
    for one, two in [(left, right)] if same else [(left, right), (right, left)]:
        teams, others = (pa.concat_arrays(side["team"].chunks) for side in (one, two))
        members = pa.concat_arrays(two["members"].chunks)
        for lo, met, common in pair_sums(*coded_lists(one["stars"], two["stars"])[:2], lambda x, y: None):
            row, col = np.nonzero(met)
            yield pa.RecordBatch.from_arrays([teams.take(pa.array(lo + row)), others.take(pa.array(col)), pa.array(common[row, col]),
                                              members.take(pa.array(col))], names=["team", "other", "common", "others"])


def _shared_popular(users: DataFrame, n: int) -> DataFrame:
    """For each user, enough of those who share the most popular names: no one else can be among the first ``n``.

    A user may have to skip themself and everyone they follow, so they need
    ``n + 1 + follows`` candidates, rounded up to a power of two (``depth``).
    """
    fans = users.where(F.size("stars") > 0)
    groups = fans.groupBy("stars").agg(F.min("user_name").alias("team"), F.count(F.lit(1)).alias("members"))
    fans = fans.join(groups, "stars").select(
        "user_name", "team", _level(F.col("follows") + n + 1).alias("depth")).checkpoint()
    alike = compare_in_blocks(groups, "team", _shared_stars, "team string, other string, common long, others long").checkpoint()

    # The least number of shared names that still matters to a team at each depth.
    higher = Window.partitionBy("team").orderBy(F.desc("common")).rowsBetween(Window.unboundedPreceding, -1)
    steps = alike.groupBy("team", "common").agg(F.sum("others").alias("others")).select(
        "team", "common", F.coalesce(F.sum("others").over(higher), F.lit(0)).alias("before"))
    asked = fans.select("team", "depth").distinct()
    least = asked.join(steps, "team").where(F.col("before") < F.pow(F.lit(2), "depth")).groupBy("team", "depth").agg(
        F.min("common").alias("least"))

    by_name = [F.col("user_name")]
    places = ordered_window(fans, ["team"], by_name, by_name, [WindowSpec("place", "row_number")]).select(
        F.col("team").alias("other"), F.col("user_name").alias("suggestion"), _level(F.col("place")).alias("level"))
    wanted = alike.join(least, "team").where("common >= least").select(
        "team", "depth", "other", "common", F.explode(F.sequence(F.lit(0), F.col("depth"))).alias("level"))
    best = top_k_per_group(wanted.join(places, ["other", "level"]), ["team", "depth"],
                           [F.desc("common"), F.col("suggestion")], 0)
    best = best.where(F.col("rank") <= F.pow(F.lit(2), "depth")).select("team", "depth", "suggestion", "common")
    return fans.join(best, ["team", "depth"]).where("user_name <> suggestion").select("user_name", "suggestion", "common")


def friend_suggestions(lists: DataFrame, n: int = 10, popular: int = POPULAR) -> DataFrame:
    """The ``n`` users not yet followed whose lists share the most names with a user's, ties by name.

    ``lists`` has ``user_name, friends``. Null lists, names and users give nothing,
    repeats count once, and a user without a candidate has no row. ``popular``
    changes the way a pair is found, never the result.
    """
    edges = follow_edges(lists).where(F.col("user_name").isNotNull())
    stars = edges.groupBy("friend").agg(F.count(F.lit(1)).alias("followers")).where(F.col("followers") > popular)
    edges = edges.join(stars, "friend", "left").select(
        "user_name", "friend", F.col("followers").isNotNull().alias("popular")).checkpoint()
    users = edges.groupBy("user_name").agg(
        F.sort_array(F.collect_list(F.when(F.col("popular"), F.col("friend")))).alias("stars"),
        F.count(F.lit(1)).alias("follows")).checkpoint()
    found = _shared_rare(edges, users).unionByName(_shared_popular(users, n))
    found = found.groupBy("user_name", "suggestion").agg(F.max("common").cast("int").alias("common"))
    followed = edges.select("user_name", F.col("friend").alias("suggestion"))
    new = found.join(followed, ["user_name", "suggestion"], "left_anti")
    best = top_k_per_group(new, ["user_name"], [F.desc("common"), F.col("suggestion")], n)
    return best.select("user_name", "suggestion", "common", "rank")


def q_friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten people to follow for every user."""
    return friend_suggestions(read_table(spark, tables_dir, "friend_list"))


FRIEND_SUGGESTIONS_SQL = "WITH" + EDGES_CTE_SQL + """,
p AS (SELECT a.user_name, b.user_name AS suggestion, CAST(count(*) AS INTEGER) AS common
      FROM e a JOIN e b ON a.friend = b.friend AND a.user_name <> b.user_name GROUP BY ALL)
SELECT user_name, suggestion, common,
       CAST(row_number() OVER (PARTITION BY user_name ORDER BY common DESC, suggestion) AS INTEGER) AS rank
FROM p WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_name = p.user_name AND e.friend = p.suggestion)
QUALIFY rank <= 10"""
