"""Bring sets that may be linked together, in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Half a block: so many sets, or so many members of all its sets.
PART_SETS = 256
PART_MEMBERS = 1 << 19


def block_visits(sets: DataFrame, part_sets: int = PART_SETS, part_members: int = PART_MEMBERS) -> DataFrame:
    """``node, visits``: the blocks ``(block, i, j)`` that each set must be sent to.

    ``sets`` has ``node, cluster, n``, where ``n`` is the set's size. Every two sets
    of a cluster meet in a block. A small cluster is one block; a large one is
    dealt into parts of about ``part_sets`` sets and ``part_members`` members at
    most, with a block for each two of them. A set with very many visits has
    several rows.
    """
    sizes = sets.groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), F.sum("n").alias("members")).where("m > 1")
    parts = F.ceil(F.greatest(F.col("m") / part_sets, F.col("members") / part_members) / 2)
    parts = F.when(parts == 1, 1).otherwise(2 * parts).cast("int")  # one block holds two parts
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: part != F.col("own"))))
    inside = sets.select("node", "cluster").join(sizes.select("cluster", parts.alias("parts")), "cluster")
    inside = inside.withColumn("own", own).withColumn("other", other)
    inside = inside.select("node", F.col("cluster").alias("block"), F.least("own", "other").alias("i"),
                           F.greatest("own", "other").alias("j"))
    nth = F.row_number().over(Window.partitionBy("node").orderBy("block", "i", "j"))
    return inside.withColumn("chunk", F.floor(nth / 512)).groupBy("node", "chunk").agg(
        F.collect_list(F.struct("block", "i", "j")).alias("visits")).drop("chunk")
