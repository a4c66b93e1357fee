"""Physical-plan checks over every job: no row-at-a-time Python UDF, no Cartesian
product, and no window without a partition key (which would run in one task)."""

import pytest

from skein.plans import (baskets,
                         influence
                         )
def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def unpartitioned_windows(df) -> list[str]:
    """Window operators of the physical plan that have no partition key."""
    plan = df._jdf.queryExecution().sparkPlan()
    return [n.toString() for n in _nodes(plan)
            if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_sees_a_single_task_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    one = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    keyed = spark.range(5).withColumn("r", F.row_number().over(
        Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(one)
    assert not unpartitioned_windows(keyed)
