"""Entities compared part by part: the pairs of a plain self-join, and none of them shuffled. All rows are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from skein.plans import music


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def rates(spark):
    rnd = random.Random(3)
    rows = {(f"u{i}", "hit" if rnd.random() < 0.5 else f"s{rnd.randint(0, 9)}"): rnd.random() for i in range(60) for _ in range(3)}
    return spark.createDataFrame([(*k, v) for k, v in rows.items()], "user_id string, music_id string, rate double")


def test_pairs_of_similar_users_are_not_shuffled(rates):
    plan = _plan(music.user_similarity(rates))
    assert "FlatMapGroupsInArrow" in plan and "Exchange" not in plan[:plan.index("FlatMapGroupsInArrow")]


def test_pairs_of_a_cohort_are_not_shuffled_and_stand_once(spark, rates):
    profiles = spark.createDataFrame([(f"u{i}", g, "30", "5k") for i in range(60) for g in ("F", "M")],
                                     "user_id string, gender string, age string, salary string")
    found = music.cohort_user_similarity(rates, profiles)
    plan = _plan(found)
    assert "FlatMapGroupsInArrow" in plan and "Exchange" not in plan[:plan.index("FlatMapGroupsInArrow")]
    pairs = [(r.user_id, r.sim_user_id) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) == music.user_similarity(rates).count()
