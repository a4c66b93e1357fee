"""Click prediction on made-up impressions whose true chances are known."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skein.plans.click_model import click_prediction
from skein.plans.clicks import CLICK_LOG_SCHEMA

NAMES = CLICK_LOG_SCHEMA.fieldNames()


def _log(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in NAMES) for r in rows], CLICK_LOG_SCHEMA)


def _impressions(n=12_000):
    """Item n0 is clicked by 60 percent of its viewers, all others by 5 percent."""
    rng, rows = random.Random(8), []
    for i in range(n):
        news = f"n{rng.randrange(4)}"
        rows.append({"id": i, "guid": f"g{rng.randrange(300)}", "newsid": news, "timestamp": 1_790_000_000_000 + i * 1000, "pos": i % 5,
                     "target": int(rng.random() < (0.6 if news == "n0" else 0.05)), "ts": i})
    return rows


def test_learns_items_and_scores_only_the_newest(spark):
    rows = _impressions()
    odd = [{"id": 20_000, "guid": "never seen", "newsid": None, "timestamp": 1_800_000_000_000, "target": 0},
           {"id": 20_001, "guid": "g1", "newsid": "n0", "timestamp": None, "target": 1},
           {"id": 20_002, "guid": "g1", "newsid": "n0", "timestamp": 1_800_000_000_000, "target": 2}]
    found = {r.id: r for r in click_prediction(_log(spark, rows + rows[:100] + odd)).collect()}
    assert found.keys() == {*range(12_001 * 80 // 100, 12_000), 20_000}
    assert all(0 <= r.probability <= 1 for r in found.values())
    mean = {liked: [r.probability for r in found.values() if (r.newsid == "n0") == liked] for liked in (True, False)}
    assert sum(mean[True]) / len(mean[True]) > 0.4 > 0.15 > sum(mean[False]) / len(mean[False])
    share = sum(r["target"] for r in rows[:9600]) / 9600

    def loss(chance):
        return -sum(math.log(chance(r) if r["target"] else 1 - chance(r)) for r in rows[9600:])

    assert loss(lambda r: found[r["id"]].probability) < 0.85 * loss(lambda r: share)

    # What happened to a scored impression changes no probability.
    other = [r if r["id"] < 9600 else r | {"target": 1 - r["target"], "ts": 0} for r in rows]
    again = {r.id: r.probability for r in click_prediction(_log(spark, other + odd)).collect()}
    assert again == {i: pytest.approx(r.probability, abs=1e-6) for i, r in found.items()}


def test_nothing_to_learn_from(spark):
    one = click_prediction(_log(spark, _impressions(1)))
    assert [r.probability for r in one.collect()] == [None]
    assert click_prediction(_log(spark, [])).count() == 0
    never = click_prediction(_log(spark, [r | {"target": 0} for r in _impressions(50)]))
    assert never.where(F.col("probability").between(0, 0.01)).count() == 10
