"""The repeat-purchase model on made-up shoppers with one habit each."""

import random

import pytest
from pyspark.sql import functions as F

from skein.plans.reorders import next_order_reorders
from skein.sources.tables import read_table

ORDERS, LINES = "order_id string, user_id string, eval_set string, order_number string", "order_id string, product_id string"


def _shoppers(users=300):
    """Everyone buys their own favourite in nine of ten orders, and other things at random."""
    rng, orders, lines = random.Random(2), [], []
    for u in range(users):
        for n in range(1, 9):
            order = f"o{u}-{n}"
            orders.append((order, f"u{u}", "prior" if n < 8 else ("train", "test")[u % 2], str(n)))
            basket = {f"p{rng.randrange(60)}" for _ in range(3)} | ({f"fav{u % 7}"} if rng.random() < 0.9 else set())
            lines += [(order, p) for p in basket]
    return orders, lines


def test_habits_are_learned_and_test_lines_are_not_read(spark):
    orders, lines = _shoppers()
    headers = spark.createDataFrame(orders, ORDERS)
    found = next_order_reorders(headers, spark.createDataFrame(lines + lines[:50] + [("no header", "p1")], LINES)).collect()
    held = set(lines)
    scored = [(r.probability, (r.order_id, r.product_id) in held) for r in found]
    assert all(0 <= p <= 1 for p, _ in scored)
    assert {r.order_id for r in found} == {o for o, _, kind, _ in orders if kind == "test"}
    assert sum(p for p, _ in scored) == pytest.approx(sum(y for _, y in scored), rel=0.25)
    # The true chances are 90 percent for a favourite and 3 in 60 for anything else.
    favourite, other = ([r.probability for r in found if r.product_id.startswith(kind)] for kind in ("fav", "p"))
    assert sum(favourite) / len(favourite) == pytest.approx(0.9, abs=0.08)
    assert sum(other) / len(other) == pytest.approx(0.05, abs=0.03)

    tests = {o for o, _, kind, _ in orders if kind == "test"}
    blind = next_order_reorders(headers, spark.createDataFrame([x for x in lines if x[0] not in tests], LINES)).collect()
    key = {(r.order_id, r.product_id): r.probability for r in blind}
    assert {(r.order_id, r.product_id): pytest.approx(r.probability, abs=1e-6) for r in found} == key


def test_nothing_to_learn_from_gives_no_probability(spark):
    orders, lines = _shoppers(6)
    found = next_order_reorders(spark.createDataFrame([o for o in orders if o[2] != "train"], ORDERS),
                                spark.createDataFrame(lines, LINES))
    assert found.count() == found.where("probability IS NULL").count() > 0


def test_mean_chance_is_close_to_the_share_bought(spark, sf01):
    orders, lines = read_table(spark, sf01, "shop_orders"), read_table(spark, sf01, "order_products")
    found = next_order_reorders(orders, lines)
    assert found.select("order_id", "product_id").distinct().count() == found.count() > 0
    assert found.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0
    bought = lines.select("order_id", "product_id").distinct().withColumn("y", F.lit(1))
    train = orders.where("eval_set = 'train'").select("order_id", "user_id")
    known = lines.join(orders.where("eval_set = 'prior'"), "order_id").select("user_id", "product_id").distinct()
    share = train.join(known, "user_id").join(bought, ["order_id", "product_id"], "left").agg(F.avg(F.coalesce("y", F.lit(0)))).first()[0]
    assert found.agg(F.avg("probability")).first()[0] == pytest.approx(share, rel=0.25)
