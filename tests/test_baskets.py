"""Basket rules against all subsets of made-up baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from skein.plans.baskets import basket_rules

SCHEMA = "order_id string, product_id string"


def _all_subsets(lines, percent):
    baskets = {}
    for order, product in lines:
        if order is not None and product is not None:
            baskets.setdefault(order, set()).add(product)
    held = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    n, out = len(baskets), {}
    for s, count in held.items():
        if len(s) > 1 and 100 * count >= percent * n:
            for then in s:
                others = tuple(p for p in s if p != then)
                confidence = count / held[others]
                out[",".join(others), then] = (count, pytest.approx(confidence), pytest.approx(confidence * n / held[then,]))
    return out


@pytest.mark.parametrize("orders,percent", [(700, 1), (300, 10), (1, 1), (7, 100)])
def test_equals_all_subsets(spark, orders, percent):
    rng = random.Random(orders)
    lines = [(f"o{o}", f"p{int(rng.paretovariate(0.6)) % 40}") for o in range(orders) for _ in range(rng.randint(1, 8))]
    lines += lines[:20] + [("o0", "p1"), ("o0", "p2"), ("o0", None), (None, "p1")]
    found = basket_rules(spark.createDataFrame(lines, SCHEMA), percent).collect()
    assert {(r.if_bought, r.then_bought): (r.baskets, r.confidence, r.lift) for r in found} == _all_subsets(lines, percent)


def test_no_baskets(spark):
    assert basket_rules(spark.createDataFrame([], SCHEMA)).count() == 0
