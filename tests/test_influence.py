"""Influence in made-up follow lists against plain repeated sums."""

import random

import pytest

from skein.plans.influence import _step, account_influence
from skein.sources.tables import read_table

SCHEMA = "user_name string, friends array<string>"


def _repeated_sums(lists, damping=0.85, steps=400):
    follows = {}
    for user, names in lists:
        follows.setdefault(user, set()).update(n for n in names or [] if n is not None and n != user)
    accounts = follows.keys() | {n for names in follows.values() for n in names}
    value = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(steps):
        idle = sum(value[a] for a in accounts if not follows.get(a))
        new = dict.fromkeys(accounts, (1 - damping + damping * idle) / len(accounts))
        for a, names in follows.items():
            for b in names:
                new[b] += damping * value[a] / len(names)
        value = new
    return value


def _check(spark, lists):
    found = {r.account: r.influence for r in account_influence(spark.createDataFrame(lists, SCHEMA)).collect()}
    expected = _repeated_sums(lists)
    assert found.keys() == expected.keys()
    assert all(found[a] == pytest.approx(v, rel=1e-6) for a, v in expected.items())


def test_equals_repeated_sums(spark):
    rng = random.Random(5)
    names = [f"a{i}" for i in range(120)]
    lists = [(u, rng.choices(names[:6], k=2) + rng.choices(names, k=rng.randint(0, 5))) for u in names[:90]]
    _check(spark, lists + [("null list", None), ("empty", []), ("self", ["self", None]), ("a1", ["a2", "a2"])])


@pytest.mark.parametrize("lists", [
    [("a", ["b"]), ("b", ["a"]), ("c", ["a"])],            # a pair that keeps all it gets
    [(f"c{i}", [f"c{i + 1}"]) for i in range(30)],          # a chain whose end follows nobody
    [("alone", None)]])
def test_pairs_chains_and_lonely_accounts(spark, lists):
    _check(spark, lists)


def test_no_accounts(spark):
    assert account_influence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_follow_network(spark, odd):
    lists = read_table(spark, odd, "friend_list").select("user_name", "friends")
    _check(spark, [(r.user_name, r.friends) for r in lists.collect()])


def test_no_step_sends_the_values_through_the_driver(spark):
    edges = spark.createDataFrame([("a", "b", 1.0)], "account string, friend string, share double")
    values = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "account string, y double")
    after = _step(values, edges, values.selectExpr("account", "0D as got", "y"), 0.85)
    assert {r.account: r.y for r in after.collect()} == {"a": 1.0, "b": 1.85}
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()
