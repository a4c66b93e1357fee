"""Follow suggestions must not depend on which names count as popular. All lists are made up."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from skein.plans.follow_suggestions import _shared_stars, friend_suggestions


def _brute_force(lists, n):
    sets = {u: {f for f in fs or [] if f is not None} for u, fs in lists}
    out = set()
    for a, mine in sets.items():
        common = Counter({b: len(mine & other) for b, other in sets.items() if b != a and b not in mine and mine & other})
        best = sorted(common, key=lambda b: (-common[b], b))[:n]
        out |= {(a, b, common[b], i) for i, b in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("popular", [0, 3, 20, 1000])
def test_equals_brute_force_whatever_counts_as_popular(spark, popular):
    rng = random.Random(popular)
    names = [f"u{i:03}" for i in range(160)]
    lists = [(u, rng.choices(names[:12], k=rng.randint(0, 4)) + rng.choices(names, k=rng.randint(0, 9))) for u in names]
    lists += [("fan of all", names), ("nobody", None), ("empty", []), ("odd", [None, "u001", "u001", "odd"])]
    lists += [(f"fan{i:03}", ["u001"]) for i in range(90)]
    found = friend_suggestions(spark.createDataFrame(lists, "user_name string, friends array<string>"), 4, popular)
    assert {tuple(r) for r in found.collect()} == _brute_force(lists, 4)


def test_followers_of_one_popular_name_form_no_pairs(spark):
    fans = spark.range(60_000).selectExpr("printf('f%05d', id) AS user_name", "array('star') AS friends")
    found = friend_suggestions(fans, 3).where("user_name in ('f00001', 'f59999')").collect()
    assert {(r.user_name, r.suggestion, r.rank) for r in found} == {
        ("f00001", "f00000", 1), ("f00001", "f00002", 2), ("f00001", "f00003", 3),
        ("f59999", "f00000", 1), ("f59999", "f00001", 2), ("f59999", "f00002", 3)}


def test_two_parts_of_teams_are_compared_both_ways_without_a_join():
    left, right = (pa.table({"team": teams, "members": members, "stars": stars}) for teams, members, stars in (
        (["a", "b"], [5, 6], [["x", "y"], ["z"]]), (["c"], [7], [["x", "y", "w"]])))
    found = pa.Table.from_batches(_shared_stars(left, right, False)).to_pydict()
    assert list(zip(*found.values())) == [("a", "c", 2, 7), ("c", "a", 2, 5)]
    own = pa.Table.from_batches(_shared_stars(right, right, True)).to_pylist()
    assert own == [{"team": "c", "other": "c", "common": 3, "others": 7}]
