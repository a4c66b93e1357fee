"""Mined negatives against all pairs of small made-up vectors."""

import numpy as np
import pytest

from skein.llm import hard_negatives as mining
from skein.llm.hard_negatives import hard_negatives

ROW = "vec_id long, label int, vector array<double>, key string"


def mined_from_all_pairs(rows, anchors, positives, negatives, low=30, high=90):
    rows = [r for r in dict.fromkeys((i, label, None if v is None else tuple(v)) for i, label, v in rows)
            if None not in r and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    found = []
    for anchor, label, vector in rows:
        if anchor in anchors:
            scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
            for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
                window = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score]
                found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window[:negatives], 1)]
    return sorted(found)


def table(spark, rows):
    return spark.createDataFrame([(i, label, v, "unused") for i, label, v in rows], ROW)


@pytest.mark.parametrize("at_once", [1 << 20, 40])
def test_equals_all_pairs_with_ties_repeats_and_odd_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(mining, "ANCHOR_NUMBERS", at_once)
    monkeypatch.setattr(mining, "PAIRS", at_once * 4)
    draw = np.random.default_rng(5)
    rows = [(i, int(draw.integers(3)), [float(x) for x in draw.integers(-3, 6, 4)]) for i in range(150)]
    rows += rows[:30] + [(200 + i, 1, rows[7][2]) for i in range(20)]  # repeated rows, then equal vectors
    rows += [(300, None, [1.0] * 4), (301, 1, None), (302, 1, []), (303, 1, [float("nan")] * 4), (304, 0, [1.0, None, 1.0, 1.0]),
             (None, 1, [1.0] * 4), (305, 1, [2.0, 3.0]), (310, 1, [2.0, 2.0]), (306, 2, [1.0, 1.0]), (307, 0, [0.0] * 4)]
    vectors = table(spark, rows)
    anchors = {i for i, _, _ in rows if i is not None and i % 5 == 0}
    found = hard_negatives(vectors, vectors.where("vec_id % 5 = 0"), 3, 4)
    assert sorted(map(tuple, found.collect())) == mined_from_all_pairs(rows, anchors, 3, 4)


def test_no_rows_or_one_label_give_nothing(spark):
    none, same = table(spark, []), table(spark, [(i, 1, [1.0, 2.0]) for i in range(5)])
    assert hard_negatives(none, none).count() == 0
    assert hard_negatives(same, same).count() == 0
