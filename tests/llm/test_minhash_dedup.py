"""Sketches, and groups of near-duplicates against all pairs of small made-up texts."""

import itertools
import random

import numpy as np

from skein.llm import set_blocks
from skein.llm.minhash_dedup import minhash_duplicates, sketch_sets


def groups_from_all_pairs(rows, similarity=85, n=5):
    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()

    sets = [(doc, grams(text)) for doc, text in rows]
    least = {doc: doc for doc, _ in sets}
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(sets, 2)
             if x and 100 * len(x & y) >= similarity * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return sorted((doc, len(s), least[doc], doc == least[doc]) for doc, s in sets)


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_blocks, "PART_SETS", 8)  # a large group takes several blocks
    draw = random.Random(3)
    texts = [None, "", " \t\n", "one", "One", "two words", "a b c d", "a b c d e", "A b c d e f", "東京 に 行く 一 二 三"]
    for _ in range(6):
        words = [f"w{draw.randrange(40)}" for _ in range(draw.choice([30, 80, 200]))]
        for _ in range(12):
            texts.append(" ".join(words))
            words = [f"v{draw.randrange(1000)}" if draw.random() < 0.01 else w for w in words]
    base = [f"t{i}" for i in range(300)]
    texts += [" ".join(base[:150] + [f"x{i}"] + base[150:]) for i in range(40)]  # all near each other
    texts += ["long " + "word " * 50_000, texts[-1]]
    draw.shuffle(texts)
    rows = [(i * 3 + 5, text) for i, text in enumerate(texts)]
    table = spark.createDataFrame([(i, text, 1, 2) for i, text in rows], "doc_id long, text string, node int, key int")
    assert sorted(map(tuple, minhash_duplicates(table).collect())) == groups_from_all_pairs(rows)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "this text was made up for the test"
    rows = spark.createDataFrame([(4, text), (4, text), (9, text), (None, text), (6, None)], "doc_id long, text string")
    assert sorted(map(tuple, minhash_duplicates(rows).collect())) == [(4, 4, 4, True), (4, 4, 4, True), (6, 0, 6, True), (9, 4, 4, False)]
    assert minhash_duplicates(rows.limit(0)).count() == 0


def test_every_coordinate_is_filled_and_estimates_the_similarity():
    draw = np.random.default_rng(1)
    members = draw.integers(0, 1 << 63, 1000).astype(np.uint64)
    sets = [members[:1], members[:3], members[:900], members[100:]]
    sketch = sketch_sets(sets, 512)
    assert (sketch != np.iinfo(np.uint64).max).all()
    assert abs((sketch[2] == sketch[3]).mean() - 0.8) < 0.06
    assert (sketch_sets([members[::-1]], 64) == sketch_sets([members], 64)).all()
