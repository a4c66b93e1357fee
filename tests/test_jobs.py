"""Hand-computed cases, edge rows and laws for the jobs, on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.functions.text import split_keep_inner, strip_punctuation
from skein.plans import clicks, kmeans, music, shop, text_jobs
from skein.plans.text_jobs import mask_name, mask_phone


def _lines(spark, lines, path="x/part"):
    return spark.createDataFrame([(path, line) for line in lines], "path string, line string")


# ----------------------------------------------------------------- text parsing

def test_split_keeps_inner_and_leading_empty_tokens(spark):
    rows = ["a b", "a  b", " a", "a ", "", "   ", "a\tb c"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in rows], "s string")
           .select(split_keep_inner("s")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb", "c"]]


def test_punctuation_is_deleted_but_symbols_stay(spark):
    df = spark.createDataFrame([("Hi, there! $5 + 3%，好。",)], "s string")
    assert df.select(strip_punctuation("s")).first()[0] == "Hi there $5 + 3好"


def test_word_count_keeps_case_and_the_empty_token(spark):
    counts = {r.word: r.n for r in text_jobs.word_count(_lines(spark, ["Word word", "", "a  b"])).collect()}
    assert counts == {"Word": 1, "word": 1, "": 2, "a": 1, "b": 1}


def test_clean_word_count_skips_blank_lines(spark):
    counts = {r.word: r.n for r in text_jobs.word_count_clean(
        _lines(spark, ["  ", "hi, hi!", "\t"])).collect()}
    assert counts == {"hi": 2}


def test_rounded_average_rounds_half_up(spark):
    # 2000 scores summing to 4001 average exactly 2.0005
    rows = ["n 3"] + ["n 2"] * 1999 + ["short", "tab\t5", "bad x"]
    out = text_jobs.rounded_average(text_jobs.name_scores(_lines(spark, rows))).collect()
    assert [(r.name, str(r.avg), r.n) for r in out] == [("n", "2.001", 2000)]


def test_yearly_min_max_keeps_all_zero_years_and_signs(spark):
    rows = ["ST000000201900000000", "ST00000020190000-012", "ST000000202000000000", "short"]
    out = {r.year: (r.min_value, r.max_value)
           for r in text_jobs.yearly_min_max(_lines(spark, rows)).collect()}
    assert out == {2019: (-12, 0), 2020: (0, 0)}


def test_spend_routes_unknown_regions_to_other(spark):
    rows = ["111 bj ann 5", "222 gz ann 7", "333 bj ann 1", "444 sh bob x", "555 sz"]
    out = {(r.region, r.name): (r.total, r.phone) for r in text_jobs.spend_by_region(
        text_jobs.spend_records(_lines(spark, rows))).collect()}
    assert out == {("bj", "ann"): (6, "111"), ("other", "ann"): (7, "222")}


def test_profit_ties_break_by_quarter_then_company(spark):
    rows = ["1 b 10.50 0.25", "2 a 10.25 0", "2 c 5 1", "1 a 10.25 0"]
    out = [(r.quarter, r.company, str(r.profit), r.rank) for r in text_jobs.profit_ranking(
        text_jobs.profit_lines(_lines(spark, rows))).orderBy("rank").collect()]
    assert out == [(2, "a", "10.25", 1), (1, "a", "10.25", 2), (1, "b", "10.25", 3),
                   (2, "c", "4.00", 4)]


def test_subject_ranks_with_a_tie(spark):
    rows = [("scores/math-1.txt", f"{i} s{i} {v}") for i, v in enumerate([84, 84, 78, 68])]
    rows.append(("scores/readme.md", "0 x 99"))
    df = spark.createDataFrame(rows, "path string, line string")
    out = [(r.score, r.rnk, r.dense_rnk, r.row_num) for r in text_jobs.subject_score_ranks(
        text_jobs.subject_lines(df)).orderBy("row_num").collect()]
    assert out == [(84, 1, 1, 1), (84, 1, 1, 2), (78, 3, 2, 3), (68, 4, 3, 4)]


def test_masking_keeps_length_and_hides_the_middle(spark):
    # made-up phone numbers for the test
    df = spark.createDataFrame([("13812345678", "Alice"), ("", " "), ("123", "B"), (None, "")],
                               "phone string, name string")
    out = df.select(mask_phone("phone").alias("p"), mask_name("name").alias("n")).collect()
    assert [(r.p, r.n) for r in out] == [("138****5678", "A****"), ("", ""), (None, "B"), (None, "")]
    with pytest.raises(ValueError):
        mask_phone("phone", head=7, tail=4)


# ---------------------------------------------------------------- purchase windows


# ----------------------------------------------------------------- music recall

def _listens(spark):
    rows = [("u1", "a", "10"), ("u1", "b", " 30"), ("u1", "b", "10"), ("u2", "a", "5"),
            ("u2", "c", "5"), ("u3", "c", "1e1"), ("u3", "d", "NaN"), ("u4", "a", "0"),
            ("u5", "a", "-3"), ("wx_u6 ", "cover_a", "2.5"), ("u6", "a", "abc"), ("u7", "a", "")]
    return spark.createDataFrame(rows, "user_id string, music_id string, remaintime string")


def test_rates_sum_to_one_and_ignore_repeated_input(spark):
    listens = _listens(spark)
    rates = music.preference_rates(music.valid_plays(listens))
    sums = {r.user_id: r.s for r in rates.groupBy("user_id").agg(F.sum("rate").alias("s")).collect()}
    assert set(sums) == {"u1", "u2", "u3", "wx_u6"}  # u4 total 0, u5 negative, u7 blank
    assert all(abs(s - 1) < 1e-12 for s in sums.values())
    twice = music.preference_rates(music.valid_plays(listens.unionAll(listens)))
    a = sorted((r.user_id, r.music_id, round(r.rate, 12)) for r in rates.collect())
    b = sorted((r.user_id, r.music_id, round(r.rate, 12)) for r in twice.collect())
    assert a == b


def test_similarity_is_symmetric_and_recall_skips_played_songs(spark):
    rates = music.preference_rates(music.valid_plays(_listens(spark)))
    sims = {(r.user_id, r.sim_user_id): r.sim for r in music.user_similarity(rates).collect()}
    assert sims and all(u != v for u, v in sims)
    assert all(abs(s - sims[(v, u)]) < 1e-12 and 0 <= s <= 1 for (u, v), s in sims.items())
    played = {(r.user_id, r.music_id) for r in rates.collect()}
    recs = music.user_cf_top_n(music.user_cf_scores(rates, music.user_similarity(rates))).collect()
    assert recs and not any((r.user_id, r.music_id) in played for r in recs)


def test_cohorts_need_equal_non_null_attributes(spark):
    rates = music.preference_rates(music.valid_plays(_listens(spark)))
    profiles = spark.createDataFrame(
        [(" u1", "m", "30", "5k"), ("u2", "m", "30", "5k"), ("u3", "m", None, "5k"),
         ("u2", "f", "31", "9k")], "user_id string, gender string, age string, salary string")
    pairs = {(r.user_id, r.sim_user_id) for r in music.cohort_user_similarity(rates, profiles).collect()}
    assert pairs == {("u1", "u2"), ("u2", "u1")}


def test_item_scores_are_weighted_means(spark):
    neighbors = spark.createDataFrame([("t", "j1", 0.5), ("t", "j2", 0.25)],
                                      "music_id string, sim_music_id string, sim double")
    favorites = spark.createDataFrame([("u1", "j1", 0.2), ("u2", "j1", 0.4), ("u1", "j2", 0.8)],
                                      "user_id string, music_id string, rate double")
    got = music.item_scores(neighbors, favorites).first()
    expected = (0.2 * 0.5 + 0.4 * 0.5 + 0.8 * 0.25) / (0.5 + 0.5 + 0.25)
    assert got.music_id == "t" and abs(got.score - expected) < 1e-12


# ------------------------------------------------------------------- ratings


# ------------------------------------------------------------------ shop orders

def test_items_per_order_counts_empty_orders_as_zero(spark):
    orders = spark.createDataFrame([("1", "u"), ("2", "u")], "order_id string, user_id string")
    lines = spark.createDataFrame([("1", "p1"), ("1", "p2"), ("9", "p3")],
                                  "order_id string, product_id string")
    r = shop.items_per_order(orders, lines).first()
    assert (r.orders, r.lines, r.avg_items, r.matched_ratio) == (2, 2, 1.0, 2 / 3)


def test_first_product_uses_integer_order(spark):
    lines = spark.createDataFrame([("1", "20", "10"), ("1", "3", "2"), ("1", "100", "2")],
                                  "order_id string, product_id string, add_to_cart_order string")
    r = shop.first_product_per_order(lines).first()
    assert (r.product_id, r.add_to_cart_order) == ("3", 2)


# ---------------------------------------------------------------- follow graph


# ---------------------------------------------------------------------- k-means

def test_kmeans_round_matches_numpy_and_ties_go_low(spark):
    rnd = np.random.default_rng(3)
    pts = np.vstack([rnd.normal(c, 0.3, size=(40, 8)) for c in (0.0, 3.0, 6.0)])
    df = spark.createDataFrame([(f"p{i}", [float(x) for x in p]) for i, p in enumerate(pts)],
                               "point_id string, features array<double>")
    start = np.array(kmeans.initial_centers(df, 3, kmeans.SEED, 8))
    one = kmeans.kmeans_fit(df, max_rounds=1).orderBy("cluster_id").collect()
    lab = np.argmin(((pts[:, None, :] - start[None]) ** 2).sum(-1), axis=1)
    for r in one:
        assert np.allclose(r.center, pts[lab == r.cluster_id].mean(0))
    fit = kmeans.kmeans_fit(df).collect()
    assert sum(r.size for r in fit) == len(pts) and fit[0].rounds <= kmeans.MAX_ROUNDS
    tie = spark.createDataFrame([("t", [1.0] * 8)], "point_id string, features array<double>")
    centers = spark.createDataFrame([(0, [0.0] * 8), (1, [2.0] * 8)],
                                    "cluster_id int, center array<double>")
    assert kmeans.kmeans_assign(tie, centers).first().cluster_id == 0


def test_pair_distances_cut_to_the_shorter_vector(spark):
    df = spark.createDataFrame([("a", [3.0, 0.0, 9.0]), ("b", [0.0, 4.0]), ("c", None), ("d", [])],
                               "point_id string, features array<double>")
    out = {(r.a, r.b): (r.euclid, r.manhattan, r.cosine) for r in kmeans.next_point_pairs(df).collect()}
    assert out[("a", "b")] == (5.0, 7.0, 0.0)
    assert out[("b", "c")] == (None, None, None) and out[("c", "d")] == (None, None, None)


# ----------------------------------------------------------------- click log

def test_wilson_bound_example(spark):
    df = spark.createDataFrame([(1000, 100), (10, 0), (0, 0)], "views long, clicks long")
    got = [r[0] for r in df.select(clicks.wilson_lower_bound("views", "clicks")).collect()]
    assert abs(got[0] - 0.082909) < 1e-6 and got[1:] == [0.0, 0.0]


def test_profile_counts_each_id_once_and_picks_the_common_device(spark):
    cols = [f.name for f in clicks.CLICK_LOG_SCHEMA.fields]
    base = dict.fromkeys(cols)
    rows = []
    for i, (target, ts, news, dev) in enumerate(
            [(1, 5, "n1", "B"), (0, 6, "n2", "A"), (0, 6, "n0", "A"), (2, 7, "n3", "B"),
             (0, None, "n4", None)]):
        r = dict(base, id=i, target=target, timestamp=ts, newsid=news, guid="g", device_version=dev, ts=1)
        rows.append(tuple(r[c] for c in cols))
    rows.append(rows[0])
    df = spark.createDataFrame(rows, clicks.CLICK_LOG_SCHEMA)
    r = clicks.user_profile(df).first()
    assert (r.exposure, r.click_rate, r.recent_watch, r.max_use_device) == (4, 0.25, ["n3", "n0", "n1"], "A")


def test_top_unseen_matches_brute_force_for_long_histories(spark):
    import random
    rnd = random.Random(11)
    songs = [(f"s{i:03d}", float(rnd.randint(0, 20))) for i in range(40)]
    seen = {f"u{u}": set(rnd.sample([s for s, _ in songs], rnd.choice([0, 1, 5, 17, 35])))
            for u in range(12)}
    items = spark.createDataFrame(songs, "music_id string, score double")
    seen_df = spark.createDataFrame([(u, s) for u, ss in seen.items() for s in ss] or [("x", "x")],
                                    "user_id string, music_id string")
    users = spark.createDataFrame([(u, len(ss)) for u, ss in seen.items()], "user_id string, history long")
    order = [F.col("score").desc(), F.col("music_id").asc()]
    got = {}
    for r in music.top_unseen(users, items, seen_df, 3, order).collect():
        got.setdefault(r.user_id, []).append((r.rank, r.music_id))
    ranked = sorted(songs, key=lambda x: (-x[1], x[0]))
    for u, ss in seen.items():
        expect = [s for s, _ in ranked if s not in ss][:3]
        assert [m for _, m in sorted(got.get(u, []))] == expect, u


def test_cells_keys_ranges_and_skipped_columns(spark):
    from skein.operators.cells import bulk_load_cells, table_to_cells
    from skein.plans.warehouse import spend_cells
    profiles = spark.createDataFrame([("2a", "f", None), ("5", "", "9k"), ("x", "m", "1k"), ("", "m", "2k")],
                                     "user_id string, gender string, salary string")
    cells = table_to_cells(profiles, ["user_id"], ["gender", "salary", "nickname"], "info")
    assert cells.count() == 7  # one NULL salary gives no cell; nickname is not a column
    ranged = {(r.rowkey, r.qualifier): r.range for r in bulk_load_cells(cells.unionAll(cells), ["3", "6", "w"]).collect()}
    assert ranged == {("2a", "gender"): 0, ("5", "gender"): 1, ("5", "salary"): 1,
                      ("x", "gender"): 3, ("x", "salary"): 3}
    # made-up phone numbers for the test
    lines = spark.createDataFrame([("spend/a", "111 bj ann 5"), ("spend/a", "222 sh bob"), ("spend/a", " ")],
                                  "path string, line string")
    got = sorted((r.rowkey, r.qualifier, r.value) for r in spend_cells(lines, ["name", "phone"], "f").collect())
    assert got == [("ann_111", q, v) for q, v in sorted([("address", "bj"), ("amount", "5"),
                                                          ("name", "ann"), ("phone", "111")])]
