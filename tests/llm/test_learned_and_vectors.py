"""The classifier, chat windows and vector searches on small made-up rows."""

import random
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skein.llm import chat_format, components, inner_product, near_neighbours, toxicity
from tests.test_plans import _nodes


def test_classifier_generalises_to_held_out_rows(spark):
    # Made up: clean words, and toxic texts that hold one of three invented insults.
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("dan", "fel", "gor", "hip", "jas", "kel")]
    rows, labels = [], []
    for n in range(600):
        text = rng.choices(words, k=rng.randint(5, 60))
        if toxic := n % 4 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["zlonker", "zlonkers", "vrumpf", "quibzil"]))
        rows.append((n, " ".join(text), "xx"))
        labels.append((n, int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", "yy")], "doc_id long, text string, lang string")
    known = spark.createDataFrame(labels + [(7, None), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, known.where(~toxicity.is_held_out(F.col("doc_id"))))
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).where(
        toxicity.is_held_out(F.col("doc_id")) | F.col("doc_id").isin(900, 901)).collect()}
    held = [(r.toxicity >= 0.5) == (n % 4 == 0) for n, r in scored.items() if n < 900]
    assert len(held) > 90 and np.mean(held) > 0.95
    assert 0 <= scored[900].toxicity == scored[901].toxicity < 0.5


def test_classifier_learns_from_every_labelled_document(spark):
    # Made up: 1500 invented insults, each in three of 4500 toxic texts, and as many clean texts.
    rows = [(n, f"zlonk{n % 1500}x" if n < 4500 else "kadan lofel", "xx", int(n < 4500)) for n in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    insults = pa.array([f"zlonk{n}x" for n in range(1500)])
    known = [model.rows(f[a:b])[:, 0].any() for f, s in toxicity.text_features(insults) for a, b in zip(s[:-1], s[1:])]
    assert np.mean(known) > 0.9


def test_one_class_gives_a_constant_score(spark):
    docs = spark.createDataFrame([(1, "a b", "en")], "doc_id long, text string, lang string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first().toxicity < 0.5


def test_chat_windows_keep_to_the_budget_and_train_each_answer_once(spark):
    # Made-up chat: control strings, nulls, repeated rows, and a conversation of many turns.
    rows = [(1, 0, "system", "be <|end|> brief"), *[(1, n, ("assistant", "user")[n % 2], f"turn {n} " + "word " * (n % 9))
                                                    for n in range(1, 200)],
            (2, 0, "user", r"\<| \\ <|turn|>"), (2, 1, "assistant", r"<\|end|>"), (2, 1, "assistant", r"<\|end|>"),
            (None, 0, None, None), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit(1))
    windows = chat_format.format_conversations(turns, budget=200, history=60).cache()
    assert windows.where("conv_id = 1").count() > 10
    assert windows.agg(F.max(F.length("text"))).first()[0] < 4 * 300
    late = windows.where("conv_id = 1 and window > 0").first()
    assert late.text.startswith(r"<|turn|>system<|text|>be <\|end|> brief<|end|>") and late.repeated >= 1
    import hashlib
    for r in chat_format.read_back(windows).collect():
        mine = [(x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id]
        assert r.n_turns == len(mine)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        loss = "".join(b for a, b in mine if a == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_chat_windows_fit_the_budget_in_any_script(spark):
    # Made-up chat: digits and Chinese have few bytes per token, and the system turn counts in every window.
    rows = [(c, n, "user" if n else "system", text * (3 + n % 3)) for c, text in enumerate(["90210 ", "山高水長", "abc "]) for n in range(40)]
    windows = chat_format.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=400, history=120)
    assert windows.agg(F.max(F.octet_length("text"))).first()[0] <= 400


def test_no_window_function_takes_a_whole_conversation(spark):
    turns = spark.createDataFrame([(None, n, "user", "hi") for n in range(50)], "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(turns, budget=200, history=60)
    keys = [n.partitionSpec().size() for n in _nodes(windows._jdf.queryExecution().sparkPlan()) if n.nodeName() == "Window"]
    assert keys and min(keys) > 1


def test_no_character_has_more_bytes_than_tokens_are_allowed_for(spark):
    letters = [chr(c) for c in range(1, 0x30000) if not 0xD800 <= c < 0xE000]
    texts = spark.createDataFrame([(x,) for x in [*letters, "\u01d5\u0323", "\u00c0\u0323"]], "text string")
    for r in texts.select("text", chat_format.most_tokens(F.col("text")).alias("most")).collect():
        assert len(unicodedata.normalize("NFC", r.text).lower().encode()) <= r.most


def _vectors(spark, whole):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.integers(-3, 4, (700, 6)) + (0 if whole else 0.5))]
    rows += [(1000 + i, rows[3][1]) for i in range(20)] + [rows[5]]  # ties and a repeated row
    odd = [(2000, None), (2001, []), (2002, [float("nan")] * 6), (None, rows[1][1]), (2003, [1.0, 2.0])]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("shard", F.lit("x"))


def _check(found, rows, score, least):
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = total = 0
    for q in range(0, 700, 50):
        s = np.round(score(matrix, matrix[q]), 9)
        best = [i for i in dict.fromkeys(ids[np.lexsort((ids, -s))].tolist()) if i != q][:5]
        mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(mine) == 5 and q not in mine
        hits, total = hits + len({*best} & {*mine}), total + 5
    assert hits >= least * total


def test_inner_products_are_exact_with_ties(spark):
    rows, df = _vectors(spark, True)
    df = df.withColumnRenamed("embedding", "vector")
    _check(inner_product.top_inner_products(df, df.where("vec_id % 50 = 0")).collect(), rows, lambda m, q: m @ q, 1)


def test_cosine_neighbours_reach_their_recall(spark):
    rows, df = _vectors(spark, False)
    found = near_neighbours.nearest_by_cosine(df, df.where("vec_id % 50 = 0")).collect()
    _check(found, rows, lambda m, q: m @ q / np.linalg.norm(m, axis=1) / np.linalg.norm(q), 0.9)
    assert near_neighbours.nearest_by_cosine(df.limit(0), df).count() == 0


def test_equal_scores_of_different_vectors_go_to_the_smallest_ids(spark):
    pairs = [(a, b) for a in range(1, 30) for b in range(a)][:400]
    ids = [int(i) for i in np.random.default_rng(3).permutation(5000)[:400]]
    rows = [(i, [1.0, *[float(n in pair) for n in range(30)]]) for i, pair in zip(ids, pairs)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = spark.createDataFrame([(9999, [1.0] + [0.0] * 30)], df.schema)
    big = [F.transform("embedding", lambda x: x * 2 ** 22).alias("vector")]
    for found in (near_neighbours.nearest_by_cosine(df, asked),
                  inner_product.top_inner_products(df.select("vec_id", *big), asked.select("vec_id", *big))):
        assert [r.vec_id for r in found.orderBy("rank").collect()] == sorted(ids)[:5]


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(n, n + 1) for n in range(1, 60)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{n: 1 for n in range(1, 61)}, **{n: 100 for n in range(100, 140)}}
