"""Text operators against brute force on small made-up rows, odd ones included."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skein.llm import packing, secrets, shingle_join, token_counts

WORDS = "the old river runs past seven quiet mills and turns north before it meets a wide grey sea".split()
BASE = " ".join(WORDS * 3)
#: Made up: plain, null, empty, repeated rows and ids, near copies, one very long text, control characters.
ROWS = [(1, BASE), (2, BASE), (2, BASE), (3, BASE.replace("seven", "eight", 1)), (4, None), (5, ""), (6, " \n "),
        (7, "two words"), (8, "Two  words"), (None, "no id but many words in this line"), (9, "x " * 30_000),
        (10, "a line that stands alone\n" + BASE + "\nand another one that does"), (11, "ÄÖ İstanbul Σίσυφος 漢字 <|endoftext|> it's 42")]


@pytest.fixture(scope="module")
def docs(spark):
    # `gram`, `node` and `length` clash with names that the operators use inside.
    return spark.createDataFrame([(*r, "x", 1, 2.0) for r in ROWS],
                                 "doc_id long, text string, gram string, node int, length double")


def test_packing_keeps_every_id_once_and_leaves_no_gap(docs):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    want = sorted((r[0] or -1, np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
                  for r in ROWS)
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), length=64).collect()
    stream = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at, texts = 0, []
    for p in stream:
        assert p.sequence_id * 64 + p.offset == at and p.length * 4 == len(p.ids)
        at += p.length
        texts = texts + [[p.doc_id or -1, b""]] if p.start == 0 else texts
        texts[-1][1] += bytes(p.ids)
    assert sorted(map(tuple, texts)) == want
    assert packing.pack_documents(docs.limit(0), packing.default_tokenizer()).count() == 0


def test_length_totals_match_a_loop(docs):
    lengths = [r.length for r in token_counts.encoded_lengths(docs, packing.default_tokenizer()).collect()]
    for r in token_counts.length_totals(token_counts.encoded_lengths(docs, packing.default_tokenizer())).collect():
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
        assert r.documents_over == sum(n > r.length for n in lengths) and r.total_tokens == sum(lengths)


def _near(a, b):
    return len(a & b) * 100 >= 75 * len(a | b)


def test_near_duplicates_match_brute_force(docs):
    sets = []
    for _, text in ROWS:
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    groups = [{i} for i in range(len(ROWS))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and _near(a, sets[j]) and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    least = [min((ROWS[k][0] for k in g if ROWS[k][0] is not None), default=-1) for g in groups]
    want = sorted((r[0] or -1, len(s), m) for r, s, m in zip(ROWS, sets, least))
    found = shingle_join.near_duplicates(docs).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == want
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0


def test_large_sets_at_exactly_the_threshold_are_linked():
    a, b = np.arange(111_849), np.arange(111_849 - 95_871, 2 * 111_849 - 95_871 + 1)  # 95,871 in common: exactly 75 percent
    assert shingle_join._spanning_links(np.array([1, 2]), [a, b], 75) == [(1, 2)]


def test_a_large_group_of_near_copies_is_one_component(spark):
    # Made-up near copies: one word of 60 differs, so most pairs are links and blocks are split.
    text = [f"w{i}" for i in range(60)]
    rows = [(n, " ".join(text[:n % 60] + [f"new{n}"] + text[n % 60 + 1:])) for n in range(1300)]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("component_id").distinct().count() == 1


def test_secrets_are_found_by_code_point_and_redacted(spark):
    # All keys below are made up for this test.
    key = "wJq8Zr5TnUe7MIbK2MDx9GcPyRfiCYv4tT6EXkLqA3hs"
    rows = [(1, "é😀 Password: 'hunter22' end"), (2, "AKIA" + "Q7" * 9 + " x"), (3, f"key {key} end"), (4, None), (5, ""),
            (6, "token=abc secret:token:abcdef1"), (7, "0123456789abcdef" * 2)] + [(8, "plain words only")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("candidates", F.lit(1))
    found = secrets.find_secrets(docs).withColumn("clean", secrets.redact(F.col("text"), F.col("secrets")))
    spans = {r.doc_id: r.s for r in found.select("doc_id", secrets.spans_text(F.col("secrets")).alias("s")).collect()}
    assert spans == {1: "assign:3:22", 2: "access:0:22", 3: f"random:4:{4 + len(key)}", 4: "", 5: "", 6: "", 7: "hex:0:32", 8: ""}
    clean = {r.doc_id: r.clean for r in found.collect()}
    assert clean[1] == "é😀 [secret]' end" and clean[3] == "key [secret] end" and clean[4] is None
    assert zlib.crc32(clean[8].encode()) == zlib.crc32(b"plain words only")


@pytest.mark.parametrize("n", [10, 900, 1500, 40_000])
def test_sketches_differ_in_no_more_bits_than_sets_in_members(n):
    members = np.random.default_rng(n).integers(0, 1 << 63, 3 * n).astype(np.uint64)
    a, near, far = members[:n], members[n // 10:n + n // 10], members[n:2 * n + n // 3]
    bits = [np.frombuffer(shingle_join.sketch(s), np.uint8)[None] for s in (a, near, far)]
    assert shingle_join.differing_bits(bits[0], bits[1]) <= 2 * (n // 10)
    assert n // 3 < shingle_join.differing_bits(bits[0], bits[2]) <= len(a) + len(far)


def test_only_sets_that_may_be_linked_are_sent_to_blocks(spark, monkeypatch):
    sent = []
    plain = shingle_join.block_links

    def noted(sets, similarity):
        sent.extend(r.node for r in sets.select("node").collect())
        return plain(sets, similarity)

    def text(group, own, shared, more):  # made-up words: the two texts of a group share the first ones
        return " ".join([f"g{group}w{k}" for k in range(shared)] + [f"g{group}o{own}w{k}" for k in range(more)])

    monkeypatch.setattr(shingle_join, "block_links", noted)
    rows = [(2 * g + own, text(g, own, 31, 9)) for g in range(40) for own in range(2)]  # 60 percent in common
    rows += [(100 + own, text(50, own, 39, 1)) for own in range(2)]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if r.doc_id != r.component_id} == {101}
    assert len(sent) == 2
