"""Pipeline stages on small made-up documents with nulls, repeated rows and columns that clash with inner names."""

import corpus_pipeline

TEXT = " ".join(f"word{i}" for i in range(60))
# The password is made up for the test.
ROWS = [(1, f"shared first line of both\n{TEXT}"), (2, "shared first line of both\nsomething of its own follows here"), (3, "password: hunter22 stays secret"),
        (4, None), (5, ""), (6, "shared first line of both"), (3, "password: hunter22 stays secret")]
SCHEMA = "doc_id long, text string, n_chars long, key int, gone string, had int"


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, len(r[1] or ""), 1, "x", 2) for r in rows], SCHEMA)


def test_repeated_lines_go_and_emptied_documents_with_them(spark):
    docs = docs_of(spark, ROWS)
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts == {1: ROWS[0][1], 2: "something of its own follows here", 3: ROWS[2][1], 4: None, 5: ""}


def test_one_document_of_each_group_stays(spark):
    docs = docs_of(spark, ROWS + [(7, f"{TEXT} end"), (8, f"{TEXT} END"), (9, f"start {TEXT} end")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6]


def test_secrets_are_redacted_and_all_rows_stay(spark):
    docs = docs_of(spark, ROWS)
    clean = corpus_pipeline.redact_secrets(spark, docs, "")
    rows = clean.collect()
    assert clean.columns == docs.columns and len(rows) == len(ROWS)
    assert all("hunter22" not in (r.text or "") and r.n_chars in (None, len(r.text or "")) for r in rows)


def test_stages_accept_an_empty_table(spark):
    none = docs_of(spark, ROWS).limit(0)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.redact_secrets):
        assert stage(spark, none, "").count() == 0
