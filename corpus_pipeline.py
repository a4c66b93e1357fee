"""Clean a document corpus and pack it for training, one stored stage after another.

``run`` applies every stage to all that the one before it kept. Each stage takes
``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last return the
columns of ``docs``. Results are written to the session's shared checkpoint
folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.line_dedup import free_name, remove_lines, repeated_lines
from skein.llm.packing import default_tokenizer, pack_documents
from skein.llm.secrets import find_secrets, redact
from skein.llm.shingle_join import near_duplicates
from skein.llm.toxicity import score_toxicity, train_on_tables
from skein.session import scratch_path
from skein.sources.tables import read_table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with new texts and, where there is such a column, their new lengths."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the folder's labels, calls toxic."""
    scored = score_toxicity(docs, train_on_tables(spark, tables_dir))
    return scored.where(~F.col("is_toxic")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove every line that repeats an earlier one. A document left without words goes, if it had any."""
    had = free_name(docs, "had")
    cleaned = remove_lines(docs.withColumn(had, F.col("text").rlike(r"\S")), repeated_lines(docs))
    kept = cleaned.where(F.coalesce(~F.col(had) | F.col("text").rlike(r"\S"), F.lit(True)))
    return _with_text(kept, F.col("text")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    key = free_name(docs, "key")
    gone = near_duplicates(docs).where("not is_first").select(F.col("doc_key").alias(key)).distinct()
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.col("text").cast("string")))
    return keyed.join(gone, key, "left_anti").dropDuplicates([key]).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    found = find_secrets(docs)
    return _with_text(found, redact(F.col("text"), F.col("secrets"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2048 ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
