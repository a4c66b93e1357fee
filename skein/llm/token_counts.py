"""Token totals for every context limit from one exact length histogram.

Documents are encoded once and counted by encoded length, so what is shuffled
is a row per length and task. Suffix sums over that histogram then say, for
each limit, how many documents exceed it and how many tokens stay after
truncation; prefix counts give exact quantiles.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.packing import default_tokenizer
from skein.llm.word_tokens import chunk_encoder
from skein.sources.tables import read_table


def encoded_lengths(texts: DataFrame, tokenizer: str) -> DataFrame:
    """The ``length`` in tokens of each row's ``text``; a null text has length 0."""
    def run(batches):
        encode = chunk_encoder(tokenizer).encode
        for batch in batches:
            lengths = [len(encode(t.as_py())) // 4 for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    return texts.select(F.col("text").cast("string")).mapInArrow(run, "length long")


def length_totals(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``length``, to be read as a context limit.

    ``documents`` have exactly that length; ``documents_over`` are longer;
    ``quantile`` is the share of documents that fit; ``tokens`` is the total
    of all documents that fit, ``truncated_tokens`` the total when longer ones
    are cut at the limit, and ``total_tokens`` the whole corpus. For a limit
    between two rows, take the lower row and add the difference once for each
    of its ``documents_over``. No rows in, no rows out.
    """
    histogram = lengths.groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("length") * F.col("documents")
    sums = histogram.select(
        "length", "documents", F.sum("documents").over(upto).alias("fit"), F.sum(size).over(upto).alias("tokens"),
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(size).over(longer), F.lit(0)).alias("over_tokens"))
    return sums.select(
        "length", "documents", "documents_over",
        (F.col("fit") / (F.col("fit") + F.col("documents_over"))).alias("quantile"), "tokens",
        (F.col("tokens") + F.col("length") * F.col("documents_over")).alias("truncated_tokens"),
        (F.col("tokens") + F.col("over_tokens")).alias("total_tokens"))


def q_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, quantiles and token totals at every context limit."""
    return length_totals(encoded_lengths(read_table(spark, tables_dir, "documents"), default_tokenizer()))
