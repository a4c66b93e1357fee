"""Pack documents into fixed-length training sequences: concatenate and cut.

Pass one encodes every document once, notes its start within its partition and
stores ids and starts. A prefix sum over the partitions' token totals, one row
per partition, turns these into positions in one endless stream of ids. Pass
two cuts the stream every ``length`` ids. A document that crosses a boundary
gets one record per sequence, so only the very last sequence can be short.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.word_tokens import chunk_encoder
from skein.session import scratch_path
from skein.sources.tables import read_table

ENCODED = "doc_id long, part int, part_start long, doc_tokens long, ids binary"


def default_tokenizer() -> str:
    """The lower-casing BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Each document's ids and its start among the ids of its partition."""
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encode, part, at = chunk_encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1)
            for lo in range(0, len(texts), 256):
                ids = [encode(t.as_py()) + end for t in texts[lo:lo + 256]]
                starts = []
                for x in ids:
                    starts.append(at)
                    at += len(x) // 4
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[lo:lo + 256], pa.array([part] * len(ids), pa.int32()),
                    pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary())], names=["doc_id", "part", "part_start", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ENCODED)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the concatenated ids of ``docs`` (``doc_id``, ``text``) every ``length`` ids.

    Returns one row per piece: ``doc_id, start`` (ids of the document before
    it), ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id`` and ``offset`` in that sequence. Every row is a document of
    its own, also with a null or repeated id. A null or empty text is just the
    end id. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "encoded")
    encode_documents(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    at = F.col("at")
    # One row per partition, so every task can hold them all and the ids stay where they are.
    stream = encoded.join(F.broadcast(offsets), "part").withColumn("at", F.col("base") + F.col("part_start"))

    def piece(sequence):
        first = F.greatest(sequence * length, at)
        end = F.least((sequence + 1) * length, at + F.col("doc_tokens"))
        return F.struct(
            (first - at).alias("start"), (end - first).alias("length"),
            F.substring("ids", ((first - at) * 4 + 1).cast("int"), ((end - first) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"), (first - sequence * length).alias("offset"))

    last = F.floor((at + F.col("doc_tokens") - 1) / length)
    pieces = F.transform(F.sequence(F.floor(at / length), last), piece)
    return (stream.select("doc_id", "doc_tokens", F.explode(pieces).alias("p"))
            .select("doc_id", "p.start", "p.length", "p.ids", "doc_tokens", "p.sequence_id", "p.offset"))


def q_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
