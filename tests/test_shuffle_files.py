"""What long jobs leave on the executors' disks while they run."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from skein.llm import toxicity
from skein.session import FREE_SHUFFLES, scratch_folder


def shuffle_files(spark) -> dict[str, int]:
    """The size of every shuffle file that is on disk now."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {str(p): p.stat().st_size for folder in folders for p in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    setting, before = spark.conf.get(FREE_SHUFFLES), set(shuffle_files(spark))
    with scratch_folder(spark, "steps") as base:
        spark.range(10_000).repartition(7, "id").write.parquet(f"{base}/step")
        assert spark.read.parquet(f"{base}/step").count() == 10_000
        for _ in range(50):  # files are removed in the background
            if not (left := set(shuffle_files(spark)) - before):
                break
            time.sleep(0.2)
        assert not left
    assert spark.conf.get(FREE_SHUFFLES) == setting


def test_training_sends_no_texts_without_a_label(spark):
    # Made up: 100 short labelled texts, and 5,000 long ones without a label.
    long_text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(100)), lambda k: F.hex(F.xxhash64("id", k))))
    docs = spark.range(5100).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 100, F.concat(F.lit("word"), F.col("id") % 4)).otherwise(
        long_text).alias("text"), F.lit("xx").alias("lang"))
    labels = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    threshold, before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), set(shuffle_files(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many labels
    try:
        toxicity.fit_toxicity(docs, labels)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(size for path, size in shuffle_files(spark).items() if path not in before) < 2_000_000
