"""How likely a user clicks an item of the news feed, learned from past impressions.

A logistic regression over hashed features: who sees what, where and on which
device. A value that was never seen before adds nothing to the score, so new users and
items get the chance that the rest of the impression suggests.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import strip_ws
from skein.operators.ordering import global_row_number
from skein.plans.clicks import dedup_ids
from skein.session import scratch_path
from skein.sources.tables import read_table

LEARNED_PERCENT = 80
HASH_SIZE = 1 << 18
TRAITS = ["guid", "newsid", "netmodel", "device_version", "app_version"]
log = logging.getLogger(__name__)


def impressions(clicks: DataFrame) -> DataFrame:
    """One row per shown item with its traits, ``clicked`` and its ``position`` in time."""
    rows = dedup_ids(clicks.where("target IN (0, 1) AND timestamp > 0")
                     .select("id", "target", "timestamp", "pos", *TRAITS))
    traits = [F.lower(F.coalesce(strip_ws(t), F.lit(""))).alias(f"{t}_trait") for t in TRAITS]
    hour = F.pmod(F.floor(F.col("timestamp") / 3_600_000), F.lit(24)).cast("string").alias("hour_trait")
    rows = rows.select("id", "guid", "newsid", "timestamp", F.col("target").cast("double").alias("clicked"), *traits,
                       F.coalesce(F.col("pos").cast("string"), F.lit("")).alias("pos_trait"), hour)
    return global_row_number(rows, [F.col("timestamp").asc(), F.col("id").asc()])


def log_loss(scored: DataFrame, probability) -> float | None:
    """Mean negative log-likelihood of ``clicked``; None without rows."""
    p = F.greatest(F.least(probability, F.lit(1 - 1e-12)), F.lit(1e-12))
    return scored.agg(F.avg(-F.log(F.when(F.col("clicked") == 1, p).otherwise(1 - p)))).first()[0]


def click_prediction(clicks: DataFrame, percent: int = LEARNED_PERCENT, strength: float = 0.01) -> DataFrame:
    """``id, guid, newsid, probability`` of the newest impressions, learned from the first ``percent``.

    ``strength`` is the model's regularisation. Repeated rows count once. With
    nothing to learn from, the probability is NULL. The log loss on the scored
    impressions, and that of the plain share of clicks, are logged.
    """
    rows = impressions(clicks)
    traits = [c for c in rows.columns if c.endswith("_trait")]
    hashed = FeatureHasher(inputCols=traits, outputCol="features", numFeatures=HASH_SIZE).transform(rows).select(
        "id", "guid", "newsid", "clicked", "position", "features").checkpoint()
    learned = hashed.count() * percent // 100
    past, newest = hashed.where(F.col("position") <= learned), hashed.where(F.col("position") > learned)
    if learned == 0:
        return newest.select("id", "guid", "newsid", F.lit(None).cast("double").alias("probability"))
    model = LogisticRegression(family="binomial", labelCol="clicked", regParam=strength, standardization=False,
                               maxIter=50).fit(past)
    path = scratch_path(clicks.sparkSession, "click-prediction")
    model.transform(newest).select("id", "guid", "newsid", "clicked",
                                   vector_to_array("probability")[1].alias("probability")).write.parquet(path)
    scored = clicks.sparkSession.read.parquet(path)
    share = past.agg(F.avg("clicked")).first()[0]
    log.info("log loss on the newest impressions: %s; of the plain share of clicks: %s",
             log_loss(scored, F.col("probability")), log_loss(scored, F.lit(share)))
    return scored.drop("clicked")


def q_click_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance of a click for each of the newest news-feed impressions."""
    return click_prediction(read_table(spark, tables_dir, "click_log"))
