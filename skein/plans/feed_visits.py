"""When news-feed users come and come back: visits, and how many return after their first day.

Repeated log lines share an ``id`` and count once. A shared test device holds a
large share of all rows, so a user's rows are ordered in slices over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.ordering import WindowSpec, ordered_window
from skein.plans.clicks import dedup_ids
from skein.sources.tables import read_table

VISIT_GAP_MS = 30 * 60 * 1000


def feed_visits(log: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """One row per visit; a pause of more than ``gap_ms`` between a user's rows starts a new one."""
    rows = dedup_ids(log.select("id", "guid", "timestamp", "target", "newsid")).where("timestamp > 0")
    by_time = [F.col("timestamp")]
    rows = ordered_window(rows, ["guid"], by_time, by_time, [WindowSpec("previous", "lag", "timestamp")])
    starts = F.when(F.col("timestamp") - F.col("previous") <= gap_ms, 0).otherwise(1).cast("long")
    # Rows of one moment share a visit, whichever of them the pause was found at.
    rows = ordered_window(rows.withColumn("starts", starts), ["guid"], by_time, by_time,
                          [WindowSpec("visit", "sum_range", "starts")])
    visits = rows.groupBy("guid", "visit").agg(
        F.timestamp_millis(F.min("timestamp")).alias("visit_start"), F.timestamp_millis(F.max("timestamp")).alias("visit_end"),
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("target") == 1).alias("clicks"),
        F.count_distinct("newsid").alias("news"))
    return visits.drop("visit")


def user_retention(log: DataFrame) -> DataFrame:
    """Per first day and days since then: how many of the users who started that day were there."""
    day = F.to_date(F.timestamp_millis("timestamp"))
    days = log.where("timestamp > 0").select("guid", day.alias("day")).distinct()
    first = days.groupBy("guid").agg(F.min("day").alias("first_day"))
    sizes = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("cohort"))
    back = days.join(first, "guid").groupBy("first_day", F.date_diff("day", "first_day").alias("day_number")).agg(
        F.count(F.lit(1)).alias("users"))
    return back.join(sizes, "first_day").select(
        "first_day", "day_number", "cohort", "users", (F.col("users") / F.col("cohort")).alias("share"))


def q_feed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's visits to the news feed, split at pauses of more than half an hour."""
    return feed_visits(read_table(spark, tables_dir, "click_log"))


def q_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each day's new users who come back on every later day."""
    return user_retention(read_table(spark, tables_dir, "click_log"))


FEED_VISITS_SQL = """
WITH d AS (SELECT DISTINCT id, guid, timestamp, target, newsid FROM click_log WHERE timestamp > 0),
g AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY guid ORDER BY timestamp, id) > 1800000, true) AS s
      FROM d),
v AS (SELECT *, count(*) FILTER (WHERE s) OVER (PARTITION BY guid ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING) AS visit
      FROM g)
SELECT guid, make_timestamp(min(timestamp) * 1000) AS visit_start, make_timestamp(max(timestamp) * 1000) AS visit_end,
       count(*) AS impressions, count(*) FILTER (WHERE target = 1) AS clicks, count(DISTINCT newsid) AS news
FROM v GROUP BY guid, visit"""

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT guid, CAST(make_timestamp(timestamp * 1000) AS DATE) AS day FROM click_log WHERE timestamp > 0),
f AS (SELECT guid, min(day) AS first_day FROM d GROUP BY guid),
c AS (SELECT first_day, count(*) AS cohort FROM f GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS day_number, cohort, count(*) AS users, count(*) / cohort AS share
FROM d JOIN f USING (guid) JOIN c USING (first_day) GROUP BY first_day, day, cohort"""
