"""News-feed impression log: typed load, user profiles, daily counts, item ranking.

Repeated log lines are exact copies sharing an ``id``; every job that counts
deduplicates on ``id`` first (one shuffle on a near-unique key, so no skew).
One shared test device holds a large share of all rows; every per-user step
is therefore a ``groupBy`` with map-side partial aggregation or a
``row_number() <= k`` limit, never a whole-user window or list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.ordering import top_k_per_group
from skein.operators.ranks import rank_values
from skein.sources.tables import read_table

CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("target", T.IntegerType()),
    T.StructField("timestamp", T.LongType()), T.StructField("deviceid", T.StringType()),
    T.StructField("newsid", T.StringType()), T.StructField("guid", T.StringType()),
    T.StructField("pos", T.IntegerType()), T.StructField("app_version", T.StringType()),
    T.StructField("device_vendor", T.StringType()), T.StructField("netmodel", T.StringType()),
    T.StructField("osversion", T.StringType()), T.StructField("lng", T.StringType()),
    T.StructField("lat", T.StringType()), T.StructField("device_version", T.StringType()),
    T.StructField("ts", T.LongType()),
])
# network types with their own count column, in output order
NETWORKS = [("wifi", "wifi"), ("4g", "g4"), ("5g", "g5"), ("3g", "g3")]
DAY_MS = 86_400_000
WILSON_Z = 1.96


def read_click_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw CSV export, one record per line: header skipped, declared schema, the word NULL as null."""
    return (spark.read.schema(CLICK_LOG_SCHEMA).option("header", True)
            .option("nullValue", "NULL")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def dedup_ids(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["id"])


def clean_click_log(raw: DataFrame) -> DataFrame:
    """One row per id; NULL timestamp -> 0; the exact string 'NULL' -> NULL."""
    out = []
    for f in CLICK_LOG_SCHEMA.fields:
        c = F.col(f.name)
        if f.name == "timestamp":
            c = F.coalesce(c, F.lit(0).cast("long"))
        elif isinstance(f.dataType, T.StringType):
            c = F.when(c == "NULL", F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(f.name))
    return dedup_ids(raw).select(*out)


def load_click_log(raw: DataFrame, out_path: str) -> DataFrame:
    """Write the clean typed table, with load totals recorded as observed metrics."""
    clean = clean_click_log(raw).observe(
        "click_log_load", F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target") == 1).alias("clicks"))
    clean.write.mode("overwrite").parquet(out_path)
    return raw.sparkSession.read.schema(CLICK_LOG_SCHEMA).parquet(out_path)


def click_totals(log: DataFrame) -> DataFrame:
    """Table-wide totals: all lines, distinct ids, ids per target, ids with NULL timestamp."""
    per_id = log.groupBy("id").agg(F.count(F.lit(1)).alias("_copies"),
                                   F.first("target").alias("target"),
                                   F.max(F.col("timestamp").isNull().cast("int")).alias("_null_ts"))
    return per_id.agg(
        F.sum("_copies").cast("long").alias("lines"), F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("target") == 1).alias("clicks"),
        F.count_if(F.col("target") == 0).alias("views"),
        F.count_if(F.col("target").isNull() | ~F.col("target").isin(0, 1)).alias("others"),
        F.sum("_null_ts").cast("long").alias("null_timestamps"))


def user_profile(log: DataFrame, recent: int = 10) -> DataFrame:
    """Per guid: click rate, exposure, the latest ``recent`` news ids, most-used device model."""
    rows = dedup_ids(log.select("id", "guid", "target", "timestamp", "newsid", "device_version"))
    per_device = rows.groupBy("guid", "device_version").agg(
        F.count_if(F.col("target") == 1).alias("_c"), F.count_if(F.col("target") == 0).alias("_v"),
        F.count(F.lit(1)).alias("_n"))
    known = F.col("device_version").isNotNull()
    counts = per_device.groupBy("guid").agg(
        F.sum("_c").alias("_clicks"), F.sum("_v").alias("_views"),
        F.min_by(F.when(known, F.col("device_version")),
                 F.when(known, F.struct((-F.col("_n")).alias("n"), F.col("device_version"))))
        .alias("max_use_device"))
    # duplicates do not change "one row per timestamp, smallest newsid", so no dedup here
    stamped = (log.where(F.col("timestamp") > 0).groupBy("guid", "timestamp")
               .agg(F.min("newsid").alias("newsid")))
    latest = top_k_per_group(stamped, ["guid"], [F.col("timestamp").desc()], recent, "_r")
    watch = latest.groupBy("guid").agg(
        F.sort_array(F.collect_list(F.struct("timestamp", "newsid")), asc=False).alias("_w"))
    exposure = (F.col("_clicks") + F.col("_views")).cast("long")
    return counts.join(watch, "guid", "left").select(
        "guid", F.try_divide(F.col("_clicks"), exposure).cast("double").alias("click_rate"),
        F.coalesce(F.transform("_w", lambda s: s["newsid"]),
                   F.array().cast("array<string>")).alias("recent_watch"),
        exposure.alias("exposure"), "max_use_device")


def epoch_day(ms) -> F.Column:
    """UTC calendar day of an epoch-millisecond value, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.col(ms) / DAY_MS).cast("int"))


def daily_network_counts(log: DataFrame) -> DataFrame:
    rows = dedup_ids(log.select("id", "timestamp", "netmodel"))
    rows = rows.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != 0))
    net = F.lower(F.trim(F.col("netmodel")))
    known = [k for k, _ in NETWORKS]
    aggs = [F.count_if(net == k).alias(name) for k, name in NETWORKS]
    aggs.append(F.count_if(net.isNull() | ~net.isin(*known)).alias("unknown"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return rows.groupBy(epoch_day("timestamp").alias("day")).agg(*aggs)


def merge_count_maps(df: DataFrame, key: str, counts: str) -> DataFrame:
    """Merge ``map<k, count>`` values per ``key`` by adding the counts of equal map keys."""
    entries = df.select(key, F.explode(counts).alias("_k", "_n"))
    summed = entries.groupBy(key, "_k").agg(F.sum("_n").alias("_n"))
    return summed.groupBy(key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("_k", "_n")))).alias(counts))


def user_device_counts(log: DataFrame) -> DataFrame:
    """Device model -> impressions per guid, built from daily partial maps and merged."""
    rows = dedup_ids(log.select("id", "guid", "device_version", "ts"))
    rows = rows.where(F.col("device_version").isNotNull())
    daily = (rows.groupBy("guid", epoch_day("ts").alias("day"), "device_version")
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("guid", "day")
             .agg(F.map_from_entries(F.collect_list(F.struct("device_version", "n")))
                  .alias("device_counts")))
    merged = merge_count_maps(daily, "guid", "device_counts")
    return merged.select("guid", "device_counts", F.size("device_counts").alias("devices"))


def wilson_lower_bound(views, clicks, z: float = WILSON_Z) -> F.Column:
    """Wilson lower bound of a click-through rate; 0 when views or clicks is 0."""
    n = F.col(views).cast("double")
    p = F.col(clicks) / n
    z2 = z * z
    bound = ((p + F.lit(z2) / (2 * n) - F.lit(z) * F.sqrt((p * (1 - p) + F.lit(z2) / (4 * n)) / n))
             / (1 + F.lit(z2) / n))
    return F.when((F.col(views) == 0) | (F.col(clicks) == 0), F.lit(0.0)).otherwise(bound)


def wilson_ranking(log: DataFrame) -> DataFrame:
    rows = dedup_ids(log.select("id", "newsid", "target").where(F.col("target").isin(0, 1)))
    per_item = rows.groupBy("newsid").agg(F.count(F.lit(1)).alias("views"),
                                          F.count_if(F.col("target") == 1).alias("clicks"))
    scored = per_item.withColumn("wilson", wilson_lower_bound("views", "clicks"))
    ranked = rank_values(scored.checkpoint(), "wilson")
    return ranked.select("newsid", "views", "clicks", "wilson", F.col("rank").cast("int"))


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "click_log")


def q_user_click_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user click rate, exposure, latest news and most-used device."""
    return user_profile(_log(spark, tables_dir))


def q_daily_network_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions per day with a count column per network type."""
    return daily_network_counts(_log(spark, tables_dir))


def q_user_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user map of device model to impressions, merged from daily maps."""
    return user_device_counts(_log(spark, tables_dir))


def q_click_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-wide line, id, click, view and other counts of the impression log."""
    return click_totals(_log(spark, tables_dir))


def q_wilson_news_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News items ranked by the Wilson lower bound of their click-through rate."""
    return wilson_ranking(_log(spark, tables_dir))


_DEDUP = "(SELECT DISTINCT * FROM click_log)"

USER_CLICK_PROFILE_SQL = f"""
WITH d AS {_DEDUP},
c AS (SELECT guid, count(*) FILTER (WHERE target = 1) AS clicks,
             count(*) FILTER (WHERE target = 0) AS views FROM d GROUP BY guid),
dev AS (SELECT guid, arg_min(device_version, (-n, device_version)) AS max_use_device FROM (
          SELECT guid, device_version, count(*) AS n FROM d WHERE device_version IS NOT NULL
          GROUP BY ALL) GROUP BY guid),
st AS (SELECT guid, timestamp, min(newsid) AS newsid FROM click_log WHERE timestamp > 0 GROUP BY ALL),
w AS (SELECT guid, list(newsid ORDER BY timestamp DESC) AS recent_watch FROM (
        SELECT *, row_number() OVER (PARTITION BY guid ORDER BY timestamp DESC) AS r FROM st)
      WHERE r <= 10 GROUP BY guid)
SELECT c.guid, CASE WHEN clicks + views = 0 THEN NULL ELSE clicks / (clicks + views) END AS click_rate,
       coalesce(w.recent_watch, []::VARCHAR[]) AS recent_watch, clicks + views AS exposure,
       dev.max_use_device
FROM c LEFT JOIN w USING (guid) LEFT JOIN dev USING (guid)"""

DAILY_NETWORK_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT id, timestamp, netmodel FROM click_log
           WHERE timestamp IS NOT NULL AND timestamp <> 0)
SELECT CAST(DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER) AS DATE) AS day,
  count(*) FILTER (WHERE lower(trim(netmodel)) = 'wifi') AS wifi,
  count(*) FILTER (WHERE lower(trim(netmodel)) = '4g') AS g4,
  count(*) FILTER (WHERE lower(trim(netmodel)) = '5g') AS g5,
  count(*) FILTER (WHERE lower(trim(netmodel)) = '3g') AS g3,
  count(*) FILTER (WHERE netmodel IS NULL OR lower(trim(netmodel)) NOT IN ('wifi', '4g', '5g', '3g'))
    AS unknown,
  count(*) AS total
FROM d GROUP BY 1"""

USER_DEVICE_COUNTS_SQL = f"""
WITH d AS {_DEDUP}
SELECT guid, map_from_entries(list((device_version, n) ORDER BY device_version)) AS device_counts,
       CAST(count(*) AS INTEGER) AS devices
FROM (SELECT guid, device_version, count(*) AS n FROM d WHERE device_version IS NOT NULL GROUP BY ALL)
GROUP BY guid"""

CLICK_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM click_log) AS lines, count(*) AS distinct_ids,
  count(*) FILTER (WHERE target = 1) AS clicks, count(*) FILTER (WHERE target = 0) AS views,
  count(*) FILTER (WHERE target IS NULL OR target NOT IN (0, 1)) AS others,
  count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamps
FROM {_DEDUP}"""

WILSON_NEWS_RANKING_SQL = f"""
WITH d AS (SELECT DISTINCT id, newsid, target FROM click_log WHERE target IN (0, 1)),
a AS (SELECT newsid, count(*) AS views, count(*) FILTER (WHERE target = 1) AS clicks FROM d GROUP BY 1),
s AS (SELECT *, CASE WHEN views = 0 OR clicks = 0 THEN 0.0 ELSE
        (clicks / views + 1.96 * 1.96 / (2 * views)
         - 1.96 * sqrt((clicks / views * (1 - clicks / views) + 1.96 * 1.96 / (4 * views)) / views))
        / (1 + 1.96 * 1.96 / views) END AS wilson FROM a)
SELECT newsid, views, clicks, wilson, CAST(rank() OVER (ORDER BY wilson DESC) AS INTEGER) AS rank FROM s"""


def position_click_rates(log: DataFrame) -> DataFrame:
    """Views, clicks and click-through rate per feed slot, one row per distinct log id."""
    rows = dedup_ids(log.select("id", "pos", "target").where(F.col("target").isin(0, 1)))
    agg = rows.groupBy("pos").agg(F.count(F.lit(1)).alias("views"),
                                  F.count_if(F.col("target") == 1).alias("clicks"))
    return agg.withColumn("ctr", F.col("clicks") / F.col("views"))


def q_position_click_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, clicks and click-through rate per feed slot."""
    return position_click_rates(_log(spark, tables_dir))


POSITION_CLICK_RATES_SQL = """
SELECT pos, count(*) AS views, count(*) FILTER (WHERE target = 1) AS clicks,
       count(*) FILTER (WHERE target = 1) / count(*) AS ctr
FROM (SELECT DISTINCT id, pos, target FROM click_log WHERE target IN (0, 1)) GROUP BY pos"""
