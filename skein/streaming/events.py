"""Person and order events from topics: parsing, event-time windows and stream sinks.

Windowed aggregates run in update mode with a watermark: state for a window
is dropped once the watermark passes its end, rows for closed windows are
dropped as late, and every micro-batch emits only the windows it changed.
Those rows go to a replay-safe batch-folder sink; the result table is the
latest version of every (window, key). Unlike append mode this also yields
the windows that are still open when an ``availableNow`` run ends.

Counts that need a second aggregation (distinct persons per window) keep
per-(window, person) counts in the stream and roll them up when read, since
a streaming aggregation cannot count distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.text import is_blank, strip_ws
from skein.session import scratch_path
from skein.sources.topics import TOPIC_SCHEMA, table_stream
from skein.streaming.sinks import (BatchFolderSink, latest_per_key, read_batches, run_available,
                                   with_retries)

PERSON_TOPIC = "person_events"
ORDER_TOPIC = "order_events"
PERSON_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("age", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("timestamp", T.LongType())])
ORDER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(38, 2)),
    T.StructField("timestamp", T.LongType()), T.StructField("type", T.IntegerType()),
    T.StructField("name", T.StringType())])
PERSON_COLUMNS = "partition int, offset bigint, id bigint, age int, name string, address string, " \
                 "event_time timestamp"


def utf8_text(column: str) -> Column:
    """Bytes as UTF-8 text; malformed bytes give NULL instead of failing the job."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def _decoded(records: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    text = strip_ws(utf8_text("value"))
    return records.where(F.col("topic") == topic).select(
        "key", "partition", "offset", F.col("timestamp").alias("append_time"),
        F.from_json(text, schema).alias("j"))


def _j(name: str) -> Column:
    return F.col(f"j.{name}")


def person_events(records: DataFrame, append_time: bool = False) -> DataFrame:
    """Valid person records: every field present, a non-blank name; redeliveries kept.

    ``append_time`` also keeps the topic's append timestamp of each record.
    """
    d = _decoded(records, PERSON_TOPIC, PERSON_SCHEMA)
    ok = (_j("id").isNotNull() & _j("age").isNotNull() & _j("name").isNotNull()
          & _j("address").isNotNull() & _j("timestamp").isNotNull() & ~is_blank(_j("name")))
    extra = ["append_time"] if append_time else []
    return d.where(ok).select("partition", "offset", _j("id").alias("id"), _j("age").alias("age"),
                              _j("name").alias("name"), _j("address").alias("address"),
                              F.timestamp_millis(_j("timestamp")).alias("event_time"), *extra)


def order_events(records: DataFrame, append_time: bool = False, key: bool = False) -> DataFrame:
    """Valid order records: every field present, a non-blank name; redeliveries kept.

    ``append_time`` and ``key`` also keep these of the topic's record.
    """
    d = _decoded(records, ORDER_TOPIC, ORDER_SCHEMA)
    ok = (_j("id").isNotNull() & _j("amount").isNotNull() & _j("timestamp").isNotNull()
          & _j("type").isNotNull() & _j("name").isNotNull() & ~is_blank(_j("name")))
    extra = ["append_time"] * append_time + ["key"] * key
    return d.where(ok).select("partition", "offset", _j("id").alias("id"),
                              _j("amount").alias("amount"), _j("type").alias("type"),
                              _j("name").alias("name"),
                              F.timestamp_millis(_j("timestamp")).alias("event_time"), *extra)


def windowed(events: DataFrame, size: str, delay: str, keys: list[str], aggs: list[Column]
             ) -> DataFrame:
    """Tumbling event-time windows per key under a bounded-disorder watermark."""
    w = F.window("event_time", size)
    out = events.withWatermark("event_time", delay).groupBy(w.alias("w"), *keys).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, *[c for c in out.columns if c not in ("w", *keys)])


def run_to_folder(agg: DataFrame, path: str, checkpoint: str, mode: str = "update") -> None:
    """Run a streaming aggregate to completion into a batch-folder sink."""
    q = (agg.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(BatchFolderSink(path)).trigger(availableNow=True).start())
    run_available(q)


def window_result(spark: SparkSession, agg: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Run ``agg`` and return the final row of every (window, key) from its result table."""
    base = scratch_path(spark, name)
    run_to_folder(agg, f"{base}/result", f"{base}/checkpoint")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in agg.schema.fields)
    latest = latest_per_key(read_batches(spark, f"{base}/result", schema), ["window_start", *keys])
    return latest.select(*agg.columns)


def topic_records(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The ``topic_log`` table as a stream of topic records."""
    return table_stream(spark, tables_dir, "topic_log", TOPIC_SCHEMA, max_files)


# ------------------------------------------------------------------- query jobs

def ingest_events(spark: SparkSession, records: DataFrame, sink: str, checkpoint: str,
                  trigger: dict | None = None):
    """Parse person records into a Parquet sink; progress lives in the checkpoint."""
    writer = (person_events(records).writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def q_topic_person_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person events parsed from the topic stream into a Parquet sink."""
    base = scratch_path(spark, "person_events")
    run_available(ingest_events(spark, topic_records(spark, tables_dir), f"{base}/sink",
                                f"{base}/checkpoint"))
    return spark.read.schema(PERSON_COLUMNS).parquet(f"{base}/sink")


def q_person_counts_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person events per name in ten-second windows."""
    agg = windowed(person_events(topic_records(spark, tables_dir)), "10 seconds", "2 minutes",
                   ["name"], [F.count(F.lit(1)).alias("n")])
    return window_result(spark, agg, ["name"], "counts_by_name")


def q_person_counts_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person events per age in one-minute windows."""
    agg = windowed(person_events(topic_records(spark, tables_dir)), "60 seconds", "0 seconds",
                   ["age"], [F.count(F.lit(1)).alias("n")])
    return window_result(spark, agg, ["age"], "counts_by_age")


def q_address_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person events per address in five-second windows."""
    agg = windowed(person_events(topic_records(spark, tables_dir)), "5 seconds", "0 seconds",
                   ["address"], [F.count(F.lit(1)).alias("n")])
    return window_result(spark, agg, ["address"], "address_windows")


def views_per_user(per_person: DataFrame) -> DataFrame:
    """Roll per-(window, person) counts up to views, distinct persons and their ratio."""
    agg = per_person.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("users"))
    return agg.withColumn("ratio", F.col("views") / F.col("users"))


def q_window_views_per_user(spark: SparkSession, tables_dir: str, size: str = "10 seconds"
                            ) -> DataFrame:
    """Events, distinct persons and their ratio per window."""
    agg = windowed(person_events(topic_records(spark, tables_dir)), size, "2 minutes", ["id"],
                   [F.count(F.lit(1)).alias("n")])
    return views_per_user(window_result(spark, agg, ["id"], "views_per_user"))


def q_window_person_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted person ids per name and ten-second window."""
    agg = windowed(person_events(topic_records(spark, tables_dir)), "10 seconds", "2 minutes",
                   ["name"], [F.collect_list("id").alias("ids")])
    out = window_result(spark, agg, ["name"], "person_lists")
    return out.select("window_start", "window_end", "name", F.sort_array("ids").alias("ids"),
                      F.size("ids").alias("n"))


def cogroup_events(records: DataFrame) -> DataFrame:
    """Persons and orders tagged by side in one stream, so one watermark covers both."""
    p = person_events(records).select("name", "id", "event_time", F.lit("p").alias("_side"))
    o = order_events(records).select("name", "id", "event_time", F.lit("o").alias("_side"))
    return p.unionByName(o)


def q_person_order_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person and order ids per name and one-second window, either side optional."""
    side = F.col("_side")
    agg = windowed(cogroup_events(topic_records(spark, tables_dir)), "1 second", "2 seconds",
                   ["name"], [F.collect_list(F.when(side == "p", F.col("id"))).alias("person_ids"),
                              F.collect_list(F.when(side == "o", F.col("id"))).alias("order_ids")])
    out = window_result(spark, agg, ["name"], "cogroup")
    return out.select("window_start", "window_end", "name", F.sort_array("person_ids").alias("person_ids"),
                      F.sort_array("order_ids").alias("order_ids"))


def q_order_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order amount and count per name and type in ten-second windows."""
    agg = windowed(order_events(topic_records(spark, tables_dir)), "10 seconds", "2 minutes",
                   ["name", "type"], [F.sum("amount").cast("decimal(38,2)").alias("amount"),
                                      F.count(F.lit(1)).alias("num")])
    return window_result(spark, agg, ["name", "type"], "order_totals")


def tag_late(events: DataFrame, size_seconds: int, delay_seconds: int) -> DataFrame:
    """Tag each record with its window start (``_start``, epoch microseconds) and ``_miss``:
    how far, in microseconds, the largest event time appended before it, minus the delay,
    is past its window's end. ``_miss >= 0`` marks a record a watermark drops as late.

    Records are taken in append order (append time, partition, offset); the running
    maximum runs in range slices of that order, so no single task holds the whole topic.
    """
    from skein.operators.ordering import WindowSpec, ordered_window
    order = [F.col("append_time").asc(), F.col("partition").asc(), F.col("offset").asc()]
    us = events.withColumn("_et", F.unix_micros("event_time"))
    seen = ordered_window(us, [], order, order, [WindowSpec("_prev", "max_before", "_et")])
    size = size_seconds * 1_000_000
    start = F.floor(F.col("_et") / size) * size
    miss = F.col("_prev") - F.lit(delay_seconds * 1_000_000) - (start + size)
    return seen.withColumn("_start", start).withColumn("_miss", miss).drop("_et", "_prev")


def late_event_report(events: DataFrame, size_seconds: int = 10, delay_seconds: int = 120
                      ) -> DataFrame:
    """Per event-time window: records, records a stream would drop as late, and the worst miss."""
    size = size_seconds * 1_000_000
    late = F.col("_miss") >= 0
    agg = tag_late(events, size_seconds, delay_seconds).groupBy("_start").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late"),
        (F.max(F.when(late, F.col("_miss"))) / 1_000_000).alias("worst_miss_seconds"))
    return agg.select(F.timestamp_micros("_start").alias("window_start"),
                      F.timestamp_micros(F.col("_start") + size).alias("window_end"),
                      "records", "late", (F.col("records") - F.col("late")).alias("kept"),
                      "worst_miss_seconds")


def q_late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per window that a two-minute watermark would drop as late."""
    from skein.sources.tables import read_table
    return late_event_report(person_events(read_table(spark, tables_dir, "topic_log"), append_time=True))


def q_late_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records per window that the order totals' two-minute watermark would drop as late."""
    from skein.sources.tables import read_table
    return late_event_report(order_events(read_table(spark, tables_dir, "topic_log"), append_time=True))


def topic_tail(records: DataFrame, n: int = 100) -> DataFrame:
    """Offset range of every topic partition and its ``n`` latest records, decoded."""
    from skein.operators.ordering import top_k_per_group
    bounds = records.groupBy("topic", "partition").agg(F.min("offset").alias("low_offset"),
                                                       F.max("offset").alias("high_offset"))
    tail = top_k_per_group(records, ["topic", "partition"], [F.col("offset").desc()], n, "_r")
    return tail.join(bounds, ["topic", "partition"]).select(
        "topic", "partition", "offset", utf8_text("key").alias("key"),
        utf8_text("value").alias("value"), "low_offset", "high_offset")


def q_topic_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range and latest hundred records of every topic partition."""
    from skein.sources.tables import read_table
    return topic_tail(read_table(spark, tables_dir, "topic_log"))


def event_messages(events: DataFrame) -> DataFrame:
    """Topic messages: key = id as text, value = compact JSON of the event fields."""
    body = F.struct("id", "age", "name", "address",
                    F.unix_millis("event_time").alias("timestamp"))
    return events.select(F.col("id").cast("string").alias("key"), F.to_json(body).alias("value"))


def publish_events(events: DataFrame, fmt: str, options: dict, checkpoint: str, path: str | None = None):
    """Write event messages to a topic (``kafka`` with a ``topic`` option) or a message folder."""
    w = event_messages(events).writeStream.format(fmt).options(**options).option(
        "checkpointLocation", checkpoint)
    if path:
        w = w.option("path", path)
    return w.trigger(availableNow=True).start()


def q_events_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person events published as JSON messages with a checkpoint."""
    base = scratch_path(spark, "event_topic")
    run_available(publish_events(person_events(topic_records(spark, tables_dir)), "parquet", {},
                                 f"{base}/checkpoint", f"{base}/messages"))
    return spark.read.schema("key string, value string").parquet(f"{base}/messages")


def write_event_files(events: DataFrame, path: str, checkpoint: str, roll_rows: int = 100_000,
                      every: str | None = None):
    """JSON-lines files rolled by row count and by trigger; the file sink's log keeps
    each row exactly once across restarts."""
    w = (events.writeStream.format("json").option("path", path)
         .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", str(roll_rows)))
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return w.trigger(**trigger).start()


def q_events_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person events written as rolling JSON-lines files."""
    base = scratch_path(spark, "event_files")
    run_available(write_event_files(person_events(topic_records(spark, tables_dir)),
                                    f"{base}/files", f"{base}/checkpoint"))
    return spark.read.schema(PERSON_COLUMNS).json(f"{base}/files")


def event_cells(events: DataFrame, family: str = "info") -> DataFrame:
    """Versioned cells: row key = id text, one cell per attribute, version = event time."""
    cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
                      for c in ("age", "name", "address")])
    out = events.select(F.col("id").cast("string").alias("rowkey"), F.lit(family).alias("family"),
                        F.explode(cells).alias("_c"), F.col("event_time").alias("version"),
                        "offset")
    out = out.select("rowkey", "family", "_c.qualifier", "_c.value", "version", "offset")
    return out.where(F.col("rowkey").isNotNull() & ~is_blank("rowkey"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell; equal versions go to the later offset."""
    best = cells.groupBy("rowkey", "qualifier").agg(
        F.max_by(F.struct("family", "value", "version"), F.struct("version", "offset")).alias("_c"))
    return best.select("rowkey", "_c.family", "qualifier", "_c.value", "_c.version")


def q_person_cells_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person events as versioned cells, read back at their latest version."""
    base = scratch_path(spark, "person_cells")
    cells = event_cells(person_events(topic_records(spark, tables_dir)))
    run_to_folder(cells, f"{base}/cells", f"{base}/checkpoint", mode="append")
    stored = read_batches(spark, f"{base}/cells", "rowkey string, family string, qualifier string, "
                          "value string, version timestamp, offset bigint")
    return latest_cells(stored.drop("batch_id"))


def resumable_ingest(spark: SparkSession, records_factory, sink: str, checkpoint: str,
                     first_batches: int = 1, retries: int = 3, delay_seconds: float = 2.0) -> None:
    """Run the ingest for ``first_batches`` micro-batches, stop, then resume it from the
    same checkpoint until the input is used up. Each start is retried with a fixed delay."""
    def first_part():
        q = ingest_events(spark, records_factory(), sink, checkpoint, {"processingTime": "0 seconds"})
        try:
            while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < first_batches:
                if q.exception() is not None:
                    raise RuntimeError(str(q.exception()))
                if not q.isActive:
                    break
                q.awaitTermination(0.2)
        finally:
            q.stop()

    with_retries(first_part, retries, delay_seconds)
    with_retries(lambda: run_available(ingest_events(spark, records_factory(), sink, checkpoint)),
                 retries, delay_seconds)


def socket_word_counts(lines: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Word counts per processing-time window of arrival."""
    words = lines.select(F.current_timestamp().alias("arrival"),
                         F.explode(F.split(F.col("line"), " ")).alias("word")).where(F.col("word") != "")
    agg = words.groupBy(F.window("arrival", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "word", "n")


def q_socket_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per five-second arrival window of text lines."""
    lines = table_stream(spark, tables_dir, "text_files",
                         T.StructType([T.StructField("path", T.StringType()),
                                       T.StructField("line", T.StringType())]))
    agg = socket_word_counts(lines.where(F.col("path").startswith("words/")))
    return window_result(spark, agg, ["word"], "socket_words")


PERSONS_CTE_SQL = r"""
persons AS (
  SELECT partition, "offset", TRY_CAST(j->>'id' AS BIGINT) AS id, TRY_CAST(j->>'age' AS INTEGER) AS age,
         j->>'name' AS name, j->>'address' AS address,
         make_timestamp(TRY_CAST(j->>'timestamp' AS BIGINT) * 1000) AS event_time, append_time
  FROM (SELECT partition, "offset", timestamp AS append_time, TRY_CAST(regexp_replace(try(decode(value)), '^\s+|\s+$', '', 'g') AS JSON) AS j
        FROM topic_log WHERE topic = 'person_events')
  WHERE json_type(j->'id') IN ('BIGINT', 'UBIGINT') AND json_type(j->'age') IN ('BIGINT', 'UBIGINT')
    AND json_type(j->'name') = 'VARCHAR' AND json_type(j->'address') = 'VARCHAR'
    AND json_type(j->'timestamp') IN ('BIGINT', 'UBIGINT') AND regexp_matches(j->>'name', '\S'))"""

TOPIC_PERSON_EVENTS_SQL = ("WITH" + PERSONS_CTE_SQL + "\nSELECT partition, \"offset\", id, age, name, address, "
                           "event_time FROM persons")


def _window_sql(size_s: int, key: str) -> str:
    return ("WITH" + PERSONS_CTE_SQL + f"""
SELECT time_bucket(INTERVAL {size_s} SECOND, event_time) AS window_start,
       time_bucket(INTERVAL {size_s} SECOND, event_time) + INTERVAL {size_s} SECOND AS window_end,
       {key}, count(*) AS n
FROM persons GROUP BY ALL""")


PERSON_COUNTS_BY_NAME_SQL = _window_sql(10, "name")
PERSON_COUNTS_BY_AGE_SQL = _window_sql(60, "age")
ADDRESS_WINDOW_SUMMARY_SQL = _window_sql(5, "address")

WINDOW_VIEWS_PER_USER_SQL = "WITH" + PERSONS_CTE_SQL + """
SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND AS window_end,
       count(*) AS views, count(DISTINCT id) AS users, count(*) / count(DISTINCT id) AS ratio
FROM persons GROUP BY ALL"""

WINDOW_PERSON_LISTS_SQL = "WITH" + PERSONS_CTE_SQL + """
SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND AS window_end,
       name, list(id ORDER BY id) AS ids, CAST(count(*) AS INTEGER) AS n
FROM persons GROUP BY ALL"""

TOPIC_TAIL_SQL = """
SELECT topic, partition, "offset", decode(key) AS key, decode(value) AS value,
       min("offset") OVER (PARTITION BY topic, partition) AS low_offset,
       max("offset") OVER (PARTITION BY topic, partition) AS high_offset
FROM topic_log QUALIFY row_number() OVER (PARTITION BY topic, partition ORDER BY "offset" DESC) <= 100"""

EVENTS_TO_TOPIC_SQL = "WITH" + PERSONS_CTE_SQL + """
SELECT CAST(id AS VARCHAR) AS key,
       to_json({'id': id, 'age': age, 'name': name, 'address': address,
                'timestamp': epoch_ms(event_time)})::VARCHAR AS value
FROM persons"""

EVENTS_TO_FILES_SQL = TOPIC_PERSON_EVENTS_SQL

PERSON_CELLS_UPSERT_SQL = "WITH" + PERSONS_CTE_SQL + """,
cells AS (SELECT CAST(id AS VARCHAR) AS rowkey, 'info' AS family, q AS qualifier, v AS value,
                 event_time AS version, "offset" FROM (
  SELECT id, 'age' AS q, CAST(age AS VARCHAR) AS v, event_time, "offset" FROM persons
  UNION ALL SELECT id, 'name', name, event_time, "offset" FROM persons
  UNION ALL SELECT id, 'address', address, event_time, "offset" FROM persons))
SELECT rowkey, arg_max(family, (version, "offset")) AS family, qualifier,
       arg_max(value, (version, "offset")) AS value, max(version) AS version
FROM cells GROUP BY rowkey, qualifier"""

ORDERS_CTE_SQL = r"""
orders AS (
  SELECT partition, "offset", append_time, key, TRY_CAST(j->>'id' AS BIGINT) AS id, TRY_CAST(j->>'amount' AS DECIMAL(38,2)) AS amount,
         TRY_CAST(j->>'type' AS INTEGER) AS type, j->>'name' AS name,
         make_timestamp(TRY_CAST(j->>'timestamp' AS BIGINT) * 1000) AS event_time
  FROM (SELECT key, partition, "offset", timestamp AS append_time, TRY_CAST(regexp_replace(try(decode(value)), '^\s+|\s+$', '', 'g') AS JSON) AS j
        FROM topic_log WHERE topic = 'order_events')
  WHERE json_type(j->'id') IN ('BIGINT', 'UBIGINT') AND json_type(j->'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND json_type(j->'type') IN ('BIGINT', 'UBIGINT') AND json_type(j->'name') = 'VARCHAR'
    AND json_type(j->'timestamp') IN ('BIGINT', 'UBIGINT') AND regexp_matches(j->>'name', '\S'))"""

ORDER_WINDOW_TOTALS_SQL = "WITH" + ORDERS_CTE_SQL + """
SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 10 SECOND, event_time) + INTERVAL 10 SECOND AS window_end,
       name, type, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, count(*) AS num
FROM orders GROUP BY ALL"""

PERSON_ORDER_COGROUP_SQL = "WITH" + PERSONS_CTE_SQL + "," + ORDERS_CTE_SQL + """,
both_sides AS (SELECT name, id, event_time, 'p' AS side FROM persons
               UNION ALL SELECT name, id, event_time, 'o' FROM orders)
SELECT time_bucket(INTERVAL 1 SECOND, event_time) AS window_start,
       time_bucket(INTERVAL 1 SECOND, event_time) + INTERVAL 1 SECOND AS window_end, name,
       coalesce(list(id ORDER BY id) FILTER (WHERE side = 'p'), []::BIGINT[]) AS person_ids,
       coalesce(list(id ORDER BY id) FILTER (WHERE side = 'o'), []::BIGINT[]) AS order_ids
FROM both_sides GROUP BY ALL"""

_LATE_SQL = """,
seen AS (SELECT epoch_us(event_time) AS et,
                max(epoch_us(event_time)) OVER (ORDER BY append_time, partition, "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM {events}),
tagged AS (SELECT floor(et / 10000000) * 10000000 AS s,
                  prev - 120000000 - (floor(et / 10000000) * 10000000 + 10000000) AS miss FROM seen)
SELECT make_timestamp(CAST(s AS BIGINT)) AS window_start,
       make_timestamp(CAST(s + 10000000 AS BIGINT)) AS window_end,
       count(*) AS records, count(*) FILTER (WHERE miss >= 0) AS late,
       count(*) - count(*) FILTER (WHERE miss >= 0) AS kept,
       max(miss) FILTER (WHERE miss >= 0) / 1000000 AS worst_miss_seconds
FROM tagged GROUP BY s"""
LATE_EVENT_REPORT_SQL = "WITH" + PERSONS_CTE_SQL + _LATE_SQL.format(events="persons")
LATE_ORDER_REPORT_SQL = "WITH" + ORDERS_CTE_SQL + _LATE_SQL.format(events="orders")
