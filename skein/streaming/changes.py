"""Apply a table's change log, read as a stream: its current rows, and its history.

The stored table is a compacted base with small deltas. Every micro-batch is
reduced to the last change of each row key and written as a delta. After
every few batches, base and deltas are merged into a new base, so a read takes the
base and the few deltas since, never the whole history. Delete markers stay in
the base, and the change with the highest sequence number decides, so arrival
order does not matter and an older change never revives a deleted row.

Each batch writes to folders named by its own number, and a marker moves on only
when they are complete. A batch that runs again after a failure therefore
replaces its own output and changes nothing. Folders of earlier bases and merged
deltas are no longer read and can be removed at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.ordering import WindowSpec, ordered_window
from skein.session import scratch_path
from skein.sources.tables import read_table
from skein.sources.topics import table_stream
from skein.streaming.sinks import BatchFolderSink, read_batches, run_available

MEMBER = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("level", T.IntegerType()), T.StructField("city", T.StringType()),
    T.StructField("updated_at", T.TimestampType())])
CHANGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("source_table", T.StringType()),
    T.StructField("op", T.StringType()), T.StructField("row_key", T.LongType()),
    T.StructField("before", MEMBER), T.StructField("after", MEMBER),
    T.StructField("ts_ms", T.LongType())])
STORED = "row_key bigint, op string, after struct<id:bigint,name:string,level:int,city:string," \
         "updated_at:timestamp>, seq bigint"
#: Base and deltas are merged after so many batches.
COMPACT_EVERY = 8


def _last_of_each_key(changes: DataFrame) -> DataFrame:
    last = changes.groupBy("row_key").agg(F.max_by(F.struct("op", "after", "seq"), F.col("seq")).alias("_c"))
    return last.select("row_key", "_c.op", "_c.after", "_c.seq")


def latest_changes(changes: DataFrame, table: str) -> DataFrame:
    """The highest-sequence change of every row key of ``table`` (deletes included)."""
    return _last_of_each_key(changes.where(F.col("source_table") == table))


class ChangeMerge:
    """``foreachBatch`` step: merge one micro-batch of changes into the table stored at ``path``."""

    def __init__(self, path: str, table: str, compact_every: int = COMPACT_EVERY):
        self.path, self.table, self.every = path, table, compact_every
        self.deltas, self.bases = BatchFolderSink(f"{path}/deltas"), BatchFolderSink(f"{path}/bases")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.deltas(latest_changes(batch, self.table), batch_id)
        base = _base_before(batch_id, self.every)
        if batch_id % self.every == self.every - 1:
            self.bases(_stored_changes(spark, self.path, base, batch_id), batch_id)
            base = batch_id
        # Two markers take turns, so one is complete while the other is replaced.
        marker = spark.createDataFrame([(batch_id, base)], "last bigint, base bigint").coalesce(1)
        marker.write.mode("overwrite").parquet(f"{self.path}/markers/turn={batch_id % 2}")


def _base_before(batch_id: int, every: int) -> int:
    """The batch that wrote the newest base before this one; -1 if there is none."""
    return batch_id // every * every - 1


def _stored_changes(spark: SparkSession, path: str, base: int, last: int) -> DataFrame:
    """The last change of every key up to batch ``last``: one base and the deltas after it."""
    folders = [f"{path}/deltas/batch_id={n}" for n in range(base + 1, last + 1)]
    folders += [f"{path}/bases/batch_id={base}"] if base >= 0 else []
    return _last_of_each_key(spark.read.schema(STORED).parquet(*folders))


def current_rows(spark: SparkSession, path: str) -> DataFrame:
    """The table as of all merged batches: latest change per key, deleted keys left out."""
    marker = read_batches(spark, f"{path}/markers", "last bigint, base bigint").orderBy(F.desc("last")).first()
    changes = _stored_changes(spark, path, marker["base"], marker["last"]) if marker else spark.createDataFrame([], STORED)
    return changes.where("op != 'd'").select(F.col("row_key").alias("id"), "after.name", "after.level", "after.city",
                                             "after.updated_at", "seq")


def apply_changes(changes: DataFrame, table: str, target: str, checkpoint: str) -> None:
    q = (changes.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(ChangeMerge(target, table)).trigger(availableNow=True).start())
    run_available(q)


def row_history(changes: DataFrame, table: str) -> DataFrame:
    """Every version that a row of ``table`` has had, with the time it was valid.

    A version begins with its change and ends with the next change of its key, by
    sequence number. Changes may come in any order and more than once. A key with
    very many changes is spread over many tasks.
    """
    once = changes.where(F.col("source_table") == table).select("seq", "row_key", "op", "after", "ts_ms").dropDuplicates(["seq"])
    order = [F.col("seq").asc()]
    followed = ordered_window(once, ["row_key"], order, order, [WindowSpec("_next", "lead", "seq"), WindowSpec("_until", "lead", "ts_ms")])
    return followed.where("op != 'd'").select(
        "seq", F.col("row_key").alias("id"), "after.name", "after.level", "after.city", "after.updated_at",
        F.timestamp_millis("ts_ms").alias("valid_from"), F.timestamp_millis("_until").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"))


def rows_at(history: DataFrame, time) -> DataFrame:
    """The table's rows as they were at ``time``: for each key the last version begun by then, if still valid.

    Clocks may lag behind sequence numbers, so several versions can claim the same moment; the last one counts.
    """
    valid = history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
    values = F.struct("name", "level", "city", "updated_at", "seq")
    return valid.groupBy("id").agg(F.max_by(values, "seq").alias("_v")).select("id", "_v.*")


def q_member_change_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current member table after applying the change log as a stream."""
    base = scratch_path(spark, "members")
    apply_changes(table_stream(spark, tables_dir, "row_changes", CHANGE_SCHEMA), "shop.member",
                  f"{base}/target", f"{base}/checkpoint")
    return current_rows(spark, f"{base}/target")


def q_member_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every member row, with the time it was valid."""
    return row_history(read_table(spark, tables_dir, "row_changes"), "shop.member")


MEMBER_HISTORY_SQL = """
SELECT seq, row_key AS id, after.name AS name, after.level AS level, after.city AS city, after.updated_at AS updated_at,
       make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to, until IS NULL AS is_current
FROM (SELECT *, lead(ts_ms) OVER (PARTITION BY row_key ORDER BY seq) AS until
      FROM (SELECT DISTINCT ON (seq) * FROM row_changes WHERE source_table = 'shop.member'))
WHERE op <> 'd'"""

MEMBER_CHANGE_APPLY_SQL = """
SELECT row_key AS id, c.after.name AS name, c.after.level AS level, c.after.city AS city,
       c.after.updated_at AS updated_at, seq FROM (
  SELECT row_key, arg_max({'op': op, 'after': after}, seq) AS c, max(seq) AS seq
  FROM row_changes WHERE source_table = 'shop.member' GROUP BY row_key)
WHERE c.op <> 'd'"""
