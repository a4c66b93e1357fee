"""Take stock of topics whose messages have no declared schema.

Every message that is one JSON object counts towards its fields and their types.
All others are set aside with their place in the topic, so that they can be
looked up and sent again. Each micro-batch adds its own small table of counts,
which a replayed batch replaces; the inventory is their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.json_text import member_types
from skein.session import scratch_path
from skein.sources.topics import TOPIC_SCHEMA, table_stream
from skein.streaming.sinks import BatchFolderSink, read_batches, run_available

COUNTS = "topic string, field string, type string, messages bigint"
SET_ASIDE = "topic string, partition int, offset bigint, value binary"


def read_messages(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, value, fields``: the type of each field by name.

    ``fields`` is null for a value that is null, not valid UTF-8 or not exactly
    one JSON object, and empty for an object without fields.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return records.select("topic", "partition", "offset", "value", member_types(text).alias("fields"))


class FieldInventory:
    """``foreachBatch`` step: count the fields of readable messages and set the others aside."""

    def __init__(self, path: str):
        self.counts, self.aside = BatchFolderSink(f"{path}/counts"), BatchFolderSink(f"{path}/unreadable")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        messages = read_messages(batch).persist()  # parsed once for both outputs
        fields = messages.select("topic", F.explode("fields").alias("field", "type"))
        self.counts(fields.groupBy("topic", "field", "type").agg(F.count(F.lit(1)).alias("messages")), batch_id)
        self.aside(messages.where(F.col("fields").isNull()).drop("fields"), batch_id)
        messages.unpersist()


def take_inventory(records: DataFrame, path: str, checkpoint: str) -> None:
    """Run all available messages of a topic stream through the inventory stored at ``path``."""
    run_available(records.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(FieldInventory(path)).trigger(availableNow=True).start())


def field_inventory(spark: SparkSession, path: str) -> DataFrame:
    """``topic, field, type, messages``: readable messages that have the field with a value of that type."""
    return read_batches(spark, f"{path}/counts", COUNTS).groupBy("topic", "field", "type").agg(
        F.sum("messages").alias("messages"))


def unreadable_messages(spark: SparkSession, path: str) -> DataFrame:
    """``topic, partition, offset, value`` of the messages that were set aside."""
    return read_batches(spark, f"{path}/unreadable", SET_ASIDE).drop("batch_id")


def q_topic_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and value types that each topic's JSON messages carry."""
    base = scratch_path(spark, "field-inventory")
    take_inventory(table_stream(spark, tables_dir, "topic_log", TOPIC_SCHEMA), base, f"{base}/checkpoint")
    return field_inventory(spark, base)


TOPIC_FIELD_INVENTORY_SQL = """
WITH texts AS (SELECT topic, try(decode(value)) AS text FROM topic_log),
objects AS (SELECT topic, CAST(text AS JSON) AS body FROM texts WHERE json_valid(text) AND json_type(text) = 'OBJECT')
SELECT o.topic, e.key AS field,
       CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                   WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type, count(*) AS messages
FROM objects o, json_each(o.body) e GROUP BY ALL"""
