"""Message-bus topics as DataFrames with Kafka's record columns.

``read_topic_stream`` takes any streaming format and its options: ``kafka``
with ``subscribe`` on a cluster, or a folder of Parquet files holding the same
columns (``key, value, topic, partition, offset, timestamp``). A new query
starts from the earliest record; a resumed one continues from the offsets in
its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
])


def read_topic_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                      path: str | None = None, schema: T.StructType | None = TOPIC_SCHEMA
                      ) -> DataFrame:
    options = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
    elif schema is not None:
        reader = reader.schema(schema)
    reader = reader.options(**options)
    return reader.load(path) if path else reader.load()


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream one Parquet table of a data folder, stored as one file or as a folder of files."""
    opts = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    # A pattern that only this name fits: a plain path would have to be a folder.
    return read_topic_stream(spark, "parquet", opts, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema)
