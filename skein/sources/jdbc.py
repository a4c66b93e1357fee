"""Relational tables over JDBC: partitioned reads and replay-safe batch inserts.

Reads split the key range into ``partitions`` parallel queries. The writer is a
``foreachBatch`` step that turns empty strings into NULL and appends the batch;
it skips batch ids already recorded in ``batch_log``. A failure between the
insert and the record can still repeat one batch, so target tables should
carry a key that the database deduplicates on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              key: str | None = None, lower: int = 0, upper: int = 0, partitions: int = 1
              ) -> DataFrame:
    """A table or ``(query) alias`` over JDBC, split on ``key`` into ``partitions`` reads."""
    if key:
        return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def lookup_by_key(spark: SparkSession, url: str, table: str, key: str, value, properties: dict
                  ) -> DataFrame:
    """The rows of ``table`` with ``key = value``, filtered in the database."""
    return read_jdbc(spark, url, table, properties).where(F.col(key) == F.lit(value))


def blank_to_null(df: DataFrame) -> DataFrame:
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in df.schema.fields])


class JdbcBatchWriter:
    """``foreachBatch`` step appending each micro-batch to a JDBC table."""

    def __init__(self, url: str, table: str, properties: dict, batch_log: str):
        self.url, self.table, self.properties, self.batch_log = url, table, properties, batch_log

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            done = {r[0] for r in spark.read.parquet(self.batch_log).collect()}
        except Exception as err:  # no batch written yet
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            done = set()
        if batch_id in done:
            return
        blank_to_null(batch).write.mode("append").jdbc(self.url, self.table, properties=self.properties)
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self.batch_log)
