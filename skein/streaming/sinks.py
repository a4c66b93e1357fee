"""Replay-safe sinks for micro-batches, and readers of their current content.

``foreachBatch`` is at-least-once: a batch may run again after a failure. Each
writer here stores batch ``n`` under its own ``batch_id=n`` folder with
overwrite, so a replayed batch replaces itself and changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


class BatchFolderSink:
    """``foreachBatch`` writer: batch ``n`` goes to ``<path>/batch_id=<n>``, replacing itself."""

    def __init__(self, path: str, fmt: str = "parquet"):
        self.path = path
        self.fmt = fmt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(self.fmt).save(f"{self.path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a ``BatchFolderSink``, with their batch id; empty if none yet."""
    full = f"{schema}, {BATCH} long"
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # no batch folder written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """The last version of every key: highest batch id, then the highest ``order`` columns."""
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    rank = F.struct(F.col(BATCH), *[F.col(c) for c in (order or [])])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def with_retries(start, retries: int = 3, delay_seconds: float = 2.0):
    """Call ``start()`` until it succeeds, at most ``retries`` extra times, waiting between."""
    for attempt in range(retries + 1):
        try:
            return start()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay_seconds)
    return None


def preview(stream: DataFrame, name: str, mode: str = "append") -> DataFrame:
    """Run a stream over what is available into an in-memory table named ``name`` and
    return that table, for looking at a stream while developing it."""
    q = (stream.writeStream.format("memory").queryName(name).outputMode(mode)
         .trigger(availableNow=True).start())
    run_available(q)
    return stream.sparkSession.table(name)
