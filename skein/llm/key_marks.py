"""A bitmap of fixed size that tells which rows cannot find a partner in a join, before they are sent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are marked in a table of so many bits (as a power of two).
MARK_BITS = 24


def key_marks(keys: DataFrame) -> np.ndarray:
    """A bit for every value of the lower ``MARK_BITS`` bits of ``key``: whether a row has it."""
    at = F.col("key").bitwiseAND((1 << MARK_BITS) - 1) + 1
    found = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    marks = np.zeros((1 << MARK_BITS - 15, 1 << 12), np.uint8)
    for row in found.collect():  # 2 MB for any corpus
        marks[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def with_marked_keys(batch: pa.RecordBatch, marks: np.ndarray) -> pa.RecordBatch:
    """The rows whose ``key`` may be among the marked ones; no marked key is lost."""
    at = batch.column("key").to_numpy() & ((1 << MARK_BITS) - 1)
    return batch.filter(pa.array((marks[at >> 3] >> (at & 7) & 1).astype(bool)))
