"""Wide-column cell export: tables and lines to (rowkey, family, qualifier, value) cells,
and range-split, sorted files for bulk loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import shuffle_partitions

CELL_COLUMNS = ["rowkey", "family", "qualifier", "value"]


def row_key(keys: list[str], sep: str = "_") -> F.Column:
    """The key columns as text joined by ``sep`` in declared order; NULL if any is NULL."""
    parts = [F.col(k).cast("string") for k in keys]
    present = parts[0].isNotNull()
    for p in parts[1:]:
        present = present & p.isNotNull()
    return F.when(present, F.concat_ws(sep, *parts))


def table_to_cells(df: DataFrame, keys: list[str], columns: list[str], family: str,
                   keep_null: bool = False) -> DataFrame:
    """One cell per row and listed column present in ``df``; unknown columns are skipped.

    NULL values give no cell unless ``keep_null``; blank values stay.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in CELL_COLUMNS))
    cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
                      for c in present])
    out = df.select(row_key(keys).alias("rowkey"), F.explode(cells).alias("_c")).select(
        "rowkey", F.lit(family).alias("family"), "_c.qualifier", "_c.value")
    return out if keep_null else out.where(F.col("value").isNotNull())


def key_range(rowkey: F.Column, splits: list[str]) -> F.Column:
    """Number of split points ``<=`` the row key (binary string order): 0..len(splits)."""
    r = F.lit(0)
    for s in sorted(splits):
        r = r + F.when(F.lit(s) <= rowkey, 1).otherwise(0)
    return r.cast("int")


def bulk_load_cells(cells: DataFrame, splits: list[str]) -> DataFrame:
    """Drop NULL or empty row keys and repeated cells, and tag each cell with its key range."""
    kept = cells.where(F.col("rowkey").isNotNull() & (F.col("rowkey") != "")).distinct()
    return kept.select(key_range(F.col("rowkey"), splits).alias("range"), *CELL_COLUMNS)


def write_bulk_files(ranged: DataFrame, path: str) -> None:
    """One folder per key range; every file sorted by row key, family and qualifier."""
    n = shuffle_partitions(ranged.sparkSession)
    order = ["range", "rowkey", "family", "qualifier"]
    (ranged.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("range").parquet(path))
