"""Parquet tables of a data set folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Lines ``(path, line)`` of the flat files under ``folder`` in ``text_files``.

    The prefix test is pushed to the Parquet scan as a string-prefix filter.
    """
    df = read_table(spark, tables_dir, "text_files")
    return df.where(F.col("path").startswith(folder)).select("path", "line")
