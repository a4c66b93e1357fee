"""Flatten JSON start-up reports into U+0001-separated records of eighteen fields.

A line counts if all of it is one JSON object; blank, truncated and run-together
lines are skipped. Strings are taken as they are, numbers and booleans as they
were written, objects and arrays as compact JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.json_text import field_texts
from skein.session import scratch_path
from skein.sources.tables import read_table

# field names of a start-up report, in output order
DEVICE_FIELDS = ["user_id", "cid", "device_id", "ip_country", "ip", "local_lang",
                 "local_time_zone", "imei", "imsi", "user_agent", "emulator", "root", "proxy",
                 "app_lang", "app_version", "os_type", "os_version", "event_id"]
SEPARATOR = "\u0001"
NULL_TOKEN = "null"


def flatten_reports(lines: DataFrame, fields: list[str] = DEVICE_FIELDS, sep: str = SEPARATOR,
                    null_token: str = NULL_TOKEN) -> DataFrame:
    """``record``: the fields' texts joined by ``sep``; missing or null fields read ``null_token``."""
    texts = lines.select(field_texts(F.col("line"), fields).alias("texts")).where(F.col("texts").isNotNull())
    return texts.select(F.array_join("texts", sep, null_token).alias("record"))


def write_records(records: DataFrame, path: str) -> None:
    """Text part files, replacing earlier output."""
    records.write.mode("overwrite").text(path)


def q_device_log_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up reports as U+0001-joined records, also written as text files."""
    records = flatten_reports(read_table(spark, tables_dir, "device_log"))
    write_records(records, scratch_path(spark, "device_records"))
    return records
