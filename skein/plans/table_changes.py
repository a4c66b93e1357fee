"""Change the schema and the storage of filled warehouse tables.

Spark can add a column to a file-based table in place. Renaming, retyping or dropping
columns, and moving a managed table to external storage, need its files to be
written anew. ``rewrite_table`` does that beside the old table and takes over its
name only when the copy is complete and holds as many rows. Until then, readers and a
failed run see the old table; afterwards it is gone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import parse_whole, strip_ws
from skein.session import scratch_path
from skein.sources.tables import read_table


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties(values: dict[str, str]) -> str:
    return ", ".join(f"{_text(k)} = {_text(v)}" for k, v in values.items())


def create_database(spark: SparkSession, name: str, location: str, properties: dict[str, str]) -> None:
    spark.sql(f"CREATE DATABASE {name} LOCATION {_text(location)} WITH DBPROPERTIES ({_properties(properties)})")


def set_database_properties(spark: SparkSession, name: str, properties: dict[str, str]) -> None:
    """Add properties or give them new values; others stay."""
    spark.sql(f"ALTER DATABASE {name} SET DBPROPERTIES ({_properties(properties)})")


def describe_database(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog knows of a database, such as ``Location`` and ``Properties``."""
    return {row[0]: row[1] for row in spark.sql(f"DESCRIBE DATABASE EXTENDED {name}").collect()}


def table_kind(spark: SparkSession, table: str) -> str:
    """``MANAGED`` or ``EXTERNAL``."""
    return spark.catalog.getTable(table).tableType


def rewrite_table(spark: SparkSession, table: str, columns: list[Column], location: str | None = None) -> None:
    """Give a filled table (``database.name``) new columns, made from its old ones, and keep its rows.

    With ``location``, the table becomes external and its files lie there.
    """
    staged, old = f"{table}_{uuid.uuid4().hex[:8]}", f"{table}_{uuid.uuid4().hex[:8]}"
    writer = spark.table(table).select(*columns).write.format("parquet")
    (writer.option("path", location) if location else writer).saveAsTable(staged)
    before, after = spark.table(table).count(), spark.table(staged).count()
    if before != after:
        spark.sql(f"DROP TABLE {staged}")
        raise RuntimeError(f"{table} has {before} rows, but its copy has {after}; the table was left as it is")
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    except Exception:
        spark.sql(f"ALTER TABLE {old} RENAME TO {table}")
        raise
    spark.sql(f"DROP TABLE {old}")


def migrate_profiles(profiles: DataFrame, database: str, location: str) -> str:
    """Store profiles as a managed table, move it to the new schema and then to external storage.

    Salary is renamed to ``salary_band``, age becomes a whole number (NULL where the text is none),
    ``city`` is new and gender is dropped. Returns the table's name.
    """
    spark = profiles.sparkSession
    create_database(spark, database, f"{location}/managed", {"team": "members", "schema": "1"})
    profiles.select("user_id", "gender", "age", "salary").write.format("parquet").saveAsTable(f"{database}.user_profile")
    spark.sql(f"ALTER TABLE {database}.user_profile ADD COLUMNS (city STRING)")
    rewrite_table(spark, f"{database}.user_profile", [
        F.col("user_id"), parse_whole(strip_ws("age"), "int").alias("age"), F.col("salary").alias("salary_band"), F.col("city")])
    table = f"{database}.member_profile"
    spark.sql(f"ALTER TABLE {database}.user_profile RENAME TO {table}")
    rewrite_table(spark, table, [F.col("*")], f"{location}/member_profile")
    set_database_properties(spark, database, {"schema": "2"})
    return table


def q_profile_table_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profile table after its move to a new schema and to external storage."""
    table = migrate_profiles(read_table(spark, tables_dir, "user_profile"), f"profiles_{uuid.uuid4().hex[:8]}",
                             scratch_path(spark, "profile-migration"))
    return spark.table(table)


PROFILE_TABLE_MIGRATION_SQL = r"""
SELECT user_id, CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS INTEGER) END AS age,
       salary AS salary_band, CAST(NULL AS VARCHAR) AS city
FROM (SELECT *, regexp_replace(age, '^\s+|\s+$', '', 'g') AS text FROM user_profile)"""
