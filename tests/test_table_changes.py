"""Schema and storage changes of a filled table, step by step."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from skein.plans import table_changes
from skein.session import scratch_path


@pytest.fixture
def database(spark):
    name = f"changes_{uuid.uuid4().hex[:8]}"
    table_changes.create_database(spark, name, scratch_path(spark, name), {"team": "it's ours", "schema": "1"})
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def tables(spark, database):
    return sorted(t.name for t in spark.catalog.listTables(database))


def test_database_properties_can_be_changed_and_described(spark, database):
    table_changes.set_database_properties(spark, database, {"schema": "2"})
    found = table_changes.describe_database(spark, database)
    assert "it's ours" in found["Properties"] and "(schema,2)" in found["Properties"] and database in found["Location"]


def test_new_columns_keep_all_rows_and_leave_one_table(spark, database):
    table = f"{database}.people"
    spark.createDataFrame([(1, "7"), (1, "7"), (2, None), (3, "x")], "id int, age string").write.saveAsTable(table)
    table_changes.rewrite_table(spark, table, [F.col("id").alias("key"), F.col("age").try_cast("int").alias("age")])
    assert sorted(spark.table(table).collect(), key=str) == [(1, 7), (1, 7), (2, None), (3, None)]
    assert spark.table(table).dtypes == [("key", "int"), ("age", "int")]
    assert tables(spark, database) == ["people"] and table_changes.table_kind(spark, table) == "MANAGED"


def test_an_external_table_has_its_files_at_the_location(spark, database):
    table, location = f"{database}.people", scratch_path(spark, "people")
    spark.range(5).write.saveAsTable(table)
    table_changes.rewrite_table(spark, table, [F.col("*")], location)
    assert table_changes.table_kind(spark, table) == "EXTERNAL" and tables(spark, database) == ["people"]
    assert spark.table(table).count() == spark.read.parquet(location).count() == 5
    spark.sql(f"DROP TABLE {table}")
    assert spark.read.parquet(location).count() == 5


def test_a_failed_change_leaves_the_table_as_it_was(spark, database):
    table = f"{database}.people"
    spark.createDataFrame([("x",)], "age string").write.saveAsTable(table)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table_changes.rewrite_table(spark, table, [F.col("age").cast("int")])
    assert [r.age for r in spark.table(table).collect()] == ["x"]


def test_migration_keeps_every_profile(spark, odd):
    rows = table_changes.q_profile_table_migration(spark, odd)
    assert rows.count() == spark.read.parquet(os.path.join(odd, "user_profile.parquet")).count()
    assert rows.dtypes == [("user_id", "string"), ("age", "int"), ("salary_band", "string"), ("city", "string")]
