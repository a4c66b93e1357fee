"""Warehouse tables: partitioned and bucketed tables, format round trips, table DDL
and maintenance, and wide-column cell exports of profiles and spend lines.

Tables live in the session catalog as data-source tables (Parquet or ORC) at
locations under the session's shared checkpoint folder. Reads of one partition
go through a partition filter, which the scan prunes to that folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import field, is_blank, split_keep_inner
from skein.operators.cells import bulk_load_cells, table_to_cells, write_bulk_files
from skein.session import scratch_path
from skein.sources.tables import read_lines, read_table

ORDER_COLUMNS = ["order_id", "user_id", "eval_set", "order_number", "order_dow",
                 "order_hour_of_day", "days_since_prior_order"]
ORDER_SCHEMA = ", ".join(f"{c} string" for c in ORDER_COLUMNS)
PROFILE_CELL_COLUMNS = ["gender", "age", "salary", "nickname"]
CELL_SPLITS = ["3", "6", "w"]
# comma text that keeps blank strings apart from NULLs and keeps surrounding spaces
TEXT_OPTIONS = {"sep": ",", "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False}
TEXT_WRITE_OPTIONS = {**TEXT_OPTIONS, "emptyValue": '""'}


def _name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def _view(df: DataFrame) -> str:
    name = _name("_v")
    df.createOrReplaceTempView(name)
    return name


def partitioned_orders(orders: DataFrame, table: str, location: str) -> list[str]:
    """Store orders partitioned by eval_set then order_dow; add, list and drop a partition.

    Returns the partition list as it stood after the add.
    """
    spark = orders.sparkSession
    data = [c for c in ORDER_COLUMNS if c not in ("eval_set", "order_dow")]
    spark.sql(f"CREATE TABLE {table} ({', '.join(f'{c} STRING' for c in data)}, "
              f"eval_set STRING, order_dow STRING) USING parquet "
              f"PARTITIONED BY (eval_set, order_dow) LOCATION '{location}'")
    view = _view(orders)
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT {', '.join(data)}, eval_set, order_dow "
              f"FROM {view}")
    spark.catalog.dropTempView(view)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (eval_set = '_staging', order_dow = '_')")
    listed = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (eval_set = '_staging', order_dow = '_')")
    return listed


def read_partition(spark: SparkSession, table: str, eval_set: str, dow: str) -> DataFrame:
    return (spark.table(table).where((F.col("eval_set") == eval_set) & (F.col("order_dow") == dow))
            .select(*ORDER_COLUMNS))


def bucketed_orders(orders: DataFrame, table: str, location: str, buckets: int) -> DataFrame:
    orders.write.bucketBy(buckets, "order_id").sortBy("order_id").format("parquet").option(
        "path", location).saveAsTable(table)
    return orders.sparkSession.table(table)


def bucket_sample(df: DataFrame, key: str, x: int, y: int) -> DataFrame:
    """``BUCKET x OUT OF y``: rows whose non-negative integer key is ``x - 1`` modulo ``y``."""
    return df.where(F.pmod(F.col(key).try_cast("long"), F.lit(y)) == x - 1)


def format_roundtrip(orders: DataFrame, base: str) -> DataFrame:
    """Write orders as comma text, ORC (through a create-table-as-select) and Parquet; read
    each back with the declared all-string schema."""
    spark = orders.sparkSession
    text, orc, parquet = f"{base}/text", f"{base}/orc", f"{base}/parquet"
    (orders.write.mode("overwrite").options(**TEXT_WRITE_OPTIONS).csv(text))
    orders.write.mode("overwrite").parquet(parquet)
    table, view = _name("orders_orc"), _view(orders)
    spark.sql(f"CREATE TABLE {table} USING orc LOCATION '{orc}' AS SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    back_text = spark.read.schema(ORDER_SCHEMA).options(**TEXT_OPTIONS).csv(text)
    back_orc = spark.read.schema(ORDER_SCHEMA).orc(orc)
    back_parquet = spark.read.schema(ORDER_SCHEMA).parquet(parquet)
    parts = [(n, d) for n, d in (("text", back_text), ("orc", back_orc), ("parquet", back_parquet))]
    out = None
    for name, df in parts:
        tagged = df.select(F.lit(name).alias("format"), *ORDER_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def table_lifecycle(profiles: DataFrame, orders: DataFrame, base: str) -> DataFrame:
    """Create, describe, evolve, truncate and drop managed and external tables.

    Returns one row per step: ``(step, table, detail, rows)``.
    """
    spark = profiles.sparkSession
    db = _name("shop_db")
    log = []
    spark.sql(f"CREATE DATABASE {db} LOCATION '{base}/db' COMMENT 'shop tables'")
    managed, external = f"{db}.profiles", f"{db}.orders_ext"
    profiles.write.format("orc").saveAsTable(managed)
    log.append(("create_managed", managed, "orc", spark.table(managed).count()))
    orders.write.format("parquet").option("path", f"{base}/orders_ext").saveAsTable(external)
    log.append(("create_external", external, f"{base}/orders_ext", spark.table(external).count()))
    kind = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {external}").collect()}
    log.append(("describe", external, kind.get("Type", ""), None))
    spark.sql(f"CREATE TABLE {db}.profiles_like LIKE {managed}")
    log.append(("create_like", f"{db}.profiles_like", "schema only",
                spark.table(f"{db}.profiles_like").count()))
    spark.sql(f"ALTER TABLE {managed} RENAME TO {db}.member_profiles")
    managed = f"{db}.member_profiles"
    spark.sql(f"ALTER TABLE {managed} ADD COLUMNS (nickname STRING COMMENT 'display name')")
    log.append(("add_columns", managed, ",".join(spark.table(managed).columns), None))
    # Retyping a column is a rewrite: the staging table is complete before the swap.
    staged = spark.table(managed).withColumn("age", F.col("age").try_cast("int"))
    staged.write.format("orc").saveAsTable(f"{db}.member_profiles_staged")
    spark.sql(f"DROP TABLE {managed}")
    spark.sql(f"ALTER TABLE {db}.member_profiles_staged RENAME TO {managed}")
    log.append(("retype_column", managed, dict(spark.table(managed).dtypes)["age"],
                spark.table(managed).count()))
    spark.sql(f"INSERT INTO {managed} (user_id, gender, age, salary, nickname) VALUES "
              "('added_1', 'f', 30, '5k-10k', NULL), ('added_2', 'm', 41, NULL, 'm2')")
    log.append(("insert_values", managed, "two rows", spark.table(managed).count()))
    # A managed table becomes external by rewriting it to a path and registering that path.
    ext_path = f"{base}/profiles_ext"
    spark.table(managed).write.format("orc").option("path", ext_path).saveAsTable(
        f"{db}.member_profiles_ext")
    log.append(("make_external", f"{db}.member_profiles_ext", ext_path,
                spark.table(f"{db}.member_profiles_ext").count()))
    parts = f"{db}.orders_by_dow"
    spark.sql(f"CREATE TABLE {parts} (order_id STRING, user_id STRING, order_dow STRING) "
              f"USING parquet PARTITIONED BY (order_dow)")
    orders.where("order_dow = '0'").select("order_id", "user_id").write.mode("overwrite").parquet(f"{base}/load_dow0")
    loaded = spark.read.parquet(f"{base}/load_dow0")
    view = _view(loaded)
    spark.sql(f"INSERT OVERWRITE TABLE {parts} PARTITION (order_dow = '0') "
              f"SELECT order_id, user_id FROM {view}")
    spark.catalog.dropTempView(view)
    log.append(("load_partition", parts, "order_dow=0 from files", spark.table(parts).count()))
    spark.sql(f"INSERT OVERWRITE DIRECTORY '{base}/export' USING csv "
              f"SELECT * FROM {managed}")
    log.append(("export_directory", managed, f"{base}/export", spark.read.csv(f"{base}/export").count()))
    spark.sql(f"TRUNCATE TABLE {managed}")
    log.append(("truncate", managed, "rows removed, schema kept", spark.table(managed).count()))
    spark.sql(f"DROP TABLE {external}")
    survived = spark.read.parquet(f"{base}/orders_ext").count()
    log.append(("drop_external", external, "data kept", survived))
    spark.sql(f"DROP DATABASE {db} CASCADE")
    log.append(("drop_database", db, "cascade", None))
    return spark.createDataFrame(log, "step string, table string, detail string, rows bigint")


def spend_cells(lines: DataFrame, keys: list[str], family: str) -> DataFrame:
    """Cells of 'phone address name amount' lines with exactly four fields."""
    f = split_keep_inner("line")
    rows = lines.where(~is_blank("line")).select(f.alias("f")).where(F.size("f") == 4).select(
        *[field(F.col("f"), i).alias(c) for i, c in enumerate(["phone", "address", "name", "amount"])])
    return table_to_cells(rows, keys, ["phone", "address", "name", "amount"], family)


def q_orders_partitioned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders stored partitioned by set and weekday; one partition read back."""
    table = _name("orders_by_set")
    partitioned_orders(read_table(spark, tables_dir, "shop_orders"), table,
                       scratch_path(spark, table))
    return read_partition(spark, table, "prior", "0")


def q_orders_bucket_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders stored in two hash buckets; bucket 1 of 2 as a sample."""
    table = _name("orders_bucketed")
    df = bucketed_orders(read_table(spark, tables_dir, "shop_orders"), table,
                         scratch_path(spark, table), buckets=2)
    return bucket_sample(df, "order_id", 1, 2).select(*ORDER_COLUMNS)


def q_orders_format_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders written as text, ORC and Parquet and read back."""
    return format_roundtrip(read_table(spark, tables_dir, "shop_orders"),
                            scratch_path(spark, "orders_formats"))


def q_warehouse_table_ddl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A log of creating, evolving, truncating and dropping profile and order tables."""
    return table_lifecycle(read_table(spark, tables_dir, "user_profile"),
                           read_table(spark, tables_dir, "shop_orders"),
                           scratch_path(spark, "warehouse"))


def q_profile_cells_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles as wide-column cells keyed by user id."""
    return table_to_cells(read_table(spark, tables_dir, "user_profile"), ["user_id"],
                          PROFILE_CELL_COLUMNS, "info")


def q_spend_cells_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend lines as wide-column cells keyed by name and phone."""
    return spend_cells(read_lines(spark, tables_dir, "spend/"), ["name", "phone"], "f")


def q_cells_bulk_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile cells split into key ranges and sorted for bulk loading."""
    cells = table_to_cells(read_table(spark, tables_dir, "user_profile"), ["user_id"],
                           PROFILE_CELL_COLUMNS, "info")
    path = scratch_path(spark, "bulk_cells")
    write_bulk_files(bulk_load_cells(cells, CELL_SPLITS), path)
    back = spark.read.schema("rowkey string, family string, qualifier string, value string, "
                             "range int").parquet(path)
    return back.select("range", "rowkey", "family", "qualifier", "value")


_ORDER_COLS_SQL = ", ".join(ORDER_COLUMNS)

ORDERS_PARTITIONED_TABLE_SQL = (f"SELECT {_ORDER_COLS_SQL} FROM shop_orders "
                                "WHERE eval_set = 'prior' AND order_dow = '0'")
ORDERS_BUCKET_SAMPLE_SQL = (f"SELECT {_ORDER_COLS_SQL} FROM shop_orders "
                            "WHERE TRY_CAST(order_id AS BIGINT) % 2 = 0")
ORDERS_FORMAT_ROUNDTRIP_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS format, {_ORDER_COLS_SQL} FROM shop_orders" for f in ("text", "orc", "parquet"))

_PROFILE_CELLS_SQL = """
SELECT user_id AS rowkey, 'info' AS family, q AS qualifier, v AS value FROM (
  SELECT user_id, 'gender' AS q, gender AS v FROM user_profile
  UNION ALL SELECT user_id, 'age', age FROM user_profile
  UNION ALL SELECT user_id, 'salary', salary FROM user_profile) WHERE v IS NOT NULL"""

PROFILE_CELLS_EXPORT_SQL = _PROFILE_CELLS_SQL

CELLS_BULK_FILES_SQL = f"""
SELECT DISTINCT CAST((CASE WHEN '3' <= rowkey THEN 1 ELSE 0 END) + (CASE WHEN '6' <= rowkey THEN 1 ELSE 0 END)
       + (CASE WHEN 'w' <= rowkey THEN 1 ELSE 0 END) AS INTEGER) AS range, rowkey, family, qualifier, value
FROM ({_PROFILE_CELLS_SQL}) WHERE rowkey IS NOT NULL AND rowkey <> ''"""

SPEND_CELLS_EXPORT_SQL = r"""
WITH s AS (
  SELECT f[1] AS phone, f[2] AS address, f[3] AS name, f[4] AS amount FROM (
    SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
    FROM text_files WHERE starts_with(path, 'spend/') AND regexp_matches(line, '\S'))
  WHERE len(f) = 4)
SELECT rowkey, 'f' AS family, q AS qualifier, v AS value FROM (
  SELECT name || '_' || phone AS rowkey, 'phone' AS q, phone AS v FROM s
  UNION ALL SELECT name || '_' || phone, 'address', address FROM s
  UNION ALL SELECT name || '_' || phone, 'name', name FROM s
  UNION ALL SELECT name || '_' || phone, 'amount', amount FROM s) WHERE v IS NOT NULL"""
