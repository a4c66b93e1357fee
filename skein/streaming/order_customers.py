"""Order events with what their customer last reported about themselves.

A stream stores the typed records of both topics, so it keeps no state and may
be cut into batches anywhere. The match runs over what is stored: for each
order, the newest report among those appended before it. It walks a customer's
records in append order with a running maximum, in slices, so no task holds all
records of a busy customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.ordering import WindowSpec, ordered_window
from skein.session import scratch_path
from skein.streaming.events import (ORDERS_CTE_SQL, PERSONS_CTE_SQL, order_events, person_events, topic_records,
                                    utf8_text)
from skein.streaming.sinks import run_available

RECORD_COLUMNS = ("customer_id bigint, partition int, offset bigint, appended bigint, is_order boolean, "
                  "order struct<order_id: bigint, event_time: timestamp, type: int, amount: decimal(38,2)>, "
                  "report struct<at: bigint, appended: bigint, partition: int, offset: bigint, age: int, address: string>")


def customer_records(records: DataFrame) -> DataFrame:
    """Orders and person reports of both topics in one shape, each with its customer.

    An order's customer is the record's key, if that is a whole number.
    """
    place = ["partition", "offset", F.unix_micros("append_time").alias("appended")]
    key = utf8_text("key")
    orders = order_events(records, append_time=True, key=True).select(
        F.when(key.rlike(r"\A[+-]?[0-9]+\z"), key.try_cast("bigint")).alias("customer_id"), *place, F.lit(True).alias("is_order"),
        F.struct(F.col("id").alias("order_id"), "event_time", "type", "amount").alias("order"))
    persons = person_events(records, append_time=True).select(
        F.col("id").alias("customer_id"), *place, F.lit(False).alias("is_order"),
        F.struct(F.unix_micros("event_time").alias("at"), place[2], "partition", "offset", "age", "address").alias("report"))
    return orders.unionByName(persons, allowMissingColumns=True)


def with_last_report(records: DataFrame) -> DataFrame:
    """One row per order of ``customer_records``, with ``age`` and ``address`` of its customer.

    Of the reports appended no later than the order, the one with the latest
    event time counts, then the one appended last. Without one, both are NULL.
    """
    order = [F.col(c).asc() for c in ("appended", "is_order", "partition", "offset")]
    known = records.where(F.col("customer_id").isNotNull())
    matched = ordered_window(known, ["customer_id"], order, order, [WindowSpec("last", "max_before", "report")])
    nobody = records.where(F.col("customer_id").isNull()).withColumn("last", F.col("report"))
    return matched.unionByName(nobody).where("is_order").select(
        "partition", "offset", "order.order_id", "order.event_time", "order.type", "order.amount", "customer_id",
        "last.age", "last.address")


def order_customer_details(records: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Store what the topic stream ``records`` has to offer under ``path``, and match all orders stored there."""
    run_available(customer_records(records).writeStream.format("parquet").option("path", path)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return with_last_report(records.sparkSession.read.schema(RECORD_COLUMNS).parquet(path))


def q_order_customer_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order event with its customer's age and city as last reported."""
    base = scratch_path(spark, "order_customers")
    return order_customer_details(topic_records(spark, tables_dir), f"{base}/records", f"{base}/checkpoint")


ORDER_CUSTOMER_DETAILS_SQL = "WITH" + PERSONS_CTE_SQL + "," + ORDERS_CTE_SQL + """,
keyed AS (SELECT *, CASE WHEN regexp_full_match(try(decode(key)), '[+-]?[0-9]+')
                         THEN TRY_CAST(try(decode(key)) AS BIGINT) END AS customer_id FROM orders)
SELECT o.partition, o."offset", o.id AS order_id, o.event_time, o.type, o.amount, o.customer_id, r.age, r.address
FROM keyed o LEFT JOIN LATERAL (
  SELECT age, address FROM persons p WHERE p.id = o.customer_id AND p.append_time <= o.append_time
  ORDER BY p.event_time DESC, p.append_time DESC, p.partition DESC, p."offset" DESC LIMIT 1) r ON true"""
