"""Strict JSON reading, and the two jobs that rest on it. All texts are made up for the test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skein.functions.json_text import field_texts, member_types
from skein.plans.device_log import flatten_reports
from skein.sources.topics import TOPIC_SCHEMA
from skein.streaming.json_messages import FieldInventory, field_inventory, unreadable_messages

READABLE = ['{}', ' \t{"a": 1}\r\n', '{"a": {"b": [1, {"c": null}]}, "": 2}', '{"\\u0061": "\\ud800"}', '{"a": -0.5E+3}']
UNREADABLE = [None, "", " ", "{", '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}]', '{"a": 1}}', '[{"a": 1}]', "1", "null", '"a"',
              '{"a": NaN}', '{"a": 01}', '{"a": 1.}', "{'a': 1}", '{"a": 1,}', '{"a" 1}', '{"a": "\t"}', '{a: 1}', '{"a": tru}',
              '{"a":' * 100_000]


def test_only_a_text_that_is_one_object_is_read(spark):
    rows = [(text, True) for text in READABLE] + [(text, False) for text in UNREADABLE]
    found = spark.createDataFrame(rows, "text string, good boolean").select("good", member_types(F.col("text")).alias("t"))
    assert found.where(F.col("good") != F.col("t").isNotNull()).count() == 0


def test_types_and_texts_of_fields(spark):
    text = '{"s": "x \\"y\\"", "n": 1.50, "e": 1E400, "i": 12345678901234567890123, "b": false, "z": null,' \
           ' "o": { "k" : [ 1.0 , "é\\n" ] }, "a": [ ], "S": 1, "d": 1, "d": "last"}'
    row = spark.createDataFrame([(text,)], "text string").select(
        member_types(F.col("text")).alias("types"), field_texts(F.col("text"), list("snEeibzoa")).alias("texts")).first()
    assert row.types == {"s": "string", "n": "number", "e": "number", "i": "number", "b": "boolean", "z": "null", "o": "object",
                         "a": "array", "S": "number", "d": "string"}
    assert row.texts == ['x "y"', "1.50", None, "1E400", "12345678901234567890123", "false", None, '{"k":[1.0,"é\\n"]}', "[]"]


def test_reports_skip_lines_that_are_not_one_object(spark):
    lines = ['{"a": "1", "b": 1.50}', ' {"b": {"c": 2}} ', '{"a": "1"} tail', '{"a": "1"}{"a": "2"}', "", '{"a": "1"']
    found = flatten_reports(spark.createDataFrame([(x,) for x in lines], "line string"), ["a", "b"], "|")
    assert sorted(r.record for r in found.collect()) == ["1|1.50", 'null|{"c":2}']


@pytest.mark.parametrize("again", [1, 2])
def test_inventory_counts_fields_and_sets_the_rest_aside(spark, again):
    values = [b'{"id": 1, "x": "a"}', b'{"id": 2.5}', b'{"id": "3"}', b"{}", b'{"id": 4} {', b'{"id": "\xff"}', None]
    rows = [(None, value, "orders" if i % 2 else "people", 3, i, None) for i, value in enumerate(values)]
    path = os.path.join(tempfile.mkdtemp(prefix="inventory-"), "out")
    step = FieldInventory(path)
    for _ in range(again):  # a batch that runs again counts once
        step(spark.createDataFrame(rows[:3], TOPIC_SCHEMA), 0)
    step(spark.createDataFrame(rows[3:], TOPIC_SCHEMA), 1)
    assert sorted(map(tuple, field_inventory(spark, path).collect())) == [
        ("orders", "id", "number", 1), ("people", "id", "number", 1), ("people", "id", "string", 1), ("people", "x", "string", 1)]
    aside = unreadable_messages(spark, path).collect()
    assert sorted((r.topic, r.partition, r.offset) for r in aside) == [("orders", 3, 5), ("people", 3, 4), ("people", 3, 6)]
    assert {bytes(r.value) if r.value else None for r in aside} == {values[4], values[5], None}
