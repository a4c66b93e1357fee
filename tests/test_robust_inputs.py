"""Tables stored as several files, damaged messages, and values without a direction. All rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from skein.operators.ordering import WindowSpec, ordered_window
from skein.plans import music
from skein.sources.tables import read_table
from skein.sources.topics import TOPIC_SCHEMA, table_stream
from skein.streaming import events


def _drain(stream, name):
    query = stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def test_a_table_of_several_files_streams_like_one_file(spark, sf001, tmp_path):
    whole = read_table(spark, sf001, "topic_log")
    whole.repartition(3).write.parquet(f"{tmp_path}/topic_log.parquet")
    for name, folder, limit in (("one_file", sf001, None), ("three_files", str(tmp_path), 1)):
        query = _drain(table_stream(spark, folder, "topic_log", TOPIC_SCHEMA, limit), name)
        assert spark.table(name).count() == whole.count()
        assert limit is None or len([p for p in query.recentProgress if p["numInputRows"]]) == 3
        spark.catalog.dropTempView(name)  # every database lists it
    parts = events.q_topic_person_events(spark, str(tmp_path))
    assert parts.count() == events.q_topic_person_events(spark, sf001).count() > 0


@pytest.mark.parametrize("damaged_topic", ["person_events", "order_events"])
def test_malformed_utf8_loses_only_its_own_record(spark, damaged_topic):
    good = json.dumps({"id": 1, "age": 30, "name": "Ann", "address": "bj", "timestamp": 1_790_000_000_000}).encode()
    rows = [(b"1", good, "person_events", 0, 1), (b"2", b'{"id": 2, "name": "\xff\xfe"}', damaged_topic, 0, 2)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    records = records.withColumn("timestamp", F.lit("2026-10-01").cast("timestamp"))
    assert [r["id"] for r in events.person_events(records).collect()] == [1]
    tail = {r["offset"]: r["value"] for r in events.topic_tail(records).collect()}
    assert tail == {1: good.decode(), 2: None}


def test_songs_played_for_no_time_have_no_similarity(spark):
    rates = spark.createDataFrame([("u", "silent", 0.0), ("u", "a", 0.6), ("u", "b", 0.8)],
                                  "user_id string, music_id string, rate double")
    found = {(r["music_id"], r["sim_music_id"]): r["sim"] for r in music.item_similarity(rates).collect()}
    assert found["a", "silent"] is None and found["silent", "b"] is None
    assert found["a", "b"] == pytest.approx(0.5)


def test_remaining_sum_skips_nulls(spark):
    rows = spark.createDataFrame([("g", 1, 5), ("g", 2, None), ("g", 3, 7), ("g", 4, None)], "g string, o int, v int")
    spec = WindowSpec("rest", "sum_remaining", "v")
    out = ordered_window(rows, ["g"], [F.col("o")], [F.col("o")], [spec], 2)
    assert [r["rest"] for r in out.orderBy("o").collect()] == [12, 7, 7, None]
