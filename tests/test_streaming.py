"""Streaming jobs on batches fixed by the test: late rows, open windows, replays."""

import datetime as dt
import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from skein.sources.topics import TOPIC_SCHEMA, read_topic_stream
from skein.streaming import changes, events
from skein.streaming.sinks import BatchFolderSink, latest_per_key, read_batches


def _person(i, second, name="ann"):
    body = {"id": i, "age": 30, "name": name, "address": "bj", "timestamp": second * 1000}
    ts = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
    return (str(i).encode(), json.dumps(body).encode(), "person_events", 0, i, ts)


def _write_batches(spark, batches):
    folder = tempfile.mkdtemp(prefix="topic-")
    n = 0
    for b, seconds in enumerate(batches):
        rows = []
        for s in seconds:
            rows.append(_person(n, s))
            n += 1
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{b}")
        time.sleep(1.1)  # file modification times order the batches
    return folder


def test_late_rows_are_bounded_and_open_windows_are_emitted(spark):
    # event seconds per batch; 3 and 4 arrive after the watermark passed their window
    folder = _write_batches(spark, [[1, 2], [25], [3, 26], [4, 41]])
    records = read_topic_stream(spark, "parquet",
                                {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"},
                                folder, TOPIC_SCHEMA)
    agg = events.windowed(events.person_events(records), "10 seconds", "0 seconds", ["name"],
                          [F.count(F.lit(1)).alias("n")])
    out = {r.window_start.replace(tzinfo=None).second: r.n
           for r in events.window_result(spark, agg, ["name"], "late_test").collect()}
    assert 2 <= out[0] <= 4
    assert out[20] == 2
    assert out[40] == 1


def test_batch_folder_sink_replay_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="sink-")
    sink = BatchFolderSink(path)
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    sink(df, 0)
    sink(df, 0)
    sink(spark.createDataFrame([(1, "b")], "k int, v string"), 1)
    rows = read_batches(spark, path, "k int, v string")
    assert rows.count() == 2
    assert [(r.k, r.v) for r in latest_per_key(rows, ["k"]).collect()] == [(1, "b")]


def _change(seq, op, key, name):
    after = None if op == "d" else (key, name, 1, "bj", dt.datetime(2026, 10, 1))
    return (seq, "shop.member", op, key, None, after, seq)


def test_old_changes_arriving_late_never_revive_a_deleted_row(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="members-"), "target")
    merge = changes.ChangeMerge(path, "shop.member")
    first = spark.createDataFrame([_change(1, "r", 7, "a"), _change(10, "d", 7, None),
                                   _change(2, "r", 8, "b")], changes.CHANGE_SCHEMA)
    merge(first, 0)
    merge(first, 0)
    late = spark.createDataFrame([_change(5, "u", 7, "old"), _change(11, "u", 8, "c"),
                                  (3, "shop.audit", "u", 9, None, (9, "x", 1, "sz", None), 3)],
                                 changes.CHANGE_SCHEMA)
    merge(late, 1)
    rows = {r.id: (r.name, r.seq) for r in changes.current_rows(spark, path).collect()}
    assert rows == {8: ("c", 11)}


def test_reads_take_one_base_and_few_deltas(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="members-"), "target")
    merge = changes.ChangeMerge(path, "shop.member", compact_every=3)
    assert changes.current_rows(spark, path).count() == 0
    log = []
    for n in range(8):
        batch = [_change(100 + 4 * n + k, "d" if (n + k) % 4 == 0 else "u", (n * k) % 5, f"v{n}.{k}") for k in range(4)]
        batch += [_change(8 - n, "u", n % 3, "old"), _change(20 - n, "u", 9, f"late{n}")]  # older than what came before
        log += batch
        for _ in range(2 if n in (2, 4) else 1):  # some run again after a failure
            merge(spark.createDataFrame(batch[::-1], changes.CHANGE_SCHEMA), n)
        last = {c[3]: c for c in sorted(log)}
        rows = changes.current_rows(spark, path)
        assert {r.id: (r.name, r.seq) for r in rows.collect()} == {k: (c[5][1], c[0]) for k, c in last.items() if c[2] != "d"}
        read = {f.split("/batch_id=")[0].rsplit("/", 1)[1] + f.split("/batch_id=")[1].split("/")[0] for f in rows.inputFiles()}
        done = (n + 1) // 3 * 3
        assert read == {f"deltas{k}" for k in range(done, n + 1)} | ({f"bases{done - 1}"} if done else set())


def test_history_gives_the_table_at_any_time(spark):
    log = [_change(1, "r", 7, "a"), _change(4, "u", 7, "b"), _change(6, "d", 7, None), _change(9, "c", 7, "c"),
           _change(2, "r", 8, "x"), (5, "shop.audit", "u", 8, None, None, 5), (7, "shop.member", "u", 8, None, None, 7)]
    table = spark.createDataFrame(log[::-1] + log[:3], changes.CHANGE_SCHEMA)
    history = changes.row_history(table, "shop.member").checkpoint()
    assert history.count() == 5

    def at(ms):
        return {r.id: r.name for r in changes.rows_at(history, F.timestamp_millis(F.lit(ms))).collect()}

    assert [at(ms) for ms in (0, 1, 4, 6, 8, 9)] == [{}, {7: "a"}, {7: "b", 8: "x"}, {8: "x"}, {8: None}, {7: "c", 8: None}]
    path = os.path.join(tempfile.mkdtemp(prefix="members-"), "target")
    changes.ChangeMerge(path, "shop.member")(table, 0)
    current = history.where("is_current").select("id", "name", "level", "city", "updated_at", "seq")
    assert sorted(current.collect()) == sorted(changes.current_rows(spark, path).collect())


def test_preview_shows_the_stream(spark):
    from skein.streaming.sinks import preview
    folder = _write_batches(spark, [[1, 2]])
    records = read_topic_stream(spark, "parquet", {"recursiveFileLookup": "true"}, folder, TOPIC_SCHEMA)
    assert preview(events.person_events(records), "preview_test").count() == 2
    spark.catalog.dropTempView("preview_test")


def test_stream_window_counts_lie_between_exact_and_no_drop(spark, sf01):
    from skein.sources.tables import read_table
    persons = events.person_events(read_table(spark, sf01, "topic_log"), append_time=True)
    cases = [(events.q_person_counts_by_name, 10, 120, "name"),
             (events.q_person_counts_by_age, 60, 0, "age"),
             (events.q_address_window_summary, 5, 0, "address")]
    for job, size, delay, key in cases:
        tagged = events.tag_late(persons, size, delay)
        bounds = tagged.groupBy("_start", key).agg(
            F.count(F.lit(1)).alias("all"), F.count_if(F.col("_miss").isNull() | (F.col("_miss") < 0))
            .alias("exact")).collect()
        got = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000), r[key]): r.n
               for r in job(spark, sf01).collect()}
        for b in bounds:
            n = got.get((b["_start"], b[key]), 0)
            assert b["exact"] <= n <= b["all"], (job.__name__, b, n)
