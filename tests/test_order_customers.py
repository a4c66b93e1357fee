"""Orders find their customer's last report however the topic is cut into batches. All messages are made up."""

import datetime as dt
import json

from skein.session import scratch_path
from skein.sources.topics import TOPIC_SCHEMA, read_topic_stream
from skein.streaming.order_customers import order_customer_details

START = dt.datetime(2026, 10, 1)


def _record(second, offset, topic, key, **fields):
    ms = int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + fields.pop("at") * 1000
    value = json.dumps(fields | {"timestamp": ms, "name": "x"}).encode()
    return key, value, topic, 0, offset, START + dt.timedelta(seconds=second)


def _person(second, offset, who, age, at):
    return _record(second, offset, "person_events", b"0", id=who, age=age, address=f"c{age}", at=at)


def _order(second, offset, key):
    return _record(second, offset, "order_events", key, id=offset, amount=1.5, type=1, at=second)


RECORDS = [
    _person(10, 0, 7, 30, at=9), _person(20, 1, 7, 31, at=5), _person(30, 2, 7, 32, at=9), _person(40, 3, 7, 33, at=39),
    _order(9, 0, b"7"), _order(10, 1, b"7"), _order(25, 2, b"7"), _order(30, 3, b"7"), _order(50, 4, b"7"),
    _order(50, 5, None), _order(50, 6, b"7.0"), _order(50, 7, b"\xff"), _order(50, 8, b"8"), _order(50, 4, b"7")]
# An older report (31) never counts; of two for the same time, the one appended last does (32).
AGES = {0: None, 1: 30, 2: 30, 3: 32, 4: 33, 5: None, 6: None, 7: None, 8: None}


def test_any_batches_give_the_same_rows(spark):
    for files, order in ((1, RECORDS), (5, RECORDS[::-1]), (14, RECORDS)):
        base = scratch_path(spark, "order-customers-test")
        for i in range(files):
            spark.createDataFrame(order[i::files], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/topic")
        stream = read_topic_stream(spark, "parquet", {"maxFilesPerTrigger": "1"}, f"{base}/topic")
        found = order_customer_details(stream, f"{base}/out", f"{base}/checkpoint").collect()
        assert len(found) == 10 and {r.offset: r.age for r in found} == AGES
        assert all(r.address == (r.age and f"c{r.age}") for r in found)
        assert {r.offset for r in found if r.customer_id is None} == {5, 6, 7}
