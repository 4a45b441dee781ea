import json

import pytest
from tidewater.schemas import EVENTS_TOPIC, RAW_MESSAGE, USERS_TOPIC
from tidewater.tables.store import read_layer

NOW = "2024-05-01 00:00:00"

# Every record, document and person below is made up for the test.


def user_env(op, before=None, after=None, ts=1706745600500, source_ts=1706745600000):
    return json.dumps({"before": before, "after": after, "source": {"ts_ms": source_ts, "txId": 1}, "op": op,
                       "ts_ms": ts})


def person(uid, name="Ann Example", email="ann@example.com"):
    return {"user_id": uid, "full_name": name, "email": email, "created_at": "2024-01-02T03:04:05.000000Z",
            "updated_at": "2024-01-02T03:04:05.000000Z"}


def doc(**fields):
    base = {"_id": {"$oid": "65aa00000000000000000001"}, "event_id": "evt_a", "user_id": 7,
            "event_type": "click", "event_timestamp": {"$date": 1706000000000},
            "metadata": {"device": "mobile", "product_id": "prod_1"}}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def event_env(document, op="c", ts=1706000001000, source_ts=1706000000900):
    return json.dumps({"after": document, "source": {"ts_ms": source_ts}, "op": op, "ts_ms": ts})


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_MESSAGE)


def test_snapshot_of_a_users_export_loses_to_live_changes(spark):
    from builders import user_msg, users_df
    from tidewater.operators.bronze import bronze_users
    from tidewater.operators.latest import users_all
    from tidewater.operators.silver import user_versions
    from tidewater.sources.snapshots import snapshot_user_rows

    export = spark.createDataFrame([(1, "Old Name", "a@example.com", "2023-01-01T00:00:00Z", None),
                                    (2, "Only Snapshot", "b@example.com", None, None)],
                                   "user_id int, full_name string, email string, created_at string, updated_at string")
    snap = snapshot_user_rows(export, "2024-01-01 00:00:00")
    live = users_df(spark, [user_msg(5, 1, "u", "New Name", source_ms=1706745600000)])
    versions = user_versions(bronze_users(snap, "2024-05-01 00:00:00", dedup=False).unionByName(
        bronze_users(live, "2024-05-01 00:00:00")))
    got = {r.user_id: r.full_name for r in users_all(versions).collect()}
    assert got == {1: "New Name", 2: "Only Snapshot"}


def test_raw_stream_skips_records_taken_by_earlier_batches(spark, tmp_path):
    from tidewater.sources.messages import read_raw_messages
    from tidewater.streaming.ingest import stream_raw_topics

    first = [(USERS_TOPIC, 0, 1, None, '{"user_id": 1}', user_env("r", after=person(1))),
             (EVENTS_TOPIC, 0, 1, None, "k", event_env(doc())),
             (EVENTS_TOPIC, 0, 2, None, "k", "junk")]
    src = str(tmp_path / "raw")
    raw_df(spark, first).coalesce(1).write.parquet(src + "/a")
    raw_df(spark, first).coalesce(1).write.parquet(src + "/b")   # the same records read again later
    root = str(tmp_path / "root")
    stream = read_raw_messages(spark, src + "/*", streaming=True, max_files_per_trigger=1)
    stream_raw_topics(stream, root, str(tmp_path / "ck"), NOW).awaitTermination()
    assert read_layer(spark, root, "silver_users").count() == 1
    assert read_layer(spark, root, "silver_events").count() == 1
    assert read_layer(spark, root, "dead_letters").count() == 1
