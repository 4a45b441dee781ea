import random

from pyspark.sql import functions as F

from builders import seed_user_messages, user_msg, users_df
from tidewater.operators.bronze import bronze_users
from tidewater.operators.history import superseded_user_changes, user_version_history
from tidewater.operators.latest import user_state_as_of, users_all, users_current
from tidewater.operators.silver import user_versions

NOW = "2024-05-01 00:00:00"


def versions(spark, rows):
    return user_versions(bronze_users(users_df(spark, rows), NOW))


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def test_seed_scenario(spark):
    v = versions(spark, seed_user_messages())
    assert v.count() == 23
    ops = {r.last_cdc_operation: r["count"] for r in v.groupBy("last_cdc_operation").count().collect()}
    assert ops == {"SNAPSHOT": 10, "INSERT": 4, "UPDATE": 6, "DELETE": 3}
    everyone = users_all(v)
    assert everyone.count() == 14
    current = users_current(v)
    assert current.count() == 11
    assert as_set(everyone.where("is_deleted = 1"), ["user_id"]) == {(1,), (10,), (14,)}
    alice = everyone.where("user_id = 1").first()
    assert alice.email == "alice.j@newdomain.com" and alice.last_cdc_operation == "DELETE"


def test_stale_replay_and_ties(spark):
    rows = [
        user_msg(0, 7, "r", "Old", source_ms=1000),
        user_msg(1, 7, "u", "New", source_ms=5000),
        user_msg(2, 7, "r", "Old", source_ms=1000),      # stale replay arrives later and must lose
        user_msg(3, 8, "u", "First", source_ms=7000),
        user_msg(4, 8, "u", "Second", source_ms=7000),   # same source time: higher offset wins
        user_msg(5, 9, "u", "Live", source_ms=100),
        user_msg(6, 9, "d", "Live", source_ms=200),
        user_msg(7, 9, "r", "Live", source_ms=100),      # replay after the delete does not revive
    ]
    v = versions(spark, rows)
    latest = {r.user_id: r for r in users_all(v).collect()}
    assert latest[7].full_name == "New"
    assert latest[8].full_name == "Second"
    assert latest[9].is_deleted == 1
    assert as_set(users_current(v), ["user_id"]) == {(7,), (8,)}
    sup = as_set(superseded_user_changes(v), ["user_id", "_kafka_offset", "newer_version", "lag_ms"])
    assert sup == {(7, 2, 5000, 4000), (9, 7, 200, 100)}


def test_identical_rereads_count_once_redeliveries_stay(spark):
    rows = seed_user_messages()
    copies = rows + [rows[3], rows[12]]
    redelivered = dict(rows[5], kafka_offset=99)
    v = versions(spark, copies + [redelivered])
    assert v.count() == 24
    assert users_all(v).count() == 14


def test_null_user_dropped_and_lenient_times(spark):
    rows = [user_msg(0, None, "c"), user_msg(1, 3, "c", created="junk"), user_msg(2, 4, "c", created=None)]
    v = versions(spark, rows).collect()
    assert [r.user_id for r in v] == [3, 4]
    assert all(r.created_at.year == 1970 for r in v)


def test_order_batch_split_and_replay_invariance(spark):
    rows = seed_user_messages() + [user_msg(30, 2, "r", "Bob Smith", source_ms=0)]
    expected = as_set(users_all(versions(spark, rows)).drop("_updated_at"),
                      ["user_id", "full_name", "email", "is_deleted", "_version", "_kafka_offset"])
    rng = random.Random(7)
    for _ in range(3):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cut = rng.randrange(1, len(shuffled))
        batch_a = versions(spark, shuffled[:cut])
        batch_b = versions(spark, shuffled[cut:] + shuffled[: cut // 2])
        got = as_set(users_all(batch_a.unionByName(batch_b).dropDuplicates(["_kafka_partition", "_kafka_offset"])),
                     ["user_id", "full_name", "email", "is_deleted", "_version", "_kafka_offset"])
        assert got == expected


def test_state_as_of_and_history(spark):
    v = versions(spark, seed_user_messages())
    before = user_state_as_of(v, "2024-02-01 00:00:09")
    assert before.count() == 10 and before.where("is_deleted = 1").count() == 0
    after = user_state_as_of(v, "2099-01-01 00:00:00")
    assert as_set(after, ["user_id", "_kafka_offset"]) == as_set(users_all(v), ["user_id", "_kafka_offset"])
    hist = user_version_history(v)
    assert hist.count() == 23
    current = hist.where("is_current")
    assert as_set(current, ["user_id", "_kafka_offset"]) == as_set(users_all(v), ["user_id", "_kafka_offset"])
    rows = sorted(hist.where("user_id = 14").collect(), key=lambda r: r._kafka_offset)
    assert rows[0].valid_to == rows[1].valid_from and rows[1].valid_to == rows[2].valid_from
    assert rows[2].valid_to is None
    assert hist.where(F.col("valid_to").isNull()).count() == 14
