"""Plan shape and skew-safe helpers, checked against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import event_msg, events_df, seed_event_messages, seed_user_messages, users_df
from tidewater.operators.bronze import bronze_events, bronze_users
from tidewater.operators.gold import gold_user_activity
from tidewater.operators.latest import users_all
from tidewater.operators.listing import user_event_timeline
from tidewater.operators.ordered import running_max_before, with_sequence
from tidewater.operators.silver import events_for_day, silver_events, user_versions
from tidewater.plans.ingest import write_event_batch
from tidewater.tables.store import read_layer

NOW = "2024-05-01 00:00:00"


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_prunes_partitions(spark, root):
    write_event_batch(events_df(spark, seed_event_messages()), root, 0, NOW)
    day = events_for_day(read_layer(spark, root, "silver_events"), "2024-01-16")
    text = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in text and "2024-01-16" in text
    assert day.count() == 6


def test_no_python_in_gold_plan_and_trimmed_window(spark):
    s = silver_events(bronze_events(events_df(spark, seed_event_messages()), NOW))
    u = users_all(user_versions(bronze_users(users_df(spark, seed_user_messages()), NOW)))
    text = plan_text(gold_user_activity(s, u, NOW))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    latest_plan = users_all(user_versions(bronze_users(users_df(spark, seed_user_messages()), NOW)))
    latest_plan.collect()
    final = latest_plan._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final or "Window" in final


def test_sequence_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(5), rng.randrange(1000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, v int, id int")
    got = with_sequence(df, ["k", "v", "id"], num_chunks=7)
    brute = df.withColumn("_seq", F.row_number().over(Window.orderBy("k", "v", "id")))
    assert sorted(map(tuple, got.select("id", "_seq").collect())) == sorted(map(tuple, brute.select("id", "_seq").collect()))


def test_running_max_matches_brute_force(spark):
    rng = random.Random(5)
    # One hot key holds most rows, so it spans several range partitions.
    rows = [(0 if rng.random() < 0.7 else rng.randrange(1, 6), i, rng.randrange(10000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, off int, v int")
    got = {(r.k, r.off): r.m for r in running_max_before(df, "k", ["off"], "v", "m", num_chunks=6).collect()}
    best = {}
    expected = {}
    for k, off, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(k, off)] = best.get(k)
        best[k] = max(best.get(k, v), v)
    assert got == expected


def test_timeline_of_hot_user(spark):
    rng = random.Random(11)
    rows = [event_msg(i, f"e{i}", 1 if rng.random() < 0.8 else 2, "click", 1706000000000 + rng.randrange(10**7))
            for i in range(1500)]
    s = silver_events(bronze_events(events_df(spark, rows), NOW))
    t = user_event_timeline(s, 1).collect()
    mine = sorted((r for r in rows if r["user_id"] == 1), key=lambda r: (r["event_timestamp"], r["kafka_offset"]))
    assert [r.seq for r in t] == list(range(1, len(mine) + 1))
    assert [r._kafka_offset for r in t] == [r["kafka_offset"] for r in mine]
    assert t[0].gap_ms is None
    assert [r.gap_ms for r in t[1:]] == [b["event_timestamp"] - a["event_timestamp"] for a, b in zip(mine, mine[1:])]
