"""Property tests: user state and gold laws under any order, replay or split."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import event_msg, events_df, user_msg, users_df
from tidewater.operators.bronze import bronze_events, bronze_users
from tidewater.operators.gold import gold_user_activity
from tidewater.operators.latest import users_all, users_current
from tidewater.operators.silver import silver_events, user_versions

NOW = "2024-05-01 00:00:00"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

changes = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["r", "c", "u", "d"]), st.integers(0, 5)),
    min_size=1, max_size=12,
)


def user_rows(spec):
    # Source times repeat on purpose so that ties are broken by the offset.
    return [user_msg(i, uid, op, f"name{i}", source_ms=1_000 * t) for i, (uid, op, t) in enumerate(spec)]


def state(spark, rows):
    v = user_versions(bronze_users(users_df(spark, rows), NOW))
    return sorted((r.user_id, r._kafka_offset, r.is_deleted) for r in users_all(v).collect())


def expected_state(rows):
    best = {}
    for r in rows:
        key = (r["__source_ts_ms"], r["kafka_offset"])
        if r["user_id"] not in best or key > best[r["user_id"]][0]:
            best[r["user_id"]] = (key, r)
    return sorted((u, r["kafka_offset"], 1 if r["__op"] == "d" else 0) for u, (_, r) in best.items())


@SETTINGS
@given(spec=changes, data=st.data())
def test_user_state_ignores_order_and_replays(spark, spec, data):
    rows = user_rows(spec)
    shuffled = data.draw(st.permutations(rows))
    replayed = shuffled + data.draw(st.lists(st.sampled_from(rows), max_size=4))
    assert state(spark, replayed) == expected_state(rows)
    live = users_current(user_versions(bronze_users(users_df(spark, replayed), NOW)))
    assert {r.user_id for r in live.collect()} == {u for u, _, d in expected_state(rows) if d == 0}


events_spec = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["page_view", "click", "login", "Page_View", None]),
              st.integers(0, 3 * 86_400_000), st.sampled_from(["c", "u", "d"])),
    min_size=1, max_size=15,
)


@SETTINGS
@given(spec=events_spec)
def test_gold_counts_sum_to_silver(spark, spec):
    rows = [event_msg(i, f"e{i % 5}", uid, etype, 1706000000000 + t, op=op,
                      deleted="true" if op == "d" else "false")
            for i, (uid, etype, t, op) in enumerate(spec)]
    s = silver_events(bronze_events(events_df(spark, rows + rows[:2]), NOW))
    users = users_all(user_versions(bronze_users(users_df(spark, [user_msg(0, 1, "r")]), NOW)))
    g = gold_user_activity(s, users, NOW)
    total = g.agg(F.coalesce(F.sum("event_count"), F.lit(0))).first()[0]
    assert total == s.count() == sum(1 for r in rows if r["__op"] != "d")
    typed = g.agg(F.coalesce(F.sum("page_view_count"), F.lit(0))).first()[0]
    assert typed == sum(1 for r in rows if r["__op"] != "d" and r["event_type"] == "page_view")


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(spec=changes, files=st.integers(1, 4), seed=st.integers(0, 1000))
def test_stream_equals_batch_for_any_split(spark, tmp_path_factory, spec, files, seed):
    from tidewater.streaming import ingest
    from tidewater.tables.store import read_layer

    rows = user_rows(spec)
    rows = rows + rows[: len(rows) // 3]          # some records are read twice
    base = tmp_path_factory.mktemp("split")
    df = users_df(spark, rows).orderBy(F.rand(seed)).repartition(files)
    df.write.parquet(str(base / "src"))
    root = str(base / "root")
    ingest.stream_users(spark, str(base / "src"), root, str(base / "ck"), NOW, 1).awaitTermination()
    got = sorted((r.user_id, r._kafka_offset) for r in read_layer(spark, root, "silver_users").collect())
    want = sorted({(r["user_id"], r["kafka_offset"]) for r in rows})
    assert got == want
    stored = users_all(read_layer(spark, root, "silver_users")).collect()
    assert sorted((r.user_id, r._kafka_offset, r.is_deleted) for r in stored) == expected_state(rows)
