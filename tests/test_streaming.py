import pytest
from pyspark.sql.utils import StreamingQueryException

from builders import event_msg, events_df, seed_event_messages, seed_user_messages, user_msg, users_df
from tidewater.operators.bronze import bronze_events, bronze_users
from tidewater.operators.gold import gold_user_activity
from tidewater.operators.latest import users_all, users_current
from tidewater.operators.silver import silver_events, user_versions
from tidewater.streaming import ingest, state
from tidewater.tables import changelog, fs
from tidewater.tables.store import read_layer

NOW = "2024-05-01 00:00:00"


def stage(df, path, files):
    df.repartition(files).write.parquet(path)
    return path


def stop_once(fn, at):
    seen = {"stopped": False}

    def run(df, batch_id):
        fn(df, batch_id)
        if batch_id == at and not seen["stopped"]:
            seen["stopped"] = True
            raise RuntimeError("stop after the write, before the commit")
    return run


def run_twice(start):
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    start().awaitTermination()


def key_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_user_stream_equals_batch_after_restart(spark, tmp_path):
    rows = seed_user_messages()
    rows = rows + [rows[4], rows[17]]   # identical re-reads in other files
    root = str(tmp_path / "root")
    source = stage(users_df(spark, rows), str(tmp_path / "src"), 4)
    writer = stop_once(ingest.user_batch_writer(root, NOW), 1)
    run_twice(lambda: ingest.stream_users(spark, source, root, str(tmp_path / "ck"), NOW, 1, writer))
    got = read_layer(spark, root, "silver_users")
    expected = user_versions(bronze_users(users_df(spark, rows), NOW))
    cols = ["user_id", "full_name", "is_deleted", "_version", "_kafka_offset"]
    assert key_set(got, cols) == key_set(expected, cols)
    assert users_all(got).count() == 14


def test_event_stream_equals_batch_after_restart(spark, tmp_path):
    rows = seed_event_messages() + [event_msg(90, "evt_001", 1, "login", 1705314600000, op="d", deleted="true")]
    root = str(tmp_path / "root")
    source = stage(events_df(spark, rows), str(tmp_path / "src"), 3)
    writer = stop_once(ingest.event_batch_writer(root, NOW), 0)
    run_twice(lambda: ingest.stream_events(spark, source, root, str(tmp_path / "ck"), NOW, 1, writer))
    got = read_layer(spark, root, "silver_events")
    expected = silver_events(bronze_events(events_df(spark, rows), NOW))
    cols = ["event_id", "_kafka_offset", "event_type", "metadata"]
    assert key_set(got, cols) == key_set(expected, cols)
    assert read_layer(spark, root, "bronze_events").count() == 31


def test_current_users_stream_never_revives(spark, tmp_path):
    rows = seed_user_messages() + [user_msg(40, 10, "r", "Jack Thomas", source_ms=1000)]
    root = str(tmp_path / "root")
    source = stage(users_df(spark, rows), str(tmp_path / "src"), 4)
    writer = stop_once(state.current_users_writer(root, NOW), 2)
    run_twice(lambda: ingest.stream_users(spark, source, root, str(tmp_path / "ck"), NOW, 1, writer))
    got = state.read_current_users(spark, root)
    expected = users_current(user_versions(bronze_users(users_df(spark, rows), NOW)))
    assert key_set(got, ["user_id", "_kafka_offset"]) == key_set(expected, ["user_id", "_kafka_offset"])
    assert 10 not in {r.user_id for r in got.collect()}


def test_activity_stream_equals_batch(spark, tmp_path):
    users, events = seed_user_messages(), seed_event_messages()
    events = events + [event_msg(95, "evt_late", 3, "click", 1705482000000, cdc_ms=1707000000000)]
    root = str(tmp_path / "root")
    usrc = stage(users_df(spark, users), str(tmp_path / "u"), 2)
    esrc = stage(events_df(spark, events), str(tmp_path / "e"), 3)
    ingest.stream_users(spark, usrc, root, str(tmp_path / "cku"), NOW, 1).awaitTermination()
    writer = stop_once(state.activity_event_writer(root, NOW), 1)
    run_twice(lambda: ingest.stream_events(spark, esrc, root, str(tmp_path / "cke"), NOW, 1, writer))
    got = state.read_activity(spark, root)
    s = silver_events(bronze_events(events_df(spark, events), NOW))
    u = users_all(user_versions(bronze_users(users_df(spark, users), NOW)))
    expected = gold_user_activity(s, u, NOW)
    cols = ["activity_date", "user_id", "event_count", "click_count", "user_full_name", "user_is_active"]
    assert key_set(got, cols) == key_set(expected, cols)


def test_compaction_of_committed_stream_batches(spark, tmp_path):
    from tidewater.tables.maintenance import compact_partitions

    rows = seed_event_messages()
    root = str(tmp_path / "root")
    source = stage(events_df(spark, rows), str(tmp_path / "src"), 3)
    ingest.stream_events(spark, source, root, str(tmp_path / "ck"), NOW, 1).awaitTermination()
    before = key_set(read_layer(spark, root, "silver_events"), ["_kafka_offset", "event_id"])
    assert compact_partitions(spark, root, "silver_events")
    assert key_set(read_layer(spark, root, "silver_events"), ["_kafka_offset", "event_id"]) == before


def test_loads_and_streams_share_a_root(spark, tmp_path):
    """Loads, two streams and a replay store every position once, whoever comes first."""
    from tidewater.plans.ingest import write_event_batch

    rows = seed_event_messages()
    root = str(tmp_path / "root")
    count = lambda layer: read_layer(spark, root, layer).count()
    write_event_batch(events_df(spark, rows[:10]), root, "first", NOW)
    assert count("bronze_events") == 10
    source = stage(events_df(spark, rows[:25]), str(tmp_path / "src"), 2)
    ingest.stream_events(spark, source, root, str(tmp_path / "ck1"), NOW, 1).awaitTermination()
    assert count("bronze_events") == 25
    other = stage(events_df(spark, rows), str(tmp_path / "src2"), 2)
    ingest.stream_events(spark, other, root, str(tmp_path / "ck2"), NOW, 1).awaitTermination()
    write_event_batch(events_df(spark, rows[:10]), root, "first", NOW)
    write_event_batch(events_df(spark, rows), root, "second", NOW)
    assert count("bronze_events") == count("silver_events") == 30
    names = {r.batch_id.split("-")[1] for r in read_layer(spark, root, "silver_events", True).collect()}
    assert names == {"first", "stream"}
    queries = {r.batch_id[:50] for r in read_layer(spark, root, "silver_events", True).where("batch_id like '%stream%'").collect()}
    assert len(queries) == 2


def test_user_state_survives_a_failure_while_it_is_replaced(spark, root, monkeypatch):
    versions = user_versions(bronze_users(users_df(spark, seed_user_messages()), NOW))
    state.upsert_users(versions, root)
    before = key_set(state.read_current_users(spark, root), ["user_id", "_kafka_offset"])
    change = user_versions(bronze_users(users_df(spark, [user_msg(90, 2, "u", "New Name", source_ms=1800000000000)]), NOW))

    def lost(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(changelog.fs, "move", lost)
        with pytest.raises(OSError):
            state.upsert_users(change, root)
    state.upsert_users(change, root)
    after = key_set(state.read_current_users(spark, root), ["user_id", "_kafka_offset"])
    assert [u for u, _ in after] == [u for u, _ in before] and (2, 90) in after


def test_a_batch_writes_its_own_users_only(spark, root, monkeypatch):
    """What a batch adds doesn't grow with the stored users, and folding keeps every row."""
    def versions(users, at):
        msgs = [user_msg(at * 1000 + u, u, "u", f"Name {u} at {at}", source_ms=1700000000000 + at) for u in users]
        return user_versions(bronze_users(users_df(spark, msgs), NOW))

    def size(folders):
        return [fs.total_bytes(spark, f"{path}/{folder}") for folder in folders]

    path = f"{root}/{state.STATE_TABLE}"
    added = {}
    for stored in (10, 2000):
        state.upsert_users(versions(range(stored), 0), root)
        known = set(changelog.generations(spark, path))
        state.upsert_users(versions([1, 2, 3], stored), root)
        added[stored] = size(set(changelog.generations(spark, path)) - known)
    assert len(added[10]) == len(added[2000]) == 1 and abs(added[10][0] - added[2000][0]) < 200
    assert min(size(changelog.generations(spark, path))) * 3 < max(size(changelog.generations(spark, path)))

    # One write stops while the folded generations are being set aside.
    real, moves = fs.move, []

    def move(spark, src, dst):
        if "_replaced" in dst:
            moves.append(dst)
            if len(moves) == 2:
                raise OSError("made up for the test")
        real(spark, src, dst)

    monkeypatch.setattr(changelog.fs, "move", move)
    failed = 0
    for at in range(3000, 3009):
        try:
            state.upsert_users(versions([at % 4, at], at), root, fold_at=4)
        except OSError:
            failed += 1
    assert failed == 1
    found = {r.user_id: r.full_name for r in state.read_current_users(spark, root).collect()}
    assert len(found) == 2009
    assert found[3] == "Name 3 at 3007" and found[3008] == "Name 3008 at 3008" and found[1999] == "Name 1999 at 0"
    assert len(changelog.generations(spark, path)) < 9
