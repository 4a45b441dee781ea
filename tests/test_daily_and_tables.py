import datetime as dt

import pytest

from builders import event_msg, events_df, seed_event_messages, seed_user_messages, users_df
from tidewater.plans import daily
from tidewater.plans.ingest import write_event_batch, write_user_batch
from tidewater.tables import fs
from tidewater.tables import maintenance
from tidewater.tables.store import read_layer, write_layer

NOW = "2024-05-01 00:00:00"


def build(spark, root, events=None, batches=1):
    write_user_batch(users_df(spark, seed_user_messages()), root, 0, NOW)
    rows = events if events is not None else seed_event_messages()
    for b in range(batches):
        write_event_batch(events_df(spark, rows[b::batches]), root, b, NOW)


def gold_rows(spark, root):
    return sorted(tuple(r) for r in read_layer(spark, root, "gold_user_activity").drop("_computed_at").collect())


def test_refresh_is_repeatable_and_scoped(spark, root):
    build(spark, root)
    daily.backfill(spark, root, "2024-01-15", "2024-01-23", NOW)
    before_other_days = [r for r in gold_rows(spark, root) if r[0] != dt.date(2024, 1, 16)]
    report = daily.refresh_day(spark, root, "2024-01-16", NOW).first()
    assert report.source_events == 6 and report.rows_inserted == 1 and report.counts_match
    first = gold_rows(spark, root)
    daily.refresh_day(spark, root, "2024-01-16", "2024-05-02 00:00:00")
    assert [r[:-1] for r in gold_rows(spark, root)] == [r[:-1] for r in first]
    assert [r for r in gold_rows(spark, root) if r[0] != dt.date(2024, 1, 16)] == before_other_days
    audit = read_layer(spark, root, "run_audit")
    assert audit.count() == 2


def test_empty_day_is_cleared(spark, root, tmp_path):
    full = str(tmp_path / "full")
    build(spark, full)
    daily.backfill(spark, full, "2024-01-15", "2024-01-23", NOW)
    build(spark, root, [e for e in seed_event_messages() if e["user_id"] != 3])
    write_layer(read_layer(spark, full, "gold_user_activity"), root, "gold_user_activity")
    report = daily.refresh_day(spark, root, "2024-01-17", NOW).first()
    assert report.rows_replaced == 1 and report.rows_inserted == 0 and report.validation_passed
    assert not report.has_data
    assert read_layer(spark, root, "gold_user_activity").where("activity_date = '2024-01-17'").count() == 0
    assert read_layer(spark, root, "gold_user_activity").count() == 8


def test_backfill_clears_empty_dates_only_in_range(spark, root, tmp_path):
    full = str(tmp_path / "full")
    build(spark, full)
    daily.backfill(spark, full, "2024-01-15", "2024-01-23", NOW)
    build(spark, root, [e for e in seed_event_messages() if e["user_id"] not in (4, 8)])
    write_layer(read_layer(spark, full, "gold_user_activity"), root, "gold_user_activity")
    out = daily.backfill(spark, root, "2024-01-18", "2024-01-20", NOW)
    assert {r.activity_date for r in out.collect()} == {dt.date(2024, 1, 19), dt.date(2024, 1, 20)}
    stored = {r.activity_date for r in read_layer(spark, root, "gold_user_activity").collect()}
    assert dt.date(2024, 1, 22) in stored and dt.date(2024, 1, 18) not in stored
    twice = daily.backfill(spark, root, "2024-01-15", "2024-01-23", NOW)
    keys = [(r.activity_date, r.user_id) for r in twice.collect()]
    assert len(keys) == len(set(keys)) == 7


def test_replace_day_reports_counts(spark, root):
    build(spark, root)
    daily.backfill(spark, root, "2024-01-15", "2024-01-23", NOW)
    silver, users = daily.stored_inputs(spark, root)
    from tidewater.operators.gold import gold_user_activity
    rows = gold_user_activity(silver, users, NOW)
    r = maintenance.replace_day(rows, root, "2024-01-15").first()
    assert (r.rows_replaced, r.rows_written) == (1, 1)
    r = maintenance.replace_day(rows.limit(0), root, "2024-01-15").first()
    assert (r.rows_replaced, r.rows_written) == (1, 0)
    assert read_layer(spark, root, "gold_user_activity").count() == 8


def test_stage_and_publish(spark, root):
    build(spark, root)
    out = daily.stage_and_publish(spark, root, "2024-01-19", NOW).first()
    assert out.staged_rows == 1 and out.published
    assert read_layer(spark, root, "gold_user_activity").count() == 1
    later = daily.stage_and_publish(spark, root, "2024-01-20", "2024-05-20 00:00:00").first()
    assert later.published
    staged = {r.activity_date for r in read_layer(spark, root, "gold_user_activity_staging").collect()}
    assert staged == {dt.date(2024, 1, 20)}


def test_compaction_keeps_rows_and_versions(spark, root):
    extra = seed_event_messages() + [dict(e, kafka_offset=100 + i) for i, e in enumerate(seed_event_messages()[:5])]
    build(spark, root, extra, batches=3)
    silver_before = sorted(tuple(r) for r in read_layer(spark, root, "silver_events").collect())
    fs.move(spark, f"{root}/_finished/events-2", f"{root}/_unfinished")  # as while it is being written
    assert maintenance.compact_partitions(spark, root, "silver_events")
    after = read_layer(spark, root, "silver_events", with_partitions=True)
    assert sorted(tuple(r) for r in after.drop("batch_id").collect()) == silver_before
    batches = {r.batch_id for r in after.select("batch_id").distinct().collect()}
    assert "events-2" in batches and "events-0" not in batches and len(batches) == 2
    assert maintenance.compact_partitions(spark, root, "silver_events")
    assert sorted(tuple(r) for r in read_layer(spark, root, "silver_events").collect()) == silver_before
    write_user_batch(users_df(spark, seed_user_messages()[10:]), root, 1, NOW)
    assert maintenance.compact_partitions(spark, root, "silver_users")
    compacted = read_layer(spark, root, "silver_users")
    assert compacted.count() == 14 and compacted.where("is_deleted = 1").count() == 3


def test_failed_compaction_leaves_table(spark, root, monkeypatch):
    build(spark, root, batches=2)
    before = sorted(tuple(r) for r in read_layer(spark, root, "silver_events").collect())
    real_move = maintenance.fs.move

    def failing_move(spark_, src, dst):
        if "_staging" in src:
            raise OSError("simulated failure while swapping")
        real_move(spark_, src, dst)

    monkeypatch.setattr(maintenance.fs, "move", failing_move)
    assert not maintenance.compact_partitions(spark, root, "silver_events")
    monkeypatch.setattr(maintenance.fs, "move", real_move)
    assert sorted(tuple(r) for r in read_layer(spark, root, "silver_events").collect()) == before


def test_retention_boundaries(spark, root):
    as_of = dt.date(2024, 4, 30)
    day_ms = 86400000
    base = int(dt.datetime(2024, 4, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    events = [event_msg(i, f"e{i}", 1, "click", base - d * day_ms + 3600000) for i, d in enumerate([365, 364, 0])]
    write_event_batch(events_df(spark, events), root, 0, NOW)
    before, after = maintenance.apply_retention(spark, root, "bronze_events", as_of)
    assert (before, after) == (3, 2)
    kept = {r.event_id for r in read_layer(spark, root, "bronze_events").collect()}
    assert kept == {"e1", "e2"}
    assert read_layer(spark, root, "silver_events").count() == 3
    assert maintenance.apply_retention(spark, root, "bronze_events", as_of) == (2, 2)


def test_user_retention_rewrites_boundary_month(spark, root):
    write_user_batch(users_df(spark, seed_user_messages()), root, 0, NOW)
    # Source times are 2024-02-01 plus seconds: 90 days later they all expire.
    assert maintenance.apply_retention(spark, root, "bronze_users", "2024-05-01") == (23, 0)
    assert read_layer(spark, root, "silver_users").count() == 23


def test_cluster_layout_and_lookup(spark, root):
    rows = seed_event_messages() + [event_msg(60, "evt_p", 3, "click", 1705400000000, product_id="prod_7")]
    build(spark, root, rows)
    before = sorted(tuple(r) for r in read_layer(spark, root, "silver_events").collect())
    maintenance.cluster_for_lookup(spark, root)
    assert sorted(tuple(r) for r in read_layer(spark, root, "silver_events").collect()) == before
    from tidewater.plans.maintenance import product_lookup_on_layout
    hits = product_lookup_on_layout(spark, root, "prod_7").collect()
    assert [h.event_id for h in hits] == ["evt_p"]


def test_table_sizes(spark, root):
    build(spark, root)
    sizes = maintenance.table_sizes(spark, root, ["silver_events", "bronze_users", "gold_user_activity"]).collect()
    by = {r.table_name: r for r in sizes}
    assert by["silver_events"].row_count == 30 and by["gold_user_activity"].row_count == 0
    assert [r.bytes for r in sizes] == sorted((r.bytes for r in sizes), reverse=True)
    assert by["silver_events"].readable_size.endswith("KiB")


def test_export_json_round_trip(spark, tmp_path):
    from tidewater.operators.gold import gold_user_activity
    from tidewater.operators.latest import users_all
    from tidewater.operators.bronze import bronze_events, bronze_users
    from tidewater.operators.silver import silver_events, user_versions
    s = silver_events(bronze_events(events_df(spark, seed_event_messages()), NOW))
    u = users_all(user_versions(bronze_users(users_df(spark, seed_user_messages()), NOW)))
    g = gold_user_activity(s, u, NOW)
    back = daily.export_json(g, str(tmp_path / "export"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, g.collect()))
    text = "".join(p.read_text() for p in (tmp_path / "export").glob("*.json"))
    assert '"activity_date":"2024-01-15"' in text and "T10:40:00.000Z" in text


def test_register_layers_binds_parameters(spark, root):
    from tidewater.plans.maintenance import day_query, register_layers
    build(spark, root)
    daily.backfill(spark, root, "2024-01-15", "2024-01-23", NOW)
    names = dict(register_layers(spark, root))
    assert names["users_current"] == "view" and names["silver_events"] == "table"
    n = day_query(spark, "SELECT count(*) FROM SILVER_EVENTS WHERE event_date = :day", day=dt.date(2024, 1, 15))
    assert n.first()[0] == 6
    assert spark.table("users_current").count() == 11


def test_refresh_fails_when_gold_disagrees(spark, root, monkeypatch):
    build(spark, root)
    from tidewater.operators import gold

    original = gold.gold_user_activity
    monkeypatch.setattr(gold, "gold_user_activity", lambda s, u, now=None: original(s, u, now).limit(0))
    with pytest.raises(daily.ValidationError):
        daily.refresh_day(spark, root, "2024-01-15", NOW)


def test_daily_metrics_replace_only_their_dates(spark, root):
    from tidewater.operators.gold import gold_daily_metrics
    from tidewater.tables.store import replace_rows
    build(spark, root)
    silver, users = daily.stored_inputs(spark, root)
    replace_rows(gold_daily_metrics(silver, users, NOW), root, "gold_daily_metrics", ["metric_date"])
    assert read_layer(spark, root, "gold_daily_metrics").count() == 11
    one_day = gold_daily_metrics(silver.where("event_date = '2024-01-15'"), users.limit(0), "2024-06-01 00:00:00")
    replace_rows(one_day, root, "gold_daily_metrics", ["metric_date"])
    stored = {r.metric_date: r for r in read_layer(spark, root, "gold_daily_metrics").collect()}
    assert len(stored) == 11
    assert stored[dt.date(2024, 1, 15)]._computed_at == dt.datetime(2024, 6, 1)
    assert stored[dt.date(2024, 1, 16)]._computed_at == dt.datetime(2024, 5, 1)


def test_user_retention_exact_boundary(spark, root):
    from builders import user_msg
    day_ms = 86400000
    base = int(dt.datetime(2024, 4, 30, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [user_msg(0, 1, "r", source_ms=base - 90 * day_ms),   # exactly 90 days before as_of: expires
            user_msg(1, 2, "r", source_ms=base - 89 * day_ms),   # one day newer: stays
            user_msg(2, 3, "r", source_ms=base)]
    write_user_batch(users_df(spark, rows), root, 0, NOW)
    assert maintenance.apply_retention(spark, root, "bronze_users", "2024-04-30") == (3, 2)
    assert {r.user_id for r in read_layer(spark, root, "bronze_users").collect()} == {2, 3}
    assert read_layer(spark, root, "silver_users").count() == 3
