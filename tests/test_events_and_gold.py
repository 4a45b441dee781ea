import datetime as dt

from pyspark.sql import functions as F

from builders import event_msg, events_df, seed_event_messages, seed_user_messages, users_df
from tidewater.operators import gold, latest, monitoring, quality
from tidewater.operators.bronze import bronze_events, bronze_users
from tidewater.operators.silver import silver_events, user_versions

NOW = "2024-05-01 00:00:00"


def silver(spark, rows):
    return silver_events(bronze_events(events_df(spark, rows), NOW))


def seed_users(spark):
    return latest.users_all(user_versions(bronze_users(users_df(spark, seed_user_messages()), NOW)))


def test_seed_gold_user_activity(spark):
    s = silver(spark, seed_event_messages())
    assert s.count() == 30
    g = {r.user_id: r for r in gold.gold_user_activity(s, seed_users(spark), NOW).collect()}
    assert len(g) == 9
    one = g[1]
    assert (one.activity_date, one.event_count, one.page_view_count, one.click_count, one.purchase_count,
            one.search_count, one.add_to_cart_count, one.login_count) == (dt.date(2024, 1, 15), 6, 1, 1, 1, 1, 1, 1)
    assert one.user_full_name == "Alice Johnson" and one.user_is_active == 0
    assert g[2].user_full_name == "Robert Smith Jr." and g[2].user_is_active == 1 and g[2].event_count == 6
    assert g[5].add_to_cart_count == 2 and g[9].event_count == 1 and g[9].login_count == 0
    assert g[2].last_event_timestamp == dt.datetime(2024, 1, 16, 15, 5)
    assert one._version == 1714521600000


def test_seed_daily_metrics_and_lifetime(spark):
    s = silver(spark, seed_event_messages())
    users = seed_users(spark)
    m = {r.metric_date: r for r in gold.gold_daily_metrics(s, users, NOW).collect()}
    assert len(m) == 11
    assert round(sum(r.total_revenue for r in m.values()), 2) == 490.93
    assert m[dt.date(2024, 1, 16)].avg_session_duration_minutes == 20.0
    assert m[dt.date(2024, 1, 24)].new_users == 1 and m[dt.date(2024, 2, 1)].new_users == 4
    life = gold.gold_user_lifetime(s, users, NOW).collect()
    assert len(life) == 9 and all(r.days_active == 1 for r in life)


def test_silver_rules(spark):
    rows = [
        event_msg(0, "e1", 5, "click", 1706000000000),
        event_msg(1, "e1", 5, "click", 1706000000000),                       # redelivery stays
        event_msg(2, "e1", 5, "click", 1706000000000, op="u", cdc_ms=1706000009000),
        event_msg(3, "e1", 5, "click", 1706000000000, op="d", deleted="true"),  # delete never reaches silver
        event_msg(4, None, 6, None, None, doc_id="docx"),                     # id falls back, type 'unknown'
        event_msg(5, "e9", None, "click", 1706000000000),                     # no user: dropped
        event_msg(6, "e7", 6, "Page_View", 1706000000000, deleted="1"),       # numeric delete marker
        event_msg(7, "e8", 6, "logout", 1706000000000, session_duration_minutes=12),
    ]
    s = silver(spark, rows + [rows[0]])
    got = {r._kafka_offset: r for r in s.collect()}
    assert sorted(got) == [0, 1, 2, 4, 7]
    assert got[4].event_id == "docx" and got[4].event_type == "unknown"
    assert got[4].event_timestamp == dt.datetime(1970, 1, 1) and got[4].event_date == dt.date(1970, 1, 1)
    assert got[7].session_duration_minutes == 12 and "session" not in got[7].metadata
    newest = latest.events_latest_per_id(s).where("event_id = 'e1'").first()
    assert newest._kafka_offset == 2
    dup = monitoring.duplicate_event_deliveries(s).first()
    assert (dup.event_id, dup.copies, dup.versions, dup.redeliveries) == ("e1", 3, 2, 1)


def test_unknown_users_and_one_row_per_event(spark):
    s = silver(spark, seed_event_messages() + [event_msg(40, "evt_x", 777, "click", 1706000000000)])
    enriched = gold.enrich_with_users(s, seed_users(spark))
    assert enriched.count() == s.count()
    unknown = enriched.where("user_id = 777").first()
    assert (unknown.user_full_name, unknown.user_email, unknown.user_is_active) == ("", "", 1)
    orphans = monitoring.orphan_user_events(s, seed_users(spark)).collect()
    assert [(r.user_id, r.events) for r in orphans] == [(777, 1)]


def test_reconcile_catches_doubled_counts(spark):
    s = silver(spark, seed_event_messages())
    g = gold.gold_user_activity(s, seed_users(spark), NOW)
    doubled = g.withColumn("event_count", F.col("event_count") * 2)
    r = quality.reconcile_day(s, doubled, "2024-01-15").first()
    assert r.validation_passed and not r.counts_match
    empty = quality.reconcile_day(s, g, "2024-03-01").first()
    assert empty.validation_passed and empty.counts_match and empty.gold_events == 0
    prof = quality.profile_source_day(s, seed_users(spark), "2024-03-01").first()
    assert prof.event_count == 0 and prof.first_event is None and not prof.has_data and prof.total_users == 14


def test_constraints(spark):
    s = silver(spark, seed_event_messages() + [event_msg(50, "evt_001", 1, "Page_View", None)])
    rules = {r.rule: r.violations for r in quality.check_event_constraints(s).collect()}
    assert rules == {"unique_event_id": 2, "not_null_user_id": 0, "known_event_type": 1, "event_time_present": 1}
    users = seed_users(spark)
    urules = {r.rule: r.violations for r in quality.check_user_constraints(users).collect()}
    assert urules["unique_user_id"] == 0 and urules["max_length_full_name"] == 0


def test_summaries_and_approximations(spark):
    s = silver(spark, seed_event_messages())
    exact = monitoring.event_summary(s).first()
    assert (exact.total_events, exact.unique_users, exact.event_types) == (30, 9, 9)
    approx = monitoring.approx_event_summary(s).first()
    assert approx.total_events == 30 and abs(approx.unique_users - 9) <= 2 and abs(approx.event_types - 9) <= 2
    q = monitoring.approx_capture_delay_quantiles(s).collect()
    assert all(r.p50_delay_ms <= r.p95_delay_ms <= r.p99_delay_ms for r in q)


def test_names_as_of_day(spark):
    from builders import user_msg
    rows = seed_user_messages() + [user_msg(30, 3, "u", "Carol Renamed", source_ms=1705550000000 + 86400000 * 30)]
    versions = user_versions(bronze_users(users_df(spark, rows), NOW))
    s = silver(spark, seed_event_messages() + [event_msg(70, "evt_z", 3, "click", 1709251200000)])
    got = {(r.activity_date, r.user_id): r for r in gold.activity_names_as_of_day(s, versions, NOW).collect()}
    # The seed users are snapshotted on 2024-02-01, after their January activity.
    assert got[(dt.date(2024, 1, 15), 1)].user_full_name == "" and got[(dt.date(2024, 1, 15), 1)].user_is_active == 1
    assert got[(dt.date(2024, 3, 1), 3)].user_full_name == "Carol Renamed"
    today = {(r.activity_date, r.user_id): r for r in
             gold.gold_user_activity(s, latest.users_all(versions), NOW).collect()}
    assert got[(dt.date(2024, 3, 1), 3)].user_email == today[(dt.date(2024, 3, 1), 3)].user_email
    assert {k: v.event_count for k, v in got.items()} == {k: v.event_count for k, v in today.items()}


def test_latest_attributes_and_distinct_counts(spark):
    v = user_versions(bronze_users(users_df(spark, seed_user_messages()), NOW))
    picked = {r.user_id: (r.full_name, r.is_deleted) for r in
              latest.latest_attributes(v, ["user_id"], ["full_name", "is_deleted"], ["_version", "_kafka_offset"]).collect()}
    expected = {r.user_id: (r.full_name, r.is_deleted) for r in latest.users_all(v).collect()}
    assert picked == expected
    s = silver(spark, seed_event_messages())
    exact = monitoring.distinct_counts(s, ["event_date"], ["user_id", "event_type"]).collect()
    approx = monitoring.distinct_counts(s, ["event_date"], ["user_id", "event_type"], approx=True).collect()
    assert sorted(map(tuple, exact)) == sorted(map(tuple, approx))


def test_event_without_any_id_gets_a_stable_position_hash(spark):
    rows = [dict(event_msg(3, None, 5, "click", 1706000000000), _id=None)]
    first = silver(spark, rows).first().event_id
    again = silver(spark, rows + rows).collect()
    assert first and len(first) == 64 and [r.event_id for r in again] == [first]
