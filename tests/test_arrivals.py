import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import event_msg, events_df, user_msg, users_df
from tidewater.operators import gold
from tidewater.plans import arrivals, daily
from tidewater.tables.store import read_layer, write_layer

NOW = "2024-05-01 00:00:00"
DAY = 86_400_000
FIRST = 1_704_067_200_000  # 2024-01-01


def at(hours):
    return dt.datetime(2024, 1, 10) + dt.timedelta(hours=hours)


def messages(spark):
    """Events of several days; the hour each one arrived stands beside it."""
    events = [(0, 0, "login", 0), (1, 3, "click", 1), (2, 5, "click", 2),
              (3, 0, "purchase", 24), (4, 9, "login", 25), (5, 3, "click", 30), (6, 5, "click", 60)]
    rows = [event_msg(o, f"evt_{o}", 1 + o % 2, kind, FIRST + day * DAY) for o, day, kind, _ in events]
    rows.append(event_msg(7, "evt_7", 1, "click", FIRST + 5 * DAY, op="d", deleted="true"))
    hours = {o: hour for o, _, _, hour in events} | {7: 26}
    for row in rows:
        row["kafka_timestamp"] = at(hours[row["kafka_offset"]])
    users = [user_msg(0, 1, "r", "Ann", source_ms=1), user_msg(1, 2, "r", "Ben", source_ms=2), user_msg(2, 2, "u", "Benedict", source_ms=3)]
    for row, hour in zip(users, (0, 0, 25)):
        row["kafka_timestamp"] = at(hour)
    return users_df(spark, users), events_df(spark, rows)


def names(rows):
    return {(r.activity_date.day, r.user_id): (r.event_count, r.user_full_name) for r in rows.collect()}


@pytest.fixture()
def stored(spark, root):
    """The messages, after the first day's arrivals went into the layers and gold."""
    users, events = messages(spark)
    arrivals.refresh_from_arrivals(spark, root, users, events, at(0), at(24), NOW)
    return users, events


def test_late_days_are_rebuilt_and_others_stay(spark, root, stored):
    first = names(read_layer(spark, root, "gold_user_activity"))
    assert first == {(1, 1): (1, "Ann"), (4, 2): (1, "Ben"), (6, 1): (1, "Ann")}
    assert arrivals.arrived_until(spark, root) == at(24)
    rows = arrivals.refresh_from_arrivals(spark, root, *stored, None, at(48), NOW)
    touched = {(1, 1): (1, "Ann"), (1, 2): (1, "Benedict"), (4, 2): (2, "Benedict"), (10, 1): (1, "Ann")}
    assert names(rows) == touched
    assert names(read_layer(spark, root, "gold_user_activity")) == touched | {(6, 1): (1, "Ann")}
    audit = read_layer(spark, root, "run_audit").where("rows_replaced > 0").collect()
    assert {(r.target_date.day, r.rows_replaced, r.rows_inserted, r.source_events) for r in audit} == {(1, 1, 2, 2), (4, 1, 1, 2)}

    again = arrivals.refresh_from_arrivals(spark, root, *stored, at(24), at(48), NOW)
    assert names(again) == touched
    assert read_layer(spark, root, "bronze_events").count() == 7
    # An interval without arrivals rebuilds nothing but moves the mark.
    assert arrivals.refresh_from_arrivals(spark, root, *stored, None, at(50), NOW).count() == 0
    assert arrivals.arrived_until(spark, root) == at(50)


def test_a_failed_run_is_taken_up(spark, root, stored, monkeypatch):
    def lost(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(gold, "gold_user_activity", lost)
        with pytest.raises(OSError):
            arrivals.refresh_from_arrivals(spark, root, *stored, at(24), at(48), NOW)
    # The next night has one event, and the failed night's days are still to be done.
    assert len(names(arrivals.refresh_from_arrivals(spark, root, *stored, None, at(72), NOW))) == 5
    assert arrivals.refresh_from_arrivals(spark, root, *stored, None, at(73), NOW).count() == 0
    assert len(names(arrivals.refresh_from_arrivals(spark, root, *stored, at(24), at(48), NOW))) == 4


def test_a_day_that_does_not_match_fails_the_run(spark, root, stored, monkeypatch):
    real = write_layer

    def lossy(df, root, name, *args, **kwargs):
        real(df.where(F.col("user_id") > 1) if name == "gold_user_activity" else df, root, name, *args, **kwargs)

    monkeypatch.setattr(arrivals, "write_layer", lossy)
    with pytest.raises(daily.ValidationError, match="2024-01-01"):
        arrivals.refresh_from_arrivals(spark, root, *stored, at(24), at(48), "2024-05-02 00:00:00")


def test_the_first_run_needs_a_start(spark, root):
    with pytest.raises(ValueError):
        arrivals.refresh_from_arrivals(spark, root, *messages(spark), None, at(48), NOW)
