"""Refresh of daily activity by what has arrived, however old the events are.

A run stores the messages of one arrival interval, notes which event days they
fall on, and rebuilds exactly those days of gold. The note is written before
the messages count as stored, so a run that is repeated, after a failure or on
purpose, rebuilds the same days. The end of the last interval is where the next
run goes on; it also rebuilds the days of runs that failed before their gold was
right.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import gold, quality
from tidewater.plans import defaults
from tidewater.plans.daily import ValidationError, stored_inputs
from tidewater.plans.equivalent_sql import GOLD_USER_ACTIVITY_SQL
from tidewater.plans.ingest import write_event_batch, write_user_batch
from tidewater.plans.inputs import event_messages, user_messages
from tidewater.session import fresh_root
from tidewater.tables import fs
from tidewater.tables.store import read_batch, read_layer, write_layer


def _instant(at) -> Column:
    return F.lit(str(at)).cast("timestamp")


def _run_name(since, until) -> str:
    return "arrivals-" + "-".join(re.sub("[^0-9]", "", str(at)) for at in (since, until))


def arrived_until(spark: SparkSession, root: str):
    """End of the latest interval that was stored, or null before the first run."""
    return read_layer(spark, root, "arrival_days").agg(F.max("arrived_until")).first()[0]


def _refreshed(root: str) -> str:
    """Folder with a marker for every run whose days were rebuilt."""
    return f"{root.rstrip('/')}/_refreshed"


def _store_arrivals(users: DataFrame, events: DataFrame, root: str, since, until, now) -> list:
    """Store the messages of an interval; returns the event days that need their gold rebuilt."""
    spark, run = users.sparkSession, _run_name(since, until)
    arrived = (F.col("kafka_timestamp") >= _instant(since)) & (F.col("kafka_timestamp") < _instant(until))

    def note_days(name: str) -> None:
        days = read_batch(spark, root, "silver_events", name).select("event_date").distinct()
        # A row without a day marks the interval as stored when nothing arrived.
        days = days.union(spark.createDataFrame([(None,)], days.schema))
        interval = [_instant(since).alias("arrived_from"), _instant(until).alias("arrived_until")]
        write_layer(days.select(*interval, "event_date", F.lit(run).alias("run")).coalesce(1), root, "arrival_days", run)

    write_user_batch(users.where(arrived), root, run, now)
    write_event_batch(events.where(arrived), root, run, now, then=note_days)
    done = set(fs.list_dirs(spark, _refreshed(root))) - {run}
    noted = read_layer(spark, root, "arrival_days").where(F.col("event_date").isNotNull() & ~F.col("run").isin(list(done)))
    return sorted(row["event_date"] for row in noted.select("event_date").distinct().collect())


def refresh_from_arrivals(spark: SparkSession, root: str, users: DataFrame, events: DataFrame, since, until,
                          now=defaults.NOW) -> DataFrame:
    """Add the messages of an arrival interval and rebuild every gold day they touch.

    ``since`` (inclusive) may be None to go on where the last run ended. One
    aggregation covers all touched days; other days keep their rows, whatever
    has become of their users. Each rebuilt day is compared with its events and
    gets a row in ``run_audit``; a day that does not match fails the run with
    :class:`ValidationError`. Returns the stored gold rows of the touched days.
    """
    since = since or arrived_until(spark, root)
    if since is None:
        raise ValueError("the first run needs the start of its interval")
    days = _store_arrivals(users, events, root, since, until, now)
    touched = F.col("activity_date").isin(days)
    stored = read_layer(spark, root, "gold_user_activity").where(touched)
    if not days:
        fs.make_dir(spark, f"{_refreshed(root)}/{_run_name(since, until)}")
        return stored
    silver, latest_users = stored_inputs(spark, root)
    silver = silver.where(F.col("event_date").isin(days))
    # One row for each touched day.
    before = spark.createDataFrame(stored.groupBy("activity_date").count().collect(), "target_date date, rows_replaced bigint")
    write_layer(gold.gold_user_activity(silver, latest_users, now), root, "gold_user_activity")
    stored = read_layer(spark, root, "gold_user_activity").where(touched)
    report = quality.reconcile_days(silver, stored, before, now)
    write_layer(report, root, "run_audit", mode="append")
    audit = read_layer(spark, root, "run_audit").where(F.col("target_date").isin(days) & (F.col("run_at") == _instant(now)))
    failed = sorted({str(row["target_date"]) for row in audit.where("not validation_passed or not counts_match").collect()})
    if failed:
        raise ValidationError(f"gold days {', '.join(failed)} do not match their source events")
    for run in read_layer(spark, root, "arrival_days").select("run").distinct().collect():
        fs.make_dir(spark, f"{_refreshed(root)}/{run['run']}")
    return stored


def refresh_gold_from_new_arrivals(spark: SparkSession, folder: str, since=defaults.ARRIVED_FROM,
                                   until=defaults.ARRIVED_UNTIL, now=defaults.NOW) -> DataFrame:
    """Store the history before ``since`` with its gold, then refresh gold by one night's arrivals."""
    root = fresh_root(spark, "arrivals")
    users, events = user_messages(spark, folder), event_messages(spark, folder)
    history = F.col("kafka_timestamp") < _instant(since)
    write_user_batch(users.where(history), root, "history", now)
    write_event_batch(events.where(history), root, "history", now)
    write_layer(gold.gold_user_activity(*stored_inputs(spark, root), now), root, "gold_user_activity")
    return refresh_from_arrivals(spark, root, users, events, since, until, now)


_SINCE, _UNTIL = (f"TIMESTAMP '{at}'" for at in (defaults.ARRIVED_FROM, defaults.ARRIVED_UNTIL))
_GOLD_UNTIL = re.sub(r"(FROM (user|event)_messages WHERE)", rf"\1 kafka_timestamp < {_UNTIL} AND", GOLD_USER_ACTIVITY_SQL.strip())

REFRESH_GOLD_FROM_NEW_ARRIVALS_SQL = f"""SELECT * FROM ({_GOLD_UNTIL}) g WHERE activity_date IN (
  SELECT CAST(coalesce(make_timestamp(event_timestamp * 1000), TIMESTAMP '1970-01-01') AS DATE) FROM event_messages
  WHERE kafka_timestamp >= {_SINCE} AND kafka_timestamp < {_UNTIL} AND user_id IS NOT NULL
    AND NOT coalesce(__deleted IN ('true', '1') OR __op = 'd', false))"""
