"""The daily gold jobs: refresh one day, backfill a range, stage and publish.

A run works on stored layers under one root: it reads ``silver_events``
(pruned to the day's ``event_date`` partitions) and ``silver_users``, and
rewrites only the gold partitions of the dates it computes. Reruns give the
same table; a date that comes out empty is cleared.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import gold, latest, quality
from tidewater.operators.silver import events_between, events_for_day
from tidewater.plans import defaults
from tidewater.plans.ingest import build_layers
from tidewater.session import fresh_root
from tidewater.tables import fs
from tidewater.tables.maintenance import (
    apply_retention,
    clear_days,
    compact_partitions,
    replace_day,
)
from tidewater.tables.store import read_layer, table_path, write_layer

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """A daily run whose gold rows do not agree with the source."""


def _date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def stored_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Stored silver events and the latest user state read from them."""
    silver = read_layer(spark, root, "silver_events")
    users = latest.users_all(read_layer(spark, root, "silver_users"))
    return silver, users


def stage_and_publish(spark: SparkSession, root: str, day, now=defaults.NOW) -> DataFrame:
    """Compute a day's gold rows into staging, check them, publish when they pass.

    Staged rows older than seven days (by ``_computed_at``) are expired first.
    Returns (target_date, staged_rows, published).
    """
    day = _date(day)
    silver, users = stored_inputs(spark, root)
    rows = gold.gold_user_activity(events_for_day(silver, day), users, now)
    staging = "gold_user_activity_staging"
    if fs.exists(spark, table_path(root, staging)):
        apply_retention(spark, root, staging, (dt.datetime.fromisoformat(str(now))).date())
    replace_day(rows, root, day, name=staging)
    staged = read_layer(spark, root, staging).where(F.col("activity_date") == F.lit(day.isoformat()).cast("date"))
    verdict = quality.reconcile_day(silver, staged, day).first()
    published = bool(verdict["validation_passed"] and verdict["counts_match"])
    if published:
        replace_day(staged, root, day)
    schema = T.StructType([T.StructField("target_date", T.DateType()), T.StructField("staged_rows", T.LongType()),
                           T.StructField("published", T.BooleanType())])
    return spark.createDataFrame([(day, int(verdict["gold_rows"]), published)], schema)


def refresh_day(spark: SparkSession, root: str, day, now=defaults.NOW) -> DataFrame:
    """Repeatable daily rebuild of one gold day: profile, replace, validate, report.

    Fails with :class:`ValidationError` when the stored day does not pass
    ``reconcile_day``; a failed compaction only logs. Returns the run's
    audit row, which is also appended to the ``run_audit`` table.
    """
    day = _date(day)
    silver, users = stored_inputs(spark, root)
    profile = quality.profile_source_day(silver, users, day).persist()
    if not profile.first()["has_data"]:
        log.warning("no source events on %s; the gold day will be cleared", day)
    rows = gold.gold_user_activity(events_for_day(silver, day), users, now)
    replaced = replace_day(rows, root, day)
    compact_partitions(spark, root, "gold_user_activity", f"activity_date={day.isoformat()}")
    stored = read_layer(spark, root, "gold_user_activity")
    summary = quality.gold_day_summary(stored, day)
    verdict = quality.reconcile_day(silver, stored, day).persist()
    report = quality.run_report(profile, replaced, summary, verdict, now)
    write_layer(report, root, "run_audit", mode="append")
    passed = verdict.first()["validation_passed"]
    profile.unpersist()
    verdict.unpersist()
    if not passed:
        raise ValidationError(f"gold day {day} does not match its source events")
    return read_layer(spark, root, "run_audit").where(
        (F.col("target_date") == F.lit(day.isoformat()).cast("date"))
        & (F.col("run_at") == F.lit(str(now)).cast("timestamp")))


def backfill(spark: SparkSession, root: str, start, end, now=defaults.NOW) -> DataFrame:
    """Rebuild every day of an inclusive range in one computation.

    One aggregation covers the whole range; each produced date partition is
    overwritten, and dates of the range that came out empty are cleared.
    """
    start, end = _date(start), _date(end)
    if start > end:
        raise ValueError("start must not be after end")
    silver, users = stored_inputs(spark, root)
    rows = gold.gold_user_activity(events_between(silver, start, end), users, now)
    write_layer(rows, root, "gold_user_activity")
    # Every silver row yields a gold row, so the produced dates are the
    # range's silver dates: a scan of the partition column only, one row per day.
    in_range = events_between(silver, start, end).select("event_date").distinct()
    produced = {r["event_date"] for r in in_range.collect()}
    existing = read_layer(spark, root, "gold_user_activity").where(
        F.col("activity_date").between(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date")))
    stale = {r["activity_date"] for r in existing.select("activity_date").distinct().collect()} - produced
    clear_days(spark, root, "gold_user_activity", sorted(stale), "activity_date")
    return read_layer(spark, root, "gold_user_activity").where(
        F.col("activity_date").between(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date")))


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON lines (UTF-8, ISO-8601 UTC timestamps), replacing the folder."""
    (df.write.mode("overwrite")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
     .option("dateFormat", "yyyy-MM-dd")
     .option("ignoreNullFields", "false")
     .json(path))
    return df.sparkSession.read.schema(df.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").json(path)


# ---- jobs on stored layers: those of `root`, or else new ones filled from a data folder ----


def _layers(spark: SparkSession, folder: str, label: str, now=defaults.NOW, root: str | None = None) -> str:
    """The stored layers of ``root``, or new ones filled from the data folder."""
    return root or build_layers(spark, folder, fresh_root(spark, label), now)


def refresh_activity_day(spark: SparkSession, folder: str, day=defaults.DAY, now=defaults.NOW,
                         root: str | None = None) -> DataFrame:
    """Run the daily refresh for ``day`` and return that day's stored gold rows."""
    root = _layers(spark, folder, "refresh", now, root)
    refresh_day(spark, root, day, now)
    return read_layer(spark, root, "gold_user_activity").where(
        F.col("activity_date") == F.lit(str(day)).cast("date"))


def backfill_activity_range(spark: SparkSession, folder: str, start=defaults.RANGE_START,
                            end=defaults.RANGE_END, now=defaults.NOW,
                            root: str | None = None) -> DataFrame:
    """Backfill an inclusive range of gold days and return the range's stored rows."""
    root = _layers(spark, folder, "backfill", now, root)
    return backfill(spark, root, start, end, now)


def replace_activity_day(spark: SparkSession, folder: str, day=defaults.DAY, now=defaults.NOW,
                         root: str | None = None) -> DataFrame:
    """Write gold for a range around ``day``, then replace ``day``; report the counts."""
    root = _layers(spark, folder, "replace", now, root)
    d = _date(day)
    backfill(spark, root, d - dt.timedelta(days=1), d + dt.timedelta(days=1), now)
    silver, users = stored_inputs(spark, root)
    rows = gold.gold_user_activity(events_for_day(silver, d), users, now)
    return replace_day(rows, root, d)


def stage_and_publish_day(spark: SparkSession, folder: str, day=defaults.DAY, now=defaults.NOW,
                          root: str | None = None) -> DataFrame:
    """Stage a day's gold rows, check them and publish them when they pass."""
    root = _layers(spark, folder, "stage", now, root)
    return stage_and_publish(spark, root, day, now)


def _gold_root(spark: SparkSession, folder: str, label: str, now=defaults.NOW) -> str:
    root = _layers(spark, folder, label, now)
    silver, users = stored_inputs(spark, root)
    write_layer(gold.gold_user_activity(silver, users, now), root, "gold_user_activity")
    return root


def profile_source_day(spark: SparkSession, folder: str, day=defaults.DAY) -> DataFrame:
    """Profile one day of source data before a rebuild."""
    from tidewater.plans.inputs import message_day, silver_of, users_all_of
    return quality.profile_source_day(silver_of(spark, folder, where=message_day(day)),
                                      users_all_of(spark, folder), day)


def gold_day_summary(spark: SparkSession, folder: str, day=defaults.DAY, now=defaults.NOW,
                     root: str | None = None) -> DataFrame:
    """Refresh ``day``, then summarise that day of the stored gold table."""
    root = _layers(spark, folder, "summary", now, root)
    refresh_day(spark, root, day, now)
    return quality.gold_day_summary(read_layer(spark, root, "gold_user_activity"), day)


def reconcile_day(spark: SparkSession, folder: str, day=defaults.DAY, now=defaults.NOW,
                  root: str | None = None) -> DataFrame:
    """Refresh ``day``, then compare its source events with its gold rows."""
    root = _layers(spark, folder, "reconcile", now, root)
    refresh_day(spark, root, day, now)
    silver, _ = stored_inputs(spark, root)
    return quality.reconcile_day(silver, read_layer(spark, root, "gold_user_activity"), day)


def run_report(spark: SparkSession, folder: str, day=defaults.DAY, now=defaults.NOW,
               root: str | None = None) -> DataFrame:
    """Refresh ``day`` and return the audit row the run appended."""
    root = _layers(spark, folder, "report", now, root)
    return refresh_day(spark, root, day, now)


def gold_activity_latest(spark: SparkSession, folder: str, now=defaults.NOW) -> DataFrame:
    """Two gold runs stored side by side, read back keeping the newest per key.

    The first run is computed with a clock one day earlier; the second
    covers the same keys with the later clock, so the newest version wins.
    """
    root = _layers(spark, folder, "latest", now)
    silver, users = stored_inputs(spark, root)
    earlier = (dt.datetime.fromisoformat(str(now)) - dt.timedelta(days=1)).isoformat(sep=" ")
    for at in (earlier, now):
        write_layer(gold.gold_user_activity(silver, users, at), root, "gold_user_activity", mode="append", rebalance=False)
    return latest.gold_activity_latest(read_layer(spark, root, "gold_user_activity"))


def gold_coverage(spark: SparkSession, folder: str, now=defaults.NOW) -> DataFrame:
    """Rows, summed events and date range of the deduplicated stored gold table."""
    root = _gold_root(spark, folder, "coverage", now)
    g = latest.gold_activity_latest(read_layer(spark, root, "gold_user_activity"))
    return g.agg(
        F.count(F.lit(1)).alias("gold_rows"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("total_events"),
        F.min("activity_date").alias("min_date"),
        F.max("activity_date").alias("max_date"),
    )


def latest_activity_rows(spark: SparkSession, folder: str, n: int = defaults.TOP_N, now=defaults.NOW) -> DataFrame:
    """The ``n`` gold rows of the most recent days (smaller user id first)."""
    from tidewater.operators.listing import most_recent
    from tidewater.plans.inputs import silver_of, users_all_of
    g = gold.gold_user_activity(silver_of(spark, folder, now), users_all_of(spark, folder, now), now)
    return most_recent(g, [F.col("activity_date").desc(), F.col("user_id").asc()], n,
                       ["activity_date", "user_id", "event_count", "last_event_timestamp", "user_full_name",
                        "user_is_active"])


def export_activity_json(spark: SparkSession, folder: str, day=defaults.DAY, target: str | None = None,
                         now=defaults.NOW) -> DataFrame:
    """Export one day of gold activity as JSON lines and read the files back."""
    from tidewater.plans.inputs import message_day, silver_of, users_all_of
    from tidewater.schemas import GOLD_ACTIVITY
    target = target or fresh_root(spark, "export")
    g = gold.gold_user_activity(events_for_day(silver_of(spark, folder, now, where=message_day(day)), day),
                                users_all_of(spark, folder, now), now)
    out = export_json(g, target)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in GOLD_ACTIVITY.fields])
