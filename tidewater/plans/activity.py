"""Gold activity jobs over a folder of change-message tables.

Each function takes ``(spark, folder)`` plus optional parameters and returns
a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import gold
from tidewater.plans import defaults
from tidewater.plans.inputs import silver_of, users_all_of
from tidewater.session import fresh_root
from tidewater.tables.store import read_layer, replace_rows, write_layer


def gold_user_activity(spark: SparkSession, folder: str, now=defaults.NOW) -> DataFrame:
    """Per user and day: event count, last event, type counters, current user attributes."""
    return gold.gold_user_activity(silver_of(spark, folder, now), users_all_of(spark, folder, now), now)


def build_daily_metrics(spark: SparkSession, folder: str, now=defaults.NOW, root: str | None = None) -> DataFrame:
    """Per day: active and new users, events, page views, purchases, revenue and averages.

    The rows replace the dates they cover in ``gold_daily_metrics`` (a table
    of one row per day, stored unpartitioned) and are read back.
    """
    root = root or fresh_root(spark, "daily-metrics")
    rows = gold.gold_daily_metrics(silver_of(spark, folder, now), users_all_of(spark, folder, now), now)
    replace_rows(rows, root, "gold_daily_metrics", ["metric_date"])
    return read_layer(spark, root, "gold_daily_metrics")


def build_user_lifetime(spark: SparkSession, folder: str, now=defaults.NOW, root: str | None = None) -> DataFrame:
    """Per user: first and last day, lifetime totals, active days and current state.

    The rows replace the whole ``gold_user_lifetime`` table and are read back.
    """
    root = root or fresh_root(spark, "user-lifetime")
    rows = gold.gold_user_lifetime(silver_of(spark, folder, now), users_all_of(spark, folder, now), now)
    write_layer(rows, root, "gold_user_lifetime")
    return read_layer(spark, root, "gold_user_lifetime")


def activity_metrics_day(spark: SparkSession, folder: str, day=defaults.DAY) -> DataFrame:
    """For one day, each active user's total events and distinct event types."""
    from tidewater.plans.inputs import message_day
    return gold.activity_metrics(silver_of(spark, folder, where=message_day(day)), day)


def enrich_events_with_users(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver event with its user's name, email and active flag."""
    enriched = gold.enrich_with_users(silver_of(spark, folder), users_all_of(spark, folder))
    return enriched.select(
        "_kafka_partition", "_kafka_offset", "event_id", "user_id", "event_type",
        "event_timestamp", "event_date", "user_full_name", "user_email", "user_is_active",
    )


def activity_names_as_of_day(spark: SparkSession, folder: str, now=defaults.NOW) -> DataFrame:
    """Daily activity with each user's name, email and active flag as of that day."""
    from tidewater.plans.inputs import versions_of
    return gold.activity_names_as_of_day(silver_of(spark, folder, now), versions_of(spark, folder, now), now)
