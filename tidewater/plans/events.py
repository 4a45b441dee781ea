"""Event-log jobs over a folder of change-message tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.cdc import deleted_flag, event_id_or_fallback
from tidewater.operators import behaviour, latest, listing, monitoring, quality
from tidewater.operators.bronze import bronze_events
from tidewater.operators.silver import silver_events
from tidewater.plans import defaults
from tidewater.plans.inputs import bronze_events_of, bronze_users_of, event_messages, raw_messages, silver_of, users_all_of


def events_latest_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every event id (copies tie, so no separate deduplication).

    The messages are ranked as they arrive, and only the winners become silver
    rows with packed metadata.
    """
    event_id = event_id_or_fallback(*[F.col(c) for c in ("event_id", "_id", "kafka_partition", "kafka_offset")])
    delivered = event_messages(spark, folder).where(
        F.col("user_id").isNotNull() & (deleted_flag(F.col("__deleted"), F.col("__op")) == 0))
    newest = latest.latest_by_key(delivered.withColumn("_event", event_id), ["_event"], ["__ts_ms", "kafka_offset"])
    return silver_events(bronze_events(newest, defaults.NOW, dedup=False))


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total silver events, exact distinct users and event types."""
    return monitoring.event_summary(silver_of(spark, folder))


def approx_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total silver events with estimated distinct users and event types."""
    return monitoring.approx_event_summary(silver_of(spark, folder))


def daily_event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per day and event type."""
    return monitoring.daily_event_type_counts(silver_of(spark, folder))


def daily_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct active users and events per day."""
    return monitoring.daily_distinct_users(silver_of(spark, folder))


def approx_daily_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per day."""
    return monitoring.approx_daily_distinct_users(silver_of(spark, folder))


def capture_delay_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: capture delays and arrivals late enough to need a rerun."""
    return monitoring.capture_delay_by_day(silver_of(spark, folder))


def approx_capture_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: estimated p50, p95 and p99 capture delay."""
    return monitoring.approx_capture_delay_quantiles(silver_of(spark, folder))


def duplicate_event_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids stored more than once, split into redeliveries and versions."""
    return monitoring.duplicate_event_deliveries(silver_of(spark, folder))


def late_arriving_days(spark: SparkSession, folder: str, run_delay_hours: int = defaults.RUN_DELAY_HOURS) -> DataFrame:
    """Event days whose scheduled run missed later-captured events."""
    return monitoring.late_arriving_days(silver_of(spark, folder), dt.timedelta(hours=run_delay_hours))


def orphan_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of users unknown to the user change log, per day and user."""
    return monitoring.orphan_user_events(silver_of(spark, folder), users_all_of(spark, folder))


def check_event_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate ids, missing users, unknown types and missing times."""
    return quality.check_event_constraints(silver_of(spark, folder))


def most_recent_events(spark: SparkSession, folder: str, n: int = defaults.TOP_N) -> DataFrame:
    """The ``n`` newest silver events by event time."""
    order = [F.col("event_timestamp").desc(), F.col("_kafka_partition").desc(), F.col("_kafka_offset").desc()]
    return listing.most_recent(silver_of(spark, folder), order, n, [
        "_kafka_partition", "_kafka_offset", "event_id", "user_id", "event_type", "event_timestamp"])


def product_event_lookup(spark: SparkSession, folder: str, product: str = defaults.PRODUCT) -> DataFrame:
    """All silver events of one product, newest first."""
    where = F.col("metadata_product_id") == F.lit(product) if product else None
    return listing.product_event_lookup(silver_of(spark, folder, where=where), product)


def user_event_timeline(spark: SparkSession, folder: str, user: int = defaults.USER) -> DataFrame:
    """One user's complete event history with gaps between events."""
    return listing.user_event_timeline(silver_of(spark, folder, where=F.col("user_id") == F.lit(user)), user)


def change_operation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Captured changes per source, day and operation."""
    return monitoring.change_operation_counts(bronze_users_of(spark, folder), bronze_events_of(spark, folder))


def bronze_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and newest time of each bronze table."""
    return quality.bronze_freshness(bronze_users_of(spark, folder), bronze_events_of(spark, folder))


def topic_partition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offsets read, gaps, repeats and tombstones."""
    return monitoring.topic_partition_coverage(raw_messages(spark, folder))


def product_daily_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and day: events, distinct users, views, clicks, carts and purchases."""
    return monitoring.product_daily_interest(silver_of(spark, folder))


def user_sessions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of every user and day, from login and logout events."""
    return behaviour.user_sessions(events_latest_per_id(spark, folder))


def funnel_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, users who viewed a page, added to the cart and purchased, in that order."""
    return behaviour.purchase_funnel(silver_of(spark, folder, dedup=False))


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each first week come back in every later week."""
    return behaviour.cohort_retention(silver_of(spark, folder, dedup=False))


def attribute_purchases_to_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, buyers and revenue per day and last campaign before the purchase."""
    return behaviour.campaign_purchases(events_latest_per_id(spark, folder))
