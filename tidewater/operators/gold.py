"""Gold aggregates: daily user activity, daily metrics and user lifetime.

Aggregation always happens before the join with user state: events collapse
to one row per (day, user) with map-side partial aggregation, so a hot user
is pre-aggregated in every task, and only then meets the user table. The
join is a plain equi-join; adaptive execution turns it into a broadcast only
when the measured user side is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import clock_column, to_millis
from tidewater.schemas import GOLD_ACTIVITY_COLUMNS, GOLD_COUNTED_TYPES

def event_type_counts(types: Sequence[str] = GOLD_COUNTED_TYPES, column: str = "event_type") -> list[Column]:
    """One exact, case-sensitive counter per listed type; other types count nowhere."""
    return [F.count_if(F.col(column) == t).alias(f"{t}_count") for t in types]


def user_context(users: DataFrame) -> DataFrame:
    """Name, email and active flag per user from a latest-state table."""
    return users.select(
        "user_id",
        F.col("full_name").alias("user_full_name"),
        F.col("email").alias("user_email"),
        F.when(F.col("is_deleted") == 1, 0).otherwise(1).alias("user_is_active"),
    )


def with_user_context(df: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join user context; unknown users get '', '' and active = 1."""
    joined = df.join(user_context(users), "user_id", "left")
    return joined.select(
        *[c for c in df.columns],
        F.coalesce("user_full_name", F.lit("")).alias("user_full_name"),
        F.coalesce("user_email", F.lit("")).alias("user_email"),
        F.coalesce("user_is_active", F.lit(1)).cast("int").alias("user_is_active"),
    )


def enrich_with_users(silver: DataFrame, users: DataFrame) -> DataFrame:
    """Attach user name, email and active flag to every silver event.

    Deleted and unknown users keep their events; ``users`` holds one row per
    user (``users_all``), so no event is repeated.
    """
    return with_user_context(silver, users)


def stamp(df: DataFrame, now) -> DataFrame:
    """Add ``_computed_at`` and ``_version`` (its epoch milliseconds)."""
    computed = clock_column(now)
    return df.withColumn("_computed_at", computed).withColumn("_version", to_millis(computed))


def activity_counts(silver: DataFrame) -> DataFrame:
    """Per (event_date, user_id): event count, last event time, six type counters."""
    return silver.groupBy(F.col("event_date").alias("activity_date"), "user_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_timestamp").alias("last_event_timestamp"),
        *event_type_counts(),
    )


def gold_user_activity(silver: DataFrame, users: DataFrame, now=None) -> DataFrame:
    """Daily activity per user with the user's current attributes.

    ``users`` is the latest state per user (soft-deleted included). Every
    silver row counts, redeliveries and updates included, so ``event_count``
    sums to the silver row count.
    """
    counts = activity_counts(silver)
    return stamp(with_user_context(counts, users), now).select(*GOLD_ACTIVITY_COLUMNS)


def activity_metrics(silver: DataFrame, day) -> DataFrame:
    """For one day: each active user's total events and distinct event types."""
    day_col = F.lit(str(day)).cast("date")
    return (
        silver.where(F.col("event_date") == day_col)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("total_events"), F.count_distinct("event_type").alias("distinct_event_types"))
        .select("user_id", day_col.alias("activity_date"), "total_events", "distinct_event_types")
    )


def purchase_total() -> Column:
    """Metadata ``total`` of a purchase as an exact decimal (0 for other rows)."""
    total = F.get_json_object("metadata", "$.total").try_cast("decimal(38,10)")
    return F.when(F.col("event_type") == "purchase", F.coalesce(total, F.lit(0).cast("decimal(38,10)")))


def gold_daily_metrics(silver: DataFrame, users: DataFrame, now=None) -> DataFrame:
    """Per date with events or user creations: activity, revenue and averages.

    Revenue is summed as a decimal so it is exact to the cent; a metric with
    nothing to measure is 0.
    """
    per_day = silver.groupBy(F.col("event_date").alias("metric_date")).agg(
        F.count_distinct("user_id").alias("total_active_users"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == "page_view").alias("total_page_views"),
        F.count_if(F.col("event_type") == "purchase").alias("total_purchases"),
        F.sum(purchase_total()).alias("_revenue"),
        F.avg(F.when(F.col("event_type") == "logout", F.col("session_duration_minutes"))).alias("_avg_session"),
    )
    created = users.groupBy(F.to_date("created_at").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("new_users"))
    joined = per_day.join(created, "metric_date", "full")
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        "metric_date",
        F.coalesce("total_active_users", zero).alias("total_active_users"),
        F.coalesce("new_users", zero).alias("new_users"),
        F.coalesce("total_events", zero).alias("total_events"),
        F.coalesce("total_page_views", zero).alias("total_page_views"),
        F.coalesce("total_purchases", zero).alias("total_purchases"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.try_divide(F.col("total_events").cast("double"), F.col("total_active_users")),
                   F.lit(0.0)).alias("avg_events_per_user"),
        F.coalesce(F.col("_avg_session").cast("double"), F.lit(0.0)).alias("avg_session_duration_minutes"),
    )
    return stamp(out, now)


def gold_user_lifetime(silver: DataFrame, users: DataFrame, now=None) -> DataFrame:
    """Per user with events: first/last day, totals, revenue, active days, state."""
    per_user = silver.groupBy("user_id").agg(
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        F.count(F.lit(1)).alias("total_lifetime_events"),
        F.count_if(F.col("event_type") == "purchase").alias("total_purchases"),
        F.sum(purchase_total()).alias("_revenue"),
        F.count_distinct("event_date").alias("days_active"),
    )
    active = users.select("user_id", F.when(F.col("is_deleted") == 1, 0).otherwise(1).alias("is_active"))
    out = per_user.join(active, "user_id", "left").select(
        "user_id", "first_seen_date", "last_seen_date", "total_lifetime_events", "total_purchases",
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
        "days_active",
        F.coalesce("is_active", F.lit(1)).cast("int").alias("is_active"),
    )
    return stamp(out, now)


def activity_names_as_of_day(silver: DataFrame, versions: DataFrame, now=None) -> DataFrame:
    """Daily activity stamped with each user's state at the end of that day.

    Instead of today's attributes, each (day, user) row takes the user's
    latest version with ``source_timestamp`` at or before 23:59:59.999 of
    the day (greatest ``_version``, then offset); users without a version by
    then get '', '' and active = 1. This is an as-of join: day rows and
    versions are merged into one order per user, and each day row carries
    the greatest version seen before it, computed without sending a hot
    user's rows to a single task.
    """
    from tidewater.operators.ordered import running_max_before

    counts = activity_counts(silver)
    day_end = F.timestamp_millis(F.unix_millis(F.date_add("activity_date", 1).cast("timestamp")) - F.lit(1))
    day_rows = counts.select(
        "user_id", day_end.alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_off"),
        F.lit(None).cast("struct<v:bigint,o:bigint>").alias("_key"), "activity_date")
    version_rows = versions.select(
        "user_id", F.col("source_timestamp").alias("_at"), F.lit(0).alias("_kind"),
        F.col("_kafka_offset").alias("_off"),
        F.struct(F.col("_version").alias("v"), F.col("_kafka_offset").alias("o")).alias("_key"),
        F.lit(None).cast("date").alias("activity_date"))
    # (user, time, kind, offset) is a total order, so range partitioning can
    # split even a user whose versions share one source time.
    merged = running_max_before(day_rows.unionByName(version_rows), "user_id", ["_at", "_kind", "_off"],
                                "_key", "_best")
    chosen = merged.where(F.col("_kind") == 1).select(
        "activity_date", "user_id", F.col("_best.v").alias("_version"), F.col("_best.o").alias("_kafka_offset"))
    attrs = versions.select(
        "user_id", "_version", "_kafka_offset", F.col("full_name").alias("user_full_name"),
        F.col("email").alias("user_email"),
        F.when(F.col("is_deleted") == 1, 0).otherwise(1).alias("user_is_active"))
    stamped_users = chosen.join(attrs, ["user_id", "_version", "_kafka_offset"], "left").drop("_version", "_kafka_offset")
    out = counts.join(stamped_users, ["activity_date", "user_id"], "left").select(
        *counts.columns,
        F.coalesce("user_full_name", F.lit("")).alias("user_full_name"),
        F.coalesce("user_email", F.lit("")).alias("user_email"),
        F.coalesce("user_is_active", F.lit(1)).cast("int").alias("user_is_active"),
    )
    return stamp(out, now).select(*GOLD_ACTIVITY_COLUMNS)
