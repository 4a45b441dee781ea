"""Monitoring aggregates over silver events and bronze changes.

All of these are single ``groupBy`` aggregations: partial aggregation runs
in every map task before the shuffle, so hot users and hot days are reduced
locally. Distinct counts are exact unless the function says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.timeparse import epoch

# Relative standard deviation of the distinct-count sketch. 1% keeps the
# estimate within 5% of the exact count with probability far above 0.99.
APPROX_DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def event_summary(silver: DataFrame) -> DataFrame:
    """Total events, exact distinct users and exact distinct event types."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("event_type").alias("event_types"),
    )


def approx_event_summary(silver: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Total events with sketch-estimated distinct users and event types."""
    agg = silver.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.approx_count_distinct("user_id", rsd).alias("_users"),
        F.approx_count_distinct("event_type", rsd).alias("_types"),
    )
    return agg.select(
        "total_events",
        F.least("_users", "total_events").alias("unique_users"),
        F.least("_types", "total_events").alias("event_types"),
    )


def daily_event_type_counts(silver: DataFrame) -> DataFrame:
    """Events and distinct users per day and exact event type."""
    return silver.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def daily_distinct_users(silver: DataFrame) -> DataFrame:
    """Exact distinct active users and events per event day."""
    return silver.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))


def approx_daily_distinct_users(silver: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Sketch-estimated distinct active users per day; events stay exact."""
    agg = silver.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("_users"), F.count(F.lit(1)).alias("events"))
    return agg.select("event_date", F.least("_users", "events").alias("active_users"), "events")


def _with_delay(silver: DataFrame) -> DataFrame:
    """Rows with a real event time, with capture delay in milliseconds."""
    return (silver.where(F.col("event_timestamp") != epoch())
            .withColumn("delay_ms", F.unix_millis("cdc_timestamp") - F.unix_millis("event_timestamp")))


def capture_delay_by_day(silver: DataFrame, late_after_ms: int = 3_600_000) -> DataFrame:
    """Per event day: events, late events, worst delay and next-day arrivals."""
    return _with_delay(silver).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay_ms") > late_after_ms).alias("late_events"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count_if(F.to_date("cdc_timestamp") > F.col("event_date")).alias("next_day_arrivals"),
    )


def approx_capture_delay_quantiles(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per event day: sketch-estimated median, p95 and p99 capture delay.

    ``percentile_approx`` returns observed values whose rank error is at
    most n / accuracy, merged map-side like any other aggregate.
    """
    agg = _with_delay(silver).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "event_date", "events",
        F.col("_q")[0].alias("p50_delay_ms"), F.col("_q")[1].alias("p95_delay_ms"),
        F.col("_q")[2].alias("p99_delay_ms"),
    )


def duplicate_event_deliveries(silver: DataFrame) -> DataFrame:
    """Event ids stored more than once: copies, distinct versions, redeliveries."""
    agg = silver.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("cdc_timestamp").alias("versions"),
        F.min("_kafka_offset").alias("first_position"),
        F.max("_kafka_offset").alias("last_position"),
    )
    return agg.where(F.col("copies") > 1).select(
        "event_id", "copies", "versions", (F.col("copies") - F.col("versions")).alias("redeliveries"),
        "first_position", "last_position",
    )


def late_arriving_days(silver: DataFrame, run_delay: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Event days whose scheduled run (next day plus ``run_delay``) missed events."""
    seconds = int(run_delay.total_seconds())
    cutoff = F.timestamp_seconds(
        F.unix_seconds(F.date_add("event_date", 1).cast("timestamp")) + F.lit(seconds))
    late = silver.where(F.col("cdc_timestamp") >= cutoff)
    return late.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.count_distinct("user_id").alias("late_users"),
        F.max("cdc_timestamp").alias("last_arrival"),
    )


def orphan_user_events(silver: DataFrame, users: DataFrame) -> DataFrame:
    """Per day and user: events whose user has no row in the user state.

    Events are aggregated per (day, user) first, so a hot account is
    reduced map-side, and only then does a left anti-join keep the users
    without a state row; deleted users are known, not orphans.
    """
    per_user_day = silver.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    return per_user_day.join(users.select("user_id"), "user_id", "left_anti").select(
        "event_date", "user_id", "events", "first_event", "last_event")


def change_operation_counts(bronze_users: DataFrame, bronze_events: DataFrame) -> DataFrame:
    """Captured changes per source, capture day and operation."""
    def per(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy(
            F.lit(source).alias("source"), F.to_date("cdc_timestamp").alias("change_date"), "cdc_operation"
        ).agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("is_deleted") == 1).alias("deleted"))
    return per(bronze_users, "users").unionByName(per(bronze_events, "events"))


def topic_partition_coverage(raw: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, gaps, repeats, tombstones."""
    per_offset = raw.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("msg_value").isNull().cast("int")).alias("_tomb"),
        F.max("kafka_timestamp").alias("_ts"),
    )
    agg = per_offset.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_rows") - 1).alias("repeated"),
        F.sum("_tomb").alias("tombstones"),
        F.max("_ts").alias("last_timestamp"),
    )
    return agg.select(
        "topic", "kafka_partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        F.col("repeated").cast("bigint").alias("repeated"),
        F.col("tombstones").cast("bigint").alias("tombstones"),
        "last_timestamp",
    )


# Event types counted per product, in output order.
PRODUCT_INTEREST_TYPES = ("page_view", "click", "add_to_cart", "purchase")


def product_daily_interest(silver: DataFrame) -> DataFrame:
    """Per product and day: events, distinct users and counts of four event types.

    Only rows with a product id take part; types are compared exactly.
    """
    rows = silver.where(F.col("product_id") != "")
    return rows.groupBy("event_date", "product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        *[F.count_if(F.col("event_type") == t).alias(f"{t}_count") for t in PRODUCT_INTEREST_TYPES],
    )


def distinct_counts(df: DataFrame, keys, columns, approx: bool = False,
                    rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Distinct values of each column per key: exact, or sketch-estimated on request."""
    count = (lambda c: F.approx_count_distinct(c, rsd)) if approx else F.count_distinct
    return df.groupBy(*keys).agg(*[count(c).alias(f"distinct_{c}") for c in columns])
