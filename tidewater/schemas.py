"""Declared schemas and fixed vocabularies.

Messages carry no schema of their own, so the consumer's column list is the
rule: unknown fields are ignored and missing ones read as null. Every
reader in this package applies one of these schemas instead of inferring.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event types the source collection accepts, in the order its validator lists them.
EVENT_TYPES = (
    "page_view", "click", "purchase", "add_to_cart", "remove_from_cart",
    "search", "login", "logout", "signup",
)

# Event types that get their own counter column in gold user activity.
GOLD_COUNTED_TYPES = ("page_view", "click", "purchase", "search", "add_to_cart", "login")

# Metadata keys packed into the bronze/silver ``metadata`` JSON, in stored order.
METADATA_KEYS = (
    "device", "os", "browser", "page", "category", "query", "results_count",
    "element", "product_id", "quantity", "price", "order_id", "total", "items",
    "payment_method", "referrer", "campaign",
)

# Metadata keys that are numeric; a missing one is packed as '0', not ''.
METADATA_INT_KEYS = ("results_count", "quantity", "items")
METADATA_DOUBLE_KEYS = ("price", "total")

# Metadata carried as their own nullable columns instead of inside the JSON.
METADATA_EXTRA_INT_KEYS = ("session_duration_minutes", "first_visit")

# Fields lifted out of the metadata JSON into silver event columns.
SILVER_EVENT_FIELDS = ("device", "os", "browser", "page", "product_id", "order_id")

ALL_METADATA_KEYS = METADATA_KEYS + METADATA_EXTRA_INT_KEYS


def metadata_type(key: str) -> T.DataType:
    if key in METADATA_INT_KEYS or key in METADATA_EXTRA_INT_KEYS:
        return T.IntegerType()
    if key in METADATA_DOUBLE_KEYS:
        return T.DoubleType()
    return T.StringType()


KAFKA_FIELDS = [
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
]

USER_MESSAGE = T.StructType(KAFKA_FIELDS + [
    T.StructField("user_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("__op", T.StringType()),
    T.StructField("__ts_ms", T.LongType()),
    T.StructField("__source_ts_ms", T.LongType()),
    T.StructField("__deleted", T.StringType()),
])

EVENT_MESSAGE = T.StructType(
    KAFKA_FIELDS
    + [
        T.StructField("_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
    ]
    + [T.StructField(f"metadata_{k}", metadata_type(k)) for k in ALL_METADATA_KEYS]
    + [
        T.StructField("__op", T.StringType()),
        T.StructField("__ts_ms", T.LongType()),
        T.StructField("__deleted", T.StringType()),
    ]
)

RAW_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    *KAFKA_FIELDS,
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

EVENT_DOCUMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("doc", T.StringType()),
])

# Topic names of the two data sources in the raw capture.
USERS_TOPIC = "shopdb.public.users"
EVENTS_TOPIC = "shopdocs.commerce.events"

# Column order of the stored layers.
USER_VERSION_COLUMNS = (
    "user_id", "full_name", "email", "created_at", "updated_at", "is_deleted",
    "last_cdc_operation", "last_cdc_timestamp", "source_timestamp", "_version",
    "_updated_at", "_kafka_partition", "_kafka_offset",
)

BRONZE_USER_COLUMNS = (
    "user_id", "full_name", "email", "created_at", "updated_at", "cdc_operation",
    "cdc_timestamp", "source_timestamp", "is_deleted", "_ingested_at",
    "_kafka_partition", "_kafka_offset", "_version",
)

SILVER_EVENT_COLUMNS = (
    "event_id", "user_id", "event_type", "event_timestamp", "event_date", "metadata",
    "device", "os", "browser", "page", "product_id", "order_id", "cdc_operation",
    "cdc_timestamp", "_ingested_at", "session_duration_minutes", "first_visit",
    "_kafka_partition", "_kafka_offset",
)

BRONZE_EVENT_COLUMNS = (
    "event_id", "user_id", "event_type", "event_timestamp", "metadata", "cdc_operation",
    "cdc_timestamp", "is_deleted", "_ingested_at", "_version", "session_duration_minutes",
    "first_visit", "_kafka_partition", "_kafka_offset",
)

GOLD_ACTIVITY_COLUMNS = (
    "activity_date", "user_id", "event_count", "last_event_timestamp", "page_view_count",
    "click_count", "purchase_count", "search_count", "add_to_cart_count", "login_count",
    "user_full_name", "user_email", "user_is_active", "_computed_at", "_version",
)

GOLD_ACTIVITY = T.StructType([
    T.StructField("activity_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("last_event_timestamp", T.TimestampType()),
    *[T.StructField(f"{t}_count", T.LongType()) for t in GOLD_COUNTED_TYPES],
    T.StructField("user_full_name", T.StringType()),
    T.StructField("user_email", T.StringType()),
    T.StructField("user_is_active", T.IntegerType()),
    T.StructField("_computed_at", T.TimestampType()),
    T.StructField("_version", T.LongType()),
])
