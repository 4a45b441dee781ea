"""Bronze layer: one typed row per delivered change message.

Both builders are pure ``DataFrame -> DataFrame`` projections, shared by the
batch jobs and by each streaming micro-batch. Rows without a user are broken
messages and are dropped before any projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import (
    clock_column,
    deleted_flag,
    event_id_or_fallback,
    lenient_timestamp,
    metadata_json,
    millis_to_timestamp,
    operation_name,
    to_millis,
)
from tidewater.schemas import BRONZE_EVENT_COLUMNS, BRONZE_USER_COLUMNS, METADATA_KEYS

POSITION = ["kafka_partition", "kafka_offset"]


def distinct_positions(messages: DataFrame, keys=POSITION) -> DataFrame:
    """One row per topic position: identical re-reads of a record count once.

    A redelivery at a later offset is a separate message and is kept. Rows
    at one position are copies, so any of them may stay; ``row_number`` is
    trimmed to one row per position in every map task before the shuffle,
    which is cheaper than ``dropDuplicates`` (an aggregate of ``first()``
    over every wide column).
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(k) for k in keys])
    return messages.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def bronze_users(messages: DataFrame, now=None, dedup: bool = True) -> DataFrame:
    """Typed user changes, one per distinct topic position with a user.

    ``_version`` is the source commit time in epoch milliseconds (falling
    back to the capture time), so a replayed old change never beats a newer
    one; ties are broken later by the Kafka offset.
    """
    source_ts = millis_to_timestamp(F.coalesce(F.col("__source_ts_ms"), F.col("__ts_ms")))
    kept = messages.where(F.col("user_id").isNotNull())
    kept = distinct_positions(kept) if dedup else kept
    projected = (
        kept.select(
            F.col("user_id").cast("bigint").alias("user_id"),
            F.coalesce("full_name", F.lit("")).alias("full_name"),
            F.coalesce("email", F.lit("")).alias("email"),
            lenient_timestamp(F.col("created_at")).alias("created_at"),
            lenient_timestamp(F.col("updated_at")).alias("updated_at"),
            operation_name(F.col("__op")).alias("cdc_operation"),
            millis_to_timestamp(F.col("__ts_ms")).alias("cdc_timestamp"),
            source_ts.alias("source_timestamp"),
            deleted_flag(F.col("__deleted"), F.col("__op")).alias("is_deleted"),
            clock_column(now).alias("_ingested_at"),
            F.col("kafka_partition").alias("_kafka_partition"),
            F.col("kafka_offset").alias("_kafka_offset"),
        )
        .withColumn("_version", to_millis(F.col("source_timestamp")))
    )
    return projected.select(*BRONZE_USER_COLUMNS)


def metadata_columns(df: DataFrame) -> dict[str, Column]:
    return {k: F.col(f"metadata_{k}") for k in METADATA_KEYS}


def bronze_events(messages: DataFrame, now=None, dedup: bool = True) -> DataFrame:
    """Typed event changes with metadata packed as a 17-key JSON object.

    One row per distinct topic position with a user; copies at one position
    share every column, so dropping rows without a user first is safe.

    Deletes stay in bronze (flagged); silver filters them. Session length
    and first-visit flags are kept as their own nullable columns.
    """
    cdc_ts = millis_to_timestamp(F.col("__ts_ms"))
    kept = messages.where(F.col("user_id").isNotNull())
    kept = distinct_positions(kept) if dedup else kept
    return (
        kept.select(
            event_id_or_fallback(F.col("event_id"), F.col("_id"), F.col("kafka_partition"),
                                 F.col("kafka_offset")).alias("event_id"),
            F.col("user_id").cast("bigint").alias("user_id"),
            F.coalesce("event_type", F.lit("unknown")).alias("event_type"),
            millis_to_timestamp(F.col("event_timestamp"), default_epoch=True).alias("event_timestamp"),
            metadata_json(metadata_columns(kept)).alias("metadata"),
            operation_name(F.col("__op")).alias("cdc_operation"),
            cdc_ts.alias("cdc_timestamp"),
            deleted_flag(F.col("__deleted"), F.col("__op")).alias("is_deleted"),
            clock_column(now).alias("_ingested_at"),
            to_millis(cdc_ts).alias("_version"),
            F.col("metadata_session_duration_minutes").cast("int").alias("session_duration_minutes"),
            F.col("metadata_first_visit").cast("int").alias("first_visit"),
            F.col("kafka_partition").alias("_kafka_partition"),
            F.col("kafka_offset").alias("_kafka_offset"),
        )
        .select(*BRONZE_EVENT_COLUMNS)
    )
