"""Silver layer: user versions and the append-only event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import SILVER_EVENT_COLUMNS, SILVER_EVENT_FIELDS, USER_VERSION_COLUMNS

_FIELDS_SCHEMA = ", ".join(f"{k} string" for k in SILVER_EVENT_FIELDS)


def user_versions(bronze: DataFrame) -> DataFrame:
    """Silver user versions: every bronze change, renamed for the versioned table.

    Delete rows keep the attributes they carried; readers pick the latest
    version per user (see :mod:`tidewater.operators.latest`).
    """
    return bronze.select(
        "user_id", "full_name", "email", "created_at", "updated_at", "is_deleted",
        F.col("cdc_operation").alias("last_cdc_operation"),
        F.col("cdc_timestamp").alias("last_cdc_timestamp"),
        "source_timestamp", "_version",
        F.col("_ingested_at").alias("_updated_at"),
        "_kafka_partition", "_kafka_offset",
    ).select(*USER_VERSION_COLUMNS)


def silver_events(bronze: DataFrame) -> DataFrame:
    """Delivered, non-deleted event changes with common fields lifted out.

    Updates and redeliveries stay as extra rows and a delete does not retract
    earlier rows; callers wanting one row per event use ``events_latest_per_id``.
    The metadata JSON is parsed once for all six lifted fields.
    """
    fields = F.from_json("metadata", _FIELDS_SCHEMA)
    return (
        bronze.where(F.col("is_deleted") == 0)
        .withColumn("_fields", fields)
        .select(
            "event_id", "user_id", "event_type", "event_timestamp",
            F.to_date("event_timestamp").alias("event_date"),
            "metadata",
            *[F.coalesce(F.col(f"_fields.{k}"), F.lit("")).alias(k) for k in SILVER_EVENT_FIELDS],
            "cdc_operation", "cdc_timestamp", "_ingested_at",
            "session_duration_minutes", "first_visit", "_kafka_partition", "_kafka_offset",
        )
        .select(*SILVER_EVENT_COLUMNS)
    )


def events_for_day(silver: DataFrame, day: dt.date | str) -> DataFrame:
    """One UTC calendar day of silver events, filtered on the stored date column.

    Filtering ``event_date`` (the partition column of stored silver) lets the
    scan prune every other day's files.
    """
    return silver.where(F.col("event_date") == F.lit(str(day)).cast("date"))


def events_between(silver: DataFrame, start, end) -> DataFrame:
    """Silver events of an inclusive range of UTC days."""
    return silver.where(
        F.col("event_date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    )
