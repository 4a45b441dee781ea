"""Snapshots of source tables as change messages.

An export of a table taken at one instant becomes ``r`` (snapshot) changes
in the flat message shape, so it can be loaded ahead of the live change log
with the same bronze and silver builders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import USER_MESSAGE


def _zoned_text(users: DataFrame, column: str) -> Column:
    """A time as messages carry it; text is passed through."""
    if isinstance(users.schema[column].dataType, T.TimestampType):
        utc = F.to_utc_timestamp(column, F.current_timezone())
        return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.col(column).cast("string")


def snapshot_user_rows(users: DataFrame, at) -> DataFrame:
    """A users-table export as snapshot (``r``) user messages taken at ``at``.

    The rows carry no topic position; loaded ahead of the live change log,
    every live change (with a later source time) supersedes them. Text
    timestamps pass through the same lenient parsing as live messages.
    """
    at_ms = F.unix_millis(F.lit(str(at)).cast("timestamp"))
    out = users.select(
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("bigint").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("kafka_timestamp"),
        F.col("user_id").cast("bigint").alias("user_id"), "full_name", "email",
        *[_zoned_text(users, c).alias(c) for c in ("created_at", "updated_at")],
        F.lit("r").alias("__op"), at_ms.alias("__ts_ms"), at_ms.alias("__source_ts_ms"),
        F.lit("false").alias("__deleted"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in USER_MESSAGE.fields])
