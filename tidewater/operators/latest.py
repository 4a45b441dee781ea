"""Latest state per key over versioned tables.

A versioned table keeps many rows per key; readers take the whole row with
the highest version. ``row_number() == 1`` over a key window is planned with
a partial ``WindowGroupLimit`` before the shuffle, so every map task forwards
at most one row per key: a key holding a large share of the rows is reduced
before it reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.schemas import GOLD_ACTIVITY_COLUMNS, USER_VERSION_COLUMNS

USER_ORDER = ("_version", "_kafka_offset")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` descending."""
    order_cols = [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def users_all(versions: DataFrame) -> DataFrame:
    """Latest version of every user, soft-deleted users included.

    The greatest ``_version`` (source time in ms) wins and ties go to the
    greater offset, as all changes of one user share a topic partition. A
    stale replay therefore loses, and a later delete wins carrying the
    values it held.
    """
    return latest_by_key(versions, ["user_id"], USER_ORDER).select(*USER_VERSION_COLUMNS)


def users_current(versions: DataFrame) -> DataFrame:
    """Latest version of every live user.

    Deduplicate first and filter second: filtering deletes before picking the
    latest version would bring deleted users back with an older version.
    """
    return users_all(versions).where(F.col("is_deleted") == 0)


def user_state_as_of(versions: DataFrame, at) -> DataFrame:
    """Each user's latest version among those with ``source_timestamp <= at``."""
    at_col = F.lit(str(at)).cast("timestamp")
    return users_all(versions.where(F.col("source_timestamp") <= at_col))


def gold_activity_latest(gold: DataFrame) -> DataFrame:
    """Newest computation of every (activity_date, user_id) in stored gold."""
    return latest_by_key(gold, ["activity_date", "user_id"], ["_version"]).select(*GOLD_ACTIVITY_COLUMNS)


def events_latest_per_id(silver: DataFrame) -> DataFrame:
    """Newest version of each event: greatest cdc_timestamp, then greatest offset."""
    return latest_by_key(silver, ["event_id"], ["cdc_timestamp", "_kafka_offset"]).select(*silver.columns)


def latest_attributes(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                      order: Sequence[str]) -> DataFrame:
    """Per key, ``columns`` taken together from the row that is greatest by ``order``.

    ``max_by`` over a struct keeps all values from one row (never a mix of
    rows) and is an aggregate, so it combines partially in every map task
    before the shuffle.
    """
    values = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(values, rank).alias("_picked"))
    return picked.select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in columns])
