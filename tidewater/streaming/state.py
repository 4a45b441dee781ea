"""Continuously maintained tables: current users and daily activity.

The current users are a log of changes: a micro-batch adds one row for each
user it changes, delete markers included, and readers take the latest version
per user. What a batch writes depends on the batch alone, not on how many users
are stored (see :mod:`tidewater.tables.changelog`). An older change can never
replace a newer stored version and a delete marker keeps a user deleted.

Daily activity is kept as additive counts per day, user and batch, which are
summed when the table is read. User attributes are joined then too, so a user
change shows on every row of that user at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.bronze import bronze_users
from tidewater.operators.gold import activity_counts, stamp, with_user_context
from tidewater.operators.latest import USER_ORDER, users_all
from tidewater.operators.silver import user_versions
from tidewater.plans.ingest import write_event_batch
from tidewater.schemas import GOLD_ACTIVITY_COLUMNS, GOLD_COUNTED_TYPES, USER_VERSION_COLUMNS
from tidewater.streaming.ingest import BatchFn
from tidewater.tables.batches import stream_name
from tidewater.tables.changelog import FOLD_AT, append_changes, read_latest
from tidewater.tables.store import layer_schema, read_batch, read_layer, write_layer

STATE_TABLE = "current_users_changes"


def upsert_users(batch_versions: DataFrame, root: str, fold_at: int = FOLD_AT) -> None:
    """Add one batch of user versions to the current users."""
    append_changes(batch_versions.select(*USER_VERSION_COLUMNS), f"{root}/{STATE_TABLE}", ["user_id"], USER_ORDER, fold_at)


def current_users_writer(root: str, now=None, fold_at: int = FOLD_AT) -> BatchFn:
    """``foreachBatch`` function applying user changes to the current users."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_users(user_versions(bronze_users(batch, now)), root, fold_at)
    return write


def read_current_users(spark: SparkSession, root: str) -> DataFrame:
    """Live users of the maintained state (delete markers filtered out)."""
    stored = read_latest(spark, f"{root}/{STATE_TABLE}", ["user_id"], USER_ORDER, layer_schema("silver_users"))
    return stored.select(*USER_VERSION_COLUMNS).where(F.col("is_deleted") == 0)


def activity_event_writer(root: str, now=None) -> BatchFn:
    """``foreachBatch`` function: store events and their activity counts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def count(name: str) -> None:
            counts = activity_counts(read_batch(spark, root, "silver_events", name))
            write_layer(stamp(counts, now), root, "gold_activity_counts", name)

        write_event_batch(batch, root, stream_name(spark, batch_id), now, then=count)
    return write


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    """Maintained daily activity with the users' current attributes."""
    counts = read_layer(spark, root, "gold_activity_counts").groupBy("activity_date", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("event_count", *[f"{t}_count" for t in GOLD_COUNTED_TYPES])],
        *[F.max(c).alias(c) for c in ("last_event_timestamp", "_computed_at", "_version")])
    users = users_all(read_layer(spark, root, "silver_users"))
    return with_user_context(counts, users).select(*GOLD_ACTIVITY_COLUMNS)
