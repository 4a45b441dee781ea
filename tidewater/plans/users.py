"""User-state jobs over a folder of change-message tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import bronze, history, latest, listing, quality, silver
from tidewater.plans import defaults
from tidewater.plans.ingest import build_layers, store_users
from tidewater.plans.inputs import user_rows, users_all_of, versions_of
from tidewater.session import fresh_root
from tidewater.sources.snapshots import snapshot_user_rows
from tidewater.tables.batches import snapshot_name, store_batch
from tidewater.tables.store import read_layer


def users_all(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every user, soft-deleted users included."""
    return users_all_of(spark, folder)


def users_current(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every live user."""
    return latest.users_current(versions_of(spark, folder, dedup=False))


def user_state_as_of(spark: SparkSession, folder: str, at=defaults.AT) -> DataFrame:
    """Every user's state as it stood at instant ``at``."""
    return latest.user_state_as_of(versions_of(spark, folder, dedup=False), at)


def user_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity interval of every user version."""
    return history.user_version_history(versions_of(spark, folder))


def superseded_user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """User changes that arrived after a newer change of the same user."""
    return history.superseded_user_changes(versions_of(spark, folder))


def user_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Total, active and soft-deleted users."""
    return quality.user_state_summary(users_all_of(spark, folder))


def check_user_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Source constraints checked on the latest user state."""
    return quality.check_user_constraints(users_all_of(spark, folder))


def list_current_users(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Live users ordered by id, or the first ``n`` of them."""
    return listing.list_rows(latest.users_current(versions_of(spark, folder, dedup=False)),
                             ["user_id", "full_name", "email", "created_at", "last_cdc_operation"],
                             [F.col("user_id")], n)


def most_recent_user_changes(spark: SparkSession, folder: str, n: int = defaults.TOP_N) -> DataFrame:
    """The ``n`` most recently captured user changes."""
    order = [F.col("last_cdc_timestamp").desc(), F.col("_kafka_partition").desc(), F.col("_kafka_offset").desc()]
    return listing.most_recent(versions_of(spark, folder), order, n, [
        "_kafka_partition", "_kafka_offset", "user_id", "full_name", "email", "last_cdc_operation",
        "last_cdc_timestamp", "is_deleted"])


def load_user_snapshot(rows: DataFrame, root: str, at=defaults.SNAPSHOT_AT, now=defaults.NOW) -> None:
    """Store an export of the users table taken at ``at``; the export of one instant is stored once."""
    changes = bronze.bronze_users(snapshot_user_rows(rows, at), now, dedup=False)
    name = snapshot_name("users", at)
    store_batch(rows.sparkSession, root, name, lambda: store_users(changes, root, name))


def snapshot_users_as_changes(spark: SparkSession, folder: str, at=defaults.SNAPSHOT_AT, now=defaults.NOW,
                              root: str | None = None) -> DataFrame:
    """Load a users export ahead of the live log; return every user's latest state over both."""
    root = root or fresh_root(spark, "user-snapshot")
    load_user_snapshot(user_rows(spark, folder), root, at, now)
    build_layers(spark, folder, root, now, events=False)
    return latest.users_all(read_layer(spark, root, "silver_users"))


def reconcile_users_with_source(spark: SparkSession, folder: str, at=defaults.SNAPSHOT_AT) -> DataFrame:
    """Users whose rebuilt state at ``at`` is missing or differs from an export taken then."""
    source = silver.user_versions(bronze.bronze_users(snapshot_user_rows(user_rows(spark, folder), at), dedup=False))
    return quality.compare_users(source, user_state_as_of(spark, folder, at).where("is_deleted = 0"))
