"""Ingest jobs: change messages into stored bronze and silver layers.

The same per-batch functions run for a whole table in batch mode and for
every micro-batch of a stream (see :mod:`tidewater.streaming`). Bronze is
written first and silver is derived from what was stored, so nothing is kept
on the executors in between.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.bronze import bronze_events, bronze_users
from tidewater.operators.silver import silver_events, user_versions
from tidewater.plans import defaults
from tidewater.plans.inputs import event_messages, user_messages
from tidewater.session import fresh_root, reading_at_most
from tidewater.tables.batches import load_name, store_new_records
from tidewater.tables.store import read_batch, read_layer, write_layer

# Stored bronze files that one task sorts into silver in memory.
SORTED_BYTES = 16 * 1024 * 1024


def store_users(bronze: DataFrame, root: str, name: str) -> None:
    """Write bronze user changes and the silver versions derived from them."""
    write_layer(bronze, root, "bronze_users", name)
    stored = read_batch(bronze.sparkSession, root, "bronze_users", name)
    write_layer(user_versions(stored), root, "silver_users", name)


def store_events(bronze: DataFrame, root: str, name: str, position: Sequence[str] = ()) -> None:
    """Write bronze event changes and the silver events derived from them.

    With ``position``, one of the changes that are equal in these columns is
    kept; they have to be copies.

    Both tables are partitioned by the event's day, so the stored bronze files
    are already grouped for silver, which needs no shuffle of its own.
    """
    write_layer(bronze, root, "bronze_events", name, position=position)
    stored = read_batch(bronze.sparkSession, root, "bronze_events", name)
    with reading_at_most(bronze.sparkSession, SORTED_BYTES):
        write_layer(silver_events(stored), root, "silver_events", name, rebalance=False)


def write_user_batch(messages: DataFrame, root: str, batch: int | str, now=None) -> None:
    """Store the flat user messages that no earlier batch has stored."""
    store_new_records(messages, root, "users", batch,
                      lambda new, name: store_users(bronze_users(new, now), root, name))


def write_event_batch(messages: DataFrame, root: str, batch: int | str, now=None,
                      then: Callable[[str], None] | None = None) -> None:
    """Store the flat event messages that no earlier batch has stored.

    ``then`` gets the batch's stored name and runs before the batch counts as
    finished, so it is repeated with the batch after a failure.
    """
    def write(new: DataFrame, name: str) -> None:
        store_events(bronze_events(new, now, dedup=False), root, name, ("_kafka_partition", "_kafka_offset"))
        if then:
            then(name)

    store_new_records(messages, root, "events", batch, write)


def build_layers(spark: SparkSession, folder: str, root: str, now=defaults.NOW,
                 users: bool = True, events: bool = True) -> str:
    """Load a data folder's flat message tables into ``root``; a repeated load adds only what is new."""
    if users:
        write_user_batch(user_messages(spark, folder), root, load_name(spark, root, "users", folder), now)
    if events:
        write_event_batch(event_messages(spark, folder), root, load_name(spark, root, "events", folder), now)
    return root


def ingest_user_changes(spark: SparkSession, folder: str, now=defaults.NOW, root: str | None = None) -> DataFrame:
    """Load flat user messages into bronze and silver; return silver user versions."""
    root = root or fresh_root(spark, "ingest-users")
    build_layers(spark, folder, root, now, events=False)
    return read_layer(spark, root, "silver_users")


def ingest_event_changes(spark: SparkSession, folder: str, now=defaults.NOW, root: str | None = None) -> DataFrame:
    """Load flat event messages into bronze and silver; return silver events."""
    root = root or fresh_root(spark, "ingest-events")
    build_layers(spark, folder, root, now, users=False)
    return read_layer(spark, root, "silver_events")
