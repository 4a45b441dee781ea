"""Build the derived inputs of the read-only jobs from a folder of tables.

A data folder holds the consumer's message tables (``user_messages``,
``event_messages``, ``raw_messages``, ``event_documents``) as Parquet. The
read-only jobs derive user versions and silver events inside one plan, so
Catalyst prunes columns and pushes filters all the way to the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.bronze import bronze_events, bronze_users
from tidewater.operators.latest import users_all
from tidewater.operators.silver import silver_events, user_versions
from tidewater.plans import defaults
from tidewater.session import prepare
from tidewater.sources.messages import (
    read_event_documents,
    read_event_messages,
    read_raw_messages,
    read_user_messages,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def user_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_user_messages(spark, table_path(folder, "user_messages"))


def event_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_messages(spark, table_path(folder, "event_messages"))


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_messages(spark, table_path(folder, "raw_messages"))


def event_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_event_documents(spark, table_path(folder, "event_documents"))


def user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export of the source's users table."""
    return prepare(spark).read.parquet(table_path(folder, "user_rows"))


def bronze_users_of(spark: SparkSession, folder: str, now=defaults.NOW, dedup: bool = True) -> DataFrame:
    return bronze_users(user_messages(spark, folder), now, dedup)


def bronze_events_of(spark: SparkSession, folder: str, now=defaults.NOW, dedup: bool = True,
                     where: Column | None = None) -> DataFrame:
    """Bronze events; ``where`` filters the raw messages first.

    Copies of a message share every column, so a filter on message columns
    may run before the position deduplication; it then reaches the Parquet
    scan and shrinks the deduplication shuffle to the matching rows.
    """
    messages = event_messages(spark, folder)
    if where is not None:
        messages = messages.where(where)
    return bronze_events(messages, now, dedup)


def versions_of(spark: SparkSession, folder: str, now=defaults.NOW, dedup: bool = True) -> DataFrame:
    """User versions: one typed row per distinct user message position.

    ``dedup=False`` keeps identical re-reads; only callers that pick one row
    per key afterwards (where copies tie on the whole order) may use it.
    """
    return user_versions(bronze_users_of(spark, folder, now, dedup))


def silver_of(spark: SparkSession, folder: str, now=defaults.NOW, dedup: bool = True,
              where: Column | None = None) -> DataFrame:
    """Silver events: delivered, non-deleted event changes."""
    return silver_events(bronze_events_of(spark, folder, now, dedup, where))


def message_day(day) -> Column:
    """Messages whose event falls on a UTC day, as a range on raw milliseconds.

    Events without a time are stored under 1970-01-01, so that day also
    takes null times.
    """
    d = dt.date.fromisoformat(str(day))
    start = int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    in_day = F.col("event_timestamp").between(start, start + 86_400_000 - 1)
    return (in_day | F.col("event_timestamp").isNull()) if d == dt.date(1970, 1, 1) else in_day


def users_all_of(spark: SparkSession, folder: str, now=defaults.NOW) -> DataFrame:
    """Latest state per user.

    Copies of one message share their position and every column, so they
    tie on (version, offset) and either one is the same row: the separate
    position deduplication (a full shuffle of the messages) is skipped.
    """
    return users_all(versions_of(spark, folder, now, dedup=False))
