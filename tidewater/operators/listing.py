"""Listings, top-k views, point lookups and per-user timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import with_neighbour, with_sequence


def most_recent(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows of a total order; planned as a distributed top-k.

    ``orderBy(...).limit(n)`` becomes ``TakeOrderedAndProject``: each task
    keeps its own best ``n`` and only those reach the final merge.
    """
    return df.orderBy(*order).limit(n).select(*columns)


def list_rows(df: DataFrame, columns: Sequence[str], order: Sequence[Column], n: int | None = None) -> DataFrame:
    """A sorted listing, or its first ``n`` rows; always the same order."""
    out = df.select(*columns).orderBy(*order)
    return out.limit(n) if n is not None else out


def product_event_lookup(silver: DataFrame, product: str) -> DataFrame:
    """All silver rows of one product, newest first.

    The equality filter on ``product_id`` reaches the Parquet scan, where
    row-group statistics and bloom filters of a laid-out table skip files.
    """
    return (silver.where(F.col("product_id") == F.lit(product))
            .select("_kafka_partition", "_kafka_offset", "event_id", "user_id", "event_type",
                    "event_timestamp", "event_date", "order_id")
            .orderBy(F.col("event_timestamp").desc(), "_kafka_partition", "_kafka_offset"))


def user_event_timeline(silver: DataFrame, user_id: int) -> DataFrame:
    """One user's complete history in time order, numbered, with gaps in ms.

    The busiest account can hold a large share of all events, so rows are
    numbered over a range-partitioned sort rather than in a single window
    task, and the previous row is found by joining on the sequence number.
    """
    rows = silver.where(F.col("user_id") == F.lit(user_id)).select(
        "_kafka_partition", "_kafka_offset", "event_id", "event_type", "event_timestamp", "page", "product_id")
    numbered = with_sequence(rows, ["event_timestamp", "_kafka_partition", "_kafka_offset"], "seq")
    paired = with_neighbour(numbered, "seq", ["event_timestamp"], -1, "_prev_")
    gap = F.unix_millis("event_timestamp") - F.unix_millis("_prev_event_timestamp")
    return paired.select(
        F.col("seq").cast("bigint").alias("seq"), "_kafka_partition", "_kafka_offset", "event_id", "event_type",
        "event_timestamp", "page", "product_id", gap.alias("gap_ms"),
    ).orderBy("seq")
