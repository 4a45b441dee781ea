"""Structured Streaming ingest: change streams into bronze and silver.

Each micro-batch runs the same bronze/silver builders as the batch jobs
inside ``foreachBatch``. Results are exactly-once on top of at-least-once
delivery: Structured Streaming commits a batch only after its write, and a
batch that is delivered again is stored once (see
:mod:`tidewater.tables.batches`). Several streams, each with a checkpoint of
its own, and batch loads can write to one root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans import defaults
from tidewater.plans.ingest import write_event_batch, write_user_batch
from tidewater.plans.topics import ingest_raw_topics
from tidewater.sources.messages import read_event_messages, read_user_messages
from tidewater.tables.batches import stream_name

BatchFn = Callable[[DataFrame, int], None]


def user_batch_writer(root: str, now=None) -> BatchFn:
    """``foreachBatch`` function writing user messages to bronze and silver."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_user_batch(batch, root, stream_name(batch.sparkSession, batch_id), now)
    return write


def event_batch_writer(root: str, now=None) -> BatchFn:
    """``foreachBatch`` function writing event messages to bronze and silver."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_event_batch(batch, root, stream_name(batch.sparkSession, batch_id), now)
    return write


def start_stream(stream: DataFrame, batch_fn: BatchFn, checkpoint: str, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch of ``stream`` with a checkpoint."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_users(spark: SparkSession, source: str, root: str, checkpoint: str, now=None,
                 max_files_per_trigger: int | None = None, batch_fn: BatchFn | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Keep bronze and silver users current from a stream of flat user messages."""
    stream = read_user_messages(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return start_stream(stream, batch_fn or user_batch_writer(root, now), checkpoint, available_now)


def stream_events(spark: SparkSession, source: str, root: str, checkpoint: str, now=None,
                  max_files_per_trigger: int | None = None, batch_fn: BatchFn | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Move every block of flat event messages to bronze and on to silver."""
    stream = read_event_messages(spark, source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    return start_stream(stream, batch_fn or event_batch_writer(root, now), checkpoint, available_now)


def raw_batch_writer(root: str, now=None, max_rejects: int = defaults.MAX_REJECTS_PER_BLOCK,
                     max_share: float = defaults.MAX_REJECTED_SHARE) -> BatchFn:
    """``foreachBatch`` function for raw topic records of both data topics.

    Rejects are stored in ``dead_letters`` before a batch over its budget
    fails; accepted records go to bronze and silver of their source.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        name = stream_name(batch.sparkSession, batch_id)
        ingest_raw_topics(batch, root, name, now, max_rejects, max_share)
    return write


def stream_raw_topics(stream: DataFrame, root: str, checkpoint: str, now=None,
                      available_now: bool = True) -> StreamingQuery:
    """Ingest a stream of raw topic records (from ``read_changes`` or files) into the layers."""
    return start_stream(stream, raw_batch_writer(root, now), checkpoint, available_now)
