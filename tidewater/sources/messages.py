"""Readers for change messages, raw topic records and document exports.

All readers apply a declared schema, so unknown fields are ignored and
missing ones come back as null. Parquet scans push filters and column
pruning down to the files; the topic reader is the production path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import schemas
from tidewater.session import prepare


def read_table(spark: SparkSession, path: str, schema, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (or stream of files) with a declared schema."""
    prepare(spark)
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def read_user_messages(spark: SparkSession, path: str, streaming: bool = False, **kw) -> DataFrame:
    """Flat user change messages: Kafka position plus the 9 unwrapped fields."""
    return read_table(spark, path, schemas.USER_MESSAGE, streaming, **kw)


def read_event_messages(spark: SparkSession, path: str, streaming: bool = False, **kw) -> DataFrame:
    """Flat event change messages: Kafka position plus the 27 flattened fields."""
    return read_table(spark, path, schemas.EVENT_MESSAGE, streaming, **kw)


def read_raw_messages(spark: SparkSession, path: str, streaming: bool = False, **kw) -> DataFrame:
    """Raw topic records (topic, partition, offset, timestamp, key, value)."""
    return read_table(spark, path, schemas.RAW_MESSAGE, streaming, **kw)


def read_event_documents(spark: SparkSession, path: str) -> DataFrame:
    """An export of the event collection: document id and extended-JSON text."""
    return read_table(spark, path, schemas.EVENT_DOCUMENT)


def read_changes(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 streaming: bool = True, max_offsets_per_trigger: int = 65536) -> DataFrame:
    """Read change topics from the earliest retained offset.

    Returns the raw-record columns used everywhere else (topic,
    kafka_partition, kafka_offset, kafka_timestamp, msg_key, msg_value).
    Needs the Spark Kafka connector on the classpath; offline jobs read the
    same columns from files with :func:`read_raw_messages`.
    """
    prepare(spark)
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", "earliest"))
    if streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    else:
        reader = reader.option("endingOffsets", "latest")
    raw = reader.load()
    return raw.selectExpr(
        "topic", "partition AS kafka_partition", "offset AS kafka_offset",
        "timestamp AS kafka_timestamp", "CAST(key AS STRING) AS msg_key",
        "CAST(value AS STRING) AS msg_value",
    )
