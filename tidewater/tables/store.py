"""Layer tables stored as partitioned Parquet under one root folder.

Layout (one folder per table under the root):

* ``bronze_users``   partitioned by ``source_month`` (yyyyMM) and ``batch_id``
* ``bronze_events``  partitioned by ``event_day`` and ``batch_id``
* ``silver_users``   partitioned by ``batch_id``
* ``silver_events``  partitioned by ``event_date`` and ``batch_id``
* ``gold_user_activity`` and its staging table partitioned by ``activity_date``
* ``gold_daily_metrics`` and ``gold_user_lifetime`` unpartitioned (one row
  per day or per user; small next to the event layers)

Appends overwrite partitions dynamically, so a retried batch with the same
``batch_id`` replaces exactly its own output and nothing else. The id names
the writer as well as the batch (see :mod:`tidewater.tables.batches`), so any
number of loads and streams can share one root. Before the
write, rows are rebalanced on the partition columns (adaptive execution
splits oversized values and merges small ones) and sorted within each task
by the table's lookup key, so Parquet min/max statistics stay selective.
Messages that may hold copies lose them in that same shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.session import prepare
from tidewater.tables import fs


# Rows of one period that are written by one task, which can sort them in memory.
GROUP_ROWS = 250_000
# Partitions per ``GROUP_ROWS`` rows of a large batch, so that few groups share one.
PARTITIONS_PER_GROUP = 4


@dataclass(frozen=True)
class Layer:
    columns: tuple[str, ...]
    ddl: str
    partitions: tuple[str, ...] = ()
    sort: tuple[str, ...] = ()
    derived: dict = field(default_factory=dict)


_USER_VERSION_DDL = (
    "user_id bigint, full_name string, email string, created_at timestamp, updated_at timestamp, "
    "is_deleted int, last_cdc_operation string, last_cdc_timestamp timestamp, source_timestamp timestamp, "
    "_version bigint, _updated_at timestamp, _kafka_partition int, _kafka_offset bigint"
)
_SILVER_EVENT_DDL = (
    "event_id string, user_id bigint, event_type string, event_timestamp timestamp, event_date date, "
    "metadata string, device string, os string, browser string, page string, product_id string, "
    "order_id string, cdc_operation string, cdc_timestamp timestamp, _ingested_at timestamp, "
    "session_duration_minutes int, first_visit int, _kafka_partition int, _kafka_offset bigint"
)
_GOLD_DDL = schemas.GOLD_ACTIVITY.simpleString()[len("struct<"):-1].replace(":", " ")
_GOLD_TYPES = {f.name: f.dataType.simpleString() for f in schemas.GOLD_ACTIVITY}
# Additive part of the gold rows: everything but the users' attributes.
_COUNT_COLUMNS = tuple(c for c in schemas.GOLD_ACTIVITY_COLUMNS if not c.startswith("user_") or c == "user_id")

LAYERS: dict[str, Layer] = {
    "bronze_users": Layer(
        schemas.BRONZE_USER_COLUMNS,
        "user_id bigint, full_name string, email string, created_at timestamp, updated_at timestamp, "
        "cdc_operation string, cdc_timestamp timestamp, source_timestamp timestamp, is_deleted int, "
        "_ingested_at timestamp, _kafka_partition int, _kafka_offset bigint, _version bigint",
        ("source_month", "batch_id"), ("user_id", "_version"),
        {"source_month": lambda: F.date_format("source_timestamp", "yyyyMM").cast("int")},
    ),
    "bronze_events": Layer(
        schemas.BRONZE_EVENT_COLUMNS,
        "event_id string, user_id bigint, event_type string, event_timestamp timestamp, metadata string, "
        "cdc_operation string, cdc_timestamp timestamp, is_deleted int, _ingested_at timestamp, "
        "_version bigint, session_duration_minutes int, first_visit int, _kafka_partition int, "
        "_kafka_offset bigint",
        ("event_day", "batch_id"), ("event_timestamp", "user_id", "event_id"),
        {"event_day": lambda: F.to_date("event_timestamp")},
    ),
    "silver_users": Layer(schemas.USER_VERSION_COLUMNS, _USER_VERSION_DDL, ("batch_id",), ("user_id",)),
    "silver_events": Layer(
        schemas.SILVER_EVENT_COLUMNS, _SILVER_EVENT_DDL, ("event_date", "batch_id"),
        ("user_id", "event_timestamp", "event_id"),
    ),
    "gold_user_activity": Layer(schemas.GOLD_ACTIVITY_COLUMNS, _GOLD_DDL, ("activity_date",), ("user_id",)),
    "gold_user_activity_staging": Layer(schemas.GOLD_ACTIVITY_COLUMNS, _GOLD_DDL, ("activity_date",), ("user_id",)),
    "gold_daily_metrics": Layer(
        ("metric_date", "total_active_users", "new_users", "total_events", "total_page_views",
         "total_purchases", "total_revenue", "avg_events_per_user", "avg_session_duration_minutes",
         "_computed_at", "_version"),
        "metric_date date, total_active_users bigint, new_users bigint, total_events bigint, "
        "total_page_views bigint, total_purchases bigint, total_revenue double, avg_events_per_user double, "
        "avg_session_duration_minutes double, _computed_at timestamp, _version bigint",
        (), ("metric_date",),
    ),
    "gold_user_lifetime": Layer(
        ("user_id", "first_seen_date", "last_seen_date", "total_lifetime_events", "total_purchases",
         "total_revenue", "days_active", "is_active", "_computed_at", "_version"),
        "user_id bigint, first_seen_date date, last_seen_date date, total_lifetime_events bigint, "
        "total_purchases bigint, total_revenue double, days_active bigint, is_active int, "
        "_computed_at timestamp, _version bigint",
        (), ("user_id",),
    ),
    "dead_letters": Layer(
        ("topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "msg_key", "payload", "reason"),
        "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, msg_key string, "
        "payload string, reason string",
        ("source", "batch_id"), ("kafka_partition", "kafka_offset"),
        {"source": lambda: F.regexp_replace("topic", r"[^A-Za-z0-9]", "_")},
    ),
    "gold_activity_counts": Layer(
        _COUNT_COLUMNS, ", ".join(f"{c} {_GOLD_TYPES[c]}" for c in _COUNT_COLUMNS),
        ("activity_date", "batch_id"), ("user_id",),
    ),
    "arrival_days": Layer(
        ("arrived_from", "arrived_until", "event_date", "run"),
        "arrived_from timestamp, arrived_until timestamp, event_date date, run string", ("run",),
    ),
    "run_audit": Layer(
        ("target_date", "run_at", "source_events", "source_users", "has_data", "rows_replaced",
         "rows_inserted", "gold_events", "gold_users", "validation_passed", "counts_match"),
        "target_date date, run_at timestamp, source_events bigint, source_users bigint, has_data boolean, "
        "rows_replaced bigint, rows_inserted bigint, gold_events bigint, gold_users bigint, "
        "validation_passed boolean, counts_match boolean",
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _partition_types(name: str) -> list[T.StructField]:
    types = {"source_month": T.IntegerType(), "batch_id": T.StringType(), "event_day": T.DateType(),
             "source": T.StringType()}
    layer = LAYERS[name]
    own = set(layer.columns)
    return [T.StructField(p, types[p]) for p in layer.partitions if p not in own]


def layer_schema(name: str, with_partitions: bool = False) -> T.StructType:
    schema = T.StructType.fromDDL(LAYERS[name].ddl)
    if with_partitions:
        for f in _partition_types(name):
            schema = schema.add(f)
    return schema


def _without_copies(rows: DataFrame, layer: Layer, position: Sequence[str]) -> DataFrame:
    """Group rows for writing and keep one row per ``position``.

    Rows of one position are equal in every column, so they fall into the same
    group and next to each other in the table's own order: one shuffle and one
    sort serve both purposes. A period has one group per ``GROUP_ROWS`` rows,
    and a larger batch gets more partitions, not larger ones.
    """
    period = layer.partitions[0]
    partitions = -(-rows.count() * PARTITIONS_PER_GROUP // GROUP_ROWS)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = rows.groupBy(F.col(period).alias("_period")).agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("_groups"))
    placed = (rows.join(F.broadcast(groups), F.col(period).eqNullSafe(F.col("_period")))
              .withColumn("_group", F.pmod(F.xxhash64(*position), F.col("_groups")))
              .repartition(*([partitions] if partitions > usual else []), period, "_group"))
    copies = Window.partitionBy(period, *layer.sort, *position, "_group").orderBy(*position)
    return placed.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).select(*rows.columns)


def _prepared(df: DataFrame, name: str, batch_id: str | None, rebalance: bool = True,
              position: Sequence[str] = ()) -> DataFrame:
    layer = LAYERS[name]
    cols: list[Column] = [F.col(c) for c in layer.columns]
    for p in layer.partitions:
        if p in layer.columns:
            continue
        if p == "batch_id":
            cols.append(F.lit(batch_id or "0").alias("batch_id"))
        else:
            cols.append(layer.derived[p]().alias(p))
    out = df.select(*cols)
    if position:
        out = _without_copies(out, layer, position)
    elif layer.partitions and rebalance:
        # Adaptive rebalancing groups each partition value into few write
        # tasks and splits values that are too large, so a hot day neither
        # lands in one task nor scatters small files over every task.
        out = out.hint("rebalance", *layer.partitions)
    order = [*layer.partitions, *layer.sort]
    return out.sortWithinPartitions(*order) if order else out


def write_layer(df: DataFrame, root: str, name: str, batch_id: str | None = None,
                mode: str = "overwrite", options: dict | None = None, rebalance: bool = True,
                position: Sequence[str] = ()) -> None:
    """Write rows to a layer, replacing only the partitions the rows fall into.

    With ``mode="append"`` (partition-less audit tables) rows are added. Of
    rows that are copies of each other, as they are equal in the columns of
    ``position``, one is written.
    """
    prepare(df.sparkSession)
    layer = LAYERS[name]
    writer = _prepared(df, name, batch_id, rebalance, position).write.mode(mode).option("compression", "zstd")
    if mode == "overwrite" and layer.partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if layer.partitions:
        writer = writer.partitionBy(*layer.partitions)
    writer.parquet(table_path(root, name))


def read_layer(spark: SparkSession, root: str, name: str, with_partitions: bool = False) -> DataFrame:
    """Read a layer with its declared schema; a missing table reads as empty."""
    prepare(spark)
    path = table_path(root, name)
    schema = layer_schema(name, with_partitions=True)
    if fs.exists(spark, path):
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    else:
        df = spark.createDataFrame([], schema)
    cols = list(LAYERS[name].columns) + ([f.name for f in _partition_types(name)] if with_partitions else [])
    return df.select(*cols)


def read_folders(spark: SparkSession, root: str, name: str, folders: list[str]) -> DataFrame:
    """Rows of chosen partition folders of a layer, with its partition columns.

    Only these folders are listed, however many others the table has.
    """
    prepare(spark)
    schema = layer_schema(name, with_partitions=True)
    if not folders:
        return spark.createDataFrame([], schema)
    base = table_path(root, name)
    return spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{f}" for f in folders])


def read_batch(spark: SparkSession, root: str, name: str, batch_id: str) -> DataFrame:
    """What one batch stored in a layer."""
    levels = ["*"] * (len(LAYERS[name].partitions) - 1) + [f"batch_id={batch_id}"]
    folders = fs.matching_dirs(spark, table_path(root, name), "/".join(levels))
    return read_folders(spark, root, name, folders).select(*LAYERS[name].columns)


def replace_rows(df: DataFrame, root: str, name: str, keys: list[str]) -> None:
    """Replace the rows of a small, unpartitioned layer whose keys ``df`` holds.

    Stored rows with other keys are kept. The merged rows are checkpointed
    before the overwrite, as a Parquet path cannot be overwritten while it is
    being read. Meant for tables with one row per day or similar, which stay
    small at any input size.
    """
    from tidewater.session import checkpoint_root

    spark = df.sparkSession
    new_rows = df.select(*LAYERS[name].columns)
    if fs.exists(spark, table_path(root, name)):
        kept = read_layer(spark, root, name).join(new_rows.select(*keys), keys, "left_anti")
        new_rows = kept.unionByName(new_rows)
    checkpoint_root(spark)
    merged = new_rows.checkpoint(eager=True)
    write_layer(merged.coalesce(1), root, name)
