"""Maintenance and monitoring jobs over stored layers.

Each ``(spark, folder)`` job first ingests the folder's flat message tables
into a fresh root under the shared checkpoint folder (in several batches
where file counts matter), runs the maintenance step on the stored tables,
and returns the result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import gold, latest, quality
from tidewater.operators.listing import product_event_lookup as lookup
from tidewater.plans import defaults
from tidewater.plans.daily import stored_inputs
from tidewater.plans.ingest import build_layers, write_event_batch, write_user_batch
from tidewater.plans.inputs import event_messages, user_messages
from tidewater.session import fresh_root
from tidewater.tables.maintenance import (
    apply_retention,
    cluster_for_lookup,
    compact_partitions,
)
from tidewater.tables.maintenance import table_sizes as sizes_of
from tidewater.tables.store import read_layer, write_layer

LAYER_NAMES = ("bronze_users", "bronze_events", "silver_users", "silver_events", "gold_user_activity")
# Batches the message tables are split into when a job needs many small files.
SMALL_BATCHES = 4


def write_in_batches(spark: SparkSession, folder: str, root: str, batches: int = SMALL_BATCHES,
                     now=defaults.NOW, users: bool = True, events: bool = True) -> None:
    """Ingest the message tables as several batches split by topic position."""
    for b in range(batches):
        def part(df: DataFrame) -> DataFrame:
            return df.where(F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(batches)) == b)
        if users:
            write_user_batch(part(user_messages(spark, folder)), root, b, now)
        if events:
            write_event_batch(part(event_messages(spark, folder)), root, b, now)


def all_layers(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_layer(spark, root, name) for name in LAYER_NAMES}


def _full_root(spark: SparkSession, folder: str, label: str, now=defaults.NOW) -> str:
    root = build_layers(spark, folder, fresh_root(spark, label), now)
    silver, users = stored_inputs(spark, root)
    write_layer(gold.gold_user_activity(silver, users, now), root, "gold_user_activity")
    return root


def compact_event_files(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Ingest events in several batches, compact silver events, read them back."""
    root = fresh_root(spark, "compact-events")
    write_in_batches(spark, folder, root, users=False)
    part = f"event_date={day}" if day else None
    compact_partitions(spark, root, "silver_events", part)
    return read_layer(spark, root, "silver_events")


def compact_user_versions(spark: SparkSession, folder: str, partition: str | None = None) -> DataFrame:
    """Ingest users in several batches, compact silver users to one row per user.

    With ``partition`` (such as ``batch_id=users-0``) only that one is compacted.
    """
    root = fresh_root(spark, "compact-users")
    write_in_batches(spark, folder, root, events=False)
    compact_partitions(spark, root, "silver_users", partition)
    return read_layer(spark, root, "silver_users")


def expire_old_rows(spark: SparkSession, folder: str, as_of=defaults.AS_OF_DATE) -> DataFrame:
    """Apply retention to bronze and silver as of a date; report rows per table."""
    root = build_layers(spark, folder, fresh_root(spark, "retention"))
    return retention_report(spark, root, as_of)


def retention_report(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Expire bronze users, bronze events, silver events and staged gold as of a date.

    Silver users and gold never expire, and expiring bronze leaves silver
    alone. Returns rows before and after per expiring layer table.
    """
    from tidewater.tables import fs
    from tidewater.tables.store import table_path

    results = []
    for name in ("bronze_users", "bronze_events", "silver_events"):
        before, after = apply_retention(spark, root, name, as_of)
        results.append((name, before, after, before - after))
    if fs.exists(spark, table_path(root, "gold_user_activity_staging")):
        apply_retention(spark, root, "gold_user_activity_staging", as_of)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_before", T.LongType()),
                           T.StructField("rows_after", T.LongType()), T.StructField("rows_removed", T.LongType())])
    return spark.createDataFrame(results, schema)


def cluster_events_for_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Lay silver events out for lookups and read the rewritten table back."""
    root = build_layers(spark, folder, fresh_root(spark, "cluster"), users=False)
    cluster_for_lookup(spark, root)
    return read_layer(spark, root, "silver_events")


def product_lookup_on_layout(spark: SparkSession, root: str, product: str) -> DataFrame:
    """Point lookup of a product on a laid-out silver table."""
    return lookup(read_layer(spark, root, "silver_events"), product)


def table_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bytes and readable size of every stored layer, largest first."""
    root = _full_root(spark, folder, "sizes")
    return sizes_of(spark, root, LAYER_NAMES)


def table_freshness(spark: SparkSession, folder: str, as_of=defaults.AS_OF_TIME) -> DataFrame:
    """Newest data of every stored layer and its lag behind ``as_of``."""
    root = _full_root(spark, folder, "freshness")
    return quality.table_freshness(all_layers(spark, root), as_of)


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five stored layers, versioned layers deduplicated."""
    root = _full_root(spark, folder, "counts")
    return quality.layer_counts(all_layers(spark, root))


VIEWS = {
    "users_all": lambda t: latest.users_all(t["silver_users"]),
    "users_current": lambda t: latest.users_current(t["silver_users"]),
    "gold_activity_latest": lambda t: latest.gold_activity_latest(t["gold_user_activity"]),
}


def register_layers(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Register every stored layer and the three read views as temporary views.

    Names are case-insensitive in Spark SQL. Queries then bind day and range
    parameters safely with ``spark.sql(text, args={"day": ...})``.
    """
    tables = all_layers(spark, root)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name, build in VIEWS.items():
        build(tables).createOrReplaceTempView(name)
    return [(n, "table") for n in tables] + [(n, "view") for n in VIEWS]


def day_query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL over the registered layers with named, bound parameters."""
    return spark.sql(sql, args=params)


def register_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the layers of a freshly built root and count each name's rows."""
    root = _full_root(spark, folder, "register")
    names = register_layers(spark, root)
    out = None
    for name, kind in names:
        row = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out

