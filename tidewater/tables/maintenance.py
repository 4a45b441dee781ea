"""Partition-scoped table maintenance: day replacement, compaction, retention, layout.

Every rewrite goes to a new folder first and is swapped in afterwards, so a
failure leaves the table as it was. Replaced folders are moved aside under
``<table>/_replaced/<run>/``, which readers ignore. The library never deletes
them; a lifecycle rule on that folder frees the storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.latest import gold_activity_latest, users_all
from tidewater.tables import fs
from tidewater.tables.batches import finished_batches
from tidewater.tables.store import LAYERS, read_folders, read_layer, table_path, write_layer

log = logging.getLogger(__name__)

# Start of the batch names that rewritten rows are stored under.
REWRITTEN = "rewritten-"
# Tables of which compaction keeps only the newest version of each key.
NEWEST_ONLY = {"silver_users": users_all, "gold_user_activity": gold_activity_latest}

REPLACE_RESULT = T.StructType([
    T.StructField("target_date", T.DateType()),
    T.StructField("rows_replaced", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


def _date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def _set_aside(spark: SparkSession, root: str, name: str, partition_dir: str, run: str) -> None:
    base = table_path(root, name)
    src = f"{base}/{partition_dir}"
    if fs.exists(spark, src):
        fs.move(spark, src, f"{base}/_replaced/{run}/{partition_dir}")


def clear_days(spark: SparkSession, root: str, name: str, days, column: str) -> None:
    """Remove whole date partitions from the visible table."""
    run = uuid.uuid4().hex[:12]
    for day in days:
        _set_aside(spark, root, name, f"{column}={_date(day).isoformat()}", run)


def replace_day(rows: DataFrame, root: str, day, name: str = "gold_user_activity",
                column: str = "activity_date") -> DataFrame:
    """Replace one date partition with ``rows`` and report removed and written rows.

    Only rows of ``day`` are taken; an empty set clears the day. The rows are
    computed once, into a staging folder, counted there, and the day's folder
    is swapped in (the old one set aside, restored if the swap fails). Other
    partitions are never touched.
    """
    spark = rows.sparkSession
    day = _date(day)
    day_filter = F.col(column) == F.lit(day.isoformat()).cast("date")
    replaced = read_layer(spark, root, name).where(day_filter).count()
    run = uuid.uuid4().hex[:12]
    base = table_path(root, name)
    staging_root = f"{base}/_staging/{run}"
    write_layer(rows.where(day_filter), staging_root, name)
    written = read_layer(spark, staging_root, name).count()
    folder = f"{column}={day.isoformat()}"
    staged = f"{table_path(staging_root, name)}/{folder}"
    aside = f"{base}/_replaced/{run}/{folder}"
    had_old = fs.exists(spark, f"{base}/{folder}")
    if had_old:
        fs.move(spark, f"{base}/{folder}", aside)
    try:
        if written:
            fs.move(spark, staged, f"{base}/{folder}")
    except Exception:
        if had_old:
            fs.move(spark, aside, f"{base}/{folder}")
        raise
    return spark.createDataFrame([(day, replaced, written)], REPLACE_RESULT)


def stored_folders(spark: SparkSession, root: str, name: str, partition: str | None = None) -> list[str]:
    """Innermost partition folders of a layer that may be rewritten now.

    Folders of a batch that has not finished are left out: the batch may be
    written again. ``partition`` limits the result to one ``column=value``.
    """
    layer = LAYERS[name]
    levels = [f"{column}=*" for column in layer.partitions]
    if partition:
        levels[layer.partitions.index(partition.split("=", 1)[0])] = partition
    folders = fs.matching_dirs(spark, table_path(root, name), "/".join(levels))
    if "batch_id" not in layer.partitions:
        return folders
    finished = finished_batches(spark, root)
    batches = ((folder, folder.rsplit("batch_id=", 1)[1]) for folder in folders)
    return [folder for folder, batch in batches if batch in finished or batch.startswith(REWRITTEN)]


def rewrite_folders(spark: SparkSession, root: str, name: str, rows: DataFrame, replaced: list[str],
                    **write_options) -> None:
    """Write ``rows`` to a staging folder, then swap them in for the ``replaced`` folders only."""
    run = uuid.uuid4().hex[:12]
    base = table_path(root, name)
    staging_root = f"{base}/_staging/{run}"
    write_layer(rows, staging_root, name, f"{REWRITTEN}{run}", **write_options)
    staged = table_path(staging_root, name)
    new = fs.matching_dirs(spark, staged, "/".join(f"{column}=*" for column in LAYERS[name].partitions))
    _swap_folders(spark, base, staged, replaced, new, run)


def compact_partitions(spark: SparkSession, root: str, name: str, partition: str | None = None) -> bool:
    """Merge a table's small files, one ``column=value`` partition or all of them.

    Versioned ``silver_users`` also drops superseded versions (keeping delete
    markers, which must survive or an older change could revive a user) and
    gold drops superseded runs; append-only tables keep every row. Batches
    that have not finished, or that land meanwhile, stay as they are. Returns
    whether compaction succeeded; a failure is logged, not raised, and leaves
    the table as it was.
    """
    try:
        folders = stored_folders(spark, root, name, partition)
        if folders:
            rows = read_folders(spark, root, name, folders)
            rewrite_folders(spark, root, name, NEWEST_ONLY.get(name, lambda df: df)(rows), folders)
        return True
    except Exception:
        log.exception("compaction of %s failed; the table is as it was", name)
        return False


# Retention of each expiring layer: (time column, days or None, calendar years or None).
RETENTION = {
    "bronze_users": ("source_timestamp", 90, None),
    "bronze_events": ("event_timestamp", 365, None),
    "silver_events": ("event_timestamp", None, 2),
    "gold_user_activity_staging": ("_computed_at", 7, None),
}


def keep_condition(column: str, days: int | None, years: int | None, as_of) -> F.Column:
    """A row stays while the UTC date of its time column plus the retention is after ``as_of``."""
    d = F.to_date(column)
    expiry = F.date_add(d, days) if days is not None else F.add_months(d, 12 * years)
    return expiry > F.lit(str(as_of)).cast("date")


def apply_retention(spark: SparkSession, root: str, name: str, as_of) -> tuple[int, int]:
    """Expire rows of one layer as of a date; returns rows before and after.

    Folders of days or months whose rows all expired are set aside whole;
    those holding both kinds are rewritten together with their surviving rows.
    """
    column, days, years = RETENTION[name]
    period = LAYERS[name].partitions[0]
    keep = keep_condition(column, days, years, as_of)
    folders = stored_folders(spark, root, name)
    # One row per day or month, however many batches each of them holds.
    periods = (read_folders(spark, root, name, folders).groupBy(F.col(period).cast("string"))
               .agg(F.count(F.lit(1)), F.count_if(keep)).collect())
    expired, boundary = set(), set()
    for value, rows, kept in periods:
        if kept < rows:
            (boundary if kept else expired).add(f"{period}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}")
    gone = [folder for folder in folders if folder.split("/")[0] in expired]
    mixed = [folder for folder in folders if folder.split("/")[0] in boundary]
    if mixed:
        rewrite_folders(spark, root, name, read_folders(spark, root, name, mixed).where(keep), mixed)
    _swap_folders(spark, table_path(root, name), "", gone, [], uuid.uuid4().hex[:12])
    return sum(rows for _, rows, _ in periods), sum(kept for _, _, kept in periods)


# Target size of one laid-out file; the task that writes it can sort its rows in memory.
LAYOUT_FILE_BYTES = 32 * 1024 * 1024


def cluster_for_lookup(spark: SparkSession, root: str, name: str = "silver_events",
                       bloom_columns=("product_id",), bloom_fpp: float = 0.01,
                       file_bytes: int = LAYOUT_FILE_BYTES) -> None:
    """Rewrite a table for point lookups without changing its rows.

    Rows are range-partitioned on (event_date, user_id, event_timestamp,
    event_id) into about one partition per ``file_bytes`` of stored data and
    sorted within files, so each file covers a narrow key
    range and its min/max statistics skip most files for a user or type
    lookup; ``product_id`` gets a Parquet bloom filter. The rewrite goes to a
    staging folder and is swapped in partition by partition.
    """
    folders = stored_folders(spark, root, name)
    if not folders:
        return
    order = ["event_date", "user_id", "event_timestamp", "event_id"]
    # One range partition per target file, from the bytes the table holds now,
    # so each task's share stays bounded however large the table grows.
    stored = sum(fs.total_bytes(spark, f"{table_path(root, name)}/{folder}") for folder in folders)
    files = max(1, -(-stored // file_bytes))
    laid_out = read_folders(spark, root, name, folders).repartitionByRange(files, *order).sortWithinPartitions(*order)
    options = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom_columns}
    options.update({f"parquet.bloom.filter.fpp#{c}": str(bloom_fpp) for c in bloom_columns})
    rewrite_folders(spark, root, name, laid_out, folders, options=options, rebalance=False)


def _swap_folders(spark: SparkSession, base: str, staged: str, old_dirs, new_dirs, run: str) -> None:
    """Set the old partition folders aside and move the staged ones in; undo on failure."""
    moved: list[tuple[str, str]] = []
    try:
        for d in old_dirs:
            src, dst = f"{base}/{d}", f"{base}/_replaced/{run}/{d}"
            fs.move(spark, src, dst)
            moved.append((src, dst))
        for d in new_dirs:
            src, dst = f"{staged}/{d}", f"{base}/{d}"
            fs.move(spark, src, dst)
            moved.append((src, dst))
    except Exception:
        for src, dst in reversed(moved):
            fs.move(spark, dst, src)
        raise


def table_sizes(spark: SparkSession, root: str, names) -> DataFrame:
    """Rows and data-file bytes per table; each file's size is counted once."""
    from tidewater.functions import readable_size

    out = None
    for name in names:
        path = table_path(root, name)
        if fs.exists(spark, path):
            df = spark.read.parquet(path).select(
                F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        else:
            df = spark.createDataFrame([], "f string, s bigint")
        per_file = df.groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
        row = per_file.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                           F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("bytes"))
        row = row.select(F.lit(name).alias("table_name"), "row_count", "bytes")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("readable_size", readable_size(F.col("bytes"))).orderBy(F.col("bytes").desc())
