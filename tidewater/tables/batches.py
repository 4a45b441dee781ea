"""Batches: every change is stored once, whoever delivers it and however often.

Batch loads and streams share one root under three rules:

* a batch's name holds its writer, so writers never replace each other's rows,
  and a batch that is run again after a failure replaces its own;
* a finished batch leaves a marker under ``_finished/`` and is not run again;
  only finished batches are compacted or laid out anew;
* an index of topic positions says what other batches have stored. It has one
  bit for each offset, in bitmaps of 32,768, so it stays small next to the rows.
  It is partitioned by source, topic partition and block of offsets; a batch
  lists and reads only the blocks that its own offsets fall in, and unites the
  bitmaps of a block once many batches have left some there.

Writers of one source take turns: two batches of it that run at the same moment
could both find a position new.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.tables import fs

# Offsets per bitmap of the position index, and bitmaps per block, which is a folder.
BITMAP_BITS = 32_768
POSITION_BLOCK = 32 * BITMAP_BITS
POSITIONS_TABLE = "position_bitmaps"
# Most blocks, of 128 KB each, that are sent to every task instead of shuffling the records to them.
BROADCAST_BLOCKS = 512
# Finished batches in one block whose bitmaps are united.
UNITE_AT = 16
UNITED = "united-"


def _marker(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_finished/{name}"


def finished_batches(spark: SparkSession, root: str) -> set[str]:
    """Names of the batches that were stored completely."""
    return set(fs.list_dirs(spark, f"{root.rstrip('/')}/_finished"))


def store_batch(spark: SparkSession, root: str, name: str, write: Callable[[], None]) -> None:
    """Run ``write`` unless the batch of this name has finished before."""
    if not fs.exists(spark, _marker(root, name)):
        write()
        fs.make_dir(spark, _marker(root, name))


def store_new_records(records: DataFrame, root: str, source: str, batch: int | str,
                      write: Callable[[DataFrame, str], None]) -> None:
    """Give ``write`` the records whose topic position no other batch has stored.

    ``write`` also gets the name to store them under. Records without a
    position always count as new.
    """
    spark, name = records.sparkSession, f"{source}-{batch}"

    def run() -> None:
        new = drop_stored_positions(records, root, source, name)
        write(new, name)
        _index_positions(new, root, source, name)

    store_batch(spark, root, name, run)


def load_name(spark: SparkSession, root: str, source: str, origin: str) -> str:
    """Batch for loading ``origin`` at once.

    A load that failed is taken up under its old name. After one that
    finished, the next adds what has arrived in ``origin`` since.
    """
    load = f"load-{hashlib.sha256(origin.encode()).hexdigest()[:12]}"
    done = fs.matching_dirs(spark, f"{root.rstrip('/')}/_finished", f"{source}-{load}-*")
    return f"{load}-{len(done)}"


def snapshot_name(table: str, at) -> str:
    """Batch for an export of a table, named by the instant it was taken at."""
    return f"{table}-snapshot-{re.sub('[^0-9]', '', str(at))}"


def stream_name(spark: SparkSession, batch_id: int) -> str:
    """Name of a micro-batch inside ``foreachBatch``: its query's lasting id and its number."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{query}-{batch_id}"


def _block() -> Column:
    return F.floor(F.col("kafka_offset") / POSITION_BLOCK).cast("bigint")


def _source_path(root: str, source: str) -> str:
    return f"{root.rstrip('/')}/{POSITIONS_TABLE}/source={source}"


def _bitmap_number() -> Column:
    return F.floor(F.col("kafka_offset") / BITMAP_BITS).cast("bigint")


def _write_bitmaps(bitmaps: DataFrame, path: str) -> None:
    (bitmaps.select("kafka_partition", "block", "batch_id", "number", "bitmap")
     .hint("rebalance", "kafka_partition", "block")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("kafka_partition", "block", "batch_id").parquet(path))


def _index_positions(records: DataFrame, root: str, source: str, name: str) -> None:
    """Record the positions of a batch; a repeated batch replaces its own entries."""
    bitmaps = (records.where("kafka_offset is not null and kafka_partition is not null")
               .groupBy("kafka_partition", _block().alias("block"), _bitmap_number().alias("number"))
               .agg(F.bitmap_construct_agg(F.pmod("kafka_offset", F.lit(BITMAP_BITS))).alias("bitmap")))
    _write_bitmaps(bitmaps.withColumn("batch_id", F.lit(name)), _source_path(root, source))


def _read_bitmaps(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    schema = "number bigint, bitmap binary, kafka_partition int, block bigint, batch_id string"
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{folder}" for folder in folders])


def _unite_bitmaps(spark: SparkSession, path: str, folders: list[str]) -> str:
    """Unite the bitmaps of several batches in one block; returns the new folder.

    The old folders are set aside after the new one is written, so a failure
    leaves positions in both, never in none.
    """
    name = UNITED + hashlib.sha256("".join(folders).encode()).hexdigest()[:12]
    united = _read_bitmaps(spark, path, folders).groupBy("kafka_partition", "block", "number").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    _write_bitmaps(united.withColumn("batch_id", F.lit(name)), path)
    for folder in folders:
        fs.move(spark, f"{path}/{folder}", f"{path}/_replaced/{folder}")
    return f"{folders[0].rsplit('/', 1)[0]}/batch_id={name}"


def _stored_bitmaps(spark: SparkSession, root: str, source: str, touched: set[tuple[int, int]], name: str) -> list[str]:
    """Folders with the positions that batches other than ``name`` stored in the touched blocks."""
    path, found = _source_path(root, source), []
    finished = finished_batches(spark, root)
    for partition, block in sorted(touched):
        base = f"kafka_partition={partition}/block={block}"
        batches = {folder.split("=", 1)[1]: f"{base}/{folder}" for folder in fs.list_dirs(spark, f"{path}/{base}")}
        batches.pop(name, None)
        done = [folder for batch, folder in batches.items() if batch in finished or batch.startswith(UNITED)]
        if len(done) >= UNITE_AT:
            found.append(_unite_bitmaps(spark, path, done))
            found += [folder for folder in batches.values() if folder not in done]
        else:
            found += batches.values()
    return found


def drop_stored_positions(records: DataFrame, root: str, source: str, name: str) -> DataFrame:
    """Remove records whose topic position a batch other than ``name`` has stored."""
    spark, path = records.sparkSession, _source_path(root, source)
    if not fs.exists(spark, path):
        return records
    # One row per topic partition and million offsets of the batch.
    touched = records.where("kafka_offset is not null and kafka_partition is not null").select("kafka_partition", _block()).distinct().collect()
    folders = _stored_bitmaps(spark, root, source, {(r[0], r[1]) for r in touched}, name)
    if not folders:
        return records
    stored = (_read_bitmaps(spark, path, folders).groupBy(F.col("kafka_partition").alias("_partition"), F.col("number").alias("_number"))
              .agg(F.bitmap_or_agg("bitmap").alias("_bitmap")))
    if len(touched) <= BROADCAST_BLOCKS:
        stored = F.broadcast(stored)
    same = (F.col("kafka_partition") == F.col("_partition")) & (_bitmap_number() == F.col("_number"))
    place = F.pmod("kafka_offset", F.lit(BITMAP_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_stored = F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))
    return records.join(stored, same, "left").where(~is_stored).select(*records.columns)
