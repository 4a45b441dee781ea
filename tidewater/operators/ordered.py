"""Row numbering and neighbour lookups over a global order without hot tasks.

A window partitioned by a key sends every row of that key to one task; when
one key (a shared account, say) holds a large share of the data, that task
becomes the whole job. These helpers instead range-partition rows on the
full sort order, number them per partition, and add the row counts of all
earlier partitions (a table with one row per partition). Neighbours are then
found with an equi-join on the sequence number, which spreads evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _chunks(df: DataFrame) -> int:
    """Range partitions of the ordered helpers: the session's shuffle partition count."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def with_sequence(df: DataFrame, order: Sequence[str], name: str = "_seq",
                  num_chunks: int | None = None) -> DataFrame:
    """Add a dense 1-based sequence number following ``order`` (a total order).

    The sorted, numbered rows are checkpointed to the shared checkpoint
    folder, so a recomputed task can never renumber rows.
    """
    n = num_chunks or _chunks(df)
    sorted_df = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                 .withColumn("_chunk", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id()))
    checkpoint_root(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(
        "_chunk",
        F.coalesce(F.sum("_size").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
    )
    # One row per partition, so broadcasting it is bounded by the partition count.
    numbered = sorted_df.join(F.broadcast(before), "_chunk")
    index = F.col("_pos").bitwiseAND(F.lit(_LOW_BITS))
    return numbered.withColumn(name, F.col("_before") + index + 1).drop("_chunk", "_pos", "_before")


def with_neighbour(df: DataFrame, seq: str, columns: Sequence[str], step: int, prefix: str) -> DataFrame:
    """Attach ``columns`` of the row ``step`` positions later (``-1``: earlier)."""
    other = df.select((F.col(seq) - F.lit(step)).alias(seq), *[F.col(c).alias(prefix + c) for c in columns])
    return df.join(other, seq, "left")


def running_max_before(df: DataFrame, key: str, order: Sequence[str], value: str, name: str,
                       num_chunks: int | None = None) -> DataFrame:
    """Per ``key``, the maximum of ``value`` over strictly earlier rows in ``order``.

    Rows are range-partitioned on (key, order); each partition computes its
    local running maximum, and the carry from earlier partitions of the same
    key comes from a table of one row per (partition, key).
    """
    full_order = [key, *order]
    n = num_chunks or _chunks(df)
    parts = (df.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
             .withColumn("_chunk", F.spark_partition_id()))
    checkpoint_root(df.sparkSession)
    parts = parts.checkpoint(eager=True)
    local_w = (Window.partitionBy("_chunk", key).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = parts.withColumn("_local", F.max(value).over(local_w))
    chunk_max = parts.groupBy("_chunk", key).agg(F.max(value).alias("_cmax"))
    carry_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select("_chunk", key, F.max("_cmax").over(carry_w).alias("_carry"))
    out = local.join(carry, ["_chunk", key], "left")
    return out.withColumn(name, F.greatest("_local", "_carry")).drop("_chunk", "_local", "_carry")

