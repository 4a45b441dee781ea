"""The latest row of every key, kept as a log of changes that readers merge.

A write adds only its own rows, as a new generation; how much is stored already
does not matter to it. Readers take the latest row per key over all
generations. Once a level has several generations they are folded into one of
the next level, so every row is rewritten a few times at most and readers find
few generations, however many writes there were.

Generations are written aside and moved into place, and folded ones are set
aside only after the generation that holds their rows is there. A failure at
any point leaves each row in at least one generation.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators.latest import latest_by_key
from tidewater.tables import fs

# Generations of a level that are folded into one of the next.
FOLD_AT = 8


def generations(spark: SparkSession, path: str, level: int | str = "*") -> list[str]:
    """Folders of the generations of one level, or of all, relative to ``path``."""
    return fs.matching_dirs(spark, path, f"level={level}/generation=*")


def _read(spark: SparkSession, path: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in folders])


def _add(rows: DataFrame, path: str, level: int, keys: Sequence[str]) -> None:
    spark, name = rows.sparkSession, f"generation={uuid.uuid4().hex[:12]}"
    rows.sortWithinPartitions(*keys).write.parquet(f"{path}/_writing/{name}")
    fs.move(spark, f"{path}/_writing/{name}", f"{path}/level={level}/{name}")


def append_changes(rows: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], fold_at: int = FOLD_AT) -> None:
    """Add the latest row per key of ``rows``; the greatest ``order`` is the latest."""
    spark, level = rows.sparkSession, 0
    _add(latest_by_key(rows, keys, order), path, level, keys)
    while len(full := generations(spark, path, level)) >= fold_at:
        merged = latest_by_key(_read(spark, path, full, rows.schema), keys, order)
        _add(merged, path, level + 1, keys)
        for folder in full:
            fs.move(spark, f"{path}/{folder}", f"{path}/_replaced/{folder}")
        level += 1


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str], schema: T.StructType) -> DataFrame:
    """The latest row of every key; a log that does not exist yet is empty."""
    return latest_by_key(_read(spark, path, generations(spark, path), schema), keys, order)
