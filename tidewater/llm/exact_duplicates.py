"""Exact duplicates by progressive refinement: length, then prefix, then full digest."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import in_slots, mark_repeated, stored, whole_text

PREFIX_CHARS = 128


def fold_ascii(text: Column) -> Column:
    """Lower-case the letters A to Z and leave every other character as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """Group texts that are equal once A to Z are lower-cased.

    Every row of `docs` gives one row: doc_id, keep_id, group_size, kept,
    text_sha256. Of equal texts the largest doc_id stays. Each step looks
    closer at fewer rows: byte lengths first, then a hash of the first
    characters where a length repeats, then the SHA-256 of the whole text where
    both repeat. Other texts have no copy; their digest is null unless
    `digest_all` asks for it.

    A null text counts as empty, and empty texts are equal. Null ids lose
    against any id; a group with null ids only keeps all its rows, and so do
    rows that repeat the kept id. Other columns are ignored.
    """
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("size", F.octet_length("text"))
    rows = mark_repeated(rows, ["size"], "size_repeats")
    start = F.xxhash64(fold_ascii(F.substring("text", 1, PREFIX_CHARS)))
    rows = rows.withColumn("start", F.when(F.col("size_repeats"), start))
    repeated = rows.where("size_repeats").groupBy("size", "start").count().where("count > 1")
    rows = in_slots(rows, ["size", "start"], repeated, "candidate")
    digest = F.sha2(fold_ascii(F.col("text")).cast("binary"), 256)
    wanted = F.lit(True) if digest_all else F.col("candidate")
    digests = stored(
        rows.select("doc_id", "candidate", F.when(wanted, digest).alias("text_sha256")), "exact-duplicates"
    )
    groups = (
        digests.where("candidate")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
