"""From raw documents to token ids: five stages, each stored before the next one reads it.

Run it with `run(spark, folder)` on a folder that holds documents, labels and
benchmark. Every stage but the last returns the columns it was given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import decontamination, line_chunks, near_duplicates, pieces, quality, queries
from tidewater.llm.common import stored, whole_text
from tidewater.session import prepare


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    scored = quality.score(packed, queries.quality_model(spark, folder))
    return scored.where("score >= 0.5").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that were nothing else go."""
    cut = line_chunks.remove_repeated_passages(docs)
    cut = cut.where("removed_lines = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates; repeated rows become one."""
    found = near_duplicates.near_duplicates(docs)
    kept = found.where("representative").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    packed = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"), F.struct("*").alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return packed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.where(F.size(found) == 0)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece numbers of each document."""
    transducer = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs.select("doc_id", "text"), transducer).select("doc_id", "pieces")


STAGES = [
    ("quality", keep_good_texts),
    ("passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
