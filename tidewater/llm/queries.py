"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    byte_pairs,
    decontamination,
    exact_duplicates,
    language,
    language_model,
    line_chunks,
    near_duplicates,
    pieces,
    quality,
    warc,
)
from tidewater.session import fresh_root, prepare


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a row belongs to the fold kept away from training, by the checksum of its id."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.crc32(doc_id) % parts == part


def remove_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document stays for its text, with the text's digest."""
    return exact_duplicates.exact_duplicates(_table(spark, folder, "documents"), digest_all=True)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside a held-out quarter."""
    docs = _table(spark, folder, "documents")
    fold = held_out(4, 2)
    model = language.train(docs.where(~fold))
    return language.predict(docs, model).withColumn("held_out", fold).select("doc_id", "held_out", "lang_pred", "score")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives hold."""
    pages = _table(spark, folder, "pages").select("page_id", "url", warc.whole_text("html").alias("payload"))
    pages = warc.mark_revisits(pages, "page_id", "payload")
    record_id, refers_to = (F.concat(F.lit("urn:page:"), F.col(c).cast("string")) for c in ("page_id", "refers_to"))
    record = warc.record_text(record_id, F.col("url"), refers_to, F.current_timestamp())
    root = fresh_root(spark, "page-archives")
    warc.write_archives(pages.select(record), root)
    page_id, refers_to = (F.element_at(F.split(c, ":"), -1).cast("long") for c in ("record_id", "refers_to"))
    return (
        warc.read_archives(spark, root, payloads=False)
        .where("problem is null")
        .select(
            page_id.alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            refers_to.alias("refers_to"),
        )
    )


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality classifier, learned from the labels outside a held-out third.

    A sample of label rows is taken first, so only the texts it needs are fetched.
    """
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where("quality in (0, 1)").where(~held_out(3, 1))
    sample = labels.orderBy(F.xxhash64("doc_id"), "quality").limit(quality.MOST_LABELLED)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.train(docs.join(F.broadcast(sample), "doc_id"), docs)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", held_out(3, 1).alias("held_out"))
    scored = quality.score(docs, quality_model(spark, folder))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model of the documents outside a held-out seventh."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    fold = held_out(7, 2)
    model, counts = language_model.train(docs.where(~fold))
    return language_model.score(docs, model, counts).withColumn("held_out", fold)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of it found there."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, _table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.inline(found))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"))
    return found.drop("text_hash")


def remove_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_passages(docs)


def encode_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece numbers of every document, and whether decoding gives the text back.

    `model_file` is by default the byte-pair model in the folder TOKENIZER_DIR names.
    """
    transducer = pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = pieces.encode(docs, transducer, decoded=True)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), same.alias("round_trip"))


def encode_byte_pairs(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Digests of the byte-pair tokens of every document and of the text they decode to.

    `rank_file` is by default the English vocabulary in the folder TOKENIZER_DIR names.
    """
    vocabulary = byte_pairs.load(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = byte_pairs.encode(docs, vocabulary, decoded=True)
    numbers = F.concat_ws(" ", F.col("tokens").cast("array<string>"))
    return found.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(numbers.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
