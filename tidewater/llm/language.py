"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import limit_batches, slices, whole_text

# Hash buckets for the n-grams; with the number of languages this bounds the model.
BUCKETS = 1 << 16
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of every n-gram bucket and of each language."""

    languages: list[str]
    log_prob: np.ndarray  # languages x (BUCKETS + 1); the last column is 0, for n-grams across texts
    log_prior: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all 2- and 3-grams of the texts, and where each text starts.

    Texts are lower-cased and framed by line ends. Row 0 holds the 2-grams that
    start at each character and row 1 the 3-grams; those that reach into the
    next text get the bucket number BUCKETS.
    """
    framed = [f"\n{text.lower()}\n" for text in texts]
    ends = np.cumsum([len(text) for text in framed])
    chars = np.frombuffer("".join([*framed, "\n\n"]).encode("utf-32-le", "surrogatepass"), np.uint32)
    first, second, third = chars[:-2], chars[1:-1], chars[2:]
    pair = first * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77)
    triple = pair + third * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
    grams = np.stack([pair, triple])
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x2C1B3C6D)
    grams >>= np.uint32(16)
    grams[:, ends - 1] = BUCKETS
    grams[1, ends - 2] = BUCKETS
    return grams, np.concatenate([[0], ends[:-1]])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    texts_of: dict[str, int] = {}
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            texts_of[lang] = texts_of.get(lang, 0) + len(group)
            total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            for _, pieces in slices(group["text"].tolist(), overlap=2):
                total += np.bincount(ngram_buckets(pieces)[0].ravel(), minlength=BUCKETS + 1)
    for lang, total in counts.items():
        total[BUCKETS] = texts_of[lang]
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})


def train(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of all rows with a language; columns text and lang.

    Rows without a language are skipped and null texts count as empty. When no
    row has a language, every text is predicted as `und`.
    """
    limit_batches(labelled.sparkSession)
    rows = labelled.where("lang is not null").select(F.col("lang").cast("string").alias("lang"), whole_text().alias("text"))
    counts = (
        rows.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    ).toPandas()
    if counts.empty:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS + 1), np.float32), np.zeros(1))
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + 1))
    table[[languages.index(lang) for lang in counts["lang"]], counts["bucket"]] = counts["n"]
    texts = table[:, BUCKETS].copy()
    table[:, BUCKETS] = 0
    log_prob = np.log(table + 1) - np.log(table.sum(1, keepdims=True) + BUCKETS)
    log_prob[:, BUCKETS] = 0
    return LanguageModel(languages, log_prob.astype(np.float32), np.log(texts / texts.sum()))


def posterior(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Probability of each language (columns) for each whole text (rows)."""
    scores = np.tile(model.log_prior, (len(texts), 1))
    for at, pieces in slices(texts, overlap=2):
        grams, starts = ngram_buckets(pieces)
        for k, log_prob in enumerate(model.log_prob):
            each = log_prob[grams[0]] + log_prob[grams[1]]
            np.add.at(scores[:, k], at, np.add.reduceat(each, starts, dtype=np.float64))
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Most probable language of every whole text: doc_id, lang_pred, score.

    A null text or one without any letter gives `und` with score 0. Between
    equally probable languages the first in alphabetical order wins. Rows that
    repeat an id are scored each by itself.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            probability = posterior(model, batch["text"].tolist())
            has_letter = batch["has_letter"].to_numpy(bool) & (model.languages != [UNKNOWN])
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": np.where(has_letter, names[probability.argmax(1)], UNKNOWN),
                    "score": np.where(has_letter, probability.max(1), 0.0),
                }
            )

    rows = docs.select("doc_id", whole_text().alias("text"), whole_text().rlike(r"\p{L}").alias("has_letter"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(score, f"doc_id {doc_id}, lang_pred string, score double")
