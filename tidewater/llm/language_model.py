"""Text likelihood: a log-bilinear neural model over word symbols, trained by noise contrast.

Every word belongs to a symbol: very frequent words have one of their own, the
others share one with the words of like endings. The neural model predicts the
next symbol from the symbols before it; within a symbol, counts over the whole
corpus say how likely each word is. So the network stays small while every
word known to the corpus keeps its own probability, and for each history the
probabilities of all known words and one unknown word per symbol sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import limit_batches, mix, stored, text_starts, whole_text, word_hashes

END = np.uint64(0)  # stands for the end of a text, which counts as a word
OWN_SHARE = 1 << 8  # words with at least 1/256 of all words have their own symbol
FREQUENT_SHARE = 1 << 18  # counts of words above this share travel with the model
ENDINGS = 192  # symbols for all other words
HISTORY = 6
WIDTH = 16
NOISE = 48
BATCH = 4096
RATE = 0.1
FIRST_ROUND = 16  # one document in so many trains the common start of all tasks


@dataclass(frozen=True)
class LanguageModel:
    """Word counts, symbols and network weights."""

    words: int
    distinct: int
    own: np.ndarray  # sorted hashes of words with a symbol of their own
    frequent: np.ndarray  # sorted hashes of frequent words
    frequent_counts: np.ndarray
    symbol_words: np.ndarray  # training words of each symbol
    symbol_distinct: np.ndarray
    weights: dict[str, np.ndarray]


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all words, with an end after each text, and the number per text."""
    hashes, endings, counts = word_hashes(texts)
    ends = text_starts(counts)[1:]
    return np.insert(hashes, ends, END), np.insert(endings, ends, 0), counts + 1


def symbols(own: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """The symbol number of each word."""
    at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
    shared = len(own) + (mix(endings.astype(np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
    return np.where(own[at] == hashes, at, shared)


def histories(symbol: np.ndarray, counts: np.ndarray, start: int) -> np.ndarray:
    """For each word the symbols of the HISTORY words before it, `start` before the text."""
    place = np.arange(len(symbol)) - np.repeat(text_starts(counts)[:-1], counts)
    before = np.full((HISTORY, len(symbol)), start)
    for j in range(HISTORY):
        before[j, j + 1 :] = np.where(place[j + 1 :] > j, symbol[: -j - 1], start)
    return before


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        hashes, endings, _ = tokens(batch["text"].tolist())
        word, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pd.DataFrame({"word": word.view(np.int64), "ending": endings[first].astype(np.int64), "n": n})


def _sum_rows(at: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that share an index."""
    flat = (at.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(flat, rows.ravel(), size * WIDTH).reshape(size, WIDTH)


def contrast(weights: dict[str, np.ndarray], before: np.ndarray, symbol: np.ndarray, noise: np.ndarray, log_noise: np.ndarray):
    """Gradients of the noise-contrastive objective for one batch.

    `noise` holds symbols drawn at random with log probability `log_noise`; the
    whole batch shares them, so their scores are one matrix product.
    """
    target, bias, position = weights["target"], weights["bias"], weights["position"]
    inputs = [weights["context"][at] for at in before]
    state = sum(x * p for x, p in zip(inputs, position, strict=True))
    odds = (np.log(len(noise)) + log_noise - bias).astype(np.float32)
    wanted = target[symbol]
    true = 1 / (1 + np.exp(np.einsum("bd,bd->b", state, wanted) - odds[symbol]))
    false = -1 / (1 + np.exp(odds[noise] - state @ target[noise].T))
    to_state = true[:, None] * wanted + false @ target[noise]
    both = np.concatenate([symbol, noise])
    size = len(bias)
    return {
        "target": _sum_rows(both, np.concatenate([true[:, None] * state, false.T @ state]), size),
        "bias": np.bincount(both, np.concatenate([true, false.sum(0)]), size),
        "context": _sum_rows(before, np.stack([to_state * p for p in position]), size + 1),
        "position": np.stack([(x * to_state).sum(0) for x in inputs]),
    }


def _log_noise(model: LanguageModel) -> np.ndarray:
    return np.log((model.symbol_words + 1) / (model.symbol_words + 1).sum())


def _first_weights(size: int, log_share: np.ndarray) -> dict[str, np.ndarray]:
    random = np.random.default_rng(11)
    weights = {
        "target": random.normal(0, 0.05, (size, WIDTH)),
        "bias": log_share,
        "context": random.normal(0, 0.5, (size + 1, WIDTH)),
        "position": np.full((HISTORY, WIDTH), HISTORY**-0.5),
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _train_round(docs: DataFrame, model: LanguageModel) -> LanguageModel:
    """Train from the model's weights in every task and average what the tasks learn."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, random, seen = shared.value, np.random.default_rng(5), 0
        weights = {k: v.copy() for k, v in model.weights.items()}
        squares = {k: np.full_like(v, 1.0) for k, v in weights.items()}
        log_noise = _log_noise(model)
        for batch in batches:
            hashes, endings, counts = tokens(batch["text"].tolist())
            symbol = symbols(model.own, hashes, endings)
            before = histories(symbol, counts, len(log_noise))
            order = random.permutation(len(symbol))
            draws = random.choice(len(log_noise), (len(symbol) // BATCH + 1, NOISE), p=np.exp(log_noise))
            for noise, start in zip(draws, range(0, len(symbol), BATCH), strict=False):
                part = order[start : start + BATCH]
                gradients = contrast(weights, before[:, part], symbol[part], noise, log_noise)
                for k, gradient in gradients.items():
                    squares[k] += gradient**2
                    weights[k] += (RATE * gradient / np.sqrt(squares[k])).astype(np.float32)
            seen += len(symbol)
        if seen:
            flat = np.concatenate([weights[k].ravel() for k in sorted(weights)])
            yield pd.DataFrame({"at": np.arange(len(flat)), "total": flat * seen, "seen": seen})

    learned = docs.select("text").mapInPandas(learn, "at int, total double, seen double")
    means = learned.groupBy("at").agg((F.sum("total") / F.sum("seen")).alias("mean")).toPandas()
    if means.empty:
        return model
    flat = means.sort_values("at")["mean"].to_numpy()
    weights, start = {}, 0
    for k in sorted(model.weights):
        old = model.weights[k]
        weights[k] = flat[start : start + old.size].reshape(old.shape).astype(np.float32)
        start += old.size
    return replace(model, weights=weights)


def train(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Learn from the whole texts of all rows; null texts count as empty.

    Returns the model and the stored table of every word's count (word, ending,
    n), which scoring needs for the rarer words. The weights see each text once:
    a sixteenth of the texts gives all tasks a common start, then each task
    trains on its share of the others and the results are averaged.
    """
    limit_batches(docs.sparkSession, "4m")
    docs = docs.select(whole_text().alias("text"))
    counted = docs.mapInPandas(_count_words, "word long, ending long, n long")
    counts = stored(counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * FREQUENT_SHARE >= words).select("word", "n").toPandas()
    hashes, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    order = np.argsort(hashes)
    own = np.union1d(hashes[n * OWN_SHARE >= max(words, 1)], [END]).astype(np.uint64)
    # Words of a symbol: summed by ending, of which there are few, then by the symbol the ending has.
    others = counts.where(~F.col("word").isin(own.view(np.int64).tolist()))
    endings = others.withColumn("symbol", _symbol_column(len(own))).groupBy("symbol").agg(F.sum("n"), F.count("*")).collect()
    totals = np.zeros((2, len(own) + ENDINGS))
    for symbol, total, kinds in endings:
        totals[:, symbol] = total, kinds
    at = np.isin(hashes, own)
    totals[0, np.searchsorted(own, hashes[at])] = n[at]
    model = LanguageModel(words, distinct, own, hashes[order], n[order], totals[0], totals[1], {})
    model = replace(model, weights=_first_weights(len(own) + ENDINGS, _log_noise(model)))
    first = F.pmod(F.xxhash64("text"), F.lit(FIRST_ROUND)) == 0
    return _train_round(docs.where(~first), _train_round(docs.where(first), model)), counts


def _symbol_column(own: int):
    @F.pandas_udf("int")
    def symbol(ending: pd.Series) -> pd.Series:
        return pd.Series(own + (mix(ending.to_numpy(np.int64).view(np.uint64)) % np.uint64(ENDINGS)).astype(np.int32))

    return symbol("ending")


def next_symbol_log10(weights: dict[str, np.ndarray], before: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Normalised log10 probability of each symbol after its history."""
    found = np.empty(len(symbol))
    inputs = [(weights["context"] * p).astype(np.float32) for p in weights["position"]]
    target, bias = weights["target"].T.astype(np.float32), weights["bias"].astype(np.float32)
    for start in range(0, len(symbol), BATCH):
        part = slice(start, start + BATCH)
        scores = sum(table[at] for table, at in zip(inputs, before[:, part], strict=True)) @ target + bias
        scores -= scores.max(1, keepdims=True)
        chosen = scores[np.arange(len(scores)), symbol[part]]
        found[part] = chosen - np.log(np.exp(scores, out=scores).sum(1))
    return found / np.log(10)


def _score_texts(model: LanguageModel, texts: list[str]) -> dict[str, object]:
    """Sums per text, and the words whose counts the model does not carry."""
    hashes, endings, counts = tokens(texts)
    starts = text_starts(counts)[:-1]
    symbol = symbols(model.own, hashes, endings)
    at = np.minimum(np.searchsorted(model.frequent, hashes), max(len(model.frequent) - 1, 0))
    known = model.frequent[at] == hashes if len(model.frequent) else np.zeros(len(hashes), bool)
    log_count = np.where(known, np.log10(model.frequent_counts[at] + 1.0), 0) if len(model.frequent) else np.zeros(len(hashes))
    log_size = np.log10(model.symbol_words + model.symbol_distinct + 1)
    neural = next_symbol_log10(model.weights, histories(symbol, counts, len(log_size)), symbol)
    within = np.where(symbol < len(model.own), 0, log_count - log_size[symbol])
    rare = hashes[~known].view(np.int64)
    return {
        "n_tokens": counts,
        "n_known": np.add.reduceat(known.astype(np.int64), starts),
        "log_counts": np.add.reduceat(log_count, starts),
        "score": np.add.reduceat(neural + within, starts),
        "rare": np.split(rare, np.cumsum(np.add.reduceat((~known).astype(np.int64), starts))[:-1]),
    }


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Log10 probability of every whole text; needs columns doc_id and text.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one word
    counts alone) and score (the model). Null texts count as empty and have
    just their end; rows that repeat an id are scored each by itself.
    """
    spark = docs.sparkSession
    limit_batches(spark, "4m")
    shared = spark.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], **_score_texts(shared.value, batch["text"].tolist())})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, n_tokens long, n_known long, log_counts double, score double, rare array<long>"
    texts = docs.select("doc_id", whole_text().alias("text")).mapInPandas(score_batches, schema)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        texts.select("row", F.explode("rare").alias("word"))
        .join(counts.where(F.col("n") * FREQUENT_SHARE < model.words), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    size = float(np.log10(model.words + model.distinct + 1))
    return texts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.words).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * size).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
