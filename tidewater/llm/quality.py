"""Text quality: random-indexing word vectors, pooled, under a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import limit_batches, mix, slices, text_starts, whole_text, word_hashes

# Words share this many vectors by hash, so the model's size is fixed.
BUCKETS = 1 << 15
WIDTH = 48
HIDDEN = 32
# The network learns from this many labelled texts at most.
MOST_LABELLED = 20_000
# Parts in which the tasks' sums of word vectors are added up.
CHUNKS = 64
SCORED_AT_ONCE = 1 << 17
# Characters whose words' neighbours a task adds up at once; their vectors take about 40 bytes a character.
GATHERED_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, feature scaling, two layers of weights and the temperature."""

    vectors: np.ndarray
    scale: tuple[np.ndarray, np.ndarray]
    layers: list[np.ndarray]
    temperature: float


def index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for every bucket."""
    random = np.random.default_rng(7)
    return random.choice(np.float32([-1, 0, 1]), (BUCKETS, WIDTH), p=[0.1, 0.8, 0.1])


def word_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two buckets for every word, of the word and of its ending, and the words in each text."""
    hashes, endings, counts = word_hashes(texts)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    ending = mix(endings.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> shift
    return (hashes >> shift).astype(np.int64), ending.astype(np.int64), counts


def _gather_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bucket the sum of the index vectors next to its words, in CHUNKS rows for this task."""
    index = index_vectors()
    total = np.zeros((BUCKETS, WIDTH), np.int32)
    for batch in batches:
        for _, pieces in slices(batch["text"].tolist(), GATHERED_AT_ONCE, whole_words=True):
            word, ending, counts = word_buckets(pieces)
            near = np.pad(index[ending], ((1, 1), (0, 0)))
            inside = np.ones(len(word) + 1, np.float32)
            inside[text_starts(counts)] = 0  # words of two texts are no neighbours
            context = near[:-2] * inside[:-1, None] + near[2:] * inside[1:, None]
            for k in range(WIDTH):
                found = np.bincount(word, context[:, k], BUCKETS) + np.bincount(ending, context[:, k], BUCKETS)
                total[:, k] += found.astype(np.int32)
    yield pd.DataFrame({"chunk": range(CHUNKS), "vectors": [part.tobytes() for part in np.split(total, CHUNKS)]})


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add the sums of all tasks and scale them to unit length."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, vectors in zip(batch["chunk"], batch["vectors"]):
            sums[chunk] = sums.get(chunk, 0) + np.frombuffer(vectors, np.int32).astype(np.int64)
    for chunk, total in sums.items():
        rows = total.reshape(-1, WIDTH)
        unit = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        yield pd.DataFrame({"chunk": [chunk], "vectors": [unit.astype(np.float32).tobytes()]})


def word_vectors(texts: DataFrame) -> np.ndarray:
    """A vector for every bucket, from the neighbours of its words in all of `texts`; needs the column text.

    Buckets without a word keep a random vector. Null texts count as empty.
    """
    limit_batches(texts.sparkSession)
    sums = texts.select(whole_text().alias("text")).mapInPandas(_gather_contexts, "chunk int, vectors binary")
    parts = sums.repartition("chunk").mapInPandas(_add_up, "chunk int, vectors binary").toPandas().sort_values("chunk")
    random = index_vectors() / np.float32(WIDTH**0.5)
    if parts.empty:
        return random
    vectors = np.frombuffer(b"".join(parts["vectors"]), np.float32).reshape(BUCKETS, WIDTH)
    return np.where(vectors.any(1, keepdims=True), vectors, random)


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Features of each text, from the vectors of its words.

    The direction and length of their mean, how alike neighbouring words are
    (repetitive texts stand out), and the logarithm of the number of words.
    """
    word, ending, counts = word_buckets(texts)
    starts = text_starts(counts)
    totals, alike = np.zeros((len(texts), WIDTH)), np.zeros(len(texts))
    owner = np.repeat(np.arange(len(texts)), counts)
    for start in range(0, len(word), SCORED_AT_ONCE):
        end = min(start + SCORED_AT_ONCE, len(word))
        inside = np.unique(owner[start:end])
        at = np.maximum(starts[inside] - start, 0)
        found = vectors[word[start : end + 1]] + vectors[ending[start : end + 1]]
        totals[inside] += np.add.reduceat(found[: end - start], at)
        near = np.einsum("ij,ij->i", found[:-1], found[1:]) * (owner[start : end + 1][1:] == owner[start : end + 1][:-1])
        alike[inside] += np.add.reduceat(np.append(near, 0)[: end - start], at)
    words = np.maximum(counts, 1)[:, None]
    mean = totals / words
    length = np.linalg.norm(mean, axis=1, keepdims=True)
    return np.hstack([mean / np.maximum(length, 1e-9), length, alike[:, None] / words, np.log1p(counts)[:, None]])


def _forward(layers: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(features @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def fit_network(features: np.ndarray, labels: np.ndarray, epochs: int = 60) -> tuple[list[np.ndarray], float]:
    """Two layers trained by Adam, and the temperature that calibrates them on a fifth held back."""
    random = np.random.default_rng(3)
    order = random.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    layers = [random.normal(0, features.shape[1] ** -0.5, (features.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    layers[2] = random.normal(0, HIDDEN**-0.5, HIDDEN)
    first, second, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 256)):
            x, step = features[batch], step + 1
            hidden, logit = _forward(layers, x)
            error = (_sigmoid(logit) - labels[batch]) / len(batch)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            gradients = [x.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            for k, gradient in enumerate(gradients):
                gradient = gradient + 1e-5 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient**2
                layers[k] = layers[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    logit = _forward(layers, features[held])[1]
    choices = np.geomspace(0.25, 8, 61)
    losses = [np.mean(np.logaddexp(0, np.where(labels[held] == 1, -logit, logit) / t)) for t in choices] if len(held) else [0]
    return layers, float(choices[np.argmin(losses)]) if len(held) else 1.0


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def train(labelled: DataFrame, corpus: DataFrame | None = None) -> QualityModel:
    """Learn from columns text and quality (0 or 1).

    Word vectors come from all texts of `corpus`, by default the labelled ones.
    The network learns from at most MOST_LABELLED rows, chosen by a hash of
    their features. Rows without a label are skipped; null texts count as empty.
    Without any label, every text scores 0.5.
    """
    spark = labelled.sparkSession
    vectors = word_vectors(labelled if corpus is None else corpus)
    shared = spark.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [row.tobytes() for row in pooled(batch["text"].tolist(), shared.value)], "quality": batch["quality"]})

    rows = labelled.where("quality in (0, 1)").select(whole_text().alias("text"), F.col("quality").cast("int").alias("quality"))
    found = rows.mapInPandas(features, "features binary, quality int")
    sample = found.orderBy(F.xxhash64("features", "quality"), "features").limit(MOST_LABELLED).toPandas()
    shared.destroy()
    x = np.frombuffer(b"".join(sample["features"])).reshape(-1, WIDTH + 3)
    if not len(x):
        zeros = [np.zeros((WIDTH + 3, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return QualityModel(vectors, (np.zeros(WIDTH + 3), np.ones(WIDTH + 3)), zeros, 1.0)
    scale = x.mean(0), x.std(0) + 1e-6
    layers, temperature = fit_network((x - scale[0]) / scale[1], sample["quality"].to_numpy(float))
    return QualityModel(vectors, scale, layers, temperature)


def probability(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Calibrated probability that each whole text is of good quality."""
    features = (pooled(texts, model.vectors) - model.scale[0]) / model.scale[1]
    return _sigmoid(_forward(model.layers, features)[1] / model.temperature)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Append `score`, from 0 to 1, to the rows of `docs`; needs the column text.

    Null and empty texts get the score of a text without words. Other columns
    pass unchanged, except that an earlier `score` is replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(probability(shared.value, texts.tolist()))

    return docs.withColumn("score", scored(whole_text()))
