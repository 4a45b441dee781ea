"""Helpers that the text operators share: stored steps, candidate filters, text slices."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import fresh_root

# Size bound of the broadcast behind `mark_repeated`: at most this many longs.
SLOTS = 1 << 20

WHITE_SPACE = re.compile(r"[ \t-\r]")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese write words without spaces between them.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED_CHARACTER = re.compile(f"[{UNSPACED}]")
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# One random value per byte, for hashing words.
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64, endpoint=False)


def limit_batches(spark: SparkSession, size: str = "16m") -> None:
    """Hand Python tasks at most `size` of rows at once, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` below the session's shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs a reread rather than
    the work before this step.
    """
    path = fresh_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(name: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def slot_of(*keys: Column | str) -> Column:
    """A slot from 0 to SLOTS - 1 for a key."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def in_slots(rows: DataFrame, keys: list[str], wanted: DataFrame, flag: str) -> DataFrame:
    """Flag rows whose key may be among `wanted`; a false flag is certain.

    Only slot numbers are broadcast, so the broadcast stays under SLOTS longs
    however many keys there are. False positives are left to the exact step
    that follows.
    """
    slots = wanted.select(slot_of(*keys).alias("_slot")).distinct().withColumn("_hit", F.lit(True))
    joined = rows.join(F.broadcast(slots), slot_of(*[rows[k] for k in keys]) == slots["_slot"], "left")
    return joined.select(*[rows[c] for c in rows.columns], F.col("_hit").isNotNull().alias(flag))


def mark_repeated(rows: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Flag rows whose key may occur more than once; a false flag is certain."""
    repeated = rows.groupBy(*keys).count().where("count > 1")
    return in_slots(rows, keys, repeated, flag)


def slices(
    texts: list[str], chars: int = 1 << 20, overlap: int = 0, whole_words: bool = False
) -> Iterator[tuple[list[int], list[str]]]:
    """Walk whole texts in slices of about `chars` characters.

    Yields the index of each piece's text and the pieces. A longer text is cut
    into several pieces, so memory stays bounded: each starts `overlap`
    characters before the end of the previous one, which keeps n-grams whole,
    or the cuts move to the next white space, which keeps words whole.
    """
    at: list[int] = []
    pieces: list[str] = []
    held = 0
    for i, text in enumerate(texts):
        start, end = 0, 0
        while end < len(text) or end == 0:
            end = min(start + chars, len(text))
            if whole_words and end < len(text):
                space = WHITE_SPACE.search(text, end)
                end = space.start() if space else len(text)
            at.append(i)
            pieces.append(text[start:end])
            held += end - start
            start = end - overlap
            if held >= chars:
                yield at, pieces
                at, pieces, held = [], [], 0
            if not text:
                break
    if at:
        yield at, pieces


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    ones = np.ones(size, np.uint64)
    return tuple(np.cumprod(np.concatenate([ones[:1], ones[1:] * np.uint64(b)])) for b in (base, pow(base, -1, 1 << 64)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash and the last three bytes of every word, and the words in each text.

    Words are what ASCII white space separates, with A to Z in lower case.
    """
    hashes, endings, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
    for at, pieces in slices(texts, 1 << 18, whole_words=True):
        encoded = [piece.encode("utf-8", "surrogatepass").lower() for piece in pieces]
        chars = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
        space = IS_SPACE[chars]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _powers(1 << len(chars).bit_length())
        total = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[chars] * powers[: len(chars)], out=total[1:])
        hashes.append(mix((total[ends] - total[starts]) * inverses[starts]))
        last = [np.where(ends - k >= starts, chars[ends - k], 0).astype(np.uint32) for k in (1, 2, 3)]
        endings.append(last[0] | last[1] << np.uint32(8) | last[2] << np.uint32(16))
        offsets = np.cumsum([0, *(len(piece) + 1 for piece in encoded)])
        np.add.at(counts, at, np.diff(np.searchsorted(starts, offsets, side="right")))
    return np.concatenate(hashes), np.concatenate(endings), counts


def spaced(text: str) -> str:
    """The text with every character of scripts without spaces as a word of its own."""
    return text if text.isascii() else UNSPACED_CHARACTER.sub(r" \g<0> ", text)


def text_starts(counts: np.ndarray) -> np.ndarray:
    """Where each text's items start, given how many each text has, and the end."""
    return np.concatenate([[0], np.cumsum(counts)])


def shingle_hashes(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, in order, and the number of runs in each text.

    Words are compared in lower case; in scripts without spaces each character
    is one. A text of fewer words has one shingle, of all its words; a text
    without words has none.
    """
    hashes, _, counts = word_hashes([spaced(text.lower()) for text in texts])
    missing = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(text_starts(counts)[1:], missing), np.uint64(1))
    counts = counts + missing
    if not len(hashes):
        return hashes, counts
    total = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        total[: len(hashes) - k] += hashes[k:] * np.uint64(2 * k + 3)
    left = np.repeat(text_starts(counts)[1:], counts) - np.arange(len(hashes))
    return mix(total[left >= width]), np.maximum(counts - width + 1, 0)


def min_hash_values(number: int) -> np.ndarray:
    """Odd multipliers that turn a shingle hash into `number` independent 32-bit orders."""
    return np.random.default_rng(number).integers(0, 1 << 63, number, np.uint64) * np.uint64(2) + np.uint64(1)
