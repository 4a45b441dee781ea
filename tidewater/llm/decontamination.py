"""Benchmark decontamination: short test items found inside long documents.

A short item is a small part of a long document, so their MinHash values hardly
ever agree. Items are therefore divided by size, and for each size class the
documents are seen through windows not much longer than the items. A window
that contains an item shares a good part of its MinHash values; each document
with an agreeing value is then checked exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import limit_batches, min_hash_values, shingle_hashes, spaced, text_starts, whole_text

WORDS = 5
LEAST_CONTAINED = 0.8
# An item wholly inside a document is missed with a probability of at most (2/3) ** HASHES, about 2e-6.
HASHES = 32
# Text of test items that one search carries to the tasks; more items are searched in further blocks.
BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class Items:
    """Distinct shingles of one block of test items and their MinHash values by size class."""

    ids: list
    shingles: list[np.ndarray]
    # Window step, then for each hash function the sorted values and the items that have them.
    classes: list[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]


def orders(shingles: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    return ((shingles * multiplier) >> np.uint64(32)).astype(np.uint32)


def prepare_items(ids: list, texts: list[str]) -> Items:
    """Divide the items by size and hash them. Items of fewer than WORDS words are left out."""
    long = [k for k, text in enumerate(texts) if len(spaced(text).split()) >= WORDS]
    shingles = [np.unique(shingle_hashes([texts[k]], WORDS)[0]) for k in long]
    # Class c has the items of more than 2 ** c and at most 2 ** (c + 1) shingles.
    size = np.array([max(len(x) - 1, 1).bit_length() - 1 for x in shingles], int)
    classes = []
    for c in np.unique(size):
        members = np.flatnonzero(size == c)
        tables = []
        for multiplier in min_hash_values(HASHES):
            least = np.array([orders(shingles[k], multiplier).min() for k in members])
            order = np.argsort(least, kind="stable")
            tables.append((least[order], members[order]))
        classes.append((1 << int(c), tables))
    return Items([ids[k] for k in long], shingles, classes)


def candidates(items: Items, shingles: np.ndarray, counts: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of text and item of which a window and the item agree in a MinHash value."""
    found: set[tuple[int, int]] = set()
    place = np.arange(len(shingles)) - np.repeat(text_starts(counts)[:-1], counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    cuts = [np.flatnonzero(place % step == 0) for step, _ in items.classes]
    for k, multiplier in enumerate(min_hash_values(HASHES)):
        order = orders(shingles, multiplier)
        for (_, tables), cut in zip(items.classes, cuts, strict=True):
            # A window is three steps long, so an item of two steps lies inside one wherever it starts.
            least = np.minimum.reduceat(order, cut)
            text = owner[cut]
            window = least.copy()
            for ahead in (1, 2):
                same = text[ahead:] == text[:-ahead]
                window[:-ahead] = np.where(same, np.minimum(window[:-ahead], least[ahead:]), window[:-ahead])
            values, members = tables[k]
            first, last = np.searchsorted(values, window), np.searchsorted(values, window, side="right")
            for at in np.flatnonzero(first < last):
                found.update((int(text[at]), int(item)) for item in members[first[at] : last[at]])
    return found


def contained_items(items: Items, texts: list[str], least: float = LEAST_CONTAINED) -> list[list[dict]]:
    """For each text the items of whose shingles it has at least the share `least`."""
    found: list[list[dict]] = [[] for _ in texts]
    shingles, counts = shingle_hashes(texts, WORDS)
    if not len(shingles):
        return found
    starts = text_starts(counts)
    for text, item in sorted(candidates(items, shingles, counts)):
        share = float(np.isin(items.shingles[item], shingles[starts[text] : starts[text + 1]]).mean())
        if share >= least:
            found[text].append({"item_id": items.ids[item], "contained": share})
    return found


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_CONTAINED) -> Column:
    """A column for `docs` with the test items (item_id, contained) each whole text contains.

    `benchmark` has the columns item_id and text; `docs` needs text. An item
    counts as contained when the text has at least the share `least` of its
    five-word shingles, in any place; in scripts without spaces each character
    counts as a word. Items of fewer than five words and null items say too
    little to be told from ordinary text and are never found; null and empty
    documents contain nothing. Repeated items are all reported.
    """
    limit_batches(docs.sparkSession, "4m")
    context = docs.sparkSession.sparkContext
    items = benchmark.select("item_id", whole_text().alias("text"))
    item_id = benchmark.schema["item_id"].dataType.simpleString()
    kind = f"array<struct<item_id:{item_id},contained:double>>"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    columns = [F.array().cast(kind)]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        shared = context.broadcast(prepare_items(rows["item_id"].tolist(), rows["text"].tolist()))
        columns.append(_search(shared, kind, least)(whole_text()))
    return F.concat(*columns)


def _search(shared: Broadcast, kind: str, least: float) -> Callable[[Column], Column]:
    @F.pandas_udf(kind)
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series(contained_items(shared.value, texts.tolist(), least))

    return found
