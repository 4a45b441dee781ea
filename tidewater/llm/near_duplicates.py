"""Near duplicates: a Jaccard join over word shingles with Bayesian candidate pruning."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import (
    in_slots,
    limit_batches,
    min_hash_values,
    mix,
    shingle_hashes,
    stored,
    text_starts,
    whole_text,
)

WORDS = 5
LEAST_JACCARD = 0.8
# Texts meet when all MinHash values of a band agree: at a Jaccard of 0.8 that fails with probability 7e-6.
BANDS = 30
BAND_VALUES = 5
# Values compared before each decision, and the chance of a link at which a pair is given up.
STEP = 25
TOLERANCE = 1e-4
# A bucket of more texts, or of more shingles, is compared in pairs of blocks.
BLOCK_TEXTS = 256
BLOCK_SHINGLES = 1 << 20
# Shingles counted at once when sets are compared.
COLUMNS = 1 << 13


def sketch(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted distinct shingles of each text and its MinHash values."""
    hashes, counts = shingle_hashes(texts, WORDS)
    starts = text_starts(counts)
    least = np.zeros((len(texts), BANDS * BAND_VALUES), np.uint32)
    full = np.flatnonzero(counts)
    for k, multiplier in enumerate(min_hash_values(BANDS * BAND_VALUES) if len(full) else []):
        order = ((hashes * multiplier) >> np.uint64(32)).astype(np.uint32)
        least[full, k] = np.minimum.reduceat(order, starts[:-1][full])
    return [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:], strict=False)], least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for the values of each band."""
    keys = np.zeros((len(least), BANDS), np.uint64)
    for k in range(BAND_VALUES):
        keys = mix(keys + least[:, k::BAND_VALUES].astype(np.uint64) + np.uint64(1))
    return keys.view(np.int64)


def fewest_agreeing(least: float = LEAST_JACCARD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared values, how many must agree for a link to stay likely enough.

    With all similarities equally likely beforehand, the posterior after m of n
    agreeing values is Beta(m + 1, n - m + 1). A pair goes when the probability
    of reaching `least` is below `tolerance`.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    needed = {}
    for n in range(STEP, BANDS * BAND_VALUES + 1, STEP):
        for m in range(n + 1):
            log_density = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1) + m * np.log(grid) + (n - m) * np.log1p(-grid)
            if np.exp(log_density[grid >= least]).sum() / len(grid) >= tolerance:
                needed[n] = m
                break
    return needed


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, len(distinct), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        present = np.zeros((len(sets), COLUMNS), np.float32)
        present[row[a:b], column[a:b] - start] = 1
        common += present @ present.T
    return common


def linked_pairs(
    least: np.ndarray, sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, needed: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that reach the least Jaccard similarity: pruned by MinHash values, then compared exactly."""
    agreeing = np.zeros(len(first), np.int64)
    for n, fewest in needed.items():
        part = slice(n - STEP, n)
        agreeing += (least[first, part] == least[second, part]).sum(1)
        stay = agreeing >= fewest
        first, second, agreeing = first[stay], second[stay], agreeing[stay]
    if not len(first):
        return first, second
    used = np.union1d(first, second)
    common = shared_shingles([sets[k] for k in used])
    a, b = np.searchsorted(used, first), np.searchsorted(used, second)
    size = np.diag(common)
    good = common[a, b] >= LEAST_JACCARD * (size[a] + size[b] - common[a, b]) - 1e-9
    return first[good], second[good]


def _compare_blocks(needed: dict[int, int]):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links within a block, or between two blocks, of one bucket.

        A pair counts in the first band where it agrees, so no link counts
        twice. `root` is the smallest text that these links connect a text with.
        """
        group = group.drop_duplicates("text")
        least = np.vstack([np.frombuffer(x, np.uint32) for x in group["least"]])
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        side, text, copies = (group[c].to_numpy() for c in ("side", "text", "copies"))
        across = side[:, None] < side[None, :] if side.any() else np.triu(np.ones((len(group), len(group)), bool), 1)
        first, second = np.nonzero(across)
        keys = band_keys(least)[:, : group["band"].iloc[0]]
        new = ~(keys[first] == keys[second]).any(1)
        first, second = linked_pairs(least, sets, first[new], second[new], needed)
        links, root = np.zeros(len(group), np.int64), text.copy()
        np.add.at(links, first, copies[second])
        np.add.at(links, second, copies[first])
        before = None
        while before is None or (before != root).any():  # the smallest text spreads along the links
            before = root.copy()
            np.minimum.at(root, first, root[second])
            np.minimum.at(root, second, root[first])
        return pd.DataFrame({"text": text, "root": root, "links": links})[links > 0]

    return compare


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the edges (text, root): each text with the smallest of its component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Both only
    need the minimum per node, so a node with very many neighbours is no burden.
    """
    edges, before = edges.where("root < text").select("text", "root").distinct(), None
    while True:
        both = edges.union(edges.select("root", "text")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("text"), "least")
        larger = stored(larger.distinct().toDF("text", "root"), "components")
        least = larger.groupBy("text").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "text").where("root > least").select("root", "least")
        edges = stored(least.union(smaller).distinct().toDF("text", "root"), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("text", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Texts that meet in a bucket, once for every pair of blocks they are compared in."""
    keys = texts.select("text", "size", F.posexplode("bands").alias("band", "key"))
    buckets = (
        keys.groupBy("band", "key")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("text")).alias("members"))
        .where("n > 1")
        # Bands often bring the same texts together; one bucket is enough for them.
        .groupBy("members", "n", "size")
        .agg(F.min(F.struct("band", "key")).alias("bucket"))
        .select("bucket.*", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("size") / BLOCK_SHINGLES)).alias("blocks"))
    )
    buckets = stored(buckets, "near-duplicates")
    keys = in_slots(keys.drop("size"), ["band", "key"], buckets, "meets").where("meets").drop("meets")
    members = keys.join(buckets, ["band", "key"])
    block = F.pmod(F.xxhash64("text"), F.col("blocks"))
    members = members.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return members.select(
        "text",
        "band",
        "key",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingles reach a Jaccard similarity of 0.8.

    Needs doc_id and text; each row gives one row: doc_id, text_hash (xxhash64
    of the text), class_id, links, representative. `links` counts the other
    rows that reach the similarity. Linked rows, also by way of others, share a
    class, named by its smallest doc_id; the row that has it is the
    representative, and only one row is, even where rows repeat an id. Texts
    with the same shingles are compared once, and each copy counts.

    A text of fewer than five words has one shingle, of all its words. Null,
    empty and blank texts have none: each row is a class of its own. Rows
    without an id represent a class only if no row of it has one.
    """
    limit_batches(docs.sparkSession, "4m")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("text_hash", F.xxhash64("text"))

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets, least = sketch(batch["text"].tolist())
            digests = [blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
            found = {"digest": digests, "size": [len(x) for x in sets], "bands": list(band_keys(least))}
            yield batch[["doc_id", "text_hash"]].assign(**found)

    schema = f"doc_id {doc_id}, text_hash long, digest binary, size long, bands array<long>"
    sketched = stored(
        rows.mapInPandas(sketches, schema).withColumn("row", F.monotonically_increasing_id()), "near-duplicates"
    )
    # Rows with the same shingles are one text, known by its first row.
    first = F.min(F.struct("row", "doc_id", "text_hash", "size", "bands"))
    texts = sketched.where("digest is not null").groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies"))
    texts = stored(texts.select("digest", "copies", F.col("first.row").alias("text"), "first.*").drop("row"), "near-duplicates")

    # The shingles are made again, only for texts that meet another one, and then sent to their buckets.
    place = F.struct("band", "key", "low", "high", "side")
    meeting = _bucket_members(texts).groupBy("text").agg(F.collect_list(place).alias("places"))
    meeting = meeting.join(texts.select("text", "copies", "doc_id", "text_hash"), "text")
    renamed = {"text": "number", "doc_id": "_doc_id", "text_hash": "_text_hash"}
    meeting = stored(meeting.withColumnsRenamed(renamed), "near-duplicates")
    asked = in_slots(rows, ["text_hash"], meeting.withColumnRenamed("_text_hash", "text_hash"), "asked").where("asked")
    same = (F.col("text_hash") == F.col("_text_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    asked = asked.join(meeting, same).select("number", "copies", F.to_json("places").alias("places"), "text")

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets, least = sketch(batch["text"].tolist())
            found = {"shingles": [x.tobytes() for x in sets], "least": [x.tobytes() for x in least]}
            yield pd.DataFrame({"text": batch["number"], **batch[["copies", "places"]], **found})

    shingles = asked.mapInPandas(shingled, "text long, copies long, places string, shingles binary, least binary")
    places = F.from_json("places", "array<struct<band:int,key:long,low:long,high:long,side:int>>")
    compared = (
        shingles.select("text", "copies", "shingles", "least", F.inline(places))
        .groupBy("band", "key", "low", "high")
        .applyInPandas(_compare_blocks(fewest_agreeing()), "text long, root long, links long")
    )
    compared = stored(compared, "near-duplicates")

    classes = components(compared.select("text", "root")).withColumnRenamed("root", "class")
    links = compared.groupBy("text").agg(F.sum("links").alias("links"))
    texts = texts.select("digest", "text", "copies").join(links, "text", "left").join(classes, "text", "left")
    texts = texts.where("copies > 1 or links > 0").select(
        "digest",
        F.coalesce("class", "text").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    grouped = stored(sketched.select("row", "doc_id", "text_hash", "digest").join(texts, "digest", "left"), "near-duplicates")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    heads = grouped.where("class is not null").groupBy("class").agg(best.alias("head"))
    return grouped.join(heads, "class", "left").select(
        "doc_id",
        "text_hash",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        (F.col("class").isNull() | (F.col("head.row") == F.col("row"))).alias("representative"),
    )
