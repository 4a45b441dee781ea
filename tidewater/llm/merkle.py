"""A Merkle manifest of a table: a digest tree over its rows, and a proof for every row.

Digests go up and proofs come down by time-forward processing. Every node has a
label, its level and its place there. A digest is a message to the parent's
label; a priority queue hands each node its children's digests once all of
them are known. A reversed sweep then sends each node's proof on to its
children. The queue is external: a task holds the messages of one block of
nodes, and Spark stores, shuffles and groups those between blocks.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.common import stored
from tidewater.operators.ordered import with_sequence

# Children of a node.
FAN_OUT = 8
# Levels that one task works through, and the nodes below them.
BLOCK_LEVELS = 4

Run = tuple[int, int, list[str]]


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and its text, or - if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def sweep_up(digests: list[str], levels: int) -> tuple[str, list[Run]]:
    """Digest at the top of `levels` levels, and every run of siblings as (parent's level, its place, digests)."""
    if not levels:
        return digests[0], []
    queue = [(1, k // FAN_OUT, k, digest) for k, digest in enumerate(digests)]
    heapify(queue)
    runs: list[Run] = []
    while True:
        level, place = queue[0][:2]
        run = []
        while queue and queue[0][:2] == (level, place):
            run.append(heappop(queue)[3])
        runs.append((level, place, run))
        digest = sha256("".join(run).encode()).hexdigest()
        if level == levels:
            return digest, runs
        heappush(queue, (level + 1, place // FAN_OUT, place, digest))


def sweep_down(runs: list[Run], above: list[str], levels: int, size: int) -> list[list[str]]:
    """The proof of each of the `size` lowest nodes, given the proof of the top."""
    proofs = {(levels, 0): above}
    for level, place, run in reversed(runs):
        rest = proofs.pop((level, place))
        for k in range(len(run)):
            proofs[level - 1, place * FAN_OUT + k] = ["".join([*run[:k], "*", *run[k + 1 :]]), *rest]
    return [proofs[0, k] for k in range(size)]


def _levels(nodes: int, most: int) -> int:
    """Levels above so many nodes, up to `most`."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


def _block_up(height: int, block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    tree, place, nodes = (block[name][0].as_py() for name in ("tree", "block", "nodes"))
    digest, _ = sweep_up(block["digest"].to_pylist(), _levels(nodes, height))
    size = FAN_OUT**height
    above = {"tree": tree, "place": place, "block": place // size, "nodes": -(-nodes // size), "digest": digest}
    return pa.Table.from_pylist([above], block.schema)


def _block_down(height: int, block: pa.Table, above: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    levels = _levels(block["nodes"][0].as_py(), height)
    _, runs = sweep_up(block["digest"].to_pylist(), levels)
    proofs = sweep_down(runs, above["proof"][0].as_py(), levels, len(block))
    return block.append_column("proof", pa.array(proofs, pa.list_(pa.string())))


def _nodes(place: Column, nodes: Column, digest: str, height: int) -> list[Column]:
    """Columns of a table of nodes: where each is in its tree, how many the tree has at this height, and the digest."""
    place = place.cast("long")
    return [place.alias("place"), F.floor(place / FAN_OUT**height).alias("block"), nodes.cast("long").alias("nodes"), F.col(digest).alias("digest")]


def _grow(nodes: DataFrame, most: int, height: int) -> list[DataFrame]:
    """The tables of nodes from `nodes` up to one node in each tree; `most` is the size of the largest tree."""
    tables = [nodes]
    while most > 1:
        lower = tables[-1].select("tree", "place", "block", "nodes", "digest")
        above = lower.groupBy("tree", "block").applyInArrow(lambda block: _block_up(height, block), lower.schema)
        tables.append(stored(above, "manifest-nodes"))
        most = -(-most // FAN_OUT**height)
    return tables


def _prove(tables: list[DataFrame], proofs: DataFrame, height: int) -> DataFrame:
    """Append `proof` to the lowest of `tables`, given tree and proof of the top of each tree."""
    proofs = tables[-1].join(proofs.select("tree", "proof"), "tree")
    for table in reversed(tables[:-1]):
        above = proofs.select("tree", F.col("place").alias("block"), "proof").groupBy("tree", "block")
        schema = T.StructType([*table.schema.fields, T.StructField("proof", T.ArrayType(T.StringType()))])
        proofs = table.groupBy("tree", "block").cogroup(above).applyInArrow(lambda block, top: _block_down(height, block, top), schema)
    return proofs


def manifest(rows: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Append `subroot`, `root` and `proof` to rows with the columns doc_id, lang and leaf.

    `leaf` is the row's digest. For each lang, leaves are ordered by doc_id;
    every eight neighbours have one parent, whose digest is that of theirs one
    after another, until one node is left, the subroot. Subroots ordered by lang
    make the root in the same way. `proof` has an entry for each level from the
    leaf to the root: the digests of the run that the row's node is in, in order,
    with a * for the node itself.

    Null ids come first in their lang, a null lang first of all; rows with equal
    ids are ordered by leaf. Leaves must not be null. An empty table gives an
    empty one. Other columns pass unchanged, but earlier columns of the three
    names are replaced. A task holds 8**height leaves at a time.
    """
    names = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    packed = stored(rows.select(F.struct(*names).alias("row")), "manifest-leaves")
    ordered = with_sequence(packed, ["row.lang", "row.doc_id", "row.leaf"])
    trees = ordered.groupBy(F.col("row.lang").alias("of")).agg(F.min("_seq").alias("tree"), F.count("*").alias("leaves"))
    trees = stored(trees, "manifest-trees")
    number, most = trees.agg(F.count("*"), F.max("leaves")).first()
    leaves = ordered.withColumn("leaf", F.col("row.leaf")).join(trees, F.col("row.lang").eqNullSafe(F.col("of")))
    tables = _grow(leaves.select("tree", *_nodes(F.col("_seq") - F.col("tree"), F.col("leaves"), "leaf", height), "row"), most or 0, height)

    subroots = with_sequence(tables[-1].select(F.col("tree").alias("of"), "digest"), ["of"])
    top = subroots.select(F.lit(0).cast("long").alias("tree"), *_nodes(F.col("_seq") - 1, F.lit(number), "digest", height), "of")
    upper = _grow(top, number, height)
    root = upper[-1].select("tree", "digest", F.array().cast("array<string>").alias("proof"))
    proofs = _prove(upper, root, height).select(F.col("of").alias("tree"), "proof", F.col("digest").alias("subroot"))
    proofs = stored(proofs.withColumn("root", F.lit(root.first()["digest"] if number else None).cast("string")), "manifest-proofs")

    tables[0] = tables[0].join(proofs.select("tree", "subroot", "root"), "tree")
    return _prove(tables, proofs, height).select("row.*", "subroot", "root", "proof")


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to; a null leaf gives null."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.replace(run, F.lit("*"), digest).cast("binary"), 256))


def siblings(proof: Column | str) -> Column:
    """The digests of a proof one after another, without the node's own places."""
    return F.replace(F.array_join(proof, ""), F.lit("*"), F.lit(""))
