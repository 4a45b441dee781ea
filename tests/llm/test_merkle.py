import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewater.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root and proofs of a list of digests, level by level."""
    nodes, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[k : k + 8] for k in range(0, len(nodes), 8)]
        for leaf, k in enumerate(at):
            run = list(runs[k // 8])
            run[k % 8] = "*"
            proofs[leaf].append("".join(run))
        nodes, at = [digest("".join(run)) for run in runs], [k // 8 for k in at]
    return nodes[0], proofs


def expected(rows):
    """What the manifest says of rows (doc_id, lang, leaf): {leaf: (subroot, root, proof)}."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        leaves = [r[2] for r in sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0], r[2]))]
        trees[lang] = leaves, *tree(leaves)
    root, above = tree([trees[lang][1] for lang in langs])
    return sorted((leaf, subroot, root, tuple(proof + up)) for up, (leaves, subroot, proofs) in zip(above, trees.values())
                  for leaf, proof in zip(leaves, proofs))


@pytest.mark.parametrize("height", [1, 2, 4])
def test_equals_a_tree_built_level_by_level(spark, height):
    random.seed(height)
    sizes = {None: 9, "": 1, "de": 8, "en": 150, "Z": 65, "é": 2, **{f"x{k}": 1 for k in range(7)}}
    rows = [(k if k % 40 else None, lang, digest(f"{lang}{k}")) for lang, size in sizes.items() for k in range(size)]
    rows += [rows[-1], rows[20], (5, "en", digest("another row with this id"))]
    random.shuffle(rows)
    # `row` and `digest` clash with names inside, `proof` with a result.
    frame = spark.createDataFrame([(*r, r[2], 1.5, "x") for r in rows], "doc_id long, lang string, leaf string, row string, digest double, proof string")
    found = merkle.manifest(frame, height).withColumn("folded", merkle.folded_root("leaf", "proof")).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(r.proof)) for r in found) == expected(rows)
    assert all(r.folded == r.root and r.row == r.leaf and r.digest == 1.5 for r in found)
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)


def test_small_tables(spark):
    schema = "doc_id long, lang string, leaf string"
    one = merkle.manifest(spark.createDataFrame([(None, None, "ab")], schema)).first()
    assert (one.subroot, one.root, one.proof) == ("ab", "ab", [])
    assert merkle.manifest(spark.createDataFrame([], schema)).collect() == []


def test_row_digest_tells_values_apart(spark):
    rows = [("a", 12, None), ("a1", 2, None), (None, 12, "é"), ("", 12, "é"), ("-", 12, "é")]
    found = spark.createDataFrame(rows, "a string, b long, c string").select(merkle.row_digest("a", F.col("b"), "c")).collect()
    texts = ["1:a2:12-", "2:a11:2-", "-2:122:é", "0:2:122:é", "1:-2:122:é"]
    assert [r[0] for r in found] == [digest(t) for t in texts]
