import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import near_duplicates as nd


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def brute_force(texts):
    """Links and smallest linked row of each text, by comparing all pairs."""
    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(len(sets)) if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in pairs:
            root[a] = min(root[a], root[b])
    return [sum(a == k for a, _ in pairs) for k in range(len(sets))], root


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with exact copies, near copies, and a group of near copies too large for one block."""
    random = np.random.default_rng(0)
    word = lambda n: [f"w{k}" for k in random.integers(0, 500, n)]
    found = [" ".join(word(random.integers(1, 120))) for _ in range(60)]
    for size, source in ((70, word(90)), (4, word(300)), (3, word(30))):
        for _ in range(size):
            copy = list(source)
            for place in random.integers(0, len(copy), random.integers(0, 3)):
                copy[place] = "other"
            found.append(" ".join(copy))
    return found + [found[0].upper(), found[0], "", None, " ", "a b", "A  b", found[1] + " " + found[2] * 200]


@pytest.mark.parametrize("block", [256, 16])
def test_equals_a_comparison_of_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block)
    rows = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id long, text string, class string, row long")
    found = sorted(nd.near_duplicates(rows).collect(), key=lambda r: r.doc_id)
    links, root = brute_force(texts)
    assert [r.links for r in found] == links and [r.class_id for r in found] == root
    assert [r.representative for r in found] == [k == r for k, r in enumerate(root)]


def test_one_representative_with_repeated_and_missing_ids(spark):
    text = "one two three four five six"
    rows = [(3, text), (3, text), (None, text), (5, text), (None, None), (None, "alone here"), (7, "")]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.class_id for r in found if r.links] == [3] * 4 and {r.links for r in found} == {0, 3}
    assert sum(r.representative for r in found if r.links) == 1 and all(r.representative for r in found if not r.links)


def test_components_of_long_chains(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("text"), (F.col("id") - 1).alias("root")).where("text % 100 != 0")
    found = {r.text: r.root for r in nd.components(edges).collect()}
    assert found == {k: k // 100 * 100 for k in range(300) if k % 100}


def test_pairs_are_given_up_only_when_hopeless():
    needed = nd.fewest_agreeing()
    assert needed[25] < 15 and 90 < needed[150] < 110


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_scripts_without_spaces_have_near_copies(spark):
    text = "".join(chr(0x4E00 + 13 * k % 20_000) for k in range(3_000))
    rows = [(1, text), (2, text[:1_500] + "。" + text[1_501:]), (3, text[::-1])]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found if r.representative) in ([1, 3], [2, 3])
