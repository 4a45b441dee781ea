import numpy as np

from tidewater.llm import decontamination
from tidewater.llm.common import shingle_hashes


def sentences(number, least, most, seed):
    random = np.random.default_rng(seed)
    return [" ".join(f"w{k}" for k in random.integers(0, 3000, random.integers(least, most))) for _ in range(number)]


def runs(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def brute_force(items, docs):
    asked, known = [runs(t) for t in items], [runs(t) for t in docs]
    pairs = ((d, i) for i, item in enumerate(asked) if item for d in range(len(docs)))
    return {(d, i): share for d, i in pairs if (share := len(asked[i] & known[d]) / len(asked[i])) >= 0.8}


def test_equals_a_comparison_of_all_pairs(spark):
    items = sentences(120, 5, 200, 1) + ["four words are few", None, "", "One TWO three four five"]
    docs = sentences(80, 1, 4000, 2) + [None, "", "one two\nthree four five", items[3]]
    for k in range(100):  # planted whole, changed in one word, or cut in half
        words, at = items[k].split(), k % 80
        if k % 3 == 1:
            words[len(words) // 2] = "changed"
        docs[at] = docs[at][: 37 * k] + " " + " ".join(words if k % 3 < 2 else words[: len(words) // 2]) + " " + docs[at][37 * k :]
    frame = spark.createDataFrame(list(enumerate(docs)), "item_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = frame.select("item_id", decontamination.find_items(frame, benchmark).alias("items")).collect()
    pairs = {(r.item_id, x.item_id): x.contained for r in found for x in r["items"]}
    expected = brute_force(items, docs)
    assert len(expected) > 60 and pairs.keys() == expected.keys()
    np.testing.assert_allclose([pairs[k] for k in expected], list(expected.values()))


def test_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    items = sentences(20, 10, 30, 4)
    docs = spark.createDataFrame([(k, "start " + t) for k, t in enumerate(items)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(f"i{k}", t, 1) for k, t in enumerate(items + items[:2])], "item_id string, text string, doc_id int")
    found = docs.select("doc_id", decontamination.find_items(docs, benchmark).alias("items")).collect()
    assert {(r.doc_id, x.item_id) for r in found for x in r["items"]} == {(k, f"i{k}") for k in range(20)} | {(0, "i20"), (1, "i21")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([("some words in a row here",)], "text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert docs.select(decontamination.find_items(docs, none)).first()[0] == []
    assert none.select(decontamination.find_items(none, none)).collect() == []


def test_shingles_of_short_texts():
    hashes, counts = shingle_hashes(["a b", "", "A B", "a b c d e f", "b"])
    assert counts.tolist() == [1, 0, 1, 2, 1]
    assert hashes[0] == hashes[1] and len(set(hashes.tolist())) == 4


def test_items_in_scripts_without_spaces_are_found():
    item = "".join(chr(0x4E00 + 11 * k) for k in range(300))
    items = decontamination.prepare_items([1], [item])
    found = decontamination.contained_items(items, [f"own {item}。", item[:100], "some other text of several words"])
    assert [[x["item_id"] for x in texts] for texts in found] == [[1], [], []]
