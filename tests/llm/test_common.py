import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.llm import common


@given(st.lists(st.text("aB é\t\n\x1c!", max_size=30), max_size=6))
def test_word_hashes_follow_the_words(texts):
    words = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts]
    hashes, endings, counts = common.word_hashes(texts)
    assert counts.tolist() == [len(x) for x in words]
    flat = [word for text in words for word in text]
    assert len({(w, int(h)) for w, h in zip(flat, hashes, strict=True)}) == len(set(flat)) == len(set(hashes.tolist()))
    assert [int(e) for e in endings] == [int.from_bytes(w[-3:], "big") for w in flat]


def test_long_texts_keep_their_words():
    text = "x" * 300_000 + " " + "some words " * 100_000
    hashes, _, counts = common.word_hashes(["some", text])
    assert counts.tolist() == [1, 200_001]
    assert (hashes[2::2] == hashes[0]).all() and len(np.unique(hashes)) == 3


def test_slices_give_back_the_texts():
    texts = ["", "ab cd ef", "x" * 25, ""]
    for options in ({}, {"whole_words": True}):
        back = [""] * len(texts)
        for at, pieces in common.slices(texts, 4, **options):
            for i, piece in zip(at, pieces, strict=True):
                back[i] += piece
        assert back == texts
    pieces = [piece for _, slice_ in common.slices(["abcdefgh"], 4, overlap=2) for piece in slice_]
    assert pieces == ["abcd", "cdef", "efgh"]


def test_repeated_keys_are_always_flagged(spark):
    rows = spark.range(1000).select((F.col("id") % 990).alias("key"), F.lit(None).alias("other"))
    flagged = common.mark_repeated(rows, ["key"], "repeats").where("repeats").groupBy("key").count().collect()
    assert {r["key"] for r in flagged if r["count"] == 2} == set(range(10))
