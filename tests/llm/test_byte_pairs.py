import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import byte_pairs, queries

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    "", " ", "  Two  spaces ", "line\n\n\tends\r\n", "they're I'll 'tis 's", "Ünïcode 漢字 \U0001f600",
    "=" * 5000, " " * 300 + "x", "\x1c\x85　\xa0", "thethethere" * 700, "1234567 3.14",
]
ODD = st.sampled_from([" ", "  ", "\n", "'", "'re", "'ll", "the", "ing", "==", "12", "é", "漢", "\x1c", "\x85", "\xa0", "Z"])


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.load(RANKS)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


@pytest.mark.parametrize("leaf", [8, 1 << 18])
def test_equals_the_library_and_comes_back(vocabulary, library, monkeypatch, leaf):
    monkeypatch.setattr(byte_pairs, "LEAF_CHARS", leaf)
    for text in [*TEXTS, " and ".join(TEXTS)]:
        found = vocabulary.encode(text)
        assert found.tolist() == library.encode_ordinary(text), text[:40]
        assert vocabulary.decode(found).decode() == text


@settings(max_examples=500, deadline=None)
@given(st.lists(ODD | st.text(max_size=4), max_size=30).map("".join))
def test_small_leaves_give_the_same_tokens(vocabulary, library, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_pairs, "LEAF_CHARS", 4)
        patch.setattr(byte_pairs, "LEAF_BYTES", 1)
        vocabulary.parts.clear()
        assert vocabulary.encode(text).tolist() == library.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text("etaoinshr =", max_size=40), st.text("etaoinshr =", max_size=40), st.text("etaoinshr =", max_size=40))
def test_joining_is_associative(vocabulary, a, b, c):
    a, b, c = (vocabulary.merge(x.encode()) for x in (a, b, c))
    join = vocabulary.join
    assert join(join(a, b), c) == join(a, join(b, c)) == vocabulary.merge(b"".join(a + b + c))


def test_forgetting_changes_nothing(vocabulary, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 2)
    vocabulary.parts.clear()
    text = " reconsiderationally pseudoarchaeologicalness" * 20
    assert vocabulary.encode(text).tolist() == library.encode_ordinary(text)


def test_columns(spark, vocabulary):
    rows = [(k, text, "x") for k, text in enumerate([*TEXTS, None, TEXTS[2], "long words " * 50_000])]
    frame = byte_pairs.encode(spark.createDataFrame(rows, "doc_id long, text string, tokens string"), vocabulary)
    found = byte_pairs.decode(frame, vocabulary).collect()
    assert [bytes(r.decoded).decode() for r in found] == [text or "" for _, text, _ in rows]
    assert byte_pairs.encode(frame, vocabulary, decoded=True).collect() == found
    assert byte_pairs.encode(frame.limit(0), vocabulary).collect() == []


def test_digests_of_documents(spark, library, tmp_path):
    texts = [*TEXTS, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.encode_byte_pairs(spark, str(tmp_path), RANKS).collect()}
    for k, text in enumerate(texts):
        numbers = library.encode_ordinary(text or "")
        assert found[k].n_tokens == len(numbers)
        assert found[k].ids_sha256 == hashlib.sha256(" ".join(map(str, numbers)).encode()).hexdigest()
        assert found[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
