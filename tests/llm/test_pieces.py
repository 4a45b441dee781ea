import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def transducer():
    return pieces.load(MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


TEXTS = ["", " ", "a", "  Two  spaces ", "line\n\n\tends\r\n", "Ünïcode 漢字 \U0001f600 กำ", "=" * 50 + " " * 37 + "x", "\x00\x1f", "thethethere aaaaaaa"]


def test_equals_the_library_and_comes_back(transducer, library):
    for text in TEXTS:
        assert transducer.encode(text).tolist() == library.encode(text), text
        assert transducer.decode(transducer.encode(text)) == text


@settings(max_examples=500, deadline=None)
@given(st.text("etaoinshrdlu ETA.\n-1é=", max_size=60) | st.text(max_size=20))
def test_any_text_equals_the_library(transducer, library, text):
    text = text.replace(pieces.SPACE, "_")
    assert transducer.encode(text).tolist() == library.encode(text)
    assert transducer.decode(transducer.encode(text)) == text


def test_columns(spark, transducer):
    rows = [(k, text, "x") for k, text in enumerate([*TEXTS, None, "long words " * 50_000])]
    frame = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string, pieces string"), transducer)
    found = pieces.decode(frame, transducer).collect()
    assert [r.decoded for r in found] == [text or "" for _, text, _ in rows]
    assert pieces.encode(frame, transducer, decoded=True).collect() == found
    assert pieces.encode(frame.limit(0), transducer).collect() == []


def test_frequent_parts_stay_known_when_the_memory_is_full(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 8)
    transducer = pieces.load(MODEL)
    searched, search = [], transducer.shortest_path
    monkeypatch.setattr(transducer, "shortest_path", lambda part: searched.append(part) or search(part))
    for number in range(40):
        text = f"the {chr(97 + number % 26)}{chr(97 + number // 26)}x"
        assert transducer.encode(text).tolist() == library.encode(text)
    assert searched.count("▁the") == 1
