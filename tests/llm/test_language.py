import numpy as np
import pytest

from tidewater.llm import language

# Made-up labelled lines for the test.
LINES = {
    "en": ["the cat sat on the mat", "this is the way with the others", "when they were there"],
    "de": ["die Katze sitzt auf der Matte", "das ist nicht der einzige Weg", "wenn sie doch nicht kommen"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, texts in LINES.items() for text in texts] + [("no language", None), (None, "en")]
    return language.train(spark.createDataFrame(rows, "text string, lang string"))


def test_counts_equal_a_plain_count(model):
    for lang, texts in LINES.items():
        counts = np.zeros(language.BUCKETS)
        for text in texts + ([""] if lang == "en" else []):
            grams = language.ngram_buckets([text])[0].ravel()
            np.add.at(counts, grams[grams < language.BUCKETS], 1)
        expected = np.log((counts + 1) / (counts.sum() + language.BUCKETS))
        np.testing.assert_allclose(model.log_prob[model.languages.index(lang)][:-1], expected, rtol=1e-5)


def test_predictions_and_odd_rows(spark, model):
    rows = [(1, "the others were there", 5), (2, "der Weg ist nicht das", 5), (3, None, 5), (4, "123 !", 5), (None, "THE MAT " * 9, 5)]
    found = {r.doc_id: r for r in language.predict(spark.createDataFrame(rows, "doc_id long, text string, score int"), model).collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {1: "en", 2: "de", 3: "und", 4: "und", None: "en"}
    assert found[3].score == 0 and 0.5 < found[1].score <= 1


def test_texts_do_not_depend_on_their_neighbours(model):
    texts = ["the cat", "", "die Katze", "é" * 3, "the way " * 3]
    together = language.posterior(model, texts)
    alone = np.vstack([language.posterior(model, [text]) for text in texts])
    np.testing.assert_allclose(together, alone, rtol=1e-5)


def test_a_text_longer_than_a_slice(model):
    grams = language.ngram_buckets(["ab " * 800_000])[0]
    whole = np.bincount(grams.ravel(), minlength=language.BUCKETS + 1)[:-1]
    assert whole.sum() == 2 * 2_400_002 - 1 - 2  # frames add two characters
    assert language.posterior(model, ["der Weg " * 300_000]).argmax() == model.languages.index("de")


def test_without_languages_every_text_is_undetermined(spark):
    for rows in ([("text", None)], []):
        model = language.train(spark.createDataFrame(rows, "text string, lang string"))
        found = language.predict(spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string"), model).collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2
