import numpy as np
import pytest

from tidewater.llm import quality


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences (quality 1) and the same words with junk endings (quality 0)."""
    random = np.random.default_rng(0)
    words = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "pre") for b in ("da", "rin", "so", "ven", "t")]
    rows = []
    for i in range(600):
        chosen = random.choice(words, random.integers(5, 60))
        junk = i % 3 == 0
        rows.append((i, " ".join(w + random.choice(["##", "$$"]) if junk else w for w in chosen), int(not junk)))
    return rows


def test_held_out_accuracy_and_calibration(spark, texts):
    model = quality.train(spark.createDataFrame(texts[:400], "doc_id long, text string, quality int"))
    found = quality.score(spark.createDataFrame(texts[400:], "doc_id long, text string, score int"), model).collect()
    truth = {i: q for i, _, q in texts}
    scores = np.array([r.score for r in found])
    labels = np.array([truth[r.doc_id] for r in found])
    assert ((scores >= 0.5) == labels).mean() > 0.97
    assert abs(scores.mean() - labels.mean()) < 0.05


def test_odd_rows_and_independence(spark, texts):
    rows = [(*row, None) for row in texts[:50]] + [(-1, None, 1, None), (-2, "unlabelled", None, None)]
    model = quality.train(spark.createDataFrame(rows, "doc_id long, text string, quality int, extra string"))
    asked = ["", texts[0][1], "word", "", texts[1][1] * 4000, ""]
    together = quality.probability(model, asked)
    np.testing.assert_allclose(together, [quality.probability(model, [t])[0] for t in asked], rtol=1e-4)
    found = quality.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert found[0].score == found[1].score and 0 <= found[0].score <= 1


def test_vectors_are_sums_of_neighbours(spark):
    texts = ["one two three", None, "two", "three one " * 3, ""]
    expected, index = np.zeros((quality.BUCKETS, quality.WIDTH)), quality.index_vectors()
    for text in texts:
        words = [[part[0] for part in quality.word_buckets([word])[:2]] for word in (text or "").split()]
        for a, b in [*zip(words, words[1:]), *zip(words[1:], words)]:
            expected[a[0]] += index[b[1]]
            expected[a[1]] += index[b[1]]
    found = quality.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    used = np.flatnonzero(expected.any(1))
    assert len(used) >= 3
    np.testing.assert_allclose(found[used], expected[used] / np.linalg.norm(expected[used], axis=1, keepdims=True), rtol=1e-5, atol=1e-6)


def test_without_labels_every_text_scores_a_half(spark):
    for rows in ([("text", None)], []):
        model = quality.train(spark.createDataFrame(rows, "text string, quality int"))
        assert quality.probability(model, ["text", ""]).tolist() == [0.5, 0.5]
