import math
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import language_model as lm


@pytest.fixture(scope="module")
def texts():
    """Made-up lines in two invented languages with their own words."""
    random = np.random.default_rng(0)
    words = [[f"{a}{b}{e}" for a in "bdfgklm" for b in ("a", "ou", "i")] for e in ("ta", "sch")]
    return [" ".join(random.choice(words[i % 2], random.integers(3, 80))) for i in range(300)] + ["", None, "ONE  one\tOne"]


@pytest.fixture(scope="module")
def trained(spark, texts):
    return lm.train(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"))


def plain_base(texts, asked):
    words = lambda t: (t or "").lower().split() + ["<end>"]
    counts = Counter(w for t in texts for w in words(t))
    total = sum(counts.values())
    return [sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words(t)) for t in asked], total


def test_base_score_is_exact_and_the_model_is_better(spark, texts, trained):
    asked = [texts[0], texts[1] + " unseen", None, "", "one\n", texts[3] + " " + texts[5]]
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = sorted(lm.score(rows, *trained).collect(), key=lambda r: r.doc_id)
    base, total = plain_base(texts, asked)
    np.testing.assert_allclose([r.base_score for r in found], base)
    assert {r.train_tokens for r in found} == {total}
    assert [r.n_tokens - r.n_known for r in found] == [0, 1, 0, 0, 0, 0]
    assert found[0].score > found[0].base_score and found[5].score > found[5].base_score


def test_rare_words_are_joined_from_the_counts(spark, texts, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_SHARE", 20)
    model, counts = lm.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert len(model.frequent) < 20
    rows = spark.createDataFrame([(1, texts[0]), (None, texts[2]), (1, "one unseen")], "doc_id long, text string")
    found = [r.base_score for r in lm.score(rows, model, counts).collect()]
    np.testing.assert_allclose(sorted(found), sorted(plain_base(texts, [texts[0], texts[2], "one unseen"])[0]))


def test_probabilities_sum_to_one(trained):
    model, _ = trained
    kinds = len(model.symbol_words)
    before = np.random.default_rng(1).integers(0, kinds + 1, (lm.HISTORY, 1)).repeat(kinds, 1)
    assert (10 ** lm.next_symbol_log10(model.weights, before, np.arange(kinds))).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_follows_the_objective():
    random = np.random.default_rng(2)
    log_noise = np.log(np.full(30, 1 / 30))
    weights = {k: random.normal(0, 0.3, v.shape) for k, v in lm._first_weights(30, log_noise).items()}
    before, symbol, noise = random.integers(0, 31, (lm.HISTORY, 9)), random.integers(0, 30, 9), random.integers(0, 30, 5)

    def objective(w):
        state = np.einsum("jbd,jd->bd", w["context"][before], w["position"])
        score = state @ w["target"].T + w["bias"] - np.log(5) - log_noise
        good = score[np.arange(9), symbol]
        return -np.logaddexp(0, -good).sum() - np.logaddexp(0, score[:, noise]).sum()

    for name, gradient in lm.contrast(weights, before, symbol, noise, log_noise).items():
        step = {k: v.copy() for k, v in weights.items()}
        direction = random.normal(size=step[name].shape)
        step[name] += 1e-5 * direction
        assert (objective(step) - objective(weights)) / 1e-5 == pytest.approx((gradient * direction).sum(), rel=1e-2, abs=1e-3)


def test_history_stays_within_a_text():
    before = lm.histories(np.array([5, 6, 7, 8, 9]), np.array([3, 2]), start=0)
    assert before[0].tolist() == [0, 5, 6, 0, 8] and before[1].tolist() == [0, 0, 5, 0, 0]


def test_empty_tables(spark, trained):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score(empty, *trained).collect() == []
    model, counts = lm.train(empty)
    assert lm.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model, counts).first().n_known == 0
