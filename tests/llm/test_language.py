"""Tests for the byte-level language classifier: gradient checks and accuracy on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_on_texts, documents, make_prose

# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ko li me nu sa", "cc": "ша ро ди ну же"}


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (seed, make_prose(seed, 60, syllables=SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in range(80)
    ]
    edge_case_rows = [(None, text, "aa") for text in EDGE_CASE_TEXTS[:4]] + [
        (0, "unlabelled", None),
        (0, "123", "digits"),
    ]
    return language.fit(
        documents(spark, rows + edge_case_rows + rows[:1] * 30),
        max_texts=150,
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.RandomState(0)
    initial_model = language.LanguageClassifier.untrained(["a", "b", "c"], 4, rng)
    model = language.LanguageClassifier(
        initial_model.languages,
        [weight.astype(float) for weight in initial_model.weights],
    )
    windows = rng.randint(250, size=(6, language.WINDOW))
    labels = rng.randint(3, size=6)

    def perturb_and_compute_loss(weight, step):
        weight += step
        return -np.log(model.probabilities(windows)[np.arange(6), labels]).mean()

    for weight, gradient in zip(model.weights, model.gradients(windows, labels)):
        step = 1e-7 * rng.randn(*weight.shape)
        assert perturb_and_compute_loss(weight, step) - perturb_and_compute_loss(
            weight, -step
        ) == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_windows_cover_every_byte():
    texts = ["é" * 100, "", "a" * 64, "b"]
    windows, text_indices = language.split_into_windows(pa.array(texts))
    assert [
        windows[text_indices == i].tobytes().rstrip(b"\xff").decode() for i in range(4)
    ] == texts


def test_predicts_language_of_unseen_texts(spark, network):
    assert network.languages == list(SYLLABLES)
    cases = [
        (lang, make_prose(seed, 25, syllables=SYLLABLES[lang]))
        for lang in SYLLABLES
        for seed in range(500, 540)
    ]
    cases.append(
        (
            "bb",
            make_prose(1, 9000, syllables=SYLLABLES["aa"])
            + make_prose(1, 27_000, syllables=SYLLABLES["bb"]),
        )
    )
    predictions = evaluate_on_texts(
        spark, language.predict_language("text", network), [text for _, text in cases]
    )
    assert [row["lang"] for row in predictions] == [lang for lang, _ in cases]
    assert all(0.8 < row["score"] <= 1 for row in predictions[:-1])
    assert predictions[-1]["score"] == pytest.approx(0.75, abs=0.03)


def test_returns_undetermined_for_text_without_letters_or_untrained_model(
    spark, network
):
    undetermined = {"lang": "und", "score": 0}
    predictions = evaluate_on_texts(
        spark,
        language.predict_language("text", network),
        ["12 \U0001f600", *EDGE_CASE_TEXTS],
    )
    assert [row == undetermined for row in predictions] == [True] * 5 + [False] * 3
    assert evaluate_on_texts(
        spark,
        language.predict_language("text", language.fit(documents(spark, []))),
        ["word"],
    ) == [undetermined]
