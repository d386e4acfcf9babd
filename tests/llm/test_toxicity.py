"""Tests for block-max search against brute-force dot products, and toxicity scoring of unlabelled documents."""

import pickle
import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import block_max, toxicity
from skyledger.llm.block_max import BlockMaxIndex, SparseVectors
from skyledger.llm.calibration import Calibration, sigmoid
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_on_texts, documents, words

# Synthetic placeholders for insults.
INSULTS = ["grobnik", "zarf", "blegworm", "snurd"]


def sparse(matrix):
    return SparseVectors(
        (matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0]
    )


def dense(vectors, num_terms):
    matrix = np.zeros((len(vectors.sizes), num_terms))
    matrix[vectors.rows, vectors.terms] = vectors.values
    return matrix


def make_comment(seed):
    """Generate a synthetic comment, which is toxic when the seed is a multiple of 5."""
    return " ".join(
        words(seed, 100) + random.Random(seed).choices(INSULTS, k=3 * (seed % 5 == 0))
    )


def make_labels_df(spark, rows):
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "toxic"]))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [make_comment(seed) for seed in range(500)]
        + EDGE_CASE_TEXTS
        + [(0, make_comment(0)), (None, "x")],
    )
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(500)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return toxicity.fit(
        docs, make_labels_df(spark, label_rows + [(500, 0), (501, 0)]), max_examples=400
    )


@pytest.mark.parametrize("k", [1, 7, 400])
def test_search_matches_brute_force_including_ties(k):
    rng = np.random.RandomState(1)
    indexed, queries = (
        rng.randint(1, 4, (num_rows, 40)) * (rng.rand(num_rows, 40) < 0.06)
        for num_rows in (300, 2500)
    )
    rows, scores = BlockMaxIndex(sparse(indexed), 40, block_rows=16).search(
        sparse(queries), k
    )
    dot_products = np.pad(queries @ indexed.T, ((0, 0), (0, k)))
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    assert (scores == np.take_along_axis(dot_products, top_k, axis=1)).all()
    assert (rows == top_k)[scores > 0].all()


def test_search_is_exact_with_skewed_term_frequencies():
    rng = np.random.RandomState(3)
    term_probs = 1 / np.arange(1, 601) ** 0.7
    indexed, queries = (
        rng.rand(num_rows, 600) * (rng.rand(num_rows, 600) < term_probs)
        for num_rows in (350, 200)
    )
    indexed = np.tile(indexed.astype(np.float32), (2, 1))
    rows, scores = BlockMaxIndex(sparse(indexed), 600, block_rows=8).search(
        sparse(queries), 5
    )
    dot_products = np.array([(indexed * query).sum(axis=1) for query in queries])
    assert (rows == np.argsort(-dot_products, axis=1, kind="stable")[:, :5]).all()
    assert scores == pytest.approx(
        np.take_along_axis(dot_products, rows, axis=1), rel=1e-12
    )


def test_postings_exclude_frequent_terms_per_language_and_search_stays_exact(
    monkeypatch,
):
    monkeypatch.setattr(block_max, "_POSTINGS_AT_A_TIME", 10, raising=False)
    rng = np.random.RandomState(4)
    term_probs = np.repeat([0.45, 0.01], [40, 60])

    def make_term_matrix(languages):
        has_term = rng.rand(len(languages), 400) < np.kron(
            np.eye(4)[languages], term_probs
        )
        return rng.randint(1, 9, has_term.shape) * has_term

    indexed = make_term_matrix(np.repeat(range(4), [700, 100, 100, 100]))
    queries = make_term_matrix(np.arange(800) % 4)
    queries[:100] += make_term_matrix(np.full(100, 3))
    index = BlockMaxIndex(sparse(indexed), 400, block_rows=32)
    rows, scores = index.search(sparse(queries), 5)
    dot_products = queries @ indexed.T
    assert (rows == np.argsort(-dot_products, axis=1, kind="stable")[:, :5]).all()
    assert (scores == np.take_along_axis(dot_products, rows, axis=1)).all()
    assert index.offsets[-1] < np.count_nonzero(indexed) / 5


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.RandomState(2)
    scores = rng.rand(20_000)
    assert Calibration.fit(
        scores, rng.rand(20_000) < sigmoid(6 * scores - 4)
    ) == pytest.approx((6, -4), abs=0.2)


def test_scores_unseen_texts_by_nearest_neighbours(spark, model):
    texts = [make_comment(seed).upper() for seed in range(1000, 1100)] + [
        "filler " * 50_000 + "zarf snurd"
    ]
    predictions = evaluate_on_texts(
        spark, toxicity.predict_toxicity("text", model), texts
    )
    assert [round(row["score"], 1) for row in predictions] == [
        float(seed % 5 == 0) for seed in range(1000, 1101)
    ]

    query_vectors = toxicity.unit_vectors(
        toxicity.count_terms(pa.array(texts), model.terms), model.weights
    )
    cosines = (
        dense(query_vectors, len(model.terms))
        @ dense(model.vectors, len(model.terms)).T
    )
    assert len(model.doc_ids) == 400
    for row, similarities in zip(predictions, cosines):
        expected = sorted(similarities[similarities > 0], reverse=True)[
            : model.neighbours
        ]
        assert [
            neighbour["similarity"] for neighbour in row["evidence"]
        ] == pytest.approx(expected)
        assert all(
            neighbour["toxic"] == (neighbour["doc_id"] % 5 == 0)
            for neighbour in row["evidence"]
        )


def test_detects_toxicity_in_languages_with_few_toxic_labels(spark):
    # Two additional synthetic languages, as a mapping from syllables to insults.
    insults = {
        "fa gu xi wo be": "quax jibbet wumph",
        "ha cy zo ul ed": "yolp drizk phleg",
    }

    def make_text(syllables, seed, is_toxic):
        return " ".join(words(seed, 40, syllables) + [insults[syllables]] * is_toxic)

    labelled = [(make_comment(seed), seed % 5 == 0) for seed in range(300)]
    labelled += [
        (make_text(language, seed, seed < 3), seed < 3)
        for language in insults
        for seed in range(20)
    ]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(is_toxic)) for doc_id, (_, is_toxic) in enumerate(labelled)],
    )
    prediction_col = toxicity.predict_toxicity(
        "text",
        toxicity.fit(documents(spark, [text for text, _ in labelled]), labels_df),
    )
    for language in insults:
        predictions = evaluate_on_texts(
            spark,
            prediction_col,
            [make_text(language, 1000 + seed, seed < 10) for seed in range(30)],
        )
        assert [row["score"] >= 0.7 for row in predictions] == [True] * 10 + [
            False
        ] * 20
        assert all(
            neighbour["toxic"]
            for row in predictions[:10]
            for neighbour in row["evidence"][:3]
        )
        assert all(row["evidence"] for row in predictions)


def test_large_vocabulary_is_not_truncated(spark):
    # Synthetic placeholders for a large vocabulary of insults.
    toxic_text = " ".join(f"{i:04}zarf" for i in range(2500))
    texts = [
        f"{toxic_text if doc_id < 10 else 'kind'} n{doc_id}" for doc_id in range(40)
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(40)]
    )
    fitted_model = toxicity.fit(documents(spark, texts), labels_df)
    toxic_terms = toxicity.count_terms(pa.array([toxic_text]), fitted_model.terms).terms
    assert (
        len(toxic_terms) == 5000
        and (fitted_model.weights[toxic_terms] > fitted_model.idf[toxic_terms]).all()
    )
    assert fitted_model.vectors.sizes.tolist() == [5001] * 10 + [2] * 30


def test_serialized_model_uses_under_two_bytes_per_example_term(spark):
    docs = documents(spark, [" ".join(words(seed, 2000)) for seed in range(400)])
    fitted_model = toxicity.fit(
        docs, make_labels_df(spark, [(seed, seed % 2) for seed in range(400)])
    )
    (prediction,) = evaluate_on_texts(
        spark,
        toxicity.predict_toxicity("text", fitted_model),
        [" ".join(words(7, 2000))],
    )
    assert prediction["evidence"][0] == {
        "doc_id": 7,
        "similarity": pytest.approx(1),
        "toxic": True,
    }
    assert len(pickle.dumps(fitted_model)) < 2 * fitted_model.vectors.sizes.sum()


def test_packed_counts_round_trip():
    int32_max = 2**31 - 1
    components = [[0, 3, 0, 1], [0, 256, int32_max, 5], [int32_max, 1, 70_000, 255]]
    packed = toxicity.PackedCounts.of(SparseVectors(*map(np.array, components)))
    assert [array.tolist() for array in packed.unpacked()] == components
    assert [array.tolist() for array in packed.only(np.arange(4) > 1).unpacked()] == [
        [0, 1],
        [5],
        [255],
    ]


def test_document_frequencies_include_unlabelled_documents(model):
    (term,) = toxicity.count_terms(pa.array(["zarf"]), model.terms).terms
    doc_freq = sum("zarf" in make_comment(seed) for seed in range(500))
    assert model.idf[term] == pytest.approx(
        1 + np.log((501 + len(EDGE_CASE_TEXTS)) / (1 + doc_freq))
    )


def test_edge_case_texts_are_non_toxic_and_untrained_model_is_neutral(spark, model):
    assert all(
        row["score"] < 0.05 and not row["evidence"]
        for row in evaluate_on_texts(
            spark, toxicity.predict_toxicity("text", model), EDGE_CASE_TEXTS
        )
    )
    untrained_model = toxicity.fit(documents(spark, []), make_labels_df(spark, []))
    assert evaluate_on_texts(
        spark, toxicity.predict_toxicity("text", untrained_model), ["zarf"]
    ) == [{"score": 0.5, "evidence": []}]
