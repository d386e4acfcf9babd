"""Tests for raking (iterative proportional fitting) against target marginals and a NumPy reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import mixing
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, make_prose

TWO_DIMENSIONS = {"source": "source", "lang": "lang"}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(4000):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        text = make_prose(doc_id, rng.randint(20, 40))
        rows.append(
            (doc_id, text, rng.choice("aab" if source == "web" else "ab"), source)
        )
    return documents(spark, rows + rows[:5] + [(None, "no id")])


def compute_token_shares(rows, dimension, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row["n_tokens"] * row[weight_col]
    return {value: tokens / totals.total() for value, tokens in totals.items()}


def test_sample_matches_all_three_marginals_without_python_udfs(docs, capsys):
    shares = {"source": {"web": 2, "books": 1, None: 1}, "lang": {"a": 0.5, "b": 0.5}}
    result_df = mixing.mixture(docs, shares=shares, budget=0.4)
    rows = collect_by_id(result_df).values()
    assert len(rows) == 4000
    for weight_col, tolerance in (("probability", 1e-3), ("keep", 0.03)):
        assert compute_token_shares(rows, "source", weight_col) == pytest.approx(
            {"web": 0.5, "books": 0.25, None: 0.25}, abs=tolerance
        )
        assert compute_token_shares(rows, "lang", weight_col) == pytest.approx(
            shares["lang"], abs=tolerance
        )
        sampled_fraction = np.average(
            [row[weight_col] for row in rows], weights=[row["n_tokens"] for row in rows]
        )
        assert sampled_fraction == pytest.approx(0.4, abs=tolerance)
    smoothed = (
        np.bincount([row["topic"] for row in rows], [row["n_tokens"] for row in rows])
        ** mixing.SMOOTHING
    )
    assert compute_token_shares(rows, "topic", "probability") == pytest.approx(
        dict(enumerate(smoothed / smoothed.sum())), abs=1e-3
    )
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("cells_per_task", [100, 0])
def test_probabilities_match_numpy_raking(spark, monkeypatch, cells_per_task):
    monkeypatch.setattr(mixing, "CELLS_PER_TASK", cells_per_task)
    tokens = np.array([[60, 30], [20, 15]])
    rows = [
        (2 * i + j, "w " * tokens[i, j], "ab"[j], ["web", None][i])
        for i in (0, 1)
        for j in (0, 1)
    ]
    fitted = tokens.astype(float)
    for axis in (1, 0) * 50:
        fitted *= 0.2 * tokens.sum() / 2 / fitted.sum(axis=axis, keepdims=True)
    uniform_shares = {"source": {"web": 1, None: 1}, "lang": {"a": 1, "b": 1}}
    rows_by_id = collect_by_id(
        mixing.mixture(
            documents(spark, rows), TWO_DIMENSIONS, uniform_shares, budget=0.2
        )
    )
    assert [rows_by_id[cell]["probability"] for cell in range(4)] == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-3
    )


def test_fully_retains_rare_source_and_drops_unlisted_source(spark):
    rows = [
        (-3, make_prose(1, 50_000), "a", "web"),
        (-2, "rare", "a", "books"),
        (-1, "unlisted", "a", "chat"),
    ]
    edge_case_rows = [
        (doc_id, text, "a", "books") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows_by_id = collect_by_id(
        mixing.mixture(
            documents(spark, rows + edge_case_rows),
            {"source": "source"},
            {"source": {"web": 1, "books": 1}},
        )
    )
    assert [
        rows_by_id[doc_id]["probability"] for doc_id in range(-3, 7)
    ] == pytest.approx([0.25, 1, 0, 0, 0, 0, 1, 1, 1, 1], abs=1e-3)


def test_rejects_shares_for_unknown_dimension(docs):
    with pytest.raises(ValueError, match="dimensions"):
        mixing.mixture(docs, TWO_DIMENSIONS, {"topic": {0: 1}})
