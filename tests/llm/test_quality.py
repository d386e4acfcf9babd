"""Tests for importance resampling against reference n-gram counts and the expected sampling distribution."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import quality
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, make_prose, words


def make_low_quality_text(seed):
    return [
        " | ".join(words(seed, 80)),
        make_prose(seed, 80).upper(),
        f"{words(seed, 1)[0]} " * 80,
    ][seed % 3]


def test_keeps_clean_documents_and_drops_low_quality_ones(spark):
    texts = [make_prose(seed, 100) for seed in range(300)] + [make_prose(0, 30_000)]
    texts += [make_low_quality_text(seed) for seed in range(60)]
    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS[:3], (0, texts[0]), (None, "no id")]
    )
    rows_by_id = collect_by_id(
        quality.resample(docs, docs.filter("doc_id < 150 or doc_id is null"))
    )
    rows = [rows_by_id[doc_id] for doc_id in range(len(rows_by_id))]
    assert [row["keep"] for row in rows] == [True] * 301 + [False] * 63
    ranked = sorted(rows[:-3], key=lambda row: -row["gumbel_key"]) + rows[-3:]
    assert [row["rank"] for row in ranked] == list(range(1, 365))

    ngrams = [quality.hashed_ngrams(pa.array([text]), 16)[1].ravel() for text in texts]
    target_counts, raw_counts = (
        np.bincount(np.concatenate(subset), minlength=1 << 16)
        for subset in (ngrams[:150], ngrams)
    )
    smoothing = 10 * len(raw_counts) / (target_counts.sum() + 10 * len(raw_counts))
    models = [
        (1 - smoothing) * counts / counts.sum() + smoothing / len(raw_counts)
        for counts in (target_counts, raw_counts)
    ]
    expected = [
        np.log(models[0][doc_ngrams]).sum() - np.log(models[1][doc_ngrams]).sum()
        for doc_ngrams in ngrams
    ]
    assert [row["log_weight"] for row in rows] == pytest.approx(
        expected + [0, 0, 0], abs=1e-6
    )


def test_samples_documents_in_proportion_to_weight(spark):
    docs = documents(spark, ["lo"] * 20_000 + ["ka"] * 20_000)
    sampled_df = quality.resample(docs, docs.filter("doc_id < 25000"), k=2000).filter(
        "keep"
    )
    in_first_group = [
        row.doc_id < 20_000 for row in sampled_df.select("doc_id").collect()
    ]
    assert len(in_first_group) == 2000
    # The first group's unigram and bigram are each 4x as likely in the target; shape features are identical.
    assert np.mean(in_first_group) == pytest.approx(16 / 17, abs=0.02)


def test_empty_target_keeps_all_non_blank_documents(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert collect_by_id(quality.select_similar(docs, docs.limit(0))) == collect_by_id(
        docs.filter("doc_id > 2")
    )
