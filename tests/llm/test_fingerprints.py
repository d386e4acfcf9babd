"""Tests for similarity digests, using naive sliding-window references and texts with known overlap."""

import math
import random
from base64 import b64decode
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import fingerprints
from skyledger.llm.batches import unpack
from skyledger.llm.fingerprints import (
    ENTROPY_CLASSES,
    compare,
    compute_digests,
    entropy_classes,
)
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_on_texts, documents, make_prose

RANKS = np.random.RandomState(1).permutation(ENTROPY_CLASSES)


def digest(text):
    return compute_digests(pa.array([text]), RANKS)[0]


def get_entropy_classes(texts):
    classes = entropy_classes(*unpack(pa.array(texts, pa.string()), np.uint8))
    return classes[classes < ENTROPY_CLASSES]


def test_rolling_entropy_matches_per_window_entropy():
    texts = [
        make_prose(1, 80),
        "short",
        "é" * 90,
        "a" * 64,
        "".join(map(chr, range(128))),
    ]
    windows = [
        data[start : start + 64]
        for data in map(str.encode, texts)
        for start in range(len(data) - 63)
    ]
    expected = [
        -sum(n / 64 * math.log2(n / 64) for n in Counter(window).values()) / 6 * 1000
        for window in windows
    ]
    assert get_entropy_classes(texts) + 0.5 == pytest.approx(expected, abs=0.501)


def test_select_popular_windows_matches_brute_force_voting():
    ranks = random.Random(2).choices(range(300), k=2000)
    neighbourhoods = (
        range(max(start, 0), min(start + 64, len(ranks)))
        for start in range(-63, len(ranks))
    )
    votes = Counter(
        min(positions, key=ranks.__getitem__) for positions in neighbourhoods
    )
    expected = sorted(position for position, count in votes.items() if count >= 16)
    assert (
        fingerprints.select_popular_windows(np.array(ranks, np.uint16)).tolist()
        == expected
    )


def test_digest_is_independent_of_other_texts_in_batch():
    texts = [
        make_prose(seed, size) for seed, size in enumerate((300, 0, 3, 12, 5000, 14))
    ]
    assert compute_digests(pa.array(texts), RANKS) == [digest(text) for text in texts]
    assert all(map(digest, texts[2:])) and len(b64decode(digest(texts[4]))) > 2 * 256


def test_similarity_approximates_text_overlap():
    text = make_prose(1, 1200)
    other_text = make_prose(2, 1200)
    for overlap_ratio in (0.25, 0.5, 0.75):
        split_index = int(overlap_ratio * len(text))
        edited_digest = digest(text[:split_index] + other_text[split_index:])
        assert (
            compare(digest(text), edited_digest)
            == compare(edited_digest, digest(text))
            == pytest.approx(overlap_ratio, abs=0.12)
        )
    assert compare(digest(text), digest(other_text)) == 0
    long_text = make_prose(3, 200_000)
    assert compare(digest(long_text[500_000:503_000]), digest(long_text)) > 0.45


def test_fit_ranks_orders_entropy_classes_by_corpus_frequency(spark):
    texts = [make_prose(1, 400), make_prose(1, 400), make_prose(2, 30_000)]
    counts = np.bincount(get_entropy_classes(texts), minlength=ENTROPY_CLASSES)
    ranks = fingerprints.fit_ranks(documents(spark, texts + EDGE_CASE_TEXTS))
    assert counts[ranks.argsort()].tolist() == sorted(counts)
    assert fingerprints.fit_ranks(documents(spark, [])).tolist() == list(
        range(ENTROPY_CLASSES)
    )


def test_column_functions_handle_edge_case_texts(spark):
    digest_column = fingerprints.fingerprint("text", RANKS)
    actual = evaluate_on_texts(
        spark,
        F.struct(
            digest_column.alias("digest"),
            fingerprints.digest_similarity(digest_column, F.lit("")).alias("near"),
        ),
        EDGE_CASE_TEXTS,
    )
    assert actual == [
        {"digest": digest(text or ""), "near": float(not text)}
        for text in EDGE_CASE_TEXTS
    ]
