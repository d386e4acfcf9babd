"""Tests for weighted MinHash deduplication against brute-force weighted Jaccard similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import near_duplicates
from skyledger.llm.shingles import Shingles, WeightedSampler
from skyledger.operators.skew import ROWS_PER_LANE, spread_join
from tests.llm.texts import EDGE_CASE_TEXTS, documents, make_prose, words


def shingles_of(text):
    tokens = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(
        tuple(tokens[i : i + 5]) or text or "" for i in range(max(1, len(tokens) - 4))
    )


def reference_classes(texts):
    shingle_counts = [shingles_of(text) for text in texts]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    vectors = [
        {s: n * (2 - math.log(doc_freq[s], len(texts))) for s, n in counts.items()}
        for counts in shingle_counts
    ]
    totals, classes = [sum(vector.values()) for vector in vectors], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        intersection = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        if intersection / (totals[a] + totals[b] - intersection) >= 0.8:
            min_id, max_id = sorted((classes[a], classes[b]))
            classes = [
                min_id if class_id == max_id else class_id for class_id in classes
            ]
    return list(enumerate(classes))


def mutate_text(tokens, num_edits, seed):
    mutated = list(tokens)
    for position in random.Random(seed).sample(range(len(mutated)), num_edits):
        mutated[position] = f"edit{seed}x{position}"
    return " ".join(mutated)


@pytest.mark.parametrize("noise", [0.1, 0.5, 1.5])
def test_minhash_collision_rate_matches_weighted_jaccard(noise):
    rng = np.random.RandomState(1)
    sampler = WeightedSampler(1500)
    shingles = rng.randint(2**64, size=700, dtype=np.uint64)
    weights_a = rng.lognormal(size=700).astype(np.float32)
    weights_b = weights_a * rng.lognormal(sigma=noise, size=700).astype(np.float32)
    collision_rate = (
        sampler(shingles, weights_a) == sampler(shingles[::-1].copy(), weights_b[::-1])
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.04,
    )


def test_counts_shingles_per_text():
    texts = ["a b c d e f a b c d e", "A b", "b a", "a b", "", "?!", "x " * 9]
    shingles = Shingles.of(pa.array(texts), 5)
    assert len(shingles.distinct) == len(set().union(*map(shingles_of, texts)))
    for i, text in enumerate(texts):
        assert sorted(shingles.counts[shingles.owners == i]) == sorted(
            shingles_of(text).values()
        )


def test_duplicate_classes_match_brute_force(spark):
    tokens = words(1, 600)
    boilerplate = make_prose(2, 150)
    long_doc_tokens = words(3, 20_000)
    texts = [" ".join(tokens[start : start + 200]) for start in range(0, 300, 15)]
    texts += [mutate_text(words(4, 300), seed % 11, seed) for seed in range(60)]
    texts += [f"{boilerplate} {make_prose(seed // 2, 40)}" for seed in range(20, 60)]
    texts += [
        " ".join(long_doc_tokens),
        mutate_text(long_doc_tokens, 50, 1),
        "la " * 50,
        "la " * 55,
        "la " * 200,
    ]
    texts += [make_prose(5, 30)] * 70 + EDGE_CASE_TEXTS * 2
    random.Random(6).shuffle(texts)
    docs = documents(spark, [*texts, (0, texts[0]), (None, texts[1])])
    expected = reference_classes(texts)
    assert (
        sorted(near_duplicates.duplicate_classes(docs, shard_bytes=40_000).collect())
        == expected
    )
    assert 30 < len({class_id for _, class_id in expected}) < 70


def test_skewed_class_is_not_split_or_merged_with_small_classes(spark):
    size = 3 * ROWS_PER_LANE
    texts = [f"{make_prose(9, 60)} own{seed}" for seed in range(size)]
    texts += [make_prose(seed // 2, 60) for seed in range(20, 60)]
    expected = [0] * size + [size + i // 2 * 2 for i in range(40)]
    classes_df = near_duplicates.duplicate_classes(documents(spark, texts))
    assert sorted(classes_df.collect()) == list(enumerate(expected))


@pytest.fixture
def one_bucket(monkeypatch):
    """Assign all documents to a single bucket, with the first document as its pivot."""

    def assign_single_bucket(vectors_df, *_):
        return vectors_df.select(
            "doc_id", F.col("doc_id").alias("content")
        ).withColumns({"central": F.lit(1), "bucket": F.lit(0)})

    monkeypatch.setattr(near_duplicates, "_buckets", assign_single_bucket)


def test_finds_duplicates_that_do_not_match_bucket_pivot(spark, one_bucket):
    texts = [mutate_text(words(seed % 5, 200), seed % 7, seed) for seed in range(50)]
    # Most of these meet the similarity threshold only against the shortest variants.
    texts += [
        f"{make_prose(7, 200)} {make_prose(100 + suffix_len, suffix_len)}"
        for suffix_len in range(0, 45, 3)
    ]
    assert sorted(
        near_duplicates.duplicate_classes(documents(spark, texts)).collect()
    ) == reference_classes(texts)


def test_low_weight_member_of_largest_class_matches_higher_weight_non_members(
    spark, one_bucket
):
    texts = [
        f"{make_prose(7, 200)} {make_prose(100 + suffix_len, suffix_len)}"
        for suffix_len in (12, 0, 1, 2, 20, 21, 22, 60)
    ]
    expected = reference_classes(texts)
    assert [class_id for _, class_id in expected] == [0] * 7 + [7]
    assert (
        sorted(near_duplicates.duplicate_classes(documents(spark, texts)).collect())
        == expected
    )


def test_prunes_candidate_pairs_just_below_threshold(spark, one_bucket, monkeypatch):
    join_row_counts = []

    def counting_join(*args):
        joined_df = spread_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(near_duplicates, "spread_join", counting_join)
    template = words(8, 200)
    texts = [
        " ".join(template + [f"own{seed}x{position}" for position in range(20)])
        for seed in range(300)
    ]
    # Add each template shingle as its own document, with a much lower total weight than those above.
    texts += [" ".join(template[start : start + 5]) for start in range(196)]
    assert near_duplicates.deduplicate(documents(spark, texts)).count() == len(texts)
    assert 0 < sum(join_row_counts) < 20 * len(texts)
