"""Select documents similar to a target set using importance resampling (DSIR; Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams: one on the target documents
and one on the full raw corpus. A document's importance weight is the ratio of its probabilities
under the two models. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.llm import corpus
from skyledger.llm.batches import (
    WordSpans,
    combine_hashes,
    iter_chunks,
    mix64,
    is_run_start,
    sizes_to_segment_ids,
    pack,
    unpack,
)
from skyledger.operators.ordered import with_global_row_number
from skyledger.operators.skew import ensure_parallelism
from skyledger.sources.scratch import materialize_parquet

BUCKET_BITS = 16
# Additive smoothing per bucket, applied to both models after scaling the raw counts to the target total.
PSEUDO_COUNT = 10.0
# A document is similar to the target if its target-to-raw perplexity ratio is at most this value.
MAX_PERPLEXITY_RATIO = 1.1
# The method assumes passages of equal length. Log weights of longer documents are normalised to
# this many n-grams; otherwise length would dominate quality.
PASSAGE_N_GRAMS = 256
_PIECES = 64
_LONG_TOKEN = 16
# Classes 0-4: punctuation, digit, uppercase letter, lowercase letter and non-ASCII byte.
_BYTE_CLASSES = np.array(
    [char.isalnum() + char.isalpha() + char.islower() for char in map(chr, range(128))]
    + [4] * 128
)


def fit_log_ratios(flagged_df: DataFrame, bucket_bits: int = BUCKET_BITS) -> np.ndarray:
    """Return the log ratio of target probability to raw corpus probability for each hash bucket.

    `flagged_df` has a `text` column and the booleans `in_raw` and `in_target`; a text may be in both.
    All texts are counted. If there is no target text or no raw text, all log ratios are 0.
    """
    bucket_count = 1 << bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, bucket_count), np.int64)
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                text_indices, features = hashed_ngrams(texts, bucket_bits)
                for total, flag_col in zip(totals, ("in_target", "in_raw")):
                    is_member = (
                        batch[flag_col][rows]
                        .fill_null(False)
                        .to_numpy(zero_copy_only=False)
                    )
                    member_features = features.compress(is_member[text_indices], axis=1)
                    total += np.bincount(
                        member_features.ravel(), minlength=bucket_count
                    )
        counts = pack(totals.ravel(), np.full(_PIECES, totals.size // _PIECES))
        yield pa.record_batch({"piece": np.arange(_PIECES), "counts": counts})

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            unpack(batch["counts"], np.int64)[0].reshape(len(batch), -1)
            for batch in batches
        )
        total = sum(partial.sum(axis=0) for partial in partials)
        yield pa.record_batch({"piece": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "piece long, counts binary"
    partial_df = flagged_df.select("text", "in_raw", "in_target").mapInArrow(
        count_ngrams, schema
    )
    merged = (
        partial_df.groupBy("piece")
        .applyInArrow(merge_counts, schema)
        .toArrow()
        .sort_by("piece")
    )
    target, raw = unpack(merged["counts"], np.int64)[0].reshape(2, -1)
    if not (target.any() and raw.any()):
        return np.zeros(bucket_count)
    return np.log(
        (target + PSEUDO_COUNT) / (raw * (target.sum() / raw.sum()) + PSEUDO_COUNT)
    )


def score_importance(text: ColumnOrName, log_ratios: np.ndarray) -> Column:
    """Return a struct of `n_grams` and `log_weight` for the full text; both are 0 for null or empty text."""

    @F.arrow_udf("n_grams long, log_weight double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        log_weights = np.zeros(len(texts))
        for rows, chunk in iter_chunks(texts):
            text_indices, features = hashed_ngrams(
                chunk, len(log_ratios).bit_length() - 1
            )
            counts[rows] = len(features) * np.bincount(
                text_indices, minlength=len(chunk)
            )
            log_weights[rows] = np.bincount(
                text_indices, log_ratios.take(features).sum(axis=0), len(chunk)
            )
        return pa.StructArray.from_arrays(
            [counts, log_weights], ["n_grams", "log_weight"]
        )

    return compute_log_weights(text)


def resample(
    docs: DataFrame, target_ids: DataFrame, k: int | None = None, seed: str = "quality"
) -> DataFrame:
    """Sample `k` documents similar to those whose `doc_id` is in `target_ids`.

    Returns `n_grams`, `log_weight`, `gumbel_key`, a 1-based `rank` and `keep` for each document.
    `k` defaults to the number of documents within `MAX_PERPLEXITY_RATIO`, so a clean corpus is kept
    in full and a noisy one shrinks by its number of low-quality documents.

    Null and blank texts have a null key, rank last and are never kept. Ties are broken by id. Rows with
    a null id are dropped and the rest are deduplicated by id. If there is no target text, all weights
    are equal. Empty input produces an empty result.
    """
    texts_df = ensure_parallelism(corpus.select_texts(docs), "doc_id")
    targets_df = materialize_parquet(target_ids.select("doc_id").distinct(), "targets")
    flagged_df = corpus.with_membership_flag(
        texts_df, targets_df, "in_target"
    ).withColumn("in_raw", F.lit(True))
    scored_df = texts_df.select(
        "doc_id", score_importance("text", fit_log_ratios(flagged_df)).alias("weight")
    )
    scored_df = materialize_parquet(scored_df.select("doc_id", "weight.*"), "weights")

    has_text = F.col("n_grams") > 0
    if k is None:
        min_log_weight = -math.log(MAX_PERPLEXITY_RATIO) * F.col("n_grams")
        k = scored_df.filter(has_text & (F.col("log_weight") >= min_log_weight)).count()
    noise = -F.log(-F.log(corpus.uniform("doc_id", seed)))
    passage_count = F.greatest(F.col("n_grams") / PASSAGE_N_GRAMS, F.lit(1.0))
    keyed_df = scored_df.withColumn(
        "gumbel_key", F.when(has_text, F.col("log_weight") / passage_count + noise)
    )
    ranked_df = with_global_row_number(
        keyed_df, [F.desc_nulls_last("gumbel_key"), "doc_id"], "rank"
    )
    return ranked_df.withColumn("keep", has_text & (F.col("rank") <= k))


def select_similar(
    docs: DataFrame, target_ids: DataFrame, k: int | None = None
) -> DataFrame:
    """Return the documents selected by `resample`, with all their columns."""
    docs = corpus.deduplicate_by_id(docs)
    return corpus.only(docs, resample(docs, target_ids, k).filter("keep"))


def hashed_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's text index and the hash buckets of its unigram, bigram and shape features.

    Tokens are case-sensitive words and runs of punctuation. A token identical to the previous one is
    replaced by a sentinel, so consecutive repetition maps to one feature regardless of the word.
    Similarly, the shape feature (token length and class of the last character) captures all-caps or
    number-heavy text whose individual words are too rare to count.
    """
    words = WordSpans.of(texts, with_symbols=True)
    tokens = words.hashed()
    text_indices = sizes_to_segment_ids(words.counts)
    is_text_start = is_run_start(text_indices)
    tokens *= is_text_start | is_run_start(tokens)
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[is_text_start] = 1
    byte_classes = _BYTE_CLASSES.take(
        words.content.take(words.starts + words.lengths - 1)
    )
    shapes = mix64(
        (np.minimum(words.lengths, _LONG_TOKEN) << 8 | byte_classes).view(np.uint64)
    )
    feature_hashes = np.stack([tokens, combine_hashes(prev_tokens, tokens), shapes])
    return text_indices, (feature_hashes >> np.uint64(64 - bucket_bits)).view(np.int64)
