"""Similarity digests from statistically improbable features (Roussev, 2010).

Each 64-byte window of a text is assigned an entropy class, and classes are ranked by their rarity
in the corpus. Windows that are the rarest in enough overlapping neighbourhoods are selected as features
and inserted into a sequence of Bloom filters. Similarity is the bit overlap between two texts' filters.
Digests are comparable only if they were built with the same ranks, so store the ranks alongside them.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.llm.batches import (
    combine_hashes,
    iter_chunks,
    mix64,
    sizes_to_offsets,
    is_run_start,
    unpack,
)
from skyledger.operators.skew import ensure_parallelism

# Parameters from the paper.
WINDOW = 64
ENTROPY_CLASSES = 1001
NEIGHBOURHOOD = 64
MIN_POPULARITY = 16
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# Bit overlap counts only if it exceeds the expected random overlap by this many standard deviations.
NOISE_SIGMAS = 4
# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 17
# Entropy is accumulated in fixed point so that a window's class does not depend on the preceding bytes.
_FIXED_POINT_BITS = 16
_COUNTS = np.arange(WINDOW + 1)
_ENTROPY_TERMS = (
    _COUNTS / WINDOW * np.log2(WINDOW / np.maximum(_COUNTS, 1)) / np.log2(WINDOW)
)
_ENTROPY_DELTAS = np.diff(
    np.round(_ENTROPY_TERMS * ((ENTROPY_CLASSES - 1) << _FIXED_POINT_BITS))
).astype(np.int32)


def fit_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy classes by frequency over all windows in the corpus, rarest first.

    Ties are broken by ascending entropy, so an empty DataFrame ranks all classes in entropy order.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for _, texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                totals += np.bincount(
                    entropy_classes(*unpack(texts, np.uint8)), minlength=len(totals)
                )
        seen_classes = np.flatnonzero(totals[:-1])
        yield pa.record_batch(
            {"entropy": seen_classes, "windows": totals[seen_classes]}
        )

    counts_df = ensure_parallelism(docs.select("text"), "text").mapInArrow(
        count_windows, "entropy long, windows long"
    )
    counts_by_class = dict(counts_df.groupBy("entropy").sum("windows").collect())
    counts = [counts_by_class.get(entropy, 0) for entropy in range(ENTROPY_CLASSES)]
    return np.argsort(counts, kind="stable").argsort()


def fingerprint(text: ColumnOrName, ranks: np.ndarray) -> Column:
    """Return each text's similarity digest: Base64-encoded Bloom filters, about one per 9 KB of text.

    Identical texts have identical digests. A null or empty text has an empty digest, and a text shorter
    than one window is hashed as a single feature.
    """

    @F.arrow_udf("string")
    def digest_batch(texts: pa.Array) -> pa.Array:
        digests = [
            digest
            for _, chunk in iter_chunks(texts, _CHUNK_BYTES)
            for digest in compute_digests(chunk, ranks)
        ]
        return pa.array(digests, pa.string())

    return digest_batch(text)


def digest_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return a score from 0 to 1 for the containment of the smaller digest in the larger one.

    An excerpt therefore scores high against its source text. Identical digests score 1, even if empty;
    an empty digest scores 0 against a non-empty one. Nulls are treated as empty.
    """

    @F.arrow_udf("double")
    def compare_batch(first_digests: pa.Array, second_digests: pa.Array) -> pa.Array:
        digest_lists = (
            digests.fill_null("").to_pylist()
            for digests in (first_digests, second_digests)
        )
        return pa.array(map(compare, *digest_lists), pa.float64())

    return compare_batch(first, second)


def entropy_classes(content: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window ending at each byte, or `ENTROPY_CLASSES` for incomplete windows."""
    size = len(content)
    padded = np.append(content, np.zeros(WINDOW, np.uint8))
    # Count each byte's other occurrences in the window ending at it and in the window starting at it.
    counts_before = np.zeros(size + WINDOW, np.uint8)
    counts_after = np.zeros(size, np.uint8)
    for distance in range(1, WINDOW):
        is_equal = (content == padded[distance : size + distance]).view(np.uint8)
        counts_before[distance : size + distance] += is_equal
        counts_after += is_equal
    deltas = _ENTROPY_DELTAS.take(counts_before[:size])
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(counts_after[:-WINDOW])
    classes = deltas.cumsum(dtype=np.int32) >> _FIXED_POINT_BITS
    for start in sizes_to_offsets(sizes):
        classes[start : start + WINDOW - 1] = ENTROPY_CLASSES
    return classes


def select_popular_windows(ranks: np.ndarray) -> np.ndarray:
    """Return the positions that hold the leftmost minimum rank in at least `MIN_POPULARITY` neighbourhoods."""
    padded = np.pad(ranks, NEIGHBOURHOOD - 1, constant_values=ENTROPY_CLASSES)
    position_bits = len(padded).bit_length()
    dtype = np.min_scalar_type((ENTROPY_CLASSES + 1) << position_bits)
    minima = (padded.astype(dtype) << position_bits) | np.arange(
        len(padded), dtype=dtype
    )
    for level in range(NEIGHBOURHOOD.bit_length() - 1):
        minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
    run_starts = np.flatnonzero(is_run_start(minima))
    selected = minima[
        run_starts[np.diff(run_starts, append=len(minima)) >= MIN_POPULARITY]
    ].astype(np.int64)
    selected = selected[selected >> position_bits < ENTROPY_CLASSES]
    return (selected & ((1 << position_bits) - 1)) - (NEIGHBOURHOOD - 1)


def compute_digests(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    """Compute the digest of each text in a chunk."""
    content, sizes = unpack(texts, np.uint8)
    offsets = sizes_to_offsets(sizes)
    window_ranks = (
        np.append(ranks, ENTROPY_CLASSES)
        .astype(np.uint16)
        .take(entropy_classes(content, sizes))
    )
    window_ends = select_popular_windows(window_ranks)
    u64_blocks = content[window_ends[:, None] + np.arange(1 - WINDOW, 1)].view("<u8")
    hashes = mix64(
        combine_hashes(np.arange(WINDOW // 8, dtype=np.uint64), u64_blocks)
    ).sum(axis=1)

    short_text_ids = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    short_text_hashes = [
        xxhash.xxh3_64_intdigest(content[offsets[i] : offsets[i + 1]])
        for i in short_text_ids
    ]
    text_ids = np.append(offsets.searchsorted(window_ends, "right") - 1, short_text_ids)
    hashes = np.append(hashes, np.array(short_text_hashes, np.uint64))
    # Deduplicate features within each text, preserving first-occurrence order.
    unique_idx = np.sort(
        np.unique(
            combine_hashes(text_ids.astype(np.uint64), hashes), return_index=True
        )[1]
    )
    unique_idx = unique_idx[text_ids[unique_idx].argsort(kind="stable")]
    return _build_bloom_digests(hashes[unique_idx], text_ids[unique_idx], len(sizes))


def _build_bloom_digests(
    hashes: np.ndarray, text_ids: np.ndarray, text_count: int
) -> list[str]:
    feature_counts = np.bincount(text_ids, minlength=text_count)
    offsets = sizes_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_ids = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - sizes_to_offsets(feature_counts)[text_ids])
        // FEATURES_PER_FILTER
    )
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(
        FILTER_BITS.bit_length() - 1
    )
    bits = np.zeros((offsets[-1], FILTER_BITS), bool)
    bits[filter_ids[:, None], (hashes[:, None] >> shifts) % FILTER_BITS] = True
    filters = np.packbits(bits, axis=1)
    return [
        b64encode(filters[start:stop].tobytes()).decode()
        for start, stop in zip(offsets, offsets[1:])
    ]


def _decode_digest(digest: str) -> tuple[np.ndarray, np.ndarray]:
    filters = np.frombuffer(b64decode(digest), np.uint64).reshape(-1, FILTER_BITS // 64)
    return filters, np.bitwise_count(filters).sum(axis=1, dtype=float)


def compare(first: str, second: str) -> float:
    """Return the mean best-match score of the smaller digest's filters in the larger, weighted by set bits."""
    if first == second or not (first and second):
        return float(first == second)
    decoded = map(_decode_digest, sorted([first, second]))
    (query_filters, query_bits), (target_filters, target_bits) = sorted(
        decoded, key=lambda digest: digest[1].sum()
    )
    weighted_sum = 0.0
    for bloom_filter, set_bits in zip(query_filters, query_bits):
        overlap = np.bitwise_count(target_filters & bloom_filter).sum(
            axis=1, dtype=float
        )
        expected = set_bits * target_bits / FILTER_BITS
        variance = (
            expected * (1 - set_bits / FILTER_BITS) * (1 - target_bits / FILTER_BITS)
        )
        noise_threshold = expected + NOISE_SIGMAS * np.sqrt(variance)
        # Require at least one full feature's worth of overlapping bits, even for very sparse filters.
        is_significant = (overlap > noise_threshold) & (
            overlap >= min(set_bits, BITS_PER_FEATURE)
        )
        weighted_sum += set_bits * ((overlap - expected) / (set_bits - expected))[
            is_significant
        ].max(initial=0)
    return min(1.0, weighted_sum / query_bits.sum())
