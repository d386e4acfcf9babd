"""TF-IDF vectors of word shingles, and consistent weighted sampling of those vectors.

Document frequencies are exact and corpus-wide. Each document shard pre-aggregates its shingle counts,
which are shuffled to hash buckets, summed and cogrouped back with the shard. Even the most frequent
shingle therefore reaches its bucket only once per shard, and the texts are shuffled only once.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import corpus
from skyledger.llm.batches import (
    WordSpans,
    combine_hashes,
    iter_chunks,
    mix64,
    sizes_to_offsets,
    is_run_start,
    sizes_to_segment_ids,
    pack,
    unpack,
)

SHARD_BYTES = 2 << 20
_SHARDS_PER_BUCKET = 2
# The high bits of a shingle's hash determine its bucket, so only the low bytes need to be shuffled.
# About one shingle in 200 million collides on these bytes with another in the same bucket.
_SHUFFLED_BYTES = 6
_POOL_BITS = 12
_SHINGLES_PER_BATCH = 512

_VECTORS_SCHEMA = (
    "doc_id long, weight double, shared double, shingles binary, weights binary"
)


class Shingles(NamedTuple):
    """A sparse matrix of shingle `counts`, with one row per text and one column per distinct shingle.

    `owners` holds the text indices, and `places` the indices into the sorted `distinct` shingle hashes.
    """

    distinct: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Shingles:
        """Count the shingles in each text. A text with fewer than `width` words, or none, is one shingle."""
        hashes, sizes = zip(
            *(_shingle_hashes(chunk, width) for _, chunk in iter_chunks(texts))
        )
        distinct, shingle_indices = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        entries = np.sort(
            sizes_to_segment_ids(np.concatenate(sizes)) << 32 | shingle_indices
        )
        run_starts = np.flatnonzero(is_run_start(entries))
        counts = np.diff(run_starts, append=len(entries))
        return cls(
            distinct,
            entries[run_starts] >> 32,
            entries[run_starts] & 0xFFFFFFFF,
            counts,
        )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans.of(pc.utf8_lower(texts))
    padding = np.maximum(width - words.counts, 0)
    padded = np.insert(words.hashed(), np.repeat(np.cumsum(words.counts), padding), 0)
    hashes = padded
    for offset in range(1, width):
        hashes = combine_hashes(hashes[:-1], padded[offset:])
    sizes = words.counts + padding - (width - 1)
    hashes = mix64(
        hashes.take(np.arange(sizes.sum()) + (width - 1) * sizes_to_segment_ids(sizes))
    )
    no_word_rows = np.flatnonzero(words.counts == 0)
    text_hashes = [
        xxhash.xxh3_64_intdigest(text)
        for text in texts.take(no_word_rows).cast(pa.binary()).to_pylist()
    ]
    hashes[sizes_to_offsets(sizes)[no_word_rows]] = np.array(text_hashes, np.uint64)
    return hashes, sizes


def scaled_idf(doc_freqs: np.ndarray, doc_count: int) -> np.ndarray:
    """Return `ln(doc_count / doc_freqs)`, rescaled from 1 (in every document) to 2 (in only one).

    Duplicates inflate the document frequency of their own shingles. Without the floor, the text shared by
    a large cluster would have negligible weight compared with the few words in which its members differ.
    """
    return 2 - np.log(doc_freqs) / math.log(max(doc_count, 2))


def build_candidate_vectors(
    texts_df: DataFrame,
    width: int,
    min_shared_ratio: float,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build TF-IDF vectors for documents with at least `min_shared_ratio` of their weight in shared shingles.

    Documents below that ratio cannot reach that similarity with any other. `weight` is the vector's total
    weight, and `shared` is the weight of shingles that also occur in other documents. Only shared shingles
    are stored, rarest first, in `shingles` (uint64) and `weights` (float32).
    """
    doc_count = texts_df.count()
    shard_count = corpus.shard_count(texts_df, shard_bytes)
    bucket_count = -(-shard_count // _SHARDS_PER_BUCKET)

    def count_shingles(shard: pa.Table) -> pa.Table:
        shingles = Shingles.of(shard["text"], width)
        bucket_ids = (
            (shingles.distinct >> np.uint64(32)) * np.uint64(bucket_count)
        ) >> np.uint64(32)
        buckets, sizes = np.unique(bucket_ids.astype(np.int64), return_counts=True)
        low_bytes = (
            shingles.distinct.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, :_SHUFFLED_BYTES]
        )
        counts = np.bincount(shingles.places).astype(np.float32)
        routing_cols = {
            "bucket": buckets,
            "shard": pa.repeat(shard["shard"][0], len(buckets)),
        }
        keys = pack(low_bytes.ravel(), sizes * _SHUFFLED_BYTES)
        return pa.table(routing_cols | {"keys": keys, "counts": pack(counts, sizes)})

    def merge_counts(bucket: pa.Table) -> pa.Table:
        counts, sizes = unpack(bucket["counts"], np.float32)
        keys = np.zeros((len(counts), 8), np.uint8)
        keys[:, :_SHUFFLED_BYTES] = unpack(bucket["keys"], np.uint8)[0].reshape(
            -1, _SHUFFLED_BYTES
        )
        _, shingle_indices = np.unique(keys.view("<u8").ravel(), return_inverse=True)
        totals = (
            np.bincount(shingle_indices, counts)
            .astype(np.float32)
            .take(shingle_indices)
        )
        return pa.table(
            {
                "home": bucket["shard"],
                "sender": bucket["bucket"],
                "totals": pack(totals, sizes),
            }
        )

    def vectorize_shard(shard: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        shingles = Shingles.of(shard["text"], width)
        doc_freqs = unpack(bucket_totals.sort_by("sender")["totals"], np.float32)[
            0
        ].take(shingles.places)
        return _build_vectors(
            shard["doc_id"], shingles, doc_freqs, doc_count, min_shared_ratio
        )

    # An explicit partition count lets both reads of the shards reuse one shuffle and keeps all cores busy.
    partition_count = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards = texts_df.select(
        F.pmod(F.xxhash64("doc_id"), shard_count).alias("shard"), "doc_id", "text"
    )
    shards = shards.repartition(partition_count, "shard").groupBy("shard")
    partial_df = shards.applyInArrow(
        count_shingles, "bucket long, shard long, keys binary, counts binary"
    )
    totals_df = partial_df.groupBy("bucket").applyInArrow(
        merge_counts, "home long, sender long, totals binary"
    )
    return shards.cogroup(totals_df.groupBy("home")).applyInArrow(
        vectorize_shard, _VECTORS_SCHEMA
    )


def _build_vectors(
    doc_ids: pa.ChunkedArray,
    shingles: Shingles,
    doc_freqs: np.ndarray,
    doc_count: int,
    min_shared_ratio: float,
) -> pa.Table:
    weights = (shingles.counts * scaled_idf(doc_freqs.astype(float), doc_count)).astype(
        np.float32
    )
    total_weight = np.bincount(shingles.owners, weights)
    shared_weight = np.bincount(shingles.owners, weights * (doc_freqs > 1))
    is_candidate = shared_weight >= min_shared_ratio * total_weight
    shared_indices = np.flatnonzero(is_candidate[shingles.owners] & (doc_freqs > 1))
    shared_indices = shared_indices[
        np.lexsort((doc_freqs[shared_indices], shingles.owners[shared_indices]))
    ]
    sizes = np.bincount(shingles.owners[shared_indices], minlength=len(doc_ids))[
        is_candidate
    ]
    return pa.table(
        {
            "doc_id": doc_ids.filter(is_candidate),
            "weight": total_weight[is_candidate],
            "shared": shared_weight[is_candidate],
            "shingles": pack(shingles.distinct[shingles.places[shared_indices]], sizes),
            "weights": pack(weights[shared_indices], sizes),
        }
    )


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two vectors produce the same sample with probability equal to their weighted Jaccard similarity. A
    shingle's random values come from precomputed pools, each indexed by different bits of its hash.
    """

    def __init__(self, sample_count: int, seed: int = 0) -> None:
        rng = np.random.RandomState(seed)
        shape = (1 << _POOL_BITS, sample_count)
        pools = (
            rng.gamma(2, size=shape),
            np.log(rng.gamma(2, size=shape)),
            rng.random_sample(shape),
        )
        self.pools = [pool.astype(np.float32) for pool in pools]
        self.columns = np.arange(sample_count)

    def __call__(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected shingle and its quantized log weight."""
        running_min = np.full(len(self.columns), np.inf, np.float32)
        samples = np.zeros(len(self.columns), np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            bits = shingles[batch].view(np.int64)
            r, log_c, beta = (
                pool.take(bits >> _POOL_BITS * pool_index & len(pool) - 1, axis=0)
                for pool_index, pool in enumerate(self.pools)
            )
            t = np.floor(np.log(weights[batch])[:, None] / r + beta)
            log_a = log_c - r * (t - beta + 1)
            rows = log_a.argmin(axis=0)
            batch_min = log_a[rows, self.columns]
            batch_samples = combine_hashes(
                shingles[batch][rows],
                t[rows, self.columns].astype(np.int64).view(np.uint64),
            )
            samples = np.where(batch_min < running_min, batch_samples, samples)
            running_min = np.minimum(batch_min, running_min)
        return samples
