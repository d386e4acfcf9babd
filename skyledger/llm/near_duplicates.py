"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two documents match if their weighted Jaccard similarity meets a threshold, and a group is a connected
component of the match graph. Every edge is verified against the vectors. Buckets are never capped or
expanded into all pairs:

1. Documents with too much unique text cannot match any other and are filtered out.
2. Each vector's signature is split into LSH bands. All members of a bucket are compared with a single
   pivot, which resolves nearly all groups regardless of size.
3. If a bucket still contains several groups, two non-pivot members may match. Similar vectors must
   share one of their rarest shingles, so prefix filtering finds all remaining edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.llm import corpus
from skyledger.llm.batches import (
    combine_hashes,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_slices,
    unpack,
)
from skyledger.llm.shingles import SHARD_BYTES, WeightedSampler, build_candidate_vectors
from skyledger.operators.components import connected_components
from skyledger.operators.skew import ROWS_PER_LANE, broadcast_if_small, spread_join
from skyledger.sources.scratch import materialize_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair at the threshold collides in at least one band with probability 0.99995.
BANDS = 25
SAMPLES_PER_BAND = 5
# Weights are float32, so allow for rounding error to retain pairs exactly at the threshold.
_ROUNDING = 1e-6
_SHINGLES_AT_A_TIME = 1 << 20


def duplicate_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    samples_per_band: int = SAMPLES_PER_BAND,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Map each `doc_id` to a `class_id`: the minimum id in its near-duplicate group, or its own id.

    Shingles are n-grams of lowercased words, and a shorter text forms a single shingle. Texts without
    words, including null and empty ones, are duplicates only if equal. Rows with a null id are dropped,
    rows with the same id count as one document, and empty input gives an empty result.
    """
    texts = corpus.select_texts(docs)
    threshold -= _ROUNDING
    vectors = materialize_parquet(
        build_candidate_vectors(texts, shingle_words, threshold, shard_bytes), "vectors"
    )
    members = materialize_parquet(_buckets(vectors, bands, samples_per_band), "buckets")
    members = materialize_parquet(_with_pivots(members), "members")
    edges = _verify_pairs(members.select("doc_id", "other_id"), vectors, threshold)
    groups = connected_components(edges).toDF("doc_id", "group")

    unresolved = materialize_parquet(
        _find_unresolved_docs(members, groups), "unsettled"
    )
    if not unresolved.isEmpty():
        extra_edges = _verify_pairs(
            _find_remaining_candidates(unresolved, vectors, threshold),
            vectors,
            threshold,
        )
        groups = connected_components(edges.union(extra_edges)).toDF("doc_id", "group")

    class_ids = materialize_parquet(
        groups.groupBy("group").agg(F.min("doc_id").alias("class_id")), "classes"
    )
    classes = groups.join(class_ids, "group")
    all_docs = texts.select("doc_id").join(classes, "doc_id", "left")
    return all_docs.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def deduplicate(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the minimum id in each of the `duplicate_classes`, with all its columns."""
    docs = corpus.deduplicate_by_id(docs)
    canonical_docs = duplicate_classes(docs, threshold, shingle_words).filter(
        "doc_id = class_id"
    )
    return corpus.only(
        docs, materialize_parquet(canonical_docs.select("doc_id"), "kept")
    )


def _buckets(vectors: DataFrame, bands: int, samples_per_band: int) -> DataFrame:
    """Return one row per document and band, with its LSH `bucket`, `central` score and `content` hash.

    Shingles unique to one document are not sampled, which can only raise a pair's collision probability.
    """

    @F.arrow_udf("array<long>")
    def hash_bands(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler = WeightedSampler(bands * samples_per_band)
        indices = np.arange(bands * samples_per_band, dtype=np.uint64)
        for shingles, weights in batches:
            signatures = (
                mix64(combine_hashes(indices, sampler(*vector)))
                for vector in _iter_vectors(shingles, weights)
            )
            hashes = [
                signature.reshape(bands, -1).sum(axis=1).view(np.int64)
                for signature in signatures
            ]
            yield pa.array(hashes, pa.list_(pa.int64()))

    shared_fraction = F.col("shared") / F.col("weight")
    content_hash = F.unhex(
        F.md5(
            F.concat(
                "shingles", "weights", F.col("weight").cast("string").cast("binary")
            )
        )
    )
    # Exploding a named column instead would make Spark evaluate the UDF twice, once for an inferred filter.
    bucket = F.explode(hash_bands("shingles", "weights"))
    enriched = vectors.withColumns(
        {"central": shared_fraction, "content": content_hash}
    )
    return enriched.select("doc_id", "central", "content", bucket.alias("bucket"))


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's `size` and pivot (`other_id`) to its members, dropping singleton buckets.

    The pivot is the member with the lowest fraction of unique text, which is most likely the original.
    """
    pivot = F.max_by("doc_id", F.struct("central", F.bitwise_not("doc_id"))).alias(
        "other_id"
    )
    pivots = (
        members.groupBy("bucket")
        .agg(pivot, F.count("*").alias("size"))
        .filter("size > 1")
    )
    # Materializing the pivots makes them a plain join input, so AQE can split skewed buckets.
    return members.drop("central").join(materialize_parquet(pivots, "pivots"), "bucket")


def _find_unresolved_docs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Find documents in buckets with multiple groups and unchecked pairs, deduplicated by content."""
    members = members.filter("size > 2").join(groups, "doc_id", "left")
    members = members.withColumn("group", F.coalesce("group", "doc_id"))
    mixed = (
        members.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    members = members.join(materialize_parquet(mixed, "mixed"), "bucket", "left_semi")
    return (
        members.groupBy("group", "content")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("content")
    )


def _find_remaining_candidates(
    unresolved: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find cross-group candidate pairs that the pivot comparisons missed.

    The overlap of two vectors is bounded by each one's suffix weight (`rest`) at their first common
    shingle. For the lower-weight vector, that suffix must be enough to match a vector of equal weight;
    such entries are flagged `leads` (Xiao et al., 2008). Entries are joined only if at least one is
    flagged, so documents that share a template, but too little of it to match, are never paired.
    """
    prefixes = _build_prefixes(
        corpus.only(vectors, unresolved).join(unresolved, "doc_id"), threshold
    )
    entries = materialize_parquet(
        _filter_cross_group_prefixes(
            materialize_parquet(prefixes, "prefixes"), threshold
        ),
        "entries",
    )
    entries = entries.withColumn(
        "leads", _meets_threshold(F.col("rest"), threshold, "weight")
    )

    # Keep each shingle's largest group on one side of the join so it is never paired with itself.
    other_cols = alias_columns(
        other_id="doc_id", other_group="group", other_weight="weight", other_rest="rest"
    )
    others = entries.filter("group != largest").select(
        "shingle", F.col("leads").alias("other_leads"), *other_cols
    )
    join_flags = F.expr(
        "if(leads and group = largest, array(true, false), array(true))"
    )
    entries = entries.withColumn("other_leads", F.explode(join_flags))
    pairs = spread_join(entries, others, ["shingle", "other_leads"], "doc_id")
    pairs = pairs.filter(
        "group != other_group and (group = largest or not leads or group < other_group)"
    )
    return pairs.filter(
        _meets_threshold(F.least("rest", "other_rest"), threshold)
    ).select("doc_id", "other_id")


def _filter_cross_group_prefixes(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Keep prefix entries whose shingle occurs in multiple groups, adding the shingle's `largest` group.

    An entry is pruned if its suffix weight is too low to match even the shingle's lowest-weight vector.
    """
    sizes = prefixes.groupBy("shingle", "group").agg(
        *alias_columns(size=F.count("*"), lightest=F.min("weight"))
    )
    agg_exprs = alias_columns(
        largest=F.max_by("group", F.struct("size", "group")),
        lightest=F.min("lightest"),
        groups=F.count("*"),
    )
    shingles = materialize_parquet(
        sizes.groupBy("shingle").agg(*agg_exprs).filter("groups > 1"), "contested"
    )
    return prefixes.join(shingles, "shingle").filter(
        _meets_threshold(F.col("rest"), threshold, "lightest")
    )


def _meets_threshold(
    overlap: Column, threshold: float, other_weight: str = "other_weight"
) -> Column:
    """Check whether vectors of `weight` and `other_weight` with this overlap meet the Jaccard threshold."""
    return overlap * (1 + threshold) >= threshold * (
        F.col("weight") + F.col(other_weight)
    )


def _build_prefixes(vectors: DataFrame, threshold: float) -> DataFrame:
    """Emit each vector's rarest shingles while the suffix weight (`rest`) can still meet the threshold."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(
                unpack(batch["weights"], np.float32)[1], _SHINGLES_AT_A_TIME
            ):
                chunk = batch[rows]
                weights, sizes = unpack(chunk["weights"], np.float32)
                row_ids = sizes_to_segment_ids(sizes)
                cum_weights = np.append(0, np.cumsum(weights, dtype=float))
                suffix_weights = (
                    cum_weights[sizes_to_offsets(sizes)[1:]][row_ids] - cum_weights[:-1]
                )
                prefix_idx = np.flatnonzero(
                    suffix_weights >= threshold * chunk["weight"].to_numpy()[row_ids]
                )
                shingles = unpack(chunk["shingles"], np.int64)[0]
                entries = chunk.select(["doc_id", "group", "weight"]).take(
                    row_ids[prefix_idx]
                )
                yield entries.append_column(
                    "shingle", shingles[prefix_idx]
                ).append_column("rest", suffix_weights[prefix_idx])

    return vectors.mapInArrow(
        extract_prefixes,
        "doc_id long, group long, weight double, shingle long, rest double",
    )


def _verify_pairs(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the (`doc_id`, `other_id`) pairs that meet the similarity threshold, as edges (`a`, `b`)."""

    @F.arrow_udf("double")
    def compute_overlap(
        shingles: pa.Array,
        weights: pa.Array,
        other_shingles: pa.Array,
        other_weights: pa.Array,
    ) -> pa.Array:
        vector_iters = _iter_vectors(shingles, weights), _iter_vectors(
            other_shingles, other_weights
        )
        return pa.array(map(_intersection_weight, *vector_iters), pa.float64())

    other_vectors = vectors.selectExpr(
        "doc_id as other_id",
        "weight as other_weight",
        "shingles as others",
        "weights as other_weights",
    )
    pairs = materialize_parquet(pairs.filter("doc_id != other_id").distinct(), "pairs")
    joined = _salted_join_on_other_id(pairs, other_vectors).join(vectors, "doc_id")
    edges = joined.filter(
        _meets_threshold(
            compute_overlap("shingles", "weights", "others", "other_weights"), threshold
        )
    )
    return materialize_parquet(
        edges.selectExpr("doc_id as a", "other_id as b"), "links"
    )


def _salted_join_on_other_id(pairs: DataFrame, other_vectors: DataFrame) -> DataFrame:
    """Join on `other_id`, salting the hot keys (the pivots of large groups).

    Pair rows are narrow until this join adds a vector to each, so AQE would not detect the skew.
    """
    hot_keys = (
        pairs.groupBy("other_id")
        .count()
        .filter(F.col("count") > ROWS_PER_LANE)
        .select("other_id")
    )
    hot_keys = materialize_parquet(hot_keys, "busy")
    if hot_keys.isEmpty():
        return pairs.join(other_vectors, "other_id")
    hot_keys = broadcast_if_small(hot_keys)
    skewed_pairs, pivots = (
        df.join(hot_keys, "other_id", "left_semi") for df in (pairs, other_vectors)
    )
    non_skewed = pairs.join(hot_keys, "other_id", "left_anti").join(
        other_vectors, "other_id"
    )
    return non_skewed.unionByName(
        spread_join(skewed_pairs, pivots, ["other_id"], "doc_id")
    )


def _iter_vectors(
    shingles: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for keys, values in zip(shingles, weights):
        yield np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(
            values.as_buffer(), np.float32
        )


def _intersection_weight(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> float:
    _, first_idx, second_idx = np.intersect1d(
        first[0], second[0], assume_unique=True, return_indices=True
    )
    return np.minimum(first[1][first_idx], second[1][second_idx]).sum(dtype=float)
