"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are TF-IDF vectors over the examples' full vocabulary. Terms that discriminate toxic from non-toxic
examples are boosted; otherwise neighbours would match on topic, since insults are only a few words in
hundreds. A block-max index finds the exact nearest neighbours by cosine similarity. The score is their
similarity-weighted vote, calibrated by cross-validation.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.llm import corpus
from skyledger.llm.batches import (
    WordSpans,
    iter_chunks,
    to_list_array,
    sizes_to_segment_ids,
)
from skyledger.llm.block_max import BlockMaxIndex, SparseVectors
from skyledger.llm.calibration import Calibration
from skyledger.operators.skew import ensure_parallelism
from skyledger.sources.scratch import materialize_parquet

MAX_EXAMPLES = 20_000
NUM_NEIGHBOURS = 15
STEM_BYTES = 5
NUM_FOLDS = 5
# The IDF boost for a discriminative term whose G statistic reaches p = 0.0001. At lower significance the
# boost decays smoothly to 1, so a term found in only a few toxic examples still gets extra weight.
EMPHASIS, SIGNIFICANT_G = 16, 15.14
# To be boosted, a term must be this many times more frequent in toxic examples. In a large sample, even
# a slight imbalance in a common word is significant and would give it the same boost as an insult.
MIN_LIFT = 4
# The weight of a non-toxic prior vote, which keeps a few distant neighbours from producing a high score.
DOUBT = 1.0
# Total bytes of text per search batch. Texts in a batch share each pass over the index.
_SEARCH_BYTES = 2 << 20


class PackedCounts(NamedTuple):
    """Term counts, losslessly compressed per row, and the number of terms in each row.

    Examples are sent to executors compressed because Spark stores broadcast data on every node's disk.
    """

    sizes: np.ndarray
    rows: list[bytes]

    @classmethod
    def of(cls, counts: SparseVectors) -> PackedCounts:
        """Byte-shuffle and compress each row. Term deltas and counts are small, so high bytes compress well."""
        rows = (
            np.append(np.diff(terms, prepend=0), freqs).astype("<i4")
            for terms, freqs in counts.each()
        )
        byte_planes = (row.view(np.uint8).reshape(-1, 4).T for row in rows)
        return cls(
            counts.sizes,
            [
                zlib.compress(planes.tobytes(), zlib.Z_BEST_SPEED)
                for planes in byte_planes
            ],
        )

    def only(self, mask: np.ndarray) -> PackedCounts:
        """Return the rows selected by the boolean `mask`."""
        return PackedCounts(self.sizes[mask], list(compress(self.rows, mask)))

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the decompressed term indices and counts of each row."""
        for row in self.rows:
            byte_planes = np.frombuffer(zlib.decompress(row), np.uint8).reshape(4, -1)
            deltas, freqs = np.frombuffer(byte_planes.T.tobytes(), "<i4").reshape(2, -1)
            yield deltas.cumsum(), freqs

    def unpacked(self) -> SparseVectors:
        """Decompress all rows into sparse vectors."""
        counts = SparseVectors(
            self.sizes, *(np.empty(self.sizes.sum(), np.int32) for _ in range(2))
        )
        for (terms, freqs), row in zip(counts.each(), self.each()):
            terms[:], freqs[:] = row
        return counts


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: hashed `terms`, their `idf` and `weights`, and per-example term `counts`."""

    terms: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    counts: PackedCounts
    neighbours: int
    calibration: Calibration

    @property
    def vectors(self) -> SparseVectors:
        """The examples as unit vectors."""
        return unit_vectors(self.counts.unpacked(), self.weights)

    @cached_property
    def index(self) -> BlockMaxIndex:
        """The index over `vectors`, built lazily and cached for later tasks on the same worker."""
        return BlockMaxIndex(self.vectors, len(self.terms))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` of the `labels` (`doc_id`, `toxic` as 0 or 1) and their `docs`.

    Document frequencies are computed over all `docs`. Labels that are null or have no matching document
    are ignored. Examples are deduplicated by id and by text, and are toxic if any of their labels is.
    """
    texts = ensure_parallelism(corpus.select_texts(docs), "doc_id")
    any_toxic = F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic")
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(any_toxic)
    sampled = corpus.sample(
        labels.join(texts, "doc_id", "left_semi"), "doc_id", max_examples
    )
    sampled = materialize_parquet(sampled, "labels")
    examples = corpus.with_membership_flag(
        corpus.only(texts, sampled), sampled.filter("toxic"), "toxic"
    )
    examples = examples.groupBy("text").agg(F.min("doc_id").alias("doc_id"), any_toxic)
    examples = materialize_parquet(examples, "examples")

    vocabulary = _build_vocabulary(examples)
    doc_ids, toxic, counts = _collect_term_counts(examples, vocabulary)
    pa.default_memory_pool().release_unused()
    idf = _compute_idf(texts, vocabulary)
    calibration = Calibration.fit(
        _out_of_fold_votes(docs.sparkSession, counts, toxic, idf, num_neighbours), toxic
    )
    weights = idf * _compute_idf_boosts(counts, toxic, len(vocabulary))
    return ToxicityModel(
        vocabulary, idf, weights, doc_ids, toxic, counts, num_neighbours, calibration
    )


def predict_toxicity(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return a struct of the full text's `score` from 0 to 1 and its nearest examples as `evidence`.

    Each example has a `doc_id`, `similarity` and `toxic` flag; ties are broken by id. A text that shares
    no term with any example, such as a null or empty one, has no evidence and gets the same score as a
    text with no toxic neighbours. A model without examples scores everything 0.5.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(
        "score double, evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"
    )
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _score_texts(chunk, broadcast_model.value)
                    for _, chunk in iter_chunks(texts, _SEARCH_BYTES)
                ]
            )

    return score_batches(text)


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's row index and hash. Terms are lower-cased words, plus prefix stems for inflections."""
    words = WordSpans.of(pc.utf8_lower(texts))
    row_ids = sizes_to_segment_ids(words.counts)
    long_word_ids = np.flatnonzero(words.lengths > STEM_BYTES)
    stems = words._replace(
        starts=words.starts[long_word_ids],
        lengths=np.full(len(long_word_ids), STEM_BYTES),
    )
    return np.append(row_ids, row_ids[long_word_ids]), np.append(
        words.hashed(), stems.hashed()
    ).view(np.int64)


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> SparseVectors:
    """Return each text's term counts over the sorted `vocabulary`."""
    row_ids, hashes = hashed_terms(texts)
    encoded = pc.dictionary_encode(pa.array(hashes))
    unique_hashes = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    term_ids = vocabulary.searchsorted(unique_hashes)
    is_known = term_ids < len(vocabulary)
    is_known[is_known] = vocabulary[term_ids[is_known]] == unique_hashes[is_known]
    packed_keys, counts = np.unique(
        (row_ids << 32 | term_ids.take(codes))[is_known.take(codes)], return_counts=True
    )
    return SparseVectors(
        np.bincount(packed_keys >> 32, minlength=len(texts)),
        packed_keys & 0xFFFFFFFF,
        counts,
    )


def unit_vectors(counts: SparseVectors, weights: np.ndarray) -> SparseVectors:
    """Return L2-normalised vectors of log-scaled term frequencies multiplied by the term `weights`."""
    vectors = counts._replace(values=np.empty(len(counts.values), np.float32))
    for (terms, freqs), (_, normalised) in zip(counts.each(), vectors.each()):
        values = (1 + np.log(freqs, dtype=float)) * weights.take(terms)
        normalised[:] = values / (np.sqrt(np.square(values).sum()) or 1)
    return vectors


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    vectors = unit_vectors(count_terms(texts, model.terms), model.weights)
    indices, similarities = model.index.search(vectors, model.neighbours)
    is_match = similarities > 0
    fields = [
        model.doc_ids[indices[is_match]],
        np.minimum(similarities[is_match], 1),
        model.toxic[indices[is_match]],
    ]
    evidence = to_list_array(
        pa.StructArray.from_arrays(fields, ["doc_id", "similarity", "toxic"]),
        is_match.sum(axis=1),
    )
    scores = model.calibration(_weighted_vote(indices, similarities, model.toxic))
    return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _weighted_vote(
    indices: np.ndarray, similarities: np.ndarray, toxic: np.ndarray
) -> np.ndarray:
    """Return the smoothed fraction of toxic neighbours, weighted by squared similarity."""
    weights = similarities**2
    return (weights * np.append(toxic, False)[indices]).sum(axis=1) / (
        weights.sum(axis=1) + DOUBT
    )


def _out_of_fold_votes(
    spark: SparkSession,
    counts: PackedCounts,
    toxic: np.ndarray,
    idf: np.ndarray,
    num_neighbours: int,
) -> np.ndarray:
    """Compute each example's vote using weights and neighbours from the other folds, one task per fold."""
    # Stratify round-robin within each class, so no id ordering can put all toxic examples in one fold.
    folds = np.where(toxic, np.cumsum(toxic), np.cumsum(~toxic)) % NUM_FOLDS

    def score_fold(fold: int) -> pa.RecordBatch:
        is_holdout = folds == fold
        weights = idf * _compute_idf_boosts(
            counts.only(~is_holdout), toxic[~is_holdout], len(idf)
        )
        index = BlockMaxIndex(
            unit_vectors(counts.only(~is_holdout).unpacked(), weights), len(idf)
        )
        queries = unit_vectors(counts.only(is_holdout).unpacked(), weights)
        votes = _weighted_vote(
            *index.search(queries, num_neighbours), toxic[~is_holdout]
        )
        return pa.record_batch({"example": np.flatnonzero(is_holdout), "vote": votes})

    def score_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(score_fold, batch["id"].to_pylist())

    votes = spark.range(0, NUM_FOLDS, numPartitions=NUM_FOLDS).mapInArrow(
        score_folds, "example long, vote double"
    )
    return votes.toArrow().sort_by("example")["vote"].to_numpy()


def _compute_idf_boosts(
    counts: PackedCounts, toxic: np.ndarray, num_terms: int
) -> np.ndarray:
    """Return each term's IDF multiplier: from 1 to `EMPHASIS`, or 0 if it occurs in none of the examples."""
    clean_freqs, toxic_freqs = doc_freqs = np.zeros((2, num_terms), np.int64)
    for (terms, _), is_toxic in zip(counts.each(), toxic):
        doc_freqs[int(is_toxic)][terms] += 1
    g_scores = _g_statistic(
        toxic_freqs, clean_freqs, np.count_nonzero(toxic), np.count_nonzero(~toxic)
    )
    return doc_freqs.any(axis=0) * (
        1 + (EMPHASIS - 1) * np.clip(g_scores / SIGNIFICANT_G, 0, 1) ** 2
    )


def _g_statistic(
    toxic_freqs: np.ndarray, clean_freqs: np.ndarray, num_toxic: int, num_clean: int
) -> np.ndarray:
    """Compute each term's G statistic from per-class document frequencies, negated if lift is below `MIN_LIFT`."""

    def sum_x_log_x(*counts):
        return sum(count * np.log(count + 1e-12) for count in counts)

    doc_freqs = toxic_freqs + clean_freqs
    cells = sum_x_log_x(
        toxic_freqs,
        clean_freqs,
        num_toxic - toxic_freqs,
        num_clean - clean_freqs,
        num_toxic + num_clean,
    )
    marginals = sum_x_log_x(
        doc_freqs, num_toxic + num_clean - doc_freqs, num_toxic, num_clean
    )
    return (
        2
        * (cells - marginals)
        * np.sign(toxic_freqs * num_clean - MIN_LIFT * clean_freqs * num_toxic)
    )


def _build_vocabulary(examples: DataFrame) -> np.ndarray:
    """Return the sorted, distinct term hashes of the examples."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_chunks(batch["text"]):
                yield pa.record_batch(
                    {"term": pc.unique(pa.array(hashed_terms(texts)[1]))}
                )

    terms = (
        ensure_parallelism(examples, "doc_id")
        .mapInArrow(extract_terms, "term long")
        .distinct()
    )
    return np.sort(terms.toArrow()["term"].to_numpy())


def _collect_term_counts(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, PackedCounts]:
    """Collect the examples' ids, toxic labels and term counts to the driver, sorted by id."""

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_chunks(batch["text"]):
                packed = PackedCounts.of(count_terms(texts, vocabulary))
                columns = [batch["doc_id"][rows], batch["toxic"][rows], *packed]
                yield pa.record_batch(columns, ["doc_id", "toxic", "size", "counts"])

    counts_df = examples.mapInArrow(
        count_partition_terms, "doc_id long, toxic boolean, size long, counts binary"
    )
    table = counts_df.toArrow().sort_by("doc_id")
    counts = PackedCounts(table["size"].to_numpy(), table["counts"].to_pylist())
    return table["doc_id"].to_numpy(), table["toxic"].to_numpy(), counts


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_freqs = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, chunk in iter_chunks(batch["text"]):
                partition_freqs += np.bincount(
                    count_terms(chunk, vocabulary).terms, minlength=len(vocabulary)
                )
        yield pa.record_batch(
            {
                "term": np.flatnonzero(partition_freqs),
                "documents": partition_freqs[partition_freqs > 0],
            }
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "term long, documents long"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["term"].to_numpy(), totals["documents"].to_numpy(), len(vocabulary)
    )
    return 1 + np.log((1 + texts.count()) / (1 + doc_freqs))
