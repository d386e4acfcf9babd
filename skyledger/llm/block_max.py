"""Exact, batched top-k dot product search over a block-max inverted index.

Rare terms have short posting lists, which are scored exhaustively. For common terms, the indexed rows are
split into blocks that store each term's maximum weight. Together these give an upper bound on the score of
any row in a block, so a query can prune blocks that cannot beat its current k-th best score (Ding and
Suel, 2011; Mallia et al., 2024). The remaining queries score the block in one matrix multiplication.

Rows with similar vocabulary, such as those in one language, are grouped, with separate blocks and common terms
per group. This keeps their frequent words out of the posting lists and lets unrelated queries skip the group.
"""

from __future__ import annotations

from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from skyledger.llm.batches import sizes_to_offsets, sizes_to_segment_ids, iter_slices

BLOCK_ROWS = 1024
# A term is common in a group if the geometric mean of its in-group and overall relative document frequencies
# exceeds this threshold. The threshold and the grouping affect only speed, memory and rounding.
_COMMON_SHARE = 1 / 16
_MAX_GROUPS = 10
_GROUPING_TERMS = 512
_GROUPING_PASSES = 10
# A matrix multiplication reads the whole block, so it takes several hundred queries to amortize the cost.
_QUERIES_AT_A_TIME = 704
# Sized so that the postings and their products fit in the CPU cache during accumulation.
_POSTINGS_AT_A_TIME = 1 << 15
_PAIRS_AT_A_TIME = 32
_POSTING = np.dtype([("place", np.int32), ("weight", np.float32)])


class SparseVectors(NamedTuple):
    """Sparse vectors with positive values, stored as flat `terms` and `values` arrays with per-row `sizes`."""

    sizes: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return sizes_to_segment_ids(self.sizes)

    def only(self, row_mask: np.ndarray) -> SparseVectors:
        """Return the rows selected by the boolean `row_mask`."""
        entry_mask = row_mask.repeat(self.sizes)
        return SparseVectors(
            self.sizes[row_mask], self.terms[entry_mask], self.values[entry_mask]
        )

    def each(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a (terms, values) pair for each row."""
        row_slices = (
            slice(*bounds) for bounds in pairwise(sizes_to_offsets(self.sizes))
        )
        return [
            (self.terms[row_slice], self.values[row_slice]) for row_slice in row_slices
        ]


class _Block(NamedTuple):
    """Rows at index positions `places`, with dense `weights` and `maxima` for the common terms of `group`."""

    places: slice
    group: int
    weights: np.ndarray
    maxima: np.ndarray


class BlockMaxIndex:
    """Single-precision index of sparse vectors with term ids below `term_count`."""

    def __init__(
        self, vectors: SparseVectors, term_count: int, block_rows: int = BLOCK_ROWS
    ) -> None:
        row_vectors = vectors.each()
        nonempty_rows = np.flatnonzero(vectors.sizes)
        doc_freqs = np.bincount(vectors.terms, minlength=term_count)
        # Rows of similar size have similar weights, so sorting by size tightens the upper bounds.
        by_size = nonempty_rows[
            np.argsort(-vectors.sizes[nonempty_rows], kind="stable")
        ]
        labels = _cluster_rows(
            [row_vectors[row][0] for row in by_size],
            doc_freqs,
            len(nonempty_rows) // block_rows,
        )
        self.rows = by_size[labels.argsort(kind="stable")]

        groups, posting_counts = [], doc_freqs.copy()
        for start, stop in pairwise(np.unique(sizes_to_offsets(np.bincount(labels)))):
            terms = np.concatenate(
                [row_vectors[row][0] for row in self.rows[start:stop]]
            )
            group_freqs = np.bincount(terms, minlength=term_count)
            is_common = group_freqs * doc_freqs > _COMMON_SHARE**2 * (
                stop - start
            ) * len(nonempty_rows)
            posting_counts -= group_freqs * is_common
            groups.append((start, stop, is_common))
        self.columns = _assign_column_indices(posting_counts < doc_freqs)
        self.offsets = sizes_to_offsets(posting_counts)
        self.postings = np.empty(self.offsets[-1], _POSTING)

        self.blocks, cursors = [], self.offsets.copy()
        posting_positions = self.postings["place"]
        posting_weights = self.postings["weight"]
        self.group_columns = [
            self.columns[is_common].astype(np.intp) for _, _, is_common in groups
        ]
        for group, (start, stop, is_common) in enumerate(groups):
            local_columns = _assign_column_indices(is_common)
            for positions in batched(range(start, stop), block_rows):
                weights = np.zeros(
                    (len(positions), np.count_nonzero(is_common)), np.float32
                )
                for position, dense_row in zip(positions, weights):
                    terms, values = row_vectors[self.rows[position]]
                    is_rare = _scatter_to_dense(
                        local_columns.take(terms), values, dense_row
                    )
                    terms, values = terms[is_rare], values[is_rare]
                    slots = cursors.take(terms)
                    posting_positions[slots], posting_weights[slots], cursors[terms] = (
                        position,
                        values,
                        slots + 1,
                    )
                self.blocks.append(
                    _Block(
                        slice(positions[0], positions[-1] + 1),
                        group,
                        weights,
                        weights.max(0),
                    )
                )
        self.width = int(np.count_nonzero(posting_counts < doc_freqs))
        # Tolerance factor: float32 rounding cannot push a score below this fraction of an equal score.
        self.slack = 1 - 2 * (self.width + 2) * float(np.finfo(np.float32).eps)

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` rows and scores, ordered by descending score, then ascending row index.

        If fewer than `k` rows share a term with the query, the remaining slots have a score of 0.
        """
        rows = np.full((len(queries.sizes), k), -1)
        scores = np.zeros((len(queries.sizes), k))
        query_vectors = queries.each()
        buffer = np.empty((min(len(rows), _QUERIES_AT_A_TIME), len(self.rows)))
        for batch in batched(np.flatnonzero(queries.sizes), _QUERIES_AT_A_TIME):
            sums = buffer[: len(batch)]
            dense_queries = np.zeros((len(batch), self.width), queries.values.dtype)
            for i, query in enumerate(batch):
                terms, values = query_vectors[query]
                _scatter_to_dense(self.columns.take(terms), values, dense_queries[i])
                self._add_up(terms, values, sums[i])
            query_idx, positions = self._contenders(dense_queries, sums, k)
            order = np.lexsort(
                (self.rows[positions], -sums[query_idx, positions], query_idx)
            )
            ranks = np.arange(len(order)) - query_idx[order].searchsorted(
                query_idx[order]
            )
            query_idx = query_idx[order[ranks < k]]
            positions = positions[order[ranks < k]]
            ranks = ranks[ranks < k]
            query = np.take(batch, query_idx)
            rows[query, ranks], scores[query, ranks] = (
                self.rows[positions],
                sums[query_idx, positions],
            )
        return rows, scores

    def _add_up(self, terms: np.ndarray, values: np.ndarray, sums: np.ndarray) -> None:
        """Overwrite `sums` with the posting lists' contribution to a query's dot product with each row."""
        starts = self.offsets.take(terms)
        ends = self.offsets.take(terms + 1)
        sizes = ends - starts
        values = values.astype(float)
        buffer = memoryview(self.postings.view(np.int64))
        posting_lists = [
            buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        sums[:] = 0
        for chunk in iter_slices(sizes, _POSTINGS_AT_A_TIME):
            # Faster than `np.concatenate` for many short lists.
            postings = np.frombuffer(b"".join(posting_lists[chunk]), _POSTING)
            products = values[chunk].repeat(sizes[chunk])
            products *= postings["weight"]
            np.add.at(sums, postings["place"].astype(np.intp), products)

    def _contenders(
        self, dense_queries: np.ndarray, sums: np.ndarray, k: int
    ) -> np.ndarray:
        """Return query indices and row positions of the top `k` candidates, plus any within rounding error.

        Candidates are selected in float32. The common terms' contribution is then added to their `sums` in float64.
        """
        group_queries = [
            dense_queries.take(columns, axis=1) for columns in self.group_columns
        ]
        group_queries_f32 = [
            matrix.astype(np.float32, copy=False) for matrix in group_queries
        ]
        scored_blocks = []
        # Running top-k scores with the minimum first. Initialized above 0, because 0 means no match.
        top_scores = np.full((len(dense_queries), k), np.finfo(np.float32).tiny)
        upper_bounds = np.zeros((len(self.blocks), len(dense_queries)))
        for block, bound in zip(self.blocks, upper_bounds):
            bound[:] = (
                sums[:, block.places].max(axis=1)
                + group_queries_f32[block.group] @ block.maxima
            )
        # Score blocks with high upper bounds first to raise each query's pruning threshold for the rest.
        has_high_bound = 4 * upper_bounds >= upper_bounds.max(axis=0, initial=0)
        for pass_mask in (has_high_bound, ~has_high_bound):
            for block, bound, in_pass in zip(self.blocks, upper_bounds, pass_mask):
                active = np.flatnonzero(
                    in_pass & (bound >= self.slack * top_scores[:, 0])
                )
                scores = group_queries_f32[block.group][active] @ block.weights.T
                scores += sums[active, block.places].astype(np.float32)
                meets_threshold = (
                    scores.max(axis=1) >= self.slack * top_scores[active, 0]
                )
                active = active[meets_threshold]
                scores = scores[meets_threshold]
                top_scores[active] = np.partition(
                    np.hstack([top_scores[active], scores]), -k, axis=1
                )[:, -k:]
                scored_blocks.append((block, active, scores))

        pairs = [np.empty((2, 0), np.intp)]
        for block, active, scores in scored_blocks:
            candidates = np.flatnonzero(scores >= self.slack * top_scores[active, :1])
            for chunk in np.array_split(
                candidates, 1 + len(candidates) // _PAIRS_AT_A_TIME
            ):
                query_idx = active[chunk // scores.shape[1]]
                row_offsets = chunk % scores.shape[1]
                products = block.weights[row_offsets].astype(float)
                products *= group_queries[block.group][query_idx]
                sums[query_idx, block.places.start + row_offsets] += products.sum(
                    axis=1
                )
                pairs.append(np.array([query_idx, block.places.start + row_offsets]))
        return np.hstack(pairs)


def _cluster_rows(
    rows: list[np.ndarray], doc_freqs: np.ndarray, max_groups: int
) -> np.ndarray:
    """Assign rows to groups by spherical k-means on frequent-term presence. Identical rows share a group."""
    group_count = min(max_groups, _MAX_GROUPS)
    if group_count < 2:
        return np.zeros(len(rows), np.intp)
    top_terms = np.argsort(-doc_freqs, kind="stable")[:_GROUPING_TERMS]
    columns = np.full(len(doc_freqs), -1)
    columns[top_terms] = np.arange(len(top_terms))
    # All other terms map to the last column.
    indicators = np.zeros((len(rows), len(top_terms) + 1), np.float32)
    for terms, indicator_row in zip(rows, indicators):
        indicator_row[columns.take(terms)] = 1
    centroids = indicators[
        len(rows) * (2 * np.arange(group_count) + 1) // (2 * group_count)
    ]
    for _ in range(_GROUPING_PASSES):
        # Quantize to integers so that sums are exact regardless of a row's position in the matrix.
        centroids = np.rint(
            4096
            * centroids
            / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
        )
        labels = (indicators @ centroids.T).argmax(axis=1)
        centroids = (labels == np.arange(group_count)[:, None]).astype(
            np.float32
        ) @ indicators
    return labels


def _assign_column_indices(is_selected: np.ndarray) -> np.ndarray:
    """Return a zero-based column index for each selected term, and -1 for the rest."""
    return np.where(is_selected, np.cumsum(is_selected) - 1, -1).astype(np.int32)


def _scatter_to_dense(
    columns: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Write `values` into `dense` at `columns`, and return a mask of the values that have no column."""
    has_column = columns >= 0
    dense[columns[has_column]] = values[has_column]
    return ~has_column
