"""Histogram-based gradient-boosted trees for binary classification, grown level by level.

Each level needs only the gradient and Hessian sums per node, feature and bin. `fit_arrays` computes them
with NumPy; `fit_dataframe` computes them with a Spark aggregation and evaluates its trees as SQL.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.calibration import sigmoid
from skyledger.sources.scratch import materialize_parquet

BINS = 16
LEARNING_RATE = 0.4
# L2 regularization on leaf values, and the minimum loss reduction required to split a node.
L2_PENALTY = 1.0
MIN_GAIN = 0.5
_ROWS_PER_TASK = 25_000
_QUANTILES = [step / BINS for step in range(BINS)]

# Entries of (node, feature, bin, gradient sum, Hessian sum).
Histogram = Iterable[tuple[int, int, int, float, float]]


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node `n` routes rows above its split threshold to `2n + 1`, others to `2n`."""

    splits: dict[int, tuple[int, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf id for each row of a feature matrix."""
        nodes = np.ones(len(features), np.int64)
        for node, (feature, threshold) in sorted(self.splits.items()):
            nodes = np.where(
                nodes == node, 2 * node + (features[:, feature] > threshold), nodes
            )
        return nodes

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return this tree's contribution to the log-odds for each row of a feature matrix."""
        values = [
            self.values.get(node, 0.0)
            for node in range(max(self.values, default=1) + 1)
        ]
        return np.array(values)[self.leaves(features)]

    def sql(
        self,
        feature_cols: Sequence[str],
        leaf_sql: Callable[[int], str] | None = None,
        node: int = 1,
    ) -> str:
        """Return the margin as a SQL expression over `feature_cols`. `leaf_sql` overrides each leaf's output."""
        if node not in self.splits:
            return leaf_sql(node) if leaf_sql else f"{self.values.get(node, 0.0)!r}D"
        feature, threshold = self.splits[node]
        right = self.sql(feature_cols, leaf_sql, 2 * node + 1)
        left = self.sql(feature_cols, leaf_sql, 2 * node)
        return f"IF(`{feature_cols[feature]}` > {threshold!r}D, {right}, {left})"


def margin(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the predicted log-odds for each row of a feature matrix."""
    return sum((tree.margin(features) for tree in trees), np.zeros(len(features)))


def probability(trees: Sequence[Tree], feature_cols: Sequence[str]) -> Column:
    """Return a column with the positive-class probability predicted from `feature_cols`."""
    return F.expr(
        f"1 / (1 + exp(-({' + '.join(['0D', *(tree.sql(feature_cols) for tree in trees)])})))"
    )


def fit_arrays(
    features: np.ndarray, labels: np.ndarray, tree_count: int, depth: int
) -> list[Tree]:
    """Fit trees on a feature matrix, which must not contain NaN. Empty input returns no trees."""
    if not len(labels):
        return []
    bin_edges = [
        np.unique(np.quantile(column, _QUANTILES, method="inverted_cdf")).tolist()
        for column in features.T
    ]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    shape = (1 << depth, len(bin_edges), BINS + 1)
    trees, margins = [], np.zeros(len(labels))

    def build_histogram(tree: Tree) -> Histogram:
        flat_indices = np.ravel_multi_index(
            (tree.leaves(features)[:, None], np.arange(shape[1]), bins), shape
        )
        probs = sigmoid(margins)
        grad_sums = np.bincount(flat_indices.ravel(), (probs - labels).repeat(shape[1]))
        hess_sums = np.bincount(
            flat_indices.ravel(), (probs * (1 - probs)).repeat(shape[1])
        )
        nonempty = np.flatnonzero(hess_sums)
        columns = (
            *np.unravel_index(nonempty, shape),
            grad_sums[nonempty],
            hess_sums[nonempty],
        )
        return zip(*(column.tolist() for column in columns))

    while len(trees) < tree_count and (not trees or trees[-1].splits):
        trees.append(_grow_tree(build_histogram, bin_edges, depth))
        margins += trees[-1].margin(features)
    return trees


def fit_dataframe(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    tree_count: int,
    depth: int,
) -> list[Tree]:
    """Fit trees on `feature_cols`, which must not contain nulls. Runs one aggregation per tree level."""
    df = df.select(
        *(F.col(name).cast("double") for name in feature_cols),
        label.cast("double").alias("_label"),
    )
    df = materialize_parquet(df, "training")
    row_count, *quantiles = df.agg(
        F.count("*"), *(F.percentile(name, _QUANTILES) for name in feature_cols)
    ).first()
    if not row_count:
        return []
    bin_edges = [sorted(set(values)) for values in quantiles]
    bins = (
        " + ".join(f"int(`{name}` > {edge!r}D)" for edge in edges)
        for name, edges in zip(feature_cols, bin_edges)
    )
    df = materialize_parquet(
        df.selectExpr("*", f"array({', '.join(bins)}) as _bins"), "training"
    )
    df = df.coalesce(math.ceil(row_count / _ROWS_PER_TASK))
    trees = []

    def build_histogram(tree: Tree) -> Histogram:
        scored_df = df.withColumns(
            {
                "_fitted": probability(trees, feature_cols),
                "_node": F.expr(tree.sql(feature_cols, str)),
            }
        )
        exploded_df = scored_df.selectExpr(
            "_node", "posexplode(_bins) as (feature, bin)", "_fitted", "_label"
        )
        grad_sum = F.expr("sum(_fitted - _label)")
        hess_sum = F.expr("sum(_fitted * (1 - _fitted))")
        return (
            exploded_df.groupBy("_node", "feature", "bin")
            .agg(grad_sum, hess_sum)
            .collect()
        )

    while len(trees) < tree_count and (not trees or trees[-1].splits):
        trees.append(_grow_tree(build_histogram, bin_edges, depth))
    return trees


def _grow_tree(
    build_histogram: Callable[[Tree], Histogram],
    bin_edges: Sequence[Sequence[float]],
    depth: int,
) -> Tree:
    tree = Tree()
    for level in range(depth):
        node_histograms = defaultdict(lambda: defaultdict(list))
        for node, feature, *bin_stats in sorted(build_histogram(tree)):
            if node >> level:
                node_histograms[node][feature].append(bin_stats)
        for node, histograms in node_histograms.items():
            _split_node(tree, node, histograms, bin_edges)
        if not any(node in tree.splits for node in node_histograms):
            break
    return tree


def _split_node(
    tree: Tree,
    node: int,
    histograms: dict[int, list],
    bin_edges: Sequence[Sequence[float]],
) -> None:
    """Set a node's value and apply its best split if the gain exceeds `MIN_GAIN`. Ties keep the first split."""
    _, grad_sum, hess_sum = map(sum, zip(*next(iter(histograms.values()))))
    tree.values[node] = _leaf_value(grad_sum, hess_sum)
    best_score = MIN_GAIN + grad_sum**2 / (hess_sum + L2_PENALTY)
    for feature, bins in histograms.items():
        left_grad = left_hess = 0.0
        for bin_idx, bin_grad, bin_hess in bins[:-1]:
            left_grad = left_grad + bin_grad
            left_hess = left_hess + bin_hess
            children = (left_grad, left_hess), (
                grad_sum - left_grad,
                hess_sum - left_hess,
            )
            # Use a tolerance so that floating-point summation order cannot decide between tied splits.
            if (
                score := sum(g**2 / (h + L2_PENALTY) for g, h in children)
            ) > best_score * (1 + 1e-9):
                best_score, tree.splits[node] = score, (
                    feature,
                    bin_edges[feature][bin_idx],
                )
                tree.values[2 * node], tree.values[2 * node + 1] = (
                    _leaf_value(*child) for child in children
                )


def _leaf_value(grad_sum: float, hess_sum: float) -> float:
    return round(-LEARNING_RATE * grad_sum / (hess_sum + L2_PENALTY), 6)
