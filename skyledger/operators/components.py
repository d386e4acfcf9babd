"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.scratch import checkpoint, materialize_parquet

# At Spark's default of 10,000 rows per Arrow batch, a task holds a million edges at a time.
BATCHES_PER_CHUNK = 100
_BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_ROOTS_SCHEMA = "node long, root long"


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return the `component` id of each `node` in `edges` (long columns `a` and `b`).

    Each task contracts its edges one chunk at a time. A node that appears in several chunks links
    their local components. Those links form a much smaller graph, which is contracted in the same
    way until its edge count fits in one chunk. The number of iterations is logarithmic in the path
    length rather than linear.
    A component's id is one of its node ids; which one is unspecified.
    """
    edges_per_chunk = batches_per_chunk * max(
        1, int(edges.sparkSession.conf.get(_BATCH_ROWS_CONF))
    )
    mappings = []
    while True:
        endpoints = materialize_parquet(
            edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
            "edges",
        )
        if (edge_count := endpoints.count()) <= edges_per_chunk:
            break
        # Sort on both columns so that a retried task produces the same chunks and roots.
        endpoints = endpoints.hint("rebalance", "a").sortWithinPartitions("a", "b")
        roots = endpoints.mapInArrow(
            _make_root_finder(batches_per_chunk, len(mappings)), _ROOTS_SCHEMA
        )
        representative = F.min_by("root", F.xxhash64("root", F.lit(len(mappings))))
        roots = checkpoint(
            roots.withColumn(
                "component", representative.over(Window.partitionBy("node"))
            )
        )
        mappings.append(roots.select("node", "component").distinct())
        edges = (
            roots.filter("root != component")
            .select("root", "component")
            .toDF("a", "b")
            .distinct()
        )

    roots = endpoints.coalesce(1).mapInArrow(
        _make_root_finder(edge_count + 1, len(mappings)), _ROOTS_SCHEMA
    )
    components = materialize_parquet(roots.toDF("node", "component"), "components")
    for mapping in reversed(mappings):
        merged = mapping.join(
            components.toDF("component", "merged"), "component", "left"
        )
        component = F.coalesce("merged", "component").alias("component")
        components = checkpoint(merged.select("node", component))
    return components


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component id of `node_col` as `output_col`. An isolated node is its own component."""
    components = connected_components(edges).toDF(node_col, output_col)
    return df.join(components, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _make_root_finder(
    batches_per_chunk: int, seed: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that maps nodes to their component's root within each edge chunk."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk):
            table = pa.Table.from_batches(chunk)
            endpoints = np.stack([table["a"].to_numpy(), table["b"].to_numpy()])
            # Choose roots in hash order. In id order, a path of ascending ids spread over many
            # chunks would shrink by only one node per iteration.
            hashes = (endpoints.view("uint64") + np.uint64(seed)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            _, first_idx, node_idx = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints.ravel()[first_idx]
            node_idx = node_idx.reshape(endpoints.shape)
            root = np.arange(len(nodes))
            while ((endpoint_roots := root[node_idx])[0] != endpoint_roots[1]).any():
                np.minimum.at(
                    root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch({"node": nodes, "root": nodes[root]})

    return find_roots
