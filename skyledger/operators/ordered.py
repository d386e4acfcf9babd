"""Ordered per-key operations that stay parallel when keys are skewed.

A window partitioned by city alone sends all rows of the busiest city to one task. Here each key's
rows are split into *blocks*: contiguous ranges of the sort order, such as hours. Each block is
processed independently first, and only the boundary rows are then processed per key. A task
therefore sees either one block of a key, or a few rows from each of its blocks.

A `block` argument must be numeric and non-decreasing in the sort order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, alias_columns
from skyledger.functions.times import (
    HOUR,
    MICROSECOND,
    micros,
    micros_between,
    add_interval,
    time_bucket_index,
)
from skyledger.sources.scratch import checkpoint

# Maps a column to an aggregate that can merge its own partial results: sum, min, max or `max_by_aggregate`.
AggregateFunctions = Mapping[str, Callable[[ColumnOrName], Column]]

TIME_BLOCK_SIZE = HOUR
# Inputs known to have at most this many rows are numbered in a single task.
ROWS_FOR_ONE_TASK = 50_000
_BLOCKS_PER_CORE = 4
_ROW_INDEX_MASK = (1 << 33) - 1


def max_by_aggregate(order: str) -> Callable[[ColumnOrName], Column]:
    """Return a `max_by` aggregate on the `order` column, which must itself be aggregated with max."""
    return lambda column: F.max_by(column, order)


def time_block(time_col: ColumnOrName = "observed_at") -> Column:
    """Return the block index for rows ordered by time."""
    return time_bucket_index(time_col, TIME_BLOCK_SIZE)


def with_balanced_blocks(
    df: DataFrame, order: ColumnOrName, num_blocks: int | None = None
) -> DataFrame:
    """Add a `block` column that splits the rows into `num_blocks` ranges of roughly equal size.

    Use this for sort keys without a natural scale, such as sequence numbers with gaps. One pass
    computes approximate quantiles as split points, and each row is then assigned to a block.
    Defaults to a few blocks per cluster core.
    """
    num_blocks = (
        num_blocks or _BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    keyed_df = df.withColumn("_place", as_column(order).cast("double"))
    probabilities = [index / num_blocks for index in range(1, num_blocks)]
    splits = sorted(
        set(keyed_df.approxQuantile("_place", probabilities, 0.1 / num_blocks))
    )
    if not splits:
        return df.withColumn("block", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_place", outputCol="block"
    )
    return (
        bucketizer.transform(keyed_df)
        .withColumn("block", F.col("block").cast("int"))
        .drop("_place")
    )


def _boundary_partition_key(is_boundary: Column) -> Column:
    """Return null for boundary rows, so they share a window partition, and `_block` for other rows."""
    return F.when(~is_boundary, F.col("_block"))


def with_offset_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: ColumnOrName,
    fields: Sequence[str],
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add a column per entry in `offsets`, holding `fields` from the row at that offset within the key.

    Negative offsets lag and positive ones lead. Each column is a struct, or null if no such row exists.
    """
    fields_struct = F.struct(*fields)
    max_offset = max(map(abs, offsets.values()))

    def shift(
        offset: int, window: WindowSpec, column: Column = fields_struct
    ) -> Column:
        return (F.lead(column, offset) if offset > 0 else F.lag(column, -offset)).over(
            window
        )

    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy("_block", order)
    before, after = (
        shift(offset, block_window, F.col("_block"))
        for offset in (-max_offset, max_offset)
    )
    in_block_cols = {
        name: shift(offset, block_window) for name, offset in offsets.items()
    }
    cross_block_cols = {
        name: F.coalesce(name, shift(offset, boundary_window))
        for name, offset in offsets.items()
    }
    return (
        df.withColumn("_block", as_column(block))
        .withColumns(
            {
                **in_block_cols,
                "_lane": _boundary_partition_key(before.isNull() | after.isNull()),
            }
        )
        .withColumns(cross_block_cols)
        .drop("_block", "_lane")
    )


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    aggs: AggregateFunctions | None = None,
    max_gap: timedelta | None = None,
    tie_break: str | None = None,
) -> DataFrame:
    """Aggregate each key's consecutive rows with equal `value_cols` into runs (gaps and islands).

    Rows are ordered by `time_col`, then `tie_break`; a gap longer than `max_gap` also ends a run.
    Returns the keys, `value_cols`, `started_at`, `ended_at`, `row_count` and the `aggs` columns.
    """
    aggs = {"started_at": F.min, "ended_at": F.max, "row_count": F.sum, **(aggs or {})}
    run_value = F.struct(*value_cols)

    def merge_runs(
        runs_df: DataFrame, partition_col: str, order: Sequence[str], can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys, partition_col).orderBy(*order)
        continues_run = can_merge & (run_value == F.lag(run_value).over(window))
        if max_gap is not None:
            continues_run &= micros_between(
                F.lag("ended_at").over(window), "started_at"
            ) <= micros(max_gap)
        boundary_flags = {
            "_opens": F.when(continues_run, 0).otherwise(1),
            "_is_last": F.lead("started_at").over(window).isNull(),
        }
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            runs_df.withColumns(boundary_flags)
            .withColumn("_run", F.sum("_opens").over(running_window))
            .groupBy(*keys, partition_col, "_run", *value_cols)
            .agg(*_build_agg_exprs({**aggs, "_is_last": F.max}))
        )

    single_row_runs_df = df.withColumns(
        {
            "_block": time_block(time_col),
            "started_at": F.col(time_col),
            "ended_at": F.col(time_col),
            "row_count": F.lit(1),
        }
    )
    runs_df = merge_runs(
        single_row_runs_df,
        "_block",
        [time_col, tie_break] if tie_break else [time_col],
        F.lit(True),
    )
    is_first = F.col("_run") == 1
    runs_df = runs_df.withColumn(
        "_lane", _boundary_partition_key(is_first | F.col("_is_last"))
    )
    return merge_runs(runs_df, "_lane", ["_block", "_run"], is_first).select(
        *keys, *value_cols, *aggs
    )


def _build_agg_exprs(aggs: AggregateFunctions) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in aggs.items()]


def _cumulative_block_aggregates(
    blocked_df: DataFrame, keys: Sequence[str], aggs: AggregateFunctions, first: int
) -> DataFrame:
    """Return one row per key and block, aggregating the preceding blocks at offsets `first` through -1."""
    preceding_window = (
        Window.partitionBy(*keys).orderBy("_block").rangeBetween(first, -1)
    )
    return (
        blocked_df.groupBy(*keys, "_block")
        .agg(*_build_agg_exprs(aggs))
        .withColumns(
            {name: agg_fn(name).over(preceding_window) for name, agg_fn in aggs.items()}
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggs: AggregateFunctions,
    backwards: bool = False,
) -> DataFrame:
    """Replace the `aggs` columns with aggregates over the key's rows at or before each row's time.

    With `backwards`, aggregate the rows at or after it. Rows with null `aggs` columns receive a result
    without contributing, so a union of facts and such probe rows gives an as-of join with no fan-out.
    """
    sign = -1 if backwards else 1
    blocked_df = df.withColumns(
        {
            "_block": time_block(time_col) * sign,
            "_place": F.unix_micros(time_col) * sign,
        }
    )
    running_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first("_place")
    )
    return (
        blocked_df.unionByName(
            _cumulative_block_aggregates(
                blocked_df, keys, aggs, Window.unboundedPreceding
            ),
            allowMissingColumns=True,
        )
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in aggs.items()}
        )
        .filter(F.col("_place").isNotNull())
        .drop("_block", "_place")
    )


def compute_rolling_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: timedelta,
    aggs: AggregateFunctions,
) -> DataFrame:
    """For each row, compute `aggs` over the key's rows in the trailing `duration`, both ends inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense key. Here a frame
    consists of the prefix of the row's own block, the full blocks before it and the suffix of the
    block in which it starts. That suffix comes from a copy of each row shifted forward by `duration`,
    so both prefix and suffix are running aggregates.

    Input that is already partitioned by `keys` alone is not shuffled again.
    """
    if duration <= timedelta(0):
        raise ValueError(f"The span must be positive, not {duration}")
    step = math.gcd(micros(duration), micros(TIME_BLOCK_SIZE)) * MICROSECOND
    base_df = df.select(
        *keys,
        time_col,
        *aggs,
        *alias_columns(_block=time_bucket_index(time_col, step), _own=F.lit(True)),
    )
    seeds_df = (
        _cumulative_block_aggregates(base_df, keys, aggs, 1 - duration // step)
        if duration > step
        else base_df.limit(0)
    )
    duplicated_df = (
        df.select(*keys, time_col, *aggs, F.explode(F.lit([True, False])).alias("_own"))
        .withColumn(
            time_col,
            F.when(F.col("_own"), F.col(time_col)).otherwise(
                add_interval(time_col, duration)
            ),
        )
        .withColumn("_block", time_bucket_index(time_col, step))
    )
    is_shifted = F.col("_own").eqNullSafe(False)
    block_window = Window.partitionBy(*keys, "_block")
    prefix_window = block_window.orderBy(F.asc_nulls_first(time_col))
    suffix_window = block_window.orderBy(F.desc(time_col))
    suffix_cols, rolling_cols = {}, {}
    for name, agg_fn in aggs.items():
        suffix_cols[f"_tail_{name}"] = agg_fn(F.when(is_shifted, F.col(name))).over(
            suffix_window
        )
        rolling_cols[name] = _merge_partial_aggregates(
            agg_fn, agg_fn(name).over(prefix_window), F.col(f"_tail_{name}")
        )
    return (
        duplicated_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(suffix_cols)
        .filter(~is_shifted)
        .withColumns(rolling_cols)
        .filter("_own")
        .select(*keys, time_col, *aggs)
    )


def _merge_partial_aggregates(
    agg_fn: Callable[[ColumnOrName], Column], left: Column, right: Column
) -> Column:
    """Merge two partial aggregates, ignoring nulls as the aggregate function does."""
    if agg_fn is F.sum:
        return F.coalesce(left + right, left, right)
    return {F.min: F.least, F.max: F.greatest}[agg_fn](left, right)


def with_global_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    first: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers in ascending `order`, without a single-partition window.

    The rows are range-sorted and checkpointed, which keeps partitions stable even if executors are
    lost later. Per-partition counts are collected to compute each partition's starting offset.
    For a small input with a unique sort order, pass `row_count` to skip these steps.
    """
    if row_count is not None and row_count <= ROWS_FOR_ONE_TASK:
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        return (
            df.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumn(output_col, row_index + first)
        )
    index_cols = {
        "_part": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
    }
    indexed_df = checkpoint(df.orderBy(*order).withColumns(index_cols))
    partition_sizes = dict(indexed_df.groupBy("_part").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(partition_id, 0) for partition_id in partition_ids),
        initial=first,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[F.col("_part")]
    return indexed_df.withColumn(output_col, partition_offset + F.col("_row")).drop(
        *index_cols
    )
