"""Helpers for starting micro-batch streaming queries with exactly-once writes."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import alias_columns, create_empty_df
from skyledger.sources.tableset import Batch, Change, TableSet, Version

log = logging.getLogger(__name__)

# Small batches are coalesced to avoid writing one small file per core.
MIN_ROWS_PER_FILE = 50_000


def start(
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, Batch], None],
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` for each micro-batch.

    `every` is the trigger interval. If it is None, the query processes all available data and
    terminates. An error in `batch_handler` fails the query, and a restart retries the same batch.
    """
    spark = stream_df.sparkSession
    # Each batch belongs to a cloned session in which Spark may have disabled adaptive execution.
    # A union with an empty DataFrame from the original session re-enables skew join handling.
    empty_df = create_empty_df(spark, stream_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID changes too, so the pair is unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(empty_df.union(batch_df), Batch(query_id, batch_id))
        log.info("Batch %d of %s is done", batch_id, checkpoint)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    return writer.foreachBatch(process_batch).start()


def discard(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink. It must still run to update Spark's state."""
    batch_df.write.format("noop").mode("append").save()


def start_multi_table_sink(
    stream_df: DataFrame,
    tables: TableSet,
    name: str,
    build_changes: Callable[..., Sequence[Change]],
    every: timedelta | None,
    **aggregates: Column,
) -> StreamingQuery:
    """Commit the changes for each non-empty micro-batch of a stateless stream exactly once.

    The batch is cached, so it can be read repeatedly. The pass that populates the cache also computes
    `aggregates`, whose values are passed by name: `build_changes(base, batch_df, **aggregates)`.
    """

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        base = tables.latest()
        if base.holds(batch):
            return
        batch_df.persist()
        try:
            row_count, *agg_values = batch_df.agg(
                F.count("*"), *alias_columns(**aggregates)
            ).collect()[0]
            if row_count:
                coalesced_df = batch_df.coalesce(
                    math.ceil(row_count / MIN_ROWS_PER_FILE)
                )
                tables.commit(
                    base,
                    build_changes(
                        base, coalesced_df, **dict(zip(aggregates, agg_values))
                    ),
                    batch,
                )
        finally:
            batch_df.unpersist()

    return start(stream_df, tables.checkpoint(name), commit_batch, every)


def start_table_sink(
    stream_df: DataFrame,
    tables: TableSet,
    name: str,
    build_change: Callable[[Version, DataFrame], Change],
    every: timedelta | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Commit a single change per micro-batch exactly once. The stream may be stateful.

    The batch is not cached, so `build_change` must read it only once.
    """

    def commit_batch(batch_df: DataFrame, batch: Batch) -> None:
        base = tables.latest()
        if base.holds(batch):
            discard(batch_df)
        else:
            tables.commit(base, [build_change(base, batch_df)], batch)

    return start(stream_df, tables.checkpoint(name), commit_batch, every, output_mode)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    `dropDuplicates` would shuffle every duplicate of a row to one task. Partial aggregation combines
    duplicates before the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
