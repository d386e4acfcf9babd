"""Spark session setup for the CLI and tests."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect performance and memory usage only, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so Spark should split such generated code instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A streaming query reuses a few hundred generated classes in every micro-batch; keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Let Spark delete a DataFrame's checkpoint files once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every Column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB for long-running streams whose state exceeds the executor heap.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum input size per sort task, since rows take 10-20x their Parquet size in memory.
SORTED_SPLIT_BYTES = 16 << 20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at `SORTED_SPLIT_BYTES`.

    This bounds the size of within-partition sorts without a shuffle. Parquet row groups are never split.
    """
    original_split_size = spark.conf.get(_SPLIT_SETTING, None)
    parse_byte_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    if (
        original_split_size is not None
        and parse_byte_size(original_split_size) <= SORTED_SPLIT_BYTES
    ):
        yield
        return
    spark.conf.set(_SPLIT_SETTING, SORTED_SPLIT_BYTES)
    try:
        yield
    finally:
        if original_split_size is None:
            spark.conf.unset(_SPLIT_SETTING)
        else:
            spark.conf.set(_SPLIT_SETTING, original_split_size)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit.

    In local mode, shuffles use one partition per core unless configured otherwise.
    """
    builder = SparkSession.builder.appName("skyledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        is_single_machine(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
