"""Helpers for mitigating data skew and balancing work across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName

ROWS_PER_LANE = 500
MAX_LANES = 65_536
# Maximum number of hot keys. Any key outside the top N holds less than 1/N of the rows.
BUSY_KEYS = 2_000
MAX_BROADCAST_ROWS = 100_000
# Partitioning by key is balanced enough if each task gets at least this many keys.
KEYS_PER_TASK = 10


def ensure_parallelism(scan: DataFrame, key: ColumnOrName) -> DataFrame:
    """Repartition a scan by `key` if it has at most half as many partitions as there are cores.

    Use before expensive per-row work: JSON compresses so well that one small file can take minutes
    to parse. A scan with enough partitions is returned unchanged.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores, key)
        if 2 * scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


def broadcast_if_small(checkpointed: DataFrame) -> DataFrame:
    """Count a checkpointed table of narrow rows, and add a broadcast hint if it is small enough.

    Spark estimates such a table's size from its source plan, and would shuffle the other side of a
    join before learning the actual size. Larger tables fall back to that shuffle join.
    """
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= MAX_BROADCAST_ROWS
        else checkpointed
    )


def find_hot_keys(rows: DataFrame, key: str, tasks: int) -> list:
    """Return the non-null values of `key` with too many rows for one task, given `tasks` tasks in total.

    Counts all rows and collects at most `BUSY_KEYS` values to the driver.
    """
    key_counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    threshold = key_counts.agg(F.sum("count") / (tasks * KEYS_PER_TASK)).scalar()
    hot_keys = key_counts.filter(
        F.col("count") > F.greatest(threshold, F.lit(ROWS_PER_LANE))
    )
    return [
        row[key]
        for row in hot_keys.orderBy(F.desc("count"), key).limit(BUSY_KEYS).collect()
    ]


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    id_col: str,
    rows_per_lane: int = ROWS_PER_LANE,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner-join on `keys`, splitting each hot key into salt buckets (lanes) by the hash of `id_col`.

    Matching rows in `other` are replicated to every bucket; other keys use one bucket at no extra
    cost. Only the list of hot keys is broadcast, and it has at most `BUSY_KEYS` rows. Pass a
    precomputed `count` per key as `sizes` to save a pass over `rows`.

    Adaptive query execution cannot handle this skew when `other` comes directly from an aggregation,
    or when the inputs are small and only the many-to-many result is large. For the same reason, the
    join strategy and partition count are fixed instead of being derived from the input sizes.
    """
    salt_count_expr = F.least(F.ceil(F.col("count") / rows_per_lane), F.lit(MAX_LANES))
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    hot_keys = F.broadcast(
        sizes.filter(F.col("count") > rows_per_lane)
        .orderBy(F.desc("count"), *keys)
        .limit(BUSY_KEYS)
        .select(*keys, salt_count_expr.alias("_lanes"))
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(id_col), num_salts)
    )
    replicated = other.join(hot_keys, keys, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = (
        salted.drop("_lanes").repartition(num_partitions, *keys, "_lane").hint("merge")
    )
    return repartitioned.join(replicated.drop("_lanes"), [*keys, "_lane"]).drop("_lane")
