"""Corpus table schemas and DataFrame helpers shared by all operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# A hash table of this many ids takes well under 100 MB.
MAX_BROADCAST_IDS = 1_000_000
# Each Arrow batch sent to Python has several copies outside the executor heap. Spark's default batch
# size suits narrow rows; with full documents it uses hundreds of megabytes per task.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `data_dir` with its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row whose text sorts first.

    Checks the id column for duplicates first, to avoid shuffling full rows when the ids are already unique.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    sort_key = F.struct(F.coalesce("text", F.lit("")), F.to_json(F.struct("*")))
    return (
        docs.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by id, as Python UDF input. Calls `limit_arrow_batch_size`."""
    limit_arrow_batch_size(docs.sparkSession)
    return deduplicate_by_id(docs.select("doc_id", "text"))


def only(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Filter `docs` to the ids in the materialized `selected_df`, leaving the columns unchanged."""
    ids_df = _broadcast_ids_if_small(selected_df)
    return docs.join(ids_df, docs["doc_id"] == ids_df["chosen_id"], "left_semi")


def with_membership_flag(
    docs: DataFrame, selected_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking ids found in the materialized `selected_df`, whose ids must be unique."""
    ids_df = _broadcast_ids_if_small(selected_df)
    joined_df = docs.join(ids_df, docs["doc_id"] == ids_df["chosen_id"], "left")
    return joined_df.withColumn(flag_col, ids_df["chosen_id"].isNotNull()).drop(
        ids_df["chosen_id"]
    )


def _broadcast_ids_if_small(selected_df: DataFrame) -> DataFrame:
    """Return the join keys, with a broadcast hint if they are few enough, to avoid shuffling the texts."""
    ids_df = selected_df.select(F.col("doc_id").alias("chosen_id"))
    return F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of about `shard_bytes` needed for the texts, with a minimum of one."""
    # Add a fixed per-row overhead so that empty texts also count towards the shard size.
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / shard_bytes))


def uniform(key: ColumnOrName, seed: str) -> Column:
    """Hash `key` and `seed` to a uniform value in the open interval (0, 1).

    Unlike `rand`, the result is deterministic across repartitioning and task retries.
    """
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / float(
        1 << 52
    )


def in_fold(key: str, fold_count: int, fold: int) -> Column:
    """Return whether a row is in `fold`, assigned by the CRC-32 of its key as a string, modulo `fold_count`."""
    return F.crc32(F.col(key).cast("string")) % fold_count == fold


def sample(df: DataFrame, key: ColumnOrName, max_rows: int) -> DataFrame:
    """Return a training sample of up to `max_rows` rows with the smallest hashes of `key`.

    Rows are prefiltered so that only slightly more than `max_rows` are shuffled.
    """
    sample_key = uniform(key, "training sample")
    fraction = (max_rows + 4 * math.sqrt(max_rows)) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
