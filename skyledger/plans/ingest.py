"""Ingestion queries: build API requests, parse responses, and publish and decode messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.functions.times import iso_text
from skyledger.operators import polls
from skyledger.operators.messages import decode, encode
from skyledger.operators.readings import is_usable
from skyledger.operators.skew import ensure_parallelism
from skyledger.schemas import METRICS, PLACE
from skyledger.sources import inputs
from skyledger.sources.scratch import create_scratch_folder, materialize_parquet
from skyledger.sources.topics import FolderTopics
from skyledger.streaming.consumer import REJECTED_MESSAGES
from skyledger.streaming.producer import publish, start_producer
from skyledger.streaming.replay import Replay


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(inputs.poll_responses(spark, data_dir), "poll_id")


def request_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each roster's API request parameters: ordered coordinates and requested metrics."""
    return polls.build_requests(inputs.locations(spark, data_dir))


def validate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's validation outcome: `ok` or the reason it cannot be published."""
    parsed_df = polls.parse_responses(_read_responses(spark, data_dir))
    return polls.verdicts(parsed_df, inputs.locations(spark, data_dir))


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid poll response into one observation per location."""
    parsed_df = polls.parse_responses(_read_responses(spark, data_dir))
    return polls.observations(parsed_df, inputs.locations(spark, data_dir))


def publish_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all landed responses to a file-backed topic and return its decoded messages."""
    topics = FolderTopics(spark, create_scratch_folder(spark, "topics"))
    publish(_read_responses(spark, data_dir), inputs.locations(spark, data_dir), topics)
    return decode(topics.read()).select(
        "topic", F.col("msg_key").cast("string"), *PLACE, "timestamp_text", *METRICS
    )


def publish_polls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses to a topic across producer restarts, then aggregate the messages by key."""
    topics = FolderTopics(spark, create_scratch_folder(spark, "topics"))
    checkpoint_dir = create_scratch_folder(spark, "producer")
    locations_df = inputs.locations(spark, data_dir)
    Replay.in_order(_read_responses(spark, data_dir), F.unix_micros("fetched_at")).run(
        partial(
            start_producer,
            locations=locations_df,
            topics=topics,
            checkpoint=checkpoint_dir,
        )
    )
    return (
        decode(topics.read())
        .groupBy(F.col("msg_key").cast("string").alias("msg_key"))
        .agg(
            *alias_columns(
                message_count=F.count("*"),
                measured_count=F.count("temperature_c"),
                first_at=F.min("observed_at"),
                last_at=F.max("observed_at"),
            )
        )
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archived reading as a JSON message, with the key and value cast to strings."""
    return encode(inputs.readings(spark, data_dir)).select(
        "ingest_seq",
        F.col("msg_key").cast("string"),
        F.col("msg_value").cast("string"),
        iso_text("observed_at").alias("timestamp_text"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into typed columns; fields that cannot be parsed are null."""
    return decode(inputs.topic_messages(spark, data_dir)).select(
        "msg_partition", "msg_offset", *PLACE, "timestamp_text", "observed_at", *METRICS
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with their rejection reason and raw payload."""
    rejected_df = decode(inputs.topic_messages(spark, data_dir)).filter(~is_usable())
    quarantined_df = materialize_parquet(
        rejected_df.to(REJECTED_MESSAGES.schema), "quarantine"
    )
    value_bytes = F.length("msg_value").cast("long").alias("value_bytes")
    return quarantined_df.select(
        "msg_partition", "msg_offset", "msg_timestamp", "reason", value_bytes
    )
