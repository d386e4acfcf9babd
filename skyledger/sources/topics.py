"""Message transports: Kafka, or a directory of Parquet files with the same envelope schema."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.rules import TOPIC
from skyledger.schemas import TOPIC_MESSAGES
from skyledger.sources.files import Folder

_BACKLOG_FILE = "backlog.json"
# Spark reports the same path with either one or three slashes after the URI scheme.
_URI_SCHEME_PATTERN = "^[^/]*/+"

# Maps Spark's Kafka source columns to the envelope's column names.
KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `path`, creating the directory if it is missing."""
    Folder(spark, path).make()
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **(options or {})
    )
    return reader.parquet(path)


class Topics(Protocol):
    """Interface for publishing and subscribing to topics."""

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish each message to the topic in its `topic` column."""

    def holds(self, delivery_id: str) -> bool:
        """Return whether the delivery is known to have been published."""

    def subscribe(
        self, topic: str | None, checkpoint: str, from_latest: bool
    ) -> DataFrame:
        """Stream a topic. `from_latest` skips the backlog if there is no checkpoint yet."""


class FolderTopics:
    """Topics backed by a shared directory. `options` configure the file source, e.g. `maxFilesPerTrigger`."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._options = options

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Write the messages to a staging directory, then rename it to publish them atomically."""
        staging_dir = f"_draft-{uuid4().hex}"
        messages.to(TOPIC_MESSAGES).write.parquet(self._folder / staging_dir)
        self._folder.rename(staging_dir, delivery_id or uuid4().hex)

    def holds(self, delivery_id: str) -> bool:
        """Return whether the delivery has already been published."""
        return self._folder.exists(delivery_id)

    def read(self, topic: str | None = TOPIC) -> DataFrame:
        """Read the messages currently in a topic, or in all topics if `topic` is None."""
        paths = [self._folder.path] if self._folder.exists() else []
        reader = self._spark.read.schema(TOPIC_MESSAGES).option(
            "recursiveFileLookup", "true"
        )
        return _filter_by_topic(reader.parquet(*paths), topic)

    def subscribe(
        self, topic: str | None, checkpoint: str, from_latest: bool
    ) -> DataFrame:
        """Stream a topic. `from_latest` skips the backlog: the files present at the first start.

        These files are recorded in the checkpoint directory and never opened. Messages delivered
        later are treated as new regardless of their offsets.
        """
        checkpoint_dir = Folder(self._spark, checkpoint)
        if from_latest and not checkpoint_dir.list():
            checkpoint_dir.publish_text(
                _BACKLOG_FILE, json.dumps(self.read(None).inputFiles())
            )

        stream = read_file_stream(
            self._spark, self._folder.path, TOPIC_MESSAGES, self._options
        )
        if checkpoint_dir.exists(_BACKLOG_FILE):
            backlog = [
                re.sub(_URI_SCHEME_PATTERN, "", path)
                for path in json.loads(checkpoint_dir.read_text(_BACKLOG_FILE))
            ]
            stream = stream.filter(
                ~F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "").isin(
                    backlog
                )
            )
        return _filter_by_topic(stream, topic)


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    return messages if topic is None else messages.filter(F.col("topic") == topic)


class KafkaTopics:
    """Topics on a Kafka cluster. Requires the spark-sql-kafka package on the classpath.

    `options` configure the connector, e.g. `maxOffsetsPerTrigger` or `kafka.security.protocol`.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish the messages to Kafka."""
        to_kafka_records(messages).write.format("kafka").options(**self._options).save()

    def holds(self, delivery_id: str) -> bool:
        """Return False: Kafka does not track delivery ids, so a retried delivery is sent again."""
        return False

    def subscription(self, topic: str | None, from_latest: bool) -> dict[str, str]:
        """Return the connector options for reading a topic."""
        return {
            **({"subscribePattern": ".*"} if topic is None else {"subscribe": topic}),
            "startingOffsets": "latest" if from_latest else "earliest",
            "failOnDataLoss": "false",
            # Messages are keyed by city, so a hot key skews its Kafka partition. Split it across tasks.
            "minPartitions": str(self._spark.sparkContext.defaultParallelism),
            **self._options,
        }

    def subscribe(
        self, topic: str | None, checkpoint: str, from_latest: bool
    ) -> DataFrame:
        """Stream a topic, skipping offsets that are no longer available on the cluster."""
        reader = self._spark.readStream.format("kafka")
        return from_kafka_records(
            reader.options(**self.subscription(topic, from_latest)).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink columns, sorted by arrival within each partition."""
    sorted_df = messages.sortWithinPartitions(
        "msg_timestamp", "msg_offset", "msg_partition"
    )
    return sorted_df.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "topic"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the envelope schema."""
    return records.withColumnsRenamed(KAFKA_COLUMNS).to(TOPIC_MESSAGES)
