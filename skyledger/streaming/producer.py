"""Producer that converts landed API responses into one keyed message per location.

Each poll is published atomically. A failed poll is reported on a separate topic in the same
delivery and never stops the job.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import polls
from skyledger.rules import POLL_INTERVAL, TOPIC
from skyledger.sources.tableset import Batch
from skyledger.sources.topics import Topics
from skyledger.streaming.runner import discard, deduplicate_stream, start


def publish(
    responses: DataFrame, locations: DataFrame, topics: Topics, topic: str = TOPIC
) -> None:
    """Publish a static DataFrame of responses in a single delivery."""
    topics.publish(
        polls.to_messages(polls.parse_responses(responses), locations, topic)
    )


def start_producer(
    responses: DataFrame,
    locations: DataFrame,
    topics: Topics,
    checkpoint: str,
    topic: str = TOPIC,
    every: timedelta | None = POLL_INTERVAL,
) -> StreamingQuery:
    """Publish a stream of responses, deduplicated by `poll_id` no matter how late they arrive."""
    parsed_df = polls.parse_responses(responses)
    payloads = parsed_df.select(
        "poll_id", F.struct(*parsed_df.drop("poll_id").columns).alias("poll")
    )
    # Deduplicate only the IDs, so the stateful operator never stores or shuffles response payloads.
    new_poll_ids = deduplicate_stream(responses.select("poll_id")).withColumn(
        "is_new", F.lit(True)
    )

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        delivery_id = f"{batch.query_id}-{batch.number:012d}"
        if topics.holds(delivery_id):
            discard(batch_df)
        else:
            merge_aggs = (
                F.first(name, ignorenulls=True).alias(name)
                for name in ("poll", "is_new")
            )
            new_polls = (
                batch_df.groupBy("poll_id")
                .agg(*merge_aggs)
                .filter("is_new")
                .select("poll_id", "poll.*")
            )
            topics.publish(polls.to_messages(new_polls, locations, topic), delivery_id)

    return start(
        payloads.unionByName(new_poll_ids, allowMissingColumns=True),
        checkpoint,
        publish_batch,
        every,
        "update",
    )
