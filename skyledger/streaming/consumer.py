"""Streaming consumer that loads a topic into the current, history and alerts tables.

Each micro-batch is decoded once and writes only to the tables it has rows for. The writes form one
atomic commit across all tables, and retrying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.alerts import raises_alert
from skyledger.functions.columns import alias_columns
from skyledger.functions.times import utc_now
from skyledger.operators.messages import decode
from skyledger.operators.ordered import with_global_row_number
from skyledger.operators.readings import enrich, is_usable, last_by
from skyledger.rules import ALERT_RULES, BATCH_INTERVAL, RETENTION, TOPIC, AlertRules
from skyledger.schemas import BINARY, LONG, STRING, TIMESTAMP, schema
from skyledger.sources.store import (
    ALERTS,
    CURRENT,
    HISTORY,
    WeatherStore,
    extract_alerts,
    expire_logs,
    last_id,
    load_number,
    reserve_ids,
)
from skyledger.sources.tableset import Change, Table, Version
from skyledger.sources.topics import Topics
from skyledger.streaming.runner import start_multi_table_sink

_QUERY_NAME = "consumer"
_MESSAGE_ID_COLUMNS = ("msg_offset", "msg_partition")
_COUNT_COLUMNS = ("accepted_count", "rejected_count", "alert_count")


def _aggregate_progress(rows: DataFrame) -> DataFrame:
    return rows.groupBy("msg_partition").agg(
        *alias_columns(
            first_offset=F.min("first_offset"), last_offset=F.max("last_offset")
        ),
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
    )


# Dead-letter table for invalid messages, including their raw bytes.
REJECTED_MESSAGES = Table(
    "rejected_messages",
    schema(
        msg_partition=LONG,
        msg_offset=LONG,
        msg_timestamp=TIMESTAMP,
        reason=STRING,
        msg_key=BINARY,
        msg_value=BINARY,
    ),
    dated_by="msg_timestamp",
)
# Consumed offset range and cumulative counts per partition, unaffected by retention.
PROGRESS = Table(
    "consumer_progress",
    schema(
        msg_partition=LONG,
        first_offset=LONG,
        last_offset=LONG,
        **dict.fromkeys(_COUNT_COLUMNS, LONG),
    ),
    fold=_aggregate_progress,
)


def _decode_for_caching(messages: DataFrame) -> DataFrame:
    """Decode messages, retaining raw bytes only for rejected rows to keep the cached batch small."""
    raw_columns = {
        name: F.when(~is_usable(), F.col(name)) for name in ("msg_key", "msg_value")
    }
    return (
        decode(messages)
        .withColumns(raw_columns)
        .drop("topic", "timestamp_type", "timestamp_text")
    )


def consume_stream(
    messages: DataFrame,
    store: WeatherStore,
    every: timedelta | None = BATCH_INTERVAL,
    clock: Callable[[], datetime] = utc_now,
    retention: timedelta = RETENTION,
    rules: AlertRules = ALERT_RULES,
) -> StreamingQuery:
    """Stream messages into `store`, resuming from its checkpoint if one exists.

    Late messages are never dropped: the last to arrive becomes the city's current row, even if it is
    outside the history's retention period. IDs continue from the store's last ID, in offset order.
    While the stream is idle, nothing is written and nothing expires.
    """
    usable = is_usable()
    count_aggs = dict(
        zip(
            _COUNT_COLUMNS,
            map(F.count_if, (usable, ~usable, usable & raises_alert(rules))),
        )
    )
    progress_aggs = alias_columns(
        first_offset=F.min("msg_offset"), last_offset=F.max("msg_offset"), **count_aggs
    )

    def build_changes(
        base: Version,
        batch_df: DataFrame,
        accepted_count: int,
        rejected_count: int,
        alert_count: int,
    ) -> list[Change]:
        changes = [
            base.append(PROGRESS, batch_df.groupBy("msg_partition").agg(*progress_aggs))
        ]
        if rejected_count:
            changes.append(base.append(REJECTED_MESSAGES, batch_df.filter(~usable)))
        if accepted_count:
            accepted_df = batch_df.filter(usable).drop("msg_key", "msg_value", "reason")
            accepted_df = accepted_df.withColumn(
                "load_number", F.lit(load_number(base, streamed=True))
            )
            history_df = enrich(
                with_global_row_number(
                    accepted_df,
                    _MESSAGE_ID_COLUMNS,
                    "id",
                    last_id(base) + 1,
                    accepted_count,
                ),
                rules,
            )
            latest_df = last_by(
                accepted_df, ["city"], ["msg_timestamp", *_MESSAGE_ID_COLUMNS]
            )
            changes += [
                base.append(CURRENT, enrich(latest_df, rules)),
                base.append(HISTORY, history_df),
                reserve_ids(base, last_id(base) + accepted_count, streamed=True),
            ]
            if alert_count:
                changes.append(base.append(ALERTS, extract_alerts(history_df, rules)))
        return changes + expire_logs(base, clock(), retention)

    store.create()
    return start_multi_table_sink(
        _decode_for_caching(messages),
        store,
        _QUERY_NAME,
        build_changes,
        every,
        **count_aggs,
    )


def start_consumer(
    topics: Topics,
    store: WeatherStore,
    topic: str | None = TOPIC,
    from_latest: bool = True,
    **options,
) -> StreamingQuery:
    """Subscribe to a topic and run `consume_stream` on it with the given `options`.

    With `from_latest`, a store without a checkpoint skips the messages already in the topic.
    """
    messages = topics.subscribe(topic, store.checkpoint(_QUERY_NAME), from_latest)
    return consume_stream(messages, store, **options)
