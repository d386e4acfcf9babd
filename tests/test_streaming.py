"""Streaming tests for restarts, batch replay, late data and continuously running queries."""

import json
from datetime import timezone
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from skyledger.operators.polls import dead_letter_topic
from skyledger.plans import live_sql
from skyledger.plans.moments import NOW
from skyledger.schemas import TOPIC_MESSAGES
from skyledger.sources import inputs, tableset
from skyledger.sources.store import HISTORY, WeatherStore
from skyledger.sources.tableset import TableSet
from skyledger.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
)
from skyledger.streaming import alerts, conditions
from skyledger.streaming.consumer import (
    PROGRESS,
    REJECTED_MESSAGES,
    consume_stream,
    start_consumer,
)
from skyledger.streaming.producer import start_producer
from skyledger.streaming.replay import Replay
from tests.compare import assert_same_table, run_sql
from tests.feeds import (
    frame,
    make_message,
    make_edge_case_feed,
    make_reading,
    readings,
    collect_records,
    make_response,
    sent,
    write_feed,
)


def remove_last_checkpoint_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash after the sink commits but before Spark does."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    for filename in (last_batch_id, f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


class ConsumerHarness:
    """Publishes messages to a file-backed topic and consumes them into a WeatherStore."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.topics = FolderTopics(spark, base_dir / "topics")
        self.store = WeatherStore(spark, base_dir / "store")
        self.sent = 0

    def send(self, *payloads):
        rows = [
            make_message(offset, payload)
            for offset, payload in enumerate(payloads, self.sent)
        ]
        self.sent += len(payloads)
        self.topics.publish(frame(self.spark, "topic_messages", rows))

    def consume(self, now=NOW, store=None):
        options = {"from_latest": False, "every": None, "clock": lambda: now}
        start_consumer(self.topics, store or self.store, **options).awaitTermination()

    def sizes(self):
        tables = self.store.tables()
        return tables.current.count(), tables.history.count(), tables.alerts.count()


@pytest.fixture
def feed(spark, tmp_path):
    return ConsumerHarness(spark, tmp_path)


def test_late_message_past_retention_updates_current_but_not_history(feed):
    feed.send(sent(wind_speed_kmh=80), sent(wind_speed_kmh=80))
    feed.consume()
    # The second payload is synthetic and intentionally corrupt.
    feed.send(sent(observed_at=NOW - 25 * HOUR), b"\x80\xc1")
    feed.consume()
    (current_row,) = collect_records(feed.store.tables().current)
    assert (current_row["observed_at"], current_row["wind_speed_kmh"]) == (
        NOW - 25 * HOUR,
        None,
    )
    assert feed.sizes() == (1, 2, 2)
    (rejected_row,) = collect_records(feed.store.read(REJECTED_MESSAGES))
    assert (rejected_row["reason"], rejected_row["msg_value"]) == (
        "not_object",
        b"\x80\xc1",
    )


def test_rows_expire_only_when_new_messages_arrive(feed):
    feed.send(sent(wind_speed_kmh=80))
    feed.consume()
    version = feed.store.latest().number
    feed.consume(NOW + 2 * DAY)
    assert feed.store.latest().number == version
    feed.send(sent("Bree", NOW + DAY))
    feed.consume(NOW + DAY + SECOND)
    assert feed.sizes() == (2, 1, 0)


def test_failed_batch_stops_stream_and_commits_exactly_once_on_restart(feed):
    def fail_on_alerts_write(table_name):
        if table_name == "weather_alerts":
            raise OSError("disk full")

    feed.send(sent(wind_speed_kmh=80))
    with pytest.raises(StreamingQueryException, match="disk full"):
        feed.consume(
            store=WeatherStore(
                feed.spark, feed.store.root.path, after_write=fail_on_alerts_write
            )
        )
    assert feed.sizes() == (0, 0, 0)
    assert feed.store.leftovers() == []
    feed.consume()
    remove_last_checkpoint_commit(feed.store.checkpoint("consumer"))
    feed.consume()
    assert feed.sizes() == (1, 1, 1)


def test_running_consumer_skips_backlog_and_processes_new_messages(feed):
    feed.send(sent("Backlog"))
    query = start_consumer(feed.topics, feed.store, every=SECOND / 5, clock=lambda: NOW)
    try:
        for city in ("Avel", "Bree"):
            feed.send(sent(city))
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        row["city"] for row in collect_records(feed.store.tables().history, "id")
    ] == ["Avel", "Bree"]


def test_consumer_never_reads_backlog_files_and_accepts_late_poll_with_lower_id(
    spark, tmp_path
):
    feed = ConsumerHarness(spark, tmp_path / "with space")

    def publish_and_consume(*poll_ids):
        feed.topics.publish(
            frame(
                spark,
                "topic_messages",
                [make_message(poll_id, sent(str(poll_id))) for poll_id in poll_ids],
            )
        )
        start_consumer(
            feed.topics, feed.store, every=None, clock=lambda: NOW
        ).awaitTermination()

    # This synthetic backlog file is intentionally corrupt, so reading it would fail the stream.
    (tmp_path / "with space" / "topics").mkdir(parents=True)
    (tmp_path / "with space" / "topics" / "old.parquet").write_text("not Parquet")
    publish_and_consume(10)
    publish_and_consume(5, 11)
    assert [
        row["city"] for row in collect_records(feed.store.tables().history, "id")
    ] == ["5", "11"]


@pytest.mark.parametrize("rows_for_one_task", [50_000, 0])
def test_ids_are_unique_and_increase_with_offset_per_partition(
    feed, monkeypatch, rows_for_one_task
):
    monkeypatch.setattr(
        "skyledger.operators.ordered.ROWS_FOR_ONE_TASK", rows_for_one_task
    )
    partitions = (-1, 0, 70_000)
    for offsets in ((2**47 - 1, 0), (2**63 - 1, 2**47, 2**47 + 1)):
        messages = [
            make_message(offset, sent(), partition)
            for offset in offsets
            for partition in partitions
        ]
        feed.topics.publish(frame(feed.spark, "topic_messages", messages))
        feed.consume()
    rows = collect_records(feed.store.read(HISTORY), "id")
    assert [row["id"] for row in rows] == list(range(1, 16))
    for partition in partitions:
        offsets = [
            row["msg_offset"] for row in rows if row["msg_partition"] == partition
        ]
        assert offsets == [0, 2**47 - 1, 2**47, 2**47 + 1, 2**63 - 1]


def test_batch_loads_and_consumer_share_id_sequence_and_arrival_order(feed):
    def get_current_temperature():
        return feed.store.tables().current.first().temperature_c

    feed.store.backfill(readings(feed.spark, [make_reading(temperature_c=1)]), NOW)
    feed.send(sent(temperature_c=2))
    feed.consume()
    assert get_current_temperature() == 2
    feed.store.merge_current(readings(feed.spark, [make_reading(temperature_c=3)]))
    assert get_current_temperature() == 3
    feed.store.load(readings(feed.spark, [make_reading(temperature_c=3)]))
    feed.send(sent(temperature_c=4))
    feed.consume()
    assert get_current_temperature() == 4
    history = collect_records(feed.store.tables().history, "temperature_c")
    assert [row["id"] for row in history] == [0, 1, 2, 3]


def test_long_running_stream_compacts_small_files_and_deletes_expired_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tableset, "MAX_SMALL_PARTS", 2)
    timestamps = [NOW + step * 8 * HOUR for step in range(7)]
    messages = [
        make_message(step, sent("AB"[step % 2], ts))
        for step, ts in enumerate(timestamps)
    ]
    store = WeatherStore(spark, tmp_path, keep_versions=0)
    job = partial(consume_stream, store=store, clock=iter(timestamps).__next__)
    Replay(frame(spark, "topic_messages", messages), F.col("msg_offset")).run(
        job, restart=False
    )

    tables = store.tables()
    assert [row["observed_at"] for row in collect_records(tables.current, "city")] == [
        timestamps[6],
        timestamps[5],
    ]
    assert [
        row["observed_at"] for row in collect_records(tables.history, "id")
    ] == timestamps[3:]
    assert [row["accepted_count"] for row in collect_records(store.read(PROGRESS))] == [
        7
    ]
    assert store.leftovers() == []
    assert not list(tmp_path.glob(f"weather_history/*/day={NOW.date()}"))
    assert len(list((tmp_path / "current_weather").iterdir())) <= 2


def test_producer_deduplicates_polls_and_dead_letters_failures(spark, tmp_path):
    valid = make_response(1, {"current": {"temperature_2m": 3}})
    failed = make_response(2, "<html>", status=502)
    responses_df = frame(
        spark,
        "poll_responses",
        [valid, failed, valid, make_response(3, {}), valid, failed],
    )
    replay = Replay(responses_df.coalesce(1), F.monotonically_increasing_id() / 2)
    locations_df = frame(
        spark, "locations", [{"roster_id": 1, "pos": 0, "city": "Avel"}]
    )
    topics = FolderTopics(spark, tmp_path / "topics")
    checkpoint = str(tmp_path / "checkpoint")
    for _ in replay.landings():
        query = start_producer(
            replay.stream(), locations_df, topics, checkpoint, every=None
        )
        query.awaitTermination()
        assert len(query.lastProgress.stateOperators) == 1
        remove_last_checkpoint_commit(checkpoint)

    published = collect_records(topics.read(), "msg_offset")
    assert [(row["msg_offset"], row["msg_key"]) for row in published] == [
        (1, b"Avel"),
        (3, b"Avel"),
    ]
    (dead_letter,) = [
        json.loads(row["msg_value"])
        for row in collect_records(topics.read(dead_letter_topic()))
    ]
    assert (dead_letter["poll_id"], dead_letter["outcome"]) == (2, "failed")


def make_table_reader(table):
    return partial(TableSet.read, table=table)


ORDER_INDEPENDENT_JOBS = {
    "STREAM_LATEST_PER_CITY": (
        conditions.keep_latest_readings,
        make_table_reader(conditions.LATEST_READINGS),
    ),
    "STREAM_COUNTRY_KPIS": (
        conditions.keep_country_kpis,
        make_table_reader(conditions.COUNTRY_KPIS),
    ),
    "STREAM_HOURLY_CITY_STATS": (
        conditions.keep_hourly_stats,
        conditions.read_hourly_stats,
    ),
    "STREAM_SLIDING_ALERT_COUNTS": (
        alerts.keep_panel_sizes,
        make_table_reader(alerts.PANEL_SIZES),
    ),
    "STREAM_ALERT_SESSIONS": (alerts.keep_incidents, alerts.read_incidents),
}


@pytest.mark.parametrize("statement", ORDER_INDEPENDENT_JOBS)
def test_live_tables_handle_out_of_order_data_and_replayed_batches(
    spark, tmp_path, statement
):
    job, read_result = ORDER_INDEPENDENT_JOBS[statement]
    data_dir = write_feed(tmp_path, **make_edge_case_feed(seed=3))
    replay = Replay(
        inputs.readings(spark, data_dir), F.pmod(F.hash("ingest_seq"), F.lit(2))
    )
    tables = TableSet(spark, tmp_path / "tables")
    for _ in replay.landings():
        job(replay.stream(), tables, every=None).awaitTermination()
        (checkpoint,) = (tmp_path / "tables" / "checkpoints").iterdir()
        remove_last_checkpoint_commit(checkpoint)
    assert_same_table(
        read_result(tables).toArrow(), run_sql(getattr(live_sql, statement), data_dir)
    )


def test_late_alert_merges_two_incidents_across_midnight(spark, tmp_path):
    midnight = NOW.replace(hour=0)
    rows = [
        make_reading(observed_at=midnight + hours * HOUR, wind_speed_kmh=60)
        for hours in (-1, 1, 0)
    ]
    replay = Replay(readings(spark, rows), F.col("ingest_seq") == 2)
    tables = TableSet(spark, tmp_path)
    alert_counts = []
    for _ in replay.landings():
        alerts.keep_incidents(replay.stream(), tables, every=None).awaitTermination()
        alert_counts.append(
            [
                row["alert_count"]
                for row in collect_records(alerts.read_incidents(tables))
            ]
        )
    assert alert_counts == [[1, 1], [3]]


def test_deduplicates_observations_by_value_across_restarts(spark, tmp_path):
    now_other_tz = NOW.astimezone(timezone(-8 * HOUR))
    payloads = [
        sent(temperature_c=0),
        sent(observed_at=now_other_tz, temperature_c=-0.0, hop=2),
        sent(),
    ]
    messages_df = frame(
        spark, "topic_messages", [make_message(*args) for args in enumerate(payloads)]
    )
    replay = Replay(messages_df, F.col("msg_offset") > 0)
    tables = TableSet(spark, tmp_path)
    table = conditions.DISTINCT_OBSERVATIONS
    for _ in replay.landings():
        conditions.keep_distinct_observations(
            replay.stream(), tables, every=None
        ).awaitTermination()
        remove_last_checkpoint_commit(tables.checkpoint(table.name))
    assert [
        row["temperature_c"]
        for row in collect_records(tables.read(table), "temperature_c")
    ] == [None, 0]


def test_replayed_batch_does_not_duplicate_alerts(spark, tmp_path):
    data_dir = write_feed(tmp_path, **make_edge_case_feed(seed=4))
    views_df = inputs.dashboard_views(spark, data_dir)
    replay = Replay(inputs.readings(spark, data_dir), F.col("ingest_seq") % 2 == 0)
    tables = TableSet(spark, tmp_path / "tables")
    table = alerts.VIEW_ALERT_COUNTS
    for _ in replay.landings():
        alerts.keep_view_alert_counts(
            replay.stream(), tables, views_df, every=None
        ).awaitTermination()
        remove_last_checkpoint_commit(tables.checkpoint(table.name))
    assert_same_table(
        tables.read(table).toArrow(), run_sql(live_sql.STREAM_VIEW_ALERTS, data_dir)
    )


def test_replayed_batch_does_not_duplicate_level_changes(spark, tmp_path):
    rows = [
        make_reading(wind_speed_kmh=wind_speed)
        for wind_speed in (50, 51, 101, 101, 71, None)
    ]
    replay = Replay(readings(spark, rows), F.col("ingest_seq") > 2)
    tables = TableSet(spark, tmp_path)
    for _ in replay.landings():
        alerts.keep_level_changes(
            replay.stream(), tables, every=None
        ).awaitTermination()
        remove_last_checkpoint_commit(tables.checkpoint(alerts.LEVEL_CHANGES.name))
    changes_df = tables.read(alerts.LEVEL_CHANGES).select(
        "ingest_seq", "to_level", "change_kind"
    )
    assert sorted(changes_df.collect()) == [
        (1, "advisory", "raised"),
        (2, "severe", "escalated"),
        (4, "warning", "eased"),
        (5, "normal", "cleared"),
    ]


def test_hourly_window_closes_once_by_arrival_time_and_quarantines_late_readings(
    spark, tmp_path
):
    cutoff = NOW + 70 * MINUTE
    future_event_time = NOW + 99 * DAY
    rows = [
        make_reading(temperature_c=1) | {"received_at": NOW},
        make_reading(observed_at=future_event_time) | {"received_at": NOW},
        make_reading(temperature_c=3) | {"received_at": cutoff},
        make_reading(temperature_c=99) | {"received_at": cutoff + MICROSECOND},
    ]
    replay = Replay(readings(spark, rows), F.col("ingest_seq") > 1)
    tables = TableSet(spark, tmp_path)
    for _ in replay.landings():
        conditions.keep_closing_hours(
            replay.stream(), tables, every=None
        ).awaitTermination()
        remove_last_checkpoint_commit(tables.checkpoint(conditions.CLOSED_HOURS.name))
    assert [
        tuple(row.values())
        for row in collect_records(
            conditions.read_windowed_hourly_stats(tables), "hour_start"
        )
    ] == [
        ("Avel", NOW, True, 2, 0, 1, 1, 2, 3, None),
        ("Avel", future_event_time, False, 1, 0, 0, None, None, None, None),
    ]
    assert [
        row["hour_start"] for row in collect_records(tables.read(conditions.OPEN_HOURS))
    ] == [future_event_time]
    assert (
        collect_records(tables.read(conditions.LATE_READINGS))
        == collect_records(readings(spark, rows))[3:]
    )


def test_kafka_subscription_options_and_record_conversion(spark):
    kafka = KafkaTopics(spark, "broker.invalid:9092", {"maxOffsetsPerTrigger": "9"})
    assert kafka.subscription("raw-weather", from_latest=True).items() >= {
        ("kafka.bootstrap.servers", "broker.invalid:9092"),
        ("subscribe", "raw-weather"),
        ("startingOffsets", "latest"),
        ("failOnDataLoss", "false"),
        ("maxOffsetsPerTrigger", "9"),
    }
    record = {"key": b"k", "value": b"v", "topic": "t"}
    metadata = {"partition": 3, "offset": 7, "timestamp": NOW, "timestampType": 1}
    messages_df = from_kafka_records(
        spark.createDataFrame(pa.Table.from_pylist([record | metadata]))
    )
    assert messages_df.schema == TOPIC_MESSAGES
    assert list(collect_records(messages_df)[0].values()) == [
        *record.values(),
        *metadata.values(),
    ]
    assert collect_records(to_kafka_records(messages_df)) == [record]
