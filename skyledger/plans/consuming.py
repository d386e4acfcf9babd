"""Queries that replay a recorded topic through the consumer, including recovery scenarios."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import dashboard
from skyledger.functions.alerts import is_alert
from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.times import DAY, timestamp_lit
from skyledger.operators.panels import summarize_panels
from skyledger.operators.skew import broadcast_if_small, ensure_parallelism
from skyledger.plans.moments import CATCH_UP_FROM, INTERRUPTED_AT, NOW, REFRESHED_AT
from skyledger.schemas import ALERT_COLUMNS, CURRENT_COLUMNS
from skyledger.sources import inputs
from skyledger.sources.scratch import checkpoint, create_scratch_folder
from skyledger.sources.store import ALERTS, HISTORY, WEATHER_TABLES, WeatherStore
from skyledger.sources.tableset import TableSet
from skyledger.sources.topics import FolderTopics
from skyledger.streaming.consumer import PROGRESS, consume_stream, start_consumer
from skyledger.streaming.producer import publish
from skyledger.streaming.replay import Replay

_ADDRESSED = ("id", "msg_partition", "msg_offset")
_DRILL_FAILURE = "Failure drill: stopping after the history was written"


def _new_store(spark: SparkSession) -> WeatherStore:
    return WeatherStore(spark, create_scratch_folder(spark, "store"))


def _consume_available(
    store: WeatherStore, topic_dir: str, now: datetime, from_latest: bool = False
) -> None:
    """Run the consumer on a topic directory until all new messages are processed."""
    topics = FolderTopics(store.spark, topic_dir)
    query = start_consumer(
        topics, store, None, from_latest, every=None, clock=lambda: now
    )
    query.awaitTermination()


def _replay_into_store(
    store: WeatherStore, data_dir: str, now: datetime
) -> WeatherStore:
    """Replay the topic into `store`, preserving offset order within each partition as a broker would."""
    messages = ensure_parallelism(
        inputs.topic_messages(store.spark, data_dir), "msg_offset"
    )
    replay = Replay.in_order(messages, "msg_offset")
    replay.run(partial(consume_stream, store=store, clock=lambda: now), restart=False)
    return store


def _consume_into_new_store(
    spark: SparkSession, data_dir: str, now: datetime
) -> WeatherStore:
    return _replay_into_store(_new_store(spark), data_dir, now)


def _split_topic_at(spark: SparkSession, data_dir: str, at: datetime) -> Replay:
    """Split the topic into two replay slices: 0 for messages before `at`, and 1 for those at or after it."""
    messages = ensure_parallelism(inputs.topic_messages(spark, data_dir), "msg_offset")
    return Replay(messages, F.col("msg_timestamp") >= timestamp_lit(at))


def _with_counts(cities: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a per-city row count column for each table, named after its keyword argument."""
    tagged_dfs = [
        df.select("city", F.lit(name).alias("log")) for name, df in tables.items()
    ]
    count_aggs = [F.count_if(F.col("log") == name).alias(name) for name in tables]
    counts_by_city = (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("city").agg(*count_aggs)
    )
    return cities.join(counts_by_city, "city", "left").fillna(0, list(tables))


def consume_to_current(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Stream the topic into a store and return its current table: the last reading received per city."""
    return _consume_into_new_store(spark, data_dir, now).tables().current


def consume_to_history(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Stream the topic into a store and return its history for the last 24 hours."""
    return (
        _consume_into_new_store(spark, data_dir, now)
        .read(HISTORY)
        .select(*_ADDRESSED, *CURRENT_COLUMNS)
    )


def consume_to_alerts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Stream the topic into a store and return its alerts for the last 24 hours."""
    alert_cols = [name for name in ALERT_COLUMNS if name not in _ADDRESSED]
    return (
        _consume_into_new_store(spark, data_dir, now)
        .read(ALERTS)
        .select(*_ADDRESSED, *alert_cols)
    )


def consume_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    stop_at: datetime = INTERRUPTED_AT,
) -> DataFrame:
    """Return the store's state after a stopped run, a resumed run and a run with no new messages."""
    replay = _split_topic_at(spark, data_dir, stop_at)
    root = create_scratch_folder(spark, "store")
    snapshots = []
    for index, run_at in enumerate((stop_at, now, now + DAY)):
        replay.land(index)
        store = WeatherStore(spark, root)
        _consume_available(store, replay.inbox, run_at)
        tables = store.tables()
        cities = tables.current.select("city", "observed_at", "alert_level")
        snapshot = _with_counts(
            cities, history_rows=tables.history, alert_rows=tables.alerts
        )
        snapshots.append(snapshot.select(F.lit(index + 1).alias("run_number"), "*"))
    return reduce(DataFrame.unionByName, snapshots)


def consume_failed_batch(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    fail_from: datetime = INTERRUPTED_AT,
) -> DataFrame:
    """Fail a batch between table writes and summarize the committed data before and after the retry."""

    def fail_after_history(table_name: str) -> None:
        if table_name == HISTORY.name:
            raise RuntimeError(_DRILL_FAILURE)

    replay = _split_topic_at(spark, data_dir, fail_from)
    store = _new_store(spark)
    replay.land(0)
    _consume_available(store, replay.inbox, now)
    replay.land(1)
    try:
        failing_store = WeatherStore(
            spark, store.root.path, after_write=fail_after_history
        )
        _consume_available(failing_store, replay.inbox, now)
    except StreamingQueryException as error:
        if _DRILL_FAILURE not in str(error):
            raise
    versions_by_stage = {"failed": store.latest()}
    _consume_available(store, replay.inbox, now)
    versions_by_stage["retried"] = store.latest()

    metrics = alias_columns(
        row_count=F.count("*"),
        city_count=F.count_distinct("city"),
        alert_count=F.count_if(is_alert()),
        newest_at=F.max("observed_at"),
    )
    summaries = [
        version.read(table).agg(
            *alias_columns(stage=F.lit(stage), table_name=F.lit(table.name)), *metrics
        )
        for stage, version in versions_by_stage.items()
        for table in WEATHER_TABLES
    ]
    return reduce(DataFrame.unionByName, summaries)


def consume_from_latest(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    start_at: datetime = INTERRUPTED_AT,
) -> DataFrame:
    """Start a new consumer at the latest offsets and report skipped and consumed messages per partition."""
    messages = inputs.topic_messages(spark, data_dir)
    early_messages = messages.filter(F.col("msg_timestamp") < timestamp_lit(start_at))
    end_offsets = early_messages.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("backlog_end")
    )
    end_offsets = broadcast_if_small(checkpoint(end_offsets))
    is_after_backlog = F.coalesce(
        F.col("msg_offset") > F.col("backlog_end"), F.lit(True)
    )
    replay = Replay(
        messages.join(end_offsets, "msg_partition", "left"),
        is_after_backlog,
        messages.columns,
    )

    store = _new_store(spark)
    replay.land(0)
    backlog = FolderTopics(spark, replay.inbox).read(None)
    _consume_available(store, replay.inbox, now, from_latest=True)
    replay.land(1)
    _consume_available(store, replay.inbox, now, from_latest=True)

    skipped_counts = backlog.groupBy("msg_partition").agg(
        F.count("*").alias("skipped_count")
    )
    report = skipped_counts.join(store.read(PROGRESS), "msg_partition", "full")
    return report.fillna(
        0, [name for name in report.columns if name.endswith("_count")]
    )


def polls_to_dashboard(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run end to end: publish poll responses, consume them into a store and return per-city metrics."""
    topic_dir = create_scratch_folder(spark, "topics")
    responses = ensure_parallelism(inputs.poll_responses(spark, data_dir), "poll_id")
    publish(
        responses, inputs.locations(spark, data_dir), FolderTopics(spark, topic_dir)
    )
    store = _new_store(spark)
    query = start_consumer(
        FolderTopics(spark, topic_dir),
        store,
        from_latest=False,
        every=None,
        clock=lambda: now,
    )
    query.awaitTermination()

    tables = store.tables()
    cities = tables.current.select(
        "city",
        "country",
        "observed_at",
        "weather_description",
        "temperature_f",
        "wind_speed_mph",
        "alert_level",
    )
    return _with_counts(
        cities,
        history_rows=tables.history,
        chart_points=tables.history_range(now),
        recent_alerts=tables.recent_alerts(now),
    )


def backfill_then_consume(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    catch_up_from: datetime = CATCH_UP_FROM,
) -> DataFrame:
    """Run a backfill, the consumer and a catch-up load on one store; return all rows with their lineage."""
    root = create_scratch_folder(spark, "store")
    readings = inputs.readings(spark, data_dir)
    is_backfill = F.col("received_at") < timestamp_lit(catch_up_from)
    WeatherStore(spark, root).backfill(readings.filter(is_backfill), now)
    _replay_into_store(WeatherStore(spark, root), data_dir, now)
    version = WeatherStore(spark, root).load(readings.filter(~is_backfill), now)

    tagged_dfs = [
        version.read(table).withColumn("table_name", F.lit(table.name))
        for table in WEATHER_TABLES
    ]
    lineage_cols = (
        "table_name",
        "load_number",
        "ingest_seq",
        "msg_partition",
        "msg_offset",
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return combined_df.select(*lineage_cols, "id", "city", "observed_at", "alert_level")


def live_dashboard(
    spark: SparkSession, data_dir: str, refreshed_at: Sequence[datetime] = REFRESHED_AT
) -> DataFrame:
    """Refresh the dashboard repeatedly while the consumer runs, and summarize each refresh by view."""
    messages = ensure_parallelism(inputs.topic_messages(spark, data_dir), "msg_offset")
    past_cutoff_flags = (
        (F.col("msg_timestamp") >= timestamp_lit(cutoff)).cast("int")
        for cutoff in refreshed_at[:-1]
    )
    replay = Replay(messages, sum(past_cutoff_flags, F.lit(0)))
    store = _new_store(spark)
    output = TableSet(spark, create_scratch_folder(spark, "panels"))
    views = inputs.dashboard_views(spark, data_dir)
    summaries = []
    query = consume_stream(
        replay.stream(), store, timedelta(0), clock=lambda: refreshed_at[len(summaries)]
    )
    try:
        for index, now in enumerate(refreshed_at):
            replay.feed(query, index)
            summaries.append(
                _summarize_refresh(
                    index + 1, dashboard.refresh(store, views, output, now)
                )
            )
    finally:
        query.stop()
    return reduce(DataFrame.unionByName, summaries)


def _summarize_refresh(number: int, panels: dict[str, DataFrame]) -> DataFrame:
    choice_stats = make_struct(
        choice_count=F.count("*"), first_choice=F.min("city"), last_choice=F.max("city")
    )
    summary_cols = (
        "table_rows",
        "series_rows",
        "alert_rows",
        "temperature_card",
        "wind_card",
        "newest_alert_at",
    )
    view_panels = {
        name: panels[name]
        for name in ("kpi_cards", "current_table", "chart_series", "alert_feed")
    }
    summary = summarize_panels(view_panels).withColumn(
        "choices", panels["city_list"].agg(choice_stats).scalar()
    )
    return summary.select(
        F.lit(number).alias("refresh_number"), "view_id", "choices.*", *summary_cols
    )
