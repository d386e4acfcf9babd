"""Live tables built by replaying the archive or the topic through streaming jobs.

Each job is stopped after its first micro-batch and restarted from its checkpoint to process the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.columns import ColumnOrName
from skyledger.operators.skew import ensure_parallelism
from skyledger.rules import ALLOWED_LATENESS
from skyledger.sources import inputs
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tableset import TableSet
from skyledger.streaming import alerts, conditions
from skyledger.streaming.replay import Replay


def _replay_through_job(
    df: DataFrame,
    job: Callable[..., StreamingQuery],
    order: ColumnOrName = "ingest_seq",
) -> TableSet:
    """Replay all of `df` through the streaming `job` and return its output tables."""
    tables = TableSet(df.sparkSession, create_scratch_folder(df.sparkSession, "live"))
    Replay.in_order(df, order).run(partial(job, tables=tables))
    return tables


def _read_classification_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the columns needed to classify and group readings, since a replay copies its input."""
    metrics = ("temperature_c", "wind_speed_kmh", "precipitation_mm", "weather_code")
    readings_df = inputs.readings(spark, data_dir)
    return readings_df.select(
        "ingest_seq", "received_at", "city", "country", "observed_at", *metrics
    )


def stream_latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each city's most recently ingested reading in streaming state."""
    tables = _replay_through_job(
        inputs.readings(spark, data_dir), conditions.keep_latest_readings
    )
    return tables.read(conditions.LATEST_READINGS)


def stream_country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-country KPIs, which can decrease as well as increase when readings are replaced."""
    tables = _replay_through_job(
        _read_classification_inputs(spark, data_dir), conditions.keep_country_kpis
    )
    return tables.read(conditions.COUNTRY_KPIS)


def stream_hourly_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per city, updating them when late readings arrive."""
    tables = _replay_through_job(
        _read_classification_inputs(spark, data_dir), conditions.keep_hourly_stats
    )
    return conditions.read_hourly_stats(tables)


def stream_hourly_stats_with_watermark(
    spark: SparkSession, data_dir: str, late_after: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute hourly city statistics finalized by a watermark; late readings are only counted."""
    job = partial(conditions.keep_closing_hours, late_after=late_after)
    tables = _replay_through_job(
        inputs.readings(spark, data_dir), job, F.unix_micros("received_at")
    )
    return conditions.read_windowed_hourly_stats(tables)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the observations on the topic."""
    messages_df = ensure_parallelism(
        inputs.topic_messages(spark, data_dir), "msg_offset"
    )
    arrival_micros = F.unix_micros("msg_timestamp")
    tables = _replay_through_job(
        messages_df, conditions.keep_distinct_observations, arrival_micros
    )
    return tables.read(conditions.DISTINCT_OBSERVATIONS)


def stream_sliding_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alert panel's entries over six-hour windows that slide hourly."""
    tables = _replay_through_job(
        _read_classification_inputs(spark, data_dir), alerts.keep_panel_sizes
    )
    return tables.read(alerts.PANEL_SIZES)


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's alerts into incidents using a one-hour inactivity gap."""
    return alerts.read_incidents(
        _replay_through_job(
            _read_classification_inputs(spark, data_dir), alerts.keep_incidents
        )
    )


def stream_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each reading that changes its city's current alert level."""
    tables = _replay_through_job(
        _read_classification_inputs(spark, data_dir), alerts.keep_level_changes
    )
    return tables.read(alerts.LEVEL_CHANGES)


def stream_view_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts routed to each open dashboard view, by alert level."""
    job = partial(
        alerts.keep_view_alert_counts, views=inputs.dashboard_views(spark, data_dir)
    )
    return _replay_through_job(_read_classification_inputs(spark, data_dir), job).read(
        alerts.VIEW_ALERT_COUNTS
    )
