"""Temporal and spatial analysis of alerts in the archived readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import alerting, notifications, storms
from skyledger.sources import inputs


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive alerts into episodes with a start, end and peak."""
    return alerting.find_alert_episodes(inputs.readings(spark, data_dir))


def time_in_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent at each alert level per city and day."""
    return alerting.time_at_levels(inputs.readings(spark, data_dir))


def alert_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the hazards that triggered alerts, by day and level."""
    return alerting.causes(inputs.readings(spark, data_dir))


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts to send. Repeats are throttled for three hours; escalations are sent immediately."""
    return notifications.throttle_alerts(inputs.readings(spark, data_dir))


def alert_threshold_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative thresholds, counting the readings, cities and city-days each would flag."""
    return alerting.backtest_thresholds(inputs.readings(spark, data_dir))


def alert_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring cities with active alerts into regions."""
    return storms.find_alert_regions(inputs.readings(spark, data_dir))


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster storm readings adjacent in space and time, and report duration, extent and intensity."""
    return storms.storm_systems(inputs.readings(spark, data_dir))


def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly storm tracks with splits, merges, heading and speed, one row per city in the path."""
    return storms.track_storms(inputs.readings(spark, data_dir)).tracks()


def storm_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities not yet in a storm that lie in a storm's projected path for the next hour."""
    return storms.track_storms(inputs.readings(spark, data_dir)).warnings
