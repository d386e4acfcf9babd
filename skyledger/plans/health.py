"""Feed health checks for completeness, freshness and data quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import feed_health, names, quality
from skyledger.plans import ingest
from skyledger.plans.moments import NOW
from skyledger.sources import inputs


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polling reliability for each roster."""
    validation_results = ingest.validate_polls(spark, data_dir)
    return feed_health.poll_health(
        validation_results, inputs.locations(spark, data_dir)
    )


def topic_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the topic, which the consumer skips."""
    return feed_health.find_missing_offsets(inputs.topic_messages(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Find gaps of more than an hour in each city's readings."""
    return feed_health.find_gaps(inputs.readings(spark, data_dir), now)


def city_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report dashboard data freshness for each configured city."""
    locations = inputs.locations(spark, data_dir)
    return feed_health.compute_freshness(
        locations, inputs.readings(spark, data_dir), now
    )


def location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configured names that, used as table keys, would collide or split one location across keys."""
    return names.location_conflicts(inputs.locations(spark, data_dir))


def metric_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each metric's missing, non-finite and out-of-range values by day."""
    return quality.profile_metrics(inputs.readings(spark, data_dir))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck feeds that repeated the same measurements for an hour or more."""
    return quality.find_stuck_runs(inputs.readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated temperature spikes and the alert level each reading would have had without its spike."""
    return quality.temperature_spikes(inputs.readings(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean temperature with its neighbours' to detect bias and incorrect locations."""
    return quality.compare_neighbour_temperatures(inputs.readings(spark, data_dir))


def misplaced_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the coordinates in API responses are close to each configured location."""
    responses = inputs.poll_responses(spark, data_dir)
    return feed_health.compute_response_distances(
        responses, inputs.locations(spark, data_dir)
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic partition skew caused by keying on city, and identify the hot key."""
    return feed_health.compute_partition_load(inputs.topic_messages(spark, data_dir))


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields producers actually send and how many of their values go unused."""
    return feed_health.detect_schema_drift(inputs.topic_messages(spark, data_dir))


def unmatched_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched city selections that leave a viewer's panels empty, and suggest the likely match."""
    views = inputs.dashboard_views(spark, data_dir)
    return names.unmatched_selections(views, inputs.readings(spark, data_dir))
