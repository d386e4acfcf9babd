"""Row-level enrichment of readings. Each query is a single scan with no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.readings import enrich
from skyledger.sources import inputs


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add imperial units, a weather description, an alert level and an alert message to each reading."""
    return enrich(inputs.readings(spark, data_dir)).drop("received_at")


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert temperatures to Fahrenheit and wind speeds to miles per hour."""
    return enrich_readings(spark, data_dir).select(
        "ingest_seq",
        "temperature_f",
        "apparent_temperature_f",
        "wind_speed_mph",
        "wind_gusts_mph",
    )


def describe_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each reading's weather code to its description."""
    columns = ("ingest_seq", "weather_code", "weather_description")
    return enrich_readings(spark, data_dir).select(*columns)


def classify_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading as normal, advisory, warning or severe."""
    return enrich_readings(spark, data_dir).select("ingest_seq", "alert_level")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's alert message, listing every threshold it breaches."""
    return enrich_readings(spark, data_dir).select("ingest_seq", "alert_message")
