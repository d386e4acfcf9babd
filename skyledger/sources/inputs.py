"""Readers for a feed's raw tables, each a Parquet file or directory under the data directory.

Schemas are explicit, so reading a table does not trigger a schema inference job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas

# Locations polled when no roster is configured, as (city, country, latitude, longitude).
DEFAULT_PLACES = (
    ("New York", "US", 40.7128, -74.0060),
    ("London", "GB", 51.5074, -0.1278),
    ("Paris", "FR", 48.8566, 2.3522),
    ("Tokyo", "JP", 35.6762, 139.6503),
    ("Sydney", "AU", -33.8688, 151.2093),
    ("Dubai", "AE", 25.2048, 55.2708),
    ("Sao Paulo", "BR", -23.5505, -46.6333),
    ("Mumbai", "IN", 19.0760, 72.8777),
    ("Cape Town", "ZA", -33.9249, 18.4241),
    ("Moscow", "RU", 55.7558, 37.6173),
)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def default_locations(spark: SparkSession) -> DataFrame:
    """Return the default locations as a single roster with the `LOCATIONS` schema."""
    rows = [(0, pos, *location) for pos, location in enumerate(DEFAULT_PLACES)]
    return spark.createDataFrame(rows, schemas.LOCATIONS)


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the configured locations, keyed by roster and position."""
    return _read(spark, data_dir, "locations", schemas.LOCATIONS)


def poll_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw API responses."""
    return _read(spark, data_dir, "poll_responses", schemas.POLL_RESPONSES)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a dump of the topic's raw consumer records."""
    return _read(spark, data_dir, "topic_messages", schemas.TOPIC_MESSAGES)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded observations, before validation and enrichment."""
    return _read(spark, data_dir, "readings", schemas.READINGS)


def saved_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot of current conditions saved by a previous run."""
    return _read(spark, data_dir, "saved_snapshot", schemas.SAVED_SNAPSHOT)


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the settings for each open dashboard."""
    return _read(spark, data_dir, "dashboard_views", schemas.DASHBOARD_VIEWS)
