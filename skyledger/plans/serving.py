"""Serving-layer queries for the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import dashboard
from skyledger.operators import panels, series, summaries, viewers
from skyledger.operators.tables import DerivedTables
from skyledger.plans.moments import ARCHIVE_START, NOW
from skyledger.rules import DEFAULT_RANGE_HOURS
from skyledger.sources import inputs
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.store import WeatherStore
from skyledger.sources.tableset import TableSet


def _load_tables(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DerivedTables:
    return DerivedTables(inputs.readings(spark, data_dir), now)


def current_conditions(
    spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Return each city's current conditions and alert level, sorted by city name."""
    return _load_tables(spark, data_dir).current_conditions(cities)


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city names and their list positions for the dashboard filter."""
    return _load_tables(spark, data_dir).city_list()


def history_range(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    hours: int = DEFAULT_RANGE_HOURS,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Return the enriched history for the last `hours` hours, oldest first."""
    return _load_tables(spark, data_dir, now).history_range(now, hours, cities)


def history_range_from_midnight(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compare each view's history row counts for an exact cutoff and one truncated to UTC midnight."""
    history_df = _load_tables(spark, data_dir, now).history
    return viewers.count_history_in_range(
        inputs.dashboard_views(spark, data_dir), history_df, now
    )


def recent_alerts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Return the alerts from the last six hours, newest first."""
    return _load_tables(spark, data_dir, now).recent_alerts(now, cities)


def kpi_summary(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the seven dashboard KPIs in a single row."""
    return _load_tables(spark, data_dir, now).kpi_summary()


def kpi_timeline(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    start: datetime = ARCHIVE_START,
) -> DataFrame:
    """Return point-in-time dashboard KPIs for each hour from `start` to `now`."""
    return summaries.kpi_timeline(inputs.readings(spark, data_dir), start, now)


def view_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conditions for each view's selected cities as of the time the view was opened."""
    views_df = inputs.dashboard_views(spark, data_dir)
    return viewers.replay_views(views_df, inputs.readings(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the five KPI cards for each view, in its selected units."""
    views_df = inputs.dashboard_views(spark, data_dir)
    return panels.kpi_cards(views_df, kpi_summary(spark, data_dir, now))


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-weather table for each view."""
    views_df = inputs.dashboard_views(spark, data_dir)
    return panels.current_table(views_df, _load_tables(spark, data_dir).current)


def display_table(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] | None = None,
    use_fahrenheit: bool = False,
) -> DataFrame:
    """Return one view's current-weather table with display labels for its eleven columns."""
    return panels.build_display_table(
        current_conditions(spark, data_dir, cities), use_fahrenheit
    )


def chart_series(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the data points for each view's temperature and wind charts, oldest first."""
    views_df = inputs.dashboard_views(spark, data_dir)
    points_df = panels.chart_series(
        views_df, _load_tables(spark, data_dir, now).history, now
    )
    return points_df.orderBy("view_id", "observed_at", "id")


def comparison_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature and humidity values for each view's comparison bar chart."""
    views_df = inputs.dashboard_views(spark, data_dir)
    return panels.comparison_metrics(views_df, _load_tables(spark, data_dir).current)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map markers for each view."""
    views_df = inputs.dashboard_views(spark, data_dir)
    return panels.map_points(views_df, _load_tables(spark, data_dir).current)


def alert_feed(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the alert panel entries for each view, newest first."""
    views_df = inputs.dashboard_views(spark, data_dir)
    feed_df = panels.alert_feed(
        views_df, _load_tables(spark, data_dir, now).alerts, now
    )
    return feed_df.orderBy("view_id", F.desc("observed_at"), F.desc("id"))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's temperature series for plotting, preserving extrema and endpoints."""
    return series.downsample_temperature(inputs.readings(spark, data_dir))


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current conditions into map grid cells at three zoom levels."""
    return summaries.map_grid(inputs.readings(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill a store, write every view's panels from it, and summarize the panels by view."""
    store = WeatherStore(spark, create_scratch_folder(spark, "store"))
    store.backfill(inputs.readings(spark, data_dir), now)
    output_tables = TableSet(spark, create_scratch_folder(spark, "panels"))
    views_df = inputs.dashboard_views(spark, data_dir)
    return panels.summarize_panels(
        dashboard.refresh(store, views_df, output_tables, now)
    )
