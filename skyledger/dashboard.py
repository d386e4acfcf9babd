"""Dashboard refresh job that builds one dataset per panel from the stored tables.

All panels are built from one version of the store and published in a single commit, so a page never
mixes two batches. Rendering is left to the front end that reads the datasets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from skyledger.operators import panels
from skyledger.operators.selection import create_single_view
from skyledger.operators.tables import WeatherTables, range_start
from skyledger.rules import ALERT_PANEL_HOURS, DEFAULT_RANGE_HOURS, RETENTION
from skyledger.sources.scratch import checkpoint
from skyledger.sources.store import WeatherStore, read_weather_tables
from skyledger.sources.tableset import Table, TableSet


def build_panels(
    views: DataFrame, tables: WeatherTables, full_tables: WeatherTables, now: datetime
) -> dict[str, DataFrame]:
    """Build the six unordered panel datasets for all `views`, plus the sorted `city_list` filter options.

    `tables` may be prefiltered to the views. KPI cards and filter options use the unfiltered `full_tables`.
    """
    # Count the history once and reuse the result for the KPI cards and the chart series join.
    history_counts = checkpoint(panels.count_history_by_band(full_tables.history, now))
    return {
        "city_list": full_tables.city_list(),
        "kpi_cards": panels.kpi_cards(views, full_tables.kpi_summary(history_counts)),
        "current_table": panels.current_table(views, tables.current),
        "chart_series": panels.chart_series(views, tables.history, now, history_counts),
        "comparison_metrics": panels.comparison_metrics(views, tables.current),
        "map_points": panels.map_points(views, tables.current),
        "alert_feed": panels.alert_feed(views, tables.alerts, now),
    }


def read_panels(output: TableSet) -> dict[str, DataFrame]:
    """Read the panels from the latest refresh, keyed by name."""
    version = output.latest()
    return {
        name: version.read(Table(name, schema))
        for name, schema in version.schemas.items()
    }


def _publish(datasets: dict[str, DataFrame], output: TableSet) -> dict[str, DataFrame]:
    base_version = output.latest()
    output.commit(
        base_version,
        [
            base_version.replace(Table(name, df.schema), df)
            for name, df in datasets.items()
        ],
    )
    return read_panels(output)


def _read_store(
    store: WeatherStore, since: datetime, now: datetime
) -> tuple[WeatherTables, WeatherTables]:
    """Return the tables of one store version, both with logs pruned by `since` and unfiltered."""
    version = store.latest()
    recent_tables = read_weather_tables(version, since)
    full_tables = read_weather_tables(version)
    # The alert panel has a shorter lookback than the charts, so scan fewer days of the alerts log.
    recent_tables.alerts = read_weather_tables(
        version, max(since, range_start(now, ALERT_PANEL_HOURS))
    ).alerts
    # Five datasets read the current table, so checkpoint it to merge its revisions only once.
    recent_tables.current = full_tables.current = checkpoint(full_tables.current)
    return recent_tables, full_tables


def refresh(
    store: WeatherStore,
    views: DataFrame,
    output: TableSet,
    now: datetime,
    retention: timedelta = RETENTION,
) -> dict[str, DataFrame]:
    """Write the panels for all views and the filter options to `output`, and return the stored datasets."""
    recent_tables, full_tables = _read_store(
        store, now.astimezone(UTC) - retention, now
    )
    return _publish(build_panels(views, recent_tables, full_tables, now), output)


def refresh_single_view(
    store: WeatherStore,
    output: TableSet,
    now: datetime,
    cities: Sequence[str] | None = None,
    hours: int = DEFAULT_RANGE_HOURS,
    use_fahrenheit: bool = False,
) -> dict[str, DataFrame]:
    """Refresh a single view, pushing its city and time filters down to the scans.

    Unlike `refresh`, this writes chart series and alerts in display order and adds a `display_table`
    dataset with the current weather labelled in the view's unit system.
    """
    recent_tables, full_tables = _read_store(
        store, range_start(now, max(hours, ALERT_PANEL_HOURS)), now
    )
    view = create_single_view(store.spark, now, cities, hours, use_fahrenheit)
    datasets = build_panels(view, recent_tables.for_cities(cities), full_tables, now)
    datasets["chart_series"] = datasets["chart_series"].orderBy("observed_at", "id")
    datasets["alert_feed"] = datasets["alert_feed"].orderBy(
        "observed_at", "id", ascending=False
    )
    datasets["display_table"] = panels.build_display_table(
        full_tables.current_conditions(cities), use_fahrenheit
    )
    return _publish(datasets, output)
