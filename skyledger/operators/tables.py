"""The three weather tables and the dashboard queries on them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.alerts import is_alert, raises_alert
from skyledger.functions.columns import alias_columns
from skyledger.functions.numbers import mean_to_tenth
from skyledger.functions.times import HOUR, timestamp_lit
from skyledger.operators.ordered import with_global_row_number
from skyledger.operators.readings import enrich, is_usable, latest_per_city
from skyledger.operators.selection import for_cities
from skyledger.rules import (
    ALERT_PANEL_HOURS,
    ALERT_RULES,
    DEFAULT_RANGE_HOURS,
    RETENTION,
    AlertRules,
)
from skyledger.schemas import ALERT_COLUMNS, CURRENT_COLUMNS, HISTORY_COLUMNS


def range_start(now: datetime, hours: int, from_midnight: bool = False) -> datetime:
    """Return `now` minus `hours` hours, truncated to UTC midnight if `from_midnight` is set."""
    start = now.astimezone(UTC) - hours * HOUR
    return (
        start.replace(hour=0, minute=0, second=0, microsecond=0)
        if from_midnight
        else start
    )


def observed_since(df: DataFrame, start: datetime) -> DataFrame:
    """Return the rows observed at or after `start`, including those with future timestamps."""
    return df.filter(F.col("observed_at") >= timestamp_lit(start))


class WeatherTables:
    """A snapshot of the current conditions, history and alerts tables, with query methods."""

    def __init__(
        self, current: DataFrame, history: DataFrame, alerts: DataFrame
    ) -> None:
        self.current = current
        self.history = history
        self.alerts = alerts

    def for_cities(self, cities: Sequence[str] | None) -> WeatherTables:
        """Return all three tables filtered to the selected cities."""
        tables = (self.current, self.history, self.alerts)
        return WeatherTables(*(for_cities(table, cities) for table in tables))

    def current_conditions(self, cities: Sequence[str] | None = None) -> DataFrame:
        """Return the current row for each city, sorted by city name."""
        return for_cities(self.current, cities).orderBy("city")

    def city_list(self) -> DataFrame:
        """Return the city filter options with their `list_position`. Row numbering also sorts them."""
        return with_global_row_number(
            self.current.select("city"), ["city"], "list_position"
        )

    def history_range(
        self,
        now: datetime,
        hours: int = DEFAULT_RANGE_HOURS,
        cities: Sequence[str] | None = None,
        from_midnight: bool = False,
    ) -> DataFrame:
        """Return the history for the last `hours` hours, oldest first."""
        recent_df = observed_since(self.history, range_start(now, hours, from_midnight))
        return for_cities(recent_df, cities).orderBy("observed_at", "id")

    def recent_alerts(
        self,
        now: datetime,
        cities: Sequence[str] | None = None,
        from_midnight: bool = False,
    ) -> DataFrame:
        """Return the alerts from the last six hours, newest first."""
        recent_df = observed_since(
            self.alerts, range_start(now, ALERT_PANEL_HOURS, from_midnight)
        )
        return for_cities(recent_df, cities).orderBy(
            F.desc("observed_at"), F.desc("id")
        )

    def kpi_summary(self, history_counts: DataFrame | None = None) -> DataFrame:
        """Compute the seven dashboard KPIs. Always returns exactly one row.

        Pass `history_counts` (history row counts in a `count` column, grouped by any keys) to avoid
        scanning the history table.
        """
        if history_counts is None:
            history_total = self.history.agg(F.count("*").alias("data_points"))
        else:
            history_total = history_counts.agg(
                F.zeroifnull(F.sum("count")).alias("data_points")
            )
        return self.current.unionByName(history_total, allowMissingColumns=True).agg(
            *alias_columns(
                city_count=F.count("city"),
                avg_temp_c=mean_to_tenth("temperature_c"),
                avg_temp_f=mean_to_tenth("temperature_f"),
                max_wind_kmh=F.round(F.max("wind_speed_kmh"), 1),
                max_wind_mph=F.round(F.max("wind_speed_mph"), 1),
                active_alerts=F.count_if(is_alert()),
                data_points=F.sum("data_points"),
            )
        )


class DerivedTables(WeatherTables):
    """Weather tables as of `now`, derived directly from `readings` without writing to a store."""

    def __init__(
        self, readings: DataFrame, now: datetime, rules: AlertRules = ALERT_RULES
    ) -> None:
        self._usable = readings.filter(is_usable())
        self._cutoff = now.astimezone(UTC) - RETENTION
        self._rules = rules

    @cached_property
    def current(self) -> DataFrame:
        """The last ingested reading for each city. Only these rows are enriched."""
        return enrich(latest_per_city(self._usable), self._rules).select(
            *CURRENT_COLUMNS
        )

    @cached_property
    def history(self) -> DataFrame:
        """The readings within the retention period."""
        return self._log.select(*HISTORY_COLUMNS)

    @cached_property
    def alerts(self) -> DataFrame:
        """The alerts within the retention period."""
        return self._log.filter(raises_alert(self._rules)).select(*ALERT_COLUMNS)

    @cached_property
    def _log(self) -> DataFrame:
        retained = observed_since(self._usable, self._cutoff)
        return enrich(retained, self._rules).withColumnRenamed("ingest_seq", "id")
