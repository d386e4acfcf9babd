"""Build the dataset for each dashboard panel, for any number of views at once.

A view is a row of settings: `view_id`, `cities`, `range_hours` and `use_fahrenheit`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.alerts import alert_colour, alert_heading
from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.numbers import tenth_text
from skyledger.functions.times import subtract_hours, timestamp_lit, iso_text
from skyledger.operators.selection import join_cities, join_log
from skyledger.operators.tables import observed_since, range_start
from skyledger.rules import ALERT_PANEL_HOURS, RANGE_HOURS

TEMPERATURE_CARD = "Avg Temperature"
WIND_CARD = "Max Wind Speed"

# Default values for columns missing from the alert panel's input.
ALERT_DEFAULTS = {
    "alert_level": "advisory",
    "city": "Unknown",
    "alert_message": "No details",
}


@dataclass(frozen=True)
class UnitSystem:
    """The unit symbols of a measurement system and the columns that store each metric in those units."""

    degrees: str
    speed: str
    temperature: str
    feels_like: str
    wind_speed: str
    wind_gusts: str

    @property
    def labels(self) -> dict[str, str]:
        """The columns of the current-weather table and their display labels, in order."""
        return {
            "city": "City",
            "country": "Country",
            "weather_description": "Condition",
            self.temperature: f"Temp ({self.degrees})",
            self.feels_like: f"Feels Like ({self.degrees})",
            self.wind_speed: f"Wind ({self.speed})",
            self.wind_gusts: f"Gusts ({self.speed})",
            "humidity_pct": "Humidity (%)",
            "precipitation_mm": "Precip (mm)",
            "pressure_hpa": "Pressure (hPa)",
            "alert_level": "Alert",
        }


METRIC = UnitSystem(
    "°C",
    "km/h",
    "temperature_c",
    "apparent_temperature_c",
    "wind_speed_kmh",
    "wind_gusts_kmh",
)
IMPERIAL = UnitSystem(
    "°F",
    "mph",
    "temperature_f",
    "apparent_temperature_f",
    "wind_speed_mph",
    "wind_gusts_mph",
)


def _in_view_units(build_expr: Callable[[UnitSystem], Column | str]) -> Column:
    """Return the column or string literal that `build_expr` produces for the view's unit system."""
    return F.when(F.col("use_fahrenheit"), build_expr(IMPERIAL)).otherwise(
        build_expr(METRIC)
    )


def _metric_in_view_units(name: str) -> Column:
    return _in_view_units(lambda units: F.col(getattr(units, name))).alias(name)


def kpi_cards(views: DataFrame, kpi_summary: DataFrame) -> DataFrame:
    """Build five labelled KPI cards per view. They cover all cities, ignoring the view's city filter."""

    def format_count(col_name: str) -> Column:
        return F.col(col_name).cast("string")

    def format_measurement(col_name: str, unit: str) -> Column:
        zero_normalized = F.col(col_name) + 0.0
        return F.concat(
            F.coalesce(tenth_text(zero_normalized), F.lit("N/A")), F.lit(f" {unit}")
        )

    def build_cards(units: UnitSystem, temperature_col: str, wind_col: str) -> Column:
        cards = {
            "Cities Tracked": format_count("city_count"),
            TEMPERATURE_CARD: format_measurement(temperature_col, units.degrees),
            WIND_CARD: format_measurement(wind_col, units.speed),
            "Active Alerts": format_count("active_alerts"),
            "Data Points": format_count("data_points"),
        }
        return F.array(
            *[
                make_struct(
                    card_position=F.lit(position), label=F.lit(label), card_value=value
                )
                for position, (label, value) in enumerate(cards.items(), start=1)
            ]
        )

    cards_by_units = F.array(
        build_cards(METRIC, "avg_temp_c", "max_wind_kmh"),
        build_cards(IMPERIAL, "avg_temp_f", "max_wind_mph"),
    )
    view_cards = F.get(
        kpi_summary.select(cards_by_units).scalar(), F.col("use_fahrenheit").cast("int")
    )
    return views.withColumn("deck", view_cards).select(
        "view_id", F.inline_outer("deck")
    )


def current_table(views: DataFrame, current_weather: DataFrame) -> DataFrame:
    """Return the current weather for each view's cities, in the view's units."""
    return join_cities(views, current_weather).select(
        "view_id",
        "city",
        "country",
        "weather_description",
        *map(
            _metric_in_view_units,
            ("temperature", "feels_like", "wind_speed", "wind_gusts"),
        ),
        "humidity_pct",
        "precipitation_mm",
        "pressure_hpa",
        "alert_level",
        _in_view_units(lambda units: units.labels[units.temperature]).alias(
            "temperature_label"
        ),
        _in_view_units(lambda units: units.labels[units.wind_speed]).alias(
            "wind_label"
        ),
    )


def build_display_table(
    current_weather: DataFrame, use_fahrenheit: bool = False
) -> DataFrame:
    """Alias one viewer's current-weather columns to their display labels, skipping missing columns."""
    labels = (IMPERIAL if use_fahrenheit else METRIC).labels
    input_cols = set(current_weather.columns)
    return current_weather.select(
        *[F.col(name).alias(labels[name]) for name in labels if name in input_cols]
    )


def _age_band(time_col: Column, now: datetime) -> Column:
    return sum(
        F.when(time_col < timestamp_lit(range_start(now, hours)), 1).otherwise(0)
        for hours in RANGE_HOURS
    )


def _with_age_band(history: DataFrame, now: datetime) -> DataFrame:
    return history.withColumn("band", _age_band(F.col("observed_at"), now))


def count_history_by_band(history: DataFrame, now: datetime) -> DataFrame:
    """Return the `count` of history rows per city and age band."""
    return _with_age_band(history, now).groupBy("city", "band").count()


def chart_series(
    views: DataFrame,
    history: DataFrame,
    now: datetime,
    band_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the raw data points for each view's temperature and wind charts.

    History is bucketed into age bands at the selectable ranges, so a view joins only the bands it shows.
    Pass the result of `count_history_by_band` for the same `now` as `band_counts` to avoid an extra scan.
    """
    start_time = subtract_hours(now, "range_hours")
    points_df = join_log(
        views, _with_age_band(history, now), _age_band(start_time, now), band_counts
    )
    return points_df.filter(F.col("observed_at") >= start_time).select(
        "view_id",
        "id",
        "city",
        "observed_at",
        _metric_in_view_units("temperature"),
        _in_view_units(lambda units: units.degrees).alias("temperature_unit"),
        _metric_in_view_units("wind_speed"),
        _in_view_units(lambda units: units.speed).alias("wind_unit"),
    )


def comparison_metrics(views: DataFrame, current_weather: DataFrame) -> DataFrame:
    """Return a temperature bar and a humidity bar per view and city, keeping bars with null values."""
    bars = F.array(
        make_struct(
            metric=_in_view_units(lambda units: units.temperature),
            metric_value=_metric_in_view_units("temperature"),
        ),
        make_struct(metric=F.lit("humidity_pct"), metric_value="humidity_pct"),
    )
    return join_cities(views, current_weather).select("view_id", "city", F.inline(bars))


def map_points(views: DataFrame, current_weather: DataFrame) -> DataFrame:
    """Return the latest reported coordinates of each view's cities."""
    return join_cities(views, current_weather).select(
        "view_id", "city", "latitude", "longitude"
    )


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Add the `heading` and `colour` used to display each alert."""
    input_cols = set(alerts.columns)
    defaults = {
        name: F.lit(text)
        for name, text in ALERT_DEFAULTS.items()
        if name not in input_cols
    }
    time_text = iso_text("observed_at") if "observed_at" in input_cols else F.lit("")
    return alerts.withColumns(defaults).withColumns(
        {
            "heading": alert_heading("alert_level", "city", time_text),
            "colour": alert_colour(),
        }
    )


def alert_feed(views: DataFrame, alerts: DataFrame, now: datetime) -> DataFrame:
    """Return the last six hours of alerts for each view's cities, regardless of its history range."""
    recent_alerts_df = format_alerts(
        observed_since(alerts, range_start(now, ALERT_PANEL_HOURS))
    )
    return join_log(views, recent_alerts_df).select(
        "view_id", "id", "observed_at", "heading", "colour", "alert_message"
    )


def summarize_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Return one row per view with the row counts and key metrics of `panels`, keyed by panel name.

    `current_table`, `comparison_metrics` and `map_points` are optional and count as empty if omitted.
    """

    def count_rows(panel: str) -> Column:
        return F.count_if(F.col("panel") == panel)

    def get_card_value(label: str) -> Column:
        return F.max(F.when(F.col("label") == label, F.col("card_value")))

    view_panels = {name: df for name, df in panels.items() if "view_id" in df.columns}
    cards_df = view_panels.pop("kpi_cards").filter(F.col("view_id").isNotNull())
    tagged_dfs = [
        df.withColumn("panel", F.lit(name)) for name, df in view_panels.items()
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    is_series_row = F.col("panel") == "chart_series"
    count_aggs = {
        "table_rows": count_rows("current_table"),
        "series_rows": count_rows("chart_series"),
        "comparison_rows": count_rows("comparison_metrics"),
        "map_rows": count_rows("map_points"),
        "alert_rows": count_rows("alert_feed"),
    }
    max_aggs = {
        "max_temperature": F.max(F.when(is_series_row, F.col("temperature"))),
        "max_wind_speed": F.max(F.when(is_series_row, F.col("wind_speed"))),
        "newest_alert_at": F.max(
            F.when(F.col("panel") == "alert_feed", F.col("observed_at"))
        ),
    }
    card_aggs = {
        "temperature_card": get_card_value(TEMPERATURE_CARD),
        "wind_card": get_card_value(WIND_CARD),
    }
    return (
        cards_df.groupBy("view_id")
        .agg(*alias_columns(**card_aggs))
        .join(
            combined_df.groupBy("view_id").agg(
                *alias_columns(**count_aggs, **max_aggs)
            ),
            "view_id",
            "left",
        )
        .select(
            "view_id",
            *[F.zeroifnull(name).alias(name) for name in count_aggs],
            *card_aggs,
            *max_aggs,
        )
    )
