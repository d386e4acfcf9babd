"""Business rules: alert thresholds, weather codes, plausible ranges and time limits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Alert levels in ascending order of severity. A level's rank is its index.
LEVELS = ("normal", "advisory", "warning", "severe")
NORMAL, ADVISORY, WARNING, SEVERE = range(len(LEVELS))


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for one alert level. Any one condition triggers it, and all comparisons are strict."""

    heat_above_c: float
    cold_below_c: float
    wind_above_kmh: float
    precipitation_above_mm: float | None = None
    weather_codes: tuple[int, ...] = ()


@dataclass(frozen=True)
class AlertRules:
    """Thresholds for the three alert levels."""

    advisory: AlertThresholds = AlertThresholds(35, -10, 50, precipitation_above_mm=5)
    warning: AlertThresholds = AlertThresholds(
        40, -20, 70, precipitation_above_mm=10, weather_codes=(95,)
    )
    severe: AlertThresholds = AlertThresholds(45, -30, 100, weather_codes=(96, 99))

    def worst_first(self) -> dict[int, AlertThresholds]:
        """Return thresholds keyed by rank in evaluation order, most severe first."""
        return {SEVERE: self.severe, WARNING: self.warning, ADVISORY: self.advisory}

    def any_level(self) -> AlertThresholds:
        """Return combined thresholds that match a reading if and only if it triggers any alert level."""
        tiers = self.worst_first().values()
        precipitation_thresholds = {tier.precipitation_above_mm for tier in tiers} - {
            None
        }
        return AlertThresholds(
            min(tier.heat_above_c for tier in tiers),
            max(tier.cold_below_c for tier in tiers),
            min(tier.wind_above_kmh for tier in tiers),
            min(precipitation_thresholds, default=None),
            tuple(code for tier in tiers for code in tier.weather_codes),
        )


ALERT_RULES = AlertRules()

# WMO weather interpretation codes and their display labels.
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mostly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    56: "Freezing drizzle",
    57: "Dense freezing drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    66: "Freezing rain",
    67: "Heavy freezing rain",
    71: "Slight snowfall",
    73: "Moderate snowfall",
    75: "Heavy snowfall",
    77: "Snow grains",
    80: "Rain showers",
    81: "Moderate rain showers",
    82: "Violent rain showers",
    85: "Snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm with hail",
    99: "Severe thunderstorm",
}
UNKNOWN_WEATHER = "Unknown"

# Display colour for each level in the alert panel.
LEVEL_COLOURS = {"advisory": "blue", "warning": "orange", "severe": "red"}
DEFAULT_COLOUR = "gray"

# Inclusive bounds on the values a working sensor can report.
PLAUSIBLE_RANGES = {
    "temperature_c": (-90, 60),
    "humidity_pct": (0, 100),
    "apparent_temperature_c": (-100, 80),
    "precipitation_mm": (0, 500),
    "wind_speed_kmh": (0, 400),
    "wind_gusts_kmh": (0, 500),
    "pressure_hpa": (500, 1100),
}

TOPIC = "raw-weather"
POLL_INTERVAL = timedelta(seconds=60)
BATCH_INTERVAL = timedelta(seconds=30)
RETENTION = timedelta(hours=24)
REFRESH_INTERVAL = timedelta(seconds=10)
RANGE_HOURS = (1, 3, 6, 12, 24)
DEFAULT_RANGE_HOURS = 6
ALERT_PANEL_HOURS = 6

# A reading is late if its ingestion delay exceeds this threshold.
ALLOWED_LATENESS = timedelta(minutes=10)
# How long a city's reading stays valid. A longer interval between readings is a gap and ends an alert episode.
READING_LIFETIME = timedelta(minutes=60)
