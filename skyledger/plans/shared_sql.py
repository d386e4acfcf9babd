"""Shared fragments of the DuckDB reference SQL that the tests compare the Spark queries against.

The SQL favours simplicity over performance, using full per-city windows and all-pairs joins where
convenient. It shares no logic with the Spark code and is intended for small datasets only. It
requires the raw tables to be registered as views and the session time zone to be UTC.
"""

from skyledger.rules import WEATHER_CODES

NOW = "TIMESTAMPTZ '2025-03-14 15:00:00+00'"
METRICS = """temperature_c, humidity_pct, apparent_temperature_c, precipitation_mm, wind_speed_kmh,
    wind_gusts_kmh, weather_code, pressure_hpa"""
OBSERVATION = f"city, country, latitude, longitude, observed_at, {METRICS}"
CURRENT = f"""{OBSERVATION}, temperature_f, apparent_temperature_f, wind_speed_mph, wind_gusts_mph,
    weather_description, alert_level"""
LEVELS = "['normal', 'advisory', 'warning', 'severe']"
USABLE = "city IS NOT NULL AND observed_at IS NOT NULL"
SELECTS_CITY = "(coalesce(len(cities), 0) = 0 OR list_contains(cities, city))"
DOUBLE_COLUMNS = (
    "latitude",
    "longitude",
    "temperature_c",
    "humidity_pct",
    "apparent_temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "wind_gusts_kmh",
    "pressure_hpa",
)


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def round_to_tenth(value: str) -> str:
    """Return SQL that rounds a number to one decimal place using its exact binary value."""
    return f"printf('%.1f', {value})::DOUBLE"


def weather_description(code: str) -> str:
    """Return SQL that maps a weather code to its description."""
    cases = " ".join(
        f"WHEN {known_code} THEN '{description}'"
        for known_code, description in WEATHER_CODES.items()
    )
    return f"CASE {code} {cases} ELSE 'Unknown' END"


def rank(
    temperature: str = "temperature_c",
    wind: str = "wind_speed_kmh",
    precipitation: str = "precipitation_mm",
    code: str = "weather_code",
) -> str:
    """Return SQL for the alert severity rank, from 0 (normal) to 3 (severe)."""
    return f"""CASE
        WHEN {temperature} > 45 OR {temperature} < -30 OR {wind} > 100 OR {code} IN (96, 99) THEN 3
        WHEN {temperature} > 40 OR {temperature} < -20 OR {wind} > 70 OR {precipitation} > 10
            OR {code} = 95 THEN 2
        WHEN {temperature} > 35 OR {temperature} < -10 OR {wind} > 50 OR {precipitation} > 5 THEN 1
        ELSE 0 END"""


def format_iso_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as the ISO 8601 string used in messages."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds from `start` to `end`."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def metres(left_alias: str, right_alias: str) -> str:
    """Return SQL for the haversine distance in metres between rows of two aliased tables."""
    return f"""2 * 6371000 * asin(least(1, sqrt(greatest(0,
        pow(sin(radians({right_alias}.latitude - {left_alias}.latitude) / 2), 2)
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
        * pow(sin(radians({right_alias}.longitude - {left_alias}.longitude) / 2), 2)))))"""


def enriched(source: str) -> str:
    """Return SQL that nulls non-finite values in `source` and adds `rank` and all derived columns."""
    cleaned_columns = ", ".join(f"{finite(name)} AS {name}" for name in DOUBLE_COLUMNS)
    return f"""
    SELECT *,
        {round_to_tenth("temperature_c * 9 / 5 + 32")} AS temperature_f,
        {round_to_tenth("apparent_temperature_c * 9 / 5 + 32")} AS apparent_temperature_f,
        {round_to_tenth("wind_speed_kmh * 0.621371")} AS wind_speed_mph,
        {round_to_tenth("wind_gusts_kmh * 0.621371")} AS wind_gusts_mph,
        {weather_description("weather_code")} AS weather_description,
        {rank()} AS rank,
        {LEVELS}[rank + 1] AS alert_level,
        concat_ws(' | ',
            coalesce(city, 'None') || ': ' || upper(alert_level) || ' - ' || weather_description,
            CASE WHEN temperature_c > 35 THEN printf('Extreme heat (%.1f°C)', temperature_c) END,
            CASE WHEN temperature_c < -10 THEN printf('Extreme cold (%.1f°C)', temperature_c) END,
            CASE WHEN wind_speed_kmh > 50 THEN printf('High winds (%.1f km/h)', wind_speed_kmh) END,
            CASE WHEN precipitation_mm > 5
                THEN printf('Heavy precipitation (%.1f mm)', precipitation_mm) END
        ) AS alert_message
    FROM (SELECT * REPLACE ({cleaned_columns}) FROM {source})"""


# CTEs for each preparation stage of the archived readings.
READINGS = f"""
all_readings AS ({enriched("readings")}),
usable AS (FROM all_readings WHERE {USABLE}),
latest AS (FROM usable QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY city)),
settled AS (FROM usable QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY city, observed_at)),
history AS (FROM usable WHERE observed_at >= {NOW} - INTERVAL 24 HOUR)"""
