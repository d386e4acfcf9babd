"""DuckDB reference SQL for the queries in `serving`."""

from skyledger.plans.shared_sql import (
    CURRENT,
    LEVELS,
    NOW,
    READINGS,
    SELECTS_CITY,
    format_iso_timestamp,
    seconds,
)


def _rounded_quotient_sql(total: str, count: str = "1") -> str:
    """Return SQL rounding a quotient to one decimal, half away from zero, with integer arithmetic."""
    scaled_total = f"(abs({total}) * 1000000)::HUGEINT"
    return f"(sign({total}) * (({scaled_total} + 50000 * {count}) // (100000 * {count}))) / 10"


def _rounded_mean_sql(name: str) -> str:
    return _rounded_quotient_sql(f"sum({name}::DECIMAL(24, 6))", f"count({name})")


# CTEs for each view's panels. `latest` and `history` must already be defined.
_PANEL_CTES = f"""
kpis AS (
    SELECT count(*) AS city_count,
        {_rounded_mean_sql("temperature_c")} AS avg_temp_c, {_rounded_mean_sql("temperature_f")} AS avg_temp_f,
        {_rounded_quotient_sql("max(wind_speed_kmh)::DECIMAL(24, 6)")} AS max_wind_kmh,
        max(wind_speed_mph) AS max_wind_mph,
        count(*) FILTER (rank > 0) AS active_alerts, (SELECT count(*) FROM history) AS data_points
    FROM latest),
cards AS (
    SELECT view_id, unnest([1, 2, 3, 4, 5]) AS card_position,
        unnest(['Cities Tracked', 'Avg Temperature', 'Max Wind Speed', 'Active Alerts',
            'Data Points']) AS label,
        unnest([
            city_count::VARCHAR,
            coalesce(printf('%.1f', if(use_fahrenheit, avg_temp_f, avg_temp_c)), 'N/A')
                || if(use_fahrenheit, ' °F', ' °C'),
            coalesce(printf('%.1f', if(use_fahrenheit, max_wind_mph, max_wind_kmh)), 'N/A')
                || if(use_fahrenheit, ' mph', ' km/h'),
            active_alerts::VARCHAR,
            data_points::VARCHAR]) AS card_value
    FROM (SELECT *, unnest(k) FROM (SELECT *, (SELECT kpis FROM kpis) AS k FROM dashboard_views))),
chosen AS (
    SELECT dashboard_views.* EXCLUDE (cities), city FROM dashboard_views JOIN latest ON {SELECTS_CITY}),
shown AS (FROM chosen JOIN latest USING (city)),
series AS (
    SELECT view_id, ingest_seq AS id, city, observed_at,
        if(use_fahrenheit, temperature_f, temperature_c) AS temperature,
        if(use_fahrenheit, '°F', '°C') AS temperature_unit,
        if(use_fahrenheit, wind_speed_mph, wind_speed_kmh) AS wind_speed,
        if(use_fahrenheit, 'mph', 'km/h') AS wind_unit
    FROM chosen JOIN history USING (city) WHERE observed_at >= {NOW} - to_hours(range_hours)),
feed AS (
    SELECT view_id, ingest_seq AS id, observed_at,
        upper(alert_level) || ' | ' || city || ' - ' || {format_iso_timestamp("observed_at")} AS heading,
        ['blue', 'orange', 'red'][rank] AS colour, alert_message
    FROM chosen JOIN history USING (city)
    WHERE rank > 0 AND observed_at >= {NOW} - INTERVAL 6 HOUR)"""
_PANELS = f"{READINGS}, {_PANEL_CTES}"

CURRENT_CONDITIONS = f"WITH {READINGS} SELECT {CURRENT} FROM latest ORDER BY city"

CITY_LIST = f"""
WITH {READINGS}
SELECT city, row_number() OVER (ORDER BY city) AS list_position FROM latest ORDER BY city"""

HISTORY_RANGE = f"""
WITH {READINGS}
SELECT ingest_seq AS id, {CURRENT} FROM usable
WHERE observed_at >= {NOW} - INTERVAL 6 HOUR ORDER BY observed_at, id"""

HISTORY_RANGE_FROM_MIDNIGHT = f"""
WITH {_PANELS},
ranges AS (
    SELECT view_id, {NOW} - to_hours(range_hours) AS cutoff_at,
        date_trunc('day', cutoff_at) AS midnight_at
    FROM dashboard_views)
SELECT ranges.*, count(*) FILTER (observed_at >= cutoff_at) AS exact_points,
    count(observed_at) AS midnight_points, count(*) FILTER (rank > 0) AS midnight_alerts,
    min(observed_at) AS first_at
FROM ranges LEFT JOIN (FROM chosen JOIN history USING (city)) points
    ON ranges.view_id = points.view_id AND observed_at >= midnight_at
GROUP BY ALL"""

RECENT_ALERTS = f"""
WITH {READINGS}
SELECT ingest_seq AS id, city, observed_at, alert_level, alert_message FROM usable
WHERE rank > 0 AND observed_at >= {NOW} - INTERVAL 6 HOUR ORDER BY observed_at DESC, id DESC"""

KPI_SUMMARY = f"WITH {_PANELS} FROM kpis"

KPI_TIMELINE = f"""
WITH {READINGS},
hours(as_of) AS (FROM generate_series(TIMESTAMPTZ '2025-03-11 00:00:00+00', {NOW}, INTERVAL 1 HOUR)),
cities AS (
    SELECT as_of, max(ingest_seq) AS ingest_seq,
        count(*) FILTER (observed_at >= as_of - INTERVAL 24 HOUR) AS points
    FROM hours JOIN usable ON received_at <= as_of GROUP BY as_of, city)
SELECT as_of, count(city) AS city_count, avg(temperature_c) AS avg_temp_c,
    max(wind_speed_kmh) AS max_wind_kmh, count(*) FILTER (rank > 0) AS active_alerts,
    coalesce(sum(points), 0)::BIGINT AS data_points
FROM hours LEFT JOIN cities USING (as_of) LEFT JOIN usable USING (ingest_seq) GROUP BY as_of"""

VIEW_REPLAY = f"""
WITH {_PANELS},
seen AS (
    SELECT view_id, opened_at, use_fahrenheit, max(ingest_seq) AS ingest_seq
    FROM chosen JOIN usable USING (city) WHERE received_at <= opened_at
    GROUP BY view_id, opened_at, use_fahrenheit, city)
SELECT view_id, city, ingest_seq, observed_at,
    if(use_fahrenheit, temperature_f, temperature_c) AS temperature, alert_level,
    {seconds("observed_at", "opened_at")} AS age_seconds
FROM seen JOIN usable USING (ingest_seq)"""

KPI_CARDS = f"WITH {_PANELS} FROM cards"

CURRENT_TABLE = f"""
WITH {_PANELS}
SELECT view_id, city, country, weather_description,
    if(use_fahrenheit, temperature_f, temperature_c) AS temperature,
    if(use_fahrenheit, apparent_temperature_f, apparent_temperature_c) AS feels_like,
    if(use_fahrenheit, wind_speed_mph, wind_speed_kmh) AS wind_speed,
    if(use_fahrenheit, wind_gusts_mph, wind_gusts_kmh) AS wind_gusts,
    humidity_pct, precipitation_mm, pressure_hpa, alert_level,
    if(use_fahrenheit, 'Temp (°F)', 'Temp (°C)') AS temperature_label,
    if(use_fahrenheit, 'Wind (mph)', 'Wind (km/h)') AS wind_label
FROM shown"""

DISPLAY_TABLE = f"""
WITH {READINGS}
SELECT city AS "City", country AS "Country", weather_description AS "Condition",
    temperature_c AS "Temp (°C)", apparent_temperature_c AS "Feels Like (°C)",
    wind_speed_kmh AS "Wind (km/h)", wind_gusts_kmh AS "Gusts (km/h)", humidity_pct AS "Humidity (%)",
    precipitation_mm AS "Precip (mm)", pressure_hpa AS "Pressure (hPa)", alert_level AS "Alert"
FROM latest ORDER BY city"""

CHART_SERIES = f"WITH {_PANELS} FROM series ORDER BY view_id, observed_at, id"

COMPARISON_METRICS = f"""
WITH {_PANELS}
SELECT view_id, city, if(use_fahrenheit, 'temperature_f', 'temperature_c') AS metric,
    if(use_fahrenheit, temperature_f, temperature_c) AS metric_value
FROM shown
UNION ALL SELECT view_id, city, 'humidity_pct', humidity_pct FROM shown"""

MAP_POINTS = f"WITH {_PANELS} SELECT view_id, city, latitude, longitude FROM shown"

ALERT_FEED = f"WITH {_PANELS} FROM feed ORDER BY view_id, observed_at DESC, id DESC"

CHART_DOWNSAMPLE = f"""
WITH {READINGS},
points AS (
    SELECT city, observed_at, temperature_c, time_bucket(INTERVAL 3 HOUR, observed_at) AS bucket_start
    FROM settled WHERE temperature_c IS NOT NULL)
SELECT *, count(*) OVER bucket AS bucket_points,
    row_number() OVER (bucket ORDER BY observed_at) = 1 AS is_first,
    row_number() OVER (bucket ORDER BY observed_at DESC) = 1 AS is_last,
    row_number() OVER (bucket ORDER BY temperature_c, observed_at) = 1 AS is_min,
    row_number() OVER (bucket ORDER BY temperature_c DESC, observed_at) = 1 AS is_max
FROM points WINDOW bucket AS (PARTITION BY city, bucket_start)
QUALIFY is_first OR is_last OR is_min OR is_max"""

MAP_GRID = f"""
WITH {READINGS}
SELECT cell_degrees, floor(latitude / cell_degrees)::BIGINT AS cell_row,
    floor(longitude / cell_degrees)::BIGINT AS cell_column,
    count(*) AS city_count, count(*) FILTER (rank > 0) AS alert_cities,
    {LEVELS}[max(rank) + 1] AS worst_level,
    avg(temperature_c) AS avg_temp_c, max(wind_speed_kmh) AS max_wind_kmh
FROM (SELECT *, unnest([1, 5, 20]) AS cell_degrees FROM latest)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""

PANEL_SUMMARY = f"""{_PANEL_CTES},
on_cards AS (
    SELECT view_id, max(card_value) FILTER (card_position = 2) AS temperature_card,
        max(card_value) FILTER (card_position = 3) AS wind_card
    FROM cards GROUP BY ALL),
in_table AS (SELECT view_id, count(*) AS cities FROM shown GROUP BY ALL),
in_series AS (
    SELECT view_id, count(*) AS points, max(temperature) AS max_temperature,
        max(wind_speed) AS max_wind_speed
    FROM series GROUP BY ALL),
in_feed AS (
    SELECT view_id, count(*) AS alerts, max(observed_at) AS newest_alert_at FROM feed GROUP BY ALL),
summary AS (
    SELECT view_id, coalesce(cities, 0) AS table_rows, coalesce(points, 0) AS series_rows,
        2 * table_rows AS comparison_rows, table_rows AS map_rows, coalesce(alerts, 0) AS alert_rows,
        temperature_card, wind_card, max_temperature, max_wind_speed, newest_alert_at
    FROM on_cards LEFT JOIN in_table USING (view_id) LEFT JOIN in_series USING (view_id)
        LEFT JOIN in_feed USING (view_id))"""

DASHBOARD_REFRESH = f"WITH {READINGS}, {PANEL_SUMMARY} FROM summary"
