"""DuckDB statements for the queries in `trends`."""

from skyledger.plans.shared_sql import LEVELS, READINGS, weather_description, seconds

DAILY_CITY_SUMMARY = f"""
WITH {READINGS},
counted AS (
    SELECT *, observed_at::DATE AS observed_day,
        count(weather_code) OVER (PARTITION BY city, observed_at::DATE, weather_code) AS votes
    FROM settled),
days AS (
    SELECT city, observed_day, count(*) AS reading_count, min(temperature_c) AS min_temp_c,
        max(temperature_c) AS max_temp_c, avg(temperature_c) AS avg_temp_c,
        max(wind_gusts_kmh) AS max_gust_kmh,
        first({weather_description("weather_code")} ORDER BY votes DESC, weather_code DESC) AS main_condition,
        {LEVELS}[max(rank) + 1] AS worst_level
    FROM counted GROUP BY city, observed_day)
SELECT today.*, today.max_temp_c - yesterday.max_temp_c AS max_temp_change_c
FROM days today LEFT JOIN days yesterday
    ON today.city = yesterday.city AND today.observed_day = yesterday.observed_day + 1"""


def _rollup_sql(grain: str, country_expr: str, day_expr: str) -> str:
    return f"""
SELECT '{grain}' AS grain, country, observed_day, sum(readings)::BIGINT AS reading_count,
    count(*) AS city_count, count(*) FILTER (worst > 0) AS alert_cities, avg(mean) AS avg_temp_c,
    max(wind) AS max_wind_kmh
FROM (
    SELECT {country_expr}::VARCHAR AS country, {day_expr}::DATE AS observed_day, city, count(*) AS readings,
        max(rank) AS worst, avg(temperature_c) AS mean, max(wind_speed_kmh) AS wind
    FROM usable GROUP BY 1, 2, 3)
GROUP BY country, observed_day"""


COUNTRY_ROLLUP = f"""
WITH {READINGS}
{_rollup_sql("country_day", "country", "observed_at")}
UNION ALL {_rollup_sql("country", "country", "NULL")}
UNION ALL {_rollup_sql("day", "NULL", "observed_at")}
UNION ALL {_rollup_sql("total", "NULL", "NULL")}"""

DAILY_EXTREME_CITIES = f"""
WITH {READINGS},
entries AS (
    SELECT 'hottest' AS category, city, observed_at, temperature_c AS value, -temperature_c AS place
    FROM settled WHERE temperature_c BETWEEN -90 AND 60
    UNION ALL SELECT 'coldest', city, observed_at, temperature_c, temperature_c
    FROM settled WHERE temperature_c BETWEEN -90 AND 60
    UNION ALL SELECT 'windiest', city, observed_at, wind_speed_kmh, -wind_speed_kmh
    FROM settled WHERE wind_speed_kmh BETWEEN 0 AND 400),
best AS (
    SELECT *, observed_at::DATE AS observed_day FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY observed_at::DATE, category, city ORDER BY place, observed_at) = 1)
SELECT observed_day, category,
    row_number() OVER (PARTITION BY observed_day, category ORDER BY place, city)::INTEGER AS city_rank,
    city, value AS extreme_value, observed_at AS reached_at
FROM best QUALIFY city_rank <= 10"""

ROLLING_CITY_STATS = f"""
WITH {READINGS}
SELECT city, observed_at, count(*) OVER recent AS window_readings,
    avg(temperature_c) OVER recent AS avg_temp_c, max(wind_speed_kmh) OVER recent AS max_wind_kmh
FROM settled
WINDOW recent AS (
    PARTITION BY city ORDER BY observed_at RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND CURRENT ROW)"""

PRESSURE_TENDENCY = f"""
WITH {READINGS},
kept AS (SELECT city, observed_at, pressure_hpa FROM settled WHERE pressure_hpa BETWEEN 500 AND 1100),
paired AS (
    SELECT *, last_value(observed_at) OVER earlier AS earlier_at,
        pressure_hpa::DECIMAL(18, 9) - last_value(pressure_hpa::DECIMAL(18, 9)) OVER earlier AS change
    FROM kept
    WINDOW earlier AS (PARTITION BY city ORDER BY observed_at
        RANGE BETWEEN INTERVAL 4 HOUR PRECEDING AND INTERVAL 3 HOUR PRECEDING))
SELECT * EXCLUDE (change), change::DOUBLE AS change_hpa,
    CASE WHEN change IS NULL THEN 'unknown' WHEN change <= -1 THEN 'falling'
        WHEN change >= 1 THEN 'rising' ELSE 'steady' END AS tendency
FROM paired"""

RESAMPLE_TEMPERATURE = f"""
WITH {READINGS},
kept AS (
    SELECT city, observed_at, temperature_c,
        lead(observed_at) OVER own AS next_at, lead(temperature_c) OVER own AS next_c
    FROM settled WHERE temperature_c BETWEEN -90 AND 60
    WINDOW own AS (PARTITION BY city ORDER BY observed_at)),
bridged AS (
    SELECT *, {seconds("observed_at", "next_at")} AS gap,
        date_trunc('hour', observed_at) + to_hours(unnest([1, 2, 3])) AS grid_at
    FROM kept WHERE next_at <= observed_at + INTERVAL 3 HOUR)
SELECT city, grid_at,
    temperature_c + (next_c - temperature_c) * {seconds("observed_at", "grid_at")} / gap
        AS temperature_c,
    gap AS gap_seconds
FROM bridged WHERE grid_at < next_at
UNION ALL SELECT city, observed_at, temperature_c, 0 FROM kept
WHERE observed_at = date_trunc('hour', observed_at)"""

DEGREE_DAYS = f"""
SELECT city, grid_at::DATE AS observed_day, count(*) AS hours_covered,
    sum(greatest(18 - temperature_c, 0)) / 24 AS heating_degree_days,
    sum(greatest(temperature_c - 18, 0)) / 24 AS cooling_degree_days
FROM ({RESAMPLE_TEMPERATURE}) GROUP BY ALL"""
