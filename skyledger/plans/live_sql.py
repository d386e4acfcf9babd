"""DuckDB reference SQL for the expected final output of each streaming query in `live`."""

from skyledger.plans.ingest_sql import MESSAGES
from skyledger.plans.shared_sql import (
    LEVELS,
    OBSERVATION,
    READINGS,
    SELECTS_CITY,
    USABLE,
)

STREAM_LATEST_PER_CITY = f"""
WITH {READINGS}
SELECT ingest_seq, {OBSERVATION}, alert_level, reading_count
FROM latest JOIN (SELECT city, count(*) AS reading_count FROM usable GROUP BY city) USING (city)"""

STREAM_COUNTRY_KPIS = f"""
WITH {READINGS}
SELECT country, count(*) AS city_count, count(*) FILTER (rank > 0) AS active_alerts,
    count(*) FILTER (rank = 3) AS severe_cities, avg(temperature_c) AS avg_temp_c,
    max(wind_speed_kmh) AS max_wind_kmh
FROM latest GROUP BY country"""

STREAM_HOURLY_CITY_STATS = f"""
WITH {READINGS}
SELECT city, hour_start, count(*) AS reading_count, count(*) FILTER (rank > 0) AS alert_count,
    count(*) FILTER (received_at > hour_start + INTERVAL 70 MINUTE) AS late_count,
    min(temperature_c) AS min_temp_c, avg(temperature_c) AS avg_temp_c,
    max(temperature_c) AS max_temp_c, max(wind_speed_kmh) AS max_wind_kmh
FROM (SELECT *, date_trunc('hour', observed_at) AS hour_start FROM usable) GROUP BY ALL"""

STREAM_HOURLY_STATS_WITH_WATERMARK = f"""
WITH {READINGS},
timed AS (
    SELECT *, date_trunc('hour', observed_at) AS hour_start,
        received_at <= hour_start + INTERVAL 70 MINUTE AS on_time,
        max(received_at) OVER () > hour_start + INTERVAL 70 MINUTE AS is_closed
    FROM usable)
SELECT city, hour_start, is_closed, count(*) FILTER (on_time) AS reading_count,
    count(*) FILTER (on_time AND rank > 0) AS alert_count, count(*) FILTER (NOT on_time) AS late_count,
    min(temperature_c) FILTER (on_time) AS min_temp_c, avg(temperature_c) FILTER (on_time) AS avg_temp_c,
    max(temperature_c) FILTER (on_time) AS max_temp_c, max(wind_speed_kmh) FILTER (on_time) AS max_wind_kmh
FROM timed GROUP BY ALL"""

STREAM_DROP_REPEATS = (
    f"WITH {MESSAGES} SELECT DISTINCT {OBSERVATION} FROM decoded WHERE {USABLE}"
)

STREAM_SLIDING_ALERT_COUNTS = f"""
WITH {READINGS},
windows AS (
    SELECT *, date_trunc('hour', observed_at) - to_hours(unnest(range(6))) AS window_start
    FROM usable WHERE rank > 0)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, alert_level,
    count(*) AS alert_count, count(DISTINCT city) AS city_count, max(observed_at) AS newest_at
FROM windows GROUP BY ALL"""

STREAM_ALERT_SESSIONS = f"""
WITH {READINGS},
marked AS (
    SELECT *, if(observed_at <= INTERVAL 60 MINUTE
        + lag(observed_at) OVER (PARTITION BY city ORDER BY observed_at), 0, 1) AS opens
    FROM usable WHERE rank > 0),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY city ORDER BY observed_at) AS incident FROM marked)
SELECT city, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS alert_count,
    count(*) FILTER (rank = 3) AS severe_count, {LEVELS}[max(rank) + 1] AS peak_level
FROM numbered GROUP BY city, incident"""

STREAM_LEVEL_CHANGES = f"""
WITH {READINGS},
steps AS (SELECT *, lag(rank, 1, 0) OVER (PARTITION BY city ORDER BY ingest_seq) AS was FROM usable)
SELECT ingest_seq, city, observed_at, {LEVELS}[was + 1] AS from_level, alert_level AS to_level,
    CASE WHEN was = 0 THEN 'raised' WHEN rank = 0 THEN 'cleared'
        WHEN rank > was THEN 'escalated' ELSE 'eased' END AS change_kind
FROM steps WHERE was <> rank"""

STREAM_VIEW_ALERTS = f"""
WITH {READINGS},
chosen AS (SELECT view_id, opened_at, city FROM dashboard_views JOIN latest ON {SELECTS_CITY})
SELECT view_id, alert_level, count(*) AS alert_count, max(ingest_seq) AS last_ingest_seq,
    arg_max(city, ingest_seq) AS last_city
FROM chosen JOIN usable USING (city)
WHERE rank > 0 AND opened_at <= received_at AND observed_at >= received_at - INTERVAL 6 HOUR
GROUP BY ALL"""
