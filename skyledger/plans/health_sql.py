"""DuckDB reference SQL for the queries in `health`."""

from skyledger.plans.ingest_sql import MESSAGES, POLLS
from skyledger.plans.shared_sql import LEVELS, NOW, READINGS, metres, rank, seconds
from skyledger.rules import WEATHER_CODES
from skyledger.schemas import MESSAGE_VALUE

POLL_HEALTH = f"""
WITH {POLLS},
numbered AS (
    SELECT *, outcome <> 'ok' AS lost, count(*) FILTER (outcome = 'ok')
        OVER (PARTITION BY roster_id ORDER BY fetched_at, poll_id) AS streak
    FROM verdicts),
streaks AS (
    SELECT roster_id, count(*) AS polls, count(*) FILTER (lost) AS losses,
        max(location_count) AS places, max(fetched_at) FILTER (NOT lost) AS ok_at
    FROM numbered GROUP BY roster_id, streak
    UNION ALL SELECT roster_id, 0, 0, 0, NULL FROM locations)
SELECT roster_id, sum(polls)::BIGINT AS poll_count, sum(losses)::BIGINT AS lost_polls,
    sum(losses * places)::BIGINT AS lost_readings, max(losses) AS longest_lost_run,
    max(ok_at) AS last_ok_at
FROM streaks GROUP BY roster_id"""

TOPIC_LOST_OFFSETS = """
SELECT msg_partition, lag(msg_offset) OVER own + 1 AS first_lost, msg_offset - 1 AS last_lost,
    msg_offset - lag(msg_offset) OVER own - 1 AS lost_count,
    lag(msg_timestamp) OVER own AS before_at, msg_timestamp AS after_at
FROM topic_messages WINDOW own AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY lost_count > 0"""

FEED_GAPS = f"""
WITH times AS (
    SELECT DISTINCT city, observed_at FROM readings WHERE city IS NOT NULL AND observed_at <= {NOW}),
pauses AS (
    SELECT city, observed_at AS gap_start, coalesce(lead(observed_at) OVER own, {NOW}) AS gap_end,
        lead(observed_at) OVER own IS NULL AS is_open
    FROM times WINDOW own AS (PARTITION BY city ORDER BY observed_at))
SELECT city, gap_start, gap_end, {seconds("gap_start", "gap_end")} AS gap_seconds, is_open
FROM pauses WHERE gap_seconds > 3600"""

CITY_FRESHNESS = f"""
WITH {READINGS},
arrivals AS (
    SELECT *, lag(observed_at) OVER (PARTITION BY city ORDER BY ingest_seq) AS previous_at FROM usable)
SELECT city, arg_max(observed_at, ingest_seq) AS shown_at,
    max(observed_at) FILTER (observed_at <= {NOW}) AS newest_at,
    CASE WHEN shown_at IS NULL THEN 'silent' WHEN shown_at > {NOW} THEN 'future'
        WHEN shown_at < newest_at THEN 'overwritten'
        WHEN shown_at < {NOW} - INTERVAL 60 MINUTE THEN 'stale' ELSE 'fresh' END AS status,
    count(ingest_seq) AS reading_count,
    count(*) FILTER (received_at > observed_at + INTERVAL 10 MINUTE) AS late_count,
    count(*) FILTER (observed_at < previous_at) AS backward_count
FROM (SELECT DISTINCT city FROM locations WHERE city IS NOT NULL) LEFT JOIN arrivals USING (city)
GROUP BY city"""

LOCATION_CONFLICTS = """
WITH folded AS (
    SELECT *, lower(nfc_normalize(trim(city, ' '))) AS folded_name,
        count(*) OVER (PARTITION BY city) AS uses
    FROM locations WHERE city IS NOT NULL)
SELECT folded_name, count(DISTINCT city) AS spelling_count,
    count(DISTINCT (latitude, longitude)) FILTER (isfinite(latitude) AND isfinite(longitude))
        AS place_count,
    count(DISTINCT roster_id) AS roster_count, first(city ORDER BY uses DESC, city) AS usual_spelling
FROM folded GROUP BY folded_name HAVING spelling_count > 1 OR place_count > 1"""

_VALID_RANGES = {
    "temperature_c": "BETWEEN -90 AND 60",
    "apparent_temperature_c": "BETWEEN -100 AND 80",
    "humidity_pct": "BETWEEN 0 AND 100",
    "precipitation_mm": "BETWEEN 0 AND 500",
    "wind_speed_kmh": "BETWEEN 0 AND 400",
    "wind_gusts_kmh": "BETWEEN 0 AND 500",
    "pressure_hpa": "BETWEEN 500 AND 1100",
    "weather_code": f"IN {tuple(WEATHER_CODES)}",
}
_UNPIVOTED_METRICS = " UNION ALL ".join(
    f"SELECT received_at, '{metric}', {metric}::DOUBLE, isfinite({metric}) AND {metric} {predicate} FROM readings"
    for metric, predicate in _VALID_RANGES.items()
)

METRIC_QUALITY = f"""
SELECT received_at::DATE AS received_day, metric, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(*) FILTER (isfinite(value) AND NOT is_valid) AS invalid_count,
    count(*) FILTER (is_valid) AS valid_count,
    min(value) FILTER (is_valid) AS min_valid, max(value) FILTER (is_valid) AS max_valid
FROM ({_UNPIVOTED_METRICS}) measured(received_at, metric, value, is_valid) GROUP BY ALL"""

STUCK_READINGS = f"""
WITH {READINGS},
complete AS (
    SELECT *, [temperature_c, humidity_pct, wind_speed_kmh, pressure_hpa] AS measured
    FROM settled WHERE temperature_c + humidity_pct + wind_speed_kmh + pressure_hpa IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY observed_at)
        - row_number() OVER (PARTITION BY city, measured ORDER BY observed_at) AS run
    FROM complete)
SELECT city, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS reading_count,
    measured[1] AS temperature_c, measured[4] AS pressure_hpa
FROM numbered GROUP BY city, measured, run
HAVING reading_count >= 4 AND ended_at >= started_at + INTERVAL 60 MINUTE"""

TEMPERATURE_SPIKES = f"""
WITH {READINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY observed_at) AS place
    FROM settled WHERE temperature_c IS NOT NULL),
medians AS (
    SELECT own.ingest_seq, median(other.temperature_c::DECIMAL(18, 6)) AS expected
    FROM (SELECT *, place + unnest([-2, -1, 1, 2]) AS wanted FROM numbered) own
        JOIN numbered other ON own.city = other.city AND own.wanted = other.place
    WHERE abs({seconds("own.observed_at", "other.observed_at")}) <= 7200
    GROUP BY ALL HAVING count(*) >= 3)
SELECT city, observed_at, ingest_seq, temperature_c, expected::DOUBLE AS expected_c, alert_level,
    {LEVELS}[{rank("expected")} + 1] AS repaired_level
FROM numbered JOIN medians USING (ingest_seq) WHERE abs(temperature_c::DECIMAL(18, 6) - expected) > 8"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
WITH {READINGS},
cities AS (
    SELECT city, arg_max(latitude, ingest_seq) AS latitude, arg_max(longitude, ingest_seq) AS longitude,
        avg(temperature_c) AS avg_temp_c
    FROM usable
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND temperature_c BETWEEN -90 AND 60
    GROUP BY city),
near AS (
    SELECT p.city, q.city AS other, q.avg_temp_c AS other_c, round({metres("p", "q")})::BIGINT AS metres
    FROM cities p JOIN cities q ON p.city <> q.city WHERE metres <= 50000
    QUALIFY row_number() OVER (PARTITION BY p.city ORDER BY metres, q.city) <= 3)
SELECT city, avg_temp_c, count(other)::INTEGER AS neighbour_count,
    first(other ORDER BY metres, other) AS nearest_city, min(metres) AS nearest_metres,
    median(other_c) AS neighbour_temp_c
FROM cities LEFT JOIN near USING (city) GROUP BY city, avg_temp_c"""

MISPLACED_ANSWERS = f"""
WITH {POLLS},
points AS (
    SELECT poll_id, pos, (element ->> 'latitude')::DOUBLE AS latitude,
        (element ->> 'longitude')::DOUBLE AS longitude
    FROM paired SEMI JOIN flat USING (poll_id)),
distances AS (
    SELECT roster_id, pos, city, CASE WHEN isfinite(p.latitude + p.longitude + q.latitude + q.longitude)
        THEN {metres("p", "q")} END AS metres
    FROM paired p JOIN points q USING (poll_id, pos))
SELECT roster_id, pos, city, count(*) AS answer_count,
    count(*) FILTER (metres > 25000) AS misplaced_count, round(max(metres))::BIGINT AS max_metres
FROM distances GROUP BY ALL"""

TOPIC_PARTITION_LOAD = """
SELECT msg_partition, count(*) AS message_count,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(DISTINCT msg_key) AS key_count,
    first(try(decode(msg_key)) ORDER BY uses DESC, msg_key) AS busiest_key,
    nullif(max(uses), 0) / count(*) AS busiest_share
FROM (SELECT *, count(msg_key) OVER (PARTITION BY msg_partition, msg_key) AS uses FROM topic_messages)
GROUP BY msg_partition"""

_IS_USED = " ".join(
    f"WHEN '{name}' THEN {name.replace('timestamp', 'observed_at')} IS NOT NULL"
    for name in MESSAGE_VALUE.names
)

MESSAGE_FIELD_DRIFT = f"""
WITH {MESSAGES},
sent AS (
    SELECT *, json_type(doc, '$."' || field || '"') = 'NULL' AS is_null,
        CASE field {_IS_USED} END AS is_used
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM decoded))
SELECT field, is_used IS NOT NULL AS is_expected, count(*) AS sent_count,
    count(*) FILTER (is_null) AS null_count,
    count(*) FILTER (NOT is_null AND is_used IS NOT TRUE) AS unused_count,
    min(msg_timestamp) AS first_seen_at, max(msg_timestamp) AS last_seen_at
FROM sent GROUP BY ALL"""

UNMATCHED_SELECTIONS = f"""
WITH {READINGS},
known AS (SELECT city, count(*) AS readings FROM usable GROUP BY city),
wanted AS (
    SELECT selected_name, count(DISTINCT view_id) AS view_count
    FROM (SELECT view_id, unnest(cities) AS selected_name FROM dashboard_views)
    WHERE selected_name IS NOT NULL AND selected_name NOT IN (SELECT city FROM known) GROUP BY ALL)
SELECT selected_name, view_count, first(city ORDER BY readings DESC, city) AS likely_city
FROM wanted LEFT JOIN known
    ON lower(nfc_normalize(trim(city, ' '))) = lower(nfc_normalize(trim(selected_name, ' ')))
GROUP BY ALL"""
