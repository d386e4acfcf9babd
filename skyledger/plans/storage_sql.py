"""DuckDB statements for the queries in `storage`."""

from skyledger.plans.ingest_sql import MESSAGES
from skyledger.plans.shared_sql import (
    CURRENT,
    METRICS,
    NOW,
    OBSERVATION,
    READINGS,
    USABLE,
    enriched,
)

INIT_STORE = f"""
WITH {READINGS},
sizes AS (
    SELECT 'current_weather' AS table_name, count(*) AS size, 19 AS column_count FROM latest
    UNION ALL SELECT 'weather_history', count(*), 20 FROM usable
    UNION ALL SELECT 'weather_alerts', count(*), 5 FROM usable WHERE rank > 0)
SELECT stage, table_name, if(stage IN ('loaded', 'restarted'), size, 0) AS row_count, column_count
FROM (SELECT *, unnest(['missing', 'created', 'loaded', 'restarted']) AS stage FROM sizes)"""

BACKFILL_STORE = f"""
WITH {READINGS},
stored AS (
    SELECT 'current_weather' AS table_name, * FROM latest
    UNION ALL SELECT 'weather_history', * FROM history
    UNION ALL SELECT 'weather_alerts', * FROM history WHERE rank > 0)
SELECT table_name, observed_at::DATE AS observed_day, alert_level, count(*) AS row_count,
    count(DISTINCT city) AS city_count, min(observed_at) AS first_at, max(observed_at) AS last_at
FROM stored GROUP BY ALL"""

APPEND_ALERTS = f"""
WITH {READINGS}
SELECT
    row_number() OVER (ORDER BY received_at >= TIMESTAMPTZ '2025-03-13 00:00:00+00', ingest_seq) AS id,
    ingest_seq, city, observed_at, alert_level, alert_message
FROM usable WHERE rank > 0"""


def _upsert_sql(columns: str, order_by: str) -> str:
    return f"""
WITH {READINGS},
contenders AS (FROM usable UNION ALL BY NAME FROM ({enriched("saved_snapshot")}))
SELECT {columns},
    CASE WHEN ingest_seq IS NULL THEN 'kept'
        WHEN city IN (SELECT city FROM saved_snapshot) THEN 'replaced'
        ELSE 'inserted' END AS merge_action
FROM contenders QUALIFY row_number() OVER (PARTITION BY city ORDER BY {order_by}) = 1"""


UPSERT_CURRENT = _upsert_sql(CURRENT, "ingest_seq DESC NULLS LAST")

UPSERT_CURRENT_NEWEST = _upsert_sql(
    OBSERVATION, "observed_at DESC NULLS LAST, ingest_seq DESC NULLS LAST"
)

EXPIRE_LOGS = f"""
WITH {READINGS},
marked AS (
    SELECT *, coalesce(observed_at >= {NOW} - INTERVAL 24 HOUR, true) AS kept FROM all_readings),
logs AS (
    SELECT 'weather_history' AS table_name, * FROM marked
    UNION ALL SELECT 'weather_alerts', * FROM marked WHERE rank > 0)
SELECT table_name, observed_at::DATE AS observed_day, count(*) AS rows_before,
    count(*) FILTER (kept) AS rows_after, min(observed_at) FILTER (kept) AS oldest_kept_at
FROM logs GROUP BY ALL"""

COMPACT_HISTORY = f"""
WITH {READINGS},
copies AS (
    SELECT city, observed_at, count(*) AS copy_count, min(received_at) AS first_received_at,
        count(DISTINCT ({METRICS})) > 1 AS was_corrected
    FROM usable GROUP BY ALL)
SELECT ingest_seq, {OBSERVATION}, copy_count, first_received_at, was_corrected
FROM settled JOIN copies USING (city, observed_at)"""

RETIRE_CITIES = f"""
WITH {READINGS},
logged AS (SELECT city, count(*) AS points, count(*) FILTER (rank > 0) AS alerts FROM history GROUP BY city),
cities AS (
    SELECT city, observed_at, alert_level, coalesce(points, 0) AS points, coalesce(alerts, 0) AS alerts,
        city NOT IN (SELECT city FROM locations WHERE city IS NOT NULL) AS is_retired
    FROM ({UPSERT_CURRENT}) LEFT JOIN logged USING (city))
SELECT city, is_retired, observed_at, alert_level, if(is_retired, 0, 1)::BIGINT AS current_rows,
    current_rows * points AS history_rows, current_rows * alerts AS alert_rows,
    if(is_retired, 1 + points + alerts, 0) AS removed_rows
FROM cities"""

MERGE_TOPIC_INTO_ARCHIVE = f"""
WITH {READINGS}, {MESSAGES},
accepted AS (FROM decoded WHERE {USABLE}),
added AS (
    FROM accepted ANTI JOIN usable USING (city, observed_at)
    QUALIFY row_number() OVER (PARTITION BY city, observed_at
        ORDER BY msg_timestamp DESC, msg_offset DESC, msg_partition DESC) = 1),
everything AS (
    SELECT 'stored' AS kind, city, NULL AS temperature_c FROM usable
    UNION ALL SELECT 'added', city, temperature_c FROM added
    UNION ALL SELECT 'known', city, NULL FROM accepted SEMI JOIN usable USING (city, observed_at))
SELECT city, count(*) FILTER (kind = 'stored') AS rows_before,
    count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind <> 'known') AS rows_after,
    count(*) FILTER (kind = 'known') AS known_messages, max(temperature_c) AS max_added_temp_c
FROM everything GROUP BY ALL"""
