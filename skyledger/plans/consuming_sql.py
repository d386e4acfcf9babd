"""DuckDB reference SQL for the queries in `consuming`."""

from skyledger.plans.ingest_sql import MESSAGES, POLLS
from skyledger.plans.serving_sql import PANEL_SUMMARY
from skyledger.plans.shared_sql import CURRENT, NOW, READINGS, USABLE, enriched

_INTERRUPTED_AT = "TIMESTAMPTZ '2025-03-14 03:00:00+00'"
_ORDER_BY_LATEST = "ORDER BY msg_timestamp DESC, msg_offset DESC, msg_partition DESC"
_MESSAGE_ID_COLUMNS = "id, msg_partition, msg_offset"
_CONSUMED = f"""{MESSAGES},
consumed AS ({enriched("decoded")}),
accepted AS (
    SELECT *, row_number() OVER (ORDER BY msg_offset, msg_partition) AS id FROM consumed WHERE {USABLE}),
retained AS (FROM accepted WHERE observed_at >= {NOW} - INTERVAL 24 HOUR)"""

CONSUME_TO_CURRENT = f"""
WITH {_CONSUMED}
SELECT {CURRENT} FROM accepted QUALIFY row_number() OVER (PARTITION BY city {_ORDER_BY_LATEST}) = 1"""

CONSUME_TO_HISTORY = (
    f"WITH {_CONSUMED} SELECT {_MESSAGE_ID_COLUMNS}, {CURRENT} FROM retained"
)

CONSUME_TO_ALERTS = f"""
WITH {_CONSUMED}
SELECT {_MESSAGE_ID_COLUMNS}, city, observed_at, alert_level, alert_message FROM retained WHERE rank > 0"""

CONSUME_RESUME_AFTER_STOP = f"""
WITH {_CONSUMED},
runs(run_number, clock) AS (VALUES (1, {_INTERRUPTED_AT}), (2, {NOW}), (3, {NOW})),
seen AS (
    SELECT *, observed_at >= clock - INTERVAL 24 HOUR AS kept
    FROM runs JOIN accepted ON run_number > 1 OR msg_timestamp < clock)
SELECT run_number, city,
    first(observed_at {_ORDER_BY_LATEST}) AS observed_at, first(alert_level {_ORDER_BY_LATEST}) AS alert_level,
    count(*) FILTER (kept) AS history_rows, count(*) FILTER (kept AND rank > 0) AS alert_rows
FROM seen GROUP BY run_number, city"""

CONSUME_FAILED_BATCH = f"""
WITH {_CONSUMED},
stages(stage) AS (VALUES ('failed'), ('retried')),
cells AS (
    SELECT stage, unnest(['current_weather', 'weather_history', 'weather_alerts']) AS table_name
    FROM stages),
seen AS (
    SELECT stage AS seen_at, city, observed_at, rank,
        observed_at >= {NOW} - INTERVAL 24 HOUR AS kept,
        row_number() OVER (PARTITION BY stage, city {_ORDER_BY_LATEST}) = 1 AS is_current
    FROM stages JOIN accepted ON stage = 'retried' OR msg_timestamp < {_INTERRUPTED_AT})
SELECT stage, table_name, count(city) AS row_count, count(DISTINCT city) AS city_count,
    count(*) FILTER (rank > 0) AS alert_count, max(observed_at) AS newest_at
FROM cells LEFT JOIN seen ON stage = seen_at AND CASE table_name
    WHEN 'current_weather' THEN is_current WHEN 'weather_history' THEN kept ELSE kept AND rank > 0 END
GROUP BY ALL"""

CONSUME_FROM_LATEST = f"""
WITH {_CONSUMED},
marked AS (
    SELECT *, coalesce(msg_offset > max(msg_offset) FILTER (msg_timestamp < {_INTERRUPTED_AT})
        OVER (PARTITION BY msg_partition), true) AS taken
    FROM consumed)
SELECT msg_partition, count(*) FILTER (NOT taken) AS skipped_count,
    min(msg_offset) FILTER (taken) AS first_offset, max(msg_offset) FILTER (taken) AS last_offset,
    count(*) FILTER (taken AND {USABLE}) AS accepted_count,
    count(*) FILTER (taken AND NOT ({USABLE})) AS rejected_count,
    count(*) FILTER (taken AND {USABLE} AND rank > 0) AS alert_count
FROM marked GROUP BY ALL"""

POLLS_TO_DASHBOARD = f"""
WITH {POLLS},
accepted AS (
    SELECT *, observed_at >= {NOW} - INTERVAL 6 HOUR AS charted
    FROM ({enriched("flat")}) WHERE city IS NOT NULL)
SELECT city, country, observed_at, weather_description, temperature_f, wind_speed_mph, alert_level,
    count(*) FILTER (observed_at >= {NOW} - INTERVAL 24 HOUR) OVER own AS history_rows,
    count(*) FILTER (charted) OVER own AS chart_points,
    count(*) FILTER (charted AND rank > 0) OVER own AS recent_alerts
FROM accepted
WINDOW own AS (PARTITION BY city)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY observed_at DESC, poll_id DESC, pos DESC) = 1"""

BACKFILL_THEN_CONSUME = f"""
WITH {READINGS}, {_CONSUMED},
loaded AS (
    SELECT *, if(received_at < TIMESTAMPTZ '2025-03-14 14:50:00+00', 1, 3) AS load_number FROM usable),
marks AS (
    SELECT coalesce(max(ingest_seq) FILTER (load_number = 1), 0) AS backfilled,
        greatest(0, backfilled + (SELECT count(*) FROM accepted) + 1
            - min(ingest_seq) FILTER (load_number = 3)) AS shift
    FROM loaded),
arrived AS (
    SELECT *, ingest_seq + if(load_number = 1, 0, (SELECT shift FROM marks)) AS id FROM loaded
    UNION ALL BY NAME
    SELECT * REPLACE (id + (SELECT backfilled FROM marks) AS id), 2 AS load_number FROM accepted),
logged AS (FROM arrived WHERE observed_at >= {NOW} - INTERVAL 24 HOUR),
stored AS (
    (SELECT 'current_weather' AS table_name, * REPLACE (NULL::BIGINT AS id) FROM arrived
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY load_number DESC, ingest_seq DESC,
        msg_timestamp DESC, msg_offset DESC, msg_partition DESC) = 1)
    UNION ALL SELECT 'weather_history', * FROM logged
    UNION ALL SELECT 'weather_alerts', * FROM logged WHERE rank > 0)
SELECT table_name, load_number, ingest_seq, msg_partition, msg_offset, id, city, observed_at, alert_level
FROM stored"""


def _refresh_sql(refresh_number: int, now: str, arrival_predicate: str) -> str:
    return f"""(
WITH seen AS (SELECT *, id AS ingest_seq FROM accepted WHERE {arrival_predicate}),
latest AS (FROM seen QUALIFY row_number() OVER (PARTITION BY city {_ORDER_BY_LATEST}) = 1),
history AS (FROM seen WHERE observed_at >= {now} - INTERVAL 24 HOUR),
{PANEL_SUMMARY.replace(NOW, now)}
SELECT {refresh_number} AS refresh_number, view_id, (SELECT count(*) FROM latest) AS choice_count,
    (SELECT min(city) FROM latest) AS first_choice, (SELECT max(city) FROM latest) AS last_choice,
    table_rows, series_rows, alert_rows, temperature_card, wind_card, newest_alert_at
FROM summary)"""


_FIRST_REFRESH = "TIMESTAMPTZ '2025-03-13 10:00:00+00'"
LIVE_DASHBOARD = f"""
WITH {_CONSUMED}
{_refresh_sql(1, _FIRST_REFRESH, f"msg_timestamp < {_FIRST_REFRESH}")}
UNION ALL {_refresh_sql(2, _INTERRUPTED_AT, f"msg_timestamp < {_INTERRUPTED_AT}")}
UNION ALL {_refresh_sql(3, NOW, "true")}"""
