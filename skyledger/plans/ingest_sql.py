"""DuckDB reference SQL for the queries in `ingest`."""

from skyledger.plans.shared_sql import (
    METRICS,
    OBSERVATION,
    finite,
    format_iso_timestamp,
)
from skyledger.schemas import API_NAMES


def _json_number_sql(json_expr: str, path: str, name: str) -> str:
    text_expr = f"({json_expr} ->> '{path}')"
    if name == "weather_code":
        json_types = "'BIGINT', 'UBIGINT'"
        value_expr = f"TRY_CAST({text_expr} AS INTEGER)"
    else:
        json_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
        value_expr = finite(f"TRY_CAST({text_expr} AS DOUBLE)")
    return f"CASE WHEN json_type({json_expr}, '{path}') IN ({json_types}) THEN {value_expr} END AS {name}"


def _coordinate_list_sql(name: str) -> str:
    decimal_text = f"regexp_replace({finite(name)}::VARCHAR::DECIMAL(38, 20)::VARCHAR, '0{{1,19}}$', '')"
    return f"string_agg(coalesce({decimal_text}, 'None'), ',' ORDER BY pos)"


_RESPONSE_METRICS = ", ".join(
    _json_number_sql("element", f"$.current.{api_name}", name)
    for name, api_name in API_NAMES.items()
)
_MESSAGE_NUMERIC_FIELDS = ", ".join(
    _json_number_sql("doc", f"$.{name}", name)
    for name in ("latitude", "longitude", *API_NAMES)
)
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
)

POLLS = f"""
bodies AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM poll_responses),
parsed AS (
    SELECT *, CASE json_type(doc) WHEN 'ARRAY' THEN doc WHEN 'OBJECT' THEN ('[' || body || ']')::JSON
        END AS elements
    FROM bodies),
paired AS (
    SELECT *, json_extract(elements, '$[' || pos || ']') AS element
    FROM parsed JOIN locations USING (roster_id)),
verdicts AS (
    SELECT poll_id, roster_id, fetched_at,
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
            WHEN elements IS NULL THEN 'malformed'
            WHEN roster_id NOT IN (SELECT roster_id FROM locations) THEN 'unknown_roster'
            WHEN poll_id IN (
                SELECT poll_id FROM paired WHERE json_type(element) IS DISTINCT FROM 'OBJECT')
            THEN 'short' ELSE 'ok' END AS outcome,
        (SELECT count(*) FROM locations l WHERE l.roster_id = parsed.roster_id) AS location_count,
        CASE WHEN http_status < 400 THEN json_array_length(elements)::BIGINT END AS element_count
    FROM parsed),
flat AS (
    SELECT poll_id, pos, city, country, latitude, longitude, fetched_at AS observed_at, {_RESPONSE_METRICS}
    FROM paired WHERE poll_id IN (SELECT poll_id FROM verdicts WHERE outcome = 'ok'))"""

MESSAGES = f"""
texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_messages),
documents AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*{{') THEN text::JSON END AS doc
    FROM texts),
decoded AS (
    SELECT *, doc ->> '$.city' AS city, doc ->> '$.country' AS country, {_MESSAGE_NUMERIC_FIELDS},
        doc ->> '$.timestamp' AS timestamp_text,
        CASE WHEN regexp_full_match(timestamp_text, '{_ISO_TIMESTAMP_PATTERN}')
            THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ) END AS observed_at
    FROM documents)"""

REQUEST_PARAMS = f"""
SELECT roster_id, count(*) AS location_count,
    {_coordinate_list_sql("latitude")} AS latitudes, {_coordinate_list_sql("longitude")} AS longitudes,
    'temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,wind_speed_10m,'
        || 'wind_gusts_10m,weather_code,surface_pressure' AS current_metrics,
    'auto' AS timezone_param
FROM locations GROUP BY roster_id"""

VALIDATE_POLLS = f"WITH {POLLS} FROM verdicts"

FLATTEN_RESPONSES = f"WITH {POLLS} SELECT poll_id, pos, {OBSERVATION} FROM flat"

PUBLISH_POLLS = f"""
WITH {POLLS}
SELECT 'raw-weather' AS topic, nullif(city, '') AS msg_key, city, country,
    {finite("latitude")} AS latitude, {finite("longitude")} AS longitude,
    {format_iso_timestamp("observed_at")} AS timestamp_text, {METRICS}
FROM flat"""

PUBLISH_POLLS_STREAM = f"""
WITH {POLLS}
SELECT nullif(city, '') AS msg_key, count(*) AS message_count, count(temperature_c) AS measured_count,
    min(observed_at) AS first_at, max(observed_at) AS last_at
FROM flat GROUP BY ALL"""

DECODE_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, city, country, latitude, longitude, timestamp_text, observed_at,
    {METRICS}
FROM decoded"""

QUARANTINE_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_partition, msg_offset, msg_timestamp,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN doc IS NULL THEN 'not_object'
        WHEN city IS NULL THEN 'no_city'
        WHEN timestamp_text IS NULL THEN 'no_time'
        ELSE 'bad_time' END AS reason,
    octet_length(msg_value) AS value_bytes
FROM decoded WHERE city IS NULL OR observed_at IS NULL"""
