"""DuckDB reference SQL for the queries in `enrichment`."""

from skyledger.plans.shared_sql import CURRENT, READINGS

ENRICH_READINGS = (
    f"WITH {READINGS} SELECT ingest_seq, {CURRENT}, alert_message FROM all_readings"
)

CONVERT_UNITS = f"""
WITH {READINGS}
SELECT ingest_seq, temperature_f, apparent_temperature_f, wind_speed_mph, wind_gusts_mph
FROM all_readings"""

DESCRIBE_WEATHER_CODES = f"""
WITH {READINGS} SELECT ingest_seq, weather_code, weather_description FROM all_readings"""

CLASSIFY_ALERTS = f"WITH {READINGS} SELECT ingest_seq, alert_level FROM all_readings"

ALERT_MESSAGES = f"WITH {READINGS} SELECT ingest_seq, alert_message FROM all_readings"
