"""Column groups and schemas shared by the wire format, input tables and store."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PLACE = {"city": STRING, "country": STRING, "latitude": DOUBLE, "longitude": DOUBLE}
METRICS = {
    "temperature_c": DOUBLE,
    "humidity_pct": DOUBLE,
    "apparent_temperature_c": DOUBLE,
    "precipitation_mm": DOUBLE,
    "wind_speed_kmh": DOUBLE,
    "wind_gusts_kmh": DOUBLE,
    "weather_code": INT,
    "pressure_hpa": DOUBLE,
}
OBSERVATION = {**PLACE, "observed_at": TIMESTAMP, **METRICS}
DERIVED = {
    "temperature_f": DOUBLE,
    "apparent_temperature_f": DOUBLE,
    "wind_speed_mph": DOUBLE,
    "wind_gusts_mph": DOUBLE,
    "weather_description": STRING,
    "alert_level": STRING,
}

# Columns exposed to readers of the store.
CURRENT_COLUMNS = {**OBSERVATION, **DERIVED}
HISTORY_COLUMNS = {"id": LONG, **CURRENT_COLUMNS}
ALERT_COLUMNS = {
    "id": LONG,
    "city": STRING,
    "observed_at": TIMESTAMP,
    "alert_level": STRING,
    "alert_message": STRING,
}

# Maps each metric column to its field name in weather API requests and responses.
API_NAMES = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "apparent_temperature_c": "apparent_temperature",
    "precipitation_mm": "precipitation",
    "wind_speed_kmh": "wind_speed_10m",
    "wind_gusts_kmh": "wind_gusts_10m",
    "weather_code": "weather_code",
    "pressure_hpa": "surface_pressure",
}
RESPONSE_ELEMENT = schema(
    current=schema(**{API_NAMES[name]: METRICS[name] for name in METRICS})
)
MESSAGE_VALUE = schema(**PLACE, timestamp=STRING, **METRICS)

LOCATIONS = schema(roster_id=LONG, pos=LONG, **PLACE)
POLL_RESPONSES = schema(
    poll_id=LONG, roster_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
TOPIC_MESSAGES = schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    msg_partition=LONG,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    timestamp_type=INT,
)
READINGS = schema(ingest_seq=LONG, received_at=TIMESTAMP, **OBSERVATION)
SAVED_SNAPSHOT = schema(**OBSERVATION)
DASHBOARD_VIEWS = schema(
    view_id=LONG,
    opened_at=TIMESTAMP,
    cities=ArrayType(STRING),
    range_hours=INT,
    use_fahrenheit=BOOLEAN,
)
