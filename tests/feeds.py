"""Builders for small test feeds. All names and values are synthetic."""

import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.functions.times import EPOCH, HOUR, MICROSECOND, MINUTE, SECOND
from skyledger.plans.moments import NOW

SCHEMAS = {
    "locations": schemas.LOCATIONS,
    "poll_responses": schemas.POLL_RESPONSES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "readings": schemas.READINGS,
    "saved_snapshot": schemas.SAVED_SNAPSHOT,
    "dashboard_views": schemas.DASHBOARD_VIEWS,
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def frame(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the schema of a raw table. Omitted fields are null."""
    return spark.createDataFrame(to_arrow_table(table_name, rows), SCHEMAS[table_name])


def collect_records(df, *order: str) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return (df.orderBy(*order) if order else df).toArrow().to_pylist()


def write_feed(data_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_reading(city="Avel", observed_at=NOW, **fields) -> dict:
    return {
        "city": city,
        "observed_at": observed_at,
        "received_at": observed_at or NOW,
        **fields,
    }


def readings(spark, rows: list[dict]):
    """Create a readings DataFrame, assigning `ingest_seq` in list order."""
    return frame(
        spark, "readings", [{"ingest_seq": seq, **row} for seq, row in enumerate(rows)]
    )


def make_message(
    offset: int, value: dict | bytes | None, partition: int = 0, at=NOW
) -> dict:
    return {
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
        "topic": "raw-weather",
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_timestamp": at,
        "timestamp_type": 1,
    }


def sent(city="Avel", observed_at=NOW, **fields) -> dict:
    """Build a message payload."""
    return {"city": city, "timestamp": observed_at.isoformat(), **fields}


def make_response(
    poll_id: int, body, roster_id: int = 1, at=NOW, status: int | None = 200
) -> dict:
    return {
        "poll_id": poll_id,
        "roster_id": roster_id,
        "fetched_at": at,
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


# Near-duplicate names, plus locations across the date line, near a pole and at identical coordinates.
EDGE_CASE_PLACES = [
    dict(zip(schemas.PLACE, place))
    for place in [
        ("Hotham", "XA", 10.1, 179.9),
        ("hotham", "XA", 10.2, -179.9),
        (" Hotham ", None, 10.3, -179.6),
        ("Zél", "XB", 89.9, 0.0),
        ("Zél", "XB", 89.9, 180.0),
        ("", "XB", -0.0001, -0.0001),
        ('Say "hi", \\ | x', "XC", -0.0001, -0.0001),
        ("\U00010400rn", "XC", 0.3, 0.2),
        ("Ａrn", "XC", 0.6, 0.5),
        ("Twin", "XA", 1.0, 0.7),
        ("Twin", "XC", -33.0, 12.0),
        ("Adrift", "XC", None, math.nan),
        (None, "XA", 5.0, 5.0),
    ]
]
# Typical values first, then boundary values at and around every threshold and bound.
EDGE_CASE_VALUES = {
    "temperature_c": [
        12.1,
        20.1,
        4.1,
        35,
        35.15,
        40,
        45.01,
        -10,
        -20.05,
        -30.1,
        -17.8,
        60,
        -999,
    ],
    "humidity_pct": [50, 50, 50, 0, 100, 255],
    "apparent_temperature_c": [11.25, 0.25, -3.75, 80, -999],
    "precipitation_mm": [0, 0, 0.2, 5, 5.25, 10, 10.01, -0.1, 500],
    "wind_speed_kmh": [7.5, 7.5, 7.5, 0, 50, 50.05, 70, 100, 100.15, 400, 999.9],
    "wind_gusts_kmh": [9, 14.45, 20, 500.5],
    "weather_code": [0, 3, 61, 95, 96, 99, 4, -1],
    "pressure_hpa": [1000.1, 1000.1, 1001.1, 999.1, 1000.6, 500, 1100, 0],
}


def _make_edge_case_metrics(rng: random.Random) -> dict:
    def sample_value(name: str, choices: list):
        invalid_values = (
            [None] if name == "weather_code" else [None, math.nan, math.inf, -math.inf]
        )
        return rng.choice(
            rng.choices([choices[:3], choices, invalid_values], [75, 20, 5])[0]
        )

    return {
        name: sample_value(name, choices) for name, choices in EDGE_CASE_VALUES.items()
    }


def _make_edge_case_time(rng: random.Random):
    """Return a timestamp at or near a half hour, so that intervals often equal a limit exactly."""
    if rng.random() < 0.02:
        return EPOCH + rng.randint(-3, 3) * 30 * MINUTE
    jitter_offsets = [timedelta(0)] * 4 + [
        MICROSECOND,
        -MICROSECOND,
        10 * SECOND,
        20 * SECOND,
        59 * SECOND,
    ]
    return NOW - rng.randint(-20, 90) * 30 * MINUTE + rng.choice(jitter_offsets)


def _make_edge_case_observation(rng: random.Random) -> dict:
    place = EDGE_CASE_PLACES[0] if rng.random() < 0.4 else rng.choice(EDGE_CASE_PLACES)
    return {
        **place,
        "observed_at": _make_edge_case_time(rng),
        **_make_edge_case_metrics(rng),
    }


def _make_edge_case_readings(rng: random.Random) -> list[dict]:
    rows = [_make_edge_case_observation(rng) for _ in range(1500)]
    stuck_reading = {name: choices[0] for name, choices in EDGE_CASE_VALUES.items()} | {
        "city": "Frozen"
    }
    rows += [
        {**stuck_reading, "observed_at": NOW - step * 20 * MINUTE} for step in range(4)
    ]
    rows += rng.sample(rows, 100) + [{}, {"city": "Timeless", "wind_speed_kmh": 80}]
    rng.shuffle(rows)
    rows += [
        {**place, "observed_at": NOW, "wind_speed_kmh": 60}
        for place in EDGE_CASE_PLACES[1:10]
    ]
    delays = [timedelta(0), 10 * MINUTE, 70 * MINUTE, 6 * HOUR, 30 * HOUR, -HOUR]
    return [
        {
            **row,
            "ingest_seq": (index - 50) ** 3,
            "received_at": max(row.get("observed_at", NOW), NOW - 99 * HOUR)
            + rng.choice(delays),
        }
        for index, row in enumerate(rows)
    ]


def _make_edge_case_messages(
    rng: random.Random, archived_readings: list[dict]
) -> list[dict]:
    def to_payload(row: dict) -> dict:
        tz = timezone(rng.choice([timedelta(0), 330 * MINUTE, -8 * HOUR]))
        fields = {name: row.get(name) for name in (*schemas.PLACE, *schemas.METRICS)}
        return {**fields, "timestamp": row["observed_at"].astimezone(tz).isoformat()}

    overlapping_readings = [
        row for row in archived_readings[:60] if "observed_at" in row
    ]
    payloads = [
        to_payload(row)
        for row in overlapping_readings * 2
        + [_make_edge_case_observation(rng) for _ in range(300)]
    ]
    # Synthetic messages that are deliberately malformed.
    payloads += [
        None,
        b"",
        b"{}",
        b'{"city": "Cut',
        b"[]",
        b"\x80\xc1",
        b"null",
        {"city": "Hotham"},
    ]
    payloads += [
        sent(temperature_c="12.5", weather_code=3.0),
        {"city": "A", "timestamp": "soon"},
    ]
    rng.shuffle(payloads)
    return [
        make_message(offset, payload, rng.randrange(3), NOW - rng.randint(0, 30) * HOUR)
        for offset, payload in enumerate(payloads)
    ] + [
        make_message(0, sent(), partition=7),
        make_message(0, sent(), partition=8, at=NOW - 20 * HOUR),
    ]


def _make_edge_case_polls(rng: random.Random) -> list[dict]:
    def make_element():
        current = {
            schemas.API_NAMES[name]: value
            for name, value in _make_edge_case_metrics(rng).items()
        }
        mistyped = {**current, "precipitation": "7.5", "weather_code": 95.0}
        malformed_elements = [
            None,
            7,
            "{}",
            [],
            {},
            {"current": None},
            {"current": 3},
            {"current": mistyped},
        ]
        valid_element = {"latitude": 10.125, "longitude": 180, "current": current}
        return valid_element if rng.random() < 0.85 else rng.choice(malformed_elements)

    def make_body():
        if rng.random() < 0.8:
            return [make_element() for _ in range(rng.choice([0, 2, 5, 5, 5, 7]))]
        # Synthetic response bodies that are deliberately malformed.
        return rng.choice(
            [make_element(), None, "", "<html>", '[{"current":', "{} and more", "[{}]]"]
        )

    rows = [
        make_response(
            2**62 + poll_index,
            make_body(),
            rng.choice([1, 1, 2, 3, 4, 5, 99]),
            _make_edge_case_time(rng),
            rng.choices([200, 399, 400, None], [20, 1, 2, 1])[0],
        )
        for poll_index in range(300)
    ]
    return rows + rng.sample(rows, 30)


def make_edge_case_feed(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all six raw tables with many nulls, duplicates, ties and boundary values."""
    rng = random.Random(seed)
    positions_by_roster = {
        1: range(5),
        2: range(5),
        3: [0],
        4: [1, 3],
        5: range(4),
        6: range(2),
    }
    location_keys = [
        (roster_id, pos)
        for roster_id, positions in positions_by_roster.items()
        for pos in positions
    ]
    city_names = [place["city"] for place in EDGE_CASE_PLACES] + ["Nowhere"]
    archived_readings = _make_edge_case_readings(rng)
    snapshot_by_city = {
        row["city"]: row
        for row in [_make_edge_case_observation(rng) for _ in range(12)]
    }
    snapshot_by_city |= {
        "Retired": {"city": "Retired"},
        "Twin": {"city": "Twin", "temperature_c": math.nan},
    }
    snapshot_by_city["Adrift"] = {"city": "Adrift", "observed_at": NOW + 99 * HOUR}
    city_filters = [None, [], [None], ["Nowhere", "TWIN "]] + [
        rng.choices(city_names, k=4) for _ in range(12)
    ]
    return {
        "locations": [
            {
                "roster_id": roster_id,
                "pos": pos,
                **EDGE_CASE_PLACES[index % len(EDGE_CASE_PLACES)],
            }
            for index, (roster_id, pos) in enumerate(location_keys)
        ],
        "poll_responses": _make_edge_case_polls(rng),
        "topic_messages": _make_edge_case_messages(rng, archived_readings),
        "readings": archived_readings,
        "saved_snapshot": [
            row for city, row in snapshot_by_city.items() if city is not None
        ],
        "dashboard_views": [
            {
                "view_id": view_id,
                "opened_at": _make_edge_case_time(rng),
                "cities": cities,
                "range_hours": rng.choice([0, 1, 3, 6, 15, 24, 48, -2]),
                "use_fahrenheit": view_id % 2 == 0,
            }
            for view_id, cities in enumerate(city_filters)
        ],
    }
