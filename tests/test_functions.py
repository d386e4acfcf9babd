"""Test rounding, time and alert expressions against Python and manually computed results."""

import math
import random
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.functions import numbers, times
from skyledger.functions.alerts import alert_colour, describe_code
from skyledger.functions.units import to_fahrenheit, to_mph
from skyledger.operators.readings import enrich
from skyledger.rules import LEVELS, AlertRules, AlertThresholds
from tests.feeds import make_reading, readings, collect_records


def evaluate(spark, column_fn, values, arrow_type=None):
    table = pa.table({"x": pa.array(values, arrow_type)})
    return (
        spark.createDataFrame(table)
        .select(column_fn("x"))
        .toArrow()
        .column(0)
        .to_pylist()
    )


def collect_enriched(spark, rows, **options):
    return collect_records(enrich(readings(spark, rows), **options), "ingest_seq")


def test_rounding_matches_python_on_hundredths_and_adjacent_floats(spark):
    hundredths = [step / 100 for step in range(-6000, 6001)]
    values = hundredths + [
        math.nextafter(x, direction) for x in hundredths[::5] for direction in (-99, 99)
    ]
    assert evaluate(spark, numbers.round_tenth, values) == [round(x, 1) for x in values]
    assert evaluate(spark, numbers.tenth_text, values) == [f"{x:.1f}" for x in values]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False), min_size=50, max_size=200))
def test_rounding_matches_python_on_arbitrary_doubles(spark, values):
    assert evaluate(spark, numbers.round_tenth, values) == [round(x, 1) for x in values]


def test_unit_conversions(spark):
    assert evaluate(spark, to_fahrenheit, [0, -40, 36.6, -17.8, None]) == [
        32,
        -40,
        97.9,
        0,
        None,
    ]
    assert evaluate(spark, to_mph, [0.0, 50, 100, None]) == [0, 31.1, 62.1, None]


def test_coordinates_format_as_shortest_decimal_without_exponent(spark):
    rng = random.Random(1)
    values = [12.0, -31.507, 0.0001, 0.0, 2e23, -1e300, 5e-324, 1234567890123456.8]
    values += [-(2.0**-power) for power in range(60)] + [
        rng.uniform(-180, 180) for _ in range(500)
    ]
    decimal_strings = [format(Decimal(repr(x)), "f") for x in values]
    expected = [text if "." in text else f"{text}.0" for text in decimal_strings]
    assert evaluate(spark, numbers.plain_decimal, values) == expected
    assert (
        evaluate(spark, numbers.plain_decimal, [None, math.nan, math.inf]) == [None] * 3
    )


def test_means_round_halves_away_from_zero(spark):
    cases = [
        ([0.1, 0.2], 0.2),
        ([-0.1, -0.2, None], -0.2),
        ([1e300, 3e300], 2e300),
        ([None], None),
    ]
    for values, mean in cases:
        assert evaluate(spark, numbers.mean_to_tenth, values, pa.float64()) == [mean]


def test_timestamps_format_and_parse_in_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(2025, 3, 14, 9, 5, 0, 250000, UTC),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(2024, 11, 3, 4, 0, 0, 1, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    iso_strings = [timestamp.isoformat() for timestamp in timestamps]
    assert evaluate(spark, times.iso_text, [*timestamps, None]) == [*iso_strings, None]
    assert evaluate(spark, times.parse_iso, iso_strings) == timestamps
    assert evaluate(spark, times.utc_day, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_parse_iso_accepts_only_complete_timestamps_with_offset(spark):
    valid = [
        "2025-03-14T09:05:00Z",
        "2025-03-14T05:35:00-03:30",
        "2025-03-14T09:05:00.0000009Z",
    ]
    assert set(evaluate(spark, times.parse_iso, valid)) == {
        datetime(2025, 3, 14, 9, 5, tzinfo=UTC)
    }
    invalid = [
        "",
        "2025-03-14",
        "2025-03-14T09:05:00",
        "2025-03-14 09:05:00Z",
        "2025-03-14T09:05Z",
    ]
    invalid += [
        "2025-02-30T00:00:00Z",
        "2025-03-14T25:00:00Z",
        "2025-03-14T09:05:00Z\n",
    ]
    assert set(evaluate(spark, times.parse_iso, invalid)) == {None}


def test_alert_thresholds_are_exclusive(spark):
    level_values_by_metric = {
        "temperature_c": [
            [35, -10],
            [35.1, 40, -10.1, -20],
            [40.1, 45, -20.1, -30],
            [45.1, -30.1],
        ],
        "wind_speed_kmh": [
            [50, math.nan, math.inf],
            [50.1, 70],
            [70.1, 100],
            [100.1, 999.9],
        ],
        "precipitation_mm": [[5, None], [5.1, 10], [10.1, 500], []],
        "weather_code": [[0, 82, 97], [], [95], [96, 99]],
        "wind_gusts_kmh": [[300], [], [], []],
    }
    cases = [
        (make_reading(**{metric: value}), level)
        for metric, level_values in level_values_by_metric.items()
        for level, values in zip(LEVELS, level_values)
        for value in values
    ]
    levels = [
        row["alert_level"] for row in collect_enriched(spark, [row for row, _ in cases])
    ]
    assert levels == [level for _, level in cases]


def test_alert_messages(spark):
    rows = [
        {},
        make_reading(temperature_c=20, weather_code=95),
        make_reading(temperature_c=-12, precipitation_mm=5.25, weather_code=73),
        make_reading(
            temperature_c=35.15,
            wind_speed_kmh=1234.5,
            precipitation_mm=11,
            weather_code=4,
        ),
    ]
    assert [row["alert_message"] for row in collect_enriched(spark, rows)] == [
        "None: NORMAL - Unknown",
        "Avel: WARNING - Thunderstorm",
        "Avel: ADVISORY - Moderate snowfall | Extreme cold (-12.0°C) | Heavy precipitation (5.2 mm)",
        "Avel: SEVERE - Unknown | Extreme heat (35.1°C) | High winds (1234.5 km/h)"
        " | Heavy precipitation (11.0 mm)",
    ]


def test_custom_thresholds_change_level_and_message(spark):
    rules = AlertRules(
        advisory=AlertThresholds(heat_above_c=25, cold_below_c=0, wind_above_kmh=30)
    )
    (row,) = collect_enriched(
        spark, [make_reading(temperature_c=26, weather_code=0)], rules=rules
    )
    assert row["alert_message"] == "Avel: ADVISORY - Clear sky | Extreme heat (26.0°C)"


def test_lookups_have_defaults(spark):
    # WMO weather code descriptions, defined independently of the library's lookup table.
    expected_descriptions = {
        0: "Clear sky",
        1: "Mostly clear",
        2: "Partly cloudy",
        3: "Overcast",
        45: "Fog",
        48: "Depositing rime fog",
        51: "Light drizzle",
        53: "Moderate drizzle",
        55: "Dense drizzle",
        56: "Freezing drizzle",
        57: "Dense freezing drizzle",
        61: "Slight rain",
        63: "Moderate rain",
        65: "Heavy rain",
        66: "Freezing rain",
        67: "Heavy freezing rain",
        71: "Slight snowfall",
        73: "Moderate snowfall",
        75: "Heavy snowfall",
        77: "Snow grains",
        80: "Rain showers",
        81: "Moderate rain showers",
        82: "Violent rain showers",
        85: "Snow showers",
        86: "Heavy snow showers",
        95: "Thunderstorm",
        96: "Thunderstorm with hail",
        99: "Severe thunderstorm",
    }
    codes = [*range(-1, 101), None]
    descriptions = evaluate(spark, describe_code, codes, pa.int32())
    assert descriptions == [
        expected_descriptions.get(code, "Unknown") for code in codes
    ]
    assert len(set(descriptions)) == 29
    colours = evaluate(spark, alert_colour, [*LEVELS, None])
    assert colours == ["gray", "blue", "orange", "red", "gray"]
