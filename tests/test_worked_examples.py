"""Test queries on small synthetic boundary cases against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from skyledger.plans.catalog import QUERIES
from skyledger.plans.moments import NOW
from tests.feeds import make_message, collect_records, make_response, sent, write_feed

MIDNIGHT = NOW.replace(hour=0)
TODAY, YESTERDAY = NOW.date(), (NOW - DAY).date()


def at(hours):
    return MIDNIGHT + hours * HOUR


def seen(hours, temperature=None, wind_speed=None, city="A", **fields):
    """Build a reading whose event time and arrival time both default to `hours` after midnight."""
    timestamps = {"observed_at": at(hours), "received_at": at(hours)}
    return {
        "city": city,
        **timestamps,
        "temperature_c": temperature,
        "wind_speed_kmh": wind_speed,
        **fields,
    }


def view(view_id, cities, opened=0, hours=6, fahrenheit=False):
    settings = {"cities": cities, "range_hours": hours, "use_fahrenheit": fahrenheit}
    return {"view_id": view_id, "opened_at": at(opened), **settings}


def place(roster_id, pos, city, latitude=0.0):
    return {
        "roster_id": roster_id,
        "pos": pos,
        "city": city,
        "latitude": latitude,
        "longitude": 0.0,
    }


def make_case(expected, predicate="true", **tables):
    """Build a test case from input tables and the rows expected after filtering the result by `predicate`."""
    readings = [
        {"ingest_seq": seq, **row} for seq, row in enumerate(tables.pop("readings", []))
    ]
    return {"readings": readings, **tables}, predicate, expected


CASES = {
    "degree_days": make_case(
        [("A", TODAY, 3, 0.25, 0.25)], readings=[seen(0, 12), seen(2, 24)]
    ),
    "misplaced_answers": make_case(
        [(1, 0, "A", 2, 1, 111_195)],
        locations=[place(1, 0, "A")],
        poll_responses=[
            make_response(n, {"latitude": lat, "longitude": 0})
            for n, lat in enumerate((0.2, 1))
        ],
    ),
    "topic_partition_load": make_case(
        [(0, 4, 12, 2, "A", 0.5)],
        topic_messages=[
            make_message(n, b"abc") | {"msg_key": key}
            for n, key in enumerate((b"A", b"B", b"A", None))
        ],
    ),
    "message_field_drift": make_case(
        [
            ("temp", False, 1, 0, 1, NOW, NOW),
            ("temperature_c", True, 3, 1, 1, NOW, NOW),
        ],
        "field like 'temp%'",
        topic_messages=[
            make_message(n, sent(temperature_c=value))
            for n, value in enumerate((1, None, "2"))
        ]
        + [make_message(3, sent(temp=4))],
    ),
    "unmatched_selections": make_case(
        [(" a", 2, "A"), ("B", 1, None)],
        readings=[seen(0)],
        dashboard_views=[view(1, ["A", " a", " a"]), view(2, [" a", "B", None])],
    ),
    "alert_episodes": make_case(
        [
            ("A", at(0), at(2), 3, "warning", at(1), 80),
            ("A", at(3.25), at(3.25), 1, "advisory", at(3.25), None),
            ("A", at(3.75), at(3.75), 1, "severe", at(3.75), 101),
        ],
        readings=[
            seen(0, 0, 51),
            seen(1, 0, 71),
            seen(2, 0, 80),
            seen(3.25, 36),
            seen(3.5, 35),
            seen(3.75, 0, 101),
        ],
    ),
    "time_in_alert": make_case(
        [("A", YESTERDAY, 3600, 1800, 0, 0), ("A", TODAY, 0, 900, 0, 3600)],
        readings=[seen(-5), seen(-0.5, 36), seen(0.25, 41), seen(0.25, 46)],
    ),
    "alert_causes": make_case(
        [(TODAY, "warning", "heat", 2, 1, 1), (TODAY, "warning", "wind", 1, 0, 1)],
        readings=[seen(0, 41, 70), seen(1, 41, 71), seen(2, 35, 50)],
    ),
    "alert_notifications": make_case(
        [
            ("A", at(0), 0, "advisory", "first", 1),
            ("A", at(3), 2, "advisory", "reminder", 0),
            ("A", at(4), 3, "warning", "escalation", 1),
        ],
        readings=[
            seen(0, 36),
            seen(2.99, 36),
            seen(3, 36),
            seen(4, 41),
            seen(5, 0),
            seen(6, 36),
        ],
    ),
    "alert_threshold_trial": make_case(
        [
            ("cold", -5, 0, 0, 0, 0),
            ("heat", 25, 2, 1, 2, 2 / 3),
            ("heat", 27.5, 1, 1, 1, 1 / 3),
        ],
        "hazard in ('heat', 'cold') and threshold between -5 and 27.5",
        readings=[seen(0, 25), seen(0, 27.5), seen(-1, 28), seen(0, math.inf)],
    ),
    "storm_systems": make_case(
        [(0, at(0), at(1.9), 2, 2, 2, 51), (2, at(3), at(3), 1, 1, 1, None)],
        readings=[
            seen(0, 0, 51, latitude=0.0, longitude=179.0),
            seen(1.9, city="B", latitude=1.9, longitude=-179.5, precipitation_mm=5.1),
            seen(3, latitude=0.0, longitude=179.0, weather_code=95),
            seen(2, 50, 50, latitude=0.0, longitude=179.0),
        ],
    ),
    "daily_city_summary": make_case(
        [
            ("A", YESTERDAY, 1, 10, 10, 10, None, "Unknown", "normal", None),
            ("A", TODAY, 2, 20, 36, 28, 9, "Overcast", "advisory", 26),
        ],
        readings=[
            seen(-1, 10),
            seen(0, 99),
            seen(0, 20, weather_code=3),
            seen(1, 36, weather_code=0, wind_gusts_kmh=9),
        ],
    ),
    "country_rollup": make_case(
        [
            ("country_day", None, TODAY, 3, 2, 1, 25, 7),
            ("total", None, None, 3, 2, 1, 25, 7),
        ],
        "grain in ('total', 'country_day')",
        readings=[seen(0, 0, 7), seen(1, 20), seen(0, 40, city="B")],
    ),
    "daily_extreme_cities": make_case(
        [
            (TODAY, "hottest", rank, city, 60, at(1))
            for rank, city in enumerate("ABCDEFGHIJ", 1)
        ],
        "category != 'coldest'",
        readings=[
            seen(hours, 60, city=city) for city in "KJIHGFEDCBA" for hours in (2, 1)
        ]
        + [seen(0, 60.1, 401)],
    ),
    "pressure_tendency": make_case(
        [
            ("A", at(0), 1000.1, None, None, "unknown"),
            ("A", at(3), 999.1, at(0), -1, "falling"),
            ("A", at(4), 1001, at(0), 0.9, "steady"),
            ("A", at(4.01), 1100, None, None, "unknown"),
        ],
        readings=[
            seen(h, pressure_hpa=p)
            for h, p in ((0, 1000.1), (1, 499), (3, 999.1), (4, 1001), (4.01, 1100))
        ],
    ),
    "resample_temperature": make_case(
        [
            ("A", at(1), 1, 10_800),
            ("A", at(2), 3, 10_800),
            ("A", at(3), 5, 10_800),
            ("A", at(7), 60, 0),
        ],
        readings=[seen(0.5, 0), seen(3.5, 6), seen(5, 61), seen(7, 60)],
    ),
    "chart_downsample": make_case(
        [
            ("A", at(0), 1, at(0), 4, True, False, True, False),
            ("A", at(1), 9, at(0), 4, False, False, False, True),
            ("A", at(2.5), 1, at(0), 4, False, True, False, False),
            ("A", at(3), 5, at(3), 1, True, True, True, True),
        ],
        readings=[
            seen(0, 1),
            seen(1, 9),
            seen(2, 9),
            seen(2.5, 1),
            seen(2.9),
            seen(3, 5),
        ],
    ),
    "map_grid": make_case(
        [
            (size, -1, column, 1, 1, "advisory", 36, None)
            for size, column in ((1, 5), (5, 1), (20, 0))
        ],
        readings=[
            seen(1, 0, latitude=9.0, longitude=9.0),
            seen(0, 36, latitude=-0.1, longitude=5.0),
            seen(0, city="B"),
        ],
    ),
    "map_points": make_case(
        [(1, "A", 1, 2), (2, "A", 1, 2)],
        readings=[
            seen(1, latitude=9.0, longitude=9.0),
            seen(0, latitude=1.0, longitude=2.0),
        ],
        dashboard_views=[view(1, ["A", "A"]), view(2, []), view(3, ["a"])],
    ),
    "comparison_metrics": make_case(
        [(1, "A", "humidity_pct", None), (1, "A", "temperature_f", 50)],
        readings=[seen(0, 10)],
        dashboard_views=[view(1, None, fahrenheit=True)],
    ),
    "kpi_timeline": make_case(
        [
            (at(13), 0, None, None, 0, 0),
            (at(14), 1, 36, 8, 1, 1),
            (at(15), 1, None, 3, 0, 1),
        ],
        "as_of >= timestamp '2025-03-14 13:00:00Z'",
        readings=[seen(-10, 36, 8, received_at=at(14)), seen(14.5, None, 3)],
    ),
    "view_replay": make_case(
        [(2, "A", 1, at(0), 96.8, "advisory", 7200)],
        readings=[seen(1, 0), seen(0, 36, received_at=at(2)), seen(2.01, 0)],
        dashboard_views=[
            view(1, None, opened=0.9),
            view(2, ["A"], opened=2, fahrenheit=True),
        ],
    ),
    "history_range_from_midnight": make_case(
        [
            (1, at(9), at(0), 2, 3, 1, at(0)),
            (2, at(14), at(0), 0, 2, 1, at(0)),
            (3, at(9), at(0), 0, 0, 0, None),
        ],
        readings=[seen(-0.01), seen(0, 36), seen(9), seen(20, city="B")],
        dashboard_views=[view(1, []), view(2, ["A"], hours=1), view(3, [None])],
    ),
    "chart_series": make_case(
        [(1, 1, "A", at(12), 10, "°C", None, "km/h")],
        readings=[seen(12, observed_at=at(12) - MICROSECOND), seen(12, 10)],
        dashboard_views=[view(1, [], hours=3), view(2, ["A"], hours=2)],
    ),
    "append_alerts": make_case(
        [
            (
                1,
                2,
                "A",
                at(-25),
                "advisory",
                "A: ADVISORY - Unknown | High winds (51.0 km/h)",
            ),
            (
                2,
                0,
                "A",
                at(-24),
                "warning",
                "A: WARNING - Unknown | Extreme cold (-21.0°C)",
            ),
        ],
        readings=[seen(-24, -21), seen(-30, -10), seen(-25, 0, 51)],
    ),
    "compact_history": make_case(
        [(1, "A", None, None, None, at(0), 2, *[None] * 7, 2, at(0), True)],
        readings=[seen(0, 1), seen(0, 2, received_at=at(5)), seen(0, city=None)],
    ),
    "stream_country_kpis": make_case(
        [("XA", 2, 1, 0, 18, 5), (None, 1, 1, 1, 46, None)],
        readings=[
            seen(9, 0, 200, country="XB"),
            seen(0, 46, city="C"),
            seen(0, 36, city="B", country="XA"),
            seen(0, 0, 5, country="XA"),
        ],
    ),
    "stream_hourly_city_stats": make_case(
        [
            ("A", at(0), 2, 1, 1, 0, 18, 36, 4),
            ("A", at(1), 1, 0, 0, None, None, None, None),
        ],
        readings=[
            seen(0, 0, 4, received_at=at(1) + 10 * MINUTE),
            seen(1),
            seen(0.9, 36, received_at=at(1.2)),
        ],
    ),
    "stream_sliding_alert_counts": make_case(
        [
            (at(start), at(start + 6), "advisory", 2, 1, at(0.9))
            for start in range(-5, 1)
        ],
        readings=[seen(0, 36), seen(0.5, 35), seen(0.9, 36)],
    ),
    "stream_view_alerts": make_case(
        [(1, "advisory", 2, 2, "B"), (2, "advisory", 1, 1, "A")],
        readings=[
            seen(0.9, 36),
            seen(1, 36),
            seen(-4, 36, city="B", received_at=at(2)),
            seen(-4.1, 36, received_at=at(2)),
        ],
        dashboard_views=[
            view(1, None, opened=1),
            view(2, ["A"], opened=1),
            view(3, None, opened=2.1),
        ],
    ),
    "poll_health": make_case(
        [(1, 4, 3, 6, 2, at(1)), (2, 0, 0, 0, 0, None)],
        locations=[place(1, 0, "A"), place(1, 1, "B"), place(2, 0, "A")],
        poll_responses=[
            make_response(n, [{}] * size, at=at(n))
            for n, size in ((0, 1), (1, 2), (2, 0), (3, 1), (3, 1))
        ],
    ),
    "topic_lost_offsets": make_case(
        [(0, 7, 8, 2, at(6), at(9))],
        topic_messages=[make_message(n, None, at=at(n)) for n in (5, 9, 6)]
        + [make_message(7, None, partition=1)],
    ),
    "feed_gaps": make_case(
        [("A", at(11), at(12.5), 5400, False), ("A", at(12.5), NOW, 9000, True)],
        readings=[seen(10), seen(11), seen(12.5), seen(16), seen(14, city="B")],
    ),
    "city_freshness": make_case(
        [
            ("A", at(14), at(14), "fresh", 1, 0, 0),
            ("B", at(13), at(14), "overwritten", 2, 1, 1),
            ("C", None, None, "silent", 0, 0, 0),
        ],
        locations=[place(1, pos, city) for pos, city in enumerate("ABC")],
        readings=[
            seen(14, received_at=at(14) + 10 * MINUTE),
            seen(14, city="B"),
            seen(13, city="B", received_at=NOW),
        ],
    ),
    "location_conflicts": make_case(
        [("b", 1, 2, 2, "B"), ("é", 2, 1, 1, " É")],
        locations=[
            place(1, pos, city) for pos, city in enumerate(("A", "B", "é", " É"))
        ]
        + [place(2, 0, "A", -0.0), place(2, 1, "B", 1.0)],
    ),
    "metric_quality": make_case(
        [(TODAY, "temperature_c", 1, 2, 1, 2, -90, 60)],
        "metric = 'temperature_c'",
        readings=[
            seen(0, value) for value in (None, math.nan, -math.inf, -90, 60, 60.01)
        ],
    ),
    "stuck_readings": make_case(
        [("A", at(0), at(1), 4, 5, 1000)],
        readings=[
            seen(hours, 5, 3, city, humidity_pct=50, pressure_hpa=1000)
            for city, times in {
                "A": (0, 0.2, 0.4, 1),
                "B": (0, 0.2, 0.4, 0.99),
                "C": (0, 1, 2, 2),
            }.items()
            for hours in times
        ],
    ),
    "temperature_spikes": make_case(
        [("A", at(2), 2, 36.2, 28.1, "advisory", "normal")],
        readings=[
            seen(hours, peak if hours == 2 else 28.1, city=city)
            for city, peak in {"A": 36.2, "B": 36.1}.items()
            for hours in (0, 1, 2, 4)
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_case(name, data_dir):
        tables, predicate, _ = CASES[name]
        return collect_records(
            QUERIES[name](spark, write_feed(data_dir, **tables)).filter(predicate)
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    actual = [tuple(row.values()) for row in results[name].result()]
    expected = CASES[name][-1]

    def round_floats(row):
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    assert set(map(round_floats, actual)) == set(map(round_floats, expected))
    assert len(actual) == len(expected)
