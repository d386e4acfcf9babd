"""Tests for the approximate queries, compared with exact counts and ranks."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from skyledger.functions.times import DAY
from skyledger.operators.sketches import ALERT_METRICS, QUANTILES
from skyledger.plans import trends
from skyledger.plans.moments import NOW
from tests.feeds import make_reading, collect_records, write_feed


@pytest.fixture(scope="module")
def rows():
    """Readings whose city and value cardinality is too high for any sketch to stay exact."""
    rng = random.Random(8)
    frequent_cities = ["", "Busy"] * 40 + ["Loud"] * 4 + ["Quiet"]
    return [
        make_reading(
            (
                rng.choice(frequent_cities)
                if rng.random() < 0.3
                else f"city {rng.randrange(40_000)}"
            ),
            NOW - rng.choice([0, 1, 3]) * DAY,
            ingest_seq=seq,
            country=rng.choice(["XA", "XA", None]),
            temperature_c=rng.choice([rng.uniform(-9, 30)] * 8 + [math.nan, None]),
            wind_speed_kmh=rng.uniform(0, 70),
        )
        for seq in range(90_000)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, rows):
    invalid_rows = [
        make_reading(None, wind_speed_kmh=99.0),
        make_reading(observed_at=None, wind_speed_kmh=99.0),
    ]
    return write_feed(tmp_path_factory.mktemp("sketches"), readings=rows + invalid_rows)


def test_approx_percentiles_are_within_rank_error(spark, data_dir, rows):
    values = defaultdict(list)
    for row in rows:
        for metric in ALERT_METRICS:
            if row.get(metric) is not None and math.isfinite(row[metric]):
                values[row["country"], metric].append(row[metric])
    result = collect_records(trends.approx_metric_percentiles(spark, data_dir))
    assert len(result) == len(values)
    for row in result:
        sorted_values = sorted(values[row["country"], row["metric"]])
        assert row["value_count"] == len(sorted_values)
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(sorted_values, row[name]) + 1,
                bisect_right(sorted_values, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(sorted_values)) for rank in ranks)
                <= 0.001 * len(sorted_values) + 1
            )


def test_approx_distinct_city_counts_are_within_five_percent(spark, data_dir, rows):
    cities = defaultdict(list)
    for row in rows:
        level = "advisory" if row["wind_speed_kmh"] > 50 else "normal"
        cities[row["observed_at"].date(), level].append(row["city"])
    result = collect_records(trends.approx_alerting_cities(spark, data_dir))
    assert len(result) == len(cities)
    for row in result:
        day, level = row["observed_day"], row["alert_level"]
        cities_to_date = [
            names for key, names in cities.items() if key[0] <= day and key[1] == level
        ]
        assert row["reading_count"] == len(cities[day, level])
        assert row["day_cities"] == pytest.approx(
            len(set(cities[day, level])), rel=0.05
        )
        assert row["cities_so_far"] == pytest.approx(
            len(set().union(*cities_to_date)), rel=0.05
        )


def test_approx_noisy_cities_finds_all_heavy_hitters_within_error_bound(
    spark, data_dir, rows
):
    alert_counts = Counter(row["city"] for row in rows if row["wind_speed_kmh"] > 50)
    result = collect_records(trends.approx_noisy_cities(spark, data_dir), "city")
    assert (
        alert_counts["Quiet"] < 0.005 * alert_counts.total() < alert_counts["Loud"] / 2
    )
    assert [row["city"] for row in result] == ["", "Busy", "Loud"]
    for row in result:
        assert row["total_alerts"] == alert_counts.total()
        assert (
            abs(row["estimated_alerts"] - alert_counts[row["city"]])
            <= 0.0025 * alert_counts.total()
        )
