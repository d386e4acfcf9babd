"""Test components, neighbours, clusters and storm tracks using brute force and synthetic storms."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.functions.geo import position
from skyledger.functions.times import HOUR
from skyledger.operators.components import connected_components
from skyledger.operators.proximity import (
    nearest_neighbours,
    join_within_distance,
    with_cluster,
)
from skyledger.operators.storms import track_storms
from skyledger.plans.moments import NOW
from skyledger.plans.shared_sql import READINGS
from skyledger.sources import inputs
from tests.compare import run_sql
from tests.feeds import make_reading, readings, collect_records


def metres(a, b):
    lat_a = math.radians(a["latitude"])
    lat_b = math.radians(b["latitude"])
    delta_lon = math.radians(b["longitude"] - a["longitude"])
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))


def merged(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {frozenset(members) for members in components.values()}


def collect_groups(df, member_col, group_col):
    groups = defaultdict(set)
    for row in collect_records(df):
        groups[row[group_col]].add(row[member_col])
    return {frozenset(members) for members in groups.values()}


def make_city_clusters(*cluster_specs):
    """Generate synthetic cities for each (latitude, longitude, spread in degrees, count) tuple."""
    rng = random.Random(6)
    return [
        {
            "city": f"{rng.random():.12f}",
            "latitude": latitude + rng.uniform(-spread, spread),
            "longitude": (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        }
        for latitude, longitude, spread, count in cluster_specs
        for _ in range(count)
    ]


def test_connected_components_merges_long_chains_and_hubs_across_chunks(spark):
    rng = random.Random(7)
    random_ids = [rng.randint(-(2**63), 2**63 - 1) for _ in range(400)]
    edges = [
        *pairwise(range(400)),
        *pairwise(random_ids),
        (5000, 5000),
        (6000, 6001),
        (6001, 6000),
    ]
    edges += [(2000, spoke) for spoke in range(1000, 1200)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    edges_df = session.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    actual = collect_groups(
        connected_components(edges_df, batches_per_chunk=1), "node", "component"
    )
    assert actual == merged({node for edge in edges for node in edge}, edges)


def test_nearest_neighbours_match_brute_force_search(spark):
    cities = make_city_clusters(
        (10, 180, 1.5, 120),
        (10, 179.9, 0.01, 150),
        (10, 179.9, 0.00001, 30),
        (10.2, 180, 0, 40),
        (10.3, 179.8, 0.000005, 200),
        (10.4, 179.7, 1e-11, 40),
        (89.5, 0, 0.5, 30),
        (0, 0, 30, 30),
    )
    # A dense cluster about a metre wide, named in latitude order so that the cities
    # that sort first by name are just out of range.
    dense_cluster = sorted(
        make_city_clusters((40, 20, 0.000005, 700)), key=lambda city: city["latitude"]
    )
    cities += [
        city | {"city": f"crowd {index:03}"} for index, city in enumerate(dense_cluster)
    ]
    expected = set()
    for city in cities:
        neighbours = sorted(
            (round(metres(city, c)), c["city"]) for c in cities if c is not city
        )
        expected |= {
            (city["city"], *neighbour)
            for neighbour in neighbours[:3]
            if neighbour[0] <= 50_000
        }
    result_df = nearest_neighbours(
        spark.createDataFrame(pa.Table.from_pylist(cities)), 3, 50_000
    )
    assert sorted(
        result_df.select("city", "metres", "neighbour.city").collect()
    ) == sorted(expected)


@pytest.mark.parametrize("sparse_sites", [16, 0])
def test_clusters_match_brute_force_search(spark, sparse_sites):
    # Gaps between dense clusters grow from just under the link distance to just over it,
    # so connectivity depends on only a few pairs.
    cluster_specs = [
        (20, 178 + (0.56 + 0.002 * index) * index, 0.05, 50) for index in range(8)
    ]
    cities = make_city_clusters(*cluster_specs, (-40, 180, 3, 100), (20, 178, 0, 30))
    edges = [
        (a["city"], b["city"])
        for a, b in combinations(cities, 2)
        if metres(a, b) <= 50_000
    ]
    expected = merged([city["city"] for city in cities], edges)
    assert 1 < sum(len(members) >= 50 for members in expected) < len(cluster_specs)
    result_df = with_cluster(
        spark.createDataFrame(pa.Table.from_pylist(cities)), 50_000, sparse_sites
    )
    assert collect_groups(result_df, "city", "cluster") == expected


def make_storm_scenario(spark, stormy_by_hour):
    """Return storm tracks given the indexes of the stormy cities in each hour.

    Cities are one degree apart on the equator, starting at 170.5° east.
    """
    rows = [
        make_reading(
            f"{index:02}",
            NOW + hour * HOUR,
            latitude=0.0,
            longitude=(index + 350.5) % 360 - 180,
            wind_speed_kmh=80 if index in stormy_indexes else 5,
        )
        for hour, stormy_indexes in enumerate(stormy_by_hour)
        for index in range(20)
    ]
    edge_cases = [
        {},
        make_reading(wind_speed_kmh=90, latitude=math.nan, longitude=1.0),
        *rows[:20],
    ]
    return collect_records(
        track_storms(readings(spark, rows + edge_cases)).tracks(), "storm_id"
    )


def test_storm_is_tracked_across_antimeridian(spark):
    storms = make_storm_scenario(spark, [{7, 8}, {8, 9}, {9, 10}, {10, 11}])
    assert [storm["event"] for storm in storms] == ["formed"] + ["continued"] * 3
    assert {storm["track_id"] for storm in storms} == {storms[0]["storm_id"]}
    assert (storms[0]["heading_deg"], storms[0]["speed_kmh"]) == (None, None)
    for storm in storms[1:]:
        assert (storm["heading_deg"], storm["speed_kmh"]) == pytest.approx(
            (90, 111.19), abs=0.01
        )
    assert [storm["next_city"] for storm in storms] == [None, "10", "11", "12"]


def test_lists_every_city_in_storm_path(spark):
    cities_in_path = [
        make_reading(f"{index:02}", latitude=0.01 * index, longitude=0.5)
        for index in range(20)
    ]
    stormy_city = make_reading("Stormy", latitude=0.1, longitude=0.4, wind_speed_kmh=80)
    rows = collect_records(
        track_storms(readings(spark, [stormy_city, *cities_in_path])).tracks(),
        "next_city",
    )
    assert [(row["storm_id"], row["next_city"]) for row in rows] == [
        (0, city["city"]) for city in cities_in_path
    ]


def test_distance_join_splits_dense_grid_cell_across_partitions(spark):
    latitude = F.when(F.col("id") % 3 == 0, 0.3 + F.col("id") * 1e-7).otherwise(
        20 + F.col("id") * 1e-4
    )
    cities_df = spark.range(150_000).select(
        F.col("id").alias("city"), position(latitude, F.lit(0.3)).alias("position")
    )
    probe_df = spark.range(1).select(position(F.lit(0.3), F.lit(0.3)).alias("position"))
    counts_df = (
        join_within_distance(probe_df, cities_df, 60_000)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_stationary_storm_has_no_heading(spark):
    _, second_hour = make_storm_scenario(spark, [{3}, {3}])
    assert (second_hour["heading_deg"], second_hour["speed_kmh"]) == (
        None,
        pytest.approx(0, abs=1e-6),
    )


def test_splits_and_merges_are_recorded(spark):
    parent, large, small, rejoined = make_storm_scenario(
        spark, [range(8), {0, 1, 2, 3, 7}, range(8)]
    )
    assert (
        parent["track_id"]
        == large["track_id"]
        == rejoined["track_id"]
        != small["track_id"]
    )
    assert [storm["event"] for storm in (large, small, rejoined)] == [
        "continued",
        "split",
        "merged",
    ]
    assert (small["split_from"], small["merges_into"]) == (
        parent["storm_id"],
        rejoined["storm_id"],
    )


def test_storm_warning_precision_far_exceeds_base_rate(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    after_calm_hours_sql = f"""
        WITH {READINGS}
        SELECT city, date_trunc('hour', observed_at) AS hour, count(*) FILTER (
            wind_speed_kmh > 50 OR precipitation_mm > 5 OR weather_code IN (95, 96, 99)) > 0 AS hit
        FROM usable GROUP BY 1, 2 QUALIFY NOT lag(hit) OVER (PARTITION BY city ORDER BY hour)"""
    was_hit = {
        (r["city"], r["hour"]): r["hit"]
        for r in run_sql(after_calm_hours_sql, data_dir).to_pylist()
    }
    warnings = collect_records(track_storms(inputs.readings(spark, data_dir)).warnings)
    warned_keys = {
        (row["city"], row["expected_hour"]) for row in warnings
    } & was_hit.keys()
    assert sum(was_hit[key] for key in warned_keys) / len(warned_keys) > 4 * sum(
        was_hit.values()
    ) / len(was_hit)
