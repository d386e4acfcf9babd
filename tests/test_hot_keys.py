"""Tests for hot-key code paths, forced on small datasets, and for important query plan properties."""

import math
import random
import re
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import MINUTE
from skyledger.operators import skew
from skyledger.operators.baselines import compute_wind_baselines
from skyledger.operators.notifications import throttle_alerts
from skyledger.operators.selection import join_log, join_totals, with_all_cities_group
from skyledger.operators.series import rolling_stats
from skyledger.operators.skew import spread_join
from skyledger.plans.alerting_sql import ALERT_NOTIFICATIONS
from skyledger.plans.catalog import QUERIES
from skyledger.plans.moments import NOW
from skyledger.plans.trends_sql import ROLLING_CITY_STATS
from skyledger.sources import inputs
from tests.compare import assert_same_table, run_sql
from tests.feeds import make_edge_case_feed, make_reading, readings, write_feed


def test_hot_key_notifications_via_pointer_doubling_match_reference_sql(
    spark, tmp_path
):
    data_dir = write_feed(tmp_path, **make_edge_case_feed(seed=2))
    result_df = throttle_alerts(inputs.readings(spark, data_dir), max_folded=40)
    assert_same_table(result_df.toArrow(), run_sql(ALERT_NOTIFICATIONS, data_dir))


def sigma_clip(values):
    remaining, iterations = values, 0
    while True:
        mean, stddev = fmean(remaining), pstdev(remaining)
        inliers = [
            value for value in remaining if abs(value - mean) <= 3 * stddev + 1e-6
        ]
        if len(inliers) == len(remaining):
            return [len(values), len(remaining), iterations, mean, stddev]
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("max_bins", [1_000_000, 20, 0])
def test_wind_baselines_match_python_sigma_clipping(spark, max_bins):
    rng = random.Random(4)
    speeds_by_city = {
        "": [7.0],
        "Gusty": [round(rng.lognormvariate(2, 0.8), 1) for _ in range(400)]
        + [999.9, -200.0],
        "Steady": [0.1] * 30 + [80.0],
    }
    rows = [
        make_reading(city, NOW - index * MINUTE, wind_speed_kmh=speed)
        for city, values in speeds_by_city.items()
        for index, speed in enumerate([*values, math.nan, None])
    ]
    superseded = [row | {"wind_speed_kmh": 55.0} for row in rows[::3]]
    ignored = [make_reading("Windless"), make_reading(None, wind_speed_kmh=1.0)]
    result_df = compute_wind_baselines(
        readings(spark, superseded + rows + ignored), max_bins=max_bins
    )
    actual = {city: stats for city, *stats in result_df.collect()}
    assert actual == {
        city: pytest.approx(sigma_clip(values), abs=1e-9)
        for city, values in speeds_by_city.items()
    }
    assert actual["Gusty"][2] > 3


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50).alias("key")
    left_df = spark.range(4000, numPartitions=1).select("id", join_key)
    right_df = (
        spark.range(6000, numPartitions=1)
        .filter("id < 60")
        .select(F.col("id").alias("other_id"), join_key)
    )
    joined_df = spread_join(left_df, right_df, ["key"], "id", rows_per_lane=20)
    assert_same_table(joined_df.toArrow(), left_df.join(right_df, "key").toArrow())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def get_shuffle_keys(df, capsys):
    """Execute the DataFrame and return each shuffle's partition keys. Reused exchanges count once."""
    df.collect()
    df.explain()
    final_plan = re.sub(
        r"#\d+L?", "", capsys.readouterr().out.partition("== Initial Plan ==")[0]
    )
    return sorted(re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", final_plan))


def test_rolling_stats_shuffle_unskewed_cities_once_after_deduplication(
    spark, tmp_path, capsys
):
    rows = [
        make_reading(f"City {seq % 5}", NOW - seq * 7 * MINUTE, ingest_seq=seq)
        for seq in range(100)
    ]
    result_df = rolling_stats(
        inputs.readings(spark, write_feed(tmp_path, readings=rows))
    )
    assert get_shuffle_keys(result_df, capsys) == ["city", "city, observed_at"]


@pytest.mark.parametrize("busy_cities", [0, 3, 100])
def test_rolling_stats_handle_edge_cases_and_duplicates_for_any_hot_key_limit(
    spark, tmp_path, monkeypatch, capsys, busy_cities
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 0)
    monkeypatch.setattr(skew, "BUSY_KEYS", busy_cities)
    data_dir = write_feed(tmp_path, **make_edge_case_feed(seed=3))
    readings_df = inputs.readings(spark, data_dir)
    result_df = rolling_stats(
        readings_df.union(readings_df.filter("ingest_seq % 7 = 0"))
    )
    assert ("city, _block" in get_shuffle_keys(result_df, capsys)) == (busy_cities > 0)
    assert_same_table(result_df.toArrow(), run_sql(ROLLING_CITY_STATS, data_dir))


def test_find_hot_keys_scales_threshold_with_task_size_and_limits_results(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 5)
    monkeypatch.setattr(skew, "BUSY_KEYS", 3)
    key = F.when(F.col("id") < 200, -1).when(F.col("id") < 800, F.col("id") % 60)
    df = spark.range(1000).select(key.alias("key"))
    assert skew.find_hot_keys(df, "key", tasks=2) == [-1]
    assert skew.find_hot_keys(df, "key", tasks=200) == [-1, 0, 1]


def test_all_cities_views_join_only_the_grand_total(spark):
    views_df = spark.range(1000).selectExpr(
        "id as view_id", "cast(array() as array<string>) as cities"
    )
    totals_df = (
        with_all_cities_group(spark.range(500).selectExpr("string(id) as city"))
        .groupBy("city")
        .count()
    )
    assert [row["count"] for row in join_totals(views_df, totals_df).collect()] == [
        500
    ] * 1000


def test_join_log_excludes_rows_beyond_last_band_of_view(spark):
    views_df = spark.range(3).selectExpr("id as view_id", "array('Avel') as cities")
    log_df = spark.range(50).selectExpr("id", "'Avel' as city", "id % 5 as band")
    counts_df = (
        join_log(views_df, log_df, last_band=F.col("view_id"))
        .groupBy("view_id")
        .count()
    )
    assert sorted(counts_df.collect()) == [(0, 10), (1, 20), (2, 30)]


def get_query_plan(spark, data_root, name, capsys):
    QUERIES[name](spark, f"{data_root}/sf0.001").explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["enrich_readings", "encode_messages", "decode_messages"]
)
def test_row_level_transforms_use_no_shuffle_or_python_udf(
    spark, data_root, name, capsys
):
    assert not re.search(
        "Exchange|Python", get_query_plan(spark, data_root, name, capsys)
    )


@pytest.mark.parametrize(
    "name",
    [
        "kpi_cards",
        "current_table",
        "chart_series",
        "view_replay",
        "neighbour_temperature_check",
    ],
)
def test_all_joins_are_equi_joins(spark, data_root, name, capsys):
    assert not re.search(
        "Cartesian|NestedLoop", get_query_plan(spark, data_root, name, capsys)
    )


def test_time_filters_and_projections_are_pushed_down(spark, data_root, capsys):
    plan = get_query_plan(spark, data_root, "recent_alerts", capsys)
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(observed_at", plan)
    assert "pressure_hpa" not in plan
    assert "temperature_c" not in get_query_plan(spark, data_root, "map_points", capsys)
