"""Approximate aggregations using bounded-size sketches, for archives too large to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.alerts import level_name
from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.times import utc_day
from skyledger.operators.readings import filter_alerts, classify_readings

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
ALERT_METRICS = ("temperature_c", "wind_speed_kmh", "precipitation_mm")
# A KLL sketch of this size takes under 200 KB and has a rank error below 0.04 percent.
QUANTILE_SKETCH_SIZE = 8_192
# 2^15 HyperLogLog registers take 16 KB and have a standard error of 0.6 percent.
CITY_SKETCH_BITS = 15
# With this many counters, the error in a city's count is below 0.1 percent of all alerts.
MAX_TRACKED_CITIES = 4_000
_MERGE_BUCKETS = 256


def _with_merge_bucket(rows: DataFrame) -> DataFrame:
    """Add a bucket column, `lane`, for merging sketches in two stages so that no task merges them all."""
    return rows.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)


def estimate_metric_percentiles(
    readings: DataFrame, metrics: Sequence[str] = ALERT_METRICS
) -> DataFrame:
    """Return the exact value count and four approximate quantiles per country and metric."""
    summaries = [
        make_struct(
            metric=F.lit(metric),
            value_count=F.count(metric),
            sketch=F.kll_sketch_agg_double(metric, QUANTILE_SKETCH_SIZE),
        )
        for metric in metrics
    ]
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(QUANTILES.values()))
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        _with_merge_bucket(classify_readings(readings).select("country", *metrics))
        .groupBy("country", "lane")
        .agg(F.array(*summaries).alias("summaries"))
        .select("country", F.inline_outer("summaries"))
        .filter(F.col("value_count") > 0)
        .groupBy("country", "metric")
        .agg(*alias_columns(value_count=F.sum("value_count"), estimates=estimates))
        .select("country", "metric", "value_count", *quantile_cols)
    )


def build_daily_city_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a mergeable HyperLogLog sketch of `cities` per day and alert level."""
    # Hash the name first, because the sketch ignores empty strings.
    city_sketch = F.hll_sketch_agg(F.xxhash64("city"), CITY_SKETCH_BITS)
    return (
        classify_readings(readings)
        .groupBy(
            *alias_columns(
                observed_day=utc_day("observed_at"), alert_level=level_name("rank")
            )
        )
        .agg(*alias_columns(reading_count=F.count("*"), cities=city_sketch))
    )


def estimate_distinct_cities(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct city counts from the output of `build_daily_city_sketches`."""
    cumulative_window = Window.partitionBy("alert_level").orderBy("observed_day")
    return sketches.select(
        "observed_day",
        "alert_level",
        "reading_count",
        *alias_columns(
            day_cities=F.hll_sketch_estimate("cities"),
            cities_so_far=F.hll_sketch_estimate(
                F.hll_union_agg("cities").over(cumulative_window)
            ),
        ),
    )


def find_noisy_cities(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every city with at least `min_share` of all alerts, and none with under half that share.

    Builds frequent-item sketches in a single scan, so shuffle size does not grow with the number of cities.
    """
    top_k = int(2 / min_share)
    max_tracked = F.lit(max(MAX_TRACKED_CITIES, 20 * top_k))
    partial_sketches = (
        _with_merge_bucket(filter_alerts(readings).select("city"))
        .groupBy("lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("city"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("alerts"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("alerts").alias("total_alerts"),
    )
    top_cities = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        merged.select(F.inline(top_cities), "total_alerts")
        .filter(F.col("count") >= F.col("total_alerts") * (0.75 * min_share))
        .toDF("city", "estimated_alerts", "total_alerts")
    )
