"""Per-city time series operators: rolling statistics, tendencies, resampling and downsampling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.numbers import round_float_error, is_plausible
from skyledger.functions.times import (
    DAY,
    HOUR,
    floor_time,
    micros,
    micros_between,
    seconds_between,
    add_interval,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from skyledger.operators.ordered import (
    max_by_aggregate,
    with_running_aggregates,
    compute_rolling_aggregates,
)
from skyledger.operators.readings import deduplicate_readings
from skyledger.operators.skew import find_hot_keys

THREE_HOURS = 3 * HOUR
TENDENCY_THRESHOLD_HPA = 1
# The outdoor temperature at which a building needs neither heating nor cooling.
DEGREE_DAY_BASE_C = 18.0


def rolling_stats(readings: DataFrame, lookback: timedelta = THREE_HOURS) -> DataFrame:
    """Compute the city's mean temperature and maximum wind speed over the `lookback` up to each reading.

    Rows are counted per city first to detect skew. A regular city goes to a single partition, where
    its window frames need no further shuffle. Only hot cities are partitioned by hour.
    """
    # Partitioning by city is less balanced than partitioning by hour, so use twice as many partitions.
    num_partitions = 2 * int(
        readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot_key = F.col("city").isin(find_hot_keys(readings, "city", num_partitions))
    regular_readings = deduplicate_readings(readings.filter(~is_hot_key)).repartition(
        num_partitions, "city"
    )
    skewed_readings = deduplicate_readings(readings.filter(is_hot_key))
    return _trailing_stats(regular_readings, lookback).unionByName(
        _trailing_stats(skewed_readings, lookback)
    )


def _trailing_stats(deduplicated_readings: DataFrame, lookback: timedelta) -> DataFrame:
    series = deduplicated_readings.select(
        "city",
        "observed_at",
        *alias_columns(
            window_readings=F.lit(1),
            total="temperature_c",
            measured=F.col("temperature_c").isNotNull().cast("int"),
            max_wind_kmh="wind_speed_kmh",
        ),
    )
    aggs = {
        "window_readings": F.sum,
        "total": F.sum,
        "measured": F.sum,
        "max_wind_kmh": F.max,
    }
    return compute_rolling_aggregates(
        series, ["city"], "observed_at", lookback, aggs
    ).select(
        "city",
        "observed_at",
        "window_readings",
        F.try_divide("total", "measured").alias("avg_temp_c"),
        "max_wind_kmh",
    )


def pressure_tendency(
    readings: DataFrame, lag: timedelta = THREE_HOURS, tolerance: timedelta = HOUR
) -> DataFrame:
    """Compute each reading's pressure change since the latest one `lag` to `lag + tolerance` earlier."""
    observed_at = F.col("observed_at")
    pressure = F.col("pressure_hpa")
    null = F.lit(None)
    # As-of lookup: emit each reading as a probe at its own time, and as a match candidate `lag` later.
    events = F.array(
        make_struct(
            observed_at=observed_at,
            pressure_hpa=pressure,
            earlier_at=null,
            earlier_hpa=null,
        ),
        make_struct(
            observed_at=add_interval(observed_at, lag),
            pressure_hpa=null,
            earlier_at=observed_at,
            earlier_hpa=pressure,
        ),
    )
    timeline = (
        deduplicate_readings(readings)
        .filter(is_plausible("pressure_hpa"))
        .select("city", F.inline(events))
    )
    latest_aggs = {"earlier_at": F.max, "earlier_hpa": max_by_aggregate("earlier_at")}
    is_within_tolerance = micros_between("earlier_at", observed_at) <= micros(
        lag + tolerance
    )
    change = F.col("change_hpa")
    tendency = (
        F.when(change.isNull(), "unknown")
        .when(change <= -TENDENCY_THRESHOLD_HPA, "falling")
        .when(change >= TENDENCY_THRESHOLD_HPA, "rising")
        .otherwise("steady")
    )
    return (
        with_running_aggregates(timeline, ["city"], "observed_at", latest_aggs)
        .filter(pressure.isNotNull())
        .select(
            "city",
            "observed_at",
            "pressure_hpa",
            F.when(is_within_tolerance, F.col("earlier_at")).alias("earlier_at"),
            F.when(
                is_within_tolerance, round_float_error(pressure - F.col("earlier_hpa"))
            ).alias("change_hpa"),
        )
        .withColumn("tendency", tendency)
    )


def _endpoint_aggs() -> dict[str, Column]:
    """Build aggregates for a group's first and last points, each a struct of timestamp `at` and `value`."""
    time_col = "observed_at"
    value_col = "temperature_c"
    return {
        "first": make_struct(at=F.min(time_col), value=F.min_by(value_col, time_col)),
        "last": make_struct(at=F.max(time_col), value=F.max_by(value_col, time_col)),
    }


def resample_temperature(
    readings: DataFrame, interval: timedelta = HOUR, max_gap: timedelta = THREE_HOURS
) -> DataFrame:
    """Resample temperatures to a regular grid, interpolating linearly across gaps of up to `max_gap`.

    A grid point always lies between the last reading of one time bucket and the first of a later one,
    so each bucket is reduced to those two readings before sorting.
    """
    buckets = (
        deduplicate_readings(readings)
        .filter(is_plausible("temperature_c"))
        .groupBy("city", time_bucket_index("observed_at", interval).alias("step"))
        .agg(*alias_columns(**_endpoint_aggs()))
        .withColumn(
            "before", F.lag("last").over(Window.partitionBy("city").orderBy("step"))
        )
    )
    gap_micros = micros_between("before.at", "first.at")
    grid_indices = F.when(
        gap_micros <= micros(max_gap),
        F.sequence(time_bucket_index("before.at", interval) + 1, "step"),
    ).when(F.col("first.at") == time_bucket_start("step", interval), F.array("step"))

    prev_value = F.col("before.value")
    next_value = F.col("first.value")
    interpolated = prev_value + (next_value - prev_value) * (
        micros_between("before.at", "grid_at") / gap_micros
    )
    clamped = F.least(
        F.greatest(interpolated, F.least(prev_value, next_value)),
        F.greatest(prev_value, next_value),
    )
    is_exact = F.col("grid_at") == F.col("first.at")
    return (
        buckets.withColumn("point", F.explode(grid_indices))
        .withColumn("grid_at", time_bucket_start("point", interval))
        .select(
            "city",
            "grid_at",
            *alias_columns(
                temperature_c=F.when(is_exact, next_value).otherwise(clamped),
                gap_seconds=F.when(is_exact, 0.0).otherwise(
                    seconds_between("before.at", "first.at")
                ),
            ),
        )
    )


def downsample_temperature(
    readings: DataFrame, bucket_size: timedelta = THREE_HOURS
) -> DataFrame:
    """Keep the first, last, coldest and warmest reading per city and time bucket.

    A line through those four covers the same pixels as one through all points (Jugel et al., "M4:
    A Visualization-Oriented Time Series Data Aggregation", 2014).
    """
    value = F.col("temperature_c")
    point = make_struct(at="observed_at", value=value)
    m4_aggs = {
        **_endpoint_aggs(),
        "min": F.min_by(point, F.struct(value, "observed_at")),
        "max": F.min_by(point, F.struct(-value, "observed_at")),
    }
    return (
        deduplicate_readings(readings)
        .filter(value.isNotNull())
        .groupBy("city", floor_time("observed_at", bucket_size).alias("bucket_start"))
        .agg(*alias_columns(bucket_points=F.count("*"), **m4_aggs))
        .withColumn("kept", F.explode(F.array_distinct(F.array(*m4_aggs))))
        .select(
            "city",
            *alias_columns(observed_at="kept.at", temperature_c="kept.value"),
            "bucket_start",
            "bucket_points",
            *[
                (F.col("kept.at") == F.col(f"{name}.at")).alias(f"is_{name}")
                for name in m4_aggs
            ],
        )
    )


def degree_days(readings: DataFrame, base_c: float = DEGREE_DAY_BASE_C) -> DataFrame:
    """Compute heating and cooling degree days per city and UTC day from hourly resampled temperatures.

    Resampling gives every hour equal weight, regardless of how often the city was polled.
    """
    delta_c = F.col("temperature_c") - base_c

    def sum_degree_days(excess: Column) -> Column:
        return F.sum(F.greatest(excess, F.lit(0.0))) / (DAY / HOUR)

    return (
        resample_temperature(readings)
        .groupBy("city", utc_day("grid_at").alias("observed_day"))
        .agg(
            *alias_columns(
                hours_covered=F.count("*"),
                heating_degree_days=sum_degree_days(-delta_c),
                cooling_degree_days=sum_degree_days(delta_c),
            )
        )
    )
