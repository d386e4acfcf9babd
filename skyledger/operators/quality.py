"""Data quality checks: metric profiling, stuck feeds, temperature spikes and sensor bias."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.alerts import alert_rank, level_name
from skyledger.functions.columns import (
    alias_columns,
    make_struct,
    with_column_computed_once,
)
from skyledger.functions.numbers import round_float_error, finite, is_plausible
from skyledger.functions.times import HOUR, micros, micros_between, utc_day
from skyledger.operators.ordered import aggregate_runs, time_block, with_offset_rows
from skyledger.operators.proximity import nearest_neighbours
from skyledger.operators.readings import (
    classify_readings,
    last_arrival_aggs,
    deduplicate_readings,
)
from skyledger.rules import WEATHER_CODES
from skyledger.schemas import METRICS
from skyledger.sources.scratch import checkpoint

# These metrics never all stay constant in real weather.
STUCK_CHECK_METRICS = [
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
    "pressure_hpa",
]


def profile_metrics(readings: DataFrame) -> DataFrame:
    """Count the null, non-finite, invalid and valid values per arrival day and metric."""

    def build_profile(metric: str) -> Column:
        value = F.col(metric).cast("double")
        is_code = metric == "weather_code"
        is_valid = (
            F.col(metric).isin(list(WEATHER_CODES)) if is_code else is_plausible(metric)
        )
        valid_value = F.when(is_valid, value)
        return make_struct(
            metric=F.lit(metric),
            null_count=F.count("*") - F.count(value),
            non_finite_count=F.count(value) - F.count(finite(value)),
            invalid_count=F.count(finite(value)) - F.count(valid_value),
            valid_count=F.count(valid_value),
            min_valid=F.min(valid_value),
            max_valid=F.max(valid_value),
        )

    return (
        readings.groupBy(utc_day("received_at").alias("received_day"))
        .agg(F.array(*map(build_profile, METRICS)).alias("profiles"))
        .select("received_day", F.inline_outer("profiles"))
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 4, min_duration: timedelta = HOUR
) -> DataFrame:
    """Find runs of consecutive readings in which a city's `STUCK_CHECK_METRICS` are all unchanged."""
    series_df = (
        deduplicate_readings(readings)
        .select("city", "observed_at", *STUCK_CHECK_METRICS)
        .dropna()
    )
    return (
        aggregate_runs(series_df, ["city"], "observed_at", STUCK_CHECK_METRICS)
        .withColumnRenamed("row_count", "reading_count")
        .filter(F.col("reading_count") >= min_readings)
        .filter(micros_between("started_at", "ended_at") >= micros(min_duration))
        .select(
            "city",
            "started_at",
            "ended_at",
            "reading_count",
            "temperature_c",
            "pressure_hpa",
        )
    )


def temperature_spikes(
    readings: DataFrame, threshold_c: int = 8, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Find readings more than `threshold_c` from the median of the previous two and next two readings.

    At least three of those must be within `max_gap` of the reading. `repaired_level` is the alert level
    recomputed with the median, so if it differs from `alert_level`, the spike changed the alert.
    """
    offsets = {"before_2": -2, "before_1": -1, "after_1": 1, "after_2": 2}
    actual_temp = F.col("temperature_c")
    series_df = with_offset_rows(
        deduplicate_readings(readings).filter(actual_temp.isNotNull()),
        ["city"],
        "observed_at",
        time_block(),
        ["observed_at", "temperature_c"],
        offsets,
    )

    def get_nearby_temp(offset_col: str) -> Column:
        is_within_gap = F.abs(
            micros_between("observed_at", f"{offset_col}.observed_at")
        ) <= micros(max_gap)
        return F.when(is_within_gap, F.col(f"{offset_col}.temperature_c"))

    # Sorted in descending order, with nulls last.
    nearby_temps = F.col("around")
    median = F.when(nearby_temps[3].isNull(), nearby_temps[1]).otherwise(
        round_float_error((nearby_temps[1] + nearby_temps[2]) / 2)
    )
    spikes_df = (
        with_column_computed_once(
            series_df,
            "around",
            F.sort_array(F.array(*map(get_nearby_temp, offsets)), asc=False),
        )
        .withColumn("expected_c", median)
        .filter(
            nearby_temps[2].isNotNull()
            & (
                F.abs(round_float_error(actual_temp - F.col("expected_c")))
                > threshold_c
            )
        )
    )
    repaired_df = spikes_df.withColumns(
        {"actual_c": actual_temp, "temperature_c": F.col("expected_c")}
    )
    return repaired_df.withColumn("repaired_level", level_name(alert_rank())).select(
        "city",
        "observed_at",
        "ingest_seq",
        F.col("actual_c").alias("temperature_c"),
        "expected_c",
        level_name("rank").alias("alert_level"),
        "repaired_level",
    )


def compare_neighbour_temperatures(
    readings: DataFrame, k: int = 3, radius_metres: int = 50_000
) -> DataFrame:
    """Return each city's mean temperature and the median of its `k` nearest neighbours' means."""
    cities_df = checkpoint(
        classify_readings(readings)
        .filter(is_plausible("temperature_c"))
        .dropna(subset=["latitude", "longitude"])
        .groupBy("city")
        .agg(
            *last_arrival_aggs("latitude", "longitude"),
            F.avg("temperature_c").alias("avg_temp_c"),
        )
    )
    nearest = F.min(F.struct("metres", "neighbour.city"))
    neighbour_stats_df = (
        nearest_neighbours(cities_df, k, radius_metres)
        .groupBy("city")
        .agg(
            *alias_columns(
                neighbour_count=F.count("*").cast("int"),
                nearest_city=nearest["city"],
                nearest_metres=nearest["metres"],
                neighbour_temp_c=F.median("neighbour.avg_temp_c"),
            )
        )
    )
    means_df = cities_df.select("city", "avg_temp_c")
    return means_df.join(neighbour_stats_df, "city", "left").fillna(
        0, ["neighbour_count"]
    )
