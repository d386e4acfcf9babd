"""Aggregations and time series that extend beyond the 24-hour retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import baselines, series, sketches, summaries
from skyledger.sources import inputs
from skyledger.sources.scratch import materialize_parquet


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily temperature range, peak gust, most frequent condition and highest alert."""
    return summaries.daily_summary(inputs.readings(spark, data_dir))


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by country and day with subtotals, weighting all cities equally."""
    return summaries.country_rollup(inputs.readings(spark, data_dir))


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest and windiest cities for each day."""
    return summaries.daily_extremes(inputs.readings(spark, data_dir))


def rolling_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing three-hour mean temperature and maximum wind speed for each reading."""
    return series.rolling_stats(inputs.readings(spark, data_dir))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-hour pressure change for each reading, an early indicator of storms."""
    return series.pressure_tendency(inputs.readings(spark, data_dir))


def resample_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to a common hourly grid, interpolating short gaps."""
    return series.resample_temperature(inputs.readings(spark, data_dir))


def clipped_wind_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city wind baselines for local thresholds, excluding storm and sensor-fault outliers."""
    return baselines.compute_wind_baselines(inputs.readings(spark, data_dir))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate metric percentiles per country for comparison with the alert thresholds."""
    return sketches.estimate_metric_percentiles(inputs.readings(spark, data_dir))


def approx_alerting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a sketch per day and alert level, then estimate distinct city counts from them."""
    daily_sketches_df = sketches.build_daily_city_sketches(
        inputs.readings(spark, data_dir)
    )
    return sketches.estimate_distinct_cities(
        materialize_parquet(daily_sketches_df, "sketches")
    )


def approx_noisy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cities in the alert log, with approximate counts."""
    return sketches.find_noisy_cities(inputs.readings(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per city and day."""
    return series.degree_days(inputs.readings(spark, data_dir))
