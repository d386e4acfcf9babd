"""Model training and inference on the archived readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import anomalies, climate, forecast, imputation
from skyledger.plans.moments import TRAIN_BEFORE
from skyledger.sources import inputs


def forecast_temperature(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Forecast each city's hourly temperature three hours ahead, alongside the actual value."""
    return forecast.forecast_temperature(inputs.readings(spark, data_dir), train_before)


def predict_alert_onset(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the risk of an alert in the next hour for cities with none in the current hour."""
    return forecast.alert_onset_risk(inputs.readings(spark, data_dir), train_before)


def impute_apparent_temperature(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Impute missing apparent temperature values."""
    return imputation.impute_apparent_temperature(
        inputs.readings(spark, data_dir), train_before
    )


def infer_condition_group(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Infer the condition group from the metrics for readings without a valid weather code."""
    return imputation.infer_condition_group(
        inputs.readings(spark, data_dir), train_before
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into five clusters with similar weather."""
    return climate.climate_clusters(inputs.readings(spark, data_dir))


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's daily temperature cycle: baseline, amplitude and peak hour."""
    return climate.fit_daily_cycles(inputs.readings(spark, data_dir))


def unusual_reading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's multivariate anomaly score for its city and most anomalous metric."""
    return anomalies.score_anomalies(inputs.readings(spark, data_dir))
