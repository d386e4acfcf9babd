"""Detect readings that are anomalous for their city, even if they cross no fixed threshold."""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.alerts import level_name
from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.numbers import is_plausible
from skyledger.operators.readings import classify_readings
from skyledger.operators.skew import spread_join
from skyledger.schemas import DOUBLE, schema

# The modelled metrics and the minimum standard deviation assumed for each, even in a city where it has
# never varied. This keeps small changes in a steady or stuck feed from getting extreme scores.
NOISE_FLOORS = {
    "temperature_c": 0.5,
    "apparent_temperature_c": 0.5,
    "humidity_pct": 2.0,
    "wind_speed_kmh": 1.0,
    "wind_gusts_kmh": 2.0,
    "pressure_hpa": 0.5,
}
MIN_READINGS = 24
# With six normally distributed metrics, about 1 in 3,000 readings exceeds this distance.
ANOMALY_THRESHOLD = 5.0

_METRICS = list(NOISE_FLOORS)
_NUM_METRICS = len(_METRICS)
_METRIC_PAIRS = list(combinations_with_replacement(range(_NUM_METRICS), 2))


def _precision_column_name(i: int, j: int) -> str:
    """Return the column name for entry (i, j) of the symmetric precision matrix."""
    return f"precision_{min(i, j)}_{max(i, j)}"


def _precision_matrix(covariances_col: str, mask_col: str) -> Column:
    """Return the inverse covariance entries, treating metrics absent from the bitmask as uncorrelated."""
    names = [_precision_column_name(*pair) for pair in _METRIC_PAIRS]

    @F.pandas_udf(schema(**dict.fromkeys(names, DOUBLE)))
    def invert(upper_triangles: pd.Series, masks: pd.Series) -> pd.DataFrame:
        row_idx, col_idx = np.array(_METRIC_PAIRS).T
        matrix = np.empty((len(upper_triangles), _NUM_METRICS, _NUM_METRICS))
        matrix[:, row_idx, col_idx] = matrix[:, col_idx, row_idx] = np.stack(
            upper_triangles
        )
        is_present = masks.to_numpy()[:, None] >> np.arange(_NUM_METRICS) & 1
        matrix *= is_present[:, :, None] & is_present[:, None, :]
        matrix += np.diag(np.square(list(NOISE_FLOORS.values())))
        return pd.DataFrame(np.linalg.inv(matrix)[:, row_idx, col_idx], columns=names)

    return invert(covariances_col, mask_col)


def _fit_city_models(df: DataFrame) -> DataFrame:
    """Compute the means and precision matrix for each observed pair of city and `present` bitmask.

    Only readings whose metrics are all plausible are used; `size` is their count per city.
    """
    masked_df = df.withColumn(
        "is_sound", reduce(and_, map(is_plausible, _METRICS))
    ).withColumns(
        {metric: F.when(F.col("is_sound"), F.col(metric)) for metric in _METRICS}
    )
    covariances = [
        F.zeroifnull(F.covar_pop(_METRICS[i], _METRICS[j])) for i, j in _METRIC_PAIRS
    ]
    city_stats = masked_df.groupBy("city").agg(
        *alias_columns(
            size=F.count_if("is_sound"),
            means=make_struct(
                **{
                    f"mean_{index}": F.avg(metric)
                    for index, metric in enumerate(_METRICS)
                }
            ),
            covariances=F.array(*covariances),
            patterns=F.bit_or(F.expr("shiftleft(1L, present)")),
        )
    )
    return (
        city_stats.withColumn(
            "present", F.explode(F.sequence(F.lit(0), F.lit(2**_NUM_METRICS - 1)))
        )
        .where(F.getbit("patterns", "present") == 1)
        .withColumn("precision", _precision_matrix("covariances", "present"))
        .select("city", "present", "size", "means.*", "precision.*")
        .fillna(0.0)
    )


def score_anomalies(readings: DataFrame) -> DataFrame:
    """Score each reading by its distance from the joint distribution of its city's metrics.

    The score is the Mahalanobis distance over the reading's non-null metrics. It accounts for
    correlation, so gusts below the wind speed score high even if each value is common on its own.
    `odd_metric` has the largest standardised residual; `expected_value` is its mean given the others.
    All are null if the reading has no metrics or its city has fewer than `MIN_READINGS` valid readings.
    """
    presence_mask = sum(
        F.col(metric).isNotNull().cast("int") * 2**bit
        for bit, metric in enumerate(_METRICS)
    )
    df = classify_readings(readings).withColumn("present", presence_mask)
    indices = range(_NUM_METRICS)
    deviations = {
        f"offset_{i}": F.zeroifnull(F.col(_METRICS[i]) - F.col(f"mean_{i}"))
        for i in indices
    }
    gradients = {
        f"pull_{i}": sum(
            F.col(_precision_column_name(i, j)) * F.col(f"offset_{j}") for j in indices
        )
        for i in indices
    }
    residuals = {
        f"misfit_{i}": F.abs(f"pull_{i}") * F.pow(_precision_column_name(i, i), -0.5)
        for i in indices
    }
    can_score = (F.col("size") >= MIN_READINGS) & (F.col("present") > 0)
    score = F.sqrt(
        F.abs(
            sum(
                F.col(gradient) * F.col(deviation)
                for gradient, deviation in zip(gradients, deviations)
            )
        )
    )
    outlier_index = (
        F.array_position(F.array(*residuals), F.greatest(*residuals)).cast("int") - 1
    )
    expected = [
        F.col(_METRICS[i]) - F.try_divide(f"pull_{i}", _precision_column_name(i, i))
        for i in indices
    ]

    def get_outlier_element(per_metric: Column) -> Column:
        return F.get(per_metric, "oddest")

    return (
        spread_join(df, _fit_city_models(df), ["city", "present"], "ingest_seq")
        .withColumns(deviations)
        .withColumns(gradients)
        .withColumns(residuals)
        .withColumns(
            {
                "score": F.when(can_score, score),
                "oddest": F.when(can_score, outlier_index),
            }
        )
        .select(
            "ingest_seq",
            "city",
            "observed_at",
            level_name("rank").alias("alert_level"),
            "score",
            *alias_columns(
                is_unusual=F.col("score") > ANOMALY_THRESHOLD,
                odd_metric=get_outlier_element(F.lit(_METRICS)),
                odd_value=get_outlier_element(F.array(*_METRICS)),
                expected_value=get_outlier_element(F.array(*expected)),
            ),
        )
    )
