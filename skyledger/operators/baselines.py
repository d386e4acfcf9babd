"""Per-city wind speed baselines, computed by sigma clipping.

Each iteration computes the mean and standard deviation of the remaining values and removes the
outliers, until none are left. Readings are first aggregated into a histogram per city. A typical
histogram fits in one row and is clipped in a pandas UDF. High-cardinality cities stay distributed,
and each of their iterations costs a join and an aggregation.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.operators.readings import is_usable, deduplicate_readings
from skyledger.operators.skew import broadcast_if_small
from skyledger.schemas import DOUBLE, INT, LONG, schema
from skyledger.sources.scratch import checkpoint

MAX_BINS_IN_ROW = 200_000
# Prevents identical values from being clipped because of floating-point error in their deviation.
TOLERANCE = 1e-6
_BASELINE_SCHEMA = schema(
    value_count=LONG,
    kept_count=LONG,
    round_count=INT,
    mean_wind_kmh=DOUBLE,
    stddev_wind_kmh=DOUBLE,
)


def compute_wind_baselines(
    readings: DataFrame, num_stddevs: float = 3.0, max_bins: int = MAX_BINS_IN_ROW
) -> DataFrame:
    """Return each city's wind speed mean and standard deviation, excluding outliers (storms, faults)."""
    values = (
        deduplicate_readings(readings)
        .select("city", F.col("wind_speed_kmh").alias("value"))
        .dropna()
    )
    cardinalities = (
        readings.where(is_usable())
        .groupBy("city")
        .agg(F.approx_count_distinct("wind_speed_kmh", 0.2).alias("bins"))
    )
    skewed_cities = checkpoint(
        cardinalities.where(F.col("bins") > max_bins).select("city")
    )
    if skewed_cities.isEmpty():
        return _clip_histograms(values, num_stddevs)
    skewed_cities = broadcast_if_small(skewed_cities)
    return _clip_histograms(
        values.join(skewed_cities, "city", "left_anti"), num_stddevs
    ).unionByName(
        _clip_iteratively(values.join(skewed_cities, "city", "left_semi"), num_stddevs)
    )


def _clip_histograms(values: DataFrame, num_stddevs: float) -> DataFrame:
    @F.pandas_udf(_BASELINE_SCHEMA)
    def sigma_clip(bin_values: pd.Series, bin_counts: pd.Series) -> pd.DataFrame:
        """Sigma-clip all cities in an Arrow batch, vectorized over their concatenated histograms."""
        city_idx = np.repeat(np.arange(len(bin_values)), bin_values.map(len))
        value = np.concatenate(bin_values.values)
        weight = np.concatenate(bin_counts.values)
        initial_counts = np.bincount(city_idx, weight)
        iterations = np.zeros(len(bin_values), dtype="int32")
        while True:
            inlier_counts = np.bincount(city_idx, weight)
            mean = np.bincount(city_idx, weight * value) / inlier_counts
            residual = value - mean[city_idx]
            stddev = np.sqrt(
                np.bincount(city_idx, weight * residual**2) / inlier_counts
            )
            is_outlier = np.abs(residual) > num_stddevs * stddev[city_idx] + TOLERANCE
            if not is_outlier.any():
                columns = (
                    initial_counts.astype("int64"),
                    inlier_counts.astype("int64"),
                    iterations,
                    mean,
                    stddev,
                )
                return pd.DataFrame(dict(zip(_BASELINE_SCHEMA.names, columns)))
            iterations[np.unique(city_idx[is_outlier])] += 1
            city_idx = city_idx[~is_outlier]
            value = value[~is_outlier]
            weight = weight[~is_outlier]

    if num_stddevs < 1:
        raise ValueError("Clipping at under one deviation can remove every value")
    return (
        values.groupBy("city", "value")
        .count()
        .groupBy("city")
        .agg(F.sort_array(F.collect_list(F.struct("value", "count"))).alias("bins"))
        .select("city", sigma_clip("bins.value", "bins.count").alias("baseline"))
        .select("city", "baseline.*")
    )


def _clip_iteratively(values: DataFrame, num_stddevs: float) -> DataFrame:
    remaining = values = checkpoint(values)
    mean = F.col("mean_wind_kmh")
    max_deviation = F.col("stddev_wind_kmh") * num_stddevs + TOLERANCE
    has_converged = (
        F.greatest(F.col("highest") - mean, mean - F.col("lowest")) <= max_deviation
    )
    aggregates = alias_columns(
        kept_count=F.count("*"),
        mean_wind_kmh=F.avg("value"),
        stddev_wind_kmh=F.stddev_pop("value"),
        lowest=F.min("value"),
        highest=F.max("value"),
    )
    converged = []
    for iteration in count():
        stats = checkpoint(remaining.groupBy("city").agg(*aggregates))
        converged.append(
            stats.where(has_converged).withColumn("round_count", F.lit(iteration))
        )
        unconverged = stats.where(~has_converged)
        if unconverged.isEmpty():
            break
        # The inliers always form an interval, so the checkpointed values can be filtered without a rewrite.
        value = F.col("value")
        is_inlier = value.between(F.col("lowest"), F.col("highest")) & (
            F.abs(value - mean) <= max_deviation
        )
        with_stats = values.join(broadcast_if_small(unconverged), "city")
        remaining = with_stats.where(is_inlier).select("city", "value")
    initial_counts = values.groupBy("city").agg(F.count("*").alias("value_count"))
    return (
        reduce(DataFrame.unionByName, converged)
        .join(initial_counts, "city")
        .select("city", *_BASELINE_SCHEMA.names)
    )
