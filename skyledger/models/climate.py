"""Per-city climate models: daily temperature cycles and clusters of similar cities."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.functions.numbers import is_plausible
from skyledger.functions.times import DAY, HOUR, micros, micros_into_bucket
from skyledger.models.learning import with_feature_vector
from skyledger.operators.readings import is_usable, deduplicate_readings
from skyledger.sources.scratch import checkpoint

# Below this amplitude a cycle is treated as flat and has no peak hour.
MIN_AMPLITUDE_C = 1e-6
_CONSTANT_TOLERANCE = 1e-9
_MAX_STARTS = 5


def fit_daily_cycles(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit level + swing * cos(2 pi (hour - peak_hour) / 24) to each city's temperatures.

    The curve is linear in the sine and cosine of the hour, so the least-squares fit follows from
    their covariances. One aggregation fits all cities without moving any city's rows into a single task.
    """
    hour = micros_into_bucket("observed_at", DAY) / micros(HOUR)
    angle = hour * (2 * math.pi / 24)
    points = deduplicate_readings(readings).filter(is_plausible("temperature_c"))
    points = points.select(
        "city",
        *alias_columns(
            hour=hour.cast("int"), c=F.cos(angle), s=F.sin(angle), t="temperature_c"
        ),
    )
    moments = points.groupBy("city").agg(
        F.count("*").alias("reading_count"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours_covered"),
        *[F.avg(name).alias(name) for name in "cst"],
        *[
            F.covar_pop(*pair).alias(pair)
            for pair in ("cc", "cs", "ss", "ct", "st", "tt")
        ],
    )
    c, s, t, cc, cs, ss, ct, st, tt = map(F.col, moments.columns[3:])
    determinant = cc * ss - cs * cs
    fitted = moments.filter(F.col("hours_covered") >= min_hours).withColumns(
        {
            "a": F.try_divide(ct * ss - st * cs, determinant),
            "b": F.try_divide(st * cc - ct * cs, determinant),
        }
    )
    a, b = F.col("a"), F.col("b")
    peak_hour = F.pmod(F.atan2(b, a) * (24 / (2 * math.pi)), F.lit(24))
    return fitted.select(
        "city",
        "reading_count",
        *alias_columns(
            level_c=t - a * c - b * s,
            swing_c=F.hypot(a, b),
            peak_hour=F.when(F.hypot(a, b) >= MIN_AMPLITUDE_C, peak_hour),
            rmse_c=F.sqrt(F.greatest(tt - a * ct - b * st, F.lit(0.0))),
        ),
    )


def climate_clusters(
    readings: DataFrame, num_clusters: int = 5, min_readings: int = 24
) -> DataFrame:
    """Cluster cities by k-means on their standardised temperature, humidity and wind profiles."""
    features = {
        "avg_temp_c": F.avg("temperature_c"),
        "stddev_temp_c": F.stddev_pop("temperature_c"),
        "avg_humidity_pct": F.avg("humidity_pct"),
        "avg_wind_kmh": F.avg("wind_speed_kmh"),
    }
    valid_df = readings.filter(is_usable())
    for metric in ("temperature_c", "humidity_pct", "wind_speed_kmh"):
        valid_df = valid_df.filter(is_plausible(metric))
    profiles = checkpoint(
        valid_df.groupBy("city")
        .agg(*alias_columns(readings=F.count("*"), **features))
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )
    num_distinct, *feature_stats = profiles.agg(
        F.count_distinct(*features),
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in features],
    ).first()
    if num_distinct < 2:
        return profiles.withColumn("cluster_id", F.lit(0))

    scaled = {
        f"{name}_scaled": (
            (F.col(name) - mean) / stddev
            if stddev > _CONSTANT_TOLERANCE
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(features, feature_stats)
    }
    points = with_feature_vector(profiles.withColumns(scaled), scaled)
    k = min(num_clusters, num_distinct)
    # An initialisation can leave a cluster empty; if so, retry with another seed.
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(
            k=k, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_id"
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            break
    return model.transform(points).select("city", *features, "cluster_id")
