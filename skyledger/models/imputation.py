"""Impute missing apparent temperature and weather condition from a reading's other metrics.

Rows that report the value are split into `train` before a cutoff and `test` after it, so every result
includes a holdout set for evaluation. Rows missing the value are marked `fill`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import lookup, alias_columns
from skyledger.functions.numbers import is_plausible, null_if_implausible
from skyledger.functions.times import timestamp_lit
from skyledger.models.learning import (
    fit_least_squares,
    warn_untrained,
    with_feature_vector,
)
from skyledger.operators.readings import with_finite_numbers
from skyledger.rules import PLAUSIBLE_RANGES
from skyledger.sources.scratch import checkpoint

# The WMO weather codes in each condition group.
CONDITION_GROUPS = {
    "clear": (0, 1),
    "cloudy": (2, 3, 45, 48),
    "rain": (51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82),
    "snow": (71, 73, 75, 77, 85, 86),
    "thunder": (95, 96, 99),
}
# The metrics used to predict the condition group, and the bin width for each.
CONDITION_STEPS = {
    "temperature_c": 2.0,
    "humidity_pct": 5.0,
    "precipitation_mm": 0.25,
    "wind_speed_kmh": 10.0,
}


def _assign_split(label_col: str, train_before: datetime) -> Column:
    return (
        F.when(F.col(label_col).isNull(), "fill")
        .when(F.col("observed_at") < timestamp_lit(train_before), "train")
        .otherwise("test")
    )


def impute_apparent_temperature(
    readings: DataFrame, train_before: datetime
) -> DataFrame:
    """Estimate the apparent temperature from temperature, humidity and wind.

    The model predicts an offset from the air temperature. Its features capture two effects: humid air
    feels warmer as vapour pressure rises (Magnus formula), and wind chill is stronger in the cold.
    """
    temperature, humidity, wind = map(
        F.col, ("temperature_c", "humidity_pct", "wind_speed_kmh")
    )
    derived_features = {
        "vapour_hpa": humidity
        / 100
        * 6.105
        * F.exp(17.27 * temperature / (237.7 + temperature)),
        "wind_root": F.sqrt(wind),
        "wind_chill": F.sqrt(wind) * temperature,
    }
    input_cols = ["temperature_c", "humidity_pct", "wind_speed_kmh"]
    df = readings.filter(F.col("observed_at").isNotNull())
    for metric in input_cols:
        df = df.filter(is_plausible(metric))
    df = df.withColumns(
        {
            "reported_c": null_if_implausible("apparent_temperature_c"),
            **derived_features,
        }
    )
    df = df.withColumn("row_use", _assign_split("reported_c", train_before))

    train_df = df.filter(F.col("row_use") == "train")
    model = fit_least_squares(
        train_df, [*input_cols, *derived_features], F.col("reported_c") - temperature
    )
    return df.withColumn("predicted_c", temperature + model.predict()).select(
        "ingest_seq",
        "row_use",
        "reported_c",
        "predicted_c",
        F.coalesce("reported_c", "predicted_c").alias("filled_c"),
    )


def infer_condition_group(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the condition group from the measurements with a decision tree.

    Training rows are binned and counted first, so the tree's repeated passes scan a bounded
    number of weighted bins instead of every reading.
    """

    def bucketize(metric: str, bin_width: float) -> Column:
        low, high = PLAUSIBLE_RANGES[metric]
        return F.ceil(F.least(F.greatest(metric, F.lit(low)), F.lit(high)) / bin_width)

    groups = list(CONDITION_GROUPS)
    label_by_code = {
        code: label
        for label, name in enumerate(groups)
        for code in CONDITION_GROUPS[name]
    }
    features = {
        f"{metric}_step": bucketize(metric, bin_width)
        for metric, bin_width in CONDITION_STEPS.items()
    }
    df = (
        with_finite_numbers(readings)
        .dropna(subset=["observed_at", *CONDITION_STEPS])
        .withColumn("label", lookup(label_by_code, "weather_code"))
        .select(
            "ingest_seq",
            "label",
            *alias_columns(row_use=_assign_split("label", train_before), **features),
        )
    )
    counts = df.filter(F.col("row_use") == "train").groupBy("label", *features).count()
    # Sort for determinism, so the same counts always produce the same tree.
    train_df = checkpoint(counts.orderBy("label", *features))
    if train_df.isEmpty():
        warn_untrained()
        predictions = df.withColumn("prediction", F.lit(groups.index("cloudy")))
    else:
        tree = DecisionTreeClassifier(
            weightCol="count", maxDepth=7, maxBins=128, seed=7
        )
        predictions = tree.fit(with_feature_vector(train_df, features)).transform(
            with_feature_vector(df, features)
        )

    def get_group_name(label_col: str) -> Column:
        return F.get(F.lit(groups), F.col(label_col).cast("int"))

    return predictions.select(
        "ingest_seq",
        "row_use",
        *alias_columns(
            reported_group=get_group_name("label"),
            predicted_group=get_group_name("prediction"),
        ),
    )
