"""Forecast temperature and alert onset from each city's hourly history.

Readings are first aggregated by city and hour, so the window functions see at most one row per
hour regardless of polling frequency. Features use only the current and earlier hours. A single
model covers all cities; city-specific behaviour is captured by lag and rolling features.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, alias_columns
from skyledger.functions.numbers import is_plausible, null_if_implausible
from skyledger.functions.times import EPOCH, HOUR, time_bucket_index, time_bucket_start
from skyledger.models.learning import fit_least_squares, fit_probability
from skyledger.operators.readings import classify_readings
from skyledger.rules import ALERT_RULES, NORMAL
from skyledger.sources.scratch import checkpoint

HOURS_PER_DAY = 24
# Temperature differences are clipped to this magnitude so that one faulty hour cannot dominate the fit.
MAX_CHANGE_C = 12.0


def _to_epoch_hour(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // HOUR


def _aggregate_by_hour(readings: DataFrame, **aggregations: Column) -> DataFrame:
    hour = time_bucket_index("observed_at", HOUR).alias("hour")
    longitude = F.max_by("longitude", "ingest_seq")
    return readings.groupBy("city", hour).agg(
        *alias_columns(longitude=longitude, **aggregations)
    )


def _rolling_mean(value: ColumnOrName, start: int, end: int) -> Column:
    """Return the per-city mean of `value` over hour offsets `start` to `end`, inclusive."""
    return F.avg(value).over(
        Window.partitionBy("city").orderBy("hour").rangeBetween(start, end)
    )


def _at(value: ColumnOrName, offset_hours: int) -> Column:
    return _rolling_mean(value, offset_hours, offset_hours)


def _solar_time_features() -> dict[str, Column]:
    """Encode local solar time as sine and cosine features; both are 0 if the longitude is null."""
    angle = F.radians(F.col("hour") % HOURS_PER_DAY * 15 + F.col("longitude"))
    return {
        "sun_sin": F.zeroifnull(F.sin(angle)),
        "sun_cos": F.zeroifnull(F.cos(angle)),
    }


def _clip_change(change: Column) -> Column:
    return F.least(
        F.greatest(F.zeroifnull(change), F.lit(-MAX_CHANGE_C)), F.lit(MAX_CHANGE_C)
    )


def forecast_temperature(
    readings: DataFrame, train_before: datetime, ahead: int = 3
) -> DataFrame:
    """Forecast each city's hourly mean `ahead` hours ahead, for the hours from `train_before` on.

    A linear model predicts the change from the last known hour, `baseline_c`, using the change over the
    same hours on previous days, the recent trend, the deviation from the daily mean and the solar time.
    """
    if not 0 < ahead <= HOURS_PER_DAY:
        raise ValueError(f"Can forecast 1 to {HOURS_PER_DAY} hours ahead, not {ahead}")
    baseline = F.col("baseline_c")

    def get_lagged_change(days_ago: int) -> Column:
        start = -days_ago * HOURS_PER_DAY
        return _at(baseline, start + ahead) - _at(baseline, start)

    changes = {
        "yesterday": F.coalesce(get_lagged_change(1), get_lagged_change(2)),
        "last_hour": baseline - _at(baseline, -1),
        "last_three_hours": baseline - _at(baseline, -3),
        "half_day_ago": _at(baseline, min(ahead - 12, 0)) - _at(baseline, -12),
        "off_mean": baseline - _rolling_mean(baseline, 1 - HOURS_PER_DAY, 0),
        "off_yesterday": baseline - _at(baseline, -HOURS_PER_DAY),
    }
    features = {
        name: _clip_change(change) for name, change in changes.items()
    } | _solar_time_features()
    valid_df = classify_readings(readings).filter(is_plausible("temperature_c"))
    hourly_df = _aggregate_by_hour(valid_df, baseline_c=F.avg("temperature_c"))
    examples = checkpoint(
        hourly_df.select(
            "city",
            "baseline_c",
            *alias_columns(
                target=F.col("hour") + ahead, actual_c=_at(baseline, ahead), **features
            ),
        ).filter(F.col("actual_c").isNotNull())
    )
    is_train = F.col("target") < _to_epoch_hour(train_before)
    model = fit_least_squares(
        examples.filter(is_train),
        list(features),
        _clip_change(F.col("actual_c") - baseline),
    )
    return examples.filter(~is_train).select(
        "city",
        time_bucket_start("target", HOUR).alias("hour_start"),
        "actual_c",
        "baseline_c",
        (baseline + model.predict()).alias("predicted_c"),
    )


def _ramp(value: Column, low: float, high: float) -> Column:
    """Scale `value` linearly from [`low`, `high`] to [0, 1], clipping at both ends. Null maps to 0."""
    return F.least(F.greatest((value - low) / (high - low), F.lit(0.0)), F.lit(1.0))


def _onset_features() -> dict[str, Column]:
    """Build features for an alert-free hour: threshold proximity, trends and the city's alert history."""
    temperature = F.col("temperature")
    thresholds = ALERT_RULES.advisory
    # Estimate the next hour's change by averaging the same change on a previous day and the recent trend.
    offsets = (-HOURS_PER_DAY, -2 * HOURS_PER_DAY)
    lagged_changes = [
        _at(temperature, offset + 1) - _at(temperature, offset) for offset in offsets
    ]
    trends = [(temperature - _at(temperature, -hours)) / hours for hours in (1, 2, 3)]
    expected_change = _clip_change(
        (F.coalesce(*lagged_changes, *trends) + F.coalesce(*trends, *lagged_changes))
        / 2
    )

    def get_exceedance(value: Column) -> Column:
        return F.greatest(
            value - thresholds.heat_above_c, thresholds.cold_below_c - value
        )

    current = get_exceedance(F.col("latest"))
    expected = get_exceedance(F.col("latest") + expected_change)
    return {
        "near_threshold": _ramp(expected, -5, 0),
        "at_threshold": _ramp(expected, -1.5, 1.5),
        "closing_in": _ramp(expected - current, 0, 1) * _ramp(expected, -5, 0),
        "windy": _ramp(
            F.col("wind"), 0.3 * thresholds.wind_above_kmh, thresholds.wind_above_kmh
        ),
        "wind_rising": _ramp(F.col("wind") - _rolling_mean("wind", -6, -1), 0, 25),
        "wet": _ramp(F.col("precipitation"), 0, thresholds.precipitation_above_mm),
        "pressure_falling": _ramp(_at("pressure", -1) - F.col("pressure"), 0, 3),
        "pressure_rising": _ramp(F.col("pressure") - _at("pressure", -1), 0, 3),
        "often_polled": F.log(F.col("reading_count")),
        "alerted_lately": F.zeroifnull(_rolling_mean("alerted", -3, -1)),
        "alerted_today": F.zeroifnull(_rolling_mean("alerted", -HOURS_PER_DAY, -1)),
        "alerted_next_yesterday": F.zeroifnull(_at("alerted", 1 - HOURS_PER_DAY)),
    }


def alert_onset_risk(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the next-hour alert `risk` for each city's alert-free hours from `train_before` on.

    A logistic regression is trained on alert-free hours whose next hour ended before `train_before`.
    """
    temperature = null_if_implausible("temperature_c")
    hourly_df = _aggregate_by_hour(
        classify_readings(readings),
        alerted=(F.max("rank") > NORMAL).cast("int"),
        reading_count=F.count("*"),
        temperature=F.avg(temperature),
        latest=F.max_by(
            temperature, F.when(temperature.isNotNull(), F.col("ingest_seq"))
        ),
        wind=F.max(null_if_implausible("wind_speed_kmh")),
        precipitation=F.max(null_if_implausible("precipitation_mm")),
        pressure=F.avg(null_if_implausible("pressure_hpa")),
    )
    features = _onset_features()
    features_df = hourly_df.select(
        "city", "hour", "alerted", *alias_columns(label=_at("alerted", 1), **features)
    )
    examples = checkpoint(
        features_df.filter((F.col("alerted") == 0) & F.col("label").isNotNull())
    )
    train_df = examples.filter(F.col("hour") + 1 < _to_epoch_hour(train_before))
    risk = fit_probability(train_df, list(features), F.col("label"))
    return examples.filter(F.col("hour") >= _to_epoch_hour(train_before)).select(
        "city",
        *alias_columns(
            hour_start=time_bucket_start("hour", HOUR),
            alert_follows=F.col("label") > 0,
            risk=risk,
        ),
    )
