"""Numeric cleaning, rounding and formatting expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.rules import PLAUSIBLE_RANGES

_DECIMAL = "decimal(30, 15)"
_DECIMAL_LIMIT = 1e15
_DOUBLE_DIGITS = 17
_PLAIN_PATTERN = "0.0" + "#" * 339


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Spark sorts NaN above every number."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def is_plausible(metric: str) -> Column:
    """Return whether the metric is within the range that a working sensor can report."""
    return F.col(metric).between(*PLAUSIBLE_RANGES[metric])


def null_if_implausible(metric: str) -> Column:
    """Replace out-of-range metric values, including sentinels such as -999, with null."""
    return F.when(is_plausible(metric), F.col(metric))


def tenth_text(value: ColumnOrName) -> Column:
    """Format with one decimal place, rounding the exact binary value with ties to even."""
    return F.call_function("format_number", as_column(value), F.lit("0.0"))


def round_tenth(value: ColumnOrName) -> Column:
    """Round the exact binary value to one decimal place with ties to even, like Python's `round`.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they round 0.15,
    stored as 0.1499..., to 0.2. Scaling by ten can only give the wrong result when the product is a
    tie. Ties are broken by the product's rounding error, which is known exactly because 10x is 8x + 2x.
    """
    value = as_column(value)
    scaled = value * 10
    error = value * 2 - (scaled - value * 8)
    tie_correction = (
        F.signum(error) * (F.abs(scaled - F.rint(scaled)) == 0.5).cast("double") * 0.5
    )
    return F.when(
        F.abs(scaled) < 2.0**53, F.rint(scaled + tie_correction) / 10
    ).otherwise(value)


def round_float_error(value: ColumnOrName) -> Column:
    """Round a sum or difference of measurements to ten decimal places to remove floating-point error.

    In double precision, 20.1 - 12.1 is slightly more than 8 and would exceed a threshold of 8.
    """
    return F.rint(as_column(value) * 1e10) / 1e10


def mean_to_tenth(value: ColumnOrName) -> Column:
    """Aggregate to the mean, rounded to one decimal place with ties away from zero.

    Summing as decimals makes the result independent of row order, even when the mean is a rounding tie.
    """
    fits_decimal = F.max(F.abs(value)) < _DECIMAL_LIMIT
    exact_mean = F.round(F.avg(as_column(value).try_cast(_DECIMAL)), 1).cast("double")
    return F.when(fits_decimal, exact_mean).otherwise(F.round(F.avg(value), 1))


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a double as the shortest decimal string that round-trips, without scientific notation."""
    value = finite(value)
    text = F.call_function("format_number", value, F.lit(_PLAIN_PATTERN))
    # Before version 19, Java formats some doubles with more digits than necessary.
    return F.when(
        F.length(text) > _DOUBLE_DIGITS, _format_shortest_decimal(value)
    ).otherwise(text)


def _format_shortest_decimal(value: Column) -> Column:
    """Find the fewest significant digits that round-trip and format them in plain decimal notation."""
    magnitude = F.abs(value)
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(_DOUBLE_DIGITS)),
        lambda precision: F.printf(
            F.concat(F.lit("%."), precision.cast("string"), F.lit("e")), magnitude
        ),
    )

    def to_plain_notation(scientific: Column) -> Column:
        digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
        point_position = F.substring_index(scientific, "e", -1).cast("int") + 1
        padded = F.rpad(digits, F.greatest(F.length(digits), point_position + 1), "0")
        return F.when(
            point_position > 0, F.overlay(padded, F.lit("."), point_position + 1, 0)
        ).otherwise(
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_position), digits)
        )

    round_trip_candidates = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == magnitude
    )
    sign = F.when(value < 0, "-").otherwise("")
    return F.concat(
        sign,
        F.get(F.transform(F.slice(round_trip_candidates, 1, 1), to_plain_notation), 0),
    )
