"""Metric to imperial unit conversions."""

from __future__ import annotations

from pyspark.sql import Column

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.functions.numbers import round_tenth

MILES_PER_KILOMETRE = 0.621371


def fahrenheit(celsius: ColumnOrName) -> Column:
    """Convert Celsius to Fahrenheit without rounding."""
    return as_column(celsius) * 9 / 5 + 32


def mph(kmh: ColumnOrName) -> Column:
    """Convert km/h to mph without rounding."""
    return as_column(kmh) * MILES_PER_KILOMETRE


def to_fahrenheit(celsius: ColumnOrName) -> Column:
    """Convert Celsius to Fahrenheit, rounded to one decimal place."""
    return round_tenth(fahrenheit(celsius))


def to_mph(kmh: ColumnOrName) -> Column:
    """Convert km/h to mph, rounded to one decimal place."""
    return round_tenth(mph(kmh))
