"""Alert severity classification and message formatting for readings.

The expressions reference the metric columns by their standard names and expect non-finite values to
be null already (see `operators.readings.with_finite_numbers`). Nulls never match a condition.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, lookup
from skyledger.functions.numbers import tenth_text
from skyledger.rules import (
    ALERT_RULES,
    LEVEL_COLOURS,
    LEVELS,
    NORMAL,
    DEFAULT_COLOUR,
    UNKNOWN_WEATHER,
    WEATHER_CODES,
    AlertRules,
    AlertThresholds,
)

# Metric column and alert message template for each threshold-based hazard.
HAZARD_METRICS = {
    "heat": "temperature_c",
    "cold": "temperature_c",
    "wind": "wind_speed_kmh",
    "precipitation": "precipitation_mm",
}
HAZARD_MESSAGE_TEMPLATES = {
    "heat": "Extreme heat ({}°C)",
    "cold": "Extreme cold ({}°C)",
    "wind": "High winds ({} km/h)",
    "precipitation": "Heavy precipitation ({} mm)",
}


def describe_code(code: ColumnOrName = "weather_code") -> Column:
    """Map a weather code to its description, or to Unknown if it is null or unrecognized."""
    return lookup(WEATHER_CODES, code, UNKNOWN_WEATHER)


def hazard_conditions(thresholds: AlertThresholds) -> dict[str, Column]:
    """Return a predicate per hazard that tests the reading against `thresholds`."""
    return {
        "heat": F.col("temperature_c") > thresholds.heat_above_c,
        "cold": F.col("temperature_c") < thresholds.cold_below_c,
        "wind": F.col("wind_speed_kmh") > thresholds.wind_above_kmh,
        "precipitation": F.col("precipitation_mm")
        > F.lit(thresholds.precipitation_above_mm),
        "thunderstorm": F.col("weather_code").isin(list(thresholds.weather_codes)),
    }


def _first_matching_rank(conditions: dict[int, Column]) -> Column:
    """Return the first rank whose condition is true, defaulting to `NORMAL`."""
    (rank, condition), *remaining = conditions.items()
    case_expr = F.when(condition, rank)
    for rank, condition in remaining:
        case_expr = case_expr.when(condition, rank)
    return case_expr.otherwise(NORMAL)


def raises_alert(rules: AlertRules = ALERT_RULES) -> Column:
    """Return true if the reading triggers an alert. Cheaper than filtering on its computed rank."""
    return reduce(or_, hazard_conditions(rules.any_level()).values())


def hazard_ranks(rules: AlertRules = ALERT_RULES) -> dict[str, Column]:
    """Return the reading's severity rank for each hazard, evaluated independently."""
    conditions = {
        rank: hazard_conditions(thresholds)
        for rank, thresholds in rules.worst_first().items()
    }
    return {
        hazard: _first_matching_rank(
            {rank: conditions[rank][hazard] for rank in conditions}
        )
        for hazard in conditions[max(conditions)]
    }


def alert_rank(rules: AlertRules = ALERT_RULES) -> Column:
    """Return the highest severity rank for which the reading matches any condition."""
    return _first_matching_rank(
        {
            rank: reduce(or_, hazard_conditions(thresholds).values())
            for rank, thresholds in rules.worst_first().items()
        }
    )


def level_name(rank: ColumnOrName) -> Column:
    """Map a rank to its alert level name. Jobs shuffle and compare ranks, and convert to names last."""
    return F.elt(as_column(rank) + 1, *[F.lit(level) for level in LEVELS])


def is_alert(level: ColumnOrName = "alert_level") -> Column:
    """Return whether the alert level is anything other than normal."""
    return as_column(level) != LEVELS[NORMAL]


def _uppercase_level(level: ColumnOrName) -> Column:
    """Uppercase via a lookup, as the first `upper` in a JVM spends seconds loading Unicode case tables."""
    return F.coalesce(
        lookup({name: name.upper() for name in LEVELS}, level), F.upper(level)
    )


def alert_message(rules: AlertRules = ALERT_RULES) -> Column:
    """Format a message with the city, level, weather description and each advisory threshold breach.

    Requires `alert_level` and `weather_description` in addition to the metric columns.
    """
    city = F.coalesce("city", F.lit("None"))
    level = _uppercase_level("alert_level")
    parts = [F.concat(city, F.lit(": "), level, F.lit(" - "), "weather_description")]
    advisory_conditions = hazard_conditions(rules.advisory)
    for hazard, template in HAZARD_MESSAGE_TEMPLATES.items():
        prefix, suffix = map(F.lit, template.split("{}"))
        value = tenth_text(HAZARD_METRICS[hazard])
        parts.append(
            F.when(advisory_conditions[hazard], F.concat(prefix, value, suffix))
        )
    return F.concat_ws(" | ", *parts)


def alert_heading(
    level: ColumnOrName, city: ColumnOrName, time_text: ColumnOrName
) -> Column:
    """Format the title of an alert panel entry."""
    return F.concat(
        _uppercase_level(level), F.lit(" | "), city, F.lit(" - "), time_text
    )


def alert_colour(level: ColumnOrName = "alert_level") -> Column:
    """Map an alert level to its colour in the alert panel."""
    return lookup(LEVEL_COLOURS, level, DEFAULT_COLOUR)
