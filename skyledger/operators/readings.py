"""The first steps of nearly every job: cleaning, enriching and de-duplicating readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.alerts import (
    alert_message,
    alert_rank,
    describe_code,
    level_name,
    raises_alert,
)
from skyledger.functions.columns import built_once, alias_columns
from skyledger.functions.numbers import finite, round_tenth
from skyledger.functions.units import fahrenheit, mph
from skyledger.rules import ALERT_RULES, AlertRules
from skyledger.schemas import DOUBLE, METRICS, OBSERVATION

# The order in which archived readings arrived.
ARCHIVE_ORDER = ("ingest_seq",)

_INTEGRAL_TYPES = ("int", "bigint", "timestamp")
_FIXED_WIDTH_TYPES = (*_INTEGRAL_TYPES, "boolean", "date", "double")
# Two numbers of this many bits fit one decimal.
_POSITION_BITS = 62

_finite = built_once(finite)
_rank = built_once(alert_rank)
_message = built_once(alert_message)


def is_usable() -> Column:
    """Whether a row says where and when it was observed. An empty name is a name."""
    return F.col("city").isNotNull() & F.col("observed_at").isNotNull()


def with_finite_numbers(rows: DataFrame) -> DataFrame:
    """Turn NaN and infinite coordinates and metrics into nulls."""
    numbers = [name for name in rows.columns if OBSERVATION.get(name) == DOUBLE]
    return rows.withColumns({name: _finite(name) for name in numbers})


def classify_readings(
    readings: DataFrame, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """The usable readings, with finite numbers and the `rank` of their alert level."""
    return with_finite_numbers(readings.filter(is_usable())).withColumn(
        "rank", _rank(rules)
    )


def filter_alerts(readings: DataFrame, rules: AlertRules = ALERT_RULES) -> DataFrame:
    """The graded readings that are not normal."""
    return classify_readings(readings, rules).filter(raises_alert(rules))


def enrich(observations: DataFrame, rules: AlertRules = ALERT_RULES) -> DataFrame:
    """Add imperial units, condition, alert level and alert message. No row is dropped."""
    rows = with_finite_numbers(observations)
    for step in _build_enrichment_stages(rules):
        rows = rows.withColumns(step)
    return with_alert_message(rows, rules)


def with_alert_message(
    enriched: DataFrame, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Word the alert of rows that have all other derived columns."""
    return enriched.withColumn("alert_message", _message(rules))


@built_once
def _build_enrichment_stages(rules: AlertRules) -> list[dict[str, Column]]:
    """Conversions come first, so that rounding them does not repeat them in the generated code."""
    converted = {
        "temperature_f": fahrenheit("temperature_c"),
        "apparent_temperature_f": fahrenheit("apparent_temperature_c"),
        "wind_speed_mph": mph("wind_speed_kmh"),
        "wind_gusts_mph": mph("wind_gusts_kmh"),
    }
    worded = {
        "weather_description": describe_code(),
        "alert_level": level_name(_rank(rules)),
    }
    return [converted, {name: round_tenth(name) for name in converted} | worded]


def last_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the whole row that comes last in `order`, where nulls come first.

    This is an aggregation, not a window, so each task sends on one row per key however hot it is.
    """
    others = [name for name in rows.columns if name not in keys]
    last = F.max_by(F.struct(*others), F.struct(*order))
    columns = [name if name in keys else f"last.{name}" for name in rows.columns]
    return rows.groupBy(*keys).agg(last.alias("last")).select(*columns)


def last_by_hash_agg(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like `last_by`, which sorts all of a task's rows, but in memory that follows the number of keys.

    Only values of fixed width can be aggregated in a hash table. So the low bits of up to two `order`
    columns are packed into one number, and the rest of the order joins the keys, as all text does.
    Just the last row of each such group is left to be sorted.
    """
    kinds = dict(rows.dtypes)
    grouped = [
        name
        for name in rows.columns
        if name in keys or kinds[name] not in _FIXED_WIDTH_TYPES
    ]
    packed = [
        name for name in order if kinds[name] in _INTEGRAL_TYPES and name not in keys
    ][:2]
    if not packed:
        return last_by(rows, keys, order)
    numbers = [
        (F.unix_micros if kinds[name] == "timestamp" else F.col)(name).cast("long")
        for name in packed
    ]
    place, *minor = (
        F.zeroifnull(number.bitwiseAND(2**_POSITION_BITS - 1)) for number in numbers
    )
    if minor:
        place = place.cast("decimal(19, 0)") * 2**_POSITION_BITS + minor[0]
    rest = [F.shiftright(number, _POSITION_BITS) for number in numbers]
    rest += [F.col(name) for name in order if name not in packed]
    bands = {f"_band_{index}": band for index, band in enumerate(rest)}
    last = [
        F.max_by(name, "_place").alias(name)
        for name in rows.columns
        if name not in grouped
    ]
    thinned = (
        rows.withColumns({**bands, "_place": place})
        .groupBy(*grouped, *bands)
        .agg(*last)
    )
    return last_by(thinned.select(*rows.columns), keys, order)


def last_arrival_aggs(*names: str) -> list[Column]:
    """Aggregates: the named columns of the row with the greatest `ingest_seq`, nulls included.

    `ingest_seq` is unique, so they all come from one row. Taken one by one, unused columns are
    pruned from the scan and numbers are aggregated in a hash table, without a sort.
    """
    return [F.max_by(name, "ingest_seq").alias(name) for name in names]


def _latest_per_key(readings: DataFrame, *keys: str) -> DataFrame:
    others = [name for name in readings.columns if name not in keys]
    return readings.groupBy(*keys).agg(*last_arrival_aggs(*others))


def latest_per_city(readings: DataFrame) -> DataFrame:
    """Each city's last arrival, even if an earlier arrival was observed later."""
    if "country" in readings.columns:
        # Text cannot be aggregated in a hash table, but it can be a key of one.
        readings = _latest_per_key(readings, "city", "country")
    return _latest_per_key(readings, "city")


def deduplicate_readings(
    readings: DataFrame, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Graded readings without replays and superseded values: one row per city and time."""
    return _latest_per_key(classify_readings(readings, rules), "city", "observed_at")


def compact(readings: DataFrame) -> DataFrame:
    """One row per city and time, with the number of copies and whether they disagreed."""
    keys = ["city", "observed_at"]
    fields = [name for name in OBSERVATION if name not in keys]
    metrics = F.struct(*METRICS)
    groups = (
        classify_readings(readings)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                last=F.max_by(F.struct("ingest_seq", *fields), "ingest_seq"),
                copy_count=F.count("*"),
                first_received_at=F.min("received_at"),
                was_corrected=F.min(metrics) != F.max(metrics),
            )
        )
    )
    return groups.select("*", "last.*").select(
        "ingest_seq", *OBSERVATION, "copy_count", "first_received_at", "was_corrected"
    )
