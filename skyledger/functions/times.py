"""UTC timestamp arithmetic with microsecond precision.

Spark's built-in date functions and interval arithmetic depend on the session time zone. These helpers
use epoch microseconds instead, so they return the same result in any session.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def timestamp_lit(timestamp: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit(micros(timestamp - EPOCH)))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def time_bucket_index(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the bucket containing `time`, counted from the epoch."""
    return floor_div(F.unix_micros(time), micros(bucket_size))


def time_bucket_start(bucket_index: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the bucket at `bucket_index`."""
    return F.timestamp_micros(
        as_column(bucket_index).cast("long") * micros(bucket_size)
    )


def micros_into_bucket(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the offset of `time` from the start of its bucket in microseconds."""
    return F.pmod(F.unix_micros(time), F.lit(micros(bucket_size)))


def floor_time(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Truncate `time` to the start of its bucket. Buckets are aligned to UTC midnight."""
    return F.timestamp_micros(
        F.unix_micros(time) - micros_into_bucket(time, bucket_size)
    )


def utc_day(time: ColumnOrName) -> Column:
    """Return the UTC date of `time`."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def add_interval(time: ColumnOrName, interval: timedelta) -> Column:
    """Add `interval` to `time`."""
    return F.timestamp_micros(F.unix_micros(time) + micros(interval))


def subtract_hours(timestamp: datetime, hours: ColumnOrName) -> Column:
    """Subtract a per-row number of hours from a fixed `timestamp`."""
    return F.timestamp_micros(
        micros(timestamp - EPOCH) - as_column(hours) * micros(HOUR)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / micros(SECOND)


def iso_text(time: ColumnOrName) -> Column:
    """Print like 2025-03-14T09:05:00.250000+00:00, leaving the fraction out when it is zero."""

    def format_component(unit: timedelta, parent_unit: timedelta, width: int) -> Column:
        count = F.call_function(
            "div", micros_into_bucket(time, parent_unit), F.lit(micros(unit))
        )
        return F.lpad(count.cast("string"), width, "0")

    time_text = F.concat_ws(
        ":",
        format_component(HOUR, DAY, 2),
        format_component(MINUTE, HOUR, 2),
        format_component(SECOND, MINUTE, 2),
    )
    fraction = F.when(
        micros_into_bucket(time, SECOND) > 0, format_component(MICROSECOND, SECOND, 6)
    )
    date_text = utc_day(time).cast("string")
    return F.concat(
        date_text, F.lit("T"), F.concat_ws(".", time_text, fraction), F.lit("+00:00")
    )


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with seconds and a UTC offset; return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
