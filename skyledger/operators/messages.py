"""Serialization of observations to and from keyed JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import (
    built_once,
    alias_columns,
    make_struct,
    with_column_computed_once,
)
from skyledger.functions.json_text import parse_wrapped, unwrap
from skyledger.functions.numbers import finite
from skyledger.functions.times import iso_text, parse_iso
from skyledger.schemas import DOUBLE, MESSAGE_VALUE, METRICS, OBSERVATION, PLACE

_PARTITION_SLOTS = 1 << 17
# Arrival order of the rows returned by `as_readings`: by timestamp, then offset, then partition.
TOPIC_ORDER = ("received_at", "ingest_seq")


def _clean_field(name: str, value: Column) -> Column:
    return finite(value) if OBSERVATION[name] == DOUBLE else value


def to_json_bytes(struct_col: Column) -> Column:
    """Serialize a struct as UTF-8 JSON, including null fields."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"}).cast("binary")


def message_key() -> Column:
    """Return the observation's city as a UTF-8 key, or null if the city is null or empty."""
    return F.when(F.col("city") != "", F.col("city").cast("binary"))


@built_once
def message_value() -> Column:
    """Serialize an observation as UTF-8 JSON. Non-finite numbers are invalid JSON and become null."""
    return to_json_bytes(
        make_struct(
            **{name: _clean_field(name, F.col(name)) for name in PLACE},
            timestamp=iso_text("observed_at"),
            **{name: _clean_field(name, F.col(name)) for name in METRICS},
        )
    )


def encode(observations: DataFrame) -> DataFrame:
    """Add `msg_key` and `msg_value` to each observation."""
    return observations.withColumns(
        {"msg_key": message_key(), "msg_value": message_value()}
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the observation fields, `timestamp_text` and `reason` to each message.

    A malformed field becomes null without affecting the others. `reason` holds the rejection
    reason, or null if the message can be stored.
    """
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    wrapped = messages.withColumn("_frame", parse_wrapped(text, MESSAGE_VALUE))
    parsed = with_column_computed_once(wrapped, "_value", unwrap("_frame"))
    fields, reason = _build_decode_columns()
    return (
        parsed.select("*", *fields)
        .withColumn("reason", reason)
        .drop("_frame", "_value")
    )


@built_once
def _build_decode_columns() -> tuple[list[Column], Column]:
    value = F.col("_value")
    reason = (
        F.when(F.zeroifnull(F.length("msg_value")) == 0, "no_value")
        .when(value.isNull(), "not_object")
        .when(value["city"].isNull(), "no_city")
        .when(value["timestamp"].isNull(), "no_time")
        .when(F.col("observed_at").isNull(), "bad_time")
    )
    fields = alias_columns(
        **{name: _clean_field(name, value[name]) for name in PLACE},
        timestamp_text=value["timestamp"],
        observed_at=parse_iso(value["timestamp"]),
        **{name: _clean_field(name, value[name]) for name in METRICS},
    )
    return fields, reason


def as_readings(messages: DataFrame) -> DataFrame:
    """Convert messages to the archive schema so that any readings job can run on the topic.

    `ingest_seq` packs the offset and partition into one number, so jobs that depend on arrival order
    must be given `TOPIC_ORDER`. Exceeding 2^17 partitions or 2^46 offsets raises an error.
    """
    packed = F.try_multiply("msg_offset", F.lit(_PARTITION_SLOTS)) + F.col(
        "msg_partition"
    )
    partition_in_range = F.col("msg_partition").between(0, _PARTITION_SLOTS - 1)
    error_message = F.format_string(
        "Offset %d of partition %d is out of range", "msg_offset", "msg_partition"
    )
    ingest_seq = F.coalesce(
        F.when(partition_in_range, packed), F.raise_error(error_message)
    )
    return decode(messages).select(
        *alias_columns(ingest_seq=ingest_seq, received_at="msg_timestamp"), *OBSERVATION
    )
