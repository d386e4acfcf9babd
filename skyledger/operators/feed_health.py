"""Feed health metrics: poll failures, topic diagnostics, data gaps and freshness."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from skyledger.functions.columns import alias_columns
from skyledger.functions.geo import great_circle_metres, position
from skyledger.functions.json_text import parse_wrapped, unwrap
from skyledger.functions.numbers import finite
from skyledger.functions.times import (
    timestamp_lit,
    micros,
    micros_between,
    seconds_between,
    add_interval,
    time_bucket_index,
)
from skyledger.operators import polls
from skyledger.operators.messages import decode
from skyledger.operators.ordered import (
    aggregate_runs,
    with_balanced_blocks,
    with_offset_rows,
)
from skyledger.operators.readings import is_usable
from skyledger.rules import ALLOWED_LATENESS, READING_LIFETIME
from skyledger.schemas import DOUBLE, MESSAGE_VALUE, STRING, schema

# The API returns the nearest grid point, which is always closer than this to the requested location.
MAX_GRID_DISTANCE_METRES = 25_000


def poll_health(poll_outcomes: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the poll count, failed polls, lost readings and longest failure streak per roster."""
    is_ok = F.col("outcome") == polls.OK
    series = poll_outcomes.select(
        "roster_id",
        "poll_id",
        "fetched_at",
        *alias_columns(lost=~is_ok, last_ok_at=F.when(is_ok, F.col("fetched_at"))),
    )
    runs = aggregate_runs(
        series,
        ["roster_id"],
        "fetched_at",
        ["lost"],
        {"last_ok_at": F.max},
        tie_break="poll_id",
    )
    failed_polls = F.when(F.col("lost"), F.col("row_count")).otherwise(0)
    return (
        runs.unionByName(
            polls.count_roster_locations(locations), allowMissingColumns=True
        )
        .groupBy("roster_id")
        .agg(
            *alias_columns(
                poll_count=F.zeroifnull(F.sum("row_count")),
                lost_polls=F.sum(failed_polls),
                lost_readings=F.sum(failed_polls)
                * F.zeroifnull(F.max("location_count")),
                longest_lost_run=F.max(failed_polls),
                last_ok_at=F.max("last_ok_at"),
            )
        )
    )


def compute_response_distances(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the distance between each configured location and the coordinates the API returned.

    Response elements are matched to locations by index only, so editing a roster while it is being
    polled silently assigns readings to the wrong cities. `misplaced_count` reports these mismatches.
    """

    def extract_position(struct_col: str) -> Column:
        return position(
            finite(f"{struct_col}.latitude"), finite(f"{struct_col}.longitude")
        )

    parsed = polls.parse_responses(responses, schema(latitude=DOUBLE, longitude=DOUBLE))
    metres = F.col("metres")
    return (
        polls.match_elements_to_locations(parsed, locations)
        .withColumns(
            {
                "asked": extract_position("place"),
                "answered": extract_position("element"),
            }
        )
        .withColumn("metres", great_circle_metres("asked", "answered"))
        .groupBy("roster_id", "pos", "place.city")
        .agg(
            *alias_columns(
                answer_count=F.count("*"),
                misplaced_count=F.count_if(metres > MAX_GRID_DISTANCE_METRES),
                max_metres=F.round(F.max(metres)).cast("long"),
            )
        )
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Return each topic partition's volume and its most frequent key's share of the messages."""
    key_stats = messages.groupBy("msg_partition", "msg_key").agg(
        *alias_columns(
            messages=F.count("*"), size=F.sum(F.zeroifnull(F.length("msg_value")))
        )
    )
    sort_key = F.struct(-F.col("messages"), "msg_key", "messages")
    hot_key = F.min(F.when(F.col("msg_key").isNotNull(), sort_key))
    return key_stats.groupBy("msg_partition").agg(
        *alias_columns(
            message_count=F.sum("messages"),
            value_bytes=F.sum("size"),
            key_count=F.count("msg_key"),
            busiest_key=F.try_validate_utf8(hot_key["msg_key"].cast("string")),
            busiest_share=hot_key["messages"] / F.sum("messages"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count how often each field seen on the topic is present, null or unusable.

    Decoding is lenient, so a producer that renames or retypes a field only causes nulls downstream.
    """
    field_to_column = {name: name for name in MESSAGE_VALUE.names} | {
        "timestamp": "observed_at"
    }
    decoded_fields = F.array(
        *[
            F.when(F.col(field_to_column[name]).isNotNull(), name)
            for name in field_to_column
        ]
    )
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    is_decoded = F.coalesce(F.array_contains("used", F.col("field")), F.lit(False))
    return (
        decode(messages)
        .select(
            "msg_timestamp",
            *alias_columns(
                used=decoded_fields, frame=parse_wrapped(text, MapType(STRING, STRING))
            ),
        )
        .select(
            "msg_timestamp", "used", F.explode(unwrap("frame")).alias("field", "value")
        )
        .groupBy("field")
        .agg(
            *alias_columns(
                is_expected=F.col("field").isin(list(field_to_column)),
                sent_count=F.count("*"),
                null_count=F.count_if(F.col("value").isNull()),
                unused_count=F.count_if(F.col("value").isNotNull() & ~is_decoded),
                first_seen_at=F.min("msg_timestamp"),
                last_seen_at=F.max("msg_timestamp"),
            )
        )
    )


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    fields = ["msg_offset", "msg_timestamp"]
    offsets = with_balanced_blocks(
        messages.select("msg_partition", *fields), "msg_offset"
    )
    with_previous = with_offset_rows(
        offsets, ["msg_partition"], "msg_offset", "block", fields, {"before": -1}
    )
    expected_offset = F.col("before.msg_offset") + 1
    offset = F.col("msg_offset")
    return with_previous.filter(expected_offset < offset).select(
        "msg_partition",
        *alias_columns(
            first_lost=expected_offset,
            last_lost=offset - 1,
            lost_count=offset - expected_offset,
            before_at="before.msg_timestamp",
            after_at="msg_timestamp",
        ),
    )


def find_gaps(
    readings: DataFrame, now: datetime, gap_threshold: timedelta = READING_LIFETIME
) -> DataFrame:
    """Return each city's gaps longer than `gap_threshold` up to `now`, including any still open.

    Such a gap cannot fit inside a time bucket of size `gap_threshold`, so only the first and last
    timestamps of each bucket are kept.
    """
    next_at = F.lead("first_at").over(Window.partitionBy("city").orderBy("first_at"))
    return (
        readings.filter(is_usable() & (F.col("observed_at") <= timestamp_lit(now)))
        .groupBy("city", time_bucket_index("observed_at", gap_threshold))
        .agg(
            *alias_columns(
                first_at=F.min("observed_at"), gap_start=F.max("observed_at")
            )
        )
        .withColumns(
            {
                "gap_end": F.coalesce(next_at, timestamp_lit(now)),
                "is_open": next_at.isNull(),
            }
        )
        .filter(micros_between("gap_start", "gap_end") > micros(gap_threshold))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .select("city", "gap_start", "gap_end", "gap_seconds", "is_open")
    )


def compute_freshness(
    locations: DataFrame, readings: DataFrame, now: datetime
) -> DataFrame:
    """Return each configured city's current-row freshness and its late and out-of-order counts."""
    observed_at = F.col("observed_at")
    shown_at = F.col("shown_at")
    usable_readings = readings.filter(is_usable()).select(
        "city", "ingest_seq", "observed_at", "received_at"
    )
    usable_readings = with_offset_rows(
        with_balanced_blocks(usable_readings, "ingest_seq"),
        ["city"],
        "ingest_seq",
        "block",
        ["observed_at"],
        {"before": -1},
    )
    counts = {
        "reading_count": F.count("*"),
        "late_count": F.count_if(
            F.col("received_at") > add_interval(observed_at, ALLOWED_LATENESS)
        ),
        "backward_count": F.count_if(observed_at < F.col("before.observed_at")),
    }
    city_stats = usable_readings.groupBy("city").agg(
        *alias_columns(
            shown_at=F.max_by(observed_at, "ingest_seq"),
            newest_at=F.max(F.when(observed_at <= timestamp_lit(now), observed_at)),
            **counts,
        )
    )
    status = (
        F.when(shown_at.isNull(), "silent")
        .when(shown_at > timestamp_lit(now), "future")
        .when(shown_at < F.col("newest_at"), "overwritten")
        .when(add_interval(shown_at, READING_LIFETIME) < timestamp_lit(now), "stale")
        .otherwise("fresh")
    )
    configured_cities = (
        locations.select("city").filter(F.col("city").isNotNull()).distinct()
    )
    return (
        configured_cities.join(city_stats, "city", "left")
        .fillna(0, list(counts))
        .select("city", "shown_at", "newest_at", status.alias("status"), *counts)
    )
