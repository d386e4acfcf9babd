"""Build API requests from rosters, and convert API responses to observations and messages.

A roster is the ordered list of locations in one request. The response has one element per location
but no location identifier, so elements are matched to locations by position. A response with any
position missing cannot be trusted, so the whole poll is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.columns import alias_columns
from skyledger.functions.json_text import parse_wrapped_objects, unwrap_objects
from skyledger.functions.numbers import plain_decimal
from skyledger.functions.times import iso_text
from skyledger.operators.messages import to_json_bytes, message_key, message_value
from skyledger.operators.readings import with_finite_numbers
from skyledger.rules import TOPIC
from skyledger.schemas import API_NAMES, OBSERVATION, PLACE, RESPONSE_ELEMENT

OK = "ok"
_FIRST_ERROR_STATUS = 400
_HEADER_POS = -1
_CREATE_TIME = 0
_VALIDATION_COLUMNS = [
    "poll_id",
    "roster_id",
    "fetched_at",
    "outcome",
    "location_count",
    "element_count",
]


def dead_letter_topic(topic: str = TOPIC) -> str:
    """Return the dead-letter topic for polls that could not be published to `topic`."""
    return f"{topic}-lost-polls"


def count_roster_locations(locations: DataFrame) -> DataFrame:
    """Return the `location_count` of each roster."""
    return locations.groupBy("roster_id").agg(F.count("*").alias("location_count"))


def build_requests(locations: DataFrame) -> DataFrame:
    """Build the query parameters for each roster's request. A missing coordinate keeps its position."""

    def concat_coordinates(col_name: str) -> Column:
        return F.expr(f"listagg({col_name}, ',') WITHIN GROUP (ORDER BY pos)")

    formatted_df = locations.withColumns(
        {
            name: F.coalesce(plain_decimal(name), F.lit("None"))
            for name in ("latitude", "longitude")
        }
    )
    return formatted_df.groupBy("roster_id").agg(
        *alias_columns(
            location_count=F.count("*"),
            latitudes=concat_coordinates("latitude"),
            longitudes=concat_coordinates("longitude"),
            current_metrics=F.lit(",".join(API_NAMES.values())),
            timezone_param=F.lit("auto"),
        )
    )


def parse_responses(
    responses: DataFrame, element_schema: StructType = RESPONSE_ELEMENT
) -> DataFrame:
    """Replace each body with its parsed `elements` to avoid shuffling the large raw text downstream.

    An element that is not an object is null; `elements` is null if the request `failed` or the
    body is malformed. Also supports streaming DataFrames.
    """
    is_failed = F.coalesce(F.col("http_status") >= _FIRST_ERROR_STATUS, F.lit(True))
    parsed_body = F.when(~is_failed, parse_wrapped_objects("body", element_schema))
    return responses.withColumn("frame", parsed_body).select(
        "poll_id",
        "roster_id",
        "fetched_at",
        *alias_columns(
            failed=is_failed, elements=unwrap_objects("frame", "body", element_schema)
        ),
    )


def _explode_with_outcome(polls: DataFrame, locations: DataFrame) -> DataFrame:
    """Explode each distinct poll into element rows plus a header row, all with the poll's `outcome`.

    A single equi-join adds the location to each element and the roster size to each header. Rosters
    are never collected into one row, and Spark can split the join if it is skewed towards one roster.
    Each window partition holds one poll, which already fit in a single input row.
    """
    exploded_df = (
        polls.dropDuplicates(["poll_id"])
        .withColumn("element_count", F.array_size("elements").cast("long"))
        .withColumn(
            "pos",
            F.explode(
                F.sequence(F.lit(_HEADER_POS), F.zeroifnull("element_count") - 1)
            ),
        )
        .withColumn("element", F.get("elements", F.col("pos").cast("int")))
        .drop("elements")
    )
    places_df = locations.filter(F.col("pos") > _HEADER_POS).select(
        "roster_id", "pos", F.struct(*PLACE).alias("place")
    )
    headers_df = count_roster_locations(locations).withColumn("pos", F.lit(_HEADER_POS))
    roster_df = places_df.unionByName(headers_df, allowMissingColumns=True)

    poll_window = Window.partitionBy("poll_id")
    matched_count = F.count_if(
        F.col("place").isNotNull() & F.col("element").isNotNull()
    )
    outcome = (
        F.when(F.col("failed"), "failed")
        .when(F.col("element_count").isNull(), "malformed")
        .when(F.col("location_count") == 0, "unknown_roster")
        .when(F.col("answered") < F.col("location_count"), "short")
        .otherwise(OK)
    )
    count_cols = {
        "location_count": F.zeroifnull(F.max("location_count").over(poll_window)),
        "answered": matched_count.over(poll_window),
    }
    joined_df = exploded_df.join(roster_df, ["roster_id", "pos"], "left")
    return joined_df.withColumns(count_cols).withColumn("outcome", outcome)


def _is_observation() -> Column:
    return (F.col("outcome") == OK) & F.col("place").isNotNull()


def _with_observation(exploded_df: DataFrame) -> DataFrame:
    metric_paths = {
        name: f"element.current.{api_name}" for name, api_name in API_NAMES.items()
    }
    metrics_df = with_finite_numbers(
        exploded_df.select(
            "*", *alias_columns(observed_at="fetched_at", **metric_paths)
        )
    )
    return metrics_df.select("*", "place.*")


def verdicts(polls: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the validation outcome of each distinct parsed poll: `ok` or the rejection reason."""
    return (
        _explode_with_outcome(polls, locations)
        .filter(F.col("pos") == _HEADER_POS)
        .select(*_VALIDATION_COLUMNS)
    )


def match_elements_to_locations(polls: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the `place` and matching response `element` for each valid poll and roster position."""
    return _explode_with_outcome(polls, locations).filter(_is_observation())


def observations(polls: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one observation per valid poll and location, timestamped with the poll's fetch time."""
    return _with_observation(match_elements_to_locations(polls, locations)).select(
        "poll_id", "pos", *OBSERVATION
    )


def to_messages(
    polls: DataFrame, locations: DataFrame, topic: str = TOPIC
) -> DataFrame:
    """Build one message per observation for `topic`, and one dead-letter message per rejected poll.

    A broker assigns partitions and offsets itself. A file-based topic uses the poll ID as offset and the
    position as partition, which orders messages by fetch time, poll and position without numbering them.
    """
    is_dead_letter = (F.col("outcome") != OK) & (F.col("pos") == _HEADER_POS)
    records_df = _with_observation(
        _explode_with_outcome(polls, locations).filter(
            _is_observation() | is_dead_letter
        )
    )
    dead_letter_key = F.col("roster_id").cast("string").cast("binary")
    dead_letter_payload = F.struct(*_VALIDATION_COLUMNS).withField(
        "fetched_at", iso_text("fetched_at")
    )
    return records_df.select(
        *alias_columns(
            msg_key=F.when(is_dead_letter, dead_letter_key).otherwise(message_key()),
            msg_value=F.when(
                is_dead_letter, to_json_bytes(dead_letter_payload)
            ).otherwise(message_value()),
            topic=F.when(is_dead_letter, dead_letter_topic(topic)).otherwise(topic),
            msg_partition=F.greatest("pos", F.lit(0)),
            msg_offset="poll_id",
            msg_timestamp="fetched_at",
            timestamp_type=F.lit(_CREATE_TIME),
        )
    )
