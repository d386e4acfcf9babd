"""Tests for encoding and decoding messages and API responses."""

import json
import math
import random

import pytest
from pyspark.errors import PySparkException

from skyledger.operators import polls
from skyledger.operators.messages import as_readings, decode, encode
from skyledger.plans import ingest
from skyledger.schemas import MESSAGE_VALUE, OBSERVATION
from tests.feeds import (
    frame,
    make_message,
    make_edge_case_feed,
    collect_records,
    make_response,
    sent,
    write_feed,
)


def decoded(spark, values):
    messages = [make_message(offset, value) for offset, value in enumerate(values)]
    return collect_records(
        decode(frame(spark, "topic_messages", messages)), "msg_offset"
    )


def nullify_non_finite_fields(row):
    fields = {name: row.get(name) for name in OBSERVATION}
    return {
        k: None if isinstance(v, float) and not math.isfinite(v) else v
        for k, v in fields.items()
    }


def make_corrupted_copies(text, count):
    """Yield deliberately corrupted copies of a JSON string for fuzz testing."""
    rng = random.Random(3)
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(corrupted) + 1)
            inserted = rng.choice(["", "", *"{}[]\",:\\ 'x0-.\n"])
            corrupted = (
                corrupted[:index]
                + inserted
                + corrupted[index + rng.choice([0, 1, 1, 5, 999]) :]
            )
        yield corrupted


def loads_or_none(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_encode_decode_round_trip(spark):
    rows = make_edge_case_feed()["readings"]
    messages_df = encode(frame(spark, "readings", rows)).select(
        "ingest_seq", "msg_value"
    )
    actual = collect_records(
        decode(messages_df).select("ingest_seq", *OBSERVATION), "ingest_seq"
    )
    assert actual == [
        {"ingest_seq": row["ingest_seq"], **nullify_non_finite_fields(row)}
        for row in rows
    ]


def test_encoded_messages_are_plain_json_with_every_field(spark, tmp_path):
    rows = make_edge_case_feed()["readings"]
    messages = collect_records(
        ingest.encode_messages(spark, write_feed(tmp_path, readings=rows)), "ingest_seq"
    )
    for row, encoded in zip(rows, messages, strict=True):
        expected = nullify_non_finite_fields(row)
        observed_at = expected.pop("observed_at")
        payload = json.loads(encoded["msg_value"])
        assert list(payload) == MESSAGE_VALUE.names
        assert payload == {
            **expected,
            "timestamp": observed_at and observed_at.isoformat(),
        }
        assert encoded["timestamp_text"] == payload["timestamp"]
        assert encoded["msg_key"] == (row.get("city") or None)


def test_invalid_fields_become_null_without_affecting_other_fields(spark):
    invalid_fields = {
        "temperature_c": "1.5",
        "humidity_pct": math.nan,
        "wind_speed_kmh": {"value": [1]},
        "wind_gusts_kmh": "Infinity",
        "precipitation_mm": True,
        "weather_code": 2**31,
    }
    (row,) = decoded(
        spark,
        [sent(**invalid_fields, pressure_hpa=1000, Pressure_hPa=1, country=[1, 2])],
    )
    assert [row[name] for name in invalid_fields] == [None] * len(invalid_fields)
    assert (row["city"], row["pressure_hpa"], row["reason"]) == ("Avel", 1000.0, None)
    assert json.loads(row["country"]) == [1, 2]


def test_rejection_reasons(spark):
    payload = json.dumps(sent()).encode()
    # Synthetic messages, deliberately corrupted.
    cases = {
        "no_value": [None, b""],
        "not_object": [
            b" ",
            payload[:-1],
            payload * 2,
            b"[%s]" % payload,
            payload.replace(b"v", b"\xff"),
        ],
        "no_city": [b"{}", sent(city=None)],
        "no_time": [{"city": "Avel"}],
        "bad_time": [{"city": "Avel", "timestamp": 1741964400}],
        None: [sent(city=""), b"\n %s \n" % payload],
    }
    rows = decoded(spark, [value for values in cases.values() for value in values])
    assert [row["reason"] for row in rows] == [
        reason for reason, values in cases.items() for _ in values
    ]


def test_object_detection_matches_python_json_on_corrupted_messages(spark):
    payload = json.dumps(
        sent("Zél", temperature_c=-1.5, relay={"hops": [1, 2]}, weather_code=3)
    )
    corrupted_payloads = [text for text in make_corrupted_copies(payload, 4000) if text]
    rows = decoded(spark, [text.encode() for text in corrupted_payloads])
    mismatches = [
        text
        for text, row in zip(corrupted_payloads, rows, strict=True)
        if isinstance(loads_or_none(text), dict) != (row["reason"] != "not_object")
    ]
    assert mismatches == []


def test_parsed_elements_match_python_json_on_corrupted_bodies(spark):
    element = {"units": {"t": "°C"}, "current": {"time": "now", "precipitation": 1.5}}
    bodies = list(
        make_corrupted_copies(json.dumps([element, None, "{}", element]), 3000)
    )
    bodies += make_corrupted_copies(json.dumps(element), 1000)
    responses_df = frame(
        spark,
        "poll_responses",
        [make_response(*id_and_body) for id_and_body in enumerate(bodies)],
    )

    def get_object_mask(document):
        elements = [document] if isinstance(document, dict) else document
        return (
            [isinstance(item, dict) for item in elements]
            if isinstance(elements, list)
            else None
        )

    rows = collect_records(polls.parse_responses(responses_df), "poll_id")
    mismatches = [
        body
        for body, row in zip(bodies, rows, strict=True)
        if get_object_mask(loads_or_none(body)) != get_object_mask(row["elements"])
    ]
    assert mismatches == []


def test_negative_location_position_marks_response_as_short(spark):
    locations_df = frame(
        spark, "locations", [{"roster_id": 1, "pos": pos} for pos in (-1, 0)]
    )
    parsed_df = polls.parse_responses(
        frame(spark, "poll_responses", [make_response(1, [{}, {}])])
    )
    (result,) = collect_records(polls.verdicts(parsed_df, locations_df))
    assert (result["outcome"], result["location_count"]) == ("short", 2)


def test_message_cannot_escape_its_json_wrapper(spark):
    payload = json.dumps(sent(relay=[1], temperature_c=math.nan))
    # Synthetic suffixes that deliberately corrupt the message.
    suffixes = [
        '],"x":[1',
        '],"closed":true} garbage',
        ' ] ,\n"framed":[' + payload,
        ',"closed":true}',
        ',"x":1',
    ]
    rows = decoded(spark, [(payload + suffix).encode() for suffix in ["", *suffixes]])
    assert [row["reason"] for row in rows] == [None] + ["not_object"] * len(suffixes)


def test_response_body_must_be_single_array_or_object(spark):
    element = '{"units":["mm"],"current":{"precipitation":NaN}}'
    # Synthetic response bodies, deliberately corrupted.
    malformed = [
        f"{element},{element}",
        "{},7",
        '[{}]],"x":[1',
        '{}]],"x":[[1',
        '[{}]],"closed":true}',
    ]
    bodies = [element, f"[{element},{element}]", *malformed]
    responses_df = frame(
        spark,
        "poll_responses",
        [make_response(*id_and_body) for id_and_body in enumerate(bodies)],
    )
    locations_df = frame(spark, "locations", [{"roster_id": 1, "pos": 0}])
    results = collect_records(
        polls.verdicts(polls.parse_responses(responses_df), locations_df), "poll_id"
    )
    assert [row["outcome"] for row in results] == ["ok", "ok"] + ["malformed"] * len(
        malformed
    )


@pytest.mark.parametrize(("offset", "partition"), [(2**47, 0), (0, -1), (0, 2**17)])
def test_offset_or_partition_outside_sequence_number_range_raises(
    spark, offset, partition
):
    with pytest.raises(PySparkException, match="is out of range"):
        as_readings(
            frame(spark, "topic_messages", [make_message(offset, sent(), partition)])
        ).collect()
