"""Tests for the CLI commands and for polling a mock API."""

import io
import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from skyledger.cli import build_parser
from skyledger.functions.times import DAY, SECOND
from skyledger.plans.moments import NOW
from skyledger.schemas import API_NAMES
from skyledger.sources import api, inputs
from skyledger.sources.store import WeatherStore
from skyledger.sources.tableset import TableSet
from skyledger.sources.topics import FolderTopics
from skyledger.streaming.alerts import LEVEL_CHANGES
from skyledger.streaming.conditions import COUNTRY_KPIS, LATEST_READINGS
from tests.feeds import (
    frame,
    make_message,
    make_reading,
    readings,
    collect_records,
    make_response,
    sent,
    write_feed,
)


@pytest.fixture
def run(spark):
    def run_command(command):
        args = build_parser().parse_args(command.split())
        args.run(spark, args)

    return run_command


@pytest.fixture
def fake_api():
    """Mock the API, echoing latitude as temperature. Latitude 1 raises HTTP 429 and 2 times out."""
    metrics = ",".join(API_NAMES.values())

    def open_url(url, timeout):
        query = {
            name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        assert (query["current"], query["timezone"]) == (metrics, "auto")
        if query["latitude"] == "1.0":
            raise HTTPError(url, 429, "slow down", None, None)
        if query["latitude"] == "2.0":
            raise TimeoutError
        body = [
            {"current": {"temperature_2m": float(x)}}
            for x in query["latitude"].split(",")
        ]
        response = io.BytesIO(json.dumps(body).encode())
        response.status = 200
        return response

    return open_url


def test_failed_requests_are_recorded_and_poll_ids_increment_across_runs(
    spark, tmp_path, fake_api
):
    rows = [
        {"roster_id": roster_id, "pos": 0, "latitude": roster_id}
        for roster_id in (1, 2, 3)
    ]
    for _ in range(2):
        api.land_responses(
            frame(spark, "locations", rows), "http://api.invalid", tmp_path, fake_api
        )
    responses = collect_records(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), "poll_id"
    )
    assert [row["poll_id"] for row in responses] == [1, 2, 3, 4, 5, 6]
    assert [row["http_status"] for row in responses] == [429, None, 200] * 2


def test_end_to_end_from_default_cities_to_dashboard(
    spark, tmp_path, run, fake_api, capsys
):
    landing_dir, topic_dir, store_dir = (
        tmp_path / name for name in ("landed", "topics", "store")
    )
    api.land_responses(
        inputs.default_locations(spark), "http://api.invalid", landing_dir, fake_api
    )
    run(
        f"produce --responses {landing_dir} --topic-folder {topic_dir} --checkpoint {tmp_path}/done --once"
    )
    run(f"consume --topic-folder {topic_dir} --store {store_dir} --from-start --once")
    run(
        f"refresh --store {store_dir} --output {tmp_path}/panels --city London --fahrenheit"
    )
    output = capsys.readouterr().out
    assert "London: SEVERE - Unknown | Extreme heat (51.5°C)" in output
    assert "124.7" in output and "Paris" not in output
    assert WeatherStore(spark, store_dir).tables().current.count() == 10


def test_batch_commands(spark, data_root, tmp_path, run, capsys):
    data_dir = f"{data_root}/sf0.001"
    store_args = f"--store {tmp_path}/store --now {NOW.isoformat()}"
    run(f"backfill --readings {data_dir}/readings.parquet {store_args}")
    run(f"expire {store_args}")
    assert capsys.readouterr().out == ""
    run(
        f"query kpi_summary {data_dir} --now {NOW.isoformat()} --output {tmp_path}/kpis"
    )
    stored_kpis_df = WeatherStore(spark, tmp_path / "store").tables().kpi_summary()
    assert collect_records(spark.read.parquet(f"{tmp_path}/kpis")) == collect_records(
        stored_kpis_df
    )
    run(f"expire --store {tmp_path}/store --now {(NOW + DAY).isoformat()}")
    assert "day=2025-03-13" in capsys.readouterr().out


def test_builds_live_table_from_landed_readings(spark, tmp_path, run):
    readings(spark, [make_reading(), make_reading()]).write.parquet(
        f"{tmp_path}/landed/first"
    )
    run(
        f"keep latest-readings --readings {tmp_path}/landed --output {tmp_path}/live --once"
    )
    (row,) = collect_records(TableSet(spark, tmp_path / "live").read(LATEST_READINGS))
    assert row["reading_count"] == 2


def test_builds_live_table_from_topic(spark, tmp_path, run):
    responses = [
        make_response(poll_id, {"current": {"temperature_2m": poll_id}})
        for poll_id in (1, 2)
    ]
    write_feed(
        tmp_path,
        poll_responses=responses,
        locations=[{"roster_id": 1, "pos": 0, "city": "Avel"}],
    )
    input_args = f"--responses {tmp_path}/poll_responses.parquet --locations {tmp_path}/locations.parquet"
    run(f"publish {input_args} --topic-folder {tmp_path}/topics")
    run(
        f"keep latest-readings --topic-folder {tmp_path}/topics --output {tmp_path}/live --once"
    )
    (row,) = collect_records(TableSet(spark, tmp_path / "live").read(LATEST_READINGS))
    assert (row["temperature_c"], row["reading_count"]) == (2, 2)


def test_consumer_defaults_to_latest_offsets_and_thirty_second_trigger():
    args = build_parser().parse_args(
        "consume --kafka broker.invalid:9092 --store s".split()
    )
    assert (args.topic, args.every, args.from_start, args.once) == (
        "raw-weather",
        30,
        False,
        False,
    )


def test_watch_defaults_to_ten_second_refresh():
    assert build_parser().parse_args("watch --store s --output o".split()).every == 10


def test_live_tables_match_consumer_when_city_spans_two_partitions(
    spark, tmp_path, run
):
    stormy = make_message(900, sent(wind_speed_kmh=80), partition=0)
    calm = make_message(1, sent(wind_speed_kmh=5), partition=70_000, at=NOW + SECOND)
    FolderTopics(spark, tmp_path / "topics").publish(
        frame(spark, "topic_messages", [stormy, calm])
    )
    run(
        f"consume --topic-folder {tmp_path}/topics --store {tmp_path}/store --from-start --once"
    )
    for job in ("latest-readings", "country-kpis", "level-changes"):
        run(
            f"keep {job} --topic-folder {tmp_path}/topics --output {tmp_path}/live --once"
        )
    live_tables = TableSet(spark, tmp_path / "live")
    assert (
        WeatherStore(spark, tmp_path / "store").tables().current.first().wind_speed_kmh
        == 5
    )
    assert (
        live_tables.read(LATEST_READINGS).first().wind_speed_kmh
        == live_tables.read(COUNTRY_KPIS).first().max_wind_kmh
        == 5
    )
    assert [
        row["change_kind"]
        for row in collect_records(live_tables.read(LEVEL_CHANGES), "to_level")
    ] == ["cleared", "raised"]


def test_training_cutoff_is_configurable_and_empty_training_set_warns(
    tmp_path, run, caplog, capsys
):
    observed_at = NOW + 30 * DAY
    metrics = {
        "temperature_c": 9,
        "humidity_pct": 95,
        "precipitation_mm": 4,
        "wind_speed_kmh": 9,
        "weather_code": 63,
    }
    write_feed(
        tmp_path,
        readings=[
            {"ingest_seq": 1, **make_reading(observed_at=observed_at, **metrics)}
        ],
    )
    run(
        f"query infer_condition_group {tmp_path} --train-before {(observed_at + DAY).isoformat()}"
    )
    assert (
        "cloudy" not in capsys.readouterr().out
        and "Nothing to learn" not in caplog.text
    )
    run(f"query infer_condition_group {tmp_path}")
    assert "Nothing to learn" in caplog.text
