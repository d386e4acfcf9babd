"""Store tests: atomic commits, retention, merges and file deletion rules."""

import re
from itertools import combinations, product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from skyledger import dashboard, session
from skyledger.functions.times import DAY, HOUR, MICROSECOND
from skyledger.operators import panels
from skyledger.operators.readings import last_by_hash_agg
from skyledger.operators.tables import DerivedTables
from skyledger.plans.moments import NOW
from skyledger.schemas import LONG, schema
from skyledger.sources import inputs, tableset
from skyledger.sources.archive import OBSERVATIONS, Archive
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.store import (
    BY_ARRIVAL,
    BY_OBSERVATION_TIME,
    UNUSABLE_READINGS,
    WeatherStore,
    last_id,
)
from skyledger.sources.tableset import Table, TableSet
from tests.counting import track_row_reads
from tests.feeds import (
    to_arrow_table,
    frame,
    make_message,
    make_reading,
    readings,
    collect_records,
    sent,
)

NUMBERS = Table("numbers", schema(id=LONG))
CUTOFF = NOW - DAY
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def sizes(store):
    tables = store.tables()
    return tables.current.count(), tables.history.count(), tables.alerts.count()


def read_ids_on_disk(folder):
    files = Path(folder).rglob("*.parquet")
    return sorted(
        value
        for file in files
        for value in pq.ParquetFile(file).read()["id"].to_pylist()
    )


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_missing_store_returns_empty_panels_and_is_not_created(spark, tmp_path):
    store = WeatherStore(spark, tmp_path / "absent")
    panel_dfs = dashboard.refresh_single_view(
        store, TableSet(spark, tmp_path / "panels"), NOW
    )
    cards = [
        row["card_value"]
        for row in collect_records(panel_dfs.pop("kpi_cards"), "card_position")
    ]
    assert cards == ["0", "N/A °C", "N/A km/h", "0", "0"]
    assert all(df.isEmpty() for df in panel_dfs.values())
    assert not (tmp_path / "absent").exists()


def test_single_view_applies_city_filter_time_range_and_units(spark, tmp_path):
    rows = [
        make_reading(city, NOW - hours * HOUR, temperature_c=40.0)
        for city in ("Avel", "Bree")
        for hours in (7, 5, 0)
    ]
    store = WeatherStore(spark, tmp_path / "store")
    store.backfill(readings(spark, rows), NOW)
    mtimes_before = get_file_mtimes(tmp_path / "store")
    output = TableSet(spark, tmp_path / "panels")
    panel_dfs = dashboard.refresh_single_view(
        store, output, NOW, ["Bree"], hours=1, use_fahrenheit=True
    )
    assert [
        (row["city"], row["temperature"])
        for row in collect_records(panel_dfs["chart_series"])
    ] == [("Bree", 104)]
    assert panel_dfs["alert_feed"].count() == 2
    assert [
        row["Temp (°F)"] for row in collect_records(panel_dfs["display_table"])
    ] == [104]
    cards = [
        row["card_value"]
        for row in collect_records(panel_dfs["kpi_cards"], "card_position")
    ]
    assert cards == ["2", "104.0 °F", "N/A mph", "2", "6"]
    assert [
        tuple(row.values()) for row in collect_records(panel_dfs["city_list"], "city")
    ] == [("Avel", 1), ("Bree", 2)]
    assert get_file_mtimes(tmp_path / "store") == mtimes_before


def test_reads_support_city_filter_and_rolling_or_midnight_cutoff(spark):
    rows = [
        make_reading(city, NOW - hours * HOUR, wind_speed_kmh=60)
        for city in ("Avel", "Bree")
        for hours in (16, 15, 6, -1)
    ]
    tables = DerivedTables(readings(spark, rows), NOW)

    def collect_ids(df):
        return [row["id"] for row in collect_records(df)]

    assert collect_ids(tables.history_range(NOW, cities=[])) == [2, 6, 3, 7]
    assert collect_ids(
        tables.history_range(NOW, 1, ["Bree", "bree"], from_midnight=True)
    ) == [5, 6, 7]
    assert collect_ids(tables.recent_alerts(NOW, ["Avel"])) == [3, 2]
    assert [
        row["city"] for row in collect_records(tables.current_conditions(["Bree"]))
    ] == ["Bree"]


def test_panels_handle_missing_columns(spark):
    df = readings(spark, [make_reading(temperature_c=1.0)]).select(
        "temperature_c", "city"
    )
    assert panels.build_display_table(df).columns == ["City", "Temp (°C)"]
    assert len(panels.IMPERIAL.labels) == 11
    (alert,) = collect_records(panels.format_alerts(df.drop("city")))
    actual = (alert["heading"], alert["colour"], alert["alert_message"])
    assert actual == ("ADVISORY | Unknown - ", "blue", "No details")


def test_backfill_is_idempotent(spark, tmp_path):
    rows = [
        make_reading(wind_speed_kmh=60),
        make_reading("Old", CUTOFF - HOUR),
        make_reading(None),
        {},
    ]
    store = WeatherStore(spark, tmp_path)
    for _ in range(2):
        store.backfill(readings(spark, rows), NOW)
        assert sizes(store) == (2, 1, 1)
    assert store.read(UNUSABLE_READINGS).count() == 2


def test_backfill_does_not_rescan_archive_for_alerts_and_ids(spark, tmp_path):
    archive_df, read_counter = track_row_reads(
        readings(spark, [make_reading(wind_speed_kmh=60)]).coalesce(1)
    )
    store = WeatherStore(spark, tmp_path)
    store.backfill(archive_df, NOW)
    assert sizes(store) == (1, 1, 1)
    assert read_counter.value == 3


def test_backfill_keeps_duplicates_and_includes_expired_readings_in_last_id(
    spark, tmp_path
):
    high_wind_row = make_reading(wind_speed_kmh=60)
    rows = [
        high_wind_row,
        high_wind_row | {"ingest_seq": 0},
        high_wind_row | {"city": "", "observed_at": CUTOFF},
        make_reading(wind_speed_kmh=float("inf"), temperature_c=float("nan")),
        high_wind_row | {"observed_at": CUTOFF - MICROSECOND},
        high_wind_row | {"city": None},
        high_wind_row | {"observed_at": None},
    ]
    store = WeatherStore(spark, tmp_path)
    assert last_id(store.backfill(readings(spark, rows), NOW)) == 4
    suffix = ": ADVISORY - Unknown | High winds (60.0 km/h)"
    alerts = [
        (row["id"], row["alert_message"])
        for row in collect_records(store.tables().alerts, "id")
    ]
    assert alerts == [(0, f"Avel{suffix}"), (0, f"Avel{suffix}"), (2, suffix)]
    assert last_id(store.backfill(readings(spark, []), NOW)) == 0
    assert sizes(store) == (0, 0, 0)


def test_backfill_rolls_back_when_alerts_write_fails(spark, tmp_path):
    def fail_on_alerts(table_name):
        if table_name == "weather_alerts":
            raise OSError("Failure made up for the test")

    WeatherStore(spark, tmp_path).backfill(
        readings(spark, [make_reading(wind_speed_kmh=60)]), NOW
    )
    paths_before = get_file_mtimes(tmp_path).keys()
    failing_store = WeatherStore(spark, tmp_path, after_write=fail_on_alerts)
    with pytest.raises(OSError, match="made up"):
        failing_store.backfill(
            readings(spark, [make_reading(), make_reading("Bree")]), NOW
        )
    assert get_file_mtimes(tmp_path).keys() == paths_before
    assert sizes(failing_store) == (1, 1, 1)


def test_purge_removes_expired_rows_from_data_files(spark, tmp_path):
    timestamps = [CUTOFF - 3 * DAY, CUTOFF - MICROSECOND, CUTOFF, NOW + DAY, None]
    store = WeatherStore(spark, tmp_path)
    store.load_logs(
        readings(
            spark,
            [make_reading(observed_at=ts, wind_speed_kmh=60) for ts in timestamps],
        )
    )
    for _ in range(2):
        store.purge(NOW)
        assert read_ids_on_disk(tmp_path / "weather_history") == [2, 3, 4]
        assert read_ids_on_disk(tmp_path / "weather_alerts") == [2, 3, 4]
    assert store.leftovers() == []


def test_folders_from_previous_run_are_reported_but_not_deleted_or_copied(
    spark, tmp_path
):
    rows = [
        make_reading(observed_at=ts) for ts in (CUTOFF - DAY, CUTOFF - HOUR, CUTOFF)
    ]
    WeatherStore(spark, tmp_path).load(readings(spark, rows))
    paths_before = get_file_mtimes(tmp_path).keys()
    reopened_store = WeatherStore(spark, tmp_path)
    reopened_store.purge(NOW)
    assert sizes(reopened_store) == (1, 1, 0)
    assert paths_before <= get_file_mtimes(tmp_path).keys()
    assert [read_ids_on_disk(folder) for folder in reopened_store.leftovers()] == [[0]]
    assert read_ids_on_disk(tmp_path / "weather_history") == [0, 1, 2]


def test_log_files_are_sorted_by_city_then_time(spark, tmp_path):
    rows = [
        make_reading(city, NOW - hours * HOUR, wind_speed_kmh=60)
        for hours in (1, 2)
        for city in ("Bree", "Avel")
    ]
    WeatherStore(spark, tmp_path).load(readings(spark, rows).coalesce(1))
    for table_name in ("weather_history", "weather_alerts"):
        (file,) = (tmp_path / table_name).rglob("*.parquet")
        assert pq.ParquetFile(file).read()["id"].to_pylist() == [3, 1, 2, 0]


def test_each_task_sorts_only_a_small_input_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SORTED_SPLIT_BYTES", 1024, raising=False)
    rows = [make_reading(ingest_seq=seq, wind_speed_kmh=60) for seq in range(2000)]
    pq.write_table(
        to_arrow_table("readings", rows),
        tmp_path / "readings.parquet",
        row_group_size=500,
    )
    isolated_spark = spark.newSession()
    WeatherStore(isolated_spark, tmp_path / "store").load_logs(
        inputs.readings(isolated_spark, tmp_path)
    )
    for table_name in ("weather_history", "weather_alerts"):
        folder = tmp_path / "store" / table_name
        assert [
            pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")
        ] == [500] * 4
        assert read_ids_on_disk(folder) == list(range(2000))
    assert isolated_spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


@pytest.mark.parametrize(
    ("configured", "for_logs"), [("1g", str(16 << 20)), ("2m", "2m")]
)
def test_load_caps_split_size_only_while_writing_logs(
    spark, tmp_path, configured, for_logs
):
    isolated_spark = spark.newSession()
    split_sizes = {}
    isolated_spark.conf.set(MAX_PARTITION_BYTES_KEY, configured)

    def record_split_size(table_name):
        split_sizes[table_name] = isolated_spark.conf.get(MAX_PARTITION_BYTES_KEY)

    store = WeatherStore(isolated_spark, tmp_path, after_write=record_split_size)
    store.load(readings(isolated_spark, [make_reading(wind_speed_kmh=60)]))
    assert split_sizes["weather_history"] == split_sizes["weather_alerts"] == for_logs
    assert (
        split_sizes["current_weather"]
        == isolated_spark.conf.get(MAX_PARTITION_BYTES_KEY)
        == configured
    )
    assert sizes(store) == (1, 1, 1)


def test_retire_matches_city_names_exactly_and_rerun_is_noop(spark, tmp_path):
    store = WeatherStore(spark, tmp_path)
    store.load(
        readings(
            spark,
            [make_reading(city, wind_speed_kmh=60) for city in ("", "Avel", "avel")],
        )
    )
    locations_df = frame(
        spark, "locations", [{"city": city} for city in ("Avel", "Avel", "", None)]
    )
    first_version = store.retire(locations_df)
    assert sizes(store) == (2, 2, 2)
    assert [
        (row["id"], row["city"]) for row in collect_records(store.tables().alerts, "id")
    ] == [(0, ""), (1, "Avel")]
    assert store.retire(locations_df).number == first_version.number


def test_reader_snapshot_is_isolated_from_merge_commits(spark, tmp_path):
    store = WeatherStore(spark, tmp_path)
    store.restore_current(
        frame(spark, "saved_snapshot", [make_reading(temperature_c=1.0)])
    )
    snapshot_df = store.tables().current
    late_df = readings(spark, [make_reading(observed_at=CUTOFF)])

    def collect_temperatures(df):
        return [row["temperature_c"] for row in collect_records(df)]

    store.merge_current(late_df, BY_OBSERVATION_TIME)
    assert collect_temperatures(store.tables().current) == [1.0]
    store.merge_current(late_df)
    assert collect_temperatures(store.tables().current) == [None]
    assert collect_temperatures(snapshot_df) == [1.0]


@pytest.mark.parametrize("order", [BY_ARRIVAL, BY_OBSERVATION_TIME])
def test_merge_hash_aggregates_before_any_sort(
    spark, tmp_path, monkeypatch, capsys, order
):
    store = WeatherStore(spark, tmp_path)
    monkeypatch.setattr(
        store, "commit", lambda base, changes: changes[0].rows.explain()
    )
    store.merge_current(readings(spark, [make_reading(), make_reading()]), order)
    *_, first_operator = re.findall(
        r"\w*Aggregate|Sort|Exchange", capsys.readouterr().out
    )
    assert first_operator == "HashAggregate"


def test_last_by_hash_agg_handles_full_timestamp_and_sequence_range(spark):
    boundary_values = [None, -(2**63), -1, 0, 1, 2**62 - 2, 2**62 - 1, 2**62, 2**63 - 1]
    pairs = list(combinations(product(boundary_values, repeat=2), 2))
    rows = [
        (key, *pair[index], (1.0, None)[index])
        for key, pair in enumerate(pairs)
        for index in (0, 1, 0)
    ]
    df = spark.createDataFrame(rows, "key long, micros long, seq long, value double")
    df = df.selectExpr("*", "timestamp_micros(micros) AS time")
    result = (
        last_by_hash_agg(df, ["key"], ["time", "seq"])
        .drop("time")
        .orderBy("key")
        .collect()
    )
    assert result == [(key, *latest, None) for key, (_, latest) in enumerate(pairs)]


def test_stale_writer_cannot_commit(spark, tmp_path):
    tables = TableSet(spark, tmp_path)
    base = tables.latest()
    tables.commit(base, [base.append(NUMBERS, spark.range(1))])
    with pytest.raises(RuntimeError, match="Another writer"):
        tables.commit(base, [base.append(NUMBERS, spark.range(5))])
    assert tables.read(NUMBERS).count() == 1


def test_small_appends_are_compacted_and_old_versions_vacuumed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tableset, "MAX_SMALL_PARTS", 3)
    tables = TableSet(spark, tmp_path, keep_versions=1)
    for row_id in range(8):
        base = tables.latest()
        tables.commit(
            base, [base.append(NUMBERS, spark.range(row_id, row_id + 1, 1, 1))]
        )
    assert [row["id"] for row in collect_records(tables.read(NUMBERS), "id")] == list(
        range(8)
    )
    assert len(list((tmp_path / "numbers").iterdir())) == 2
    assert len(list((tmp_path / "versions").glob("*.json"))) == 2


def test_archive_catch_up_is_idempotent(spark, tmp_path):
    archive = Archive(spark, tmp_path)
    archive.add(readings(spark, [make_reading(temperature_c=1.0)]))
    payloads = [
        sent(temperature_c=2),
        sent("Bree", temperature_c=3),
        sent("Bree", temperature_c=4),
    ]
    messages_df = frame(
        spark,
        "topic_messages",
        [make_message(*indexed_payload) for indexed_payload in enumerate(payloads)],
    )
    for _ in range(2):
        archive.catch_up(messages_df)
        assert [
            row["temperature_c"]
            for row in collect_records(archive.read(OBSERVATIONS), "city")
        ] == [1, 4]


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    isolated_spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert Path(create_scratch_folder(isolated_spark, "trial")).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "trial"
        )
