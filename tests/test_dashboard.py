"""Tests for the data a dashboard refresh scans and its handling of edge-case rows."""

import pyarrow.parquet as pq

from skyledger import dashboard
from skyledger.functions.times import DAY, HOUR
from skyledger.operators import panels
from skyledger.operators.tables import DerivedTables, WeatherTables
from skyledger.plans.consuming import live_dashboard
from skyledger.plans.moments import NOW
from skyledger.sources.store import WeatherStore
from tests.counting import track_row_reads
from tests.feeds import (
    frame,
    make_message,
    make_reading,
    readings,
    collect_records,
    sent,
    write_feed,
)


def view(view_id, cities=None):
    return {
        "view_id": view_id,
        "cities": cities,
        "range_hours": 6,
        "use_fahrenheit": False,
    }


def test_cards_and_charts_reuse_history_count(spark):
    tables = DerivedTables(readings(spark, [make_reading()]).coalesce(1), NOW)
    tables.history, rows_read = track_row_reads(tables.history)
    panel_dfs = dashboard.build_panels(
        frame(spark, "dashboard_views", [view(1)]), tables, tables, NOW
    )
    assert [
        len(panel_dfs[name].collect()) for name in ("kpi_cards", "chart_series")
    ] == [5, 1]
    assert rows_read.value == 2


def test_counts_edge_case_rows_and_views_and_prunes_old_alert_partitions(
    spark, tmp_path
):
    windy_reading = make_reading(wind_speed_kmh=60)
    overrides = [{}, {"ingest_seq": 0}, {"city": None}, {"observed_at": None}]
    overrides += [{"observed_at": NOW - hours * HOUR} for hours in (6, 20, 50)]
    store = WeatherStore(spark, tmp_path)
    store.load_logs(readings(spark, [windy_reading | fields for fields in overrides]))
    recent_tables, full_tables = dashboard._read_store(store, NOW - DAY, NOW)
    assert not any(
        f"day={(NOW - DAY).date()}" in path
        for path in recent_tables.alerts.inputFiles()
    )

    views = [
        view(1),
        view(2, ["Avel", None]),
        view(2, ["Avel"]),
        view(3, ["Bree"]),
        view(None),
    ]
    panel_dfs = dashboard.build_panels(
        frame(spark, "dashboard_views", views), recent_tables, full_tables, NOW
    )
    assert {
        row["card_value"]
        for row in collect_records(panel_dfs["kpi_cards"].filter("card_position = 5"))
    } == {"7"}
    summary_df = panels.summarize_panels(panel_dfs).select(
        "view_id", "table_rows", "series_rows", "alert_rows"
    )
    assert sorted(summary_df.collect()) == [(1, 0, 3, 3), (2, 0, 6, 6), (3, 0, 0, 0)]


def test_live_summary_reads_only_required_panels(spark, tmp_path):
    data_dir = write_feed(
        tmp_path, topic_messages=[make_message(0, sent())], dashboard_views=[view(1)]
    )
    scanned_panels = {
        path.split("/")[-3]
        for path in live_dashboard(spark, data_dir, [NOW]).inputFiles()
    }
    assert scanned_panels - {"city_list"} == {
        "kpi_cards",
        "current_table",
        "chart_series",
        "alert_feed",
    }


def test_city_list_is_written_in_order_without_extra_shuffle(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    current_df = session.range(500).selectExpr("md5(string(id)) as city")
    city_list_df = WeatherTables(current_df, current_df, current_df).city_list()
    city_list_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    city_list_df.write.parquet(str(tmp_path / "choices"))
    files = sorted(tmp_path.rglob("*.parquet"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["list_position"] for row in written_rows] == list(range(1, 501))
    assert [row["city"] for row in written_rows] == sorted(
        row.city for row in current_df.collect()
    )
