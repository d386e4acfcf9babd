"""Batch queries that initialize, load, upsert and apply retention to the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.functions.times import timestamp_lit, utc_day
from skyledger.operators.readings import compact
from skyledger.plans.moments import NOW, SECOND_LOAD_FROM
from skyledger.schemas import DERIVED
from skyledger.sources import inputs
from skyledger.sources.archive import OBSERVATIONS, Archive
from skyledger.sources.scratch import (
    checkpoint,
    create_scratch_folder,
    materialize_parquet,
)
from skyledger.sources.store import (
    ALERTS,
    BY_ARRIVAL,
    BY_OBSERVATION_TIME,
    CURRENT,
    LOGS,
    WEATHER_TABLES,
    WeatherStore,
    get_merge_actions,
    read_weather_tables,
)
from skyledger.sources.tableset import Table, Version


def _new_store(spark: SparkSession) -> WeatherStore:
    """Return an uninitialized store at a new scratch path."""
    return WeatherStore(spark, f"{create_scratch_folder(spark, 'store')}/weather")


def _union_tables_with_day(version: Version, tables: Sequence[Table]) -> DataFrame:
    """Union the given tables, adding `table_name` and `observed_day` columns."""
    table_dfs = [
        version.read(table).select(
            "city", "observed_at", "alert_level", F.lit(table.name).alias("table_name")
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, table_dfs).withColumn(
        "observed_day", utc_day("observed_at")
    )


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's rows and columns when the store is missing, created, loaded and restarted."""
    store = _new_store(spark)
    versions_by_stage = {"missing": store.latest()}
    versions_by_stage["created"] = store.create()
    versions_by_stage["loaded"] = store.load(inputs.readings(spark, data_dir))
    versions_by_stage["restarted"] = WeatherStore(spark, store.root.path).create()

    count_dfs = []
    for stage, version in versions_by_stage.items():
        snapshot = read_weather_tables(version)
        for table, table_df in zip(
            WEATHER_TABLES, (snapshot.current, snapshot.history, snapshot.alerts)
        ):
            agg_exprs = alias_columns(
                stage=F.lit(stage),
                table_name=F.lit(table.name),
                row_count=F.count("*"),
                column_count=F.lit(len(table_df.columns)),
            )
            count_dfs.append(table_df.agg(*agg_exprs))
    return reduce(DataFrame.unionByName, count_dfs)


def backfill_store(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill the three tables from the archive and aggregate each by day and alert level."""
    version = _new_store(spark).backfill(inputs.readings(spark, data_dir), now)
    return (
        _union_tables_with_day(version, WEATHER_TABLES)
        .groupBy("table_name", "observed_day", "alert_level")
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                city_count=F.count_distinct("city"),
                first_at=F.min("observed_at"),
                last_at=F.max("observed_at"),
            )
        )
    )


def append_alerts(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_LOAD_FROM
) -> DataFrame:
    """Append the archive's alerts to the alert log in two batches, with consecutive IDs across both."""
    store = _new_store(spark)
    readings_df = inputs.readings(spark, data_dir)
    is_first_batch = F.col("received_at") < timestamp_lit(second_load_from)
    for batch_df in (
        readings_df.filter(is_first_batch),
        readings_df.filter(~is_first_batch),
    ):
        store.append_numbered_alerts(batch_df)
    columns = (
        "id",
        "ingest_seq",
        "city",
        "observed_at",
        "alert_level",
        "alert_message",
    )
    return store.read(ALERTS).select(*columns)


def _merge_into_snapshot(
    spark: SparkSession, data_dir: str, order: Sequence[str]
) -> DataFrame:
    store = _new_store(spark)
    version_before = store.restore_current(inputs.saved_snapshot(spark, data_dir))
    return get_merge_actions(
        version_before, store.merge_current(inputs.readings(spark, data_dir), order)
    )


def upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings into the saved snapshot, keeping the last ingested row for each city."""
    return _merge_into_snapshot(spark, data_dir, BY_ARRIVAL)


def upsert_current_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings into the saved snapshot by event time, so late data never overwrites newer rows."""
    return _merge_into_snapshot(spark, data_dir, BY_OBSERVATION_TIME).drop(*DERIVED)


def expire_logs(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Purge rows older than 24 hours from both logs and return daily row counts before and after."""
    store = _new_store(spark)
    group_keys = ["table_name", "observed_day"]
    loaded_df = _union_tables_with_day(
        store.load_logs(inputs.readings(spark, data_dir)), LOGS
    )
    counts_before_df = checkpoint(loaded_df.groupBy(*group_keys).count())
    retained_df = _union_tables_with_day(store.purge(now), LOGS)
    return (
        counts_before_df.unionByName(retained_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                rows_before=F.sum("count"),
                rows_after=F.count_if(F.col("count").isNull()),
                oldest_kept_at=F.min("observed_at"),
            )
        )
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive by city and observation time, keeping the last ingested row."""
    return materialize_parquet(compact(inputs.readings(spark, data_dir)), "compacted")


def retire_cities(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Delete cities that are not in any roster from a store and count the remaining rows per city."""
    store = _new_store(spark)
    store.restore_current(inputs.saved_snapshot(spark, data_dir))
    version_before = store.load(inputs.readings(spark, data_dir), now)
    version_after = store.retire(inputs.locations(spark, data_dir))

    before_df = _union_tables_with_day(version_before, WEATHER_TABLES).withColumn(
        "remains", F.lit(False)
    )
    after_df = _union_tables_with_day(version_after, WEATHER_TABLES).withColumn(
        "remains", F.lit(True)
    )
    is_retained = F.col("remains")
    table_name = F.col("table_name")
    retained_counts = [
        F.count_if(is_retained & (table_name == table.name)) for table in WEATHER_TABLES
    ]
    was_current = ~is_retained & (table_name == CURRENT.name)
    return (
        before_df.unionByName(after_df)
        .groupBy("city")
        .agg(
            *alias_columns(
                is_retired=retained_counts[0] == 0,
                **{
                    name: F.max(F.when(was_current, F.col(name)))
                    for name in ("observed_at", "alert_level")
                },
                **dict(
                    zip(("current_rows", "history_rows", "alert_rows"), retained_counts)
                ),
                removed_rows=F.count_if(~is_retained) - F.count_if(is_retained),
            )
        )
    )


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert topic observations missing from the archive and return merge statistics per city."""
    archive = Archive(spark, create_scratch_folder(spark, "archive"))
    archive.add(inputs.readings(spark, data_dir))
    incoming_df = archive.catch_up(inputs.topic_messages(spark, data_dir))
    matched_df = incoming_df.filter("was_stored").select("city", "message_count")
    was_added = F.col("msg_offset").isNotNull()
    return (
        archive.read(OBSERVATIONS)
        .unionByName(matched_df, allowMissingColumns=True)
        .groupBy("city")
        .agg(
            *alias_columns(
                rows_before=F.count("ingest_seq"),
                rows_added=F.count_if(was_added),
                rows_after=F.count("observed_at"),
                known_messages=F.zeroifnull(F.sum("message_count")),
                max_added_temp_c=F.max(F.when(was_added, F.col("temperature_c"))),
            )
        )
    )
