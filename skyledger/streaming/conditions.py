"""Streaming jobs that maintain the weather condition tables.

None of these jobs drops late readings. All of them are aggregations, so rows for a skewed city are
partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.alerts import level_name
from skyledger.functions.columns import alias_columns
from skyledger.functions.times import HOUR, floor_time, micros, add_interval
from skyledger.operators.messages import decode
from skyledger.operators.readings import (
    ARCHIVE_ORDER,
    classify_readings,
    is_usable,
    last_by,
)
from skyledger.rules import BATCH_INTERVAL, ALLOWED_LATENESS, NORMAL, SEVERE
from skyledger.schemas import (
    DOUBLE,
    INT,
    LONG,
    OBSERVATION,
    READINGS,
    STRING,
    TIMESTAMP,
    schema,
)
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tableset import Change, Table, TableSet, Version
from skyledger.streaming.runner import (
    deduplicate_stream,
    start_table_sink,
    start_multi_table_sink,
)

_NUM_CITY_SHARDS = 1024
_COUNTRY_COUNT_COLUMNS = ("city_count", "active_alerts", "severe_cities")


def _merge_hourly_stats(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per city and hour."""
    count_columns = ("reading_count", "alert_count", "late_count")
    temperature_count = F.sum("temperature_count")
    return parts.groupBy("city", "hour_start").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        *alias_columns(
            min_temp_c=F.min("min_temp_c"),
            avg_temp_c=F.try_divide(
                F.sum(F.col("avg_temp_c") * F.col("temperature_count")),
                temperature_count,
            ),
            max_temp_c=F.max("max_temp_c"),
            max_wind_kmh=F.max("max_wind_kmh"),
            temperature_count=temperature_count,
        ),
    )


LATEST_READINGS = Table(
    "latest_readings",
    schema(ingest_seq=LONG, **OBSERVATION, alert_level=STRING, reading_count=LONG),
    fold=partial(last_by, keys=["city"], order=["reading_count"]),
)
COUNTRY_KPIS = Table(
    "country_kpis",
    schema(
        country=STRING,
        city_count=LONG,
        active_alerts=LONG,
        severe_cities=LONG,
        avg_temp_c=DOUBLE,
        max_wind_kmh=DOUBLE,
    ),
)
# Mergeable partial aggregates of the same KPIs, per country and city hash shard.
_SHARD_KPIS = Table(
    "shard_kpis",
    schema(
        shard=INT,
        country=STRING,
        **dict.fromkeys(_COUNTRY_COUNT_COLUMNS, LONG),
        temperature_sum=DOUBLE,
        temperature_count=LONG,
        max_wind_kmh=DOUBLE,
    ),
)
_SHARDED_CITIES_SCHEMA = schema(
    shard=INT,
    city=STRING,
    ingest_seq=LONG,
    received_at=TIMESTAMP,
    country=STRING,
    rank=INT,
    temperature_c=DOUBLE,
    wind_speed_kmh=DOUBLE,
)
HOURLY_STATS = Table(
    "hourly_stats",
    schema(
        city=STRING,
        hour_start=TIMESTAMP,
        reading_count=LONG,
        alert_count=LONG,
        late_count=LONG,
        min_temp_c=DOUBLE,
        avg_temp_c=DOUBLE,
        max_temp_c=DOUBLE,
        max_wind_kmh=DOUBLE,
        temperature_count=LONG,
    ),
    dated_by="hour_start",
    fold=_merge_hourly_stats,
)
OPEN_HOURS = Table("open_hours", HOURLY_STATS.schema)
CLOSED_HOURS = Table("closed_hours", HOURLY_STATS.schema, dated_by="hour_start")
LATE_READINGS = Table("late_readings", READINGS, dated_by="received_at")
DISTINCT_OBSERVATIONS = Table(
    "distinct_observations", schema(**OBSERVATION), dated_by="observed_at"
)


def _append_updates(
    updates: DataFrame, tables: TableSet, table: Table, every: timedelta | None
) -> StreamingQuery:
    """Start a sink that appends only the rows updated by each micro-batch."""

    def build_change(base: Version, batch_df: DataFrame) -> Change:
        return base.append(table, batch_df)

    return start_table_sink(updates, tables, table.name, build_change, every)


def keep_latest_readings(
    readings: DataFrame,
    tables: TableSet,
    every: timedelta | None = BATCH_INTERVAL,
    order: Sequence[str] = ARCHIVE_ORDER,
) -> StreamingQuery:
    """Maintain `LATEST_READINGS`: the latest reading per city by `order`. City state never expires."""
    fields = [name for name in OBSERVATION if name != "city"]
    latest = F.max_by(F.struct("ingest_seq", "rank", *fields), F.struct(*order))
    state = (
        classify_readings(readings)
        .groupBy("city")
        .agg(*alias_columns(last=latest, reading_count=F.count("*")))
    )
    updates = state.select("city", "last.*", "reading_count").withColumn(
        "alert_level", level_name("rank")
    )
    return _append_updates(updates, tables, LATEST_READINGS, every)


def keep_country_kpis(
    readings: DataFrame,
    tables: TableSet,
    every: timedelta | None = BATCH_INTERVAL,
    order: Sequence[str] = ARCHIVE_ORDER,
) -> StreamingQuery:
    """Maintain `COUNTRY_KPIS`: per-country KPIs over the latest reading of each city.

    A maximum cannot be retracted when its reading is superseded, so cities are hashed into shards
    with their own partial aggregates, and each batch recomputes only the affected shards.
    """
    get_latest_per_city = partial(last_by, keys=["shard", "city"], order=order)
    cities_table = Table(
        "sharded_cities",
        _SHARDED_CITIES_SCHEMA,
        fold=get_latest_per_city,
        clustered_by=("shard",),
    )
    shard_aggs = alias_columns(
        city_count=F.count("*"),
        active_alerts=F.count_if(F.col("rank") > NORMAL),
        severe_cities=F.count_if(F.col("rank") == SEVERE),
        temperature_sum=F.sum("temperature_c"),
        temperature_count=F.count("temperature_c"),
        max_wind_kmh=F.max("wind_speed_kmh"),
    )
    country_aggs = alias_columns(
        **{name: F.sum(name) for name in _COUNTRY_COUNT_COLUMNS},
        avg_temp_c=F.try_divide(F.sum("temperature_sum"), F.sum("temperature_count")),
        max_wind_kmh=F.max("max_wind_kmh"),
    )

    def build_changes(
        base: Version, batch_df: DataFrame, touched: list[int]
    ) -> list[Change]:
        in_touched_shard = F.expr(f"shard IN ({', '.join(map(str, touched))})")
        latest_df = get_latest_per_city(
            base.read(cities_table).filter(in_touched_shard).unionByName(batch_df)
        )
        recomputed_kpis = latest_df.groupBy("shard", "country").agg(*shard_aggs)
        shard_kpis = checkpoint(
            base.read(_SHARD_KPIS)
            .filter(~in_touched_shard)
            .unionByName(recomputed_kpis)
        )
        return [
            base.append(cities_table, get_latest_per_city(batch_df)),
            base.replace(_SHARD_KPIS, shard_kpis),
            base.replace(
                COUNTRY_KPIS, shard_kpis.groupBy("country").agg(*country_aggs)
            ),
        ]

    sharded_df = classify_readings(readings).withColumn(
        "shard", F.pmod(F.hash("city"), F.lit(_NUM_CITY_SHARDS))
    )
    stream_df = sharded_df.select(*_SHARDED_CITIES_SCHEMA.names)
    return start_multi_table_sink(
        stream_df,
        tables,
        COUNTRY_KPIS.name,
        build_changes,
        every,
        touched=F.collect_set("shard"),
    )


def _to_partial_hourly_stats(readings: DataFrame, late_after: timedelta) -> DataFrame:
    """Convert each usable reading to a single-reading partial hourly aggregate."""
    temperature = F.col("temperature_c")
    hour_start = floor_time("observed_at", HOUR)
    return classify_readings(readings).select(
        "city",
        *alias_columns(
            hour_start=hour_start,
            reading_count=F.lit(1),
            alert_count=(F.col("rank") > NORMAL).cast("int"),
            late_count=(
                F.col("received_at") > add_interval(hour_start, HOUR + late_after)
            ).cast("int"),
            min_temp_c=temperature,
            avg_temp_c=temperature,
            max_temp_c=temperature,
            max_wind_kmh="wind_speed_kmh",
            temperature_count=temperature.isNotNull().cast("int"),
        ),
    )


def keep_hourly_stats(
    readings: DataFrame, tables: TableSet, every: timedelta | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Maintain `HOURLY_STATS`: statistics per city and UTC hour, updated when late readings arrive.

    A stateful aggregation would have to retain every hour indefinitely. These statistics are
    mergeable, so each batch appends its partial aggregates and the stream stays stateless.
    """

    def build_change(base: Version, batch_df: DataFrame) -> Change:
        return base.append(HOURLY_STATS, _merge_hourly_stats(batch_df))

    return start_table_sink(
        _to_partial_hourly_stats(readings, ALLOWED_LATENESS),
        tables,
        HOURLY_STATS.name,
        build_change,
        every,
    )


def read_hourly_stats(tables: TableSet) -> DataFrame:
    """Read the output of `keep_hourly_stats`, without the weight column used to merge averages."""
    return tables.read(HOURLY_STATS).drop("temperature_count")


def keep_closing_hours(
    readings: DataFrame,
    tables: TableSet,
    every: timedelta | None = BATCH_INTERVAL,
    late_after: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain hourly window statistics, finalizing each window `late_after` after it ends.

    Open windows are stored in `OPEN_HOURS`. Finalized windows are appended to `CLOSED_HOURS`, and
    later readings for them go to `LATE_READINGS`. The watermark is the maximum `received_at`. Spark's
    built-in watermark would track `observed_at`, so one bad timestamp would close every window, and
    it would drop late readings instead of routing them to a side output.
    """

    def is_window_closed(time_column: str, watermark: Column) -> Column:
        return watermark > F.unix_micros(floor_time(time_column, HOUR)) + micros(
            HOUR + late_after
        )

    def build_changes(base: Version, batch_df: DataFrame, newest: int) -> list[Change]:
        previous_watermark = base.counters.get("clock")
        watermark = (
            newest if previous_watermark is None else max(previous_watermark, newest)
        )
        is_late = is_window_closed(
            "observed_at",
            F.greatest(F.unix_micros("received_at"), F.lit(previous_watermark)),
        )
        on_time_stats = _to_partial_hourly_stats(batch_df.filter(~is_late), late_after)
        hourly_stats = checkpoint(
            _merge_hourly_stats(base.read(OPEN_HOURS).unionByName(on_time_stats))
        )
        is_closed = is_window_closed("hour_start", F.lit(watermark))
        return [
            base.append(CLOSED_HOURS, hourly_stats.filter(is_closed)),
            base.replace(OPEN_HOURS, hourly_stats.filter(~is_closed)),
            base.append(LATE_READINGS, batch_df.filter(is_late)),
            base.note(OPEN_HOURS, clock=watermark),
        ]

    max_received_at = F.max(F.unix_micros("received_at"))
    return start_multi_table_sink(
        readings.filter(is_usable()),
        tables,
        CLOSED_HOURS.name,
        build_changes,
        every,
        newest=max_received_at,
    )


def read_windowed_hourly_stats(tables: TableSet) -> DataFrame:
    """Read all windows from `keep_closing_hours`, with an `is_closed` flag and late reading counts."""
    version = tables.latest()
    late_counts = alias_columns(
        reading_count=F.lit(0), alert_count=F.lit(0), late_count=F.lit(1)
    )
    late_hour = floor_time("observed_at", HOUR).alias("hour_start")
    late_df = version.read(LATE_READINGS).select("city", late_hour, *late_counts)
    closed_df = _merge_hourly_stats(
        version.read(CLOSED_HOURS).unionByName(late_df, allowMissingColumns=True)
    )
    open_df = version.read(OPEN_HOURS).withColumn("is_closed", F.lit(False))
    city, hour_start, *stat_columns, _ = HOURLY_STATS.schema.names
    hourly_stats = closed_df.withColumn("is_closed", F.lit(True)).unionByName(open_df)
    return hourly_stats.select(city, hour_start, "is_closed", *stat_columns)


def keep_distinct_observations(
    messages: DataFrame, tables: TableSet, every: timedelta | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Maintain `DISTINCT_OBSERVATIONS`: the deduplicated observations from a topic."""
    observations = decode(messages).filter(is_usable()).select(*OBSERVATION)
    return _append_updates(
        deduplicate_stream(observations), tables, DISTINCT_OBSERVATIONS, every
    )
