"""Alert tables maintained incrementally from a stream of readings.

Stateful processing keyed by city would send a hot key's entire batch to one task. These jobs instead
merge each micro-batch into the stored results, using the same skew-resistant operators as the batch jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.alerts import level_name
from skyledger.functions.columns import alias_columns
from skyledger.functions.times import (
    HOUR,
    add_interval,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from skyledger.operators import alerting, viewers
from skyledger.operators.readings import (
    ARCHIVE_ORDER,
    filter_alerts,
    classify_readings,
    last_by,
)
from skyledger.rules import ALERT_PANEL_HOURS, BATCH_INTERVAL, NORMAL
from skyledger.schemas import INT, LONG, STRING, TIMESTAMP, schema
from skyledger.sources.tableset import Change, Table, TableSet, Version
from skyledger.streaming.runner import (
    deduplicate_stream,
    start_table_sink,
    start_multi_table_sink,
)

PANEL_SIZES = Table(
    "alert_panel_sizes",
    schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        alert_level=STRING,
        alert_count=LONG,
        city_count=LONG,
        newest_at=TIMESTAMP,
    ),
)
# Incidents are split at UTC midnight so that a batch rewrites only the affected day partitions.
DAILY_INCIDENTS = Table(
    "daily_incidents",
    schema(
        city=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        alert_count=LONG,
        severe_count=LONG,
        rank=INT,
    ),
    dated_by="started_at",
)
LEVEL_CHANGES = Table(
    "level_changes",
    schema(
        ingest_seq=LONG,
        city=STRING,
        observed_at=TIMESTAMP,
        from_level=STRING,
        to_level=STRING,
        change_kind=STRING,
    ),
)
CITIES_ON_ALERT = Table("cities_on_alert", schema(city=STRING, rank=INT))
VIEW_ALERT_COUNTS = Table(
    "view_alert_counts",
    schema(
        view_id=LONG,
        alert_level=STRING,
        alert_count=LONG,
        last_ingest_seq=LONG,
        last_city=STRING,
    ),
    fold=viewers.add_up_deliveries,
)


def keep_panel_sizes(
    readings: DataFrame, tables: TableSet, every: timedelta | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Maintain `PANEL_SIZES`: alert and distinct city counts per level in six-hour windows sliding hourly.

    Structured Streaming does not support distinct counts, so the stream emits increments: one per
    alert, and one per city the first time it appears in a given window and level.
    """
    keys = ["window_start", "alert_level"]
    hour = time_bucket_index("observed_at", HOUR)
    alerts = (
        filter_alerts(readings)
        .withColumn(
            "first_hour", F.explode(F.sequence(hour - (ALERT_PANEL_HOURS - 1), hour))
        )
        .withColumns(
            {
                "window_start": time_bucket_start("first_hour", HOUR),
                "alert_level": level_name("rank"),
            }
        )
    )
    alert_increments = alerts.select(
        *keys, *alias_columns(alert_count=F.lit(1), newest_at="observed_at")
    )
    city_increments = deduplicate_stream(alerts.select(*keys, "city")).withColumn(
        "city_count", F.lit(1)
    )

    def build_change(base: Version, batch_df: DataFrame) -> Change:
        aggregations = alias_columns(
            window_end=add_interval("window_start", ALERT_PANEL_HOURS * HOUR),
            alert_count=F.sum("alert_count"),
            city_count=F.sum("city_count"),
            newest_at=F.max("newest_at"),
        )
        combined_df = base.read(PANEL_SIZES).unionByName(
            batch_df, allowMissingColumns=True
        )
        return base.replace(PANEL_SIZES, combined_df.groupBy(*keys).agg(*aggregations))

    increments = alert_increments.unionByName(
        city_increments.drop("city"), allowMissingColumns=True
    )
    return start_table_sink(increments, tables, PANEL_SIZES.name, build_change, every)


def keep_incidents(
    readings: DataFrame, tables: TableSet, every: timedelta | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Maintain each city's incidents, extending and merging them as alerts arrive in any order."""

    def build_changes(base: Version, batch_df: DataFrame) -> list[Change]:
        hourly_df = alerting.hourly_incidents(batch_df)
        days = base.days_touched(
            DAILY_INCIDENTS, batch_df.select(*alias_columns(started_at="observed_at"))
        )
        combined_df = base.read(DAILY_INCIDENTS, days).unionByName(hourly_df)
        merged_df = alerting.merge_incidents(
            combined_df.withColumn("day", utc_day("started_at")), "day"
        )
        return [base.replace(DAILY_INCIDENTS, merged_df, days)]

    alerts = filter_alerts(readings).select("city", "observed_at", "rank")
    return start_multi_table_sink(
        alerts, tables, DAILY_INCIDENTS.name, build_changes, every
    )


def read_incidents(tables: TableSet) -> DataFrame:
    """Read the incidents stored by `keep_incidents`, merging those split at midnight."""
    incidents = alerting.merge_incidents(tables.read(DAILY_INCIDENTS))
    return incidents.withColumn("peak_level", level_name("rank")).drop("rank")


def keep_level_changes(
    readings: DataFrame,
    tables: TableSet,
    every: timedelta | None = BATCH_INTERVAL,
    order: Sequence[str] = ARCHIVE_ORDER,
) -> StreamingQuery:
    """Append to `LEVEL_CHANGES` whenever a reading changes its city's alert level."""

    def build_changes(base: Version, batch_df: DataFrame) -> list[Change]:
        previous_levels = base.read(CITIES_ON_ALERT)
        batch_levels = last_by(batch_df, ["city"], order).select("city", "rank")
        updated_levels = previous_levels.join(
            batch_levels, "city", "left_anti"
        ).unionByName(batch_levels)
        return [
            base.append(
                LEVEL_CHANGES, alerting.level_changes(batch_df, previous_levels, order)
            ),
            base.replace(
                CITIES_ON_ALERT, updated_levels.filter(F.col("rank") > NORMAL)
            ),
        ]

    classified_df = classify_readings(readings).select(
        "ingest_seq", "received_at", "city", "observed_at", "rank"
    )
    return start_multi_table_sink(
        classified_df, tables, LEVEL_CHANGES.name, build_changes, every
    )


def keep_view_alert_counts(
    readings: DataFrame,
    tables: TableSet,
    views: DataFrame,
    every: timedelta | None = BATCH_INTERVAL,
) -> StreamingQuery:
    """Maintain `VIEW_ALERT_COUNTS`: the number of alerts per level delivered to each open dashboard."""

    def build_changes(base: Version, batch_df: DataFrame) -> list[Change]:
        delivery_counts = viewers.add_up_deliveries(
            viewers.summarize_deliveries(views, batch_df)
        )
        return [base.append(VIEW_ALERT_COUNTS, delivery_counts)]

    return start_multi_table_sink(
        viewers.filter_deliverable_alerts(readings),
        tables,
        VIEW_ALERT_COUNTS.name,
        build_changes,
        every,
    )
