"""Point-in-time readings, history counts and alert deliveries for dashboard views.

The city with the most readings is also selected by the most views, so joining views to readings would
be quadratic. These jobs pre-aggregate the readings and look up a running aggregate for each view. When
only totals are needed, views that select all cities share one total and skip the per-city join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.alerts import is_alert, level_name
from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.times import (
    DAY,
    HOUR,
    floor_div,
    floor_time,
    subtract_hours,
    timestamp_lit,
    micros,
    micros_between,
    seconds_between,
    add_interval,
    time_bucket_index,
)
from skyledger.functions.units import to_fahrenheit
from skyledger.operators.ordered import max_by_aggregate, with_running_aggregates
from skyledger.operators.readings import (
    filter_alerts,
    classify_readings,
    last_arrival_aggs,
)
from skyledger.operators.selection import (
    join_cities,
    join_totals,
    with_all_cities_group,
)
from skyledger.rules import ALERT_PANEL_HOURS


def replay_views(views: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the current reading for each view and selected city, as of the view's `opened_at`."""
    reading_cols = ["observed_at", "temperature_c", "rank"]
    classified = classify_readings(readings)
    # Collapse readings received before the first view was opened: only the last one per city matters.
    effective_at = F.greatest("received_at", views.agg(F.min("opened_at")).scalar())
    reading_events = (
        classified.withColumn("at", effective_at)
        .groupBy("city", "at")
        .agg(*last_arrival_aggs("ingest_seq", *reading_cols))
    )
    view_events = join_cities(views, classified.select("city").distinct()).select(
        "view_id", "use_fahrenheit", "city", F.col("opened_at").alias("at")
    )
    timeline = reading_events.unionByName(view_events, allowMissingColumns=True)
    aggs = {
        "ingest_seq": F.max,
        **dict.fromkeys(reading_cols, max_by_aggregate("ingest_seq")),
    }
    as_of_df = with_running_aggregates(timeline, ["city"], "at", aggs).dropna(
        subset=["view_id", "ingest_seq"]
    )
    celsius = F.col("temperature_c")
    return as_of_df.select(
        "view_id",
        "city",
        "ingest_seq",
        "observed_at",
        *alias_columns(
            temperature=F.when(
                F.col("use_fahrenheit"), to_fahrenheit(celsius)
            ).otherwise(celsius),
            alert_level=level_name("rank"),
            age_seconds=seconds_between("observed_at", "at"),
        ),
    )


def count_history_in_range(
    views: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Count each view's history rows since its exact cutoff and since the preceding UTC midnight.

    Every cutoff is either a whole number of hours from `now` or a midnight, so history is pre-aggregated
    into time buckets with those boundaries. Each bucket is entirely inside or outside any given range.
    """
    hours_from_now = floor_div(
        micros_between(timestamp_lit(now), "observed_at"), micros(HOUR)
    )
    buckets = history.groupBy(
        "city",
        *alias_columns(hour=hours_from_now, day=time_bucket_index("observed_at", DAY)),
    ).agg(
        *alias_columns(
            first_at=F.min("observed_at"),
            points=F.count("*"),
            alerts=F.count_if(is_alert()),
        )
    )
    buckets = (
        with_all_cities_group(buckets)
        .groupBy("city", "hour", "day")
        .agg(
            *alias_columns(
                first_at=F.min("first_at"),
                points=F.sum("points"),
                alerts=F.sum("alerts"),
            )
        )
    )
    cutoff = subtract_hours(now, "range_hours")
    ranges = views.withColumns(
        {"cutoff_at": cutoff, "midnight_at": floor_time(cutoff, DAY)}
    )

    def value_if_in_range(cutoff_col: str, value_col: str) -> Column:
        return F.when(F.col("first_at") >= F.col(cutoff_col), F.col(value_col))

    count_aggs = {
        "exact_points": F.sum(value_if_in_range("cutoff_at", "points")),
        "midnight_points": F.sum(value_if_in_range("midnight_at", "points")),
        "midnight_alerts": F.sum(value_if_in_range("midnight_at", "alerts")),
    }
    counts_by_view = (
        join_totals(ranges, buckets)
        .groupBy("view_id")
        .agg(
            *alias_columns(
                **count_aggs,
                first_at=F.min(value_if_in_range("midnight_at", "first_at")),
            )
        )
    )
    all_views = ranges.select("view_id", "cutoff_at", "midnight_at")
    return all_views.join(counts_by_view, "view_id", "left").fillna(0, list(count_aggs))


def filter_deliverable_alerts(readings: DataFrame) -> DataFrame:
    """Return the alerts that are still within the alert panel's lookback window when received."""
    is_recent = add_interval("observed_at", ALERT_PANEL_HOURS * HOUR) >= F.col(
        "received_at"
    )
    return (
        filter_alerts(readings)
        .filter(is_recent)
        .select("ingest_seq", "received_at", "city", "rank")
    )


def summarize_deliveries(views: DataFrame, alerts: DataFrame) -> DataFrame:
    """Aggregate the alerts received since each view was opened, by view, level and listed city.

    `alerts` is the output of `filter_deliverable_alerts`.
    """
    keys = ["city", "rank"]
    aggs = {
        "alert_count": F.sum,
        "last_ingest_seq": F.max,
        "last_city": max_by_aggregate("last_ingest_seq"),
    }
    alert_cols = alias_columns(
        at="received_at",
        alert_count=F.lit(1),
        last_ingest_seq="ingest_seq",
        last_city="city",
    )
    alerts = with_all_cities_group(alerts.select(*keys, *alert_cols))
    alert_events = alerts.groupBy(*keys, "at").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )
    view_events = (
        join_totals(views, alerts.groupBy(*keys).agg(F.max("at").alias("last_at")))
        .filter(F.col("opened_at") <= F.col("last_at"))
        .select("view_id", *keys, F.col("opened_at").alias("at"))
    )
    timeline = alert_events.unionByName(view_events, allowMissingColumns=True)
    return (
        with_running_aggregates(timeline, keys, "at", aggs, backwards=True)
        .filter(F.col("view_id").isNotNull())
        .select("view_id", *aggs, level_name("rank").alias("alert_level"))
    )


def add_up_deliveries(rows: DataFrame) -> DataFrame:
    """Roll up the output of `summarize_deliveries`, or of this function, to one row per view and level."""
    latest_alert = F.max(
        make_struct(last_ingest_seq="last_ingest_seq", last_city="last_city")
    )
    return (
        rows.groupBy("view_id", "alert_level")
        .agg(*alias_columns(alert_count=F.sum("alert_count"), last=latest_alert))
        .select("view_id", "alert_level", "alert_count", "last.*")
    )
