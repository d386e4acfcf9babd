"""Alert aggregations: episodes, incidents, durations, causes and level changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.alerts import HAZARD_METRICS, hazard_ranks, level_name
from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.times import (
    DAY,
    SECOND,
    micros,
    micros_between,
    micros_into_bucket,
    time_bucket_index,
    utc_day,
)
from skyledger.operators.ordered import (
    aggregate_runs,
    time_block,
    with_balanced_blocks,
    with_offset_rows,
)
from skyledger.operators.readings import (
    ARCHIVE_ORDER,
    filter_alerts,
    classify_readings,
    deduplicate_readings,
)
from skyledger.rules import LEVELS, NORMAL, READING_LIFETIME, SEVERE, WARNING

# Thresholds to backtest for each hazard, from least to most severe.
CANDIDATE_THRESHOLDS = {
    "heat": [25 + 2.5 * step for step in range(11)],
    "cold": [-5 - 2.5 * step for step in range(11)],
    "wind": [20 + 10.0 * step for step in range(11)],
    "precipitation": [2.5 * step for step in range(11)],
}


def find_alert_episodes(readings: DataFrame) -> DataFrame:
    """Return runs of consecutive alerts per city, ended by a normal reading or a gap of over an hour."""
    rank = F.col("rank")
    level_timestamps = {
        f"first_{LEVELS[level]}_at": F.when(rank == level, F.col("observed_at"))
        for level in (SEVERE, WARNING)
    }
    series = deduplicate_readings(readings).withColumns(
        {"on_alert": rank > NORMAL, **level_timestamps}
    )
    aggregates = {
        "rank": F.max,
        "wind_speed_kmh": F.max,
        **dict.fromkeys(level_timestamps, F.min),
    }
    runs = aggregate_runs(
        series, ["city"], "observed_at", ["on_alert"], aggregates, READING_LIFETIME
    )
    return runs.filter("on_alert").select(
        "city",
        "started_at",
        "ended_at",
        *alias_columns(
            reading_count="row_count",
            peak_level=level_name(rank),
            peak_at=F.coalesce(*level_timestamps, "started_at"),
            max_wind_kmh="wind_speed_kmh",
        ),
    )


def time_at_levels(readings: DataFrame) -> DataFrame:
    """Return the seconds spent at each alert level per city and day.

    A reading is valid until the next one, for at most an hour.
    """
    series = deduplicate_readings(readings).select("city", "observed_at", "rank")
    series = with_offset_rows(
        series, ["city"], "observed_at", time_block(), ["observed_at"], {"next": 1}
    )
    duration = F.least(
        micros_between("observed_at", "next.observed_at"),
        F.lit(micros(READING_LIFETIME)),
    )
    until_midnight = micros(DAY) - micros_into_bucket("observed_at", DAY)
    day = utc_day("observed_at")
    daily_durations = F.array(
        make_struct(observed_day=day, micros=F.least(duration, until_midnight)),
        make_struct(observed_day=F.date_add(day, 1), micros=duration - until_midnight),
    )
    seconds_by_level = {
        f"{level}_seconds": F.sum(
            F.when(F.col("rank") == rank, F.col("micros")).otherwise(0)
        )
        / micros(SECOND)
        for rank, level in enumerate(LEVELS)
    }
    return (
        series.select("city", "rank", F.inline(daily_durations))
        .filter(F.col("micros") > 0)
        .groupBy("city", "observed_day")
        .agg(*alias_columns(**seconds_by_level))
    )


def causes(readings: DataFrame) -> DataFrame:
    """Count alerts per day, level and cause.

    A hazard counts as a cause if it alone would trigger the reading's alert level.
    """
    triggering_hazards = [
        F.when(rank == F.col("rank"), hazard) for hazard, rank in hazard_ranks().items()
    ]
    return (
        filter_alerts(readings)
        .withColumn("causes", F.split(F.concat_ws(",", *triggering_hazards), ","))
        .select(
            "city",
            *alias_columns(
                observed_day=utc_day("observed_at"),
                alert_level=level_name("rank"),
                is_sole=F.array_size("causes") == 1,
                cause=F.explode_outer("causes"),
            ),
        )
        .groupBy("observed_day", "alert_level", "cause")
        .agg(
            *alias_columns(
                reading_count=F.count("*"),
                sole_count=F.count_if("is_sole"),
                city_count=F.count_distinct("city"),
            )
        )
    )


def backtest_thresholds(
    readings: DataFrame,
    thresholds: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the readings, cities and city-days that each candidate threshold would flag.

    All thresholds are evaluated in a single scan and exploded into rows only after the readings
    have been aggregated to city-days.
    """
    candidates = [
        (hazard, float(limit))
        for hazard, limits in thresholds.items()
        for limit in limits
    ]

    def breaches_threshold(hazard: str, limit: float) -> Column:
        value = F.col(HAZARD_METRICS[hazard])
        return value < limit if hazard == "cold" else value > limit

    candidate_counts = [
        make_struct(
            flagged=F.count_if(breaches_threshold(hazard, limit)),
            measured=F.count(HAZARD_METRICS[hazard]),
        )
        for hazard, limit in candidates
    ]
    sums = alias_columns(flagged=F.sum("flagged"), measured=F.sum("measured"))
    flagged_group_count = F.count_if(F.col("flagged") > 0)
    totals = (
        classify_readings(readings)
        .groupBy("city", time_bucket_index("observed_at", DAY))
        .agg(F.array(*candidate_counts).alias("tallies"))
        .select("city", F.posexplode_outer("tallies").alias("trial", "tally"))
        .select("city", "trial", "tally.*")
        .groupBy("trial", "city")
        .agg(*sums, flagged_group_count.alias("days"))
        .groupBy("trial")
        .agg(*sums, *alias_columns(days=F.sum("days"), cities=flagged_group_count))
    )
    candidate_array = F.array(
        *[
            make_struct(hazard=F.lit(h), threshold=F.lit(limit))
            for h, limit in candidates
        ]
    )
    candidate_ids = readings.sparkSession.range(len(candidates), numPartitions=1).toDF(
        "trial"
    )
    return (
        candidate_ids.join(totals, "trial", "left")
        .withColumn("listed", candidate_array[F.col("trial")])
        .select(
            "listed.*",
            *alias_columns(
                reading_count=F.zeroifnull("flagged"),
                city_count=F.zeroifnull("cities"),
                city_days=F.zeroifnull("days"),
                flagged_share=F.try_divide("flagged", "measured"),
            ),
        )
    )


def hourly_incidents(alerts: DataFrame) -> DataFrame:
    """Pre-aggregate alerts into one partial incident per city and hour.

    A city's alerts within the same hour always belong to the same incident.
    """
    return (
        alerts.groupBy(
            "city", time_bucket_index("observed_at", READING_LIFETIME).alias("hour")
        )
        .agg(
            *alias_columns(
                started_at=F.min("observed_at"),
                ended_at=F.max("observed_at"),
                alert_count=F.count("*"),
                severe_count=F.count_if(F.col("rank") == SEVERE),
                rank=F.max("rank"),
            )
        )
        .drop("hour")
    )


def merge_incidents(partial_incidents: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge incidents that overlap or are at most an hour apart, per city and `extra_keys`.

    A city has at most two partial incidents per hour, regardless of its alert count.
    """
    keys = ["city", *extra_keys]
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_incident = micros_between(previous_max_end, "started_at") <= micros(
        READING_LIFETIME
    )
    return (
        partial_incidents.withColumn(
            "opens", F.when(continues_incident, 0).otherwise(1)
        )
        .withColumn("incident", F.sum("opens").over(window))
        .groupBy(*keys, "incident")
        .agg(
            *alias_columns(
                started_at=F.min("started_at"),
                ended_at=F.max("ended_at"),
                alert_count=F.sum("alert_count"),
                severe_count=F.sum("severe_count"),
                rank=F.max("rank"),
            )
        )
        .drop("incident", *extra_keys)
    )


def level_changes(
    readings: DataFrame, initial_levels: DataFrame, order: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Return the classified `readings` that change their city's alert level when sorted by `order`.

    `initial_levels` provides each city's starting `rank`; missing cities default to normal.
    """
    seed_rows = initial_levels.select("city", "rank", F.lit(-1).alias("block"))
    df = with_balanced_blocks(
        readings.withColumn("arrival", F.struct(*order)), order[0]
    )
    df = df.unionByName(seed_rows, allowMissingColumns=True)
    df = with_offset_rows(df, ["city"], "arrival", "block", ["rank"], {"previous": -1})
    old_rank = F.coalesce("previous.rank", F.lit(NORMAL))
    new_rank = F.col("rank")
    change_kind = (
        F.when(old_rank == NORMAL, "raised")
        .when(new_rank == NORMAL, "cleared")
        .when(new_rank > old_rank, "escalated")
        .otherwise("eased")
    )
    return df.filter(F.col("ingest_seq").isNotNull() & (old_rank != new_rank)).select(
        "ingest_seq",
        "city",
        "observed_at",
        *alias_columns(
            from_level=level_name(old_rank),
            to_level=level_name(new_rank),
            change_kind=change_kind,
        ),
    )
