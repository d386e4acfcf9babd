"""Summaries of the archive by day, country, hour and map cell."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.alerts import describe_code, level_name
from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.numbers import is_plausible
from skyledger.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    add_interval,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from skyledger.operators.readings import (
    classify_readings,
    latest_per_city,
    last_arrival_aggs,
    deduplicate_readings,
)
from skyledger.rules import NORMAL, RETENTION

MAP_CELL_DEGREES = (1, 5, 20)
# Each ranking's metric, and the sign that makes the most extreme value sort first.
EXTREMES = {
    "hottest": ("temperature_c", -1),
    "coldest": ("temperature_c", 1),
    "windiest": ("wind_speed_kmh", -1),
}


def _with_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("observed_day", utc_day("observed_at"))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Summarise temperature, maximum gust, most frequent condition and worst alert level per city and day."""
    by_code = (
        _with_day(deduplicate_readings(readings))
        .groupBy("city", "observed_day", "weather_code")
        .agg(
            *alias_columns(
                readings=F.count("*"),
                low=F.min("temperature_c"),
                high=F.max("temperature_c"),
                total=F.sum("temperature_c"),
                measured=F.count("temperature_c"),
                gust=F.max("wind_gusts_kmh"),
                rank=F.max("rank"),
            )
        )
    )
    code_frequency = F.when(
        F.col("weather_code").isNotNull(), F.struct("readings", "weather_code")
    )
    # One shuffle by city serves both the daily aggregation and the previous-day window.
    daily_stats = (
        by_code.repartition("city")
        .groupBy("city", "observed_day")
        .agg(
            *alias_columns(
                reading_count=F.sum("readings"),
                min_temp_c=F.min("low"),
                max_temp_c=F.max("high"),
                avg_temp_c=F.try_divide(F.sum("total"), F.sum("measured")),
                max_gust_kmh=F.max("gust"),
                main_condition=describe_code(F.max(code_frequency)["weather_code"]),
                worst_level=level_name(F.max("rank")),
            )
        )
    )
    prev_day_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("observed_day"))
        .rangeBetween(-1, -1)
    )
    change = F.col("max_temp_c") - F.max("max_temp_c").over(prev_day_window)
    return daily_stats.withColumn("max_temp_change_c", change)


def country_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate by country and day with all subtotals, weighting every city equally.

    Readings are pre-aggregated by city and day, so only those rows are expanded into the four grouping sets.
    """
    city_days = (
        _with_day(classify_readings(readings))
        .groupBy("country", "observed_day", "city")
        .agg(
            *alias_columns(
                readings=F.count("*"),
                total=F.sum("temperature_c"),
                measured=F.count("temperature_c"),
                wind=F.max("wind_speed_kmh"),
                rank=F.max("rank"),
            )
        )
    )
    grains = {
        "country_day": ["country", "observed_day"],
        "country": ["country"],
        "day": ["observed_day"],
        "total": [],
    }
    grouping_sets = [["city", *keys] for keys in grains.values()]
    city_stats = city_days.groupingSets(
        grouping_sets, "city", "country", "observed_day"
    ).agg(
        F.elt(F.grouping_id().cast("int") + 1, *map(F.lit, grains)).alias("grain"),
        *alias_columns(
            readings=F.sum("readings"),
            mean=F.try_divide(F.sum("total"), F.sum("measured")),
            wind=F.max("wind"),
            rank=F.max("rank"),
        ),
    )
    return city_stats.groupBy("grain", "country", "observed_day").agg(
        *alias_columns(
            reading_count=F.sum("readings"),
            city_count=F.count("*"),
            alert_cities=F.count_if(F.col("rank") > NORMAL),
            avg_temp_c=F.avg("mean"),
            max_wind_kmh=F.max("wind"),
        )
    )


def daily_extremes(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` hottest, coldest and windiest cities per day, ignoring implausible values."""

    def build_extreme_agg(category: str, metric: str, sign: int) -> Column:
        candidate = make_struct(
            order=F.col(metric) * sign, reached_at="observed_at", extreme_value=metric
        )
        return make_struct(
            category=F.lit(category),
            best=F.min(F.when(is_plausible(metric), candidate)),
        )

    extremes = F.array(
        *[build_extreme_agg(category, *spec) for category, spec in EXTREMES.items()]
    )
    # With a limit on the rank, Spark keeps only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("observed_day", "category").orderBy(
        "best.order", "city"
    )
    return (
        _with_day(deduplicate_readings(readings))
        .groupBy("observed_day", "city")
        .agg(extremes.alias("extremes"))
        .select("observed_day", "city", F.inline_outer("extremes"))
        .filter(F.col("best").isNotNull())
        .withColumn("city_rank", F.row_number().over(rank_window))
        .filter(F.col("city_rank") <= top_n)
        .select(
            "observed_day",
            "category",
            "city_rank",
            "city",
            "best.extreme_value",
            "best.reached_at",
        )
    )


def map_grid(
    readings: DataFrame, cell_degrees: Sequence[int] = MAP_CELL_DEGREES
) -> DataFrame:
    """Aggregate current conditions per non-empty map cell, for each cell size."""
    cells = [
        make_struct(
            cell_degrees=F.lit(size),
            cell_row=F.floor(F.col("latitude") / size),
            cell_column=F.floor(F.col("longitude") / size),
        )
        for size in cell_degrees
    ]
    return (
        latest_per_city(classify_readings(readings).drop("country"))
        .dropna(subset=["latitude", "longitude"])
        .select("*", F.inline(F.array(*cells)))
        .groupBy("cell_degrees", "cell_row", "cell_column")
        .agg(
            *alias_columns(
                city_count=F.count("*"),
                alert_cities=F.count_if(F.col("rank") > NORMAL),
                worst_level=level_name(F.max("rank")),
                avg_temp_c=F.avg("temperature_c"),
                max_wind_kmh=F.max("wind_speed_kmh"),
            )
        )
    )


def kpi_timeline(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute point-in-time KPIs at each full hour from `start` through `end`.

    To avoid reprocessing readings for every hour, each is reduced to its validity interval. Identical
    intervals are merged, and only the merged intervals are exploded into hours.
    """
    first_hour = -((EPOCH - start) // HOUR)
    last_hour = (end - EPOCH) // HOUR
    valid_from = time_bucket_index(
        add_interval("received_at", HOUR - MICROSECOND), HOUR
    )
    received = classify_readings(readings).withColumn(
        "since", F.greatest(valid_from, F.lit(first_hour))
    )
    received = received.filter(F.col("since") <= last_hour)

    value_cols = ["ingest_seq", "temperature_c", "wind_speed_kmh", "rank"]
    city_window = Window.partitionBy("city").orderBy("since")
    latest_intervals = (
        received.groupBy("city", "since")
        .agg(*last_arrival_aggs(*value_cols))
        .select(
            "since",
            (F.lead("since", 1, last_hour + 1).over(city_window) - 1).alias("until"),
            F.max(F.struct(*value_cols)).over(city_window).alias("shown"),
        )
    )
    retained_until = F.least(
        time_bucket_index(add_interval("observed_at", RETENTION), HOUR),
        F.lit(last_hour),
    )
    retention_intervals = (
        received.groupBy("since", retained_until.alias("until"))
        .agg(F.count("*").alias("points"))
        .filter(F.col("since") <= F.col("until"))
    )
    hour_spine = readings.sparkSession.range(
        first_hour, last_hour + 1, numPartitions=1
    ).toDF("hour")
    return (
        latest_intervals.unionByName(retention_intervals, allowMissingColumns=True)
        .withColumn("hour", F.explode(F.sequence("since", "until")))
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(time_bucket_start("hour", HOUR).alias("as_of"))
        .agg(
            *alias_columns(
                city_count=F.count("shown"),
                avg_temp_c=F.avg("shown.temperature_c"),
                max_wind_kmh=F.max("shown.wind_speed_kmh"),
                active_alerts=F.count_if(F.col("shown.rank") > NORMAL),
                data_points=F.zeroifnull(F.sum("points")),
            )
        )
    )
