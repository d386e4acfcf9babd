"""Weather that spans many cities: alert regions, storm systems and storm tracks.

Storms are tracked on a grid of one-degree, one-hour cells. Readings are aggregated to cells first, so
graph size is bounded by geography and time and does not grow with the number of readings.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.alerts import hazard_ranks, level_name
from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.geo import (
    AXES,
    great_circle_metres,
    initial_bearing_degrees,
    latitude_of,
    longitude_of,
    position,
)
from skyledger.functions.times import HOUR, time_bucket_index, time_bucket_start
from skyledger.operators.components import with_component
from skyledger.operators.proximity import join_within_distance, with_cluster
from skyledger.operators.readings import classify_readings, latest_per_city
from skyledger.rules import NORMAL
from skyledger.sources.scratch import checkpoint

REGION_LINK_METRES = 50_000
# A city within this distance of a storm cell's projected position in an hour is in the storm's path.
PATH_RADIUS_METRES = 60_000
# A storm's motion is measured over up to this many preceding hours of its track.
MOTION_HOURS = 2
# A storm whose centre has moved no further than this has no heading.
STATIONARY_METRES = 100

_CELL_KEYS = ["hour", "row", "column"]
_COORDINATES = ["latitude", "longitude"]


def find_alert_regions(
    readings: DataFrame, link_metres: float = REGION_LINK_METRES
) -> DataFrame:
    """Cluster nearby cities with active alerts into regions, returning one row per city."""
    latest = latest_per_city(
        classify_readings(readings).select("city", "ingest_seq", "rank", *_COORDINATES)
    )
    cities = with_cluster(latest.filter(F.col("rank") > NORMAL).dropna(), link_metres)
    # Checkpoint the aggregates into a plain table, so Spark can split the skewed join for a huge region.
    regions = checkpoint(
        cities.groupBy("cluster").agg(
            *alias_columns(
                region_name=F.min("city"),
                region_cities=F.count("*"),
                region_level=level_name(F.max("rank")),
            )
        )
    )
    members = cities.select("cluster", "city", level_name("rank").alias("alert_level"))
    return members.join(regions, "cluster").drop("cluster")


def _mean_position(point: Column) -> Column:
    return make_struct(**{axis: F.avg(point[axis]) for axis in AXES})


def _project_to_surface(point: Column) -> Column:
    return position(latitude_of(point), longitude_of(point))


def _get_stormy_cities(readings: DataFrame) -> DataFrame:
    """Aggregate readings with high wind, heavy precipitation or thunderstorms by cell and city."""
    ranks = hazard_ranks()
    is_stormy = (
        F.greatest(ranks["wind"], ranks["precipitation"], ranks["thunderstorm"])
        > NORMAL
    )
    cell_cols = alias_columns(
        hour=time_bucket_index("observed_at", HOUR),
        row=F.floor("latitude"),
        column=F.pmod(F.floor("longitude"), F.lit(360)),
    )
    return checkpoint(
        classify_readings(readings)
        .filter(is_stormy)
        .dropna(subset=_COORDINATES)
        .groupBy(*cell_cols, "city")
        .agg(
            *alias_columns(
                first_seq=F.min("ingest_seq"),
                started_at=F.min("observed_at"),
                ended_at=F.max("observed_at"),
                reading_count=F.count("*"),
                max_wind_kmh=F.max("wind_speed_kmh"),
                position=_mean_position(position()),
            )
        )
    )


def _build_storm_cells(stormy_cities: DataFrame) -> DataFrame:
    """Return one row per storm cell, using its minimum `ingest_seq` as the `node` ID."""
    aggs = alias_columns(
        node=F.min("first_seq"), position=_mean_position(F.col("position"))
    )
    return stormy_cities.groupBy(*_CELL_KEYS).agg(*aggs)


def _shift_cells(rows: DataFrame, offsets: list[tuple[int, int, int]]) -> DataFrame:
    """Replicate each row once per (hour, row, column) offset, shifting its cell keys by that offset."""
    offsets_sql = ", ".join(
        f"struct({hours}, {north}, {east})" for hours, north, east in offsets
    )
    exploded = rows.select(
        "*", F.inline(F.expr(f"array({offsets_sql})")).alias("hours", "north", "east")
    )
    return exploded.withColumns(
        {
            "hour": F.col("hour") + F.col("hours"),
            "row": F.try_add("row", "north"),
            "column": F.pmod(F.col("column") + F.col("east"), F.lit(360)),
        }
    ).drop("hours", "north", "east")


def _find_adjacent_pairs(
    cells: DataFrame, label_col: str, hours: tuple[int, ...]
) -> DataFrame:
    """Return labels `a` and `b` for each pair of adjacent cells, where `b` is later by an offset in `hours`."""
    offsets = [
        offset
        for offset in product(hours, (-1, 0, 1), (-1, 0, 1))
        if offset > (0, 0, 0)
    ]
    shifted = _shift_cells(
        cells.select(*_CELL_KEYS, F.col(label_col).alias("a")), offsets
    )
    return shifted.join(
        cells.select(*_CELL_KEYS, F.col(label_col).alias("b")), _CELL_KEYS
    ).select("a", "b")


def storm_systems(readings: DataFrame) -> DataFrame:
    """Summarise storm systems: connected components of storm cells adjacent in space and time."""
    stormy_cities = _get_stormy_cities(readings)
    cells = _build_storm_cells(stormy_cities).drop("position")
    cells = with_component(
        cells, "node", _find_adjacent_pairs(cells, "node", hours=(0, 1)), "system"
    )
    return (
        stormy_cities.join(cells, _CELL_KEYS)
        .groupBy("system")
        .agg(
            *alias_columns(
                system_id=F.min("first_seq"),
                started_at=F.min("started_at"),
                ended_at=F.max("ended_at"),
                reading_count=F.sum("reading_count"),
                cell_count=F.count_if(F.col("first_seq") == F.col("node")),
                city_count=F.count_distinct("city"),
                max_wind_kmh=F.max("max_wind_kmh"),
            )
        )
        .drop("system")
    )


@dataclass(frozen=True)
class StormTrackingResult:
    """Result of `track_storms`: `storms` has a row per storm and hour, `warnings` a row per city in its path."""

    storms: DataFrame
    warnings: DataFrame

    def tracks(self) -> DataFrame:
        """Return one row per storm and `next_city` in its path, with a null city if there is none."""
        cities_in_path = self.warnings.select(
            "storm_id", F.col("city").alias("next_city"), "off_path_km"
        )
        return self.storms.join(cities_in_path, "storm_id", "left")


def track_storms(readings: DataFrame) -> StormTrackingResult:
    """Track storms from hour to hour.

    A storm is a connected component of adjacent storm cells within one hour. Storms in consecutive
    hours are linked if they are adjacent, and share a track if each is the other's largest overlap.
    Any other link is a split or a merge, recorded as a storm ID in `split_from` or `merges_into`.
    Heading and speed come from the path of the storm's centre, and the cities in its path are found
    by extrapolating its cells one hour ahead.
    """
    stormy_cities = _get_stormy_cities(readings)
    cells = _build_storm_cells(stormy_cities)
    components = with_component(
        cells, "node", _find_adjacent_pairs(cells, "node", hours=(0,)), "patch"
    )
    storm_id = F.min("node").over(Window.partitionBy("patch"))
    cells = checkpoint(
        components.select(*_CELL_KEYS, "position", storm_id.alias("storm_id"))
    )
    storms = (
        stormy_cities.join(cells.drop("position"), _CELL_KEYS)
        .groupBy("storm_id", "hour")
        .agg(
            *alias_columns(
                centre=_project_to_surface(_mean_position(F.col("position"))),
                city_count=F.count_distinct("city"),
                max_wind_kmh=F.max("max_wind_kmh"),
            )
        )
    )
    storms = checkpoint(_with_motion(_with_lineage(storms, cells)))
    city_locations = (
        classify_readings(readings).select("city", "ingest_seq", *_COORDINATES).dropna()
    )
    return StormTrackingResult(
        storms=storms.select(
            "storm_id",
            "track_id",
            time_bucket_start("hour", HOUR).alias("hour_start"),
            "event",
            "split_from",
            "merges_into",
            *alias_columns(
                latitude=latitude_of("centre"), longitude=longitude_of("centre")
            ),
            "city_count",
            "max_wind_kmh",
            "heading_deg",
            "speed_kmh",
        ),
        warnings=checkpoint(
            _find_cities_in_path(
                storms, cells, latest_per_city(city_locations), stormy_cities
            )
        ),
    )


def _with_lineage(storms: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each storm's `track`, originating `event`, `split_from` and `merges_into`."""

    def is_largest_overlap(partition_col: str, tiebreak_col: str) -> Column:
        overlap_window = Window.partitionBy(partition_col).orderBy(
            F.desc("count"), tiebreak_col
        )
        return F.row_number().over(overlap_window) == 1

    overlaps = (
        _find_adjacent_pairs(cells, "storm_id", hours=(1,)).groupBy("a", "b").count()
    )
    edges = checkpoint(
        overlaps.withColumns(
            {
                "is_heir": is_largest_overlap("a", "b"),
                "is_parent": is_largest_overlap("b", "a"),
            }
        )
    )
    is_main_child = F.col("is_heir")
    is_main_parent = F.col("is_parent")
    origins = edges.groupBy(F.col("b").alias("storm_id")).agg(
        *alias_columns(
            sources=F.count("*"),
            split_from=F.max(F.when(is_main_parent & ~is_main_child, F.col("a"))),
        )
    )
    merges = edges.filter(is_main_child & ~is_main_parent).select(
        *alias_columns(storm_id="a", merges_into="b")
    )
    event = (
        F.when(F.col("sources").isNull(), "formed")
        .when(F.col("split_from").isNotNull(), "split")
        .when(F.col("sources") > 1, "merged")
        .otherwise("continued")
    )
    return (
        with_component(
            storms, "storm_id", edges.filter(is_main_child & is_main_parent), "track"
        )
        .join(origins, "storm_id", "left")
        .join(merges, "storm_id", "left")
        .withColumn("event", event)
    )


def _with_motion(storms: DataFrame) -> DataFrame:
    """Add `track_id` and, from a track's second hour on, heading, speed and hourly `drift`."""
    track_window = Window.partitionBy("track").orderBy("hour")
    start = F.first(F.struct("hour", "centre")).over(
        track_window.rowsBetween(-MOTION_HOURS, -1)
    )
    elapsed_hours = F.col("hour") - F.col("start.hour")
    centre = F.col("centre")
    start_centre = F.col("start.centre")
    distance_metres = great_circle_metres(start_centre, centre)
    motion_cols = {
        "heading_deg": F.when(
            distance_metres > STATIONARY_METRES,
            initial_bearing_degrees(start_centre, centre),
        ),
        "speed_kmh": distance_metres / 1000 / elapsed_hours,
        "drift": make_struct(
            **{
                axis: (centre[axis] - start_centre[axis]) / elapsed_hours
                for axis in AXES
            }
        ),
    }
    tracked_storms = storms.withColumns(
        {"track_id": F.first("storm_id").over(track_window), "start": start}
    )
    return tracked_storms.withColumns(motion_cols)


def _find_cities_in_path(
    storms: DataFrame, cells: DataFrame, cities: DataFrame, stormy_cities: DataFrame
) -> DataFrame:
    """Find cities near each storm's cells as projected one hour ahead, excluding cities already stormy."""
    drift = F.col("drift")
    next_position = make_struct(
        **{axis: F.col("position")[axis] + F.zeroifnull(drift[axis]) for axis in AXES}
    )
    projected_cells = cells.join(
        storms.select("storm_id", "track_id", "drift"), "storm_id"
    ).select(
        "storm_id",
        "track_id",
        "hour",
        _project_to_surface(next_position).alias("position"),
    )
    city_positions = checkpoint(cities.select("city", position().alias("position")))
    return (
        join_within_distance(projected_cells, city_positions, PATH_RADIUS_METRES)
        .groupBy("storm_id", "track_id", "hour", "city")
        .agg(F.round(F.min("metres") / 1000, 3).alias("off_path_km"))
        .join(stormy_cities, ["hour", "city"], "left_anti")
        .select(
            "storm_id",
            "track_id",
            time_bucket_start(F.col("hour") + 1, HOUR).alias("expected_hour"),
            "city",
            "off_path_km",
        )
    )
