"""Exact distance searches that avoid all-pairs comparisons in dense areas.

Locations are indexed in an Earth-centred grid of cubes, so the poles and the date line need no
special handling, and are matched by equi-joins with the cube as join key.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns, make_struct
from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    arc_to_chord_metres,
    to_grid_cell,
    great_circle_metres,
    length,
    position,
    chord_distance_metres,
)
from skyledger.operators.components import with_component
from skyledger.operators.skew import spread_join
from skyledger.sources.scratch import checkpoint

MAX_SPARSE_CUBE_SITES = 16
_MICROMETRE = 1e-6
# Within a cube of 2^-2 metres, every distance rounds to zero metres.
_FINEST_SCALE = -2
# Number of subdivisions per axis when a cube is refined.
_SPLIT_FACTOR = 4


def _explode_candidate_cubes(
    df: DataFrame, radius: Column | float, cube_size: Column | float
) -> DataFrame:
    """Explode each row into one row per `cube` that may hold a point within `radius` of its `position`."""
    for axis in AXES:
        centre = F.col("position")[axis]
        cube_indices = F.sequence(
            F.floor((centre - radius) / cube_size),
            F.floor((centre + radius) / cube_size),
        )
        df = df.withColumn(axis, F.explode(cube_indices))
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    return df.withColumn("cube", F.struct(*AXES)).drop(*AXES).hint("merge")


def join_within_distance(
    probes: DataFrame, locations: DataFrame, radius_metres: float
) -> DataFrame:
    """Join each probe to the locations within `radius_metres`. Both need `position`; locations also `city`.

    The cost is linear in the number of locations as long as the probes are spread out, like grid cells.
    Locations in a dense cube are distributed across many tasks to mitigate skew.
    """
    cube_size = 2.0 * radius_metres
    indexed_df = locations.withColumns(
        {"cube": to_grid_cell("position", cube_size), "other": F.col("position")}
    )
    queries_df = _explode_candidate_cubes(probes, float(radius_metres), cube_size)
    return (
        spread_join(indexed_df.drop("position"), queries_df, ["cube"], "city")
        .withColumn("metres", great_circle_metres("position", "other"))
        .filter(F.col("metres") <= radius_metres)
        .drop("cube", "position", "other")
    )


def _top_n_by_name(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Keep each group's first `limit` cities by name. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("city"))
    return (
        df.withColumn("number", row_number)
        .filter(F.col("number") <= limit)
        .drop("number")
    )


def nearest_neighbours(cities: DataFrame, k: int, radius_metres: int) -> DataFrame:
    """Find each city's `k` nearest neighbours within `radius_metres`, breaking ties by ascending name.

    `cities` has one row per `city`, with `latitude` and `longitude`, and is read several times.
    Returns `city`, the rounded distance in `metres` and the `neighbour` row as a struct.

    Cubes have sides of 2^`scale` metres. The smallest cube that contains a city and `k` others gives
    an upper bound on its search radius, so a city in a dense area searches only a small region
    and the number of candidates per city does not grow with density.
    """
    max_scale = max(1, math.ceil(math.log2(radius_metres)))
    cube_size = F.pow(F.lit(2), "scale")
    positioned_df = cities.select(
        "city", *alias_columns(position=position(), neighbour=F.struct("*"))
    )
    points_df = positioned_df.drop("neighbour")

    def explode_scales(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "scale", F.explode(F.sequence(F.lit(_FINEST_SCALE), F.lit(max_scale)))
        )
        return df.withColumn("cube", to_grid_cell("position", cube_size))

    # Among cities at the same position, only the first k + 1 by name can be selected as neighbours.
    sites_df = _top_n_by_name(positioned_df, k + 1, "position")
    candidates_df = explode_scales(sites_df).select(
        "scale", "cube", "neighbour", F.col("position").alias("other")
    )
    top_cities_df = _top_n_by_name(
        explode_scales(points_df), k + 1, "scale", "cube"
    ).withColumn(
        "is_enough", F.count("*").over(Window.partitionBy("scale", "cube")) > k
    )
    min_scales_df = (
        top_cities_df.filter(~F.col("is_enough"))
        .groupBy("city")
        .agg((F.max("scale") + 1).alias("enough"))
    )
    # Add one metre to include all cities whose rounded distance ties with the k-th neighbour's.
    search_radius = (
        F.least(F.pow(F.lit(2), "enough") * math.sqrt(3), F.lit(float(radius_metres)))
        + 1
    )
    queries_df = points_df.join(min_scales_df, "city").withColumns(
        {
            "reach": search_radius,
            "scale": F.least(F.col("enough") + 1, F.lit(max_scale)),
        }
    )
    pairs_df = _explode_candidate_cubes(queries_df, F.col("reach"), cube_size).join(
        candidates_df, ["scale", "cube"]
    )
    pairs_df = pairs_df.filter(
        chord_distance_metres("position", "other") <= F.col("reach")
    )

    indexed_df = points_df.withColumn(
        "home", to_grid_cell("position", 2.0**_FINEST_SCALE)
    )
    dense_cubes_df = checkpoint(
        indexed_df.groupBy("home").count().filter(F.col("count") > k)
    )
    if not dense_cubes_df.isEmpty():
        dense_points_df = indexed_df.join(dense_cubes_df, "home", "left_semi").drop(
            "home"
        )
        pairs_df = pairs_df.unionByName(
            _find_colocated_pairs(dense_points_df, sites_df, k + 1),
            allowMissingColumns=True,
        )

    distance_window = Window.partitionBy("city").orderBy("metres", "neighbour.city")
    return (
        pairs_df.withColumn("metres", _rounded_distance_metres())
        .filter(
            (F.col("metres") <= radius_metres)
            & (F.col("city") != F.col("neighbour.city"))
        )
        .withColumn("number", F.row_number().over(distance_window))
        .filter(F.col("number") <= k)
        .select("city", "metres", "neighbour")
    )


def _rounded_distance_metres() -> Column:
    return F.floor(great_circle_metres("position", "other") + 0.5)


def _find_colocated_pairs(
    points_df: DataFrame, sites_df: DataFrame, limit: int
) -> DataFrame:
    """Find each point's first `limit` sites by name at a rounded distance of zero metres.

    Each point must have at least `limit` sites in its own finest cube. Each cube in range contributes
    only its first sites by name. It is subdivided only if some of those were out of range and a later
    name could still qualify, so the cost per point barely grows with density.
    """
    cube_size = 2.0**_FINEST_SCALE
    queries_df = _explode_candidate_cubes(
        points_df, 0.5, _SPLIT_FACTOR * cube_size
    ).withColumnRenamed("cube", "parent")
    point = F.col("position")
    low = F.col("low")
    high = F.col("high")
    box_distance = length(
        *(
            F.greatest(low[axis] - point[axis], point[axis] - high[axis], F.lit(0.0))
            for axis in AXES
        )
    )
    name_window = Window.partitionBy("city").orderBy("name")
    best_df = None
    while True:
        candidates_df = queries_df.join(
            _top_sites_per_cube(sites_df, cube_size, limit), "parent"
        ).filter(box_distance <= 0.5)
        matches_df = candidates_df.select(
            "city", "position", F.inline("leaders")
        ).filter(_rounded_distance_metres() == 0)
        matches_df = (
            matches_df
            if best_df is None
            else matches_df.unionByName(best_df).dropDuplicates(["city", "name"])
        )
        matches_df = matches_df.withColumn(
            "number", F.row_number().over(name_window)
        ).filter(F.col("number") <= limit)
        best_df = checkpoint(matches_df.drop("number"))
        cutoffs_df = best_df.groupBy("city").agg(F.max("name").alias("to_beat"))
        unresolved_df = (
            candidates_df.filter("has_more")
            .join(cutoffs_df, "city")
            .filter("last_name < to_beat")
        )
        queries_df = checkpoint(
            unresolved_df.select("city", "position", F.col("cube").alias("parent"))
        )
        if queries_df.isEmpty():
            return best_df
        cube_size /= _SPLIT_FACTOR


def _top_sites_per_cube(sites_df: DataFrame, cube_size: float, limit: int) -> DataFrame:
    """Return each cube's `parent`, site bounding box, first `limit` sites by name and `has_more` flag."""
    point = F.col("position")
    indexed_df = sites_df.withColumns(
        {
            "cube": to_grid_cell(point, cube_size),
            "parent": to_grid_cell(point, _SPLIT_FACTOR * cube_size),
        }
    )
    bounds_df = indexed_df.groupBy("parent", "cube").agg(
        *alias_columns(
            low=make_struct(**{axis: F.min(point[axis]) for axis in AXES}),
            high=make_struct(**{axis: F.max(point[axis]) for axis in AXES}),
            has_more=F.count("*") > limit,
        )
    )
    site = make_struct(name="city", other=point, neighbour="neighbour")
    top_sites_df = (
        _top_n_by_name(indexed_df, limit, "cube")
        .groupBy("cube")
        .agg(*alias_columns(leaders=F.collect_list(site), last_name=F.max("city")))
    )
    return checkpoint(bounds_df.join(top_sites_df, "cube"))


def with_cluster(
    locations: DataFrame,
    link_metres: float,
    max_sparse_sites: int = MAX_SPARSE_CUBE_SITES,
) -> DataFrame:
    """Add a `cluster` ID using single-linkage clustering with links of at most `link_metres`.

    Cubes are small enough that all locations in one are linked, so only cubes need linking, and the
    graph is bounded by the size of the Earth rather than the number of locations. Sites in a sparse cube
    are compared with nearby sites directly. Pairs of dense cubes are handled by `_find_dense_cube_links`.
    """
    search_radius = arc_to_chord_metres(link_metres) + _MICROMETRE
    cube_size = arc_to_chord_metres(link_metres) / math.sqrt(3) * 0.999
    cubes_per_axis = 2 * math.ceil(EARTH_RADIUS_M / cube_size) + 3
    if cubes_per_axis**3 >= 2**63:
        raise ValueError(
            f"A link of {link_metres} metres is too short to number its cubes"
        )
    cube = F.col("cube")
    node_id = (cube["x"] * cubes_per_axis + cube["y"]) * cubes_per_axis + cube["z"]
    indexed_df = checkpoint(
        locations.withColumn("position", position())
        .withColumn("cube", to_grid_cell("position", cube_size))
        .withColumn("node", node_id)
    )
    sites_df = indexed_df.select("node", "cube", "position").distinct()
    dense_cubes_df = checkpoint(
        sites_df.groupBy("node").count().filter(F.col("count") > max_sparse_sites)
    )

    candidates_df = sites_df.select("cube", *alias_columns(b="node", other="position"))
    sparse_sites_df = sites_df.join(dense_cubes_df, "node", "left_anti").select(
        F.col("node").alias("a"), "position"
    )
    links_df = (
        _explode_candidate_cubes(sparse_sites_df, search_radius, cube_size)
        .join(candidates_df, "cube")
        .filter(
            (F.col("a") != F.col("b"))
            & (great_circle_metres("position", "other") <= link_metres)
        )
        .select("a", "b")
        .distinct()
    )
    if not dense_cubes_df.isEmpty():
        dense_sites_df = checkpoint(sites_df.join(dense_cubes_df, "node", "left_semi"))
        links_df = links_df.unionByName(
            _find_dense_cube_links(dense_sites_df, link_metres, cube_size)
        )
    return with_component(indexed_df, "node", links_df, "cluster").drop(
        "position", "cube", "node"
    )


def _compute_bounding_boxes(sites_df: DataFrame, cube_size: float) -> DataFrame:
    """Return each cube's `parent`, the bounding box of its sites and one representative site."""
    point = F.col("position")
    return sites_df.groupBy(
        "node",
        *alias_columns(
            cube=to_grid_cell(point, cube_size),
            parent=to_grid_cell(point, 2 * cube_size),
        ),
    ).agg(
        *alias_columns(
            low=make_struct(**{axis: F.min(point[axis]) for axis in AXES}),
            high=make_struct(**{axis: F.max(point[axis]) for axis in AXES}),
            position=F.min(point),
        )
    )


def _find_dense_cube_links(
    sites_df: DataFrame, link_metres: float, cube_size: float
) -> DataFrame:
    """Find the pairs of dense cubes that have sites within `link_metres` of each other.

    Comparing representative sites resolves most pairs, and bounding-box distances prune most others.
    The remaining cubes are halved along each axis, and only sub-cube pairs still in range are rechecked.
    """
    search_radius = arc_to_chord_metres(link_metres) + _MICROMETRE
    left, right = F.col("one"), F.col("two")

    def compute_axis_gap(axis: str) -> Column:
        gaps = (
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
        )
        return F.greatest(*gaps, F.lit(0.0))

    extent = length(
        *[
            box["high"][axis] - box["low"][axis]
            for box in (left, right)
            for axis in AXES
        ]
    )
    is_linked = great_circle_metres(left["position"], right["position"]) <= link_metres
    is_candidate = (length(*map(compute_axis_gap, AXES)) <= search_radius) & (
        extent > _MICROMETRE
    )

    boxes_df = _compute_bounding_boxes(sites_df, cube_size)
    probes_df = boxes_df.select("position", F.struct("*").alias("one"))
    pairs_df = (
        _explode_candidate_cubes(probes_df, search_radius + cube_size, cube_size)
        .join(boxes_df.select("cube", F.struct("*").alias("two")), "cube")
        .filter(left["node"] < right["node"])
    )
    link_dfs = []
    for depth in itertools.count(1):
        evaluated_df = checkpoint(
            pairs_df.filter(is_linked | is_candidate).select(
                *alias_columns(a=left["node"], b=right["node"], is_linked=is_linked),
                *alias_columns(in_one=left["cube"], in_two=right["cube"]),
            )
        )
        link_dfs.append(evaluated_df.filter("is_linked").select("a", "b").distinct())
        unresolved_df = evaluated_df.join(link_dfs[-1], ["a", "b"], "left_anti")
        if unresolved_df.isEmpty():
            return reduce(DataFrame.unionByName, link_dfs)
        child_boxes_df = _compute_bounding_boxes(
            sites_df, cube_size / 2**depth
        ).select("parent", F.struct("*").alias("box"))
        pairs_df = unresolved_df.join(
            child_boxes_df.toDF("in_one", "one"), "in_one"
        ).join(child_boxes_df.toDF("in_two", "two"), "in_two")
