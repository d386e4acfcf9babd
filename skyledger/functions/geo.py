"""Distance and bearing calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column, make_struct

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Convert to geocentric Cartesian coordinates in metres, continuous at the poles and antimeridian."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return make_struct(
        x=F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_M,
        y=F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_M,
        z=F.sin(lat_rad) * EARTH_RADIUS_M,
    )


def latitude_of(point: ColumnOrName) -> Column:
    """Return the latitude of a position vector in degrees."""
    point = as_column(point)
    return F.degrees(F.atan2(point["z"], F.hypot(point["x"], point["y"])))


def longitude_of(point: ColumnOrName) -> Column:
    """Return the longitude of a position vector in degrees."""
    point = as_column(point)
    return F.degrees(F.atan2(point["y"], point["x"]))


def length(*components: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(sum(component * component for component in components))


def chord_distance_metres(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the straight-line (chord) distance between two positions."""
    return length(*[as_column(a)[axis] - as_column(b)[axis] for axis in AXES])


def great_circle_metres(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the great-circle distance between two positions."""
    sum_norm = length(*[as_column(a)[axis] + as_column(b)[axis] for axis in AXES])
    return F.atan2(chord_distance_metres(a, b), sum_norm) * (2 * EARTH_RADIUS_M)


def initial_bearing_degrees(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the initial compass bearing of the great-circle path from `start` to `end`."""
    start_lat = F.radians(latitude_of(start))
    end_lat = F.radians(latitude_of(end))
    delta_lon = F.radians(longitude_of(end) - longitude_of(start))
    eastward = F.sin(delta_lon) * F.cos(end_lat)
    northward = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(delta_lon)
    return F.pmod(F.degrees(F.atan2(eastward, northward)), F.lit(360))


def arc_to_chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(arc_metres / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def to_grid_cell(point: ColumnOrName, cell_size: Column | float) -> Column:
    """Return the cubic grid cell containing a position. `cell_size` is the edge length in metres."""
    return make_struct(
        **{axis: F.floor(as_column(point)[axis] / cell_size) for axis in AXES}
    )
