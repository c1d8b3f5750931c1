"""Geometry column expressions. A polygon is an array of closed rings, each an array of `(x, y)` points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    atan2,
    coalesce,
    cos,
    flatten,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_MILES = 3958.8


def ring_count(rings: Column) -> Column:
    """Return the number of rings, or 0 for a null polygon."""
    return coalesce(array_size(rings), lit(0))


def point_count(rings: Column) -> Column:
    """Return the number of points, including closing points, or 0 for a null polygon."""
    return coalesce(array_size(flatten(rings)), lit(0))


def bounds(rings: Column) -> Column:
    """Return the bounding box as a `(min_x, min_y, max_x, max_y)` struct, with null fields if there are no points."""
    points = flatten(rings)
    return struct(
        array_min(points.x).alias("min_x"),
        array_min(points.y).alias("min_y"),
        array_max(points.x).alias("max_x"),
        array_max(points.y).alias("max_y"),
    )


def great_circle_miles(
    longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column
) -> Column:
    """Return the haversine distance in miles between two points given in degrees, or null if any coordinate is null."""
    lon_a, lat_a, lon_b, lat_b = (
        radians(c) for c in (longitude_a, latitude_a, longitude_b, latitude_b)
    )
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_MILES * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
