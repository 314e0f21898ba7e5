"""Geospatial expressions for a spherical Earth.

Spatial searches use Earth-centred Cartesian coordinates (``x``, ``y``, ``z``), so the poles and the antimeridian need
no special handling. Distances that are reported or compared with a threshold are great-circle distances.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    min_by,
    radians,
    sin,
    sqrt,
    when,
    xxhash64,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Added to the search radius so that floating-point error never excludes a match.
DISTANCE_TOLERANCE_M = 1e-6

Point = Sequence[Column]


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def canonical_longitude(latitude: Column, longitude: Column) -> Column:
    """Normalize ambiguous longitudes to 0 at the poles and 180 on the antimeridian."""
    return (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )


def to_cartesian(
    latitude: Column, longitude: Column, radius: float = EARTH_RADIUS_M
) -> dict[str, Column]:
    """Convert latitude and longitude in degrees to ``x``, ``y`` and ``z`` columns."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return {axis: component * radius for axis, component in zip(AXES, unit_vector)}


def point(prefix: str = "", within: Column | None = None) -> Point:
    """Build a point from three columns with a common prefix, or from three fields of the struct ``within``."""
    return [
        col(prefix + axis) if within is None else within[prefix + axis] for axis in AXES
    ]


def bounding_box() -> list[Column]:
    """Return aggregates for a group's bounding box corners (``low_``, ``high_``) and a sample point (``member_``)."""
    point_hash = xxhash64(*AXES)
    return [
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        *(min_by(axis, point_hash).alias(f"member_{axis}") for axis in AXES),
    ]


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def _euclidean_norm(components: Sequence[Column]) -> Column:
    x_sq, y_sq, z_sq = (component * component for component in components)
    return sqrt(x_sq + y_sq + z_sq)


def euclidean_distance(left: Point, right: Point) -> Column:
    return _euclidean_norm([a - b for a, b in zip(left, right)])


def box_distance(
    low: Point, high: Point, other_low: Point, other_high: Point
) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes. A point is a box with equal corners."""
    bounds = zip(low, high, other_low, other_high)
    return _euclidean_norm(
        [
            greatest(a_low - b_high, b_low - a_high, lit(0.0))
            for a_low, a_high, b_low, b_high in bounds
        ]
    )


def great_circle_m(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the great-circle distance using the haversine formula, which stays accurate for nearby points."""
    sin_half_dlat = sin(radians(other_latitude - latitude) / 2)
    sin_half_dlon = sin(radians(other_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(latitude))
        * cos(radians(other_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
