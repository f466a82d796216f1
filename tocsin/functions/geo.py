"""Points and distances on a spherical Earth.

Distance searches use Earth-centered Cartesian coordinates in km and a 3D grid of cubic cells.
Euclidean distance increases monotonically with great-circle distance, and the grid has no
discontinuity at the antimeridian and no singularity at the poles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    least,
    lit,
    pi,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Pads the search radius so that floating-point error cannot exclude a point on the boundary.
TOLERANCE_KM = 1e-5

_BBOX_BOUNDS = [
    (f"{axis}_{suffix}", axis, agg_func)
    for axis in AXES
    for suffix, agg_func in (("low", F.min), ("high", F.max))
]


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = sin(radians(other_lat - lat) / 2) ** 2
    lon_term = sin(radians(other_lon - lon) / 2) ** 2
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def chord_km(arc_km: Column) -> Column:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    angle = least(arc_km / EARTH_RADIUS_KM, pi())
    return 2 * EARTH_RADIUS_KM * sin(angle / 2)


def position(lat: Column | str = "lat", lon: Column | str = "lon") -> dict[str, Column]:
    """Return a point's Cartesian coordinates ``x``, ``y`` and ``z``, for ``withColumns``."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def cube(side_km: Column | float) -> Column:
    """Return the grid cell containing the row's position."""
    return struct(*[floor(col(axis) / side_km).alias(axis) for axis in AXES])


def bbox_aggregates() -> list[Column]:
    """Return aggregates for the bounding box of a group's positions: ``x_low``, ``x_high``, etc."""
    return [
        agg_func(axis).alias(bound_col) for bound_col, axis, agg_func in _BBOX_BOUNDS
    ]


def bbox_union_aggregates() -> list[Column]:
    """Return aggregates that merge a group's bounding boxes into the smallest enclosing box."""
    return [
        agg_func(bound_col).alias(bound_col) for bound_col, _, agg_func in _BBOX_BOUNDS
    ]


def _sum_of_squares(expr_template: str) -> Column:
    return expr(" + ".join(f"pow({expr_template.format(axis)}, 2)" for axis in AXES))


def squared_distance_to_other() -> Column:
    """Return the squared Euclidean distance from the row's position to its ``other_*`` position."""
    return _sum_of_squares("{0} - other_{0}")


def squared_distance_to_bbox() -> Column:
    """Return the squared Euclidean distance from the row's position to its bounding box."""
    return _sum_of_squares("greatest({0}_low - {0}, {0} - {0}_high, 0d)")


def squared_max_distance_to_bbox() -> Column:
    """Return the squared Euclidean distance from the row's position to its farthest bbox corner."""
    return _sum_of_squares("greatest({0} - {0}_low, {0}_high - {0})")


def squared_bbox_diagonal() -> Column:
    return _sum_of_squares("{0}_high - {0}_low")
