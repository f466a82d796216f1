"""Radius and nearest-neighbour searches for incidents around analysts' circular watch areas.

``areas`` has ``area_id``, a centre in ``lat`` and ``lon``, and ``radius_km``. Areas are matched to
incidents using only equi-joins on grid cubes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnan,
    lit,
    log,
    shiftright,
    sqrt,
    struct,
    when,
)

from tocsin.functions import geo
from tocsin.functions.casualties import report_casualties
from tocsin.functions.dates import known_year
from tocsin.operators.geo import filter_valid_locations, explode_nearby_cubes
from tocsin.operators.ranking import top_per_group
from tocsin.operators.skew import lookup_join
from tocsin.scratch import materialize

# Nearest-neighbour search settings: the finest cube size and the grid levels, from coarse to fine.
# Level n cubes have 2**n times the finest side. The coarsest grid has one cube per global octant.
_MIN_CUBE_SIZE_KM = 0.25
_GRID_LEVELS = (16, 12, 8, 4, 0)


def _select_area_centres(areas: DataFrame) -> DataFrame:
    valid_areas = areas.filter(geo.is_valid_coordinate(col("lat"), col("lon")))
    return (
        valid_areas.select("area_id", "lat", "lon", "radius_km")
        .withColumns(geo.position())
        .withColumnsRenamed({"lat": "centre_lat", "lon": "centre_lon"})
    )


def _distance_from_centre() -> Column:
    return geo.distance_km(*map(col, ("centre_lat", "centre_lon", "lat", "lon")))


def incidents_in_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each row of ``points`` once per ``area_id`` that contains its ``lat`` and ``lon``.

    Each circle is indexed by cubes of about its own size, rounded to a power of 4 km. A point is
    probed once per cube size in use (at most eight), so it joins only to circles that contain it
    or come close.
    """
    radius = col("radius_km")
    chord_length = col("reach_km")
    circles = (
        _select_area_centres(areas)
        .filter((radius >= 0) & ~isnan(radius))
        .withColumn("reach_km", geo.chord_km(radius))
        .withColumn(
            "side_km", F.pow(4, F.round(log(4.0, greatest(chord_length, lit(1.0)))))
        )
    )
    cube_sizes = [row.side_km for row in circles.select("side_km").distinct().collect()]
    area_cubes = explode_nearby_cubes(circles, chord_length, col("side_km")).drop(
        "reach_km", *geo.AXES
    )
    probes = (
        points.withColumns(geo.position())
        .withColumn("side_km", explode(lit(cube_sizes).cast("array<double>")))
        .withColumn("cube", geo.cube(col("side_km")))
    )
    candidates = lookup_join(probes, area_cubes, ["side_km", "cube"])
    return candidates.filter(_distance_from_centre() <= radius).select(
        "area_id", *points.columns
    )


def watch_area_totals(documents: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the incident count, total casualties and latest incident year for each area."""
    points = filter_valid_locations(documents).select(
        "eventid",
        "lat",
        "lon",
        report_casualties().alias("toll"),
        known_year().alias("year"),
    )
    totals = (
        incidents_in_areas(points, areas)
        .groupBy("area_id")
        .agg(
            count("*").alias("incidents"),
            F.sum("toll").alias("casualties"),
            F.max("year").alias("last_year"),
        )
    )
    all_area_totals = areas.select("area_id").join(totals, "area_id", "left")
    return all_area_totals.fillna(0, subset=["incidents", "casualties"])


def _parent_cube(level: int) -> Column:
    return struct(
        *[shiftright(col("cube")[axis], level).alias(axis) for axis in geo.AXES]
    )


def _find_candidate_cubes(
    centres: DataFrame, occupied_cubes: DataFrame, k: int
) -> DataFrame:
    """Find the finest-level cubes that may contain each area's ``k`` nearest incidents.

    At each grid level, the closest cubes that together hold ``k`` incidents give an upper bound on
    the distance to the k-th nearest. Cubes entirely beyond that bound are pruned and the rest are
    subdivided. This keeps the search cheap even for a centre thousands of km from any incident.
    """
    area_window = Window.partitionBy("area_id")
    running_count = F.sum("incidents").over(area_window.orderBy("farthest"))
    upper_bound = F.min(when(col("so_far") >= k, col("farthest"))).over(area_window)
    candidates = explode_nearby_cubes(
        centres, 2 * geo.EARTH_RADIUS_KM, _MIN_CUBE_SIZE_KM * 2 ** _GRID_LEVELS[0]
    )
    for parent_level, child_level in zip(_GRID_LEVELS, _GRID_LEVELS[1:]):
        child_cubes = occupied_cubes.groupBy(
            _parent_cube(parent_level).alias("cube"),
            _parent_cube(child_level).alias("part"),
        ).agg(F.sum("incidents").alias("incidents"), *geo.bbox_union_aggregates())
        candidates = (
            candidates.join(child_cubes, "cube")
            .withColumn("farthest", sqrt(geo.squared_max_distance_to_bbox()))
            .withColumn("so_far", running_count)
            .withColumn("bound", coalesce(upper_bound, lit(float("inf"))))
            .filter(
                sqrt(geo.squared_distance_to_bbox()) <= col("bound") + geo.TOLERANCE_KM
            )
            .select(*centres.columns, col("part").alias("cube"))
        )
    return candidates.drop(*geo.AXES)


def nearest_incidents(documents: DataFrame, areas: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` incidents nearest each area's centre, at any distance, breaking ties by id."""
    points = (
        filter_valid_locations(documents)
        .select("eventid", "lat", "lon")
        .withColumns(geo.position())
        .withColumn("cube", geo.cube(_MIN_CUBE_SIZE_KM))
    )
    occupied_cubes = materialize(
        points.groupBy("cube").agg(
            count("*").alias("incidents"), *geo.bbox_aggregates()
        ),
        "cubes",
    )
    centres = _select_area_centres(areas).drop("radius_km")
    candidate_cubes = materialize(
        _find_candidate_cubes(centres, occupied_cubes, k), "nearest-cubes"
    )
    nearby_points = lookup_join(
        points.drop(*geo.AXES), candidate_cubes.select("cube"), ["cube"], "left_semi"
    )
    # Incidents at the same coordinates always tie on distance, so only the first k ids are needed.
    candidates = top_per_group(nearby_points, ["lat", "lon"], ["eventid"], k)
    distances = candidates.join(candidate_cubes, "cube").withColumn(
        "distance_km", _distance_from_centre()
    )
    nearest = top_per_group(
        distances, ["area_id"], [F.round("distance_km", 6), "eventid"], k
    )
    return nearest.select("area_id", "position", "eventid", "distance_km")
