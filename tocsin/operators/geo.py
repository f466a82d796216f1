"""Geospatial operators: heat maps, hotspots and coordinate outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from tocsin.functions.aggregates import weighted_mode
from tocsin.functions.casualties import report_casualties
from tocsin.functions.geo import AXES, TOLERANCE_KM, distance_km, is_valid_coordinate
from tocsin.functions.labels import is_known_label
from tocsin.operators.graph import connected_components
from tocsin.operators.skew import lookup_join
from tocsin.scratch import materialize

# City names are not unique, so cities are identified by this composite key.
PLACE_FIELDS = ("country_txt", "provstate", "city")

# (north, east) offsets. Adjacency is symmetric, so four of the eight neighbours are enough.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def filter_valid_locations(documents: DataFrame) -> DataFrame:
    """Keep documents with a valid location and add ``lat`` and ``lon`` columns."""
    points = documents.withColumns(
        {"lat": col("location.lat"), "lon": col("location.lon")}
    )
    return points.filter(is_valid_coordinate(col("lat"), col("lon")))


def explode_nearby_cubes(
    df: DataFrame, radius_km: Column | float, side_km: Column | float
) -> DataFrame:
    """Explode each row into one per grid ``cube`` that may contain a point within ``radius_km``."""
    search_radius = radius_km + TOLERANCE_KM
    for axis in AXES:
        low, high = (
            floor((col(axis) + offset) / side_km)
            for offset in (-search_radius, search_radius)
        )
        df = df.withColumn(f"_cube_{axis}", explode(sequence(low, high)))
    cube = struct(*[col(f"_cube_{axis}").alias(axis) for axis in AXES])
    return df.withColumn("cube", cube).drop(*[f"_cube_{axis}" for axis in AXES])


def _cell_index(degrees: Column, cells_per_degree: Column | int) -> Column:
    return floor(degrees * cells_per_degree).cast("int")


def geo_grid_heatmap(
    documents: DataFrame, resolutions: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate incidents, casualties and centroid per cell at each resolution (cells/degree)."""
    resolution = col("cells_per_degree")
    return (
        filter_valid_locations(documents)
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .groupBy(
            resolution,
            _cell_index(col("lat"), resolution).alias("cell_y"),
            _cell_index(col("lon"), resolution).alias("cell_x"),
        )
        .agg(
            count("*").alias("incidents"),
            F.sum(report_casualties()).alias("casualties"),
            avg("lat").alias("mean_lat"),
            avg("lon").alias("mean_lon"),
        )
    )


def geo_hotspots(
    documents: DataFrame, cells_per_degree: int = 4, min_incidents: int = 3
) -> DataFrame:
    """Return each dense grid cell with its hotspot, a connected component of adjacent dense cells.

    A cell is dense if it has at least ``min_incidents`` incidents. A hotspot is identified by its
    southernmost cell, with ties going to the westernmost. After the first aggregation, the row
    count is bounded by the size of the global grid.
    """
    num_lon_cells = 360 * cells_per_degree
    y, x = col("cell_y"), col("cell_x")

    def cell_id(cell_y: Column, cell_x: Column) -> Column:
        return cell_y.cast("bigint") * num_lon_cells + pmod(
            cell_x + num_lon_cells // 2, lit(num_lon_cells)
        )

    lon = when(col("lon") == 180, -180.0).otherwise(col("lon"))
    dense_cells = materialize(
        filter_valid_locations(documents)
        .groupBy(
            _cell_index(col("lat"), cells_per_degree).alias("cell_y"),
            _cell_index(lon, cells_per_degree).alias("cell_x"),
        )
        .agg(count("*").alias("incidents"))
        .filter(col("incidents") >= min_incidents)
        .withColumn("node", cell_id(y, x)),
        "busy-cells",
    )
    neighbours = array(
        *[cell_id(y + north, x + east) for north, east in _NEIGHBOUR_OFFSETS]
    )
    edges = dense_cells.select("node", explode(neighbours).alias("other")).join(
        dense_cells.select(col("node").alias("other")), "other"
    )
    hotspot_window = Window.partitionBy(coalesce("component", "node"))
    return dense_cells.join(connected_components(edges), "node", "left").select(
        y,
        x,
        "incidents",
        min_by(y, "node").over(hotspot_window).alias("hotspot_y"),
        min_by(x, "node").over(hotspot_window).alias("hotspot_x"),
        count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("incidents").over(hotspot_window).alias("hotspot_incidents"),
    )


def usual_points(documents: DataFrame, min_incidents: int = 5) -> DataFrame:
    """Return the most frequent point per city with at least ``min_incidents`` geocoded incidents.

    Ties go to the southernmost point, then the westernmost. ``support`` is the fraction of the
    city's geocoded incidents at that point.
    """
    return (
        filter_valid_locations(documents)
        .filter(is_known_label("city"))
        .dropna(subset=PLACE_FIELDS)
        .groupBy(
            *PLACE_FIELDS, col("lat").alias("usual_lat"), col("lon").alias("usual_lon")
        )
        .count()
        .groupBy(*PLACE_FIELDS)
        .agg(
            weighted_mode(struct("usual_lat", "usual_lon"), col("count")).alias(
                "usual"
            ),
            F.sum("count").alias("incidents"),
            (F.max("count") / F.sum("count")).alias("support"),
        )
        .filter(col("incidents") >= min_incidents)
        .select(*PLACE_FIELDS, "usual.*", "support")
    )


def misplaced_coordinates(
    documents: DataFrame, threshold_km: float = 200.0
) -> DataFrame:
    """Return incidents more than ``threshold_km`` from their city's most frequent point."""
    points = filter_valid_locations(documents).select(
        "eventid", *PLACE_FIELDS, "lat", "lon"
    )
    coord_cols = ("lat", "lon", "usual_lat", "usual_lon")
    return (
        lookup_join(
            points, materialize(usual_points(documents), "usual-points"), PLACE_FIELDS
        )
        .select(
            "eventid",
            "city",
            *coord_cols,
            distance_km(*map(col, coord_cols)).alias("distance_km"),
        )
        .filter(col("distance_km") > threshold_km)
    )
