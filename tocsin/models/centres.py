"""Find geographic centres of activity with spherical k-means.

Centres are initialized on the occupied cells of a grid, a weighted summary of bounded size.
Lloyd's algorithm then runs over all points, one aggregation per iteration, until convergence.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    sqrt,
)

from tocsin.functions import geo
from tocsin.operators.geo import filter_valid_locations

# Cubes with this side length divide the Earth's surface into fewer than 80,000 cells.
_MAX_CELL_SIZE_KM = 100.0
_MIN_CELL_SIZE_KM = 1e-9
_GRID_REFINEMENT_FACTOR = 16
_CELLS_PER_CENTRE = 8

_NUM_INIT_RUNS = 8
_INIT_ITERATIONS = 30
_CONVERGENCE_TOLERANCE_KM = 10.0
_MAX_ITERATIONS = 100


def _project_to_surface(vectors: np.ndarray) -> np.ndarray:
    return vectors * (
        geo.EARTH_RADIUS_KM / np.linalg.norm(vectors, axis=-1, keepdims=True)
    )


def _aggregate_to_grid(points: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean position and weight of each occupied cell, in deterministic order.

    The grid is refined only while it has too few cells to sample from, so the result stays small.
    """
    cell_size_km = _MAX_CELL_SIZE_KM
    means = [avg(axis).alias(axis) for axis in geo.AXES]
    while True:
        cells = (
            points.groupBy(geo.cube(cell_size_km).alias("cube"))
            .agg(count("*").alias("n"), *means, *geo.bbox_aggregates())
            .select(
                "cube",
                "n",
                *geo.AXES,
                sqrt(geo.squared_bbox_diagonal()).alias("extent"),
            )
            .toArrow()
            .flatten()
            .sort_by([(f"cube.{axis}", "ascending") for axis in geo.AXES])
            .to_pandas()
        )
        if (
            len(cells) >= _CELLS_PER_CENTRE * k
            or not (cells["extent"] > _MIN_CELL_SIZE_KM).any()
        ):
            return _project_to_surface(cells[list(geo.AXES)].to_numpy()), cells[
                "n"
            ].to_numpy(float)
        cell_size_km /= _GRID_REFINEMENT_FACTOR


def _squared_distances(cells: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((cells - centre) ** 2).sum(axis=1)


def _init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on the cells with k-means++ seeding; return the cost and centres."""
    chosen, sampling_weights = [], weights
    while len(chosen) < k and sampling_weights.any():
        chosen.append(
            cells[rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())]
        )
        costs = weights * _squared_distances(cells, chosen[-1])
        sampling_weights = (
            costs if len(chosen) == 1 else np.minimum(sampling_weights, costs)
        )
    centres = np.array(chosen)
    for _ in range(_INIT_ITERATIONS):
        costs = np.array([_squared_distances(cells, centre) for centre in centres])
        sums = np.zeros_like(centres)
        np.add.at(sums, costs.argmin(axis=0), cells * weights[:, None])
        new_centres = _project_to_surface(
            np.where(sums.any(axis=1, keepdims=True), sums, centres)
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return float(weights @ costs.min(axis=0)), centres


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's ``cluster_no`` and the squared Euclidean distance to it, ``gap``."""
    squared_distance_exprs = (
        " + ".join(
            f"pow({axis} - {float(coord)!r}d, 2)"
            for axis, coord in zip(geo.AXES, centre)
        )
        for centre in centres
    )
    return (
        points.withColumn("gaps", array(*map(expr, squared_distance_exprs)))
        .withColumn("gap", array_min("gaps"))
        .withColumn("cluster_no", (array_position("gaps", col("gap")) - 1).cast("int"))
    )


def _refine_centres(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the sphere until no cluster is empty and the centres converge."""
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_clusters(points, centres)
        clusters = assigned.groupBy("cluster_no").agg(*map(F.sum, geo.AXES)).collect()
        sums = np.array([row[1:] for row in sorted(clusters)])
        means = _project_to_surface(sums)
        if len(means) < len(centres):
            farthest = assigned.orderBy(desc("gap"), *geo.AXES).first()
            new_centre = [[farthest[axis] for axis in geo.AXES]]
            centres = (
                np.vstack([means, new_centre])
                if farthest.gap > _MIN_CELL_SIZE_KM**2
                else means
            )
        elif np.linalg.norm(means - centres, axis=1).max() < _CONVERGENCE_TOLERANCE_KM:
            return centres
        else:
            centres = means
    raise RuntimeError(f"the centres have not come to rest in {_MAX_ITERATIONS} steps")


def fit_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Fit ``k`` centres to rows with a position, or fewer if there are fewer distinct points."""
    cells, weights = _aggregate_to_grid(points, k)
    if len(cells) == 0:
        return cells
    rng = np.random.default_rng(seed)
    init_runs = [_init_centres(cells, weights, k, rng) for _ in range(_NUM_INIT_RUNS)]
    return _refine_centres(points, min(init_runs, key=lambda run: run[0])[1])


def location_clusters(documents: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Assign each geolocated incident to the nearest of ``k`` fitted centres, with its distance."""
    points = (
        filter_valid_locations(documents)
        .select("eventid", "lat", "lon")
        .withColumns(geo.position())
    )
    centres = fit_centres(points, k, seed)
    if len(centres) == 0:
        # No incident has a location, so any placeholder centre gives the correct, empty result.
        centres = np.array([[geo.EARTH_RADIUS_KM, 0.0, 0.0]])
    x, y, z = centres.T

    def lookup_centre_degrees(radians: np.ndarray) -> Column:
        return get(lit(np.degrees(radians).round(9).tolist()), "cluster_no")

    centre_cols = {
        "centre_lat": lookup_centre_degrees(np.arctan2(z, np.hypot(x, y))),
        "centre_lon": lookup_centre_degrees(np.arctan2(y, x)),
    }
    distance = geo.distance_km(*map(col, ("lat", "lon", *centre_cols)))
    return (
        _assign_clusters(points, centres)
        .withColumns(centre_cols)
        .select("eventid", "cluster_no", *centre_cols, distance.alias("distance_km"))
    )
