"""Spatiotemporal proximity join that counts the records near each site.

A *site* represents all records with the same day and exact location. Sites are equi-joined on grid
cells, and the search strategy for a cell depends on how many sites it contains:

- Sparse cells are searched directly in the join.
- Dense cells are passed to tasks as blocks of bounded size, and each task returns only totals.
- Cells that exceed the block size are split into bounding boxes. A box entirely inside or outside a
  site's radius is resolved in one row. Only boxes that cross the boundary are searched further.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tocsin.functions import geo
from tocsin.operators.geo import explode_nearby_cubes
from tocsin.operators.skew import lookup_join, salt
from tocsin.scratch import materialize
from tocsin.session import shuffle_partitions

# Maximum number of sites in a sparse cell and in a block, respectively.
SPARSE_SITES = 256
BLOCK_SITES = 4096

# Each split divides a cube's side by this factor, down to a few centimetres at the maximum depth.
_SPLIT_FACTOR = 4
_MAX_SPLIT_DEPTH = 10
# Number of probes compared with a block at a time, sized to keep the working set in the CPU cache.
_PROBE_BATCH_SIZE = 64


@dataclass(frozen=True)
class ProximityCriteria:
    """Criteria that define the neighbours of a site.

    Neighbours lie within ``radius_km``, are ``min_days`` to ``max_days`` earlier, and match the
    site on the columns listed in ``same``.
    """

    radius_km: float
    min_days: int
    max_days: int
    same: Sequence[str] = ()

    @property
    def squared_km(self) -> float:
        """The squared chord length corresponding to the great-circle radius."""
        diameter = 2 * geo.EARTH_RADIUS_KM
        return float(diameter * np.sin(self.radius_km / diameter)) ** 2

    def period(self, day: Column) -> Column:
        return floor(day / (2 * (self.max_days - self.min_days + 1)))

    def side_km(self, depth: int) -> float:
        return self.radius_km * _SPLIT_FACTOR ** (1 - depth)

    def cell(self, period: Column | str, cube: Column | str) -> Column:
        """Hash a top-level cell into one join key, which is much faster than a composite key."""
        return xxhash64(*self.same, period, cube)

    def covers(self, squared_km: Column) -> Column:
        day_diff = col("day") - col("other_day")
        return day_diff.between(self.min_days, self.max_days) & (
            squared_km <= self.squared_km
        )


def _build_probes(
    sites: DataFrame, criteria: ProximityCriteria, keep: Sequence[str]
) -> DataFrame:
    """Explode each site into one row per top-level ``cell`` that may contain its neighbours."""
    first_period, last_period = (
        criteria.period(col("day") - offset)
        for offset in (criteria.max_days, criteria.min_days)
    )
    return (
        explode_nearby_cubes(sites, criteria.radius_km, criteria.side_km(0))
        .withColumn("period", explode(sequence(first_period, last_period)))
        .select(*keep, "day", *geo.AXES, criteria.cell("period", "cube").alias("cell"))
    )


def _find_dense_cells(candidates: DataFrame, max_sites: int) -> DataFrame:
    site_counts = candidates.groupBy("cell").count()
    return materialize(
        site_counts.filter(col("count") > max_sites).select("cell"), "cells"
    )


def _filter_to_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    return lookup_join(rows, cells, ["cell"], "left_semi")


def _exclude_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    return lookup_join(rows, cells, ["cell"], "left_anti")


def _search_by_join(
    probes: DataFrame, candidates: DataFrame, criteria: ProximityCriteria
) -> DataFrame:
    candidate_points = candidates.withColumnsRenamed(
        {axis: f"other_{axis}" for axis in geo.AXES}
    )
    return lookup_join(probes, candidate_points, ["cell"]).filter(
        criteria.covers(geo.squared_distance_to_other())
    )


def _search_in_blocks(
    probes: DataFrame, candidates: DataFrame, criteria: ProximityCriteria
) -> DataFrame:
    """Count each probe's nearby records per label, salting cells with many probes across tasks."""
    axes = geo.AXES
    squared_km = criteria.squared_km
    day_range = (criteria.min_days, criteria.max_days)

    def count_nearby_records(probe_table: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("label")
        label_offsets = np.unique(block["label"].to_numpy(), return_index=True)[1]
        probe_coords, block_coords = (
            np.column_stack([table[axis] for axis in axes])
            for table in (probe_table, block)
        )
        probe_coords = probe_coords - block_coords[0]
        block_coords = block_coords - block_coords[0]
        # |a - b|^2 <= r^2 is equivalent to 2ab - b^2 >= a^2 - r^2, which takes one matrix product.
        block_terms = np.vstack([2 * block_coords.T, -(block_coords**2).sum(axis=1)])
        thresholds = (probe_coords**2).sum(axis=1, keepdims=True) - squared_km
        probe_coords = np.column_stack([probe_coords, np.ones(len(probe_coords))])
        weights = block["records"].to_numpy()
        record_counts = np.empty((len(probe_coords), len(label_offsets)), "int64")
        for batch_start in range(0, len(probe_coords), _PROBE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PROBE_BATCH_SIZE)
            within_radius = probe_coords[batch] @ block_terms >= thresholds[batch]
            record_counts[batch] = np.add.reduceat(
                within_radius * weights, label_offsets, axis=1
            )
        day_diff = (
            probe_table["day"].to_numpy()[:, None]
            - block["other_day"].to_numpy()[label_offsets]
        )
        probe_idx, label_idx = np.nonzero(
            (record_counts > 0) & (day_diff == day_diff.clip(*day_range))
        )
        matches = probe_table.take(probe_idx).append_column(
            "label", block["label"].take(label_offsets[label_idx])
        )
        return matches.append_column(
            "records", pa.array(record_counts[probe_idx, label_idx])
        )

    salt_counts = probes.groupBy("cell").agg(
        ceil(count("*") / BLOCK_SITES).alias("salts")
    )
    salt_counts = materialize(
        salt_counts.join(candidates.select("cell").distinct(), "cell"), "salts"
    )
    probe_salt = salt(["day", *axes], col("salts"))
    all_salts = explode(sequence(lit(0), col("salts").cast("int") - 1))
    salted_probes = lookup_join(probes, salt_counts, ["cell"]).select(
        *probes.columns, probe_salt.alias("salt")
    )
    replicated_candidates = lookup_join(candidates, salt_counts, ["cell"]).select(
        *candidates.columns, all_salts.alias("salt")
    )
    # Set the partition count explicitly, or Spark would coalesce these small but costly partitions.
    num_partitions = shuffle_partitions(probes.sparkSession)
    probe_groups, candidate_groups = (
        df.repartition(num_partitions, "cell", "salt").groupBy("cell", "salt")
        for df in (salted_probes, replicated_candidates)
    )
    schema = StructType(
        [*salted_probes.schema, *candidates.select("label", "records").schema]
    )
    return probe_groups.cogroup(candidate_groups).applyInArrow(
        count_nearby_records, schema
    )


def _search_dense_cells(
    probes: DataFrame, candidates: DataFrame, criteria: ProximityCriteria
) -> Iterator[DataFrame]:
    for depth in range(1, _MAX_SPLIT_DEPTH + 1):
        oversized_cells = _find_dense_cells(candidates, BLOCK_SITES)
        if oversized_cells.isEmpty():
            break
        yield _search_in_blocks(
            probes, _exclude_cells(candidates, oversized_cells), criteria
        )
        subcell_key = xxhash64("cell", "label", geo.cube(criteria.side_km(depth)))
        subcell_sites = materialize(
            _filter_to_cells(candidates, oversized_cells).withColumn(
                "part", subcell_key
            ),
            "crowds",
        )
        bboxes = subcell_sites.groupBy("cell", "part", "other_day", "label").agg(
            F.sum("records").alias("records"), *geo.bbox_aggregates()
        )
        probe_bbox_pairs = lookup_join(probes, materialize(bboxes, "boxes"), ["cell"])
        is_covered = criteria.covers(geo.squared_max_distance_to_bbox())
        yield probe_bbox_pairs.filter(is_covered)
        partial_overlaps = probe_bbox_pairs.filter(
            criteria.covers(geo.squared_distance_to_bbox()) & ~is_covered
        )
        if partial_overlaps.isEmpty():
            return
        probes = partial_overlaps.withColumn("cell", col("part")).select(
            *probes.columns
        )
        candidates = subcell_sites.withColumn("cell", col("part")).drop("part")
    yield _search_in_blocks(probes, candidates, criteria)


def aggregate_nearby_records(
    sites: DataFrame,
    criteria: ProximityCriteria,
    keep: Sequence[str],
    label: str,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute an exact aggregation of the records near each site.

    ``sites`` must contain ``day``, a position and a ``records`` count. Sites with the same value
    in the ``label`` column must have the same day. A *match* row contains a site's ``keep`` columns
    and ``day``, a ``label``, and a count of nearby ``records`` with that label. Each record near a
    site is counted in exactly one match. Matches are never materialized: they are passed directly
    to the ``summarise`` aggregation, which must also accept its own output.
    """
    probes = _build_probes(sites, criteria, keep)
    candidates = sites.select(
        criteria.cell(criteria.period(col("day")), geo.cube(criteria.side_km(0))).alias(
            "cell"
        ),
        col("day").alias("other_day"),
        col(label).alias("label"),
        "records",
        *geo.AXES,
    )
    dense_cells = _find_dense_cells(candidates, SPARSE_SITES)
    if dense_cells.isEmpty():
        return summarise(_search_by_join(probes, candidates, criteria))
    dense_probes = materialize(_filter_to_cells(probes, dense_cells), "probes")
    sparse_candidates = materialize(
        _exclude_cells(candidates, dense_cells), "sparse-sites"
    )
    matches = [
        _search_by_join(
            _exclude_cells(probes, dense_cells), sparse_candidates, criteria
        ),
        *_search_dense_cells(
            dense_probes, _filter_to_cells(candidates, dense_cells), criteria
        ),
    ]
    return summarise(reduce(DataFrame.unionByName, map(summarise, matches)))
