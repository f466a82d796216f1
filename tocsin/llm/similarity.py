"""Exact weighted Jaccard similarity between the left and right texts of each group.

Large sides are split into blocks, and each pair of blocks (a tile) is a bounded unit of work. A
tile emits only a spanning forest of its similar pairs, so its output never exceeds its input size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tocsin.llm.arrays import counts_to_offsets, run_start_mask
from tocsin.llm.batches import Batches, map_batches, rebatch_by_group
from tocsin.llm.darts import WeightedSet, build_shingle_set
from tocsin.operators.skew import lookup_join, salt, salted_join
from tocsin.scratch import materialize

_BLOCK_BYTES = 2 << 20
_BLOCK_TEXTS = 128


def find_spanning_edges(
    sets: Sequence[WeightedSet], n_left: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges from the first ``n_left`` sets to similar sets among the rest."""
    sizes = [len(weighted_set.elements) for weighted_set in sets]
    elements, weights = map(np.concatenate, zip(*sets))
    vocabulary, codes = np.unique(elements, return_inverse=True)
    offsets = counts_to_offsets(sizes)
    totals = np.add.reduceat(weights, offsets[:-1])
    right_slice = slice(offsets[n_left], None)
    right_starts = offsets[n_left:-1] - offsets[n_left]
    left_weights = np.zeros(len(vocabulary), weights.dtype)
    components = np.arange(len(sets))
    for left in range(n_left):
        left_slice = slice(offsets[left], offsets[left + 1])
        left_weights[codes[left_slice]] = weights[left_slice]
        intersections = np.add.reduceat(
            np.minimum(left_weights[codes[right_slice]], weights[right_slice]),
            right_starts,
        )
        left_weights[codes[left_slice]] = 0
        similarities = intersections / (totals[left] + totals[n_left:] - intersections)
        matches = n_left + np.flatnonzero(similarities >= threshold)
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = left
        yield from ((left, right) for right in matches[first_idx])


def _build_block_pairs(candidates: DataFrame) -> DataFrame:
    """Assign each text to a block on its side and pair it with every block on the other side."""
    weight = least(greatest(col("size") / _BLOCK_BYTES, lit(1 / _BLOCK_TEXTS)), lit(1))
    is_left = col("is_left")

    def count_blocks(is_on_side: Column) -> Column:
        return ceil(F.sum(when(is_on_side, weight))).cast("int")

    block_counts = (
        candidates.groupBy("group")
        .agg(
            count_blocks(is_left).alias("left_blocks"),
            count_blocks(~is_left).alias("right_blocks"),
        )
        .dropna()
    )
    n_blocks = when(is_left, col("left_blocks")).otherwise(col("right_blocks"))
    n_opposite_blocks = col("left_blocks") + col("right_blocks") - n_blocks
    block = salt(["node"], n_blocks)
    opposite_block = col("opposite")
    tile_id = when(is_left, xxhash64("group", block, opposite_block)).otherwise(
        xxhash64("group", opposite_block, block)
    )
    return (
        lookup_join(candidates, materialize(block_counts, "tile-shapes"), ["group"])
        .withColumn("opposite", explode(sequence(lit(0), n_opposite_blocks - 1)))
        .select(tile_id.alias("tile"), "is_left", "node")
    )


def link_similar(
    candidates: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting similar texts across each group's two sides.

    ``candidates`` has columns ``group``, ``is_left``, ``node`` and ``size`` (of the text), and is
    read twice. ``texts`` maps each ``node`` to its ``text``, which must contain at least one
    shingle of ``width`` words.
    """

    def find_tile_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "tile", _BLOCK_TEXTS):
            shingle_sets = [
                build_shingle_set(text, width) for text in batch["text"].to_pylist()
            ]
            is_left = batch["is_left"].to_numpy(zero_copy_only=False)
            tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))
            edges = [
                (start + left, start + right)
                for start, end in zip(tile_starts, [*tile_starts[1:], len(batch)])
                for left, right in find_spanning_edges(
                    shingle_sets[start:end], is_left[start:end].sum(), threshold
                )
            ]
            src, dst = batch["node"].to_numpy()[
                np.array(edges, np.int64).reshape(-1, 2).T
            ]
            yield pa.record_batch({"node": src, "other": dst})

    tiles = salted_join(
        materialize(_build_block_pairs(candidates), "tiles"), texts, ["node"]
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", desc("is_left")
    )
    return materialize(
        map_batches(sorted_tiles, find_tile_edges, "node long, other long"), "links"
    )
