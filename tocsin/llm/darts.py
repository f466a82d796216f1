"""Weighted shingle sets and their DartMinHash signatures.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has
pseudorandom points ("darts") in the weight-rank plane, determined only by the element's hash. A
dart hits a set if it falls below its element's weight. Each dart maps to one coordinate of the
signature, and each coordinate keeps the hit with the lowest rank. Two sets then agree in a
coordinate with probability equal to their weighted Jaccard similarity.

Only low-rank darts are generated, so computing k coordinates for a set of n elements takes about
n + k log k steps instead of n * k.
"""

import math
import re
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tocsin.llm.arrays import explode_indices, splitmix64

# Word separators: punctuation and spaces from Latin-1, General Punctuation and CJK, plus all
# non-alphanumeric ASCII characters.
_WIDE_SEPARATOR = re.compile(
    r"[\x80-\xbf\u2000-\u206f\u3000-\u3003\u3008-\u301f\uff01-\uff0f]"
)
_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Poisson(1) inverse CDF: maps the top 16 bits of a unit-area cell's hash to its dart count.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class WeightedSet(NamedTuple):
    """Distinct 64-bit ``elements`` in ascending order, and their positive ``weights``."""

    elements: np.ndarray
    weights: np.ndarray


def build_shingle_set(text: str, width: int) -> WeightedSet:
    """Build the set of hashed shingles of ``width`` lowercase words, weighted by frequency."""
    words = (
        _WIDE_SEPARATOR.sub(" ", text)
        .lower()
        .encode()
        .translate(_SEPARATORS_TO_SPACE)
        .split()
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += word_hashes[offset : offset + len(shingles)]
    return WeightedSet(*np.unique(shingles, return_counts=True))


def _hash_to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _hits_in_region(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    x_exp: int,
    y_exp: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the darts in one region that fall below the weights and rank limits.

    Returns their element indices, ranks and hashes. The region spans 2**x_exp along the weight
    axis and 2**y_exp along the rank axis, and is divided into 2**y_exp columns and 2**x_exp rows of
    cells. Only cells within an element's weight and rank limit are visited.
    """
    left = 2**x_exp - 1
    bottom = 2**y_exp - 1
    cell_height = 2.0 ** (y_exp - x_exp)
    col_limits = (weights - left) * cell_height
    row_limits = (rank_limits - bottom) / cell_height
    n_cols = np.minimum(np.ceil(col_limits), 2**y_exp).astype(np.int64)
    n_rows = np.minimum(np.ceil(row_limits), 2**x_exp).astype(np.int64)
    elem_idx, cell_offsets = explode_indices(n_cols * n_rows)
    rows, cols = np.divmod(cell_offsets, n_cols[elem_idx])
    region_seeds = splitmix64(elements) + np.uint64(x_exp << 56 | y_exp << 48)
    cell_hashes = splitmix64(
        region_seeds[elem_idx] + (rows << y_exp | cols).view(np.uint64)
    )

    cell_idx, dart_offsets = explode_indices(
        _POISSON_LOOKUP[(cell_hashes >> 48).view(np.int64)]
    )
    darts = splitmix64(cell_hashes[cell_idx] + dart_offsets.view(np.uint64))
    heights = rows[cell_idx] + _hash_to_unit_interval(darts)
    low_rank = np.flatnonzero(heights < row_limits[elem_idx][cell_idx])
    cell_idx = cell_idx[low_rank]
    darts = splitmix64(darts[low_rank])
    hits = np.flatnonzero(
        cols[cell_idx] + _hash_to_unit_interval(darts) < col_limits[elem_idx[cell_idx]]
    )
    return (
        elem_idx[cell_idx[hits]],
        bottom + heights[low_rank[hits]] * cell_height,
        darts[hits],
    )


def _min_hit_ranks(sets: Sequence[WeightedSet], k: int, n_darts: float) -> np.ndarray:
    """Return each coordinate's minimum rank (inf if no hit) over about ``n_darts`` hits per set."""
    sizes = [len(weighted_set.elements) for weighted_set in sets]
    elements, weights = map(np.concatenate, zip(*sets))
    set_offsets = np.repeat(np.arange(len(sets)) * k, sizes)
    rank_limits = np.repeat(
        [n_darts / weighted_set.weights.sum() for weighted_set in sets], sizes
    )
    min_ranks = np.full(len(sets) * k, np.inf)
    for x_exp in range(math.ceil(math.log2(weights.max() + 1))):
        active = np.flatnonzero(weights > 2**x_exp - 1)
        for y_exp in count():
            active = active[rank_limits[active] > 2**y_exp - 1]
            if not len(active):
                break
            elem_idx, ranks, darts = _hits_in_region(
                elements[active], weights[active], rank_limits[active], x_exp, y_exp
            )
            coordinates = ((darts & 0xFFFFFFFF) * np.uint64(k) >> 32).view(np.int64)
            np.minimum.at(min_ranks, set_offsets[active[elem_idx]] + coordinates, ranks)
    return min_ranks.reshape(-1, k)


def compute_signatures(sets: Sequence[WeightedSet], k: int) -> np.ndarray:
    """Compute a signature of ``k`` coordinates for each set.

    Sets must be non-empty. Each coordinate stores a dart's rank, which serves as its identifier.
    """
    ranks = np.full((len(sets), k), np.inf)
    n_darts = k * (math.log(k) + 2)
    while len(incomplete := np.flatnonzero(np.isinf(ranks).any(axis=1))):
        ranks[incomplete] = _min_hit_ranks([sets[i] for i in incomplete], k, n_darts)
        n_darts *= 2
    return ranks.view(np.uint64)


def compute_band_keys(
    sets: Sequence[WeightedSet], n_bands: int, band_size: int
) -> np.ndarray:
    """Hash each LSH band of the signatures, returning one row of band keys per set."""
    bands = compute_signatures(sets, n_bands * band_size).reshape(
        len(sets), n_bands, band_size
    )
    return splitmix64(bands).sum(axis=2).view(np.int64)
