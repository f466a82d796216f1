"""Depth-limited suffix sorting, and selection of the anchors used to partition suffixes.

A text is an array of *symbols*: unsigned integers that encode its bytes or its words.
A *window* is the first ``depth`` symbols of a suffix. Its *anchor* is its minimizer: the
quarter-window substring with the smallest hash, taking the leftmost on ties. Equal windows have the
same anchor at the same offset, and adjacent windows usually share an anchor (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Consecutive windows that
share an anchor form a *segment* (see ``Stretches``).
"""

from typing import NamedTuple

import numpy as np

from tocsin.llm.arrays import explode_indices, splitmix64, run_start_mask

DIGIT_BYTES = 8
_POSITION_BITS = 24
# Odd multipliers, one for each doubling of a hashed substring's length.
_MULTIPLIERS = splitmix64(np.arange(32, dtype=np.uint64)) | np.uint64(1)


class Stretches(NamedTuple):
    """Segments in columnar form, each with ``count`` consecutive windows from offset ``start``.

    ``lead`` is the anchor's offset in the first window. Offsets are in symbols. Only segments with
    the same ``bucket`` can have a window in common.
    """

    bucket: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray

    def take(self, indices: np.ndarray) -> "Stretches":
        return Stretches(*(column[indices] for column in self))


def count_anchor_positions(depth: int) -> int:
    """Return the number of possible anchor positions in a window."""
    return depth - depth // 4 + 1


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a range from 1 to ``length`` items, at most doubling per step."""
    return [
        min(1 << level, length - (1 << level))
        for level in range((length - 1).bit_length())
    ]


def find_segments(symbols: np.ndarray, depth: int) -> Stretches:
    """Group windows into segments by anchor. Requires ``depth <= len(symbols) < 2**24``."""
    hashes = symbols.astype(np.uint64)
    for step, multiplier in zip(_doubling_steps(depth // 4), _MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(count_anchor_positions(depth)):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = np.flatnonzero(run_start_mask(minimizers))
    anchors = (minimizers[starts] & position_mask).view(np.int64)
    counts = np.append(starts[1:], len(minimizers)) - starts
    return Stretches(hashes[anchors].view(np.int64), starts, counts, anchors - starts)


def sort_suffixes(
    data: bytes, starts: np.ndarray, first_digits: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` up to ``depth`` bytes with an MSD radix sort.

    The first pass sorts by ``first_digits``. Each later pass reads the next eight bytes of the
    suffixes that are still tied and reorders only the groups it splits. Returns the stable sort
    order and a mask marking where each group of equal windows starts in that order.
    """
    digit_at = np.ndarray(len(data) - DIGIT_BYTES + 1, ">u8", data, strides=(1,))
    order = np.argsort(first_digits, kind="stable")
    is_group_start = run_start_mask(first_digits[order])
    tied, has_split = np.arange(len(order)), True
    for offset in [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]:
        if has_split:
            tied = tied[
                ~(is_group_start[tied] & np.append(is_group_start[tied[1:]], True))
            ]
            positions = starts[order[tied]]
            continues_group = ~is_group_start[tied]
        if not len(tied):
            break
        digits = digit_at[offset:][positions]
        split_mask = run_start_mask(digits.view(np.uint64)) & continues_group
        if has_split := split_mask.any():
            group_ids = np.cumsum(~continues_group)
            to_sort = np.flatnonzero(
                np.isin(group_ids, group_ids[split_mask], kind="table")
            )
            digit_order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
            order[tied[to_sort]] = order[tied[digit_order]]
            is_group_start[tied[to_sort]] |= run_start_mask(digits[digit_order])
    return order, is_group_start


class Windows(NamedTuple):
    """Per-window comparison results.

    ``stretch`` is the index of the window's segment and ``place`` is its offset in that segment.
    ``is_repeated`` marks windows that have a duplicate, and ``is_first`` marks first occurrences.
    """

    stretch: np.ndarray
    place: np.ndarray
    is_repeated: np.ndarray
    is_first: np.ndarray

    def repeated_ranges(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment index and relative start and end of each run of repeated windows."""
        extends_run = (
            np.append(False, self.is_repeated[:-1])
            & self.is_repeated
            & (self.place > 0)
        )
        run_starts = np.flatnonzero(self.is_repeated & ~extends_run)
        run_ends = np.flatnonzero(self.is_repeated & ~np.append(extends_run[1:], False))
        return (
            self.stretch[run_starts],
            self.place[run_starts],
            self.place[run_ends] + depth,
        )


def compare_windows(symbols: np.ndarray, segments: Stretches, depth: int) -> Windows:
    """Sort all windows in ``segments`` and flag duplicates and first occurrences."""
    segment_idx, offsets = explode_indices(segments.count)
    bucket_codes = np.unique(segments.bucket, return_inverse=True)[1]
    anchor_keys = (bucket_codes * depth + segments.lead)[segment_idx] - offsets
    starts = (segments.start[segment_idx] + offsets) * symbols.itemsize
    order, is_group_start = sort_suffixes(
        symbols.tobytes(), starts, anchor_keys, depth * symbols.itemsize
    )
    is_repeated = np.empty_like(is_group_start)
    is_first = np.empty_like(is_group_start)
    is_repeated[order] = ~(is_group_start & np.append(is_group_start[1:], True))
    is_first[order] = is_group_start
    return Windows(segment_idx, offsets, is_repeated, is_first)
