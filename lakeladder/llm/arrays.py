"""NumPy helpers for hashing and for ragged arrays stored as flat values with offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes with the bijective SplitMix64 mixer."""
    bits = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in ((30, _MIX_MULTIPLIER_1), (27, _MIX_MULTIPLIER_2)):
        bits ^= bits >> shift
        bits *= multiplier
    return bits ^ (bits >> 31)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across the given integer columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = splitmix64(column.astype(np.uint64, copy=False) + hashes)
    return hashes


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each hash and the index of one occurrence of each code."""
    codes, uniques = pd.factorize(hashes)
    representative_indices = np.empty(len(uniques), np.int64)
    representative_indices[codes] = np.arange(len(hashes))
    return codes, representative_indices


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list offsets."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every (start, size) pair."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate 32-bit values within each group, returning flat values and group offsets."""
    pairs = np.sort(group_ids.astype(np.int64) << 32 | values.astype(np.uint32))
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs.astype(np.uint32), np.searchsorted(
        pairs, np.arange(num_groups + 1) << 32
    )


def sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    non_empty = np.diff(bounds) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return totals


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get their own."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def union_groups(groups: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups of each item pair (union-find). A group's ID is its lowest item index."""
    groups = groups.copy()
    while (unmerged := groups[left] != groups[right]).any():
        left = groups[left[unmerged]]
        right = groups[right[unmerged]]
        np.minimum.at(groups, np.maximum(left, right), np.minimum(left, right))
        while (groups[groups] != groups).any():
            groups = groups[groups]
    return groups
