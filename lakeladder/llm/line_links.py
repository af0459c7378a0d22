"""Verify bucketed candidate lines by edit distance within a single task.

Pairs from many buckets are verified in one batch. Pairs that are already connected are skipped, so
a cluster of near-duplicates costs about one edit distance computation per member. Lines that only
share a substring never connect, so a cheaper prefilter runs first in later rounds and whenever most
pairs fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lakeladder.llm import line_bands
from lakeladder.llm.arrays import (
    union_groups,
    factorize_hashes,
    parent_indices,
    hash_rows,
    run_offsets,
    batch_slices,
)
from lakeladder.llm.bk_trees import hamming_distance
from lakeladder.llm.characters import CharBuffer
from lakeladder.llm.edit_distance import (
    max_allowed_edits,
    prefilter_pairs,
    similar_pairs,
)

_LARGEST_PAIRED_BUCKET = 48
_SKETCHED_AT_ONCE = 1 << 15
_VERIFIED_AT_ONCE = 1 << 15
_BOUNDED_AT_ONCE = 1 << 10
_COUNTED_AT_ONCE = 1 << 16
_CHARACTER_BINS, _PAIR_BINS = 64, 251


def cluster_similar_lines(
    members: pa.Table, lines: list[str], radius: int, similarity: float
) -> np.ndarray:
    """Label each member with the index of the first member of its group.

    ``members`` must be sorted by ``shingle`` and ``bucket``. Those without a ``shingle`` are paired
    by ``fingerprint``, and the rest by sketch.
    """
    search = _SimilarLineSearch(members, lines, radius, similarity)
    search.link(search.shingles == 0)
    # Sketches are expensive, and many buckets need none once the SimHash neighbours are linked.
    needs_sketch = search.in_divided_buckets() & (search.shingles > 0)
    search.sketch(needs_sketch)
    search.link(needs_sketch)
    return search.groups


class _SimilarLineSearch:
    def __init__(
        self, members: pa.Table, lines: list[str], radius: int, similarity: float
    ):
        self._lines = lines
        self._radius = radius
        self._similarity = similarity
        self._lengths = np.array([len(line) for line in lines])
        self._fingerprints = members["fingerprint"].to_numpy()
        self.shingles = members["shingle"].fill_null(0).to_numpy()
        self._bounds = run_offsets(
            hash_rows([self.shingles, members["bucket"].to_numpy()])
        )
        self._sketches = np.zeros(len(lines), line_bands.SKETCH)
        nodes = members["node"].to_numpy()
        _, first_idx, self._numbers = np.unique(
            nodes, return_index=True, return_inverse=True
        )
        distinct_lines = [lines[i] for i in first_idx.tolist()]
        batches = batch_slices(self._lengths[first_idx] + _PAIR_BINS, _COUNTED_AT_ONCE)
        self._counts = np.vstack(
            [_char_ngram_histograms(distinct_lines[batch]) for batch in batches]
        )
        self.groups = first_idx[self._numbers]
        self._mostly_failing = False

    def in_divided_buckets(self) -> np.ndarray:
        """Return a mask of the members whose bucket contains more than one group."""
        min_group = np.minimum.reduceat(self.groups, self._bounds[:-1])
        max_group = np.maximum.reduceat(self.groups, self._bounds[:-1])
        return (min_group < max_group).repeat(np.diff(self._bounds))

    def sketch(self, wanted: np.ndarray) -> None:
        """Compute sketches for the selected members, once per distinct line and shingle size."""
        idx = np.flatnonzero(wanted)
        codes, unique_idx = factorize_hashes(
            hash_rows([self.shingles[idx], self._numbers[idx]])
        )
        lines = [self._lines[i] for i in idx[unique_idx]]
        shingles = self.shingles[idx[unique_idx]]
        self._sketches[idx] = line_bands.compute_sketches(lines, shingles)[codes]

    def link(self, wanted: np.ndarray) -> None:
        """Verify and link the candidate pairs in the selected members' buckets."""
        pending, count = [], 0
        for pairs in self._close_pairs(wanted):
            pending.append(pairs)
            count += pairs.shape[1]
            if count >= _VERIFIED_AT_ONCE:
                self._verify(np.hstack(pending))
                pending, count = [], 0
        if count:
            self._verify(np.hstack(pending))

    def _close_pairs(self, wanted: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each bucket's candidate pairs, skipping some that are already in the same group."""
        sizes = np.diff(self._bounds)
        ends = self._bounds[1:].repeat(sizes)
        is_large = sizes > _LARGEST_PAIRED_BUCKET
        for shingle in np.unique(self.shingles):
            idx = np.flatnonzero(
                wanted & ~is_large.repeat(sizes) & (self.shingles == shingle)
            )
            for pairs in line_bands.iter_pair_batches(idx, ends[idx]):
                yield np.stack(pairs)[:, self._is_close(*pairs)]
        is_large &= wanted[self._bounds[:-1]]
        for start, end in zip(self._bounds[:-1][is_large], self._bounds[1:][is_large]):
            while start < end:
                candidates = np.arange(start, end)
                groups = self.groups[start:end]
                probes = candidates[: _SKETCHED_AT_ONCE // len(candidates) + 1]
                in_other_group = groups != groups[0]
                if not in_other_group.any():
                    break
                if not in_other_group[: len(probes)].any():
                    candidates = candidates[in_other_group]
                    max_probes = _SKETCHED_AT_ONCE // len(candidates) + 1
                    probes = np.arange(start, min(start + max_probes, candidates[0]))
                is_close = self._is_close(probes[:, None], candidates)
                rows, columns = np.divmod(np.flatnonzero(is_close), len(candidates))
                pairs = np.stack([probes[rows], candidates[columns]])
                yield pairs[:, pairs[0] < pairs[1]]
                start += len(probes)

    def _verify(self, pairs: np.ndarray) -> None:
        """Merge the groups of similar pairs, checking more pairs per group in each round."""
        pairs = self._apart(pairs)
        left, right = self._numbers[pairs]
        pairs = pairs[
            :,
            factorize_hashes(np.minimum(left, right) << 32 | np.maximum(left, right))[
                1
            ],
        ]
        pairs = pairs[
            :, np.argsort(np.ptp(self._lengths[pairs], axis=0), kind="stable")
        ]
        pairs_per_group = 1
        while pairs.size:
            group_ids = self.groups[pairs].max(axis=0)
            order = np.argsort(group_ids, kind="stable")
            bounds = run_offsets(group_ids[order])
            in_round = np.empty(len(order), bool)
            in_round[order] = (
                np.arange(len(order)) - bounds[:-1].repeat(np.diff(bounds))
                < pairs_per_group
            )
            batches = np.array_split(
                pairs[:, in_round], in_round.sum() // _BOUNDED_AT_ONCE + 1, axis=1
            )
            candidates = np.hstack(
                [batch[:, self._share_enough(*batch)] for batch in batches]
            )
            self.groups = union_groups(
                self.groups, *self._similar(candidates, retrying=pairs_per_group > 1)
            )
            pairs = self._apart(pairs[:, ~in_round])
            pairs_per_group = 8 * pairs_per_group

    def _similar(self, pairs: np.ndarray, retrying: bool) -> np.ndarray:
        count = pairs.shape[1]
        if retrying or self._mostly_failing:
            pairs = pairs[:, prefilter_pairs(self._lines, pairs, self._similarity)]
        texts = [
            (self._lines[left], self._lines[right]) for left, right in pairs.T.tolist()
        ]
        pairs = pairs[:, similar_pairs(texts, self._similarity)]
        self._mostly_failing = 2 * pairs.shape[1] <= count
        return pairs

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        return pairs[:, self.groups[pairs[0]] != self.groups[pairs[1]]]

    def _is_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if not self.shingles[right[0]]:
            return (
                hamming_distance(self._fingerprints[left], self._fingerprints[right])
                <= self._radius
            )
        left_sketches = self._sketches.take(left)
        right_sketches = self._sketches.take(right)
        return line_bands.may_be_similar(
            left_sketches, right_sketches, self._similarity
        )

    def _share_enough(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply the n-gram count filter: an edit removes at most one character and two bigrams."""
        max_length = np.maximum(self._lengths[left], self._lengths[right])
        max_edits = max_allowed_edits(max_length, self._similarity)
        overlap = np.minimum(
            self._counts[self._numbers[left]], self._counts[self._numbers[right]]
        )
        shared_chars, shared_bigrams = (
            counts.sum(1, np.int64) for counts in np.hsplit(overlap, [_CHARACTER_BINS])
        )
        return (shared_chars >= max_length - max_edits) & (
            shared_bigrams >= max_length - 2 * max_edits
        )


def _char_ngram_histograms(lines: list[str]) -> np.ndarray:
    """Return hashed histograms of each line's characters and character bigrams."""
    chars = CharBuffer.of(lines)
    # Count line feeds in an extra row, which is discarded.
    rows = parent_indices(chars.bounds)
    code_points = chars.points
    rows[chars.bounds[1:] - 1] = len(lines)

    def build_histograms(values: np.ndarray, bins: int) -> np.ndarray:
        # NumPy uses SIMD instructions for integer division, but not for modulo.
        bin_idx = rows * bins + (values - values // bins * bins)
        return np.bincount(bin_idx, minlength=bins * (len(lines) + 1)).reshape(
            -1, bins
        )[:-1]

    bigrams = code_points * 37 + np.roll(code_points, -1)
    counts = np.hstack(
        [
            build_histograms(code_points, _CHARACTER_BINS),
            build_histograms(bigrams, _PAIR_BINS),
        ]
    )
    return counts.astype(np.min_scalar_type(counts.max()))
