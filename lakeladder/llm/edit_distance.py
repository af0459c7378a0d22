"""Exact string similarity checks based on normalised edit distance."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lakeladder.llm.arrays import (
    splitmix64,
    offsets,
    parent_indices,
    concat_ranges,
    batch_slices,
    sums,
)
from lakeladder.llm.characters import CharBuffer

LETTERS = 63

_LEAP = 40
_ANCHOR = 8
_ANCHOR_REACH = 48
_ANCHOR_BITS = 18
_ANCHOR_MULTIPLIER = splitmix64(np.zeros(1)) | 1
_CHARS_AT_ONCE = 1 << 16
_CELLS_AT_ONCE = 1 << 20
# Length thresholds for trying a narrow band first and for processing a pair unbatched.
_NARROWED_LENGTH, _LONE_LENGTH = 2048, 1 << 15
# A strip of the DP table uses one bit per row and reserves the word's top bit for the carry.
_STRIP = 63
_FEWEST_IN_STRIP, _MOST_IN_STRIP = 192, 1 << 13
_CHARS_IN_STRIPS = 1 << 22


def max_allowed_edits(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum edit distance that meets ``similarity``, given each pair's longer length."""
    return ((1 - similarity) * lengths + 1e-9).astype(lengths.dtype)


def similar_pairs(pairs: list[tuple[str, str]], similarity: float) -> np.ndarray:
    """Evaluate :func:`is_similar` for many pairs, vectorised over batches of similar length."""
    untrimmed = [sorted(pair, key=len) for pair in pairs]
    allowed = max_allowed_edits(
        np.array([len(long) for _, long in untrimmed], np.int64), similarity
    )
    pairs = [_strip_common_affixes(*pair) for pair in untrimmed]
    short_lens, long_lens = (
        np.array([len(pair[side]) for pair in pairs], np.int64) for side in (0, 1)
    )
    is_candidate = long_lens - short_lens <= allowed
    is_match = long_lens <= allowed
    for i in np.flatnonzero(
        is_candidate & ~is_match & (long_lens >= _NARROWED_LENGTH)
    ).tolist():
        if long_lens[i] >= _LONE_LENGTH:
            is_match[i] = is_candidate[i] = bool(
                find_similar_indices(untrimmed[i][0], untrimmed[i][1:], similarity)
            )
        else:
            is_match[i] = (
                sum(max(map(len, gap)) for gap in _unmatched_segments(*pairs[i]))
                <= allowed[i]
            )
    pending = np.flatnonzero(is_candidate & ~is_match)
    for batch in (
        pending[span] for span in batch_slices(long_lens[pending] + 1, _CHARS_AT_ONCE)
    ):
        is_match[batch] = (
            _edit_distance_upper_bounds([pairs[i] for i in batch]) <= allowed[batch]
        )
    pending = np.flatnonzero(is_candidate & ~is_match)
    lines = [line for i in pending.tolist() for line in pairs[i]]
    is_candidate[pending] = _prefilter_pair_batch(
        lines, np.arange(len(lines)).reshape(-1, 2).T, allowed[pending]
    )
    narrow_reach = np.minimum(
        long_lens - short_lens + 2 * np.sqrt(long_lens).astype(np.int64), allowed
    )
    buckets = np.frexp(long_lens)[1]
    for is_eligible, reach in (
        (long_lens >= _NARROWED_LENGTH, narrow_reach),
        (True, allowed),
    ):
        pending = np.flatnonzero(is_eligible & is_candidate & ~is_match)
        pending = pending[np.argsort(long_lens[pending])]
        for group in (
            pending[buckets[pending] == bucket]
            for bucket in np.unique(buckets[pending])
        ):
            for batch in (
                group[span] for span in batch_slices(long_lens[group], _CHARS_AT_ONCE)
            ):
                is_match[batch] = _within_band(
                    [pairs[i] for i in batch], reach[batch], allowed[batch]
                )
    return is_match


def prefilter_pairs(
    lines: list[str], pairs: np.ndarray, similarity: float
) -> np.ndarray:
    """Flag the line index pairs that need an edit distance check, with no false negatives.

    Lines that share one passage and little else pass filters based on character or shingle counts.
    The longest common subsequence (LCS) rejects them, and is cheap to compute for many pairs.
    """
    line_indices, inverse = np.unique(pairs.ravel(), return_inverse=True)
    lines, pairs = [lines[i] for i in line_indices.tolist()], inverse.reshape(2, -1)
    long_lens = np.array([len(line) for line in lines], np.int64)[pairs].max(axis=0)
    return _prefilter_pair_batch(lines, pairs, max_allowed_edits(long_lens, similarity))


def _prefilter_pair_batch(
    lines: list[str], pairs: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    lengths = np.array([len(line) for line in lines], np.int64)[pairs]
    pairs = np.where(lengths[0] <= lengths[1], pairs, pairs[::-1])
    long_lens = lengths.max(axis=0)
    is_candidate = np.ones(len(long_lens), bool)
    order = np.argsort(long_lens)
    buckets = np.frexp(long_lens)[1]
    sizes = np.maximum(long_lens, _CHARS_IN_STRIPS // _MOST_IN_STRIP)
    for group in (order[buckets[order] == bucket] for bucket in np.unique(buckets)):
        for batch in np.array_split(group, sizes[group].sum() // _CHARS_IN_STRIPS + 1):
            if len(batch) >= _FEWEST_IN_STRIP:
                line_indices, inverse = np.unique(
                    pairs[:, batch].ravel(), return_inverse=True
                )
                chars = CharBuffer.of([lines[i] for i in line_indices.tolist()])
                is_candidate[batch] = _passes_lcs_filter(
                    chars, *inverse.reshape(2, -1), allowed[batch]
                )
    return is_candidate


def find_similar_indices(
    line: str, candidates: list[str], similarity: float
) -> list[int]:
    """Return the indices of the ``candidates`` that are similar to ``line``.

    From the first candidate that is not an obvious near-duplicate, they are batch-filtered by LCS:
    each character of the longer string outside the longest common subsequence costs one edit.
    """
    lengths = np.maximum([len(candidate) for candidate in candidates], len(line))
    allowed, num_accepted = (1 - similarity) * lengths + 1e-9, 0
    while num_accepted < len(candidates):
        if (
            sum(
                max(map(len, gap))
                for gap in _unmatched_segments(line, candidates[num_accepted])
            )
            > allowed[num_accepted]
        ):
            break
        num_accepted += 1
    matches = list(range(num_accepted))
    pending = np.arange(num_accepted, len(candidates))
    for batch in (
        pending[span] for span in batch_slices(lengths[pending], _CHARS_AT_ONCE)
    ):
        lcs_lens = _lcs_lengths_one_to_many(line, [candidates[i] for i in batch])
        shortlist = batch[lengths[batch] - lcs_lens <= allowed[batch]].tolist()
        matches += [i for i in shortlist if is_similar(line, candidates[i], similarity)]
    return matches


def is_similar(left: str, right: str, similarity: float) -> bool:
    """Return whether ``1 - Levenshtein distance / longer length`` is at least ``similarity``."""
    allowed = math.floor((1 - similarity) * max(len(left), len(right)) + 1e-9)
    if abs(len(left) - len(right)) > allowed:
        return False
    # Two successively tighter upper bounds accept nearly all similar pairs at much lower cost.
    gaps = _unmatched_segments(left, right)
    return (
        sum(max(map(len, gap)) for gap in gaps) <= allowed
        or sum(levenshtein(*gap) for gap in gaps) <= allowed
        or levenshtein(left, right) <= allowed
    )


def levenshtein(left: str, right: str) -> int:
    """Compute the Levenshtein distance with Myers's bit-parallel algorithm (1999).

    A DP column is stored in two integers, the positive and negative vertical deltas ``vp`` and
    ``vn``. ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for pos, char in enumerate(left):
        char_masks[char] |= 1 << pos
    column_mask = (1 << len(left)) - 1
    vp, vn = column_mask, 0
    for char in right:
        match_bits = char_masks[char] | vn
        d0 = (((match_bits & vp) + vp) ^ vp) | match_bits
        hp = (vn | column_mask & ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = column_mask & (hn | ~(d0 | hp))
        vn = column_mask & hp & d0
    return len(right) + vp.bit_count() - vn.bit_count()


def lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of each pair of short strings.

    The last axis encodes each string as up to 64 codes from 1 to ``LETTERS``, padded with zeros.
    The other axes broadcast.
    """
    num_strings = left[..., 0].size
    width = left.shape[-1]
    mask_offsets = np.arange(num_strings).reshape(left.shape[:-1]) * (LETTERS + 1)
    char_masks = np.zeros(num_strings * (LETTERS + 1), np.uint64)
    bits = np.tile(1 << np.arange(width, dtype=np.uint64), num_strings)
    np.add.at(char_masks, (mask_offsets[..., None] + left).ravel(), bits)
    char_masks[mask_offsets] = 0
    unmatched = ~np.zeros(
        np.broadcast_shapes(mask_offsets.shape, right.shape[:-1]), np.uint64
    )
    for codes in np.rollaxis(right, -1).astype(np.intp, order="C"):
        match_bits = char_masks.take(mask_offsets + codes)
        match_bits &= unmatched
        sum_bits = unmatched + match_bits
        unmatched ^= match_bits
        unmatched |= sum_bits
    return np.bitwise_count(~unmatched)


def _strip_common_affixes(short: str, long: str) -> list[str]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    prefix_len = bisect_left(
        range(len(short)), True, key=lambda i: short[: i + 1] != long[: i + 1]
    )
    suffix_len = bisect_left(
        range(len(short) - prefix_len), True, key=lambda i: short[~i:] != long[~i:]
    )
    return [
        short[prefix_len : len(short) - suffix_len],
        long[prefix_len : len(long) - suffix_len],
    ]


def _edit_distance_upper_bounds(pairs: list[list[str]]) -> np.ndarray:
    """Return an upper bound on each pair's edit distance, using the cost of one alignment.

    Both strings are split at their anchors, and the segments are compared character by character.
    """
    left, right = (CharBuffer.of(side) for side in zip(*pairs))
    anchors = _find_anchors(left, right)
    segment_lens = np.diff(anchors)
    overlap_lens = segment_lens.min(axis=0)
    left_pos = concat_ranges(anchors[0, :-1], overlap_lens)
    right_pos = left_pos + (anchors[1] - anchors[0])[:-1].repeat(overlap_lens)
    mismatches = left_pos[left.points.take(left_pos) != right.points.take(right_pos)]
    indels = sums(
        np.ptp(segment_lens, axis=0), np.searchsorted(anchors[0], left.bounds), np.int64
    )
    return indels + np.diff(np.searchsorted(mismatches, left.bounds))


def _find_anchors(left: CharBuffer, right: CharBuffer) -> np.ndarray:
    """Return the sorted positions of pair boundaries and realignment points on both sides."""
    left_hashes = _anchor_hashes(left)
    right_hashes = _anchor_hashes(right)
    hash_table = np.zeros(1 << _ANCHOR_BITS, np.min_scalar_type(len(right_hashes)))
    hash_table[right_hashes] = np.arange(len(right_hashes), dtype=hash_table.dtype)
    shifts = hash_table.take(left_hashes) - np.arange(len(left_hashes))
    is_same_shift = shifts[:-1] == shifts[1:]
    is_run_start = np.pad(is_same_shift[1:] > is_same_shift[:-1], (1, 2))
    is_run_start[left.bounds] = True
    left_pos = np.flatnonzero(is_run_start)
    pair_indices = np.searchsorted(left.bounds, left_pos, "right") - 1
    is_boundary = left_pos == left.bounds[pair_indices]
    right_pos = np.where(
        is_boundary,
        right.bounds[pair_indices],
        left_pos + shifts.take(left_pos, mode="clip"),
    )
    selected = np.flatnonzero(
        np.searchsorted(right.bounds, right_pos, "right") - 1 == pair_indices
    )
    # A repeated substring may match the wrong occurrence, so drop anchors with outlier shifts.
    for tolerance in (_ANCHOR_REACH, _ANCHOR_REACH, 2 * _ANCHOR):
        shifts = (right_pos - left_pos)[selected]
        selected = selected[is_boundary[selected] | (np.diff(shifts, prepend=0) != 0)]
        deltas = np.diff((right_pos - left_pos)[selected])
        deviations = np.pad(
            abs(deltas[:-1]) + abs(deltas[1:]) - abs(deltas[:-1] + deltas[1:]), 1
        )
        selected = selected[is_boundary[selected] | (deviations <= tolerance)]
    return np.stack([left_pos[selected], np.maximum.accumulate(right_pos[selected])])


def _anchor_hashes(chars: CharBuffer) -> np.ndarray:
    """Return a short hash of the character 8-gram and text index at each position."""
    codes = np.pad(chars.points.astype(np.uint8), (0, 7))
    hashes = sliding_window_view(codes, 8).view(np.int64)[:, 0] + parent_indices(
        chars.bounds
    )
    return (hashes.view(np.uint64) * _ANCHOR_MULTIPLIER >> 64 - _ANCHOR_BITS).view(
        np.int64
    )


def _within_band(
    pairs: list[list[str]], reach: np.ndarray, allowed: np.ndarray
) -> np.ndarray:
    """Flag the (shorter, longer) pairs whose banded edit distance is at most ``allowed``.

    Only the DP diagonals within ``reach`` are computed (Hyyrö, 2003); the result is exact when
    ``reach`` equals ``allowed``. Each pair has a lane of bits in one integer, with the lane's top
    bit absorbing the carry, and exits early once its final diagonal determines the result.
    """
    short_lens, long_lens = (
        np.array([len(pair[side]) for pair in pairs]) for side in (0, 1)
    )
    num_steps = int(short_lens.max())
    width = (int(reach.max()) + 9) // 8 * 8
    edits = long_lens - short_lens
    upper_diags = (reach - edits) // 2
    last_byte, last_bit = np.divmod(upper_diags + edits, 8)
    # Pad both strings with the same character, which does not increase their distance.
    column_texts = [short.ljust(num_steps) for short, _ in pairs]
    row_texts = [
        (" " * pad + long).ljust(num_steps + width)
        for pad, (_, long) in zip(upper_diags.tolist(), pairs)
    ]
    columns, rows = (
        CharBuffer.of(texts).points.reshape(len(pairs), -1)
        for texts in (column_texts, row_texts)
    )
    sentinel = max(rows.max(), columns.max()) + 1
    rows = np.where(np.arange(rows.shape[1]) < upper_diags[:, None], sentinel, rows)
    columns, rows = (
        codes.astype(np.min_scalar_type(sentinel)) for codes in (columns, rows)
    )
    windows = sliding_window_view(rows, width, axis=1).swapaxes(0, 1)

    in_lane = np.arange(width) < width - 1
    is_padding = np.arange(width) < upper_diags[:, None]
    state = np.packbits(
        [in_lane | is_padding, in_lane ^ is_padding, is_padding],
        axis=2,
        bitorder="little",
    )
    step, active = 0, np.arange(len(pairs))
    while len(active):
        num_bytes = len(active) * width // 8
        span = slice(
            step,
            min(
                step + min(_CELLS_AT_ONCE // (8 * num_bytes), num_steps // 8) + 8,
                num_steps,
            ),
        )
        matches = np.equal(
            windows[span, active], columns.T[span, active, None], order="C"
        )
        packed, d0_history = np.packbits(matches, bitorder="little").tobytes(), []
        lane_mask, vp, vn = (
            int.from_bytes(bits[active].tobytes(), "little") for bits in state
        )
        for start in range(0, len(packed), num_bytes):
            match_bits = (
                int.from_bytes(packed[start : start + num_bytes], "little") | vn
            )
            d0 = ((((match_bits & vp) + vp) ^ vp) | match_bits) & lane_mask
            hp = vn | lane_mask ^ (d0 | vp)
            d0_shifted = d0 >> 1 & lane_mask
            vp, vn = d0 & vp | lane_mask ^ (d0_shifted | hp), d0_shifted & hp
            d0_history.append(d0)
        packed = b"".join(
            bits.to_bytes(num_bytes, "little") for bits in (vp, vn, *d0_history)
        )
        table = np.frombuffer(packed, np.uint8).reshape(-1, len(active), width // 8)
        state[1:, active], step = table[:2], step + len(d0_history)
        is_zero_cost = (
            table[2:, np.arange(len(active)), last_byte[active]] >> last_bit[active] & 1
        )
        edits[active] += len(d0_history) - is_zero_cost.sum(axis=0)
        edit_budget = allowed[active] - edits[active]
        active = active[(edit_budget >= 0) & (edit_budget < short_lens[active] - step)]
    return edits <= allowed


def _passes_lcs_filter(
    chars: CharBuffer,
    short_indices: np.ndarray,
    long_indices: np.ndarray,
    allowed: np.ndarray,
) -> np.ndarray:
    """Return False for pairs whose LCS lower bound on edit distance exceeds ``allowed``.

    The DP table is filled in strips of the shorter line's characters, on the diagonals reachable
    within the allowed edits. Pairs exit early once decided, and the last few undecided pairs pass.
    """
    lengths = np.diff(chars.bounds) - 1
    codes = np.pad(
        (chars.points % LETTERS + 1).astype(np.uint8), (0, lengths.max() + _STRIP)
    )

    def slice_codes(lines: np.ndarray, start: int, stop: int) -> np.ndarray:
        windows = sliding_window_view(codes, stop - start)[chars.bounds[lines] + start]
        overruns = np.flatnonzero(lengths[lines] < stop)
        windows[overruns] *= np.arange(start, stop) < lengths[lines[overruns], None]
        return windows.T.copy()

    length_diffs = lengths[long_indices] - lengths[short_indices]
    edit_budget = allowed - length_diffs
    margins = edit_budget // 2
    active = np.flatnonzero((edit_budget >= 0) & (edit_budget < lengths[short_indices]))
    top_row, start, carries = 0, 0, np.zeros((0, len(active)), np.uint8)
    while len(active) >= _FEWEST_IN_STRIP:
        num_skipped = max(top_row - margins[active].max(), 0) - start
        start += num_skipped
        stop = np.minimum(
            top_row + _STRIP + length_diffs[active] + margins[active],
            lengths[long_indices[active]],
        ).max()
        carries = carries[num_skipped:][: stop - start]
        carries = np.pad(carries, [(0, stop - start - len(carries)), (0, 0)])
        distinct, inverse = np.unique(short_indices[active], return_inverse=True)
        rows = slice_codes(distinct, top_row, top_row + _STRIP)
        columns = slice_codes(long_indices[active], start, stop)
        lcs_increments = _fill_lcs_strip(rows, inverse, columns, carries)
        edit_budget[active] -= (
            np.minimum(lengths[short_indices[active]] - top_row, _STRIP)
            - lcs_increments
        )
        top_row += _STRIP
        is_undecided = (edit_budget[active] >= 0) & (
            edit_budget[active] < lengths[short_indices[active]] - top_row
        )
        active = active[is_undecided]
        carries = carries.compress(is_undecided, axis=1)
    return edit_budget >= 0


def _fill_lcs_strip(
    rows: np.ndarray, line_indices: np.ndarray, columns: np.ndarray, carries: np.ndarray
) -> np.ndarray:
    """Return each pair's LCS increment for one strip, updating ``carries`` in place for the next.

    Characters run along the first axis. ``line_indices`` maps each pair to its line in ``rows``.
    """
    mask_offsets = np.arange(rows.shape[1]) * (LETTERS + 1)
    char_masks = np.zeros(len(mask_offsets) * (LETTERS + 1), np.int64)
    for bit, codes in enumerate(rows):
        char_masks[mask_offsets + codes] |= 1 << bit
    char_masks[mask_offsets] = 0
    mask_offsets = mask_offsets[line_indices]
    strip_mask = np.int64((1 << _STRIP) - 1)
    unmatched = np.full(len(line_indices), strip_mask)
    for codes, carry in zip(columns, carries):
        match_bits = char_masks.take(mask_offsets + codes, mode="clip")
        match_bits &= unmatched
        sum_bits = unmatched + match_bits
        sum_bits += carry
        np.less(sum_bits, 0, out=carry.view(bool))
        unmatched ^= match_bits
        unmatched |= sum_bits
        unmatched &= strip_mask
    return _STRIP - np.bitwise_count(unmatched)


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _lcs_lengths_one_to_many(line: str, candidates: list[str]) -> np.ndarray:
    """Compute the LCS length with each candidate, bit-parallel in one integer (Hyyrö, 2004)."""
    chars = CharBuffer.of(candidates)
    in_lane = np.ones(len(chars.points), bool)
    in_lane[chars.bounds[1:] - 1] = False
    char_masks = {char: _to_bitmask(chars.points == ord(char)) for char in set(line)}
    unmatched = lane_mask = _to_bitmask(in_lane)
    for char in line:
        match_bits = unmatched & char_masks[char]
        unmatched = ((unmatched + match_bits) | (unmatched ^ match_bits)) & lane_mask
    matched = np.frombuffer(
        (lane_mask ^ unmatched).to_bytes(len(in_lane) // 8 + 1, "little"), np.uint8
    )
    return sums(np.unpackbits(matched, bitorder="little"), chars.bounds, np.int64)


def _unmatched_segments(left: str, right: str) -> list[tuple[str, str]]:
    """Align the strings greedily and return the (left, right) gaps between shared substrings."""
    gaps, start, left_end, right_end = [], 0, 0, 0
    while anchor := left[start : start + _LEAP]:
        match_pos = right_end
        if not right.startswith(anchor, match_pos):
            anchor = anchor[:_ANCHOR]
            match_pos = right.find(
                anchor, match_pos, match_pos + start - left_end + _ANCHOR_REACH
            )
        if match_pos >= 0:
            if start > left_end or match_pos > right_end:
                gaps.append((left[left_end:start], right[right_end:match_pos]))
            left_end = start + len(anchor)
            right_end = match_pos + len(anchor)
        start += len(anchor)
    return [*gaps, (left[left_end:], right[right_end:])]
