"""MinHash LSH candidate search for lines that share many character shingles.

A few edits can flip many bits of a SimHash. Each LSH band gives two lines an independent chance to
collide: overall they do so with 95% probability at a Jaccard similarity of 0.5, and almost always
at 0.7. A compact sketch of each line filters out false-positive collisions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.llm.arrays import (
    splitmix64,
    factorize_hashes,
    offsets,
    parent_indices,
    concat_ranges,
    hash_rows,
    run_offsets,
    batch_slices,
)
from lakeladder.llm.characters import CharBuffer
from lakeladder.llm.edit_distance import LETTERS, max_allowed_edits, lcs_lengths
from lakeladder.llm.tasks import Batches, map_batches, map_groups

BANDS = [f"band_{band_idx}" for band_idx in range(48)]
SKETCH = np.dtype([("length", "<i4"), ("shingle", "<i4"), ("bits", "<u8", 6)])

_LINE = np.dtype([("digest", "<i8"), ("bits", "<u8", 6)])
# Shuffle compression skips over hashes quickly, unless they are interleaved with small integers.
_PACKED = {"lines": _LINE, "lengths": np.int32, "shingles": np.uint8}

SIGNATURES = ", ".join(
    ["n_lines long", *(f"{name} binary" for name in [*_PACKED, *BANDS])]
)

_BLOCK = ", ".join(["shard long", *(f"{name} binary" for name in ["keys", *_PACKED])])
_SUSPECT = "digest long, shingle int, bucket long"
_HASHES_PER_BAND = 4
_MULTIPLIERS = (
    splitmix64(np.arange(_HASHES_PER_BAND * len(BANDS))).astype(np.uint32) | 1
)
# Each multiplier divided by the previous one (mod 2**32), so hashes can be permuted in place.
_STEPS = _MULTIPLIERS * np.uint32(
    [1, *(pow(m, -1, 1 << 32) for m in _MULTIPLIERS[:-1].tolist())]
)
# A pair is compared using the smallest shingle size whose length limit covers the longer line.
_LONGEST_LINE_BY_SHINGLE = {2: 16, 3: 48, 4: 128, 5: 1024, 8: math.inf}
# Up to this shingle size, lines are short enough for the sketch to store their characters.
_LISTED_SHINGLE = 3
# Expected number of mismatched 2-bit MinHashes between lines with a Jaccard similarity of 0.3.
_MOST_DIFFERING = 0.7 * 0.75 * len(_MULTIPLIERS)
_LONGEST_PAIRED_RUN = 48
_PAIRS_AT_ONCE = 1 << 14
_LINES_ASKING = 64
_CHARS_IN_CACHE = 1 << 17
_LINES_PER_ROW = 1 << 10
_ENTRIES_PER_BLOCK = 1 << 10
_ENTRIES_PER_SHARD = 1 << 19
_ENTRIES_PER_PASS = 1 << 22
_FEWEST_BANDS_PER_PASS = 3


def compute_signatures(
    lines: list[str], digests: np.ndarray, similarity: float
) -> Iterator[dict]:
    """Yield ``SIGNATURES`` rows covering each line at every shingle size a similar line may use.

    Each row packs many lines: their concatenated digests and sketches, and their keys per band.
    """
    lengths = np.array([len(line) for line in lines], np.int64)
    min_length = 1
    for shingle, max_length in _LONGEST_LINE_BY_SHINGLE.items():
        eligible = np.flatnonzero(
            (lengths <= max_length) & (lengths + 1e-9 >= similarity * min_length)
        )
        min_length = max_length + 1
        for idx in _iter_index_batches(eligible, lengths):
            sketches, band_keys = _compute_sketches_and_band_keys(
                [lines[i] for i in idx.tolist()], shingle
            )
            records = np.empty(len(idx), _LINE)
            records["digest"], records["bits"] = digests[idx], sketches["bits"]
            columns = (
                records,
                sketches["length"],
                sketches["shingle"].astype(np.uint8),
                *band_keys,
            )
            packed = {
                name: column.tobytes()
                for name, column in zip([*_PACKED, *BANDS], columns)
            }
            yield {"n_lines": len(idx)} | packed


def compute_sketches(lines: list[str], shingles: np.ndarray) -> np.ndarray:
    """Compute each line's sketch for its shingle size. A size of zero gives an all-zero record."""
    lengths = np.array([len(line) for line in lines])
    sketches = np.zeros(len(lines), SKETCH)
    for shingle in _LONGEST_LINE_BY_SHINGLE:
        for idx in _iter_index_batches(np.flatnonzero(shingles == shingle), lengths):
            sketches[idx] = _compute_sketches_and_band_keys(
                [lines[i] for i in idx], shingle
            )[0]
    return sketches


def find_lsh_candidates(
    signatures: DataFrame, similarity: float
) -> Iterator[DataFrame]:
    """Yield the ``digest``, ``shingle`` and ``bucket`` of lines with a likely match in that bucket.

    Each pass yields one DataFrame, and a line appears once per matching band. A large corpus uses
    only a few bands per pass, so computing one pass at a time bounds disk usage without affecting
    the result.
    """
    count = signatures.agg(F.sum("n_lines")).first()[0] or 1
    step = max(_ENTRIES_PER_PASS // count, _FEWEST_BANDS_PER_PASS)
    parts = math.ceil(count / _ENTRIES_PER_SHARD)
    filter_fn = partial(_filter_band_candidates, similarity=similarity)
    # Spark would size tasks based on all band columns, although each pass reads only a few.
    num_tasks = max(parts, signatures.sparkSession.sparkContext.defaultParallelism)
    for bands in (BANDS[start : start + step] for start in range(0, len(BANDS), step)):
        partition_fn = partial(_partition_by_band, bands=bands, parts=parts)
        blocks = map_batches(
            signatures.select(*_PACKED, *bands).coalesce(num_tasks),
            partition_fn,
            _BLOCK,
        )
        yield map_groups(blocks, ["shard"], filter_fn, _SUSPECT)


def may_be_similar(
    left: np.ndarray, right: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a mask of the sketch pairs that should be verified by edit distance.

    Short lines have no false negatives. The inputs are broadcast against each other, and all their
    sketches must have the same shingle size.
    """
    left_len = left["length"]
    right_len = right["length"]
    left_min = _min_shared_chars(left_len, similarity)
    right_min = _min_shared_chars(right_len, similarity)
    if (left["shingle"] <= _LISTED_SHINGLE).all():
        lcs_len = lcs_lengths(left["bits"].view(np.uint8), right["bits"].view(np.uint8))
        return (lcs_len >= left_min) & (lcs_len >= right_min)
    left_bits, right_bits = (
        np.rollaxis(side["bits"], -1).copy() for side in (left, right)
    )
    mismatches = np.uint8(0)
    for i in range(3):
        diff_bits = left_bits[i] ^ right_bits[i]
        diff_bits |= left_bits[i + 3] ^ right_bits[i + 3]
        mismatches += np.bitwise_count(diff_bits)
    is_match = mismatches <= int(_MOST_DIFFERING)
    return (
        is_match & (left_len >= right_min) & (right_len >= left_min)
        if is_match.any()
        else is_match
    )


def _min_shared_chars(lengths: np.ndarray, similarity: float) -> np.ndarray:
    """Return how many characters remain unchanged after the maximum edits for each line length."""
    return lengths - max_allowed_edits(lengths, similarity)


def _iter_index_batches(
    indices: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    sizes = np.maximum(lengths[indices], _CHARS_IN_CACHE // _LINES_PER_ROW)
    return (indices[batch] for batch in batch_slices(sizes, _CHARS_IN_CACHE))


def _unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack a binary column into a flat array of records. Zero-copy for a single chunk."""
    chunks = [_chunk_bytes(chunk) for chunk in column.chunks if len(chunk)]
    return (chunks[0] if len(chunks) == 1 else np.concatenate(chunks)).view(dtype)


def _take_records(
    column: pa.ChunkedArray, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Like :func:`_unpack_records`, but copy only the records at the given ascending indices."""
    chunks = [_chunk_bytes(chunk).view(dtype) for chunk in column.chunks if len(chunk)]
    records = np.empty(len(indices), dtype)
    starts = offsets([len(chunk) for chunk in chunks])
    for chunk, start, (lo, hi) in zip(
        chunks, starts, pairwise(indices.searchsorted(starts))
    ):
        chunk.take(indices[lo:hi] - start, out=records[lo:hi], mode="clip")
    return records


def _chunk_bytes(chunk: pa.Array) -> np.ndarray:
    chunk = chunk.cast(pa.large_binary())
    _, offsets_buf, data_buf = chunk.buffers()
    start, end = np.frombuffer(offsets_buf, np.int64)[
        [chunk.offset, chunk.offset + len(chunk)]
    ]
    return np.frombuffer(data_buf, np.uint8)[start:end]


def _rebatch_signatures(batches: Batches, count: int) -> Iterator[pa.Table]:
    """Combine ``SIGNATURES`` batches into tables of at least ``count`` lines, except the last."""
    buffered, num_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        num_bytes += batch["lines"].total_values_length
        if num_bytes >= count * _LINE.itemsize:
            yield pa.Table.from_batches(buffered)
            buffered, num_bytes = [], 0
    if num_bytes:
        yield pa.Table.from_batches(buffered)


def _pack_records(records: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [(bounds * records.itemsize).astype(np.int32), records.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _compute_sketches_and_band_keys(
    lines: list[str], shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lines' sketches and their LSH keys for each band."""
    chars = CharBuffer.of([f" {line} " for line in lines])
    sizes = np.diff(chars.bounds) - 1
    min_hashes = splitmix64(
        _min_hashes(chars.window_hashes(shingle), chars.bounds[:-1])
    )

    sketches = np.zeros(len(lines), SKETCH)
    sketches["length"], sketches["shingle"] = sizes - 2, shingle
    sketch_bytes = sketches["bits"].view(np.uint8)
    if shingle <= _LISTED_SHINGLE:
        code_points = chars.points[concat_ranges(chars.bounds[:-1] + 1, sizes - 2)]
        # Collisions in the reduced alphabet can only overestimate similarity.
        sketch_bytes[np.arange(sketch_bytes.shape[1]) < sizes[:, None] - 2] = (
            code_points % LETTERS + 1
        )
    else:
        low_bytes = min_hashes.astype(np.uint8).T
        sketch_bytes[:] = np.packbits(
            np.hstack([low_bytes & 1, low_bytes & 2])
        ).reshape(len(lines), -1)
    return sketches, hash_rows(
        min_hashes.reshape(_HASHES_PER_BAND, len(BANDS), -1)
    ).astype(np.int32)


def _min_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute each line's MinHashes: the minimum 32-bit product of its hashes per multiplier."""
    # Unlike NumPy, Arrow aligns its buffers to cache lines, which SIMD instructions need.
    permuted = np.frombuffer(pa.allocate_buffer(4 * len(hashes)), np.uint32)
    permuted[:] = hashes
    min_hashes = np.empty((len(_MULTIPLIERS), len(starts)), np.uint32)
    for row, step in zip(min_hashes, _STEPS):
        np.minimum.reduceat(np.multiply(permuted, step, out=permuted), starts, out=row)
    return min_hashes


def _partition_by_band(batches: Batches, bands: list[str], parts: int) -> Batches:
    """Partition lines and their keys into ``parts`` shards per band, one packed block per shard."""
    for rows in _rebatch_signatures(
        batches, min(parts * _ENTRIES_PER_BLOCK, _ENTRIES_PER_SHARD)
    ):
        columns = {
            name: _unpack_records(rows[name], dtype) for name, dtype in _PACKED.items()
        }
        for band_idx, band in enumerate(bands):
            keys = _unpack_records(rows[band], np.uint32)
            shard_ids = (keys % parts).astype(np.min_scalar_type(parts))
            order = np.argsort(shard_ids, kind="stable")
            bounds = run_offsets(shard_ids[order])
            blocks = {
                "shard": shard_ids[order[bounds[:-1]]].astype(np.int64)
                + band_idx * parts,
                "keys": _pack_records(keys[order], bounds),
                **{
                    name: _pack_records(column.take(order), bounds)
                    for name, column in columns.items()
                },
            }
            yield pa.record_batch(blocks)


def _filter_band_candidates(blocks: pa.Table, similarity: float) -> pa.Table:
    """Return the lines that share a band key with a line whose sketch is similar.

    A bucket's ID is its minimum member hash, so buckets of the same cluster merge across bands.
    """
    keys = _unpack_records(blocks["keys"], np.uint32).astype(np.uint64)
    indexed_keys = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
    same_key = np.pad((indexed_keys[1:] ^ indexed_keys[:-1]) >> 32 == 0, 1)
    colliding = np.sort(
        indexed_keys[same_key[1:] | same_key[:-1]].astype(np.uint32)
    ).astype(np.int64)
    lines, lengths, shingles = (
        _take_records(blocks[name], _PACKED[name], colliding) for name in _PACKED
    )
    sort_keys = keys[colliding] << 32 | lengths.astype(np.uint64)
    digests = lines["digest"].copy()
    shingles = shingles.astype(np.int32)
    candidates = []
    for shingle in _LONGEST_LINE_BY_SHINGLE:
        idx = np.flatnonzero(shingles == shingle)
        idx = idx[factorize_hashes(digests[idx])[1]]
        idx = idx[np.argsort(sort_keys[idx])]
        sketches = np.empty(len(idx), SKETCH)
        sketches["length"], sketches["shingle"] = lengths[idx], shingle
        sketches["bits"] = lines.take(idx)["bits"]
        idx = idx[
            _has_similar_sketch(sketches, run_offsets(sort_keys[idx] >> 32), similarity)
        ]
        bounds = run_offsets(sort_keys[idx] >> 32)
        member_hashes = hash_rows([shingles[idx], digests[idx]])
        buckets = (
            np.minimum.reduceat(member_hashes, bounds[:-1])
            .view(np.int64)
            .repeat(np.diff(bounds))
        )
        columns = {"digest": digests[idx], "shingle": shingles[idx], "bucket": buckets}
        candidates.append(pa.table(columns))
    return pa.concat_tables(candidates).combine_chunks()


def _has_similar_sketch(
    sketches: np.ndarray, bounds: np.ndarray, similarity: float
) -> np.ndarray:
    """Return a mask of the sketches with a match in their run. Runs must be sorted by length.

    Each sketch is compared only with later ones that pass the length filter. In long runs, pairs
    are skipped when both sketches already have a match.
    """
    has_match = np.zeros(len(sketches), bool)
    sizes = np.diff(bounds)
    lengths = sketches["length"]
    runs = parent_indices(bounds) << 32
    is_long = sizes > _LONGEST_PAIRED_RUN
    ends = np.searchsorted(
        runs | _min_shared_chars(lengths, similarity), runs | lengths, "right"
    )
    short_run_idx = np.flatnonzero(~is_long.repeat(sizes))
    for left, right in iter_pair_batches(short_run_idx, ends[short_run_idx]):
        is_match = may_be_similar(sketches.take(left), sketches.take(right), similarity)
        has_match[left[is_match]] = has_match[right[is_match]] = True

    def mark_matches(left: np.ndarray, candidates: np.ndarray) -> None:
        step = _PAIRS_AT_ONCE // len(left)
        left_sketches = sketches.take(left)[:, None]
        for right in (
            candidates[start : start + step]
            for start in range(0, len(candidates), step)
        ):
            is_match = may_be_similar(left_sketches, sketches.take(right), similarity)
            rows, columns = np.divmod(np.flatnonzero(is_match), len(right))
            not_self = left[rows] != right[columns]
            has_match[left[rows[not_self]]] = has_match[right[columns[not_self]]] = True

    for run_start, run_end in zip(
        bounds[:-1][is_long].tolist(), bounds[1:][is_long].tolist()
    ):
        for start in range(run_start, run_end, _LINES_ASKING):
            probes = np.arange(start, min(start + _LINES_ASKING, run_end))
            already_matched = has_match[probes]
            end = ends[probes[-1]]
            if 2 * np.count_nonzero(already_matched) > len(already_matched):
                mark_matches(
                    probes[already_matched],
                    start + np.flatnonzero(~has_match[start:end]),
                )
                probes = probes[~already_matched]
            if len(probes):
                mark_matches(probes, np.arange(start, end))
    return has_match


def iter_pair_batches(
    indices: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index with every later one up to its exclusive end, in bounded batches."""
    counts = ends - indices - 1
    for batch in batch_slices(counts, _PAIRS_AT_ONCE):
        if counts[batch].any():
            yield indices[batch].repeat(counts[batch]), concat_ranges(
                indices[batch] + 1, counts[batch]
            )
