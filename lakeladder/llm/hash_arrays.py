"""Count aggregation over shuffled, compressed blocks, with results stored as sorted hash arrays.

A table has one file per shard in shared storage. Each task attempt writes to a unique file name,
and workers memory-map the files, so table size is not limited by heap size.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from lakeladder.llm.arrays import offsets, hash_rows, run_offsets
from lakeladder.llm.tasks import Batches

BLOCK = pa.schema(
    {"shard": pa.int32(), "n_rows": pa.int64(), "columns": pa.list_(pa.binary())}
)

_KEYS_PER_SLOT = 8
_MAPPED_FILES = 16_384
_CODEC = "zstd"


@dataclass(frozen=True)
class KeyedCounts:
    """Unsigned integer columns: ``keys`` to group by and ``values`` to sum."""

    keys: list[np.ndarray]
    values: list[np.ndarray]

    def summed(self) -> tuple[np.ndarray, KeyedCounts]:
        """Sum the values by key and return the sorted key hashes with their aggregated rows."""
        hashes = hash_rows(self.keys)
        return self._summed_along(np.argsort(hashes), hashes)

    def blocks(self, shards: int) -> list[dict]:
        """Sum the values by key and return one ``BLOCK`` row per non-empty shard."""
        hashes = hash_rows(self.keys)
        # Sort by the first key within each shard so that this column compresses very well.
        leading_key = np.minimum(self.keys[0].astype(np.uint64), (1 << 18) - 1)
        order = np.argsort(hashes % shards << 40 | leading_key << 22 | hashes >> 42)
        hashes, rows = self._summed_along(order, hashes)
        bounds = run_offsets(hashes % shards).tolist()
        return [
            {
                "shard": int(hashes[start] % shards),
                "n_rows": end - start,
                "columns": [
                    _compress_column(column[start:end])
                    for column in rows.keys + rows.values
                ],
            }
            for start, end in zip(bounds, bounds[1:])
        ]

    def _summed_along(
        self, order: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, KeyedCounts]:
        starts = run_offsets(hashes[order])[:-1]
        first = order[starts]
        totals = (
            np.add.reduceat(col[order], starts, dtype=np.uint64) for col in self.values
        )
        return hashes[first], KeyedCounts(
            [col[first] for col in self.keys], list(map(_downcast, totals))
        )


def iter_shard_counts(
    batches: Batches, num_keys: int
) -> Iterator[tuple[int, KeyedCounts]]:
    """Yield each shard with its decompressed rows. Input blocks must be sorted by shard."""
    blocks = (block.as_py() for batch in batches for block in batch.to_struct_array())
    for shard, group in groupby(blocks, lambda block: block["shard"]):
        parts = [
            [_decompress_column(data, block["n_rows"]) for data in block["columns"]]
            for block in group
        ]
        columns = [np.concatenate(chunks) for chunks in zip(*parts)]
        yield shard, KeyedCounts(columns[:num_keys], columns[num_keys:])


def write_shard(
    folder: str, hashes: np.ndarray, values: list[np.ndarray], whole_keys: bool
) -> str:
    """Write sorted hashes and their values to a new file and return its path.

    A directory indexed by the leading hash bits narrows each lookup to a few keys. Unless
    ``whole_keys`` is set, only the next 32 bits of each hash are stored, giving a collision rate
    below 4 per billion lookups regardless of table size. Value rows are dictionary-encoded.
    """
    bits = max(1, (len(hashes) // _KEYS_PER_SLOT).bit_length() - 1)
    slots = (hashes >> 64 - bits).astype(np.int64)
    _, unique_idx, codes = np.unique(
        hash_rows(values), return_index=True, return_inverse=True
    )
    arrays = {
        "directory": _downcast(offsets(np.bincount(slots, minlength=1 << bits))),
        "keys": hashes if whole_keys else _key_suffixes(hashes, bits),
        "codes": _downcast(codes),
        "values": np.stack(
            [_downcast(column[unique_idx]) for column in values], axis=1
        ).ravel(),
    }
    batch = pa.record_batch({name: pa.array([array]) for name, array in arrays.items()})
    path = f"{folder}/{uuid.uuid4().hex}.arrow"
    filesystem, fs_path = _locate(path)
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return path


@dataclass(frozen=True)
class ShardedHashTable:
    """A lookup table with one file per shard (None if empty) and ``width`` values per row."""

    paths: Sequence[str | None]
    width: int

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value columns for the given hashes, with zeros for missing keys."""
        result = np.zeros((len(hashes), self.width), np.int64)
        shards = _downcast(hashes % len(self.paths))
        order = np.argsort(shards, kind="stable")
        for query_idx in np.split(order, run_offsets(shards[order])[:-1])[1:]:
            if path := self.paths[shards[query_idx[0]]]:
                directory, keys, codes, values = _memory_map_arrays(path)
                pos, hit = _binary_search(directory, keys, hashes[query_idx])
                result[query_idx[hit]] = values.reshape(-1, self.width).take(
                    codes[pos[hit]], axis=0
                )
        return result.T


def _binary_search(
    directory: np.ndarray, keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorised binary search and return each hash's position and whether it was found."""
    bits = len(directory).bit_length() - 1
    slots = (hashes >> 64 - bits).astype(np.int64)
    query_keys = hashes if keys.dtype == np.uint64 else _key_suffixes(hashes, bits)
    positions = directory[slots].astype(np.int64)
    ends = directory[slots + 1]
    for bit in reversed(range(int((ends - positions).max()).bit_length())):
        probes = positions + (1 << bit)
        positions += (
            (probes < ends) & (keys.take(probes, mode="clip") <= query_keys)
        ) << bit
    return positions, (positions < ends) & (
        keys.take(positions, mode="clip") == query_keys
    )


@lru_cache(maxsize=_MAPPED_FILES)
def _memory_map_arrays(path: str) -> list[np.ndarray]:
    """Memory-map a file's arrays, first caching the file on the executor if it is remote."""
    filesystem, fs_path = _locate(path)
    if not isinstance(filesystem, fs.LocalFileSystem):
        local_path = SparkFiles.get(os.path.basename(fs_path))
        if not os.path.exists(local_path):
            tmp_path = f"{local_path}.{uuid.uuid4().hex}"
            fs.copy_files(fs_path, tmp_path, source_filesystem=filesystem)
            os.replace(tmp_path, local_path)
        fs_path = local_path
    batch = pa.ipc.open_file(pa.memory_map(fs_path)).get_batch(0)
    return [column.values.to_numpy() for column in batch.columns]


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _key_suffixes(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> 32 - bits).astype(np.uint32)


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(column.max(initial=0)))


def _compress_column(column: np.ndarray) -> bytes:
    """Encode the item size, then compress by byte plane, since high bytes are mostly zero."""
    column = _downcast(column)
    planes = column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
    return bytes([column.itemsize]) + pa.compress(planes, _CODEC, asbytes=True)


def _decompress_column(data: bytes, rows: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[1:], rows * data[0], _CODEC), np.uint8)
    return np.frombuffer(planes.reshape(data[0], rows).T.tobytes(), f"u{data[0]}")
