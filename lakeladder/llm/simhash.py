"""SimHash fingerprinting and clustering by Hamming distance.

The 64 bits are split into ``radius + k`` blocks. Two fingerprints within the radius then agree on
at least ``k`` whole blocks, so they share a bucket in one of the tables keyed by ``k`` blocks
(Manku, Jain and Das Sarma, 2007). ``k`` grows with the number of fingerprints and does not affect
which ones are linked.

Small buckets are combined into shards, and skewed buckets are salted across several shards. Each
unit of work compares a bounded batch of probes (a ``party``) with the members of one shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.llm.arrays import sums
from lakeladder.operators.components import connected_components
from lakeladder.operators.joins import lookup_join
from lakeladder.session import materialize, shuffle_partitions

FINGERPRINT_BITS = 64
MAX_RADIUS = 15
LINKS_SCHEMA = "a long, b long"

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BYTE_CAPACITY = 255
_MAX_KEY_BITS = 40
_SHARDS_PER_PARTITION = 4


def bit_votes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the count of ones minus the count of zeros at each bit, for each list of hashes."""
    chunk_bounds = np.union1d(bounds, np.arange(0, len(hashes), _BYTE_CAPACITY))
    # Count eight bit positions per addition, using a separate byte for each counter.
    lanes = [
        sums(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, chunk_bounds, np.uint64)
        for bit in range(8)
    ]
    counts = np.stack([lane.view(np.uint8) for lane in lanes], axis=1).reshape(
        -1, FINGERPRINT_BITS
    )
    return (
        2 * sums(counts, np.searchsorted(chunk_bounds, bounds), np.int64)
        - np.diff(bounds)[:, None]
    )


def votes_to_fingerprints(votes: np.ndarray) -> np.ndarray:
    """Pack votes into signed 64-bit fingerprints, setting each bit that has a positive vote."""
    return np.packbits(votes > 0, bitorder="little").view(np.int64)


def table_masks(
    radius: int, num_fingerprints: int, bucket_size: int, woven: bool = False
) -> np.ndarray:
    """Return the key bitmasks for the fewest tables that achieve the target ``bucket_size``.

    If ``woven`` is set, blocks use interleaved bits, so they can subdivide a bucket that was keyed
    by contiguous blocks.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The bit distance must be between 0 and {MAX_RADIUS}.")
    key_bits = min(math.log2(max(num_fingerprints / bucket_size, 1)), _MAX_KEY_BITS)
    blocks_per_key = max(
        1, math.ceil(radius * key_bits / (FINGERPRINT_BITS - key_bits))
    )
    bits = 1 << np.arange(FINGERPRINT_BITS)
    num_blocks = radius + blocks_per_key
    blocks = (
        [bits[i::num_blocks] for i in range(num_blocks)]
        if woven
        else np.array_split(bits, num_blocks)
    )
    return np.array(
        [
            np.concatenate(key_blocks).sum()
            for key_blocks in combinations(blocks, blocks_per_key)
        ]
    )


def assign_buckets(
    nodes_df: DataFrame, masks: np.ndarray, num_nodes: int, shard_size: int
) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` and shard in every ``table`` by its ``fingerprint``."""
    entries_df = nodes_df.select(
        "node", "fingerprint", F.posexplode(F.lit(masks)).alias("table", "mask")
    )
    bucketed_df = entries_df.selectExpr(
        "*", "xxhash64(table, fingerprint & mask) AS bucket", "1 AS weight"
    )
    return assign_shards(bucketed_df.drop("mask"), num_nodes * len(masks), shard_size)


def assign_shards(
    entries_df: DataFrame, total_weight: int, shard_weight: int
) -> DataFrame:
    """Add ``shard`` and ``parts``, the number of shards a ``bucket`` needs for its ``weight``."""
    num_parts = F.ceil(F.sum("weight") / shard_weight).alias("parts")
    skewed_df = entries_df.groupBy("bucket").agg(num_parts).filter("parts > 1")
    num_shards = max(
        math.ceil(total_weight / shard_weight),
        _SHARDS_PER_PARTITION * shuffle_partitions(entries_df.sparkSession),
    )
    shard = F.when(F.isnull("parts"), F.pmod("bucket", F.lit(num_shards)))
    return (
        lookup_join(entries_df, materialize(skewed_df), "bucket")
        .withColumn("shard", shard.otherwise(_salted_shard_key(_node_salt("parts"))))
        .fillna({"parts": 1})
    )


def find_linked_components(
    members_df: DataFrame,
    find_links: Callable[[DataFrame, DataFrame], DataFrame],
    shard_weight: int,
) -> DataFrame:
    """Return each linked ``node`` in the sharded ``members_df`` with its component's ``group_id``.

    ``find_links(members, probes)`` compares each probe batch (``party``) with the members of its
    ``shard`` and returns enough links to connect all matches. A skewed bucket is usually dominated
    by one cluster of near duplicates, so each of its shards first probes only itself and one other
    shard. Only members outside the bucket's largest component then probe all of its shards. No
    connectivity is lost, because the skipped pairs are already known to be connected.
    """
    skewed_df = members_df.filter("parts > 1")
    local_probes_df = members_df.withColumn("party", F.col("shard"))
    if skewed_df.isEmpty():
        return connected_components(find_links(members_df, local_probes_df)).select(
            "node", "group_id"
        )

    salt = _node_salt("parts")
    parent_probes_df = local_probes_df.filter(salt > 0).withColumn(
        "shard", _salted_shard_key(F.floor(salt / 2))
    )
    groups_df = connected_components(
        find_links(members_df, local_probes_df.unionByName(parent_probes_df))
    )
    groups_df = materialize(groups_df.select("node", "group_id"))

    remaining_df = materialize(
        _exclude_largest_group(skewed_df, groups_df).select(members_df.columns)
    )
    if remaining_df.isEmpty():
        return groups_df
    links_df = find_links(
        skewed_df, replicate_probes(remaining_df, shard_weight)
    ).union(groups_df)
    return connected_components(links_df).select("node", "group_id")


def replicate_probes(probes_df: DataFrame, shard_weight: int) -> DataFrame:
    """Batch a skewed bucket's probes by ``party`` and replicate them to each of its shards."""
    batch_counts_df = probes_df.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / shard_weight).alias("parties")
    )
    return (
        lookup_join(probes_df, batch_counts_df, "bucket")
        .withColumn("part", F.expr("explode(sequence(0, parts - 1))"))
        .withColumns(
            {"party": _node_salt("parties"), "shard": _salted_shard_key(F.col("part"))}
        )
        .select(*probes_df.columns, "party")
    )


def spanning_links(nodes: np.ndarray, groups: np.ndarray) -> pa.Table:
    """Link each node to the first node of its group to avoid emitting a link for every pair."""
    is_non_root = nodes != nodes[groups]
    return pa.table({"a": nodes[is_non_root], "b": nodes[groups[is_non_root]]})


def _exclude_largest_group(members_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    grouped_df = members_df.join(groups_df, "node", "left")
    grouped_df = materialize(
        grouped_df.withColumn("group_id", F.coalesce("group_id", "node"))
    )
    largest_groups_df = (
        grouped_df.groupBy("bucket", "group_id")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "group_id")).group_id.alias("largest"))
    )
    return lookup_join(grouped_df, largest_groups_df, "bucket").filter(
        "group_id != largest"
    )


def _node_salt(num_salts_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_salts_col)


def _salted_shard_key(salt: Column) -> Column:
    return F.xxhash64("bucket", salt.cast("long"))
