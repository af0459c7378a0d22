"""Exact deduplication that avoids skew by keeping heavy hitters out of the shuffle.

A Misra-Gries summary of each task's digests finds candidate heavy hitters. An exact count verifies
them and picks the row to keep for each. The results are broadcast, so their duplicates are resolved
map-side. All other texts are too rare to overload a task, and are shuffled by digest.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeladder.llm.documents import (
    deduplicate_by_key,
    alias_passthrough_columns,
    restore_columns,
    text_or_empty,
)
from lakeladder.llm.tasks import Batches, map_batches
from lakeladder.session import materialize, shuffle_partitions

# Limits any text that is not a heavy hitter to a quarter of an average shuffle partition's rows.
_COUNTERS_PER_PARTITION = 8
_MIN_COUNTERS = 1024


def exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared after ASCII lower-casing, with null treated as empty. Each duplicate group
    keeps the row with the largest id; null ids rank lowest. Identical rows all count towards the
    group size, but only one is kept. ``counters`` sets the summary size and caps the number of
    broadcast rows; it does not affect the result.
    """
    row_key = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
    digests = materialize(
        alias_passthrough_columns(docs).select(
            _text_digest().alias("digest"), row_key.alias("claim")
        )
    )
    joined_df = digests.join(
        F.broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.filter("size IS NULL").withColumns(
        {
            "winner": F.max("claim").over(digest_window),
            "size": F.count("*").over(digest_window),
        }
    )
    return infrequent_df.unionByName(joined_df.filter("size IS NOT NULL")).selectExpr(
        "claim.doc_id",
        "winner.doc_id AS keep_id",
        "size AS group_size",
        "claim.row = winner.row AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows :func:`exact_duplicates` keeps, without shuffling heavy-hitter duplicates."""
    hashed_df = alias_passthrough_columns(docs).withColumns(
        {"digest": _text_digest(), "claim": F.struct("doc_id")}
    )
    heavy_hitters = find_heavy_hitters(
        materialize(hashed_df.select("digest", "claim")), counters
    )
    candidates = hashed_df.join(F.broadcast(heavy_hitters), "digest", "left").filter(
        "winner IS NULL OR winner = claim"
    )
    return restore_columns(
        deduplicate_by_key(candidates, "digest", F.desc("doc_id"), F.col("text")), docs
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each ``digest`` in over 2 / (counters + 1) of the rows, with ``size`` and ``winner``.

    ``winner`` is the digest's maximum ``claim``. The summaries undercount by at most
    1 / (counters + 1) of the rows in total, so a heavy hitter's estimate still exceeds that
    fraction. At most ``counters`` digests can exceed it.
    """
    if counters is None:
        target_counters = _COUNTERS_PER_PARTITION * shuffle_partitions(
            digests.sparkSession
        )
        counters = max(target_counters, _MIN_COUNTERS)
    if counters < 1:
        raise ValueError("A summary needs at least one counter.")
    error_bound = digests.count() / (counters + 1)
    summarise = partial(misra_gries, counters=counters)
    candidates = (
        map_batches(digests.select("digest"), summarise, "digest binary, count long")
        .groupBy("digest")
        .agg(F.sum("count").alias("at_least"))
        .filter(F.col("at_least") > error_bound)
    )
    return materialize(
        digests.join(F.broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.max("claim").alias("winner"), F.count("*").alias("size"))
        .filter(F.col("size") > 2 * error_bound)
    )


def _text_digest() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.unhex(F.sha2(lowercased, 256))


def misra_gries(batches: Batches, counters: int) -> Batches:
    """Merge each batch into a summary, decrementing all counts until at most ``counters`` remain."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        ones = np.ones(batch.num_rows, np.int64)
        combined = pa.concat_tables(
            [summary, pa.table([batch["digest"], ones], schema=summary.schema)]
        )
        aggregated = combined.group_by("digest", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = aggregated["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table(
            [aggregated["digest"], counts], schema=summary.schema
        ).filter(counts > 0)
    yield from summary.to_batches()
