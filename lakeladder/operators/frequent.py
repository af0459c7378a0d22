"""Find a table's frequent values (heavy hitters) and salt their rows to reduce skew."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.draws import hashable_columns
from lakeladder.functions.names import named

_MERGE_TASKS = 256

# A smaller error would need a sketch larger than Spark's limit of one million items.
MIN_ERROR = 3.1e-6


def frequent_values(
    rows: DataFrame, value: Column, min_share: float, error: float
) -> DataFrame:
    """Find the non-null values whose estimated share is at least ``min_share``.

    Returns ``value``, ``estimate`` and ``total``; an estimate is off by at most ``error * total``.
    The rows are scanned once and not shuffled: each task builds a fixed-size frequent-items sketch,
    and the sketches are merged in two stages so that no task has to read all of them.
    """
    if not MIN_ERROR <= error < min_share:
        raise ValueError(
            f"The error must be below the share, and at least {MIN_ERROR}."
        )
    sketch_size = math.ceil(3 / error)
    top_k = min(math.ceil(1 / (min_share - error)), sketch_size)
    return (
        rows.select(value.alias("value"))
        .filter("value IS NOT NULL")
        .groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {sketch_size}) AS part"),
            F.expr("count(*) AS n"),
        )
        # Group by a constant so that empty input, which has no sketch to read, yields no rows.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(part, {sketch_size}) AS sketch"),
            F.expr("sum(n) AS total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
            "total",
        )
        .filter(F.col("estimate") >= F.col("total") * min_share)
    )


def salt_hash(rows: DataFrame) -> Column:
    """Return a hash for distributing a hot key's rows across tasks.

    Including the partition ID separates even exact duplicates. A random number or row counter would
    too, but a retried task could then assign different salts and lose or duplicate rows.
    """
    return F.xxhash64(F.spark_partition_id(), *map(named, hashable_columns(rows)))
