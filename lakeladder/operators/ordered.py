"""Skew-resistant running aggregates and as-of lookups over each key's ordered rows.

A window partitioned only by key would send a hot key to a single task. Instead, a hot key's rows
are range-partitioned into blocks of roughly equal size. Windows run within each block, and each
block carries one aggregate over to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeladder.functions.buckets import bucket_index
from lakeladder.operators.frequent import salt_hash
from lakeladder.operators.sizes import skew_sample
from lakeladder.session import materialize, shuffle_partitions

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 16
_MAX_TIME = 2**63 - 1

# SQL that combines the aggregate within a block with the carryover from earlier blocks.
_COMBINE_EXPRESSIONS = {
    F.max: "greatest(_within, _handed)",
    F.sum: "coalesce(_within + _handed, _within, _handed)",
}


def with_running_aggregate(
    df: DataFrame,
    key: Column,
    order: Sequence[Column],
    value: Column,
    name: str,
    *,
    total: Callable[[str], Column] = F.max,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``name`` with the running ``total`` (``max`` or ``sum``) of ``value`` per key.

    ``order`` lists integer columns that must uniquely order a key's rows with non-null values. On
    ties, rows with a null value sort last. ``inclusive`` includes the current row's value.
    """
    sort_cols = {
        f"_step{index}": column.cast("bigint") for index, column in enumerate(order)
    }
    keyed_df = df.withColumns(
        {"_key": key, "_hash": F.xxhash64(key), "_value": value, **sort_cols}
    )
    null_salt = F.when(
        F.isnull("_value"), F.shiftrightunsigned(salt_hash(df), 1).bitwiseOR(1)
    )
    positioned_df = keyed_df.withColumn(
        "_place", F.array("_hash", *sort_cols, F.coalesce(null_salt, F.lit(0)))
    )
    non_null_df = keyed_df.filter("_value IS NOT NULL")
    non_null_df = non_null_df.withColumn(
        "_place", F.array("_hash", *sort_cols, F.lit(0))
    )

    boundaries = _sample_block_boundaries(positioned_df.select("_hash", "_place"))
    boundary_hashes = [boundary[0] for boundary in boundaries]
    spans_blocks = F.expr(
        f"_hash IN ({', '.join(map(str, set(boundary_hashes))) or 'null'})"
    )
    block_id = F.when(
        spans_blocks, bucket_index(F.col("_place"), boundaries, "array<bigint>")
    ).otherwise(0)
    non_null_df = non_null_df.filter(spans_blocks).withColumn("_block", block_id)
    carryover_df = _compute_block_carryover(non_null_df, boundary_hashes, total)

    running_window = (
        Window.partitionBy("_key", "_block")
        .orderBy(*sort_cols, F.isnull("_value"))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        positioned_df.withColumn("_block", block_id)
        .withColumn("_within", total("_value").over(running_window))
        # There is one carryover row per boundary, so this broadcast does not grow with the data.
        .join(
            F.broadcast(carryover_df),
            F.expr("_key <=> _to_key AND _block = _to_block"),
            "left",
        )
        .select(*df.columns, F.expr(_COMBINE_EXPRESSIONS[total]).alias(name))
    )


def last_known(
    df: DataFrame, key: Column, order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the key's last non-null ``value`` at or before each row."""
    sort_cols = [column.alias(f"step{index}") for index, column in enumerate(order)]
    sortable_value = F.when(
        value.isNotNull(), F.struct(*sort_cols, value.alias("value"))
    )
    return with_running_aggregate(df, key, order, sortable_value, name).withColumn(
        name, F.col(name)["value"]
    )


def as_of_join(
    facts_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    time_col: str,
    changed_at_col: str,
    *tiebreakers: str,
) -> DataFrame:
    """Add ``change``: the latest row of ``changes_df`` for the fact's key, at or before its time.

    Among changes with the same timestamp, the greatest by ``tiebreakers`` is used. Both inputs are
    unioned and sorted once, which avoids joining each fact to every change for its key.
    """
    deduplicated_df = (
        changes_df.dropna(subset=[key, changed_at_col])
        .groupBy(key, F.unix_micros(changed_at_col).alias("_at"))
        .agg(
            F.max(F.struct(*tiebreakers, F.struct("*").alias("_row")))["_row"].alias(
                "_change"
            )
        )
    )
    timeline_df = facts_df.withColumn("_at", F.unix_micros(time_col)).unionByName(
        materialize(deduplicated_df), allowMissingColumns=True
    )
    filled_df = last_known(
        timeline_df, F.col(key), [F.col("_at")], F.col("_change"), "change"
    )
    return filled_df.filter("_change IS NULL").select(*facts_df.columns, "change")


def with_next_time(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, name: str
) -> DataFrame:
    """Add column ``name`` with the timestamp of the key's next row, or null for its last row.

    Rows are ordered by ``time_col``, then ``tiebreaker``.
    """
    reverse_order = [F.bitwise_not(F.unix_micros(time_col)), F.bitwise_not(tiebreaker)]
    next_time_df = with_running_aggregate(
        df, F.col(key), reverse_order, reverse_order[0], name, inclusive=False
    )
    return next_time_df.withColumn(name, F.timestamp_micros(F.bitwise_not(name)))


def count_events_in_periods(
    periods_df: DataFrame,
    start_col: str,
    end_col: str,
    events_df: DataFrame,
    keys: Mapping[str, Column],
) -> DataFrame:
    """Add one column per entry in ``keys``, counting that key's events within each period.

    Periods must be distinct, and ``events_df`` has a key and a timestamp column. The start is
    inclusive, the end is exclusive, and a null end means open-ended. Each count is the difference
    of two running counts, so periods are never joined to events, however much they overlap.
    """
    event_counts_df = (
        events_df.toDF("_of", "_time")
        .dropna()
        .groupBy("_of", F.unix_micros("_time").alias("_at"))
        .agg(F.count("*").alias("_events"))
    )
    bounds_by_sign = {
        -1: F.unix_micros(start_col),
        1: F.coalesce(F.unix_micros(end_col), F.lit(_MAX_TIME)),
    }
    probes = [
        F.struct(F.lit(name), F.lit(sign), key, bound - 1).cast(
            f"struct<_name string, _sign int, _of {events_df.dtypes[0][1]}, _at bigint>"
        )
        for name, key in keys.items()
        for sign, bound in bounds_by_sign.items()
    ]
    probes_df = periods_df.select("*", F.inline(F.array(*probes)))
    timeline_df = materialize(
        probes_df.unionByName(event_counts_df, allowMissingColumns=True)
    )
    cumulative_df = with_running_aggregate(
        timeline_df, F.col("_of"), [F.col("_at")], F.col("_events"), "_sum", total=F.sum
    )
    signed_count = F.col("_sign") * F.zeroifnull("_sum")
    counts = [
        F.sum(F.when(F.col("_name") == name, signed_count)).alias(name) for name in keys
    ]
    return (
        cumulative_df.filter("_events IS NULL").groupBy(periods_df.columns).agg(*counts)
    )


def _sample_block_boundaries(positions_df: DataFrame) -> list[list[int | None]]:
    """Sample block boundaries within hot keys, scanning a large table only once.

    Boundaries affect partitioning, never the result. There are at most a few per shuffle partition.
    """
    sample_size = (
        _SAMPLES_PER_BLOCK
        * _BLOCKS_PER_PARTITION
        * shuffle_partitions(positions_df.sparkSession)
    )
    if (skew_sample_df := skew_sample(positions_df)) is not positions_df:
        positions_df = materialize(skew_sample_df)
    sampled_df = positions_df.sample(
        sample_size / max(positions_df.count(), sample_size), seed=0
    )
    rank = F.row_number().over(Window.partitionBy("_hash").orderBy("_place"))
    boundaries_df = sampled_df.withColumn("_rank", rank).filter(
        F.col("_rank") % _SAMPLES_PER_BLOCK == 0
    )
    boundaries = [row["_place"] for row in boundaries_df.collect()]
    return sorted(
        boundaries, key=lambda boundary: [(x is not None, x) for x in boundary]
    )


def _compute_block_carryover(
    non_null_df: DataFrame, boundary_hashes: list[int], total: Callable[[str], Column]
) -> DataFrame:
    """For each subsequent block of a key, aggregate the key's values in all preceding blocks."""
    block_window = Window.partitionBy("_key", "_hash").orderBy("_block")
    last_block_of_key = bucket_index(F.col("_hash"), boundary_hashes, "bigint")
    return (
        non_null_df.groupBy("_key", "_hash", "_block")
        .agg(total("_value").alias("_value"))
        .select(
            F.col("_key").alias("_to_key"),
            total("_value").over(block_window).alias("_handed"),
            (F.col("_block") + 1).alias("_first"),
            F.coalesce(F.lead("_block").over(block_window), last_block_of_key).alias(
                "_last"
            ),
        )
        .filter("_first <= _last")
        .selectExpr(
            "_to_key", "_handed", "explode(sequence(_first, _last)) AS _to_block"
        )
    )
