"""Skew-aware joins for conditions without a single join key. All broadcasts are size-checked."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence, Set
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeladder.functions.buckets import bucket_index
from lakeladder.functions.names import named
from lakeladder.functions.times import from_utc_ntz
from lakeladder.operators.conditions import JoinPredicate
from lakeladder.operators.joins import (
    skew_aware_join,
    distinct_condition_values,
    filter_by_matches,
)
from lakeladder.operators.salting import JoinSide, can_salt
from lakeladder.operators.sizes import estimate_row_bytes
from lakeladder.session import materialize

log = logging.getLogger(__name__)

MAX_FAN_OUT = 10_000
_MAX_FAN_OUT_BYTES = 8 * 1024**2
_RANGE_BUCKETS = 4096
# Number of leading bytes of a string that a double can represent exactly.
_ORDERING_BYTES = 6

# Join types that must determine whether each row on the given side has a match.
_KEEP_LEFT = ("left", "full", "semi", "anti")
_KEEP_RIGHT = ("right", "full")


def join_by_predicates(
    predicates: Sequence[JoinPredicate],
    left: JoinSide,
    right: JoinSide,
    condition: Column,
    how: str,
) -> DataFrame:
    """Join using predicates that together cover every match, or fall back to a block join.

    With multiple predicates, as in ``a = b OR c = d``, each runs as an inner join that excludes
    pairs matched by earlier ones. Unmatched rows are those absent from the combined result.
    Unmatched ranges are found the same way, since no single bucket sees all of a range's matches.
    """
    if not predicates or not all(
        _get_range_encoder(predicate, left, right)
        for predicate in predicates
        if predicate.is_range
    ):
        return block_join(left, right, condition, how)
    if len(predicates) == 1 and not _preserves_range_side(predicates[0], how):
        return _join_on_predicate(predicates[0], left, right, condition, how)

    left = left.reusable()
    sides = [
        distinct_condition_values(side) if how in ("semi", "anti") else side
        for side in (left, right)
    ]
    branch_dfs = []
    for predicate in predicates:
        branch_dfs.append(
            _join_on_predicate(predicate, *sides, condition & predicate.test, "inner")
        )
        condition &= ~predicate.test.eqNullSafe(True)
    joined_df = reduce(DataFrame.union, branch_dfs)
    if how == "inner":
        return joined_df
    if how in ("semi", "anti"):
        return filter_by_matches(left, joined_df, how)
    joined_df = matches_df = materialize(joined_df)
    for side in [left] * (how in _KEEP_LEFT) + [right] * (how in _KEEP_RIGHT):
        joined_df = joined_df.unionByName(
            filter_by_matches(side, matches_df, "anti"), allowMissingColumns=True
        )
    return joined_df


def broadcast_cross_join(
    left: JoinSide, right: JoinSide, max_listed: int = MAX_FAN_OUT
) -> DataFrame:
    """Cross join two sides, one of which is expected to be small.

    The small side is size-checked, collected into one array and exploded against each row of the
    other side to avoid a shuffle. Falls back to a block join if both sides are too large.
    """

    def can_broadcast(side: JoinSide) -> bool:
        limited_df = side.rows.limit(max_listed + 1)
        row_count, size_bytes = limited_df.agg(
            F.count("*"), F.sum(estimate_row_bytes(limited_df))
        ).first()
        return row_count <= max_listed and (size_bytes or 0) <= _MAX_FAN_OUT_BYTES

    large_side, small_side = left, right
    if not can_broadcast(right):
        large_side, small_side = right, left.reusable()
        if not can_broadcast(small_side):
            return block_join(small_side, right, F.lit(True), "inner")
    row_array = small_side.rows.agg(F.collect_list(F.struct("*"))).scalar()
    joined_df = large_side.rows.withColumn("_partners", row_array).select(
        "*", F.inline("_partners")
    )
    return joined_df.select(*map(named, left.rows.columns + right.rows.columns))


def block_join(
    left: JoinSide, right: JoinSide, condition: Column, how: str
) -> DataFrame:
    """Compare all row pairs, as a fallback for conditions with no usable equality or range.

    Spark would broadcast one side of an outer join regardless of its size. With a constant join
    key, only a small side is broadcast, and two large sides are split into blocks like any hot key.
    """
    log.warning(
        "A join with neither an equality nor a range has to try every pair of rows."
    )
    # Always 0, but unlike a literal it is not optimised away when used as a join key.
    constant_key = F.least(F.spark_partition_id(), F.lit(0))
    return skew_aware_join(
        _add_join_key(
            left, left.rows.withColumn("_left_key", constant_key), "_left_key"
        ),
        _add_join_key(
            right, right.rows.withColumn("_right_key", constant_key), "_right_key"
        ),
        condition & F.expr("_left_key = _right_key"),
        how,
    ).drop("_left_key", "_right_key")


def _join_on_predicate(
    predicate: JoinPredicate,
    left: JoinSide,
    right: JoinSide,
    condition: Column,
    how: str,
) -> DataFrame:
    """Join on one predicate, also bucketing keys that are hot on both sides by any extra range."""
    if predicate.is_range:
        return _binned_range_join(predicate, left, right, condition, how)
    left = replace(left, keys=predicate.left_keys)
    right = replace(right, keys=predicate.right_keys)
    range_predicate = predicate.narrowed
    if (
        range_predicate
        and _get_range_encoder(range_predicate, left, right)
        and not _preserves_range_side(range_predicate, how)
        and not right.is_small
    ):
        left = left.reusable()
        if can_salt(left, right) and (
            shared_hot_keys := left.hot_keys.keys() & right.hot_keys
        ):
            return _binned_range_join(
                range_predicate, left, right, condition, how, shared_hot_keys
            )
    return skew_aware_join(left, right, condition, how)


def _binned_range_join(
    predicate: JoinPredicate,
    left: JoinSide,
    right: JoinSide,
    condition: Column,
    how: str,
    key_hashes: Set[int] = frozenset(),
) -> DataFrame:
    """Join with a range bucket as an extra key, bucketing only the keys in ``key_hashes`` if given.

    Bucket boundaries are quantiles of the lower bounds. A point falls in one bucket, while a range
    is replicated to every bucket it overlaps, so ``how`` must not preserve unmatched ranges.
    """
    encode = _get_range_encoder(predicate, left, right)
    range_side, [lower_bound, *_] = right, predicate.right_keys
    if len(predicate.left_keys) > 1:
        range_side = left = left.reusable()
        lower_bound = predicate.left_keys[0]
    ranges_df = (range_side.only(key_hashes) if key_hashes else range_side).rows
    boundaries = _compute_bin_boundaries(
        ranges_df.select(encode(lower_bound).alias("start"))
    )

    def add_bucket_key(
        side: JoinSide, values: list[Column], bucket_column: str
    ) -> JoinSide:
        should_bucket = side.has_hash_in(key_hashes) if key_hashes else F.lit(True)
        buckets = (
            bucket_index(encode(value), boundaries, "double") for value in values
        )
        first, *last = (
            F.when(should_bucket, bucket).otherwise(0) for bucket in buckets
        )
        bucket = (
            F.explode(F.when(first <= last[0], F.sequence(first, *last)))
            if last
            else first
        )
        return _add_join_key(
            side, side.rows.withColumn(bucket_column, bucket), bucket_column
        )

    return skew_aware_join(
        add_bucket_key(left, predicate.left_keys, "_left_bucket"),
        add_bucket_key(right, predicate.right_keys, "_right_bucket"),
        condition & F.expr("_left_bucket = _right_bucket"),
        how,
    ).drop("_left_bucket", "_right_bucket")


def _preserves_range_side(predicate: JoinPredicate, how: str) -> bool:
    return predicate.is_range and how in (
        _KEEP_LEFT if len(predicate.left_keys) > 1 else _KEEP_RIGHT
    )


def _get_range_encoder(
    predicate: JoinPredicate, left: JoinSide, right: JoinSide
) -> Callable[[Column], Column] | None:
    """Return an order-preserving encoder from range keys to doubles; None for unsupported types."""
    key_fields = [
        *left.rows.select(predicate.left_keys).schema,
        *right.rows.select(predicate.right_keys).schema,
    ]
    key_types = [field.dataType for field in key_fields]
    type_names = {
        "number" if isinstance(dtype, NumericType) else dtype.simpleString()
        for dtype in key_types
    }
    if type_names in ({"number"}, {"timestamp"}):
        return lambda value: value.cast("double")
    if type_names <= {"date", "timestamp_ntz"}:
        return lambda value: from_utc_ntz(value).cast("double")
    if type_names == {"date", "timestamp"}:
        return lambda value: value.cast("timestamp").cast("double")
    return _encode_text_as_double if type_names == {"string"} else None


def _encode_text_as_double(text: Column) -> Column:
    hex_prefix = F.rpad(F.hex(text), 2 * _ORDERING_BYTES, "0")
    return F.conv(hex_prefix, 16, 10).cast("double")


def _compute_bin_boundaries(lower_bounds_df: DataFrame) -> list[float]:
    probabilities = ", ".join(
        f"{index / _RANGE_BUCKETS}D" for index in range(_RANGE_BUCKETS)
    )
    quantiles = lower_bounds_df.selectExpr(
        f"percentile_approx(start, array({probabilities}))"
    ).first()[0]
    return sorted({boundary for boundary in quantiles or [] if math.isfinite(boundary)})


def _add_join_key(side: JoinSide, rows: DataFrame, column: str) -> JoinSide:
    return replace(
        side, rows=rows, keys=[*side.keys, F.col(column)], tested=[*side.tested, column]
    )
