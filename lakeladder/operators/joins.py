"""Equi-joins that handle key skew on either side.

Adaptive query execution only splits hot keys in some plans: not in a full join, not on the right of
a left, semi or anti join, and not when the other side has just been grouped by the same key. These
joins broadcast a side if it is small enough; otherwise they detect and salt hot keys.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.names import named
from lakeladder.operators.salting import JoinSide, can_salt, salted_join
from lakeladder.operators.sizes import with_size_estimate

_LOOKUP_KEY = "_lookup_key"


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    key: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``facts_df`` to ``lookup_df``, which must be unique on the ``on`` column.

    ``key`` is the fact-side join key and defaults to the ``on`` column. When chaining lookups, pass
    the original facts as ``keys_from`` so that counting keys does not recompute earlier joins.
    """
    fact_side = JoinSide(
        facts_df, [named(on) if key is None else key], counted=keys_from
    )
    return _join_many_to_one(fact_side, _build_lookup_side(lookup_df, on), "left")


def lookup_join_where(
    facts_df: DataFrame,
    needs_lookup: Column,
    lookup_df: DataFrame,
    on: str,
    key: Column,
) -> DataFrame:
    """Like :func:`lookup_join`, but only for rows where ``needs_lookup`` is true.

    Other rows get nulls in the lookup columns and are not shuffled.
    """
    lookup_side = _build_lookup_side(lookup_df, on)
    if lookup_side.is_small:
        return _join_many_to_one(
            JoinSide(facts_df, [F.when(needs_lookup, key)]), lookup_side, "left"
        )
    skipped_df = facts_df.filter(~needs_lookup.eqNullSafe(True))
    joined_df = _join_many_to_one(
        JoinSide(facts_df.filter(needs_lookup), [key]), lookup_side, "left"
    )
    return joined_df.unionByName(skipped_df, allowMissingColumns=True)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: str, how: str = "semi"
) -> DataFrame:
    """Return rows whose ``on`` value is in ``keys_df`` (``semi``) or absent from it (``anti``)."""
    lookup_side = _build_lookup_side(keys_df.select(named(on)).distinct(), on)
    return _join_many_to_one(JoinSide(rows, [named(on)]), lookup_side, how)


def skew_aware_join(
    left: JoinSide, right: JoinSide, condition: Column, how: str
) -> DataFrame:
    """Return the same rows as Spark's inner, left, right, full, semi or anti join, without skew."""
    if left.costly and (how in ("right", "full") or not right.is_small):
        left = left.reusable()
    if how == "inner":
        return _inner_join(left, right, condition)
    if how in ("semi", "anti"):
        return _existence_join(left, right, condition, how)
    if how == "right":
        output_columns = map(named, left.rows.columns + right.rows.columns)
        return _outer_join(right, left, condition, "left").select(*output_columns)
    if how in ("left", "full"):
        return _outer_join(left, right, condition, how)
    raise ValueError(f"Unknown join type {how!r}.")


def filter_by_matches(side: JoinSide, matches_df: DataFrame, how: str) -> DataFrame:
    """Return the side's rows that appear in an inner join result, or the rest for ``anti``."""
    matched_values_df = matches_df.select(side.tested_values.alias("tested")).distinct()
    return _join_many_to_one(
        JoinSide(side.rows, [side.tested_values]),
        _build_lookup_side(matched_values_df, "tested"),
        how,
    )


def distinct_condition_values(side: JoinSide) -> JoinSide:
    """Select the columns referenced by the join condition and deduplicate the rows."""
    rows = side.rows.select(*map(named, side.tested))
    if side.is_comparable:
        return replace(side, rows=with_size_estimate(rows.distinct()))
    rows = rows.withColumn("_tested", side.tested_values).dropDuplicates(["_tested"])
    return replace(side, rows=with_size_estimate(rows.drop("_tested")))


def _inner_join(left: JoinSide, right: JoinSide, condition: Column) -> DataFrame:
    if right.is_small:
        return left.rows.join(F.broadcast(right.rows), condition)
    if left.is_small:
        return F.broadcast(left.rows).join(right.rows, condition)
    return salted_join(left, right, condition, "inner")


def _outer_join(
    left: JoinSide, right: JoinSide, condition: Column, how: str
) -> DataFrame:
    """Run a left or full join, using anti joins to add unmatched rows that the main join omits."""
    anti_join_sides = (
        [(left, right), (right, left)] if how == "full" else [(left, right)]
    )
    if right.is_small:
        joined_df = left.rows.join(F.broadcast(right.rows), condition, "left")
        anti_join_sides = anti_join_sides[1:]
    elif left.is_small:
        join_type = "right" if how == "full" else "inner"
        joined_df = F.broadcast(left.rows).join(right.rows, condition, join_type)
        anti_join_sides = anti_join_sides[:1]
    else:
        joined_df = salted_join(left, right, condition, how)
        anti_join_sides = [
            (preserved.only(other.hot_keys), other.only(other.hot_keys))
            for preserved, other in anti_join_sides
            if can_salt(left, right) and other.hot_keys
        ]
    for preserved, other in anti_join_sides:
        unmatched_df = _existence_join(preserved, other, condition, "anti")
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df


def _existence_join(
    left: JoinSide, right: JoinSide, condition: Column, how: str
) -> DataFrame:
    right = distinct_condition_values(right)
    if right.is_small:
        return left.rows.join(F.broadcast(right.rows), condition, how)
    if not right.hot_keys:
        return salted_join(left, right, condition, how)
    # A key is still hot after deduplication. Find matches with an inner join, which can salt it.
    return filter_by_matches(
        left, _inner_join(distinct_condition_values(left), right, condition), how
    )


def _build_lookup_side(rows: DataFrame, on: str) -> JoinSide:
    lookup_df = with_size_estimate(rows).withColumnRenamed(on, _LOOKUP_KEY)
    return JoinSide(lookup_df, [F.col(_LOOKUP_KEY)], unique=True)


def _join_many_to_one(left: JoinSide, lookup: JoinSide, how: str) -> DataFrame:
    """Join on a single key to a lookup side with one row per key, then drop the lookup key."""
    condition = left.keys[0] == lookup.keys[0]
    if lookup.is_small:
        return left.rows.join(F.broadcast(lookup.rows), condition, how).drop(
            _LOOKUP_KEY
        )
    return salted_join(left, lookup, condition, how).drop(_LOOKUP_KEY)
