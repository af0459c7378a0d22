"""Deduplication, upserts and diffs of versioned records by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.casts import lenient_cast
from lakeladder.functions.names import resolve_name, named


def latest_per_key(
    rows: DataFrame, key: str, order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row per non-null key by ``order``, with any extra aggregates in ``totals``.

    Nulls sort lowest. The remaining columns break ties, so the result is independent of input
    order. Using an aggregate instead of a window allows partial aggregation before the shuffle.
    """
    remaining_cols = [
        name for name in rows.columns if name not in (key, *order, *totals)
    ]
    latest_row = F.max(F.struct(*map(named, [*order, *remaining_cols]))).alias(
        "_winner"
    )
    return (
        rows.filter(named(key).isNotNull())
        .groupBy(named(key))
        .agg(latest_row, *(aggregate.alias(name) for name, aggregate in totals.items()))
        .select(named(key), "_winner.*", *totals)
        .select(*map(named, dict.fromkeys([*rows.columns, *totals])))
    )


def upsert_newer(
    target_df: DataFrame, source_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Insert new keys and update those whose ``version_col`` is strictly greater in the source.

    Both sides must have one row per non-null key. The result has the columns of both, using the
    target's types, and updates preserve columns that are missing from the source. ``action``
    indicates whether a row was ``inserted``, ``updated`` or ``kept``.
    """
    old, new = F.col("old"), F.col("new")
    is_newer = F.struct(new[version_col].alias("v")) > F.struct(
        old[version_col].alias("v")
    )
    action = (
        F.when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("kept")
    )
    is_upserted = F.col("action") != "kept"
    merged_cols = {name: old[name] for name in target_df.columns}
    for field in source_df.schema:
        if name := resolve_name(field.name, target_df.columns):
            source_value = lenient_cast(
                new[field.name], field.dataType, target_df.schema[name].dataType
            )
            merged_cols[name] = F.when(is_upserted, source_value).otherwise(old[name])
        else:
            merged_cols[field.name] = F.when(is_upserted, new[field.name])
    joined_df = _full_join_versions(target_df, source_df, key).withColumn(
        "action", action
    )
    return joined_df.select(
        *(value.alias(name) for name, value in merged_cols.items()), "action"
    )


def diff_by_key(
    old_df: DataFrame, new_df: DataFrame, key: str, changed: str = "changed"
) -> DataFrame:
    """Return the keys whose rows differ, with both rows as the structs ``old`` and ``new``.

    Both sides must have one row per non-null key. ``difference`` is ``added``, ``removed`` or the
    label passed as ``changed``.
    """
    difference = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") != F.col("new"), changed)
    )
    joined_df = _full_join_versions(old_df, new_df, key).withColumn(
        "difference", difference
    )
    return joined_df.filter("difference IS NOT NULL")


def _full_join_versions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    return old_df.select(key, F.struct("*").alias("old")).join(
        new_df.select(key, F.struct("*").alias("new")), key, "full"
    )
