"""Audit duplicate keys and join fan-out from per-key counts, without running the join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.names import named
from lakeladder.functions.text import trim_to_null


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, tagging each row with its source's name in ``label_col``."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def find_duplicate_keys(
    df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return ``key_value``, ``row_count`` and ``version_count`` for each duplicated key.

    Versions are rows that differ in columns other than ``key`` and ``ignore``. A single version
    means the same record was sent more than once.
    """
    value_cols = [named(name) for name in df.columns if name not in (key, *ignore)]
    return (
        df.withColumn("key_value", trim_to_null(named(key).cast("string")))
        .filter("key_value IS NOT NULL")
        .groupBy("key_value", *value_cols)
        .agg(F.count("*").alias("_copies"))
        .groupBy("key_value")
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
    )


def match_histogram(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Count left rows by their number of matching right rows. Each input is one join key column.

    Returns ``match_count``, the ``source_rows`` with that many matches, and their ``output_rows``.
    """
    return (
        _count_rows_per_key(left_keys, right_keys)
        .filter("left_rows > 0")
        .groupBy("match_count")
        .agg(F.sum("left_rows").alias("source_rows"))
        .withColumn("output_rows", F.col("source_rows") * F.col("match_count"))
    )


def compute_join_size(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return one row with the row counts of both sides and of their inner join.

    Each input is one join key column. Multiplying per-key counts is exact; a size that overflows
    bigint is null. Sampling or sketching would be least reliable where it matters most, on the few
    skewed keys that make a join explode.
    """
    join_size_sql = "coalesce(sum(cast(left_rows AS decimal(19, 0)) * match_count), 0)"
    return _count_rows_per_key(left_keys, right_keys).selectExpr(
        "coalesce(sum(left_rows), 0) AS left_rows",
        "coalesce(sum(right_rows), 0) AS right_rows",
        f"try_cast({join_size_sql} AS bigint) AS estimated_rows",
    )


def summarize_id_ranges(df: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Return the row count and the minimum and maximum id per group, to check a load for gaps."""
    return df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.min(id_col).alias(f"first_{id_col}"),
        F.max(id_col).alias(f"last_{id_col}"),
    )


def _count_rows_per_key(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    return (
        union_with_label(
            {"left": left_keys.toDF("key"), "right": right_keys.toDF("key")}, "side"
        )
        .groupBy("key")
        .agg(
            F.expr("count_if(side = 'left') AS left_rows"),
            F.expr("count_if(side = 'right') AS right_rows"),
        )
        .withColumn("match_count", F.expr("if(key IS NULL, 0, right_rows)"))
    )
