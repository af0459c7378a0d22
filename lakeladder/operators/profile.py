"""Single-pass column profiling, to help write a table's rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeladder.functions.casts import is_missing
from lakeladder.functions.draws import hashable_columns
from lakeladder.functions.names import named
from lakeladder.functions.text import trim_to_null

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each scalar column."""

    def build_metrics(name: str) -> Column:
        hashed = F.when(named(name).isNotNull(), F.xxhash64(named(name)))
        sketch = F.hll_sketch_agg(hashed, _SKETCH_BITS)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(named(name).isNull()).alias("null_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return aggregate_to_rows(df, map(build_metrics, hashable_columns(df)))


def suggest_types(df: DataFrame, min_percent: int = 95) -> DataFrame:
    """For each string column, count the values matching each type and suggest a ``cast_type``.

    The suggestion is the narrowest type that fits at least ``min_percent`` of the non-blank values.
    """

    def build_metrics(name: str) -> Column:
        text = trim_to_null(named(name))
        as_int = F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast("int"))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(text).alias("value_count"),
            F.count(as_int).alias("int_count"),
            F.count_if(text.rlike(r"\A[+-]?\d++(\.\d+)?\z")).alias("double_count"),
            F.count_if(text.rlike(r"\A\d{4}-\d\d-\d\d")).alias("time_count"),
        )

    def meets_threshold(count_col: str) -> Column:
        return F.expr(
            f"value_count > 0 AND {count_col} * 100 >= value_count * {int(min_percent)}"
        )

    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return aggregate_to_rows(df, map(build_metrics, string_cols)).withColumn(
        "cast_type",
        F.when(meets_threshold("int_count"), "int")
        .when(meets_threshold("double_count"), "double")
        .when(meets_threshold("time_count"), "timestamp")
        .otherwise("string"),
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the rows, nulls and empty strings in each column."""

    def build_metrics(name: str, data_type: str) -> Column:
        is_empty = named(name) == "" if data_type == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(named(name).isNull()).alias("null_count"),
            F.count_if(is_empty).alias("empty_count"),
        )

    return aggregate_to_rows(df, [build_metrics(*column) for column in df.dtypes])


def detect_missing_value_drift(
    df: DataFrame, batch_col: str, min_shift: float = 0.05, min_z_score: float = 4
) -> DataFrame:
    """Return ``row_count``, ``missing_count`` and a ``drifted`` flag for each column and batch.

    A column drifts if its missing-value rate differs from the previous batch's by at least
    ``min_shift`` and by more than ``min_z_score`` standard errors, which avoids false positives on
    small batches. The window runs only over the aggregated counts, one row per batch.
    """
    metrics = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing(named(field.name), field.dataType)).alias(
                "missing_count"
            ),
        )
        for field in df.schema
        if field.name != batch_col
    ]
    counts_df = df.groupBy(batch_col).agg(F.array(*metrics).alias("gaps"))

    batch_window = Window.partitionBy("column_name").orderBy(batch_col)
    size = F.col("row_count")
    missing = F.col("missing_count")
    prev_size = F.lag(size).over(batch_window)
    prev_missing = F.lag(missing).over(batch_window)
    shift = F.abs(missing / size - prev_missing / prev_size)
    pooled_rate = (missing + prev_missing) / (size + prev_size)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / size + 1 / prev_size)
    )
    drifted = (shift >= min_shift) & (shift > min_z_score * standard_error)
    return counts_df.select(batch_col, F.inline("gaps")).withColumn(
        "drifted", F.coalesce(drifted, F.lit(False))
    )


def aggregate_to_rows(df: DataFrame, metrics: Iterable[Column]) -> DataFrame:
    """Compute several structs of aggregates in one scan and return one row per struct."""
    return df.agg(F.array(*metrics).alias("measures")).select(F.inline("measures"))
