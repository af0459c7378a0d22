"""Discovery of candidate join keys: columns in different tables with overlapping values.

No tables are joined. Each value is mapped to the set of columns that contain it, and identical
sets are counted; only those few sets are exploded into column pairs (Kruse, Papenbrock and
Naumann, "Scaling out the discovery of inclusion dependencies", 2015).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from lakeladder.functions.names import named, sql_text
from lakeladder.functions.text import trim_to_null
from lakeladder.operators.audit import union_with_label


def find_overlapping_columns(
    tables: Mapping[str, DataFrame], min_percent: int = 30
) -> DataFrame:
    """Return column pairs that share at least ``min_percent`` of the smaller one's distinct values.

    String and integer columns, including those nested in structs and arrays, are compared as
    trimmed strings, ignoring blanks. The result has ``left_column`` and ``right_column`` paths,
    such as ``orders.books[].id``, and the distinct counts ``left_values``, ``right_values`` and
    ``shared_values``.
    """
    pairs_df = (
        _count_values_per_column_set(tables)
        .withColumn("left", F.explode("columns"))
        .withColumn("right", F.explode("columns"))
        .groupBy("left", "right")
        .agg(F.sum("count").alias("shared_values"))
    )
    # A column's largest overlap is with itself, which equals its distinct count.
    distinct_counts = {
        f"{side}_values": F.max("shared_values").over(Window.partitionBy(side))
        for side in ("left", "right")
    }
    return (
        pairs_df.withColumns(distinct_counts)
        .filter("left[0] < right[0]")
        .filter(F.col("shared_values") * 100 >= F.least(*distinct_counts) * min_percent)
        .select(
            F.array_join("left", ".").alias("left_column"),
            F.array_join("right", ".").alias("right_column"),
            *distinct_counts,
            "shared_values",
        )
    )


def _count_values_per_column_set(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each set of ``columns`` with the ``count`` of values found in exactly those columns.

    When grouping by value, sets are encoded as 64-bit masks that are merged before the shuffle.
    """
    column_ids, values_by_table = [], {}
    for table, df in tables.items():
        columns = {
            path: values
            for field in df.schema
            for path, values in _iter_leaf_fields(
                field.name, F.array(named(field.name)), field.dataType
            )
        }
        arrays_df = df.select(
            F.posexplode(F.array(*columns.values())).alias("place", "values")
        )
        values_df = arrays_df.select("place", F.explode("values").alias("value"))
        values_df = values_df.withColumn("value", trim_to_null("value"))
        values_by_table[table] = values_df.withColumn(
            "place", F.col("place") + len(column_ids)
        )
        column_ids += [
            f"array({sql_text(table)}, {sql_text(column)})" for column in columns
        ]

    masks = {
        f"mask{n}": f"bit_or(if(place div 64 = {n}, shiftleft(1L, place % 64), 0))"
        for n in range(len(column_ids) // 64 + 1)
    }
    decode_masks_sql = ", ".join(
        f"if(getbit(mask{n // 64}, {n % 64}) = 1, {column_id}, null)"
        for n, column_id in enumerate(column_ids)
    )
    return (
        union_with_label(values_by_table, "table")
        .dropna(subset="value")
        .groupBy("value")
        .agg(
            *(
                F.expr(mask_sql).alias(mask_name)
                for mask_name, mask_sql in masks.items()
            )
        )
        .groupBy(*masks)
        .count()
        .selectExpr(f"array_compact(array({decode_masks_sql})) AS columns", "count")
    )


def _iter_leaf_fields(
    path: str, values: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    """Recursively yield the path and per-row array of values of each string or integer field."""
    match data_type:
        case StringType() | IntegralType():
            yield path, values.cast("array<string>")
        case StructType(fields=fields):
            for field in fields:
                yield from _iter_leaf_fields(
                    f"{path}.{field.name}", values[field.name], field.dataType
                )
        case ArrayType(elementType=element_type):
            yield from _iter_leaf_fields(
                f"{path}[]", F.flatten(F.array_compact(values)), element_type
            )
