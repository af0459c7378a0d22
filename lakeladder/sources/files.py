"""Readers for folders of JSON, CSV and Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeladder.functions.casts import lenient_cast
from lakeladder.functions.json_text import (
    is_json_object,
    parse_json_object,
    parse_json_objects,
)
from lakeladder.functions.names import resolve_name, named
from lakeladder.functions.text import is_non_blank


def read_files(
    spark: SparkSession, path: str, file_format: str, **options: str
) -> DataFrame:
    """Read files using Spark's default schema inference."""
    return spark.read.format(file_format).options(**options).load(path)


def read_plain_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read headerless, comma-separated files into string columns ``_c0``, ``_c1`` and so on."""
    try:
        df = read_files(spark, folder, "csv")
        if df.columns:
            return df
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return spark.read.schema("_c0 string").csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, pattern: str, schema: str, separator: str = ";"
) -> DataFrame:
    """Read delimited files that match a glob pattern, each with a header, using the given schema.

    Fields map to columns by position. Missing or unparseable fields become null; the row is kept.
    """
    target_schema = StructType.fromDDL(schema)
    string_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )
    df = spark.read.csv(
        folder, string_schema, sep=separator, header=True, pathGlobFilter=pattern
    )
    return df.select(
        [
            lenient_cast(named(field.name), StringType(), field.dataType).alias(
                field.name
            )
            for field in target_schema
        ]
    )


def read_json_lines(
    spark: SparkSession, folder: str, expected: Sequence[str] = ()
) -> DataFrame:
    """Read JSON Lines files, preserving malformed lines and unexpected fields.

    Every top-level field found in the files becomes a string column. The ``expected`` columns come
    first and exist even if no line has them. A line that is not a JSON object is kept verbatim in
    ``corrupt_record``.
    """
    line = F.col("value")
    lines = spark.read.text(folder).filter(is_non_blank(line))
    extra_keys = F.array_except(F.json_object_keys(line), F.lit(list(expected)))
    valid_extra_keys = F.when(
        (F.size("keys") > 0) & is_json_object(line), F.col("keys")
    )
    extra_keys_df = lines.withColumn("keys", extra_keys).select(
        F.explode(valid_extra_keys)
    )
    keys = [*expected, *sorted(key for (key,) in extra_keys_df.distinct().collect())]

    fields = F.col("fields")
    names = _deduplicate_column_names(keys, taken=["corrupt_record"])
    return lines.withColumn(
        "fields", parse_json_object(line, "map<string,string>")
    ).select(
        *(fields[key].alias(name) for key, name in zip(keys, names)),
        F.when(fields.isNull(), line).alias("corrupt_record"),
    )


def read_json_arrays(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read multiline files that each contain a JSON array of objects, one row per object.

    Rows include their ``file_name``. A file that cannot be parsed yields a single row with
    ``corrupt`` set, so a truncated file is never mistaken for a complete one.
    """
    element_schema = StructType.fromDDL(schema)
    text = F.col("content").cast("string")
    items = F.col("items")
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .filter(is_non_blank(text))
        .select(
            _file_name().alias("file_name"),
            parse_json_objects(text, element_schema).alias("items"),
        )
        .select(
            "file_name",
            F.inline(F.coalesce(items, F.array(F.lit(None).cast(element_schema)))),
            items.isNull().alias("corrupt"),
        )
    )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file_name() -> Column:
    return percent_decode(F.col("_metadata.file_name"))


def _deduplicate_column_names(keys: Iterable[str], taken: Sequence[str]) -> list[str]:
    """Return unique column names for JSON keys, which may be empty or differ only by case."""
    names: list[str] = []
    for key in keys:
        name, suffix = key, 1
        while not name or resolve_name(name, [*taken, *names]):
            suffix += 1
            name = f"{key}_{suffix}"
        names.append(name)
    return names
