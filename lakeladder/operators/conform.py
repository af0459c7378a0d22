"""Apply conform rules as a single projection per table, with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from lakeladder.errors import RuleError
from lakeladder.functions.casts import is_missing, lenient_cast, count_cast_failures
from lakeladder.functions.json_text import (
    is_json_object,
    count_parse_failures,
    parse_json_object,
)
from lakeladder.functions.names import resolve_name, named
from lakeladder.functions.times import EXTRACTED_AT_COLUMN, EXTRACTED_ON_COLUMN, utc_day
from lakeladder.operators.profile import aggregate_to_rows
from lakeladder.rules import ConformRule

REJECTED_COLUMNS = "rejected_columns"

_ALTERABLE_TYPES = (StringType, NumericType)


def conform(rows: DataFrame, rules: Sequence[ConformRule]) -> DataFrame:
    """Replace each rule's source column with its output; other columns pass through.

    Every rule reads the original column, so several rules can derive outputs from the same source.
    """
    source_fields = [_source_field(rows.schema, rule) for rule in rules]
    outputs: list[tuple[str, Column]] = []
    for field in rows.schema:
        field_rules = [
            rule for rule, source in zip(rules, source_fields) if source == field
        ]
        outputs += [
            (rule.output_column, _build_output_column(field, rule))
            for rule in field_rules
        ]
        if not field_rules:
            outputs.append((field.name, named(field.name)))

    names = [name.lower() for name, _ in outputs]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise RuleError(
            f"The rules for {rules[0].target} give the columns {duplicates} twice."
        )
    return rows.select([value.alias(name) for name, value in outputs])


def split_rejects(
    rows: DataFrame, rules: Sequence[ConformRule]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and rejected rows, where a rule would null a column.

    Both keep their original values; rejected rows list the offending columns in
    ``rejected_columns``. A value that is already missing is never rejected, and neither is an array
    or struct that loses only a nested field.
    """
    checks = []
    for rule in rules:
        field = _source_field(rows.schema, rule)
        checks.append(F.when(_is_nulled_by_rule(field, rule), field.name))
    failed_columns = F.array_distinct(F.array_compact(F.array(*checks)))
    is_valid = F.coalesce(*checks).isNull()
    return rows.filter(is_valid), rows.filter(~is_valid).withColumn(
        REJECTED_COLUMNS, failed_columns
    )


def explode_rejected_values(rejected_df: DataFrame, source_id_column: str) -> DataFrame:
    """Return one row per rejected value: ``column_name``, ``source_id`` and any ``raw_text``."""
    raw_text_exprs = [
        F.when(F.col("_column") == name, named(name))
        for name, data_type in rejected_df.dtypes
        if data_type == "string"
    ]
    return rejected_df.withColumn("_column", F.explode(REJECTED_COLUMNS)).select(
        F.col("_column").alias("column_name"),
        named(source_id_column).alias("source_id"),
        F.coalesce(*raw_text_exprs, F.lit(None).cast("string")).alias("raw_text"),
    )


def count_rule_effects(rows: DataFrame, rules: Sequence[ConformRule]) -> DataFrame:
    """Count the values each rule would null or alter, per ``column_name``, in a single pass.

    ``nulled_count`` counts lost values, including those nested in arrays, structs and JSON.
    ``altered_count`` counts scalar values that would be trimmed or lose decimal places.
    """

    def build_metrics(rule: ConformRule) -> Column:
        field = _source_field(rows.schema, rule)
        converted = _convert_column(field, rule)
        types = field.dataType, rows.select(converted).schema[0].dataType
        comparable = any(
            all(isinstance(dtype, cls) for dtype in types) for cls in _ALTERABLE_TYPES
        )
        is_altered = converted != named(field.name) if comparable else F.lit(False)
        return F.struct(
            F.lit(rule.output_column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(_count_lost_values(field, rule))).alias("nulled_count"),
            F.count_if(is_altered).alias("altered_count"),
        )

    return aggregate_to_rows(rows, map(build_metrics, rules))


def stamp(rows: DataFrame) -> DataFrame:
    """Set ``ExtractedAt`` to the query or micro-batch timestamp, overwriting any existing value."""
    return rows.withColumn(EXTRACTED_AT_COLUMN, F.current_timestamp())


def with_partition_column(rows: DataFrame, column: str) -> DataFrame:
    """Add the partition column unless it already exists.

    ``ExtractedOn`` is the UTC date of ``ExtractedAt`` and suits tables that are loaded many times a
    day. Any other column is set to the current timestamp.
    """
    if not column or resolve_name(column, rows.columns):
        return rows
    if column.lower() == EXTRACTED_ON_COLUMN.lower():
        return with_partition_column(rows, EXTRACTED_AT_COLUMN).withColumn(
            column, utc_day(EXTRACTED_AT_COLUMN)
        )
    return rows.withColumn(column, F.current_timestamp())


def _source_field(schema: StructType, rule: ConformRule) -> StructField:
    name = resolve_name(rule.source_column_name, schema.names)
    if name is None:
        raise RuleError(
            f"{rule.source} has no column {rule.source_column_name}; it has {schema.names}."
        )
    return schema[name]


def _build_output_column(field: StructField, rule: ConformRule) -> Column:
    value = _convert_column(field, rule)
    if rule.on_bad_value == "fail":
        error_prefix = F.lit(f"Bad value in {rule.source}.{field.name}: ")
        error_expr = F.raise_error(
            F.concat(error_prefix, named(field.name).cast("string"))
        )
        value = F.when(_count_lost_values(field, rule) > 0, error_expr).otherwise(value)
    return F.explode_outer(value) if rule.explodes else value


def _convert_column(field: StructField, rule: ConformRule) -> Column:
    value = named(field.name)
    target_type = _target_type(field, rule)
    if _parses_json_text(field, rule):
        return parse_json_object(value, target_type)
    value = lenient_cast(value, field.dataType, target_type, rule.match_by)
    return (
        F.trim(value)
        if rule.cast_type.lower() == "string" and not rule.struct_fields
        else value
    )


def _target_type(field: StructField, rule: ConformRule) -> DataType:
    source = field.dataType
    if rule.struct_fields:
        struct_type = _parse_type(f"struct<{rule.struct_fields}>")
        if (
            _parses_json_text(field, rule)
            or isinstance(source, StructType)
            and not rule.explodes
        ):
            return struct_type
        if isinstance(source, ArrayType) and isinstance(source.elementType, StructType):
            return ArrayType(struct_type)
        raise RuleError(
            f"{rule.source}.{field.name} is {source.simpleString()} and has no fields."
        )
    if rule.explodes:
        return source
    return (
        StringType()
        if rule.parses_json or not rule.cast_type
        else _parse_type(rule.cast_type)
    )


def _count_lost_values(field: StructField, rule: ConformRule) -> Column:
    value = named(field.name)
    target_type = _target_type(field, rule)
    if _parses_json_text(field, rule):
        return count_parse_failures(value, _convert_column(field, rule), target_type)
    return count_cast_failures(value, field.dataType, target_type, rule.match_by)


def _is_nulled_by_rule(field: StructField, rule: ConformRule) -> Column:
    is_present = ~is_missing(named(field.name), field.dataType)
    if _parses_json_text(field, rule):
        return is_present & ~is_json_object(named(field.name))
    return is_present & _convert_column(field, rule).isNull()


def _parses_json_text(field: StructField, rule: ConformRule) -> bool:
    return bool(
        rule.parses_json
        and rule.struct_fields
        and isinstance(field.dataType, StringType)
    )


@cache
def _parse_type(text: str) -> DataType:
    try:
        return DataType.fromDDL(text)
    except PySparkException as error:
        raise RuleError(f"{text!r} is not a Spark SQL type.") from error
