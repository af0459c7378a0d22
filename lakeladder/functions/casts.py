"""Casts that return null for invalid values instead of failing, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeladder.errors import RuleError
from lakeladder.functions.names import resolve_name
from lakeladder.functions.text import is_blank
from lakeladder.functions.times import from_utc_ntz, parse_iso_time, to_utc_ntz

# Validating the format first rejects strings such as "12d" or "0x1p3", which a cast accepts, and
# avoids the cost of an exception inside the cast for every malformed value.
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < float("inf")


def is_missing(value: Column, data_type: DataType) -> Column:
    """Check whether a value is null or, for string columns, blank."""
    return is_blank(value) if isinstance(data_type, StringType) else value.isNull()


def lenient_cast(
    value: Column, source: DataType, target: DataType, match_by: str = ""
) -> Column:
    """Cast a value from type ``source`` to ``target``, returning null if the cast fails.

    Numbers are truncated toward zero, and timestamps without a time zone are treated as UTC. In
    arrays and structs, only the failing element or field becomes null. Struct fields are matched
    by ``"name"`` or ``"position"``. The default is by name if the source has every target field,
    and by position otherwise.
    """
    if source.simpleString() == target.simpleString():
        return value
    if _can_use_native_cast(source, target, match_by):
        return value.try_cast(target)
    match source, target:
        case ArrayType(elementType=src), ArrayType(elementType=dst):
            return F.transform(
                value, lambda element: lenient_cast(element, src, dst, match_by)
            )
        case StructType(), StructType():
            fields = [
                lenient_cast(
                    value[src.name], src.dataType, dst.dataType, match_by
                ).alias(dst.name)
                for src, dst in _match_struct_fields(source, target, match_by)
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case StringType(), IntegralType():
            return F.when(value.rlike(_INTEGER_PATTERN), value.try_cast(target))
        case StringType(), FractionalType():
            return F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast(target))
        case StringType(), TimestampType():
            return parse_iso_time(value)
        case StringType(), DateType() | TimestampNTZType():
            return to_utc_ntz(parse_iso_time(value)).cast(target)
        case DateType() | TimestampNTZType(), TimestampType():
            return from_utc_ntz(value)
        case TimestampType(), DateType() | TimestampNTZType() | StringType():
            return to_utc_ntz(value).cast(target)
    return value.try_cast(target)


def count_cast_failures(
    value: Column, source: DataType, target: DataType, match_by: str = ""
) -> Column:
    """Count the non-missing values, including nested ones, that :func:`lenient_cast` nulls out."""
    if source.simpleString() == target.simpleString():
        return F.lit(0)
    match source, target:
        case ArrayType(elementType=src), ArrayType(elementType=dst):
            return array_sum(
                F.transform(
                    value,
                    lambda element: count_cast_failures(element, src, dst, match_by),
                )
            )
        case MapType(valueType=src), MapType():
            source_values = F.map_values(value)
            cast_values = F.map_values(value.try_cast(target))
            failed = F.zip_with(
                source_values,
                cast_values,
                lambda a, b: ~is_missing(a, src) & b.isNull(),
            )
            return array_sum(failed.cast("array<int>"))
        case StructType(), StructType():
            failure_counts = (
                count_cast_failures(
                    value[src.name], src.dataType, dst.dataType, match_by
                )
                for src, dst in _match_struct_fields(source, target, match_by)
            )
            return sum(failure_counts, F.lit(0))
    return (
        ~is_missing(value, source) & lenient_cast(value, source, target).isNull()
    ).cast("int")


def array_sum(values: Column) -> Column:
    """Sum an integer array, returning zero for null."""
    return F.zeroifnull(F.aggregate(values, F.lit(0), lambda acc, x: acc + x))


def _can_use_native_cast(source: DataType, target: DataType, match_by: str) -> bool:
    """Check whether Spark's native cast, which supports codegen, matches the lenient cast."""
    match source, target:
        case ArrayType(elementType=src), ArrayType(elementType=dst):
            return _can_use_native_cast(src, dst, match_by)
        case StructType(), StructType():
            field_pairs = _match_struct_fields(source, target, match_by)
            return [src for src, _ in field_pairs] == source.fields and all(
                _can_use_native_cast(src.dataType, dst.dataType, match_by)
                for src, dst in field_pairs
            )
        case NumericType(), NumericType() | StringType():
            return True
    return source == target


def _match_struct_fields(
    source: StructType, target: StructType, match_by: str
) -> list[tuple[StructField, StructField]]:
    """Return a (source field, target field) pair for each target field."""
    resolved_names = [resolve_name(name, source.names) for name in target.names]
    if match_by != "position" and None not in resolved_names:
        return [
            (source[name], field) for name, field in zip(resolved_names, target.fields)
        ]
    if match_by == "name":
        raise RuleError(
            f"Cannot match the fields {target.names} to {source.names} by name."
        )
    if len(source) != len(target):
        raise RuleError(
            f"Cannot match {len(target)} fields {target.names} "
            f"to {len(source)} fields {source.names} by position."
        )
    return list(zip(source.fields, target.fields))
