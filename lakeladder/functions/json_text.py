"""Strict JSON parsing.

``from_json`` ignores trailing content after the first value and cannot distinguish malformed input
from an empty object. To check that a string holds exactly one value, it is wrapped in a two-element
array with an end marker. The marker parses as the second element only if the input is one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from lakeladder.functions.casts import array_sum
from lakeladder.functions.text import is_blank

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "lakeladder_end_of_text"

_NUMBER_PREFIX = "lakeladder_number_"
_REFORMATTABLE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE][-+\deE]++)\s*+[,}\]]"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.\deE]++)'


def is_json_object(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object. Null input returns false."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":true}}]'))
    elements = F.from_json(
        wrapped, f"array<struct<{_END_MARKER}:boolean>>", _STRICT_JSON_OPTIONS
    )
    expected_sql = (
        f"array(struct(boolean(null) AS {_END_MARKER}), struct(true AS {_END_MARKER}))"
    )
    return elements.eqNullSafe(F.expr(expected_sql))


def parse_json_object(text: Column | str, schema: StructType | MapType | str) -> Column:
    """Parse a JSON object, returning null for other input. A type mismatch nulls only that field.

    Numbers read as strings keep their formatting, whereas Spark would turn ``1.50`` into ``1.5``.
    Input is reparsed only if it contains such a number or the first parse cannot validate it.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    validated = F.when(
        is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )
    quoted_json = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_PREFIX}$2"'
    )
    parsed_pair = F.array(validated), F.array(
        F.from_json(quoted_json, schema, _STRICT_JSON_OPTIONS)
    )
    restored = F.zip_with(
        *parsed_pair,
        lambda parsed, quoted: _restore_number_literals(parsed, quoted, schema),
    )[0]
    default_result = F.coalesce(_parse_with_end_marker(text, schema), validated)
    return F.when(
        F.rlike(text, F.lit(_REFORMATTABLE_NUMBER_PATTERN)), restored
    ).otherwise(default_result)


def count_parse_failures(text: Column, parsed: Column, data_type: DataType) -> Column:
    """Count the values in a JSON string, including nested ones, that became null in ``parsed``."""
    match data_type:
        case StructType(fields=fields):
            non_string_fields = [
                field for field in fields if not isinstance(field.dataType, StringType)
            ]
            raw_values = F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
            failure_counts = (
                count_parse_failures(raw_values[f.name], parsed[f.name], f.dataType)
                for f in non_string_fields
            )
            nested_failures = sum(failure_counts, F.lit(0))
        case ArrayType(elementType=element_type):
            raw_values = F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
            nested_failures = array_sum(
                F.zip_with(
                    raw_values,
                    parsed,
                    lambda a, b: count_parse_failures(a, b, element_type),
                )
            )
        case MapType(valueType=element_type):
            raw_values = F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
            failure_counts = F.map_zip_with(
                raw_values,
                parsed,
                lambda _, a, b: count_parse_failures(a, b, element_type),
            )
            nested_failures = array_sum(F.map_values(failure_counts))
        case _:
            nested_failures = F.lit(0)
    return F.when(is_blank(text), 0).when(parsed.isNull(), 1).otherwise(nested_failures)


def parse_json_objects(text: Column, element_schema: StructType) -> Column:
    """Parse a JSON object or array of objects into an array, returning null for other input."""
    array_json = F.when(
        is_json_object(text), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    wrapped = F.concat(F.lit("["), array_json, F.lit(f',[{{"{_END_MARKER}":true}}]]'))
    arrays = F.from_json(
        wrapped, f"array<array<struct<{_END_MARKER}:boolean>>>", _STRICT_JSON_OPTIONS
    )
    marker_flags = F.transform(
        arrays,
        lambda items: F.when(
            F.forall(items, lambda item: item.isNotNull()),
            F.exists(items, lambda item: item[_END_MARKER].isNotNull()),
        ),
    )
    is_valid = marker_flags == F.array(F.lit(False), F.lit(True))
    return F.when(
        is_valid,
        F.from_json(array_json, ArrayType(element_schema), _STRICT_JSON_OPTIONS),
    )


def _parse_with_end_marker(text: Column | str, schema: StructType | MapType) -> Column:
    """Parse and validate an object in one pass, returning null if the end marker is not reached."""
    is_struct = isinstance(schema, StructType)
    schema_with_marker = (
        StructType([*schema, StructField(_END_MARKER, StringType())])
        if is_struct
        else schema
    )
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_MARKER}":""}}]'))

    def extract_if_valid(elements: Column) -> Column:
        parsed = F.get(elements, 0)
        marker = F.get(elements, 1)[_END_MARKER]
        is_valid = (
            (F.array_size(elements) == 2)
            & marker.isNotNull()
            & parsed[_END_MARKER].isNull()
        )
        return F.when(is_valid, parsed.dropFields(_END_MARKER) if is_struct else parsed)

    elements = F.from_json(wrapped, ArrayType(schema_with_marker), _STRICT_JSON_OPTIONS)
    return F.transform(F.array(elements), extract_if_valid)[0]


def _restore_number_literals(
    parsed: Column, quoted: Column, data_type: DataType
) -> Column:
    """Restore the original number formatting in the string values of ``parsed``.

    Strings are taken from ``quoted``, which is the same JSON parsed with every number quoted.
    """
    match data_type:
        case StringType():
            return F.regexp_replace(quoted, f'"?{_NUMBER_PREFIX}([^"]*+)"?', "$1")
        case StructType(fields=fields):
            restored = [
                _restore_number_literals(parsed[f.name], quoted[f.name], f.dataType)
                for f in fields
            ]
            return F.when(
                parsed.isNotNull(),
                F.struct(*map(Column.alias, restored, data_type.names)),
            )
        case ArrayType(elementType=element_type):
            return F.zip_with(
                parsed,
                quoted,
                lambda a, b: _restore_number_literals(a, b, element_type),
            )
        case MapType(valueType=value_type):
            return F.map_zip_with(
                parsed,
                quoted,
                lambda _, a, b: _restore_number_literals(a, b, value_type),
            )
    return parsed
