"""List every field path and type that occurs in JSON lines.

Values are first stripped from each line in the JVM, leaving few distinct shapes regardless of the
number of lines. Only those shapes are traversed in Python, where the nesting depth does not need to
be known in advance.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.json_text import is_json_object

_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")'
)
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}")*+)[-\d][-+.\deE]*+'
)


def json_fields(
    lines_df: DataFrame, json_column: str, arrival_column: str
) -> DataFrame:
    """Return one row per ``path`` and ``json_type`` found in the lines that are JSON objects.

    Paths are dot-separated, with ``[]`` marking array elements. ``value_count`` is the number of
    values, and ``first_seen`` is the minimum ``arrival_column`` of the lines that contain one.
    """
    without_strings = F.regexp_replace(json_column, _KEY_OR_STRING_PATTERN, "$1$2$3")
    shape = F.regexp_replace(without_strings, _NEXT_NUMBER_PATTERN, "$1 0")
    count_fields_udf = F.udf(
        _make_shape_walker(),
        "array<struct<path:string, json_type:string, times:long>>",
        useArrow=True,
    )
    return (
        lines_df.filter(is_json_object(json_column))
        .groupBy(shape.alias("shape"))
        .agg(F.count("*").alias("lines"), F.min(arrival_column).alias("first_seen"))
        .select("lines", "first_seen", F.inline(count_fields_udf("shape")))
        .groupBy("path", "json_type")
        .agg(
            F.expr("sum(lines * times) AS value_count"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def _make_shape_walker() -> Callable[[str], list[tuple[str, str, int]]]:
    """Return a self-contained shape traversal function so executors need not import this module."""
    type_names = {
        tuple: "object",
        list: "array",
        str: "string",
        int: "number",
        bool: "boolean",
    }

    def count_fields(shape):
        field_counts = Counter()
        stack = list(json.loads(shape, object_pairs_hook=tuple))
        while stack:
            path, value = stack.pop()
            field_counts[path, type_names.get(type(value), "null")] += 1
            if isinstance(value, tuple):
                stack += [(f"{path}.{key}", child) for key, child in value]
            elif isinstance(value, list):
                stack += [(f"{path}[]", child) for child in value]
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        return [
            (path.encode(errors="replace").decode(), json_type, count)
            for (path, json_type), count in field_counts.items()
        ]

    return count_fields
