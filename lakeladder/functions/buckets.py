"""Bucket values by sorted boundaries."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(value: Column, boundaries: Sequence, boundary_type: str) -> Column:
    """Count the ascending ``boundaries`` at or below ``value`` using binary search."""
    # A JSON literal is sent to the JVM in a single call and constant-folded into an array.
    boundary_array = F.from_json(
        F.lit(json.dumps(list(boundaries))), f"array<{boundary_type}>"
    )
    strides = [
        2**power for power in reversed(range(max(len(boundaries).bit_length(), 1)))
    ]

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return F.when(
            F.try_element_at(boundary_array, candidate) <= value, candidate
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
