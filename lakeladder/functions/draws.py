"""Deterministic pseudo-random values derived from a row's key and a seed.

``rand()`` depends on partitioning, so a rerun or task retry could assign a row a different value.
Hashing the row's key produces the same value every time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

_DOUBLE_BITS = 53


def uniform(key: Iterable[Column], seed: int = 0) -> Column:
    """Return a value in [0, 1), uniformly distributed across distinct keys."""
    key_hash = F.xxhash64(F.lit(seed), *key)
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the scalar column names, which can serve as a fallback key if a table has none."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
