"""Key salting to distribute skewed joins across many tasks.

Each side splits its rows for a hot key into salt buckets and replicates them once for each of the
other side's buckets for that key. Every pair of rows is then compared in exactly one task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lakeladder.functions.names import named
from lakeladder.operators.frequent import MIN_ERROR, frequent_values, salt_hash
from lakeladder.operators.sizes import (
    fits_broadcast,
    estimate_fits_broadcast,
    skew_sample,
)
from lakeladder.session import materialize, shuffle_partitions

# A hot key is split into salt buckets of about a quarter of an average shuffle partition.
_PARTS_PER_PARTITION = 4
_MIN_HOT_ROWS = 200
_NO_KEY = 0

_UNCOMPARABLE = re.compile(r"\bmap<|\bvariant\b(?!:)")
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class JoinSide:
    """One side of a join. Its column names must differ from those of the other side.

    The join condition may have extra predicates, but must imply that both sides' ``keys`` are
    equal. ``tested`` lists the columns the condition references. ``counted`` is an optional
    DataFrame with the same keys that is cheaper to scan than ``rows``. A ``unique`` side has one
    row per key, and a ``costly`` side is materialized before it is read twice.
    """

    rows: DataFrame
    keys: Sequence[Column]
    tested: Sequence[str] = ()
    counted: DataFrame | None = None
    unique: bool = False
    costly: bool = False

    def reusable(self) -> JoinSide:
        return (
            replace(self, rows=materialize(self.rows), costly=False)
            if self.costly
            else self
        )

    def only(self, key_hashes: Iterable[int]) -> JoinSide:
        return replace(
            self, rows=self.rows.filter(self.has_hash_in(key_hashes)), counted=None
        )

    def has_hash_in(self, key_hashes: Iterable[int]) -> Column:
        return self.key_hash.isin([F.expr(f"{key_hash}L") for key_hash in key_hashes])

    @cached_property
    def tested_values(self) -> Column:
        """The columns referenced by the join condition, as one value to group and join by."""
        values = F.struct(*map(named, self.tested))
        return values if self.is_comparable else F.to_json(values, _EXACT_TIMES)

    @cached_property
    def is_comparable(self) -> bool:
        """False if the condition reads a map or a variant, which Spark cannot test for equality."""
        types = dict(self.rows.dtypes)
        return not any(_UNCOMPARABLE.search(types[name]) for name in self.tested)

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows)

    @cached_property
    def key_types(self) -> list[str]:
        types = [field.dataType for field in self.rows.select(*self.keys).schema]
        return [
            "bigint" if isinstance(dtype, IntegralType) else dtype.simpleString()
            for dtype in types
        ]

    @cached_property
    def has_key(self) -> Column:
        return reduce(and_, [key.isNotNull() for key in self.keys])

    @cached_property
    def key_hash(self) -> Column:
        typed_keys = zip(self.keys, self.key_types)
        widened_keys = [
            key.cast(dtype) if dtype == "bigint" else key for key, dtype in typed_keys
        ]
        return F.when(self.has_key, F.xxhash64(*widened_keys)).otherwise(_NO_KEY)

    @cached_property
    def parts_needed(self) -> dict[int, int]:
        """The number of salt buckets per hot key hash. There are at most a few per partition."""
        if self.unique:
            return {}
        num_buckets = _total_salt_buckets(self.rows.sparkSession)
        sample_df = skew_sample(self.rows if self.counted is None else self.counted)
        frequent_df = frequent_values(
            sample_df, self.key_hash, min_share=1 / num_buckets, error=0.5 / num_buckets
        )
        hot_key_counts = frequent_df.filter(
            F.col("estimate") >= _MIN_HOT_ROWS
        ).collect()
        return {
            row.value: math.ceil(num_buckets * row.estimate / row.total)
            for row in hot_key_counts
        }

    @property
    def hot_keys(self) -> dict[int, int]:
        """``parts_needed`` without the null key, which never matches."""
        return {
            key: num_buckets
            for key, num_buckets in self.parts_needed.items()
            if key != _NO_KEY
        }


def can_salt(left: JoinSide, right: JoinSide) -> bool:
    """Return False if equal keys could hash differently because of their types or collation."""
    return left.key_types == right.key_types and not any(
        " collate " in t for t in left.key_types
    )


def salted_join(
    left: JoinSide, right: JoinSide, condition: Column, how: str
) -> DataFrame:
    """Run one shuffle join with hot keys salted; semi and anti joins salt only left-side hot keys.

    A row whose key is hot on the other side is replicated to many tasks, so no single task can tell
    that it is unmatched. An outer join therefore returns such a row only if it matches. Keys that
    cannot be salted are left to adaptive query execution.
    """
    if not can_salt(left, right):
        return _shuffled_join(left.rows, right.rows, condition, how)
    left_buckets = (
        left.parts_needed if how in ("left", "full", "anti") else left.hot_keys
    )
    right_buckets = {}
    if how not in ("semi", "anti"):
        right_buckets = right.parts_needed if how == "full" else right.hot_keys
    if not left_buckets and not right_buckets:
        return _shuffled_join(left.rows, right.rows, condition, how)

    salt_grid_df = F.broadcast(
        _build_salt_grid(left.rows.sparkSession, left_buckets, right_buckets)
    )

    def salt_and_replicate(
        df: DataFrame, key_hash: Column, side: str, other_side: str
    ) -> DataFrame:
        num_replicas = f"if(_{other_side}_hot, _{other_side}_parts, 1)"
        return df.join(salt_grid_df, key_hash == F.col("_hash"), "left").select(
            *map(named, df.columns),
            F.coalesce(F.pmod(salt_hash(df), f"_{side}_parts"), F.lit(0)).alias(
                f"_{side}_part"
            ),
            F.expr(f"_{other_side}_hot IS NOT TRUE AS _{side}_once"),
            F.expr(
                f"explode(sequence(0, {num_replicas} - 1)) AS _for_{other_side}_part"
            ),
        )

    right_df = right.rows if how == "full" else right.rows.filter(right.has_key)
    salted_left_df = salt_and_replicate(left.rows, left.key_hash, "left", "right")
    salted_right_df = salt_and_replicate(right_df, right.key_hash, "right", "left")
    salts_match = F.expr(
        "_left_part = _for_left_part AND _right_part = _for_right_part"
    )
    joined_df = _shuffled_join(
        salted_left_df, salted_right_df, condition & salts_match, how
    )
    if how == "full" or (how == "left" and right_buckets):
        is_matched = "_left_once IS NOT NULL AND _right_once IS NOT NULL"
        joined_df = joined_df.filter(
            f"{is_matched} OR coalesce(_left_once, _right_once)"
        )
    salt_col_templates = ("_{}_part", "_{}_once", "_for_{}_part")
    return joined_df.drop(
        *(
            template.format(side)
            for template in salt_col_templates
            for side in ("left", "right")
        )
    )


def _shuffled_join(
    left: DataFrame, right: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Join with a shuffle, so Spark does not broadcast a side whose size it underestimates."""
    if estimate_fits_broadcast(left) or estimate_fits_broadcast(right):
        right = right.hint("merge")
    return left.join(right, condition, how)


def _build_salt_grid(
    spark: SparkSession, left: Mapping[int, int], right: Mapping[int, int]
) -> DataFrame:
    """Return each hot key hash with its salt bucket counts for both sides.

    A key that is hot on both sides gets fewer buckets on each: once it occupies every task, more
    buckets would only increase replication.
    """
    max_buckets = _total_salt_buckets(spark)
    records = []
    for key in sorted({*left, *right}):
        left_count = left.get(key, 1)
        right_count = right.get(key, 1)
        shrink_factor = math.sqrt(max(left_count * right_count / max_buckets, 1))
        left_count = math.ceil(left_count / shrink_factor)
        right_count = math.ceil(right_count / shrink_factor)
        has_key = key != _NO_KEY
        hot_flags = {
            "_left_hot": has_key and key in left,
            "_right_hot": has_key and key in right,
        }
        records.append(
            {
                "_hash": key,
                "_left_parts": left_count,
                "_right_parts": right_count,
                **hot_flags,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(records))


def _total_salt_buckets(spark: SparkSession) -> int:
    return min(_PARTS_PER_PARTITION * shuffle_partitions(spark), int(0.5 / MIN_ERROR))
