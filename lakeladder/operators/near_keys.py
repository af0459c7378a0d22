"""Fuzzy matching of keys at edit distance one, without a cross join.

Each key is indexed by itself and by its single-character deletion variants. Two keys are one edit
apart if and only if they produce the same variant at the same position, or one is a variant of the
other. Known keys can therefore be counted per variant and position, and those counts summed for
each unknown key.

The variants of a key take space quadratic in its length. Long keys are instead joined on hashes of
their halves, one of which a single edit must leave intact, and the few candidates are verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.operators.sizes import repartition_for_compute

# Variants with a common prefix are slow to sort as strings, so the hash comes first.
_VARIANT_COLUMNS = ["rest_hash", "rest"]
_MAX_VARIANT_KEY_LENGTH = 100


def near_keys(unknown_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return each matched unknown key with ``near_count`` and its smallest match as ``suggestion``.

    Both inputs must have a single ``key`` column, with no duplicates and no keys in common. An edit
    is the insertion, deletion or substitution of one code point. A variant never becomes a hot key,
    since the alphabet size limits how many keys can share it.
    """
    excess_length = F.length("key") - _MAX_VARIANT_KEY_LENGTH
    short_matches_df = _match_by_deletion_variants(
        unknown_df.filter(excess_length <= 0), known_df.filter(excess_length <= 1)
    )
    return short_matches_df.union(
        _match_by_halves(
            unknown_df.filter(excess_length > 0), known_df.filter(excess_length >= 0)
        )
    )


def _match_by_halves(unknown_df: DataFrame, known_df: DataFrame) -> DataFrame:
    half_hashes = [
        f"xxhash64('{side}', {length_expr}, {side}(key, int(({length_expr}) div 2)))"
        for side in ("left", "right")
        for length_expr in ("length(key)", "length(key) - 1")
    ]
    exploded_hash = f"explode(array({', '.join(half_hashes)})) AS half"
    return (
        unknown_df.selectExpr("key", exploded_hash)
        .join(known_df.selectExpr("key AS other", exploded_hash).hint("merge"), "half")
        .filter(_is_one_edit_apart(F.col("key"), F.col("other")))
        .groupBy("key")
        .agg(
            F.count_distinct("other").alias("near_count"),
            F.min("other").alias("suggestion"),
        )
    )


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two unequal keys are identical after their first mismatch.

    This takes linear time, whereas ``levenshtein`` takes quadratic time even with a threshold.
    """
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    suffix_length = F.greatest(F.length(left), F.length(right)) - F.array_position(
        char_matches, False
    )
    same_suffix = F.right(left, suffix_length.cast("int")) == F.right(
        right, suffix_length.cast("int")
    )
    return (F.abs(F.length(left) - F.length(right)) <= 1) & same_suffix


def _match_by_deletion_variants(
    unknown_df: DataFrame, known_df: DataFrame
) -> DataFrame:
    variant_index_df = (
        _generate_deletion_variants(known_df)
        .repartition(*_VARIANT_COLUMNS)
        .groupBy(*_VARIANT_COLUMNS, F.col("place").alias("known_place"))
        .agg(
            F.count("*").alias("keys"),
            F.count_if("starts_run").alias("keys_once"),
            F.min("key").alias("suggestion"),
        )
    )
    # Prevent a broadcast join: Spark's size estimate ignores the number of variants per key.
    return (
        _generate_deletion_variants(unknown_df)
        .join(variant_index_df.hint("merge"), _VARIANT_COLUMNS)
        .filter("place = known_place OR place = 0 OR (known_place = 0 AND starts_run)")
        .groupBy("key")
        .agg(
            F.expr("sum(if(place = 0, keys_once, keys)) AS near_count"),
            F.min("suggestion").alias("suggestion"),
        )
    )


def _generate_deletion_variants(keys_df: DataFrame) -> DataFrame:
    """Explode each key into one variant (``rest``) per deleted character position (``place``).

    Position 0 is the unchanged key. Deleting any character from a run of repeated characters gives
    the same variant, so ``starts_run`` marks the one to count.
    """
    return (
        repartition_for_compute(keys_df)
        .selectExpr("key", "explode(sequence(0, length(key))) AS place")
        .selectExpr(
            "key",
            "place",
            "left(key, place - 1) || substr(key, place + 1) AS rest",
            "place <= 1 OR substr(key, place, 1) != substr(key, place - 1, 1) AS starts_run",
        )
        .withColumn("rest_hash", F.xxhash64("rest"))
    )
