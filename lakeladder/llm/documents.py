"""Helpers for keying and deduplicating documents, and for prefiltering joins on large tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeladder.functions.names import resolve_name

DOC_KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"

_PASSTHROUGH_PREFIX = "_other_"

# Maximum Bloom filter size in 64-bit words, regardless of the number of ids.
_MAX_FILTER_WORDS = 1 << 21
_TARGET_IDS_PER_WORD = 4
_MAX_IDS_PER_WORD = 24
_BITS_PER_ID = 4


def alias_passthrough_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Alias all columns but ``doc_id``, ``text`` and ``extra_columns`` to avoid name collisions."""
    names = [f"{_PASSTHROUGH_PREFIX}{i}" for i in range(len(docs.columns))]
    for name in ("doc_id", "text", *extra_columns):
        resolved_name = (
            name if name in docs.columns else resolve_name(name, docs.columns)
        )
        if resolved_name is None:
            raise ValueError(f"The documents have no column {name!r}.")
        names[docs.columns.index(resolved_name)] = name
    return docs.toDF(*names)


def restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``alias_passthrough_columns(docs)`` on ``df``, keeping only the columns of ``docs``."""
    return df.select(*alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def doc_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    # Cast to the exact stored type so that joins can reuse an existing partitioning on the key.
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty())).cast(
        DOC_KEY_TYPE
    )


def deduplicate_by_key(df: DataFrame, key: str, *order: Column) -> DataFrame:
    """Deterministically keep one row per key. Duplicates are dropped map-side before the shuffle.

    Expects columns aliased by :func:`alias_passthrough_columns`.
    """
    tiebreakers = [
        F.col(name).cast("string")
        for name in df.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    window = Window.partitionBy(key).orderBy(*order, F.isnull("text"), *tiebreakers)
    return (
        df.withColumn("rank", F.row_number().over(window))
        .filter("rank = 1")
        .drop("rank")
    )


def with_bloom_filter_flag(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``listed``, true for every value in the single-column ``ids`` and a few false positives.

    Uses a broadcast Bloom filter of bounded size, so an exact join only has to shuffle the flagged
    rows. If the number of ids exceeds the filter's capacity, all rows are flagged.
    """
    num_ids, [id_column] = ids.count(), ids.columns
    if num_ids > _MAX_FILTER_WORDS * _MAX_IDS_PER_WORD:
        return df.withColumn("listed", F.lit(True))
    num_words = min(num_ids // _TARGET_IDS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_idx = F.pmod(F.xxhash64(id_column), F.lit(num_words))
    hash_bits = [
        F.expr(f"shiftleft(1L, hash({id_column}, {seed}) & 63)")
        for seed in range(_BITS_PER_ID)
    ]
    bitmask = reduce(Column.bitwiseOR, hash_bits)
    bloom_df = ids.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_df), word_idx == F.col("_word"), "left")
        .withColumn("listed", bitmask.bitwiseAND(F.col("_bits")).eqNullSafe(bitmask))
        .drop("_word", "_bits")
    )
