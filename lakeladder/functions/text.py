"""Blank checks and key normalization. Only spaces are trimmed; tabs and accents are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only spaces."""
    return F.isnull(text) | (F.trim(text) == "")


def trim_to_null(text: Column | str) -> Column:
    """Trim a string, returning null if it is blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def match_key(text: Column | str) -> Column:
    """Build a trimmed, lowercase join key. Blank strings become null, so they never match."""
    return F.lower(trim_to_null(text))


def is_non_blank(line: Column | str) -> Column:
    """Check whether a line contains any non-whitespace character."""
    return F.rlike(line, F.lit(r"\S"))


def words(text: Column | str) -> Column:
    """Extract the distinct words in lowercase. Null input returns an empty array."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
