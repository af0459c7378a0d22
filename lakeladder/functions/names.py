"""Quote and resolve column names that come from rules or files and may contain any character."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def resolve_name(name: str, candidates: Iterable[str]) -> str | None:
    """Return the first candidate matching ``name``, or None. Case-insensitive, as in Spark."""
    return next(
        (candidate for candidate in candidates if candidate.lower() == name.lower()),
        None,
    )
