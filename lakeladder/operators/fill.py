"""Filling the missing values of a column. Every fill keeps each row exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from lakeladder.functions.casts import is_missing, lenient_cast
from lakeladder.functions.draws import hashable_columns, uniform
from lakeladder.functions.names import named
from lakeladder.functions.text import match_key, trim_to_null
from lakeladder.functions.times import EXTRACTED_AT_COLUMN, EXTRACTED_ON_COLUMN
from lakeladder.operators.joins import lookup_join_where
from lakeladder.operators.ordered import last_known
from lakeladder.session import shuffle_partitions

# The approximate median is off by at most one rank in this many.
_MEDIAN_ACCURACY = 1000
_DUPLICATES_PER_CHUNK = 10_000


class Fill:
    """A column and the way to fill it, for use with ``DataFrame.transform`` or a fill stage.

    ``method`` is any function of ``(rows, column, **options)``, such as those of this module.
    """

    def __init__(self, column: str, method: Callable[..., DataFrame], **options):
        self.column = column
        self.method = method
        self.options = options

    def __repr__(self) -> str:
        method = getattr(self.method, "__name__", self.method)
        return f"Fill({self.column!r}, {method}, **{self.options!r})"

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.method(rows, self.column, **self.options)

    def flagged(self, rows: DataFrame, flag: str) -> DataFrame:
        """Fill, and add the column ``flag``, true where the value is no longer what it was."""
        as_text = named(self.column).cast("string")
        filled = self(rows.withColumn("_before", as_text))
        return filled.withColumn(flag, ~as_text.eqNullSafe(F.col("_before"))).drop(
            "_before"
        )


def fill_from_map(
    rows: DataFrame,
    column: str,
    key: str,
    values: Mapping[str, str],
    *,
    overwrite: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Fill blanks from a short dictionary, which becomes a constant in the plan.

    Keys ignore padding and case unless ``exact``. ``overwrite`` replaces present values too.
    """
    if not values:
        return rows
    spelled = {
        name if exact else name.strip(" ").lower(): value
        for name, value in values.items()
    }
    lookup = F.map_from_arrays(F.lit(list(spelled)), F.lit(list(spelled.values())))
    found = F.try_element_at(lookup, F.col(key) if exact else match_key(key))
    return _fill_column(rows, column, found, overwrite)


def fill_from_table(
    rows: DataFrame,
    column: str,
    key: str,
    lookup: DataFrame,
    *,
    overwrite: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Like :func:`fill_from_map`, for a table of any size with a key and a value column.

    Values are trimmed and blank ones ignored. Of several values for a key the smallest counts.
    """
    keyed = F.col if exact else match_key
    lookup_key, lookup_value = lookup.columns
    values = lookup.groupBy(keyed(lookup_key).alias("_key")).agg(
        F.min(trim_to_null(lookup_value)).alias("_found")
    )
    return _fill_by_key(rows, column, keyed(key), values, overwrite)


def fill_at_random(
    rows: DataFrame,
    column: str,
    low: float = 5,
    high: float = 100,
    *,
    seed: int = 0,
    key: Sequence[str] = (),
    data_type: DataType = IntegerType(),
) -> DataFrame:
    """Cast the column, and give each gap a uniform number rounded to two decimals and then cast.

    A rerun fills in the same numbers, however the rows are ordered or split. With a ``key``, the
    draw follows from those columns and nothing is shuffled. Without one, it follows from the row's
    scalar columns but for the ingest stamps, and from its number among the rows equal in those.
    """
    if low > high:
        raise ValueError(f"The fill range from {low} to {high} is empty.")

    def drawn(*by: Column) -> Column:
        return F.round(low + (high - low) * uniform(by, seed), 2).cast(data_type)

    value = named(column)
    rows = rows.withColumn(
        column, lenient_cast(value, _get_column_type(rows, column), data_type)
    )
    if key:
        return rows.withColumn(column, F.coalesce(value, drawn(*map(named, key))))
    passing = {column.lower(), EXTRACTED_AT_COLUMN.lower(), EXTRACTED_ON_COLUMN.lower()}
    scalars = [name for name in hashable_columns(rows) if not name.startswith("_")]
    content = [name for name in scalars if name.lower() not in passing]
    gaps = _number_duplicates(rows.filter(value.isNull()), content)
    # A hash passes over nulls, so it is also told where they are.
    nulls = [named(name).isNull() for name in content]
    filled = gaps.withColumn(
        column, drawn(*map(named, content), *nulls, F.col("_copy"))
    )
    return rows.filter(value.isNotNull()).union(
        filled.select(*map(named, rows.columns))
    )


def fill_with_mode(rows: DataFrame, column: str, key: str) -> DataFrame:
    """Fill blanks with the value that their key has most often; a tie goes to the smallest.

    Adds ``votes``, the number of rows behind a filled value; it is null on all other rows.
    """
    winners = (
        rows.filter(~_is_column_missing(rows, column))
        .groupBy(match_key(key).alias("_key"), named(column).alias("value"))
        .agg((-F.count("*")).alias("rank"))
        .groupBy("_key")
        .agg(F.min(F.struct("rank", "value")).alias("best"))
        .selectExpr("_key", "best.value AS _found", "-best.rank AS votes")
    )
    return _fill_by_key(rows, column, match_key(key), winners)


def fill_with_median(rows: DataFrame, column: str, key: str) -> DataFrame:
    """Fill nulls with an approximate median of their key, which is one of the key's own values."""
    medians = rows.groupBy(match_key(key).alias("_key")).agg(
        F.percentile_approx(named(column), 0.5, _MEDIAN_ACCURACY).alias("_found")
    )
    return _fill_by_key(rows, column, match_key(key), medians)


def fill_forward(
    rows: DataFrame, column: str, key: str, order: Sequence[str], origin: str
) -> DataFrame:
    """Fill gaps with their key's nearest earlier value by the integer columns ``order``.

    Adds ``source_<origin>``, the column ``origin`` of the row that the value comes from. A row with
    a blank key neither gives nor takes a value.
    """
    group = match_key(key)
    own = F.when(
        ~_is_column_missing(rows, column),
        F.struct(named(column).alias("value"), named(origin).alias("origin")),
    )
    offered = F.when(group.isNotNull(), own)
    found = last_known(rows, group, [named(name) for name in order], offered, "_known")
    known = F.coalesce(own, "_known")
    traced = found.withColumn(f"source_{origin}", known["origin"])
    return _fill_column(traced, column, known["value"]).drop("_known")


def _number_duplicates(rows: DataFrame, content: Sequence[str]) -> DataFrame:
    """Add ``_copy``, which tells apart the rows that are equal in the ``content`` columns.

    Copies are counted and then made anew in short runs, so no task has to hold all of one row's.
    """
    columns = [named(name) for name in rows.columns]
    alike = Window.partitionBy(*map(named, content)).orderBy(
        F.struct(columns).cast("string")
    )
    runs = F.sequence(
        F.col("_last") - F.col("_copies") + 1, "_last", F.lit(_DUPLICATES_PER_CHUNK)
    )
    run = F.sequence(
        "_first", F.least(F.col("_first") + _DUPLICATES_PER_CHUNK - 1, "_last")
    )
    return (
        rows.groupBy(columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_last",
            F.sum("_copies").over(alike.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("_first", F.explode(runs))
        .repartition(
            shuffle_partitions(rows.sparkSession), *map(named, content), "_first"
        )
        .withColumn("_copy", F.explode(run))
    )


def _fill_by_key(
    rows: DataFrame,
    column: str,
    key: Column,
    values: DataFrame,
    overwrite: bool = False,
) -> DataFrame:
    """Put in the value ``_found`` that ``values`` has for each ``_key``."""
    wanted = F.lit(True) if overwrite else _is_column_missing(rows, column)
    joined = lookup_join_where(rows, wanted, values, "_key", key)
    return _fill_column(joined, column, F.col("_found"), overwrite).drop("_found")


def _fill_column(
    rows: DataFrame, column: str, found: Column, overwrite: bool = False
) -> DataFrame:
    wanted = found if overwrite else F.when(_is_column_missing(rows, column), found)
    return rows.withColumn(column, F.coalesce(wanted, named(column)))


def _is_column_missing(rows: DataFrame, column: str) -> Column:
    return is_missing(named(column), _get_column_type(rows, column))


def _get_column_type(rows: DataFrame, column: str) -> DataType:
    return rows.select(named(column)).schema[0].dataType
