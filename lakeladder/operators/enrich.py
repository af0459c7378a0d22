"""Apply a table's join rules in order.

The intermediate result always uses its final, unique column names. For each join, table aliases are
added as structs that hold each table's columns under their original names. A reference such as
``customers.iso_code`` therefore resolves the same way in any later rule, even if the column has
been renamed, and the condition's SQL text is never rewritten. Catalyst optimises the structs away.

Small tables are broadcast. Before joining a large table, the intermediate result is materialized so
that no join runs twice. Hot keys must be counted on that result, since a key that is rare in its
own table can become hot after a join with a high-volume table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.errors import RuleError
from lakeladder.functions.names import resolve_name, named
from lakeladder.operators.conditions import JoinCondition, get_referenced_names
from lakeladder.operators.keyless_joins import broadcast_cross_join, join_by_predicates
from lakeladder.operators.salting import JoinSide
from lakeladder.rules import JoinRule

# Table alias -> {original column name: output column name}.
Aliases = Mapping[str, Mapping[str, str]]


def enrich(
    rows: DataFrame, rules: Sequence[JoinRule], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Load each rule's table with ``read_table`` and join it to the target rows.

    On a case-insensitive name collision, the joined column is renamed to ``<column>_<alias>``.
    """
    target_columns = {column: column for column in rows.columns}
    aliases: dict[str, Mapping[str, str]] = {}
    for index, rule in enumerate(rules):
        alias = rule.join_alias.lower()
        aliases.setdefault(rule.source_alias.lower(), target_columns)
        if alias in aliases:
            raise RuleError(
                f"The rules for {rule.target} use the alias {rule.join_alias} twice."
            )
        right_df = read_table(rule.join_table)
        name_map = _resolve_column_names(right_df.columns, rows.columns, rule)
        left = JoinSide(rows, [], costly=index > 0)
        right = JoinSide(right_df.toDF(*name_map.values()), [])
        rows = _apply_join_rule(rule, left, aliases, right, {alias: name_map})
        if rule.how not in ("semi", "anti"):
            aliases[alias] = name_map
    return rows


def _resolve_column_names(
    columns: list[str], existing_columns: list[str], rule: JoinRule
) -> dict[str, str]:
    name_map = {column: column for column in columns}
    for column in columns:
        if resolve_name(column, existing_columns):
            name_map[column] = f"{column}_{rule.join_alias}"
            if resolve_name(name_map[column], existing_columns + columns):
                raise RuleError(
                    f"Joining {rule.join_table} to {rule.target} gives {name_map[column]} twice. "
                    "Use another alias, unless the table has been enriched in place already."
                )
    return name_map


def _apply_join_rule(
    rule: JoinRule,
    left: JoinSide,
    left_aliases: Aliases,
    right: JoinSide,
    right_alias: Aliases,
) -> DataFrame:
    if rule.how == "cross":
        return broadcast_cross_join(left, right)
    columns = left.rows.columns + right.rows.columns
    referenced_names = get_referenced_names(left.rows.sparkSession, rule.join_condition)

    def is_referenced(alias: str, field: str) -> bool:
        if (
            referenced_names is None
            or (alias,) in referenced_names
            and not resolve_name(alias, columns)
        ):
            return True
        return any(name[:2] == (alias, field.lower()) for name in referenced_names)

    aliases = {**left_aliases, **right_alias}
    referenced_fields = {
        alias: [field for field in aliases[alias] if is_referenced(alias, field)]
        for alias in aliases
    }

    def get_internal_name(column: str) -> str:
        """Return the name to use during the join, prefixed if it collides with an alias in use."""
        return f"_column_{column}" if referenced_fields.get(column.lower()) else column

    def with_alias_structs(side: JoinSide, side_aliases: Aliases) -> DataFrame:
        projection = [
            named(column).alias(get_internal_name(column))
            for column in side.rows.columns
        ]
        for alias in filter(referenced_fields.get, side_aliases):
            fields = [
                named(aliases[alias][field]).alias(field)
                for field in referenced_fields[alias]
            ]
            projection.append(F.struct(*fields).alias(alias))
        return side.rows.select(projection)

    left_df = with_alias_structs(left, left_aliases)
    right_df = with_alias_structs(right, right_alias)
    condition = JoinCondition(rule.join_condition, left_df, right_df)
    condition_columns = condition.columns_read()
    sides = [
        replace(
            side,
            rows=rows,
            tested=[column for column in rows.columns if column in condition_columns],
        )
        for side, rows in ((left, left_df), (right, right_df))
    ]
    joined_df = join_by_predicates(
        condition.routes(), *sides, F.expr(rule.join_condition), rule.how
    )
    output_columns = left.rows.columns if rule.how in ("semi", "anti") else columns
    return joined_df.select(
        [named(get_internal_name(column)).alias(column) for column in output_columns]
    )
