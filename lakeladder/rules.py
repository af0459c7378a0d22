"""Ingest, conform and join rules that define a pipeline, with loaders for files and records.

Rules are configuration: a few lines per table, read once before any data is processed.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import MISSING, dataclass, fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lakeladder.errors import RuleError
from lakeladder.functions.times import EXTRACTED_AT_COLUMN
from lakeladder.sources.storage import Storage

# Maps Spark's join type aliases, with underscores removed, to canonical names.
_JOIN_TYPES = {
    "inner": "inner",
    "cross": "cross",
    "left": "left",
    "leftouter": "left",
    "right": "right",
    "rightouter": "right",
    "full": "full",
    "fullouter": "full",
    "outer": "full",
    "semi": "semi",
    "leftsemi": "semi",
    "anti": "anti",
    "leftanti": "anti",
}


@dataclass(frozen=True, kw_only=True)
class IngestRule:
    """Stream the Parquet files in ``<landing_path>/tables/<table_name>`` into a bronze table.

    ``system_source`` and ``table_type`` describe the source and are stored as table properties.
    """

    table_name: str
    landing_path: str
    checkpoint_path: str
    schema_name: str
    partition_column: str = EXTRACTED_AT_COLUMN
    system_source: str = ""
    table_type: str = ""

    @property
    def source_folder(self) -> str:
        return f"{self.landing_path}/tables/{self.table_name}"

    @property
    def target(self) -> str:
        return f"{self.schema_name}.{self.table_name}"


@dataclass(frozen=True, kw_only=True)
class ConformRule:
    """Map one column of a bronze table to a column of a silver table.

    * ``source_field_type`` ``json`` parses the string into a struct of ``struct_fields``.
    * ``cast_type`` ``array_struct`` explodes an array and casts each element to ``struct_fields``.
    * Any other rule with ``struct_fields`` casts the array's elements without exploding it.
    * Otherwise ``cast_type`` is a Spark SQL type. ``string`` also trims; empty is untrimmed text.

    ``match_by`` matches element fields to ``struct_fields`` by ``name`` or by ``position``.
    ``on_bad_value`` ``fail`` fails the job on a value that would otherwise become null.
    """

    source_catalog: str = ""
    source_schema: str
    source_table: str
    source_column_name: str
    source_field_type: str = ""
    target_catalog: str = ""
    target_schema: str
    target_table: str
    target_column_name: str = ""
    partition_column: str = ""
    cast_type: str = ""
    struct_fields: str = ""
    match_by: str = ""
    on_bad_value: str = ""

    def __post_init__(self) -> None:
        if self.match_by not in ("", "name", "position"):
            raise RuleError(f"match_by is name or position, not {self.match_by!r}.")
        if self.on_bad_value not in ("", "null", "fail"):
            raise RuleError(f"on_bad_value is null or fail, not {self.on_bad_value!r}.")

    @property
    def source(self) -> str:
        return _qualified_name(
            self.source_catalog, self.source_schema, self.source_table
        )

    @property
    def target(self) -> str:
        return _qualified_name(
            self.target_catalog, self.target_schema, self.target_table
        )

    @property
    def output_column(self) -> str:
        return self.target_column_name or self.source_column_name

    @property
    def parses_json(self) -> bool:
        return self.source_field_type.lower() == "json"

    @property
    def explodes(self) -> bool:
        return not self.parses_json and self.cast_type.lower() == "array_struct"


@dataclass(frozen=True, kw_only=True)
class JoinRule:
    """Join ``join_table`` onto ``target_table``.

    ``join_condition`` is Spark SQL. It can reference the joined table as ``join_alias``, the target
    as ``join_source_alias``, and tables from the target's earlier rules by their aliases. The
    result is written to ``enriched_table_name``, or overwrites the target if that is not set.
    """

    target_table: str
    join_table: str
    join_alias: str
    join_type: str
    join_condition: str = ""
    join_source_alias: str = ""
    enriched_table_name: str = ""

    def __post_init__(self) -> None:
        if self.how != "cross" and not self.join_condition:
            raise RuleError(
                f"The {self.how} join to {self.join_table} needs a condition."
            )

    @property
    def how(self) -> str:
        """The canonical join type. A cross join with a condition is treated as an inner join."""
        how = _JOIN_TYPES.get(self.join_type.lower().replace("_", "").replace(" ", ""))
        if how is None:
            supported = ", ".join(dict.fromkeys(_JOIN_TYPES.values()))
            raise RuleError(
                f"Unknown join type {self.join_type!r}; choose from {supported}."
            )
        return "inner" if how == "cross" and self.join_condition else how

    @property
    def target(self) -> str:
        return self.target_table

    @property
    def source_alias(self) -> str:
        return self.join_source_alias or self.target_table.rpartition(".")[2]

    @property
    def output_table(self) -> str:
        return self.enriched_table_name or self.target_table


Rule = TypeVar("Rule", IngestRule, ConformRule, JoinRule)


def load_rules(
    rule_cls: type[Rule],
    records: DataFrame | Iterable[Mapping[str, str | None]],
    env: str = "",
) -> list[Rule]:
    """Build rules from records or a small DataFrame, substituting ``env`` for ``{env}``."""
    if isinstance(records, DataFrame):
        records = [row.asDict() for row in records.collect()]
    rules = []
    for rule_no, record in enumerate(records, start=1):
        field_names = [field.name for field in fields(rule_cls) if field.name in record]
        kwargs = {name: (record[name] or "").strip() for name in field_names}
        missing = [
            f.name
            for f in fields(rule_cls)
            if f.default is MISSING and not kwargs.get(f.name)
        ]
        if missing:
            raise RuleError(f"Rule {rule_no} lacks {', '.join(missing)}.")
        if not env and any("{env}" in value for value in kwargs.values()):
            raise RuleError(
                f"Rule {rule_no} uses {{env}}, but no environment was given."
            )
        rules.append(
            rule_cls(**{k: v.replace("{env}", env) for k, v in kwargs.items()})
        )
    return rules


def parse_rules(rule_cls: type[Rule], csv_text: str, env: str = "") -> list[Rule]:
    """Parse rules from CSV text whose header contains the rule's field names."""
    records = list(csv.DictReader(io.StringIO(csv_text)))
    for rule_no, record in enumerate(records, start=1):
        if None in record:
            raise RuleError(
                f"Rule {rule_no} has too many fields; quote those that hold commas."
            )
    return load_rules(rule_cls, records, env)


def read_rules(
    spark: SparkSession, rule_cls: type[Rule], path: str, env: str = ""
) -> list[Rule]:
    """Read a CSV rule file from any file system that the session can access."""
    return parse_rules(rule_cls, Storage(spark).read_text(path), env)


def get_target_tables(rules: Sequence[Rule]) -> list[str]:
    """Return the rules' distinct target tables in order of first appearance."""
    if not rules:
        raise RuleError("There are no rules to run.")
    return list(dict.fromkeys(rule.target.lower() for rule in rules))


def get_rules_for_target(rules: Sequence[Rule], target: str) -> list[Rule]:
    """Return a table's rules in order. The schema may be omitted if the name is unambiguous."""
    target_name = target.lower()
    matches = [rule for rule in rules if rule.target.lower() == target_name] or [
        rule for rule in rules if rule.target.lower().endswith(f".{target_name}")
    ]
    if not matches:
        raise RuleError(f"There are no rules for the table {target}.")
    if len(get_target_tables(matches)) > 1:
        raise RuleError(
            f"{target} could mean any of {', '.join(get_target_tables(matches))}."
        )
    return matches


def _qualified_name(*parts: str) -> str:
    return ".".join(part for part in parts if part)
