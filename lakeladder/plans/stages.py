"""The conform, fill and enrich stages: read tables by name, apply rules, write the result."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeladder.errors import RuleError
from lakeladder.functions.names import named
from lakeladder.operators.audit import union_with_label
from lakeladder.operators.conform import (
    conform,
    count_rule_effects,
    split_rejects,
    stamp,
    with_partition_column,
)
from lakeladder.operators.enrich import enrich
from lakeladder.operators.fill import Fill
from lakeladder.plans.loads import is_new_load, build_load_fingerprint
from lakeladder.rules import (
    ConformRule,
    JoinRule,
    get_rules_for_target,
    get_target_tables,
)
from lakeladder.session import run_in_parallel
from lakeladder.sources.warehouse import Warehouse, compact_partitions, table_key

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FillReport:
    """Total, changed and non-null row counts for a column after one fill."""

    column_name: str
    row_count: int
    changed_count: int
    non_null_count: int


def conform_table(
    warehouse: Warehouse,
    rules: Sequence[ConformRule],
    target: str,
    fills: Sequence[Fill] = (),
    *,
    quarantine: bool = False,
    incremental: bool = False,
) -> DataFrame:
    """Overwrite a silver table with its conformed source data and return the written table.

    ``fills`` are applied in the same pass to avoid rewriting the table for each one. With
    ``quarantine``, rows that would lose a value are written unmodified to ``<target>_quarantine``.

    With ``incremental``, if the source is populated by ingest, only new loads are processed and
    the fills see only those rows. A full refresh still runs if the rules, the fills, the data in a
    table passed as a fill option or the source columns have changed, or the source has been reset.
    """
    target_rules = _validate_rule_consistency(get_rules_for_target(rules, target))
    source = target_rules[0].source
    target = target_rules[0].target
    partition_col = target_rules[0].partition_column
    source_df = warehouse.read(source)
    write = warehouse.replace
    fingerprint = (
        build_load_fingerprint(warehouse, target_rules, fills, quarantine)
        if incremental
        else {}
    )
    if fingerprint and warehouse.properties(target) == fingerprint:
        source_df = source_df.filter(is_new_load(warehouse, target))
        write = warehouse.replace_partitions

    valid_df, rejected_df = (
        split_rejects(source_df, target_rules) if quarantine else (source_df, None)
    )
    silver_df = with_partition_column(
        apply_fills(conform(valid_df, target_rules), fills), partition_col
    )
    if quarantine:
        write(
            quarantine_table_name(target),
            compact_partitions(rejected_df),
            [partition_col] if fingerprint else [],
        )
    write(target, silver_df, [partition_col] if partition_col else [], fingerprint)
    return warehouse.read(target)


def conform_all(
    warehouse: Warehouse,
    rules: Sequence[ConformRule],
    fills: Mapping[str, Sequence[Fill]] | None = None,
    *,
    quarantine: bool = False,
    incremental: bool = False,
) -> dict[str, DataFrame]:
    """Conform every target table in the rules. ``fills`` is keyed by ``target_table``."""
    conform_target = partial(
        conform_table, warehouse, rules, quarantine=quarantine, incremental=incremental
    )
    jobs = []
    for target in get_target_tables(rules):
        first_rule = _validate_rule_consistency(get_rules_for_target(rules, target))[0]
        run = partial(
            conform_target, target, (fills or {}).get(first_rule.target_table, ())
        )
        jobs.append(_TableJob(run, reads=[first_rule.source], writes=first_rule.target))
    return _run_table_jobs(warehouse, jobs)


def preview_conform(warehouse: Warehouse, rules: Sequence[ConformRule]) -> DataFrame:
    """Count the values each rule would null or alter, by ``table_name``, without writing."""
    reports = {}
    for target in get_target_tables(rules):
        target_rules = _validate_rule_consistency(get_rules_for_target(rules, target))
        reports[target_rules[0].target] = count_rule_effects(
            warehouse.read(target_rules[0].source), target_rules
        )
    return union_with_label(reports, "table_name")


def quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def apply_fills(df: DataFrame, fills: Sequence[Fill]) -> DataFrame:
    """Apply fills in order, without writing the result."""
    return reduce(DataFrame.transform, fills, df)


def fill_table(
    warehouse: Warehouse,
    source: str,
    fills: Sequence[Fill],
    target: str | None = None,
    mode: str = "overwrite",
) -> list[FillReport]:
    """Apply fills in order and write in place or to ``target``, preserving the partitioning.

    The table is written once for all fills, and metrics are collected during that write.
    """
    source_df = warehouse.read(source)
    observation = Observation()
    flagged_df, flag_cols, metrics_expr = _apply_fills_with_metrics(source_df, fills)
    filled_df = flagged_df.observe(observation, metrics_expr).drop(*flag_cols)
    if mode.lower() == "overwrite" and table_key(target or source) == table_key(source):
        warehouse.rewrite(source, filled_df)
    elif not warehouse.write(
        target or source, filled_df, mode, warehouse.partition_columns(source)
    ):
        return []
    return _build_fill_reports(fills, observation.get["counts"])


def preview_fills(df: DataFrame, fills: Sequence[Fill]) -> list[FillReport]:
    """Report what fills would do, without writing anything."""
    flagged_df, _, metrics_expr = _apply_fills_with_metrics(df, fills)
    return _build_fill_reports(fills, flagged_df.agg(metrics_expr).first()["counts"])


def build_enriched_df(
    warehouse: Warehouse,
    rules: Sequence[JoinRule],
    target: str,
    *,
    stamped: bool = True,
) -> DataFrame:
    """Apply a target's joins without writing. If ``stamped``, set a new ``ExtractedAt``."""
    target_rules = get_rules_for_target(rules, target)
    enriched_df = enrich(
        warehouse.read(target_rules[0].target_table), target_rules, warehouse.read
    )
    return stamp(enriched_df) if stamped else enriched_df


def enrich_table(
    warehouse: Warehouse,
    rules: Sequence[JoinRule],
    target: str,
    *,
    stamped: bool = True,
) -> DataFrame:
    """Enrich a target, write it to its first rule's output table and return that table.

    In-place enrichment records its joins in the table properties, so reruns are idempotent.
    """
    target_rules = get_rules_for_target(rules, target)
    output_table, applied_joins = target_rules[0].output_table, []
    joins = [
        [rule.how, rule.join_table, rule.join_alias, rule.join_condition]
        for rule in target_rules
    ]
    if table_key(output_table) == table_key(target_rules[0].target):
        applied_joins = warehouse.properties(output_table).get("joins", [])
    already_applied = [join in applied_joins for join in joins]
    if not any(already_applied):
        enriched_df = build_enriched_df(warehouse, rules, target, stamped=stamped)
        warehouse.replace(
            output_table, enriched_df, properties={"joins": applied_joins + joins}
        )
    elif not all(already_applied):
        raise RuleError(
            f"{output_table} already holds some of these joins; conform it again first."
        )
    return warehouse.read(output_table)


def enrich_all(
    warehouse: Warehouse, rules: Sequence[JoinRule], *, stamped: bool = True
) -> dict[str, DataFrame]:
    """Enrich every target table in the rules and return the written tables by name."""
    jobs = []
    for target in get_target_tables(rules):
        target_rules = get_rules_for_target(rules, target)
        run = partial(enrich_table, warehouse, rules, target, stamped=stamped)
        input_tables = [target, *(rule.join_table for rule in target_rules)]
        jobs.append(_TableJob(run, input_tables, writes=target_rules[0].output_table))
    return _run_table_jobs(warehouse, jobs)


def _apply_fills_with_metrics(
    df: DataFrame, fills: Sequence[Fill]
) -> tuple[DataFrame, list[str], Column]:
    """Return the filled data with per-fill change flags, the flag names and a metrics aggregate."""
    flag_cols = [f"_changed{index}" for index in range(len(fills))]
    count_exprs = []
    for fill, flag_col in zip(fills, flag_cols):
        df = fill.flagged(df, flag_col)
        count_exprs.append(
            F.array(F.count("*"), F.count_if(flag_col), F.count(named(fill.column)))
        )
    return df, flag_cols, F.to_json(F.array(*count_exprs)).alias("counts")


def _build_fill_reports(fills: Sequence[Fill], metrics_json: str) -> list[FillReport]:
    reports = [
        FillReport(fill.column, *counts)
        for fill, counts in zip(fills, json.loads(metrics_json))
    ]
    for report in reports:
        log.info("%s", report)
    return reports


@dataclass(frozen=True)
class _TableJob:
    run: Callable[[], DataFrame]
    reads: Sequence[str]
    writes: str

    def touches(self, table: str) -> bool:
        return table_key(table) in map(table_key, [*self.reads, self.writes])


def _run_table_jobs(
    warehouse: Warehouse, jobs: Sequence[_TableJob]
) -> dict[str, DataFrame]:
    """Run jobs in parallel, or serially in rule order if one reads or writes another's output."""
    has_dependencies = any(
        job.touches(other.writes) for job in jobs for other in jobs if job is not other
    )
    tasks = [job.run for job in jobs]
    results = (
        [task() for task in tasks]
        if has_dependencies
        else run_in_parallel(warehouse.spark, tasks)
    )
    return {job.writes: df for job, df in zip(jobs, results)}


def _validate_rule_consistency(rules: list[ConformRule]) -> list[ConformRule]:
    if (
        len({(rule.source.lower(), rule.partition_column.lower()) for rule in rules})
        > 1
    ):
        raise RuleError(
            f"The rules for {rules[0].target} disagree on its source or partitioning."
        )
    return rules
