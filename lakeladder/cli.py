"""Run the shop's pipeline, or one of its stages, for one environment."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakeladder.errors import PipelineError
from lakeladder.plans.comparison import differing_rows
from lakeladder.plans.environment import Environment
from lakeladder.plans.stages import conform_all, enrich_all, preview_conform
from lakeladder.rules import (
    ConformRule,
    IngestRule,
    JoinRule,
    Rule,
    read_rules,
    get_rules_for_target,
)
from lakeladder.session import build_session
from lakeladder.shop.bronze import ingest_rules, load_file_tables, register_functions
from lakeladder.shop.pipeline import run_pipeline
from lakeladder.shop.rules import conform_rules, join_rules
from lakeladder.shop.silver import QUOTE_RANGE, fill_silver
from lakeladder.sources.warehouse import SAVE_MODES, Warehouse
from lakeladder.streaming.ingest import ingest_all


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lakeladder").setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(), args.warehouse, args.table_format)
    env = Environment(args.env, warehouse)
    try:
        args.run(env, args)
    except PipelineError as error:
        notes = getattr(error, "__notes__", [])
        raise SystemExit("\n".join([f"lakeladder: {error}", *notes])) from error


def _cmd_run(env: Environment, args: argparse.Namespace) -> None:
    conform = _load_command_rules(
        env, ConformRule, args.conform_rules, conform_rules(env)
    )
    joins = _load_command_rules(env, JoinRule, args.join_rules, join_rules(env))
    run_pipeline(
        env,
        args.landing,
        args.source,
        seed=args.seed,
        conform=conform,
        joins=joins,
        incremental=args.incremental,
    )


def _cmd_ingest(env: Environment, args: argparse.Namespace) -> None:
    rules = _load_command_rules(
        env, IngestRule, args.rules, ingest_rules(env, args.landing), args.table
    )
    ingest_all(env.warehouse, rules, reset=args.reset, max_files=args.max_files)


def _cmd_load(env: Environment, args: argparse.Namespace) -> None:
    load_file_tables(env, args.source, seed=args.seed)


def _cmd_conform(env: Environment, args: argparse.Namespace) -> None:
    rules = _load_command_rules(
        env, ConformRule, args.rules, conform_rules(env), args.table
    )
    if args.dry_run:
        preview_conform(env.warehouse, rules).show(len(rules), truncate=False)
    else:
        conform_all(
            env.warehouse,
            rules,
            quarantine=args.quarantine,
            incremental=args.incremental,
        )


def _cmd_fill(env: Environment, args: argparse.Namespace) -> None:
    fill_silver(env, args.seed, tuple(args.quote_range))


def _cmd_enrich(env: Environment, args: argparse.Namespace) -> None:
    rules = _load_command_rules(env, JoinRule, args.rules, join_rules(env), args.table)
    enrich_all(env.warehouse, rules, stamped=not args.no_stamp)


def _cmd_sql(env: Environment, args: argparse.Namespace) -> None:
    register_functions(env, args.seed)
    result_df = env.sql(args.query)
    target_table = args.into.replace("{env}", env.name)
    if not target_table:
        result_df.show(args.rows)
    elif args.mode == "rows":
        env.warehouse.replace_rows(target_table, result_df)
    else:
        env.warehouse.write(target_table, result_df, args.mode, args.partition_by)


def _cmd_compare(env: Environment, args: argparse.Namespace) -> None:
    environments = {env.name: env, args.other: Environment(args.other, env.warehouse)}
    differing_rows(environments, {args.table: args.columns}).show(
        args.rows, truncate=False
    )


def _cmd_unused(env: Environment, args: argparse.Namespace) -> None:
    for table in env.tables():
        for folder in env.warehouse.unused_folders(table):
            print(folder)


def _load_command_rules(
    env: Environment,
    rule_type: type[Rule],
    path: str | None,
    default_rules: list[Rule],
    table: str | None = None,
) -> list[Rule]:
    rules = read_rules(env.spark, rule_type, path, env.name) if path else default_rules
    return get_rules_for_target(rules, table) if table else rules


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeladder", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of tables and checkpoints"
    )
    parser.add_argument(
        "--env", required=True, help="environment name, such as dev or prod"
    )
    parser.add_argument(
        "--table-format", help="keep managed tables of this format, such as orc"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, summary):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    run = add_command("run", _cmd_run, "run all stages")
    run.add_argument("--landing", required=True, help="folder that holds tables/<name>")
    run.add_argument("--conform-rules", help="CSV file to use instead of the shop's")
    run.add_argument("--join-rules", help="CSV file to use instead of the shop's")

    ingest = add_command(
        "ingest", _cmd_ingest, "stream landed Parquet files into bronze"
    )
    source_group = ingest.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="folder that holds the shop's tables/<name>"
    )
    source_group.add_argument("--rules", help="CSV file of ingest rules")
    ingest.add_argument(
        "--reset", action="append", default=[], help="table to ingest afresh"
    )
    ingest.add_argument("--max-files", type=int, help="files per micro-batch")

    load = add_command(
        "load", _cmd_load, "load customers, orders and books into bronze"
    )

    conform = add_command("conform", _cmd_conform, "conform bronze to silver")
    conform.add_argument(
        "--quarantine", action="store_true", help="set aside rows with bad values"
    )
    conform.add_argument(
        "--dry-run", action="store_true", help="only count what each rule changes"
    )

    fill = add_command("fill", _cmd_fill, "fill missing values in silver")
    fill.add_argument(
        "--quote-range", nargs=2, type=float, default=QUOTE_RANGE, metavar="N"
    )

    enrich = add_command("enrich", _cmd_enrich, "build the enriched tables")
    enrich.add_argument(
        "--no-stamp", action="store_true", help="leave ExtractedAt as it is"
    )

    sql = add_command(
        "sql", _cmd_sql, "print or store the result of a query on tables or files"
    )
    sql.add_argument("query", help="such as SELECT * FROM silver_{env}.orders")
    sql.add_argument(
        "--into", default="", help="table to store it in, even one that it reads"
    )
    sql.add_argument("--partition-by", nargs="+", default=[], metavar="COLUMN")
    sql.add_argument(
        "--mode",
        choices=[*SAVE_MODES, "rows"],
        default="overwrite",
        help="a save mode, or rows to replace the rows and keep the table's definition",
    )

    compare = add_command(
        "compare", _cmd_compare, "list the rows in which two environments differ"
    )
    compare.add_argument("other", help="name of the other environment")
    compare.add_argument("table", help="silver table, without its schema")
    compare.add_argument("columns", nargs="+", help="columns to compare")

    add_command(
        "unused", _cmd_unused, "list the data folders that no table uses any more"
    )

    for command in (sql, compare):
        command.add_argument(
            "--rows", type=int, default=20, help="number of rows to print"
        )
    for command in (run, load):
        command.add_argument(
            "--source", required=True, help="folder that holds the exports"
        )
    for command in (run, conform):
        command.add_argument(
            "--incremental", action="store_true", help="conform new loads only"
        )
    for command in (run, load, fill, sql):
        command.add_argument(
            "--seed", type=int, default=0, help="seed of the random values"
        )
    for command in (conform, enrich):
        command.add_argument("--rules", help="CSV file to use instead of the shop's")
    for command in (ingest, conform, enrich):
        command.add_argument("--table", help="the one target to build, instead of all")
    return parser
