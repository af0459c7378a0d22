"""Loaders for the shop's rule files."""

from __future__ import annotations

from importlib.resources import files

from lakeladder.plans.environment import Environment
from lakeladder.rules import ConformRule, JoinRule, parse_rules, get_rules_for_target


def conform_rules(env: Environment, *tables: str) -> list[ConformRule]:
    """Return the conform rules for the given silver tables, or for all six by default."""
    rules = parse_rules(ConformRule, _read_resource("conform.csv"), env.name)
    return [
        rule for table in tables for rule in get_rules_for_target(rules, table)
    ] or rules


def join_rules(env: Environment) -> list[JoinRule]:
    """Return the rules that enrich customers with their country and orders with their customer."""
    return parse_rules(JoinRule, _read_resource("enrich.csv"), env.name)


def _read_resource(name: str) -> str:
    return files(__name__).joinpath(name).read_text(encoding="utf-8")
