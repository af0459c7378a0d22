"""Incremental conform runs must match a full rebuild without rewriting existing files."""

from dataclasses import replace

import pytest

from lakeladder.operators.fill import Fill, fill_at_random, fill_from_table
from lakeladder.plans.stages import conform_table
from lakeladder.rules import ConformRule
from lakeladder.shop.bronze import ingest_rules
from lakeladder.sources.landing import land_rows
from lakeladder.sources.warehouse import Warehouse
from lakeladder.streaming.ingest import ingest_table
from tests.support import Stop, assert_rows, make_df, inject_failure


@pytest.fixture
def rule(env):
    return ConformRule(
        source_schema=env.bronze_schema,
        source_table="quotes",
        source_column_name="value",
        target_schema=env.silver_schema,
        target_table="quotes",
        partition_column="ExtractedAt",
        cast_type="int",
    )


@pytest.fixture
def deliver(spark, env):
    [ingest_rule] = ingest_rules(env, env.folder("landing"), "quotes")

    def land_and_ingest(*rows, columns="value string", reset=False):
        land_rows(make_df(spark, columns, rows), ingest_rule.source_folder)
        ingest_table(env.warehouse, ingest_rule, reset=reset)

    return land_and_ingest


def update(env, rule, fills=(), **options):
    return conform_table(
        env.warehouse, [rule], "quotes", fills, incremental=True, **options
    )


def test_incremental_load_preserves_existing_files(env, rule, deliver, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    deliver(" 1", "x")
    first_files = set(update(env, rule).inputFiles())
    deliver("2")
    second_files = set(update(env, rule).inputFiles())
    unchanged_df = update(env, rule)
    assert first_files < second_files == set(unchanged_df.inputFiles())
    assert_rows(unchanged_df.select("value"), [1, None, 2])


def test_changed_rules_or_fills_trigger_rebuild(env, rule, deliver):
    deliver("7.5")
    assert_rows(update(env, rule).select("value"), [None])
    for fill_value in (3, 4):
        fills = [Fill("value", fill_at_random, low=fill_value, high=fill_value)]
        assert_rows(update(env, rule, fills).select("value"), [fill_value])
    assert_rows(update(env, replace(rule, cast_type="double")).select("value"), [7.5])


def test_lookup_triggers_rebuild_only_when_contents_change(spark, env, rule, deliver):
    deliver(("1", "Roma", None), columns="value string, town string, code string")
    files_by_run = []
    for code in ("CIA", "FCO", "FCO"):
        lookup_df = make_df(spark, "town string, code string", [("Roma", code)])
        silver_df = update(
            env, rule, [Fill("code", fill_from_table, key="town", lookup=lookup_df)]
        )
        assert_rows(silver_df.select("code"), [code])
        files_by_run.append(silver_df.inputFiles())
    assert files_by_run[0] != files_by_run[1] == files_by_run[2]


def test_new_column_or_source_reset_triggers_rebuild(env, rule, deliver):
    deliver("1")
    update(env, rule)
    deliver(("2", "a"), columns="value string, note string")
    assert_rows(update(env, rule).select("value", "note"), [(1, None), (2, "a")])
    deliver("3", reset=True)
    assert_rows(update(env, rule).select("value"), [1, 2, 3])


def test_source_not_managed_by_ingest_triggers_full_rebuild(spark, env, rule):
    for value in (1, 2):
        env.store(rule.source, make_df(spark, "value string", [str(value)]))
        assert_rows(update(env, rule).select("value"), [value])


def test_failure_between_quarantine_and_silver_writes_creates_no_duplicates(
    env, rule, deliver, monkeypatch
):
    deliver("1", "x")
    update(env, rule, quarantine=True)
    deliver("2", "y")
    inject_failure(monkeypatch, Warehouse, "publish", after=True)
    with pytest.raises(Stop):
        update(env, rule, quarantine=True)
    assert_rows(update(env, rule, quarantine=True).select("value"), [1, 2])
    assert_rows(env.read_silver("quotes_quarantine").select("value"), ["x", "y"])
