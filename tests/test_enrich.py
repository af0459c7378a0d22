from datetime import datetime

import pytest

from lakeladder.errors import RuleError
from lakeladder.plans.stages import enrich_all, enrich_table, build_enriched_df
from lakeladder.rules import JoinRule
from tests.support import assert_rows, make_df, get_physical_plan

FIXED_TIMESTAMP = datetime(2025, 1, 1)


@pytest.fixture
def join(spark, env):
    """Register three small silver tables and return a JoinRule factory for them."""
    tables = {
        "orders": make_df(
            spark,
            "id int, id_type string, buyer int, ExtractedAt timestamp",
            [(1, "web", 7, FIXED_TIMESTAMP)],
        ),
        "people": make_df(
            spark,
            "ID int, id_type string, home struct<code:string>",
            [(7, "web", ("ES",))],
        ),
        "country": make_df(
            spark,
            "code string, Country string, ExtractedAt timestamp",
            [("ES", "España", FIXED_TIMESTAMP)],
        ),
    }
    for name, df in tables.items():
        env.warehouse.provide(env.silver(name), df)

    def make_rule(table, alias, condition, target="orders", **overrides):
        base_fields = dict(
            target_table=env.silver(target),
            join_table=env.silver(table),
            join_alias=alias,
        )
        return JoinRule(
            **base_fields | dict(join_type="left", join_condition=condition) | overrides
        )

    return make_rule


def test_case_insensitive_column_collisions_get_alias_suffix(env, join):
    rule = join(
        "people", "p", "o.buyer = p.id AND o.id_type = P.id_type", join_source_alias="o"
    )
    result = build_enriched_df(env.warehouse, [rule], "orders", stamped=False)
    assert result.columns == [
        "id",
        "id_type",
        "buyer",
        "ExtractedAt",
        "ID_p",
        "id_type_p",
        "home",
    ]
    assert_rows(result, [(1, "web", 7, FIXED_TIMESTAMP, 7, "web", ("ES",))])


def test_join_condition_can_reference_earlier_aliases_and_output_columns(env, join):
    rules = [
        join("people", "p", "buyer = p.id"),
        join(
            "country",
            "country",
            "p.home.code = country.code AND ID_p = p.id",
            join_source_alias="p",
        ),
        join("country", "again", "country.country = again.country AND orders.id = 1"),
    ]
    result = build_enriched_df(env.warehouse, rules, "orders")
    assert_rows(result.select("Country", "Country_again"), [("España", "España")])


def test_enrich_refreshes_timestamp_and_uses_first_rule_output_name(env, join):
    rules = [
        join("country", "c", "c.code = 'ES'", enriched_table_name=env.silver("first")),
        join(
            "people",
            "p",
            "buyer = p.id",
            enriched_table_name=env.silver("second"),
            join_type="semi",
        ),
    ]
    [row] = enrich_table(env.warehouse, rules, "orders").collect()
    assert row.ExtractedAt > row.ExtractedAt_c
    assert "home" not in row and env.warehouse.tables(env.silver_schema) == [
        env.silver("first")
    ]


@pytest.mark.parametrize("key", ["id", "person"])
def test_in_place_enrichment_is_idempotent(spark, env, join, key):
    env.warehouse.provide(env.silver("people"), make_df(spark, f"{key} int", [7, 7]))
    rule = join("people", "p", f"orders.buyer = p.{key}")
    source_df = env.warehouse.read(rule.target)
    for restore_source in (True, False, True):
        if restore_source:
            env.warehouse.replace(rule.target, source_df)
        enriched_df = enrich_table(env.warehouse, [rule], "orders", stamped=False)
        assert_rows(enriched_df, [(1, "web", 7, FIXED_TIMESTAMP, 7)] * 2)
    with pytest.raises(RuleError, match="already holds"):
        enrich_table(env.warehouse, [rule, join("country", "c", "true")], "orders")


def test_rejects_duplicate_alias(env, join):
    with pytest.raises(RuleError, match="alias p twice"):
        build_enriched_df(
            env.warehouse,
            [join("people", "p", "true"), join("country", "p", "true")],
            "orders",
        )


def test_target_can_join_previously_enriched_table(env, join):
    rules = [
        join(
            "country",
            "c",
            "home.code = c.code",
            "people",
            enriched_table_name=env.silver("placed"),
        ),
        join("placed", "p", "buyer = p.id", enriched_table_name=env.silver("final")),
    ]
    assert_rows(
        enrich_all(env.warehouse, rules)[env.silver("final")].select("Country"),
        ["España"],
    )


def test_aliases_preserve_column_pruning_and_predicate_pushdown(
    spark, env, join, data_root
):
    for name, source in {"orders": "book_orders", "people": "shop_customers"}.items():
        env.warehouse.provide(
            env.silver(name),
            spark.read.parquet(f"{data_root}/sf0.001/{source}.parquet"),
        )
    rule = join(
        "people", "p", "orders.customer_id = p.customer_id AND p.iso_code = 'ES'"
    )
    plan = get_physical_plan(
        build_enriched_df(env.warehouse, [rule], "orders").select("order_id", "email")
    )
    assert "struct<order_id:bigint,customer_id:bigint>" in plan
    assert "EqualTo(iso_code,ES)" in plan and "profile" not in plan
