import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from lakeladder.cli import main
from lakeladder.plans.environment import Environment
from lakeladder.queries.snapshot import (
    bronze_environment,
    read_table,
    restore_deliveries,
)
from lakeladder.shop import pipeline
from lakeladder.shop.bronze import assign_iso_codes, load_orders
from lakeladder.shop.catch_up import get_actions_since, enrich_orders_incrementally
from lakeladder.shop.customers import merge_customer_export
from lakeladder.shop.lookups import COUNTRY_CODES
from lakeladder.shop.orders import (
    DAILY_ORDERS_TABLE,
    daily_order_report,
    refresh_daily_orders,
)
from lakeladder.shop.pipeline import run_pipeline
from lakeladder.sources.landing import land_rows
from lakeladder.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    assert_rows,
    get_parquet_mtimes,
    make_df,
    collect_rows,
    inject_failure,
)

SILVER_TABLES = [
    "books",
    "country",
    "currency",
    "customers",
    "customers_silver",
    "orders",
    "orders_cust_silver",
    "towns",
]


@pytest.fixture(scope="module")
def landing(spark, odd_snapshot):
    streamed = ("landing_country", "landing_currency", "landing_towns")
    exported = ("customer_export", "book_export", "book_orders")
    return restore_deliveries(
        Environment.scratch(spark), odd_snapshot, *streamed, *exported
    )


@pytest.fixture(scope="module")
def undisturbed(spark, landing):
    env = Environment.scratch(spark)
    run_pipeline(env, landing, landing)
    return env


def collect_silver_tables(env):
    """Collect the rows of every silver table, excluding the ExtractedAt timestamp columns."""
    assert env.warehouse.tables(env.silver_schema) == [
        env.silver(name) for name in SILVER_TABLES
    ]
    tables = [env.read_silver(name) for name in SILVER_TABLES]
    return [
        Counter(collect_rows(df.drop(*(c for c in df.columns if "ExtractedAt" in c))))
        for df in tables
    ]


def test_pipeline_fills_missing_values_in_silver(undisturbed):
    assert undisturbed.read_silver("currency").filter("value IS NULL").count() == 0
    for table, row_filter, filled_condition in [
        ("country", "country = 'Suiza'", "country_code = 'CH' AND oceans != ''"),
        ("towns", "town = 'ROMA'", "cod_town != ''"),
    ]:
        df = undisturbed.read_silver(table).filter(row_filter)
        assert df.count() == df.filter(filled_condition).count() > 0


def test_restart_after_failure_produces_same_tables(
    env, landing, undisturbed, monkeypatch
):
    inject_failure(monkeypatch, Warehouse, "publish", call=10)
    with pytest.raises(Stop):
        run_pipeline(env, landing, landing)
    assert not env.warehouse.exists(env.silver("orders_cust_silver"))
    run_pipeline(env, landing, landing)
    assert collect_silver_tables(env) == collect_silver_tables(undisturbed)


def test_failed_load_skips_downstream_stages(env, landing, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        pipeline.run_pipeline(env, landing, source=str(tmp_path))
    assert env.warehouse.tables(env.silver_schema) == []


def test_stages_run_individually_in_isolated_environment(
    spark, landing, undisturbed, capsys
):
    env = Environment(f"{undisturbed.name}_b", undisturbed.warehouse)
    original_version = undisturbed.warehouse.version(undisturbed.silver("orders"))
    for command in [
        ["ingest", "--landing", landing],
        ["load", "--source", landing],
        ["conform"],
        ["fill"],
        ["enrich"],
        ["unused"],
    ]:
        main(["--warehouse", env.warehouse.root, "--env", env.name, *command], spark)

    assert collect_silver_tables(env) == collect_silver_tables(undisturbed)
    assert (
        undisturbed.warehouse.version(undisturbed.silver("orders")) == original_version
    )
    replaced_tables = sorted(
        line.split("/")[-2] for line in capsys.readouterr().out.splitlines()
    )
    assert replaced_tables == ["country", "currency", "customers", "orders", "towns"]


def test_iso_codes_are_uniform_deterministic_and_non_null(spark, env):
    def assign_codes(rows):
        env.store(
            env.bronze("customers"),
            make_df(spark, "customer_id bigint, email string", rows),
        )
        return Counter(collect_rows(assign_iso_codes(env)))

    rows = [(n, None) for n in range(900)] + [(1, "again"), (None, None)]
    result = assign_codes(rows)
    assert result == assign_codes(rows[::-1]) and result.total() == len(rows)
    code_counts = Counter(code for *_, code in result)
    assert code_counts == pytest.approx(
        dict.fromkeys(COUNTRY_CODES.values(), 100), abs=60
    )


def test_customer_export_merge_is_idempotent(spark, odd_snapshot, landing):
    env = bronze_environment(spark, odd_snapshot, "customers")
    first_merge = collect_rows(merge_customer_export(env, f"{landing}/customers-json"))
    assert {row[-1] for row in first_merge} == {"inserted", "updated", "kept"}
    second_merge = merge_customer_export(env, f"{landing}/customers-json")
    assert_rows(second_merge, [(*row[:-1], "kept") for row in first_merge])


@pytest.mark.parametrize("stop_after_publishing", [False, True])
def test_daily_refresh_is_append_only_and_idempotent(
    spark, env, odd_snapshot, monkeypatch, stop_after_publishing
):
    orders = read_table(spark, odd_snapshot, "book_orders")
    assert refresh_daily_orders(env, orders.limit(0)) is None
    assert refresh_daily_orders(env, orders.filter("delivery_no <= 8")) == 1
    old_files = get_parquet_mtimes(env.warehouse.root)
    old_paths = env.warehouse.version(env.silver(DAILY_ORDERS_TABLE)).partitions

    inject_failure(monkeypatch, Warehouse, "publish", after=stop_after_publishing)
    with pytest.raises(Stop):
        refresh_daily_orders(env, orders)
    refresh_daily_orders(env, orders)
    assert refresh_daily_orders(env, orders) is None

    totals = daily_order_report(env, 2).selectExpr("sum(row_count)", "sum(new_rows)")
    assert_rows(totals, [(orders.count(), orders.filter("delivery_no > 8").count())])
    assert old_files.items() <= get_parquet_mtimes(env.warehouse.root).items()
    assert (
        old_paths.items()
        <= env.warehouse.version(env.silver(DAILY_ORDERS_TABLE)).partitions.items()
    )


def test_delivery_arriving_in_parts_is_loaded_exactly_once(spark, env):
    early = [(1, 7, 1), (2, 7, 8), (3, 7, 9)]
    late = [(2, 7, 8), (4, 7, 8), (5, 7, 3)]
    refresh_daily_orders(env, make_orders_df(spark, early))
    assert refresh_daily_orders(env, make_orders_df(spark, early + late)) == 2
    assert refresh_daily_orders(env, make_orders_df(spark, late + early)) is None
    stored = env.read_silver(DAILY_ORDERS_TABLE).select("order_id", "load_no")
    assert_rows(stored, [(1, 1), (2, 1), (3, 1), (2, 2), (4, 2), (5, 2)])


@pytest.mark.parametrize("stop_after_publishing", [False, True])
def test_incremental_enrichment_updates_only_affected_orders_and_is_idempotent(
    spark, env, monkeypatch, stop_after_publishing
):
    def run_enrichment(orders, customers):
        schema = "customer_id bigint, email string, updated string"
        return enrich_orders_incrementally(
            env, make_orders_df(spark, orders), make_df(spark, schema, customers)
        )

    orders = [(10, 1, 1), (20, 2, 1), (20, 2, 1), (30, 3, 1), (40, None, 1)]
    first_run = run_enrichment(orders, [(1, "same", "2025-01-01"), (2, "old", None)])
    orders.append((11, 1, 2))
    customers = [
        (1, " same", "2025-01-01"),
        (1, "stale", None),
        (2, "other", None),
        (3, None, None),
    ]
    inject_failure(
        monkeypatch, Warehouse, "publish", call=3, after=stop_after_publishing
    )
    with pytest.raises(Stop):
        run_enrichment(orders, customers)
    run_enrichment(orders, customers)
    assert_rows(
        get_actions_since(env, first_run).select("order_id", "email", "action"),
        [(10, "same", "kept"), (11, "same", "inserted"), (30, None, "inserted")]
        + [(20, "other", "updated")] * 2,
    )


def test_customer_merge_adds_new_export_columns(spark, env, tmp_path):
    schema = "customer_id bigint, email string, profile string, updated string, iso_code string"
    existing_rows = [(n, None, None, "2025-01-02", "ES", "web") for n in (1, 2)]
    env.warehouse.provide(
        env.bronze("customers"), make_df(spark, f"{schema}, via string", existing_rows)
    )
    export_records = [
        {"customer_id": n, "updated": f"2025-01-0{n + 1}", "tier": n} for n in (1, 2, 3)
    ]
    (tmp_path / "export.json").write_text("\n".join(map(json.dumps, export_records)))
    assert_rows(
        merge_customer_export(env, str(tmp_path)).select(
            "customer_id", "iso_code", "via", "tier"
        ),
        [("1", "ES", "web", None), ("2", "ES", "web", "2"), ("3", None, None, "3")],
    )


def test_load_orders_merges_schemas_across_files(spark, env, tmp_path):
    for column in ("early", "late"):
        land_rows(make_df(spark, f"{column} int", [1]), str(tmp_path))
    assert_rows(
        load_orders(env, str(tmp_path)).select("early", "late"), [(1, None), (None, 1)]
    )


def make_orders_df(spark, rows):
    return make_df(
        spark, "order_id bigint, customer_id bigint, delivery_no int", rows
    ).selectExpr(
        "*",
        "timestamp'2025-01-01' AS order_timestamp",
        "1L AS quantity",
        "2D AS total",
        "array(named_struct('book_id', 'B', 'quantity', 1L, 'subtotal', 2D)) AS books",
    )
