"""Queries that enrich silver tables using join rules, covering every join type."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeladder.functions.text import match_key
from lakeladder.functions.times import EXTRACTED_AT_COLUMN
from lakeladder.operators.audit import union_with_label
from lakeladder.plans.environment import Environment
from lakeladder.plans.stages import enrich_all, enrich_table
from lakeladder.queries.snapshot import (
    read_table,
    restore_deliveries,
    silver_environment,
)
from lakeladder.rules import JoinRule
from lakeladder.session import materialize
from lakeladder.shop.bronze import CUSTOMER_FOLDER, read_customer_export
from lakeladder.shop.customers import normalize_identities
from lakeladder.shop.orders import explode_order_lines
from lakeladder.shop.rules import join_rules

# Order total bands: name, lower bound (inclusive), upper bound (exclusive).
TOTAL_BANDS = [
    ("small", 0, 20),
    ("medium", 20, 100),
    ("large", 100, 1000),
    ("bulk", 1000, 1000000),
]

_SAME_CUSTOMER = "orders.customer_id = customers.customer_id"


def enrich_customers_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich customers by joining the filled country table on country code."""
    env = silver_environment(spark, data_dir, "customers", "country", filled=True)
    return enrich_table(env.warehouse, join_rules(env), "customers").select(
        "customer_id",
        "email",
        "profile.address.city",
        "iso_code",
        "row_id",
        "country",
        "citizens",
        "continent",
        "oceans",
        "country_code",
    )


def enrich_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich orders with customer details."""
    env = silver_environment(spark, data_dir, "orders", "customers")
    return enrich_table(env.warehouse, join_rules(env), "orders").select(
        "order_id",
        "order_timestamp",
        "customer_id",
        "quantity",
        "total",
        F.array_size("books").alias("line_count"),
        "customer_id_customers",
        "email",
        "profile.first_name",
        "profile.last_name",
        "profile.address.city",
        "updated",
        "iso_code",
    )


def silver_enrich_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each table in the join rule file; count its rows and customers per country code."""
    env = silver_environment(
        spark, data_dir, "orders", "customers", "country", filled=True
    )
    tables = {
        name.rpartition(".")[2]: df.select("iso_code", "customer_id")
        for name, df in enrich_all(env.warehouse, join_rules(env)).items()
    }
    return (
        union_with_label(tables, "table_name")
        .groupBy("table_name", "iso_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )


def enrich_left_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to customers, keeping orders with no matching customer."""
    env = silver_environment(spark, data_dir, "orders", "customers")
    orders = _build_enriched_table(
        env, "orders", ("left", "customers", "customers", _SAME_CUSTOMER)
    )
    return orders.select(
        "order_id", "customer_id", "total", "customer_id_customers", "email", "iso_code"
    )


def enrich_anti_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no matching customer, which an inner join would silently drop."""
    env = silver_environment(spark, data_dir, "orders", "customers")
    orphan_orders = _build_enriched_table(
        env, "orders", ("left_anti", "customers", "customers", _SAME_CUSTOMER)
    )
    return orphan_orders.select(
        "order_id", "order_timestamp", "customer_id", "total", "delivery_no"
    )


def enrich_semi_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least one order, using a semi join to avoid duplicating rows."""
    env = silver_environment(spark, data_dir, "orders", "customers")
    buyers = _build_enriched_table(
        env, "customers", ("left_semi", "orders", "orders", _SAME_CUSTOMER)
    )
    return buyers.select("customer_id", "email", "iso_code")


def enrich_right_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join order lines to books, keeping books with no sales."""
    env = silver_environment(spark, data_dir, "books")
    order_lines = explode_order_lines(
        read_table(spark, data_dir, "book_orders"), "order_id"
    )
    env.warehouse.provide(env.silver("lines"), order_lines)
    sales = _build_enriched_table(
        env,
        "lines",
        ("right", "books", "catalogue", "lines.book_id = catalogue.book_id"),
    )
    return sales.select(
        "order_id", "book_id", "subtotal", "book_id_catalogue", "title", "category"
    )


def enrich_full_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join towns to the airport lookup to expose unmatched rows on either side."""
    env = silver_environment(spark, data_dir, "towns")
    airports = read_table(spark, data_dir, "town_codes")
    trimmed = airports.select(
        [F.trim(column).alias(column) for column in airports.columns]
    )
    env.warehouse.provide(env.silver("airports"), trimmed)
    condition = "lower(towns.town) = lower(lookup.town) AND towns.town != ''"
    towns = _build_enriched_table(
        env, "towns", ("full", "airports", "lookup", condition)
    )
    return towns.select("row_id", "town", "cod_town", "town_lookup", "airport_code")


def enrich_cross_book_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join books with markets, where each distinct continent is a market."""
    env = silver_environment(spark, data_dir, "books", "country")
    markets = env.read_silver("country").select(match_key("continent").alias("market"))
    env.warehouse.provide(env.silver("markets"), markets.dropna().distinct())
    listings = _build_enriched_table(env, "books", ("cross", "markets", "markets", ""))
    return listings.select("book_id", "title", "market")


def enrich_time_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed within 30 days after the customer record was updated."""
    env = silver_environment(spark, data_dir, "orders", "customers")
    ordered_at = "unix_micros(orders.order_timestamp)"
    updated_at = "unix_micros(customers.updated)"
    in_range = f"{ordered_at} >= {updated_at} AND {ordered_at} < {updated_at} + 720 * 3600000000"
    condition = f"{_SAME_CUSTOMER} AND {in_range}"
    orders = _build_enriched_table(
        env, "orders", ("inner", "customers", "customers", condition)
    )
    return orders.select(
        "order_id", "order_timestamp", "customer_id", "email", "updated"
    )


def enrich_total_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a size band using a non-equi join on its total."""
    env = silver_environment(spark, data_dir, "orders")
    bands = pa.table(list(zip(*TOTAL_BANDS)), names=["band", "band_from", "band_to"])
    schema = "band string, band_from int, band_to int"
    env.warehouse.provide(env.silver("bands"), spark.createDataFrame(bands, schema))
    condition = "orders.total >= bands.band_from AND orders.total < bands.band_to"
    orders = _build_enriched_table(env, "orders", ("left", "bands", "bands", condition))
    return orders.select("order_id", "total", "band", "band_from")


def enrich_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to towns on a composite key of address country and city."""
    env = silver_environment(spark, data_dir, "customers", "towns")
    address = "customers.profile.address"
    condition = f"{address}.country = towns.country AND {address}.city = towns.town"
    return _build_enriched_table(
        env, "customers", ("left", "towns", "towns", condition)
    ).selectExpr(
        "customer_id",
        "profile.address.country AS address_country",
        "profile.address.city",
        "row_id",
        "country",
        "town",
        "cod_town",
    )


def enrich_either_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join exported customers to existing customers on either customer ID or email."""
    env = silver_environment(spark, data_dir, "customers")
    landing_dir = restore_deliveries(env, data_dir, "customer_export")
    export = read_customer_export(spark, f"{landing_dir}/{CUSTOMER_FOLDER}")
    existing = env.read_silver("customers").select("customer_id", "email", "iso_code")
    incoming = export.filter("corrupt_record IS NULL").select("customer_id", "email")
    for name, df in {"sent": incoming, "standing": existing}.items():
        env.warehouse.provide(
            env.silver(name), materialize(normalize_identities(df, existing))
        )
    condition = "sent.customer_id = standing.customer_id OR sent.email = standing.email"
    return _build_enriched_table(
        env, "sent", ("left", "standing", "standing", condition)
    ).drop(EXTRACTED_AT_COLUMN)


def enrich_chain_orders_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to customers, then to countries on the customer's country code."""
    env = silver_environment(spark, data_dir, "orders", "customers", "country")
    return _build_enriched_table(
        env,
        "orders",
        ("inner", "customers", "customers", _SAME_CUSTOMER),
        ("left", "country", "country", "customers.iso_code = country.country_code"),
    ).select(
        "order_id",
        "delivery_no",
        "customer_id",
        "customer_id_customers",
        "iso_code",
        "row_id",
        "delivery_no_country",
        "country",
        "continent",
    )


def enrich_same_table_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to the country table twice: by assigned market and by home address."""
    env = silver_environment(spark, data_dir, "customers", "country")
    return _build_enriched_table(
        env,
        "customers",
        ("left", "country", "market", "customers.iso_code = market.country_code"),
        ("left", "country", "home", "customers.profile.address.country = home.country"),
    ).selectExpr(
        "customer_id",
        "iso_code",
        "profile.address.country AS address_country",
        "row_id",
        "country",
        "continent",
        "row_id_home",
        "country_home",
        "continent_home",
    )


def _build_enriched_table(
    env: Environment, target: str, *joins: tuple[str, str, str, str]
) -> DataFrame:
    """Write an enriched silver table, given joins as (type, table, alias, condition) tuples."""
    rules = [
        JoinRule(
            target_table=env.silver(target),
            join_table=env.silver(table),
            join_alias=alias,
            join_type=join_type,
            join_condition=condition,
            enriched_table_name=env.silver(f"{target}_enriched"),
        )
        for join_type, table, alias, condition in joins
    ]
    return enrich_table(env.warehouse, rules, target)
