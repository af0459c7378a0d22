"""Curated shop tables and reports: current records, history, order lines and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeladder.plans.environment import Environment
from lakeladder.queries.snapshot import (
    bronze_environment,
    read_table,
    restore_deliveries,
)
from lakeladder.shop import catalogue, customers, geography, orders
from lakeladder.shop.bronze import BOOK_FOLDER, CUSTOMER_FOLDER
from lakeladder.shop.silver import read_conformed


def customers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, so joins to orders do not fan out."""
    env = bronze_environment(spark, data_dir, "customers")
    return customers.build_current_customers(env).selectExpr(
        "bigint(customer_id) AS customer_id",
        "email",
        "profile.address.city",
        "updated",
        "iso_code",
        "row_count",
    )


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming export into the existing customers, ignoring stale export records."""
    env = bronze_environment(spark, data_dir, "customers")
    landing_dir = restore_deliveries(env, data_dir, "customer_export")
    merged_df = customers.merge_customer_export(env, f"{landing_dir}/{CUSTOMER_FOLDER}")
    return merged_df.select("customer_id", "email", "updated", "iso_code", "action")


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer ID to an identity group linked by shared email addresses."""
    return customers.resolve_identities(read_table(spark, data_dir, "shop_customers"))


def book_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the books that loading the incoming catalogue export would add, remove or reprice."""
    landing_dir = restore_deliveries(
        Environment.scratch(spark), data_dir, "book_export"
    )
    books_df = read_table(spark, data_dir, "shop_books")
    return catalogue.diff_book_export(books_df, f"{landing_dir}/{BOOK_FOLDER}")


def book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each book with its validity period (SCD Type 2)."""
    changes_df = read_table(spark, data_dir, "book_changes")
    return catalogue.build_book_history(Environment.scratch(spark), changes_df)


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country with its latest code, latest currency quote and town count."""
    env = bronze_environment(spark, data_dir, "country", "currency", "towns")
    return geography.build_country_dimension(env)


def order_lines_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order line, enriched with book title, category and customer country."""
    env = bronze_environment(spark, data_dir, "orders", "books", "customers")
    return orders.build_order_lines(env)


def order_lines_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its book's list price as of the order timestamp."""
    changes_df = read_table(spark, data_dir, "book_changes")
    return orders.lines_with_list_price(
        read_table(spark, data_dir, "book_orders"), changes_df
    )


def price_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book price period, count the orders containing the book and the total orders."""
    changes_df = read_table(spark, data_dir, "book_changes")
    return orders.count_orders_per_price_period(
        read_table(spark, data_dir, "book_orders"), changes_df
    )


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, joined to the customer version as of the order timestamp."""
    env = bronze_environment(spark, data_dir, "orders", "customers")
    orders_df = read_conformed(env, "orders").select(
        "order_id", "order_timestamp", "customer_id", "total"
    )
    return customers.with_customer_at_order_time(env, orders_df)


def sales_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, customer count and revenue by customer country and book category."""
    return orders.summarize_sales(
        read_table(spark, data_dir, "book_orders"),
        read_table(spark, data_dir, "shop_customers"),
        read_table(spark, data_dir, "shop_books"),
    )
