"""Data profiling and join cardinality reports for writing and validating rules."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeladder.operators.audit import (
    find_duplicate_keys,
    compute_join_size,
    match_histogram,
    union_with_label,
)
from lakeladder.operators.frequent import frequent_values
from lakeladder.operators.json_fields import json_fields
from lakeladder.operators.overlaps import find_overlapping_columns
from lakeladder.operators.profile import (
    profile_columns,
    detect_missing_value_drift,
    suggest_types,
)
from lakeladder.plans.stages import preview_conform
from lakeladder.queries.snapshot import BRONZE_TABLES, bronze_environment, read_table
from lakeladder.shop.orders import explode_order_lines, find_unreconciled_orders
from lakeladder.shop.rules import conform_rules

# Left and right (table, join key) pairs for the shop's two existing joins and one proposed join.
_JOINS = {
    "orders_customers": [
        ("book_orders", "customer_id"),
        ("shop_customers", "customer_id"),
    ],
    "customers_country": [
        ("shop_customers", "trim(iso_code)"),
        ("landing_country", "trim(country_code)"),
    ],
    "towns_currency": [
        ("landing_towns", "trim(country)"),
        ("landing_currency", "trim(country)"),
    ],
}


def enrichment_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each of the shop's inner joins would drop, keep or fan out."""
    joins = _read_join_keys(spark, data_dir, "orders_customers", "customers_country")
    return union_with_label(
        {name: match_histogram(*key_dfs) for name, key_dfs in joins.items()},
        "rule_name",
    )


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each join's expected row count to detect a join explosion before running it."""
    joins = _read_join_keys(spark, data_dir, *_JOINS)
    return union_with_label(
        {name: compute_join_size(*key_dfs) for name, key_dfs in joins.items()},
        "rule_name",
    )


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed customer and book join keys: all with frequency >= 0.5%, none below 0.4%."""
    orders_df = read_table(spark, data_dir, "book_orders")
    hot_keys = {
        key: frequent_values(df, F.col(key), min_share=0.0045, error=0.0004).selectExpr(
            "string(value) AS key_value", "estimate AS count_estimate"
        )
        for key, df in {
            "customer_id": orders_df,
            "book_id": explode_order_lines(orders_df),
        }.items()
    }
    return union_with_label(hot_keys, "key_name")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in bronze, distinguishing exact duplicates from conflicts."""
    business_keys = {
        "orders": "order_id",
        "customers": "customer_id",
        "books": "book_id",
        "country": "country_code",
    }
    duplicates = {
        table: find_duplicate_keys(
            read_table(spark, data_dir, BRONZE_TABLES[table]),
            key,
            ignore=["row_id", "delivery_no"],
        )
        for table, key in business_keys.items()
    }
    return union_with_label(duplicates, "table_name")


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose quantity or total does not match their order lines."""
    return find_unreconciled_orders(read_table(spark, data_dir, "book_orders"))


def suggest_cast_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a cast type for each raw string column from all of its values."""
    tables = ("landing_country", "landing_currency", "landing_towns", "shop_customers")
    suggestions = {
        table: suggest_types(read_table(spark, data_dir, table)) for table in tables
    }
    return union_with_label(suggestions, "table_name")


def suggest_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest join keys based on value overlap between columns of different bronze tables."""
    tables = {
        name: read_table(spark, data_dir, source).drop("row_id", "delivery_no")
        for name, source in BRONZE_TABLES.items()
    }
    return find_overlapping_columns(tables)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts and cardinality in bronze to help choose join and partition keys."""
    tables = ("book_orders", "shop_customers", "shop_books", "landing_towns")
    profiles = {
        table: profile_columns(read_table(spark, data_dir, table)) for table in tables
    }
    return union_with_label(profiles, "table_name")


def conform_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each conform rule would null, trim or round, to check rules before a run."""
    env = bronze_environment(spark, data_dir, *BRONZE_TABLES)
    effects_df = preview_conform(env.warehouse, conform_rules(env))
    return effects_df.withColumn("table_name", F.substring_index("table_name", ".", -1))


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing-value drift per column and delivery to detect changed or broken sources."""
    tables = (
        "landing_country",
        "landing_currency",
        "landing_towns",
        "book_orders",
        "book_changes",
    )
    reports = {
        name: detect_missing_value_drift(
            read_table(spark, data_dir, name), "delivery_no"
        )
        for name in tables
    }
    return union_with_label(reports, "table_name")


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field and type in the order feed, with the delivery it first appeared in."""
    fields_df = json_fields(
        read_table(spark, data_dir, "order_feed"), "raw_line", "delivery_no"
    )
    return fields_df.withColumnRenamed("first_seen", "first_delivery")


def _read_join_keys(
    spark: SparkSession, data_dir: str, *joins: str
) -> dict[str, list[DataFrame]]:
    read = cache(partial(read_table, spark, data_dir))
    return {
        name: [read(table).selectExpr(key) for table, key in _JOINS[name]]
        for name in joins
    }
