"""Queries that conform bronze tables to silver using rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeladder.operators.audit import union_with_label
from lakeladder.operators.conform import explode_rejected_values
from lakeladder.operators.profile import count_missing_values
from lakeladder.plans.environment import Environment
from lakeladder.plans.stages import conform_all, conform_table, quarantine_table_name
from lakeladder.queries.snapshot import BRONZE_TABLES, bronze_environment
from lakeladder.rules import ConformRule, get_rules_for_target
from lakeladder.shop.geography import partition_towns_by_code
from lakeladder.shop.rules import conform_rules
from lakeladder.shop.silver import shop_fills


def silver_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver countries: trim text, set codes by exact name match and fill blank oceans."""
    return _build_silver(spark, data_dir, "country").select(
        "row_id", "country", "citizens", "continent", "oceans", "country_code"
    )


def silver_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver quotes as integers, filling nulls with random values.

    ``parsed_value`` holds the value before filling, to distinguish real from imputed quotes.
    """
    env = bronze_environment(spark, data_dir, "currency")
    rules = conform_rules(env, "currency")
    value_rule = next(rule for rule in rules if rule.source_column_name == "value")
    rules.append(replace(value_rule, target_column_name="parsed_value"))
    quotes = conform_table(env.warehouse, rules, "currency", shop_fills()["currency"])
    return quotes.select("row_id", "country", "currency", "parsed_value", "value")


def silver_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver towns: trim text and fill blank airport codes for major towns."""
    towns = _build_silver(spark, data_dir, "towns")
    return towns.select("row_id", "country", "town", "cod_town", "province")


def silver_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver books with every column as a trimmed string."""
    return _build_silver(spark, data_dir, "books").drop("ExtractedAt")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customers with ``updated`` parsed as a timestamp.

    The profile is stored as a nested struct and flattened in the returned DataFrame.
    """
    return _build_silver(spark, data_dir, "customers").select(
        "customer_id",
        "email",
        "profile.first_name",
        "profile.last_name",
        "profile.gender",
        "profile.address.*",
        "updated",
        "iso_code",
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders, casting amounts to integers and book structs to the declared schema."""
    return _build_silver(spark, data_dir, "orders").drop("ExtractedAt")


def silver_conform_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all six tables using the rule file; count null and empty values per rule column.

    A profile counts as null if its first name is null.
    """
    env = bronze_environment(spark, data_dir, *BRONZE_TABLES)
    rules = conform_rules(env)
    silver_tables = conform_all(env.warehouse, rules)

    def count_missing(table: str) -> DataFrame:
        df = silver_tables[env.silver(table)].select(
            [r.output_column for r in get_rules_for_target(rules, table)]
        )
        if table == "customers":
            df = df.withColumn(
                "profile", F.when(F.isnotnull("profile.first_name"), True)
            )
        return count_missing_values(df)

    return union_with_label(
        {table: count_missing(table) for table in BRONZE_TABLES}, "table_name"
    )


def conform_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows where a rule would convert a value to null; return the rejected values."""
    id_columns = {
        "currency": "row_id",
        "customers": "customer_id",
        "orders": "order_id",
    }
    env = bronze_environment(spark, data_dir, *id_columns)
    conform_all(env.warehouse, conform_rules(env, *id_columns), quarantine=True)
    rejected = {
        table: explode_rejected_values(
            env.warehouse.read(quarantine_table_name(env.silver(table))), id_column
        )
        for table, id_column in id_columns.items()
    }
    return union_with_label(rejected, "table_name")


def conform_explode_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders to one row per book using a rule; an order with no books keeps one row."""
    env = bronze_environment(spark, data_dir, "orders")
    fields = "book_id:STRING,quantity:INT,subtotal:DOUBLE"
    rule = _make_conform_rule(
        env, "orders", "books", cast_type="array_struct", struct_fields=fields
    )
    return conform_table(env.warehouse, [rule], "orders").selectExpr(
        "order_id",
        "order_timestamp",
        "customer_id",
        "books.book_id",
        "books.quantity AS book_quantity",
        "books.subtotal",
    )


def conform_array_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the books array two ways: reordering fields by name and renaming them by position."""
    env = bronze_environment(spark, data_dir, "orders")
    field_lists = {
        "name": "subtotal:DOUBLE,quantity:INT,book_id:STRING",
        "position": "sku:STRING,copies:INT,amount:INT",
    }
    rules = [
        _make_conform_rule(
            env,
            "orders",
            "books",
            f"by_{match_by}",
            struct_fields=fields,
            match_by=match_by,
        )
        for match_by, fields in field_lists.items()
    ]
    return conform_table(env.warehouse, rules, "orders").select(
        "order_id", "by_name", "by_position"
    )


def conform_cast_and_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and rename currency quote columns, preserving the rate's decimal places."""
    env = bronze_environment(spark, data_dir, "currency")
    rules = [
        _make_conform_rule(
            env, "currency", "delivery_no", "delivery", cast_type="STRING"
        ),
        _make_conform_rule(
            env, "currency", "country", "country_name", cast_type="string"
        ),
        _make_conform_rule(env, "currency", "currency", "currency_name"),
        _make_conform_rule(env, "currency", "value", "rate", cast_type="Double"),
    ]
    return conform_table(env.warehouse, rules, "currency")


def rewrite_partitioned_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a delivery-partitioned towns table in place with a new schema and partitioning."""
    env = bronze_environment(spark, data_dir, "towns")
    env.warehouse.replace(
        env.silver("towns"), env.read_bronze("towns"), ["delivery_no"]
    )
    return partition_towns_by_code(env, env.silver("towns")).select(
        "row_id", "delivery_no", "country", "town", "cod_town", "has_code"
    )


def _build_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    env = bronze_environment(spark, data_dir, table)
    return conform_table(
        env.warehouse, conform_rules(env), table, shop_fills().get(table, ())
    )


def _make_conform_rule(
    env: Environment,
    table: str,
    source_column: str,
    target_column: str = "",
    **options: str,
) -> ConformRule:
    return ConformRule(
        source_schema=env.bronze_schema,
        source_table=table,
        source_column_name=source_column,
        target_schema=env.silver_schema,
        target_table=table,
        target_column_name=target_column,
        **options,
    )
