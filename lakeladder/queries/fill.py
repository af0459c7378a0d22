"""Queries that fill missing values from lookups, other rows and trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeladder.operators.audit import union_with_label
from lakeladder.operators.backtest import backtest_fills
from lakeladder.operators.conform import conform
from lakeladder.operators.fill import (
    Fill,
    fill_at_random,
    fill_with_mode,
    fill_forward,
    fill_from_map,
    fill_from_table,
    fill_with_median,
)
from lakeladder.plans.stages import conform_all
from lakeladder.queries.snapshot import bronze_environment, read_table
from lakeladder.shop.catalogue import learn_categories, learn_prices
from lakeladder.shop.geography import find_unmatched_towns
from lakeladder.shop.lookups import COUNTRY_CODES
from lakeladder.shop.rules import conform_rules
from lakeladder.shop.silver import (
    read_conformed,
    fill_blank_country_fields,
    fill_silver,
)


def silver_fill_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four fills on stored silver tables; return total, changed and non-null counts."""
    tables = ("country", "towns", "currency")
    env = bronze_environment(spark, data_dir, *tables)
    conform_all(env.warehouse, conform_rules(env, *tables))
    counts_by_column = {
        report.column_name: env.read_silver(table).agg(
            F.count("*").alias("row_count"),
            F.lit(report.changed_count).cast("bigint").alias("changed_count"),
            F.count(report.column_name).alias("non_null_count"),
        )
        for table, reports in fill_silver(env).items()
        for report in reports
    }
    return union_with_label(counts_by_column, "column_name")


def legacy_country_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank country codes and oceans in place, preserving existing values."""
    env = bronze_environment(spark, data_dir, "country")
    env.warehouse.replace(env.silver("country"), env.read_bronze("country"))
    countries, _ = fill_blank_country_fields(env.warehouse, env.silver("country"))
    return countries.select("row_id", "country", "country_code", "oceans")


def fill_blank_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank town codes from the large airport lookup, ignoring case and padding."""
    return _fill_towns_in_place(spark, data_dir, flag="filled")


def fill_overwrite_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set town codes from the airport lookup by exact name match, overwriting existing values."""
    return _fill_towns_in_place(
        spark, data_dir, flag="changed", overwrite=True, exact=True
    )


def fill_iso_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a customer's blank country code from the country in the profile's address."""
    env = bronze_environment(spark, data_dir, "customers")
    profile_rules = [
        rule for rule in conform_rules(env, "customers") if rule.parses_json
    ]
    customers = conform(env.read_bronze("customers"), profile_rules).selectExpr(
        "customer_id", "profile.address.country AS address_country", "iso_code"
    )
    fill = Fill("iso_code", fill_from_map, key="address_country", values=COUNTRY_CODES)
    return fill.flagged(customers, "filled")


def fill_from_own_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank town codes with the most frequent code for the same town."""
    towns = read_conformed(bronze_environment(spark, data_dir, "towns"), "towns")
    return fill_with_mode(
        towns.select("row_id", "town", "cod_town"), "cod_town", key="town"
    )


def fill_last_known_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing quotes within each country and record the source row ID."""
    quotes = read_conformed(
        bronze_environment(spark, data_dir, "currency"), "currency"
    ).drop("currency")
    filled = fill_forward(
        quotes, "value", "country", ["delivery_no", "row_id"], origin="row_id"
    )
    return filled.selectExpr(
        "row_id", "lower(country) AS country", "value", "source_row_id"
    )


def fill_currency_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing quotes with the approximate median for their currency."""
    quotes = read_conformed(
        bronze_environment(spark, data_dir, "currency"), "currency"
    ).selectExpr(
        "row_id", "lower(currency) AS currency", "value AS parsed_value", "value"
    )
    return fill_with_median(quotes, "value", key="currency")


def fill_method_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the random, median and forward fills on held-out quotes."""
    quotes = read_conformed(bronze_environment(spark, data_dir, "currency"), "currency")
    order_by = ["delivery_no", "row_id"]
    fills = {
        "random": Fill("value", fill_at_random, key=["row_id"]),
        "median": Fill("value", fill_with_median, key="currency"),
        "last_known": Fill(
            "value", fill_forward, key="country", order=order_by, origin="row_id"
        ),
    }
    return backtest_fills(quotes, fills, "row_id")


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report towns the airport lookup cannot fill, with a suggested spelling where available."""
    towns = read_table(spark, data_dir, "landing_towns")
    return find_unmatched_towns(towns, read_table(spark, data_dir, "town_codes"))


def fill_book_category_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank categories using a model trained on the titles and authors of other books."""
    return learn_categories(read_table(spark, data_dir, "shop_books")).select(
        "book_id", "title", "label", "held_out", "predicted", "filled_category"
    )


def fill_book_price_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices with predictions based on each book's category, author and title."""
    return learn_prices(read_table(spark, data_dir, "shop_books")).select(
        "book_id", "price", "held_out", "predicted", "filled_price"
    )


def _fill_towns_in_place(
    spark: SparkSession, data_dir: str, flag: str, **how: bool
) -> DataFrame:
    env = bronze_environment(spark, data_dir, "towns")
    table = env.silver("towns")
    towns = env.store(table, env.read_bronze("towns"))
    airports = read_table(spark, data_dir, "town_codes").select("town", "airport_code")
    fill = Fill("cod_town", fill_from_table, key="town", lookup=airports, **how)
    return env.store(table, fill.flagged(towns, flag)).select(
        "row_id", "town", "cod_town", flag
    )
