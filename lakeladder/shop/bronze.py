"""The shop's bronze tables: three streamed from landing folders, four loaded from exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeladder.functions.sql_functions import register_choice, register_email_url
from lakeladder.plans.environment import Environment
from lakeladder.rules import IngestRule
from lakeladder.session import run_in_parallel
from lakeladder.shop.lookups import COUNTRY_CODES
from lakeladder.sources.files import (
    read_delimited,
    read_files,
    read_json_arrays,
    read_json_lines,
    read_plain_csv,
)
from lakeladder.sources.warehouse import compact_partitions

STREAMED_TABLES = ("country", "currency", "towns")

# Source subfolders, file patterns and schemas.
CUSTOMER_FOLDER = "customers-json"
ORDER_FOLDER = "orders"
BOOK_FOLDER = "books-csv"
BOOK_EXPORT_GLOB = "export_*.csv"
BOOK_SCHEMA = (
    "book_id string, title string, author string, category string, price double"
)
TITLE_SCHEMA = "book_id bigint, title string, author string, price double"
CUSTOMER_FIELDS = ("customer_id", "email", "profile", "updated")


def ingest_rules(env: Environment, landing_path: str, *tables: str) -> list[IngestRule]:
    """Build streaming ingest rules for the given tables, defaulting to ``STREAMED_TABLES``."""
    return [
        IngestRule(
            table_name=table,
            landing_path=landing_path,
            checkpoint_path=env.checkpoint("ingest"),
            schema_name=env.bronze_schema,
        )
        for table in tables or STREAMED_TABLES
    ]


def load_file_tables(
    env: Environment, source: str, *, seed: int = 0, single_pass: bool = False
) -> dict[str, DataFrame]:
    """Create or replace customers, orders, books_unparsed and books from a source folder.

    Customers are then rewritten with an ``iso_code``, and orders are reloaded to pick up files that
    landed in the meantime. With ``single_pass`` every table is written once: ``iso_code`` is added
    before the write, and late-arriving order files are left for the next load.
    """
    customer_folder = f"{source}/{CUSTOMER_FOLDER}"
    order_folder = f"{source}/{ORDER_FOLDER}"

    def ingest_customers() -> DataFrame:
        if single_pass:
            export = read_customer_export(env.spark, customer_folder)
            return _overwrite_bronze_table(
                env, "customers", _with_iso_codes(env, export, seed)
            )
        load_customers(env, customer_folder)
        return assign_iso_codes(env, seed)

    def ingest_orders() -> DataFrame:
        orders = load_orders(env, order_folder)
        return orders if single_pass else reload_orders(env, order_folder)

    loaders = {
        "customers": ingest_customers,
        "orders": ingest_orders,
        "books_unparsed": lambda: load_unparsed_books(env, f"{source}/{BOOK_FOLDER}"),
        "books": lambda: load_books(env, f"{source}/{BOOK_FOLDER}"),
    }
    return dict(zip(loaders, run_in_parallel(env.spark, loaders.values())))


def load_customers(env: Environment, folder: str) -> DataFrame:
    """Load JSON Lines customer files with all their fields, preserving corrupt records."""
    return _overwrite_bronze_table(
        env, "customers", read_customer_export(env.spark, folder)
    )


def load_orders(env: Environment, folder: str) -> DataFrame:
    """Create or replace the orders table from Parquet files, merging their schemas."""
    return _overwrite_bronze_table(env, "orders", _read_order_files(env, folder))


def reload_orders(env: Environment, folder: str) -> DataFrame:
    """Overwrite the orders table's rows from a folder, preserving the table definition."""
    env.warehouse.replace_rows(env.bronze("orders"), _read_order_files(env, folder))
    return env.read_bronze("orders")


def load_books(env: Environment, folder: str) -> DataFrame:
    """Load the catalogue exports and register them as the temp view ``book_export_<env>``."""
    view = f"book_export_{env.name}"
    read_book_export(env.spark, folder).createOrReplaceTempView(view)
    return _overwrite_bronze_table(env, "books", env.spark.sql(f"SELECT * FROM {view}"))


def load_unparsed_books(env: Environment, folder: str) -> DataFrame:
    """Load all CSV files, including non-exports, with default reader options for inspection."""
    return _overwrite_bronze_table(
        env, "books_unparsed", read_plain_csv(env.spark, folder)
    )


def load_forthcoming_titles(env: Environment, folder: str) -> DataFrame:
    """Load forthcoming titles from many small JSON array files, compacting them on write."""
    titles = read_json_arrays(env.spark, folder, TITLE_SCHEMA)
    return _overwrite_bronze_table(
        env, "forthcoming_titles", compact_partitions(titles)
    )


def read_customer_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_json_lines(spark, folder, expected=CUSTOMER_FIELDS)


def read_book_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_delimited(spark, folder, BOOK_EXPORT_GLOB, BOOK_SCHEMA, separator=";")


def register_functions(env: Environment, seed: int = 0) -> None:
    """Register the SQL functions ``get_url_<env>(email)`` and ``get_country_<env>(key)``."""
    register_email_url(env.spark, f"get_url_{env.name}")
    register_choice(
        env.spark, f"get_country_{env.name}", list(COUNTRY_CODES.values()), seed
    )


def assign_iso_codes(env: Environment, seed: int = 0) -> DataFrame:
    """Overwrite the customers table, adding an ``iso_code`` sampled from the shop's countries.

    Sampling is deterministic per id, so a customer keeps the same code across versions and loads.
    """
    return _overwrite_bronze_table(
        env, "customers", _with_iso_codes(env, env.read_bronze("customers"), seed)
    )


def customer_domains(env: Environment) -> DataFrame:
    """Return each customer's ``email`` and the URL of its ``domain``."""
    register_email_url(env.spark, f"get_url_{env.name}")
    customers = env.read_bronze("customers")
    return customers.selectExpr("email", f"get_url_{env.name}(email) AS domain")


def _read_order_files(env: Environment, folder: str) -> DataFrame:
    return read_files(env.spark, folder, "parquet", mergeSchema="true")


def _with_iso_codes(env: Environment, customers: DataFrame, seed: int) -> DataFrame:
    register_functions(env, seed)
    iso_expr = f"get_country_{env.name}(coalesce(trim(string(customer_id)), to_json(struct(*))))"
    return customers.drop("iso_code").selectExpr("*", f"{iso_expr} AS iso_code")


def _overwrite_bronze_table(env: Environment, table: str, df: DataFrame) -> DataFrame:
    return env.store(env.bronze(table), df)
