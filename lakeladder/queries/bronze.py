"""Jobs that ingest landing files into bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeladder.operators.audit import union_with_label
from lakeladder.plans.environment import Environment
from lakeladder.queries.snapshot import (
    TITLE_FOLDER,
    bronze_environment,
    restore_deliveries,
)
from lakeladder.shop import bronze
from lakeladder.sources.landing import archived_name
from lakeladder.streaming.ingest import ingest_all


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the country, currency and town folders into bronze tables and return their union."""
    env = Environment.scratch(spark)
    landing_dir = restore_deliveries(
        env, data_dir, "landing_country", "landing_currency", "landing_towns"
    )
    tables = ingest_all(env.warehouse, bronze.ingest_rules(env, landing_dir))
    return union_with_label(tables, "table_name").drop("ExtractedAt")


def bronze_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four file-based bronze tables and return row and distinct ID counts for each."""
    env = Environment.scratch(spark)
    landing_dir = restore_deliveries(
        env, data_dir, "customer_export", "book_export", "book_orders"
    )
    id_columns = {
        "customers": "customer_id",
        "orders": "order_id",
        "books": "book_id",
        "books_unparsed": "_c0",
    }
    counts = {
        name: df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct(id_columns[name]).alias("id_count"),
        )
        for name, df in bronze.load_file_tables(env, landing_dir).items()
    }
    return union_with_label(counts, "table_name")


def bronze_customers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines customer export, keeping non-object lines in ``corrupt_record``."""
    env = Environment.scratch(spark)
    landing_dir = restore_deliveries(env, data_dir, "customer_export")
    customers_df = bronze.load_customers(env, f"{landing_dir}/{bronze.CUSTOMER_FOLDER}")
    return customers_df.select(*bronze.CUSTOMER_FIELDS, "corrupt_record")


def bronze_books_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load semicolon-delimited catalogue exports with a fixed schema, skipping unrelated data."""
    env = Environment.scratch(spark)
    landing_dir = restore_deliveries(env, data_dir, "book_export")
    return bronze.load_books(env, f"{landing_dir}/{bronze.BOOK_FOLDER}")


def bronze_books_unparsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV folder with default options and return the first column for inspection."""
    env = Environment.scratch(spark)
    landing_dir = restore_deliveries(env, data_dir, "book_export")
    return bronze.load_unparsed_books(
        env, f"{landing_dir}/{bronze.BOOK_FOLDER}"
    ).select("_c0")


def bronze_books_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load forthcoming titles from small JSON arrays; a malformed file yields one ``corrupt`` row."""
    env = Environment.scratch(spark)
    landing_dir = restore_deliveries(env, data_dir, "book_json_files")
    titles_df = bronze.load_forthcoming_titles(env, f"{landing_dir}/{TITLE_FOLDER}")
    return titles_df.withColumn("file_name", archived_name(F.col("file_name")))


def customer_email_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's email address and the URL of its domain."""
    return bronze.customer_domains(bronze_environment(spark, data_dir, "customers"))
