"""Helpers for reading a snapshot of the raw tables and building scratch environments from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeladder.plans.environment import Environment
from lakeladder.plans.stages import apply_fills
from lakeladder.session import run_in_parallel
from lakeladder.shop.bronze import BOOK_FOLDER, CUSTOMER_FOLDER, ORDER_FOLDER
from lakeladder.shop.silver import read_conformed, shop_fills
from lakeladder.sources.landing import (
    land_lines,
    land_named_lines,
    land_named_texts,
    land_rows,
)
from lakeladder.sources.storage import escape_glob
from lakeladder.streaming.runs import read_parquet_stream

TITLE_FOLDER = "titles-json"

# Maps each bronze table to its source table in the snapshot.
BRONZE_TABLES = {
    "country": "landing_country",
    "currency": "landing_currency",
    "towns": "landing_towns",
    "books": "shop_books",
    "customers": "shop_customers",
    "orders": "book_orders",
}

# Maps each archived table to the writer for its original file format and its landing subfolder.
_LANDING_SOURCES = {
    "landing_country": (land_rows, "tables/country"),
    "landing_currency": (land_rows, "tables/currency"),
    "landing_towns": (land_rows, "tables/towns"),
    "events": (land_rows, "tables/events"),
    "book_orders": (land_rows, ORDER_FOLDER),
    "customer_export": (land_lines, CUSTOMER_FOLDER),
    "book_export": (land_named_lines, BOOK_FOLDER),
    "book_json_files": (land_named_texts, TITLE_FOLDER),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table as a stream.

    The braces make the path a glob, so it can match either a file or a directory.
    """
    return read_parquet_stream(
        spark, f"{escape_glob(str(data_dir))}/{{{name}.parquet}}"
    )


def bronze_environment(spark: SparkSession, data_dir: str, *tables: str) -> Environment:
    """Create a scratch environment that reads the given bronze tables from the snapshot."""
    env = Environment.scratch(spark)
    for table in tables:
        env.warehouse.provide(
            env.bronze(table), read_table(spark, data_dir, BRONZE_TABLES[table])
        )
    return env


def silver_environment(
    spark: SparkSession, data_dir: str, *tables: str, filled: bool = False
) -> Environment:
    """Extend ``bronze_environment`` with silver tables, conformed and optionally filled on read."""
    env = bronze_environment(spark, data_dir, *tables)
    fills = shop_fills() if filled else {}
    for table in tables:
        df = apply_fills(read_conformed(env, table), fills.get(table, ()))
        env.warehouse.provide(env.silver(table), df)
    return env


def restore_deliveries(env: Environment, data_dir: str, *tables: str) -> str:
    """Restore archived tables to their original file formats and return the landing directory."""
    landing_dir = env.folder("landing")

    def restore_table(table: str) -> None:
        write_files, subfolder = _LANDING_SOURCES[table]
        write_files(
            read_table(env.spark, data_dir, table), f"{landing_dir}/{subfolder}"
        )

    run_in_parallel(env.spark, [partial(restore_table, table) for table in tables])
    return landing_dir
