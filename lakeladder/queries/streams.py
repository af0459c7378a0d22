"""Streaming queries, each run until it has processed all of the snapshot's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeladder.plans.environment import Environment
from lakeladder.queries.snapshot import (
    bronze_environment,
    silver_environment,
    stream_table,
)
from lakeladder.shop import streams
from lakeladder.shop.category_sales import update_category_sales


def stream_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON order feed and return its valid and quarantined rows with a status."""
    lines = stream_table(spark, data_dir, "order_feed")
    accepted, quarantined = streams.split_order_feed(Environment.scratch(spark), lines)
    return (
        accepted.withColumn("status", F.lit("ok"))
        .unionByName(quarantined, allowMissingColumns=True)
        .select(
            "line_id",
            "status",
            "order_id",
            "order_timestamp",
            "customer_id",
            "quantity",
            "total",
            F.array_size("books").alias("line_count"),
        )
    )


def stream_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform orders and join them to customers incrementally, without rebuilding the table."""
    env = silver_environment(spark, data_dir, "customers")
    return streams.enrich_landed_orders(
        env, stream_table(spark, data_dir, "book_orders")
    ).select(
        "order_id",
        "order_timestamp",
        "delivery_no",
        "customer_id",
        "total",
        "email",
        "profile.address.city",
        "iso_code",
    )


def stream_dedup_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream towns directly to silver, trimming text, filling missing values and deduplicating."""
    towns = stream_table(spark, data_dir, "landing_towns")
    deduplicated = streams.append_unseen_towns(Environment.scratch(spark), towns)
    return deduplicated.select("country", "town", "cod_town")


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each order, tracking its first delivery and send count."""
    orders = stream_table(spark, data_dir, "book_orders")
    return streams.upsert_orders(Environment.scratch(spark), orders).select(
        "order_id",
        "order_timestamp",
        "customer_id",
        "quantity",
        "total",
        "delivery_no",
        "first_delivery",
        "times_sent",
    )


def stream_book_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes, including late arrivals, into the existing catalogue."""
    env = bronze_environment(spark, data_dir, "books")
    catalogue = streams.merge_book_changes(
        env, stream_table(spark, data_dir, "book_changes")
    )
    return catalogue.select(
        "book_id", "title", "author", "category", "price", "change_id"
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and sums per UTC day, updating past days when late orders arrive."""
    orders = stream_table(spark, data_dir, "book_orders")
    return streams.update_daily_sales(Environment.scratch(spark), orders)


def stream_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders more than a day older than the maximum event time of earlier deliveries."""
    orders = stream_table(spark, data_dir, "book_orders")
    late_orders = streams.split_late_orders(Environment.scratch(spark), orders)
    return late_orders.select(
        "order_id", "order_timestamp", "delivery_no", "seen_until"
    )


def feeds_to_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by each book's current category from the order and book change feeds."""
    feeds = [
        stream_table(spark, data_dir, feed) for feed in ("order_feed", "book_changes")
    ]
    return update_category_sales(bronze_environment(spark, data_dir, "books"), *feeds)
