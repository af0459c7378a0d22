"""The shop's streaming jobs. Each processes the available new data and returns its output table."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.json_text import parse_json_object
from lakeladder.functions.text import is_non_blank, trim_to_null
from lakeladder.functions.times import parse_iso_time, utc_day
from lakeladder.operators.conform import conform, stamp
from lakeladder.operators.enrich import enrich
from lakeladder.operators.versions import latest_per_key
from lakeladder.plans.environment import Environment
from lakeladder.plans.stages import apply_fills
from lakeladder.rules import get_rules_for_target
from lakeladder.session import cached, configured
from lakeladder.shop.catalogue import filter_valid_changes
from lakeladder.shop.rules import conform_rules, join_rules
from lakeladder.shop.silver import shop_fills
from lakeladder.sources.warehouse import compact_partitions
from lakeladder.streaming.batches import MicroBatch, for_each_batch
from lakeladder.streaming.lateness import route_late_rows
from lakeladder.streaming.merges import KeyedTable
from lakeladder.streaming.runs import LARGE_STATE_CONF

# Parse books as strings first, so a type mismatch in one element does not fail the whole order.
FEED_ORDER_SCHEMA = (
    "order_id bigint, order_timestamp string, customer_id bigint, quantity int, total double, "
    "books array<string>"
)
FEED_BOOK_SCHEMA = "book_id string, quantity int, subtotal double"

_BOOK_FIELDS = ["book_id", "title", "author", "category", "price"]


def parse_order_feed(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``raw_line`` into typed order fields and add a validation ``status``."""
    status = (
        F.when(F.isnull("order"), "malformed")
        .when(F.isnull("order_id"), "no_id")
        .when(F.isnull("order_timestamp"), "bad_time")
        .when(F.zeroifnull("quantity") < 1, "bad_quantity")
        .otherwise("ok")
    )
    return (
        lines.filter(is_non_blank("raw_line"))
        .withColumn("order", parse_json_object("raw_line", FEED_ORDER_SCHEMA))
        .select("*", "order.*")
        .withColumn("order_timestamp", parse_iso_time("order_timestamp"))
        .withColumn(
            "books",
            F.transform("books", lambda book: F.from_json(book, FEED_BOOK_SCHEMA)),
        )
        .withColumn("status", status)
        .drop("order")
    )


def split_order_feed(env: Environment, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append valid orders to ``feed_orders`` and invalid raw lines to ``feed_quarantine``."""
    valid_table = env.silver("feed_orders")
    quarantine_table = env.silver("feed_quarantine")

    def route_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as df:
            batch.append(
                valid_table, df.filter("status = 'ok'").drop("raw_line", "status")
            )
            batch.append(
                quarantine_table, compact_partitions(df.filter("status != 'ok'"))
            )

    for_each_batch(
        env.warehouse,
        parse_order_feed(lines),
        env.checkpoint("order_feed"),
        route_batch,
    )
    return env.warehouse.read(valid_table), env.warehouse.read(quarantine_table)


def enrich_landed_orders(env: Environment, orders: DataFrame) -> DataFrame:
    """Append new orders to ``orders_cust_stream`` using the batch job's conform and join rules."""
    table = env.silver("orders_cust_stream")
    joins = get_rules_for_target(join_rules(env), "orders")

    def append_enriched(batch: MicroBatch) -> None:
        conformed_df = stamp(conform(batch.rows, conform_rules(env, "orders")))
        batch.append(table, enrich(conformed_df, joins, env.warehouse.read))

    for_each_batch(
        env.warehouse, orders, env.checkpoint("orders_cust_stream"), append_enriched
    )
    return env.warehouse.read(table)


def append_unseen_towns(env: Environment, towns: DataFrame) -> DataFrame:
    """Trim, fill and deduplicate landed towns, and append the new ones to ``towns_distinct``.

    There is no watermark, so duplicates are dropped however late they arrive. Deduplication uses
    the stream's state store and never scans the target table.
    """
    table = env.silver("towns_distinct")
    filled_df = apply_fills(
        conform(towns, conform_rules(env, "towns")), shop_fills()["towns"]
    )
    with configured(env.spark, LARGE_STATE_CONF):
        for_each_batch(
            env.warehouse,
            filled_df.select("country", "town", "cod_town").dropDuplicates(),
            env.checkpoint("towns_distinct"),
            lambda batch: batch.append(table, batch.rows),
        )
    return env.warehouse.read(table)


def upsert_orders(env: Environment, orders: DataFrame) -> DataFrame:
    """Upsert each order's last delivered version and its send count into ``orders_current``."""
    deduplicate = partial(
        latest_per_key,
        key="order_id",
        order=["delivery_no", "order_timestamp", "total", "quantity", "customer_id"],
        first_delivery=F.min("first_delivery"),
        times_sent=F.sum("times_sent"),
    )
    table = KeyedTable(env.silver("orders_current"), "order_id", deduplicate)
    for_each_batch(
        env.warehouse,
        orders.selectExpr("*", "delivery_no AS first_delivery", "1L AS times_sent"),
        env.checkpoint("orders_current"),
        lambda batch: batch.merge(table, batch.rows),
    )
    return table.read(env.warehouse)


def merge_book_changes(env: Environment, changes: DataFrame) -> DataFrame:
    """Merge the change feed into ``catalogue``, seeded from bronze, and return the active books.

    Deletes leave a tombstone marked ``deleted``, so an older, out-of-order change cannot restore
    the book. Bronze rows have no change metadata, so the highest-priced row per book is kept.
    """
    deduplicate = partial(
        latest_per_key, key="book_id", order=["changed_at", "change_id", "price"]
    )
    table = KeyedTable(env.silver("catalogue"), "book_id", deduplicate)
    if not env.warehouse.exists(table.name):
        books = env.read_bronze("books").withColumn("book_id", trim_to_null("book_id"))
        initial_snapshot = books.select(_BOOK_FIELDS).selectExpr(
            "*",
            "timestamp(null) AS changed_at",
            "bigint(null) AS change_id",
            "false AS deleted",
        )
        table.merge(env.warehouse, initial_snapshot)

    for_each_batch(
        env.warehouse,
        filter_valid_changes(changes).select(
            *_BOOK_FIELDS, "changed_at", "change_id", "deleted"
        ),
        env.checkpoint("catalogue"),
        lambda batch: batch.merge(table, batch.rows),
    )
    return table.read(env.warehouse).filter(~F.col("deleted"))


def update_daily_sales(env: Environment, orders: DataFrame) -> DataFrame:
    """Keep ``daily_sales`` up to date, correcting past days when late orders arrive.

    There is no watermark, since late orders must never be dropped; the state is one row per day.
    """
    table = env.silver("daily_sales")
    totals = (
        conform(orders.dropna(subset="order_timestamp"), conform_rules(env, "orders"))
        .groupBy(utc_day("order_timestamp").alias("order_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("quantity")).alias("quantity_sum"),
            F.zeroifnull(F.sum("total")).alias("total_sum"),
            F.max("delivery_no").alias("last_delivery"),
        )
    )
    for_each_batch(
        env.warehouse,
        totals,
        env.checkpoint("daily_sales"),
        lambda batch: env.warehouse.replace(table, batch.rows),
        output_mode="complete",
    )
    return env.warehouse.read(table)


def split_late_orders(
    env: Environment,
    orders: DataFrame,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Append orders to ``orders_on_time`` or to ``orders_late``, and return the late ones."""
    on_time_table = env.silver("orders_on_time")
    late_table = env.silver("orders_late")

    def route_batch(batch: MicroBatch) -> None:
        route_late_rows(
            batch,
            on_time_table,
            late_table,
            "order_timestamp",
            "delivery_no",
            allowed_lateness,
        )

    for_each_batch(env.warehouse, orders, env.checkpoint("orders_late"), route_batch)
    return env.warehouse.read(late_table)
