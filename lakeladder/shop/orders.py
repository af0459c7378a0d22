"""Order lines, sales aggregates, order reconciliation and the incremental daily orders table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.casts import is_finite
from lakeladder.functions.text import match_key
from lakeladder.functions.times import utc_day
from lakeladder.operators.conform import conform
from lakeladder.operators.joins import lookup_join
from lakeladder.operators.ordered import as_of_join, count_events_in_periods
from lakeladder.operators.sizes import skew_sample
from lakeladder.operators.versions import latest_per_key
from lakeladder.plans.environment import Environment
from lakeladder.session import cached
from lakeladder.shop.catalogue import build_validity_periods, filter_valid_changes
from lakeladder.shop.customers import get_customer_countries
from lakeladder.shop.rules import conform_rules

DAILY_ORDERS_TABLE = "orders_by_day"
TOTAL_TOLERANCE = 0.005


def explode_order_lines(orders: DataFrame, *columns: str) -> DataFrame:
    """Return one row per order line with the order's ``columns``, ``line_no`` and line fields."""
    return (
        orders.select(*columns, F.posexplode("books").alias("place", "line"))
        .filter("line IS NOT NULL")
        .selectExpr(
            *columns,
            "place + 1 AS line_no",
            "trim(line.book_id) AS book_id",
            "line.quantity",
            "line.subtotal",
        )
    )


def build_order_lines(env: Environment) -> DataFrame:
    """Write ``order_lines``, enriched with book details and the customer's country.

    Books and customers are deduplicated by id first, so the joins do not fan out.
    """
    books = env.read_bronze("books").selectExpr(
        "trim(book_id) AS book_id",
        "trim(title) AS title",
        "trim(category) AS category",
        "price",
    )
    highest_priced_books = latest_per_key(
        books, "book_id", ["price", "title", "category"]
    ).drop("price")
    lines = explode_order_lines(env.read_bronze("orders"), "order_id", "customer_id")
    enriched_df = _with_country_and_book(
        lines, highest_priced_books, env.read_bronze("customers")
    )
    return env.store(env.silver("order_lines"), enriched_df)


def lines_with_list_price(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return order lines with the ``list_price`` as of the order time and its ``change_id``."""
    prices = filter_valid_changes(changes).selectExpr(
        "book_id", "changed_at", "change_id", "if(deleted, null, price) AS list_price"
    )
    lines = explode_order_lines(orders, "order_id", "order_timestamp").drop(
        "line_no", "quantity"
    )
    priced_lines = as_of_join(
        lines, prices, "book_id", "order_timestamp", "changed_at", "change_id"
    )
    return priced_lines.select(*lines.columns, "change.change_id", "change.list_price")


def count_orders_per_price_period(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each price period with its ``all_orders`` and ``orders_with_book`` counts."""
    # The empty string is never a valid book id, so it serves as the sentinel key for all orders.
    sentinel = F.array(F.lit(""))
    book_ids = F.coalesce(
        F.transform("books.book_id", lambda book_id: F.trim(book_id)), sentinel
    )
    events = orders.select(
        F.explode(F.array_union(book_ids, sentinel)), "order_timestamp"
    )
    periods = build_validity_periods(changes).drop("title", "category")
    keys = {"all_orders": F.lit(""), "orders_with_book": F.col("book_id")}
    return count_events_in_periods(periods, "valid_from", "valid_to", events, keys)


def summarize_sales(
    orders: DataFrame, customers: DataFrame, books: DataFrame
) -> DataFrame:
    """Aggregate lines, customers and revenue by country and category over deduplicated orders."""
    distinct_orders = orders.select("order_id", "customer_id", "books").distinct()
    categories = books.groupBy(F.trim("book_id").alias("book_id")).agg(
        F.min(match_key("category")).alias("category")
    )
    lines = explode_order_lines(distinct_orders, "customer_id")
    return (
        _with_country_and_book(
            lines, categories, customers, explode_order_lines(orders, "customer_id")
        )
        .groupBy("iso_code", "category")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum(_finite_or_zero(F.col("subtotal"))).alias("revenue"),
        )
    )


def find_unreconciled_orders(orders: DataFrame) -> DataFrame:
    """Return orders whose quantity or total differs from the sum of their valid line values."""
    line_quantity = F.aggregate(
        "books",
        F.lit(0).cast("bigint"),
        lambda acc, line: acc + F.zeroifnull(line["quantity"].try_cast("int")),
    )
    line_total = F.aggregate(
        "books", F.lit(0.0), lambda acc, line: acc + _finite_or_zero(line["subtotal"])
    )
    order_totals = orders.select(
        "order_id",
        "delivery_no",
        "quantity",
        F.zeroifnull(line_quantity).alias("line_quantity"),
        "total",
        F.zeroifnull(line_total).alias("line_total"),
    )
    within_tolerance = F.abs(F.col("total") - F.col("line_total")) <= TOTAL_TOLERANCE
    checks = {
        "quantity_ok": F.expr("quantity <=> line_quantity"),
        "total_ok": F.coalesce(within_tolerance, F.lit(False)),
    }
    return order_totals.withColumns(checks).filter("NOT (quantity_ok AND total_ok)")


def refresh_daily_orders(env: Environment, orders: DataFrame) -> int | None:
    """Conform newly landed orders and load them incrementally into ``orders_by_day``.

    The table is partitioned by date and load, so late-arriving orders never rewrite existing data.
    Each delivery's row count and checksum are committed with the rows. If they change, such as
    when a delivery lands in parts, its rows are diffed against the table, preserving duplicates.
    Returns the load number, or None if there was no new data.
    """
    warehouse = env.warehouse
    table = env.silver(DAILY_ORDERS_TABLE)
    load_state = warehouse.properties(table)
    loaded_deliveries = load_state.get("deliveries", {})
    delivery_stats = orders.groupBy("delivery_no").agg(
        F.count("*"), F.sum(F.hash("order_id"))
    )
    changed_deliveries = {
        str(number): stats
        for number, *stats in delivery_stats.collect()
        if loaded_deliveries.get(str(number)) != stats
    }
    if not changed_deliveries and warehouse.exists(table):
        return None

    def filter_by_delivery(df: DataFrame, delivery_numbers: Iterable[str]) -> DataFrame:
        return df.filter(
            F.col("delivery_no").isin([int(number) for number in delivery_numbers])
        )

    conformed_df = conform(orders, conform_rules(env, "orders"))
    # If the table has load state but no delivery stats, any delivery may be partially loaded.
    partial_deliveries = (
        changed_deliveries.keys() & (loaded_deliveries or changed_deliveries)
        if load_state
        else set()
    )
    new_df = filter_by_delivery(
        conformed_df, changed_deliveries.keys() - partial_deliveries
    )
    if partial_deliveries:
        existing_df = warehouse.read(table).select(conformed_df.columns)
        new_df = new_df.union(
            filter_by_delivery(conformed_df, partial_deliveries).exceptAll(
                filter_by_delivery(existing_df, partial_deliveries)
            )
        )

    load_no = load_state.get("last_load", 0) + 1
    new_df = new_df.withColumns(
        {"order_date": utc_day("order_timestamp"), "load_no": F.lit(load_no)}
    )
    new_state = (
        {"deliveries": loaded_deliveries | changed_deliveries, "last_load": load_no}
        if changed_deliveries
        else {}
    )
    write = warehouse.replace_partitions if load_state else warehouse.replace
    write(
        table,
        new_df.hint("rebalance", "order_date"),
        ["order_date", "load_no"],
        new_state,
    )
    return new_state.get("last_load")


def daily_order_report(env: Environment, load_no: int | None) -> DataFrame:
    """Summarize ``orders_by_day`` by date: row count, total, and rows added by ``load_no``."""
    return (
        env.read_silver(DAILY_ORDERS_TABLE)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum("total")).alias("total_sum"),
            F.count_if(F.col("load_no") == load_no).alias("new_rows"),
        )
    )


def _with_country_and_book(
    lines: DataFrame,
    books: DataFrame,
    customers: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join the customer's country code, then the book columns, to avoid shuffling book text."""
    join_keys = (lines if keys_from is None else keys_from).select(
        "customer_id", "book_id"
    )
    with cached(skew_sample(join_keys)) as sample:
        lines_with_country = lookup_join(
            lines, get_customer_countries(customers), "customer_id", keys_from=sample
        )
        enriched_df = lookup_join(
            lines_with_country, books, "book_id", keys_from=sample
        )
    return enriched_df.select(
        *lines.columns, *books.drop("book_id").columns, "iso_code"
    )


def _finite_or_zero(amount: Column) -> Column:
    return F.when(is_finite(amount), amount).otherwise(0.0)
