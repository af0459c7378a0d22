"""Sales by each book's current category, updated incrementally from the order and change feeds.

A micro-batch affects its own orders and earlier orders for books whose category it changes. Their
previous contribution is subtracted from the totals and their new one is added. Stored orders are
scanned to find them, but unaffected orders are not aggregated or rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.json_text import parse_json_object
from lakeladder.functions.text import trim_to_null
from lakeladder.operators.audit import union_with_label
from lakeladder.operators.joins import filter_by_keys, lookup_join
from lakeladder.operators.versions import diff_by_key, latest_per_key
from lakeladder.plans.environment import Environment
from lakeladder.session import run_in_parallel, materialize
from lakeladder.shop.catalogue import filter_valid_changes
from lakeladder.streaming.batches import MicroBatch, for_each_batch
from lakeladder.streaming.merges import KeyedTable

_COUNT_COLUMNS = ["sale_count", "order_count"]


def update_category_sales(
    env: Environment, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Ingest both raw streams and return the updated ``category_sales`` table.

    Books with no changes use their category from the bronze books table. For duplicate order ids,
    the last line is used. The result is independent of batch order and size.
    """
    warehouse = env.warehouse
    totals = env.silver("category_totals")
    report = env.silver("category_sales")
    orders = _make_keyed_table(env.silver("feed_sales"), "order_id", ["line_id"])
    books = _make_keyed_table(
        env.silver("book_categories"), "book_id", ["changed_at", "change_id"]
    )
    empty_orders = _extract_orders(
        env.spark.range(0).selectExpr("id AS line_id", "'' AS raw_line")
    )
    initial_categories = _get_initial_categories(env.read_bronze("books"))
    for table, df in ((orders, empty_orders), (books, initial_categories)):
        if not warehouse.exists(table.name):
            table.merge(warehouse, df)
    if not warehouse.exists(totals):
        empty_sales = _get_signed_sales(empty_orders, 1).withColumn(
            "category", F.lit(None).cast("string")
        )
        warehouse.replace(totals, _sum_amounts(_to_exact_amounts(empty_sales)))
    if not warehouse.exists(report):
        warehouse.replace(report, _summarize_by_category(warehouse.read(totals)))

    def process_batch(batch: MicroBatch) -> None:
        new_lines, new_changes = (
            batch.rows.filter(F.col("_feed") == feed).select(f"{feed}.*")
            for feed in feeds
        )
        order_updates = materialize(orders.combine(_extract_orders(new_lines)))
        book_updates = materialize(
            books.combine(_extract_category_changes(new_changes))
        )
        # Update the totals first: the deltas depend on the other tables' pre-merge state.
        if not batch.is_in(totals):
            deltas = _to_exact_amounts(
                _compute_sales_deltas(env, orders, books, order_updates, book_updates)
            )
            batch.replace(
                totals, _sum_amounts(warehouse.read(totals).unionByName(deltas))
            )
        writes = [
            partial(batch.append, env.bronze("order_feed"), new_lines),
            partial(batch.append, env.bronze("book_changes"), new_changes),
            partial(batch.merge, orders, order_updates),
            partial(batch.merge, books, book_updates),
            partial(
                warehouse.replace,
                report,
                _summarize_by_category(warehouse.read(totals)),
            ),
        ]
        run_in_parallel(env.spark, writes)

    feeds = {"line": lines, "change": changes}
    nested = {feed: df.select(F.struct("*").alias(feed)) for feed, df in feeds.items()}
    for_each_batch(
        warehouse,
        union_with_label(nested, "_feed"),
        env.checkpoint("category_sales"),
        process_batch,
    )
    return warehouse.read(report)


def _make_keyed_table(table: str, key: str, order: list[str]) -> KeyedTable:
    return KeyedTable(table, key, partial(latest_per_key, key=key, order=order))


def _extract_orders(lines: DataFrame) -> DataFrame:
    order = parse_json_object("raw_line", "order_id bigint, books array<string>").alias(
        "order"
    )
    parse_sale = partial(parse_json_object, schema="book_id string, subtotal double")
    sales = F.array_compact(
        F.transform("order.books", lambda sale_json: parse_sale(sale_json))
    )
    return lines.select("line_id", order).select(
        "order.order_id", "line_id", sales.alias("sales")
    )


def _extract_category_changes(changes: DataFrame) -> DataFrame:
    category = "if(deleted, null, trim(category)) AS category"
    return filter_valid_changes(changes).selectExpr(
        "book_id", category, "changed_at", "change_id"
    )


def _get_initial_categories(books: DataFrame) -> DataFrame:
    return (
        books.groupBy(trim_to_null("book_id").alias("book_id"))
        .agg(F.min(trim_to_null("category")).alias("category"))
        .selectExpr("*", "timestamp(null) AS changed_at", "bigint(null) AS change_id")
    )


def _get_signed_sales(orders: DataFrame, sign: int) -> DataFrame:
    sales = orders.select("order_id", F.lit(sign).alias("sign"), F.inline("sales"))
    return sales.withColumn("book_id", F.trim("book_id"))


def _compute_sales_deltas(
    env: Environment,
    orders: KeyedTable,
    books: KeyedTable,
    order_updates: DataFrame,
    book_updates: DataFrame,
) -> DataFrame:
    """Return the affected orders' sales before (``sign`` -1) and after (``sign`` 1) the batch."""
    warehouse = env.warehouse

    def get_category_versions(keys: DataFrame) -> list[DataFrame]:
        old = materialize(books.read_keys(warehouse, keys))
        new = books.combine(old.union(book_updates))
        return [df.select("book_id", "category") for df in (old, new)]

    recategorized = diff_by_key(*get_category_versions(book_updates), "book_id").filter(
        "NOT old.category <=> new.category"
    )
    existing_sales = _get_signed_sales(warehouse.read(orders.name), 1)
    stale_ids = filter_by_keys(existing_sales, recategorized, "book_id").select(
        "order_id"
    )
    old_orders = materialize(
        orders.read_keys(warehouse, stale_ids.union(order_updates.select("order_id")))
    )
    sales = materialize(
        _get_signed_sales(old_orders, -1).union(
            _get_signed_sales(orders.combine(old_orders.union(order_updates)), 1)
        )
    )

    lookup = union_with_label(dict(zip((-1, 1), get_category_versions(sales))), "sign")
    join_key = F.struct("sign", "book_id").alias("filing")
    return materialize(
        lookup_join(sales, lookup.select(join_key, "category"), "filing", join_key)
    )


def _to_exact_amounts(sales: DataFrame) -> DataFrame:
    """Return signed counts, and subtotals as a decimal mantissa (``digits``) and ``power`` of ten.

    Unlike doubles, these can be subtracted from a running sum exactly, regardless of magnitude.
    """
    amounts = sales.withColumn(
        "power", F.expr("nvl(floor(log10(abs(subtotal))), 0)")
    ).selectExpr(
        "category",
        "greatest(least(power, 309), -300) AS power",
        "sign AS sale_count",
        """sign * cast(if(power > 308, signum(subtotal),
            subtotal / pow(10, greatest(power, -300))) AS decimal(20, 17)) AS digits""",
    )
    orders = sales.select("category", "order_id", "sign").distinct()
    order_counts = orders.selectExpr("category", "0 AS power", "sign AS order_count")
    return amounts.unionByName(order_counts, allowMissingColumns=True)


def _sum_amounts(amounts: DataFrame) -> DataFrame:
    mantissa_sum = F.sum("digits").cast("decimal(38, 17)").alias("digits")
    counts = [F.zeroifnull(F.sum(c)).alias(c) for c in _COUNT_COLUMNS]
    totals = amounts.groupBy("category", "power").agg(*counts, mantissa_sum)
    return totals.filter("sale_count > 0 OR order_count > 0")


def _summarize_by_category(totals: DataFrame) -> DataFrame:
    revenue = F.expr("nvl(sum(digits * pow(10, power)), 0) AS revenue")
    return totals.groupBy("category").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS), revenue
    )
