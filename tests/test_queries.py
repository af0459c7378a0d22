"""Check each query against its reference SQL, or its documented bounds if results can vary."""

import math
import statistics
from collections import Counter, defaultdict
from inspect import isfunction

import pytest

from lakeladder.queries import (
    audits,
    audits_sql,
    bronze,
    bronze_sql,
    curated,
    curated_sql,
    enrich,
    enrich_sql,
    fill,
    fill_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
)
from tests.odd_snapshot import write_edge_case_snapshot
from tests.support import assert_matches_sql, collect_rows, run_sql


def queries_with_sql(module, sql_module):
    """Map each public query name in a module to its function and reference SQL (or None)."""
    return {
        name: (query, getattr(sql_module, name.upper(), None))
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    **queries_with_sql(audits, audits_sql),
    **queries_with_sql(bronze, bronze_sql),
    **queries_with_sql(curated, curated_sql),
    **queries_with_sql(enrich, enrich_sql),
    **queries_with_sql(fill, fill_sql),
    **queries_with_sql(silver, silver_sql),
    **queries_with_sql(streams, streams_sql),
}


@pytest.mark.parametrize("name", [name for name, (_, sql) in QUERIES.items() if sql])
def test_query_matches_reference_sql(spark, snapshot, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, snapshot), sql, snapshot)


def test_every_query_without_sql_has_dedicated_test():
    without_sql = [name for name, (_, sql) in QUERIES.items() if not sql]
    assert [name for name in without_sql if f"test_{name}" not in globals()] == []


def test_silver_currency(spark, snapshot):
    quotes = silver.silver_currency(spark, snapshot)
    assert_matches_sql(quotes.drop("value"), silver_sql.QUOTES_BEFORE_FILL, snapshot)
    pairs = collect_rows(quotes.select("parsed_value", "value"))
    imputed = [value for parsed, value in pairs if parsed is None]
    assert all(parsed in (None, value) for parsed, value in pairs)
    assert 5 <= min(imputed) and max(imputed) <= 100
    assert abs(statistics.mean(imputed) - 52) <= 170 / math.sqrt(len(imputed))


def test_fill_currency_median(spark, snapshot):
    quotes = fill.fill_currency_median(spark, snapshot)
    before_fill_sql = f"""
        SELECT row_id, lower(currency) AS currency, parsed_value
        FROM ({silver_sql.QUOTES_BEFORE_FILL})
    """
    assert_matches_sql(quotes.drop("value"), before_fill_sql, snapshot)
    observed = defaultdict(list)
    imputed = defaultdict(set)
    for _, currency, parsed, value in collect_rows(quotes):
        assert parsed in (None, value)
        if parsed is None:
            imputed[currency].add(value)
        elif currency:
            observed[currency].append(parsed)
    for currency, (median,) in imputed.items():
        values = observed[currency]
        assert median in (values or [None])
        assert sum(value < median for value in values) <= 0.51 * len(values)
        assert sum(value > median for value in values) <= 0.51 * len(values)


def test_fill_method_backtest(spark, snapshot):
    results = {
        row.method: row for row in fill.fill_method_backtest(spark, snapshot).collect()
    }
    [hidden_count] = {row.hidden_count for row in results.values()}
    assert set(results) == {"random", "median", "last_known"}
    assert results["random"].filled_count == hidden_count > 0
    assert all(row.filled_count <= hidden_count for row in results.values())


def test_approx_column_profile(spark, snapshot):
    exact = {
        row[:4]: row[4]
        for row in collect_rows(run_sql(audits_sql.COLUMN_COUNTS, snapshot))
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(audits.approx_column_profile(spark, snapshot))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_suggested_keys_include_known_shop_join_keys(spark, data_root):
    suggestions = {
        row[:2]
        for row in collect_rows(audits.suggest_join_keys(spark, data_root / "sf0.01"))
    }
    assert suggestions >= {
        ("country.country_code", "customers.iso_code"),
        ("customers.customer_id", "orders.customer_id"),
        ("books.book_id", "orders.books[].book_id"),
    }


def test_approx_hot_join_keys(spark, snapshot):
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(audits.approx_hot_join_keys(spark, snapshot))
    }
    for key, value, count, total in collect_rows(
        run_sql(audits_sql.JOIN_KEY_COUNTS, snapshot)
    ):
        estimate = estimates.pop((key, value), None)
        total = int(total)
        if estimate is None:
            assert count < 0.005 * total
        else:
            assert count >= 0.004 * total and abs(estimate - count) <= 0.001 * total
    assert not estimates


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_fill_book_category_learned(spark, data_root, size):
    data_dir = str(data_root / size)
    result = fill.fill_book_category_learned(spark, data_dir)
    labels_sql = """
        SELECT book_id, title, lower(nullif(trim(category, ' '), '')) AS label FROM shop_books
    """
    assert_matches_sql(result.select("book_id", "title", "label"), labels_sql, data_dir)

    books = result.collect()
    labelled = [book for book in books if book.label]
    holdout = [book for book in books if book.held_out]
    majority_baseline = max(Counter(book.label for book in holdout).values()) / len(
        holdout
    )
    assert_no_split_leakage(labelled, holdout)
    assert (
        statistics.mean(book.predicted == book.label for book in holdout)
        >= majority_baseline + 0.25
    )
    assert {book.predicted for book in books} <= {
        b.label for b in labelled if not b.held_out
    }
    assert all(book.filled_category == (book.label or book.predicted) for book in books)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_fill_book_price_learned(spark, data_root, size):
    data_dir = str(data_root / size)
    result = fill.fill_book_price_learned(spark, data_dir)
    assert_matches_sql(
        result.select("book_id", "price"),
        "SELECT book_id, price FROM shop_books",
        data_dir,
    )

    books = result.collect()
    priced = [book for book in books if book.price]
    holdout = [book for book in books if book.held_out]
    median = statistics.median(book.price for book in priced)
    total_abs_error = sum(abs(book.predicted - book.price) for book in holdout)
    assert_no_split_leakage(priced, holdout)
    assert total_abs_error <= 0.7 * sum(abs(median - book.price) for book in holdout)
    assert all(0 < book.predicted < math.inf for book in books)
    assert all(book.filled_price == (book.price or book.predicted) for book in books)


def test_model_imputation_handles_edge_case_books(spark, odd_snapshot):
    assert all(
        book.predicted
        for book in fill.fill_book_category_learned(spark, odd_snapshot).collect()
    )
    for book in fill.fill_book_price_learned(spark, odd_snapshot).collect():
        assert 0 < book.predicted < math.inf and 0 < book.filled_price < math.inf


@pytest.mark.parametrize(
    "name",
    [
        "bronze_books_json_arrays",
        "stream_late_orders",
        "stream_book_changes_merge",
        "order_lines_price_as_of",
        "price_period_sales",
        "feeds_to_category_sales",
        "customer_identity_groups",
        "fill_book_price_learned",
        "approx_hot_join_keys",
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    query, _ = QUERIES[name]
    assert query(spark, write_edge_case_snapshot(tmp_path, empty=True)).count() == 0


def assert_no_split_leakage(labelled, tested):
    assert 0.15 <= len(tested) / len(labelled) <= 0.25
    assert set(tested) <= set(labelled)
    assert not {b.book_id for b in tested} & {
        b.book_id for b in labelled if not b.held_out
    }
