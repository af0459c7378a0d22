"""Book catalogue jobs: change feed validation, SCD Type 2 history, export diffs and imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.casts import is_finite
from lakeladder.functions.text import match_key, trim_to_null, words
from lakeladder.operators.learned import is_held_out, predict_amount, predict_label
from lakeladder.operators.ordered import with_next_time
from lakeladder.operators.versions import diff_by_key
from lakeladder.plans.environment import Environment
from lakeladder.session import materialize
from lakeladder.shop.bronze import read_book_export


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a book id, timestamp and valid type; replace the type with ``deleted``."""
    change_type = F.lower("change_type")
    return (
        changes.withColumn("book_id", trim_to_null("book_id"))
        .dropna(subset=["book_id", "changed_at"])
        .filter(change_type.isin("insert", "update", "delete"))
        .withColumn("deleted", change_type == "delete")
        .drop("change_type")
    )


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Return each book version with ``valid_from`` and ``valid_to`` (its next change, if any)."""
    valid_changes = filter_valid_changes(changes).select(
        "change_id", "book_id", "title", "category", "price", "deleted", "changed_at"
    )
    deduplicated = materialize(valid_changes.distinct())
    periods = with_next_time(
        deduplicated, "book_id", "changed_at", "change_id", "valid_to"
    )
    versions = periods.filter("NOT deleted").drop("deleted")
    return versions.withColumnRenamed("changed_at", "valid_from")


def build_book_history(env: Environment, changes: DataFrame) -> DataFrame:
    """Write ``book_history`` (SCD Type 2): a version is valid until the next change or delete."""
    history = build_validity_periods(changes).withColumn(
        "is_current", F.isnull("valid_to")
    )
    return env.store(env.silver("book_history"), history)


def diff_book_export(books: DataFrame, folder: str) -> DataFrame:
    """Return the books that the CSV export in a folder would add, remove or reprice.

    For duplicate ids, the highest price is used.
    """

    def get_max_prices(df: DataFrame) -> DataFrame:
        valid_books = df.withColumn("book_id", trim_to_null("book_id")).dropna(
            subset="book_id"
        )
        return valid_books.groupBy("book_id").agg(F.max("price").alias("price"))

    export = read_book_export(books.sparkSession, folder)
    return diff_by_key(
        get_max_prices(books), get_max_prices(export), "book_id", changed="repriced"
    ).selectExpr(
        "book_id", "difference", "old.price AS old_price", "new.price AS new_price"
    )


def learn_categories(books: DataFrame, seed: int = 0) -> DataFrame:
    """Impute categories, adding ``label``, ``held_out``, ``predicted`` and ``filled_category``.

    20% of the labelled books are held out from training, so accuracy can be measured on the result.
    """
    labelled = books.withColumn("label", match_key("category"))
    split = labelled.withColumn("held_out", F.isnotnull("label") & _is_test_book(seed))
    train_label = F.when(~F.col("held_out"), F.col("label"))
    predicted = predict_label(
        split, _tokenize_title_and_author(), train_label, "predicted"
    )
    return predicted.withColumn("filled_category", F.coalesce("label", "predicted"))


def learn_prices(books: DataFrame, seed: int = 0) -> DataFrame:
    """Impute prices, adding ``held_out``, ``predicted`` and ``filled_price``.

    The features are category and author; a blank category is first predicted from title and author.
    20% of the priced books are held out from training, so error can be measured on the result.
    """
    valid_price = F.when(is_finite("price") & (F.col("price") > 0), F.col("price"))
    split = books.withColumn("held_out", valid_price.isNotNull() & _is_test_book(seed))
    is_train = ~F.col("held_out")
    category = match_key("category")
    classified = predict_label(
        split,
        _tokenize_title_and_author(),
        F.when(is_train, category),
        "guess",
        wanted=category.isNull(),
    )
    features = [F.coalesce(category, "guess"), match_key("author")]
    predicted = predict_amount(
        classified, features, F.when(is_train, valid_price), "predicted"
    )
    return predicted.withColumn(
        "filled_price", F.coalesce(valid_price, "predicted")
    ).drop("guess")


def _tokenize_title_and_author() -> Column:
    author = F.concat(F.lit("by "), match_key("author"))
    return F.concat(words("title"), F.array_compact(F.array(author)))


def _is_test_book(seed: int) -> Column:
    return is_held_out(F.trim("book_id"), seed=seed)
