"""Retrying a task that failed partway through must not drop or duplicate rows."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from lakeladder.operators.fill import fill_at_random, fill_forward
from lakeladder.operators.joins import lookup_join
from tests.support import assert_rows, collect_rows

NUM_ROWS = 3000


def fail_first_attempt(df):
    """Make each task fail mid-batch, then return the same rows in a different order on retry."""

    def process_batches(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("This task is lost on purpose.")
            yield batch[::-1]

    return df.mapInArrow(process_batches, df.schema)


def make_skewed_quotes(spark):
    """Build a DataFrame where half the rows have key 0 and every hundredth has a non-null value."""
    columns = ["id", "if(id % 2 = 0, 0, id) AS k", "if(id % 100 = 0, id, null) AS v"]
    return spark.range(NUM_ROWS, numPartitions=2).selectExpr(*columns)


def test_retried_write_stores_each_row_once_with_same_random_value(spark, env):
    stored = env.store(
        env.silver("t"),
        fill_at_random(fail_first_attempt(make_skewed_quotes(spark)), "v"),
    )
    assert_rows(stored, collect_rows(fill_at_random(make_skewed_quotes(spark), "v")))


def test_salted_join_preserves_rows_on_retry(spark, as_if_large):
    lookup = spark.range(NUM_ROWS).select(
        F.col("id").alias("k"), (-F.col("id")).alias("negated")
    )
    joined = lookup_join(fail_first_attempt(make_skewed_quotes(spark)), lookup, "k")
    assert_rows(
        joined.select("id", "negated"),
        [(n, -n if n % 2 else 0) for n in range(NUM_ROWS)],
    )


def test_forward_fill_is_deterministic_on_retry(spark, as_if_large):
    filled = fill_forward(
        fail_first_attempt(make_skewed_quotes(spark)), "v", "k", ["id"], origin="id"
    )
    expected = [(n, None if n % 2 else n - n % 100) for n in range(NUM_ROWS)]
    assert_rows(filled.select("id", "v"), expected)
