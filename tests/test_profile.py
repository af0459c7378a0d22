from lakeladder.operators.overlaps import find_overlapping_columns
from lakeladder.operators.profile import detect_missing_value_drift
from tests.support import assert_rows, make_df


def test_drift_requires_large_and_statistically_significant_shift(spark):
    # (delivery number, row count, blank count, expected drift flag)
    deliveries = [
        (1, 1000, 0, False),
        (2, 1000, 40, False),
        (4, 1000, 500, True),
        (5, 4, 4, False),
        (6, 1000, 1000, False),
    ]
    rows = [
        (delivery, " " if n < blank_count else "x")
        for delivery, row_count, blank_count, _ in deliveries
        for n in range(row_count)
    ]
    result = detect_missing_value_drift(
        make_df(spark, "delivery int, code string", rows), "delivery"
    )
    assert_rows(result.drop("column_name"), deliveries)


def test_finds_overlapping_columns_across_types_in_wide_table(spark):
    wide_df = spark.range(10).selectExpr(
        *(f"id + {100 * n} AS c{n}" for n in range(70))
    )
    rows = [
        (" 1 ", 6900),
        ("2", 6901),
        ("3", 6902),
        ("3", None),
        ("", 500),
        (None, 501),
    ]
    result = find_overlapping_columns(
        {"a": wide_df, "b": make_df(spark, "code string, n int", rows)}
    )
    numeric_overlaps = [("a.c5", "b.n", 10, 5, 2), ("a.c69", "b.n", 10, 5, 3)]
    assert_rows(result, [("a.c0", "b.code", 10, 3, 3), *numeric_overlaps])
