import random
import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakeladder.operators.backtest import backtest_fills
from lakeladder.operators.fill import (
    Fill,
    fill_at_random,
    fill_with_mode,
    fill_forward,
    fill_from_map,
    fill_from_table,
    fill_with_median,
)
from lakeladder.operators.learned import is_held_out, predict_amount, predict_label
from lakeladder.plans.stages import FillReport, conform_all, fill_table
from lakeladder.queries.snapshot import bronze_environment, read_table
from lakeladder.shop.catalogue import learn_categories, learn_prices
from lakeladder.shop.rules import conform_rules
from lakeladder.shop.silver import fill_blank_country_fields, fill_silver
from tests.support import assert_rows, make_df, largest_partition_fraction, collect_rows

KEYED_ROWS = [
    ("España", None),
    (" ESPAÑA", " "),
    ("España", "x "),
    ("españa", "\t"),
    ("Espana", ""),
    (None, None),
]


@pytest.mark.parametrize("source", ["map", "table"])
@pytest.mark.parametrize(
    ("options", "values"),
    [
        ({}, ["ES", "ES", "x ", "\t", "", None]),
        ({"exact": True}, ["ES", " ", "x ", "\t", "", None]),
        ({"overwrite": True}, ["ES", "ES", "ES", "ES", "", None]),
        ({"overwrite": True, "exact": True}, ["ES", " ", "ES", "\t", "", None]),
    ],
)
def test_lookup_fills(spark, source, options, values):
    lookup_rows = [
        ("España", " ES"),
        ("España", "ZZ"),
        ("España", " "),
        (None, "NO"),
        ("Espana", None),
    ]
    fill = {
        "map": Fill("v", fill_from_map, key="k", values={"España": "ES"}, **options),
        "table": Fill(
            "v",
            fill_from_table,
            key="k",
            lookup=make_df(spark, "k string, v string", lookup_rows),
            **options,
        ),
    }[source]
    result = fill.flagged(make_df(spark, "k string, v string", KEYED_ROWS), "changed")
    assert_rows(
        result, [(key, new, new != old) for (key, old), new in zip(KEYED_ROWS, values)]
    )


def test_random_fill_is_deterministic_and_preserves_existing_values(spark):
    def collect_filled_values(num_partitions, **options):
        df = spark.range(2000, numPartitions=num_partitions).selectExpr(
            "id",
            "if(id = 0, '500', if(id % 2 = 0, '', null)) AS v",
            "now() AS ExtractedAt",
        )
        return [
            v
            for _, v, _ in sorted(
                collect_rows(fill_at_random(df, "v", 10, 20, **options))
            )
        ]

    int_values = collect_filled_values(1)
    assert int_values == collect_filled_values(9) != collect_filled_values(1, seed=1)
    assert int_values[0] == 500 and set(range(10, 20)) <= set(int_values[1:]) <= set(
        range(10, 21)
    )
    double_values = collect_filled_values(1, data_type=DoubleType())
    assert [int(v) for v in double_values] == int_values and all(
        v == round(v, 2) for v in double_values
    )
    with pytest.raises(ValueError, match="empty"):
        fill_at_random(spark.range(1), "id", 2, 1)


def test_random_fill_samples_per_duplicate_row_without_skew(spark, as_if_large):
    def build_filled_df(num_partitions):
        columns = [
            "'ES' AS country",
            "int(null) AS v",
            "timestamp_seconds(id % 3) AS ExtractedAt",
        ]
        return fill_at_random(
            spark.range(0, 190_000, 1, num_partitions).selectExpr(columns), "v"
        )

    counts = dict(collect_rows(build_filled_df(1).groupBy("v").count()))
    assert counts == dict(collect_rows(build_filled_df(7).groupBy("v").count()))
    assert sum(counts.values()) == 190_000 and any(
        count % 3 for count in counts.values()
    )
    assert all(1800 < counts[value] < 2200 for value in range(5, 100))
    assert largest_partition_fraction(build_filled_df(1)) < 0.4


def test_mode_fill_breaks_ties_by_smallest_value(spark):
    rows = [
        ("a", "Y"),
        ("A", "Y"),
        ("a", "X"),
        ("a", "X"),
        ("a", "W"),
        ("a ", ""),
        ("", "Z"),
        ("", None),
    ]
    result = fill_with_mode(make_df(spark, "k string, v string", rows), "v", "k")
    assert_rows(
        result, [("a ", "X", 2) if row == ("a ", "") else (*row, None) for row in rows]
    )


def test_median_fill_uses_observed_value_for_key(spark):
    rows = [
        ("a", 1),
        ("a", 5),
        ("a", 90),
        ("A", None),
        ("b", None),
        ("", 3),
        ("", None),
    ]
    result = fill_with_median(make_df(spark, "k string, v int", rows), "v", "k")
    assert_rows(result, [("A", 5) if row == ("A", None) else row for row in rows])


def test_forward_fill_ignores_later_rows_and_blank_keys(spark):
    df = make_df(
        spark,
        "n int, k string, v int",
        [(1, "a", None), (2, "a", 7), (3, "A ", None), (4, "", 8), (5, "", None)],
    )
    expected = [
        (1, "a", None, None),
        (2, "a", 7, 2),
        (3, "A ", 7, 2),
        (4, "", 8, 4),
        (5, "", None, None),
    ]
    assert_rows(fill_forward(df, "v", "k", ["n"], origin="n"), expected)


def test_backtest_scores_fills_on_held_out_values(spark):
    rows = [(n, "a" if n % 7 else None, n * n if n % 5 else None) for n in range(200)]
    df = make_df(spark, "n int, k string, v int", rows)
    held_out_rows = collect_rows(df.filter(is_held_out(F.col("n")) & F.isnotnull("v")))
    train_rows = [row for row in rows if row not in held_out_rows and None not in row]
    diffs_by_row = [
        [v - prior_v for m, _, prior_v in train_rows if m < n]
        for n, k, v in held_out_rows
        if k
    ]
    errors_by_method = {
        "zero": [v for *_, v in held_out_rows],
        "forward": [min(diffs) for diffs in diffs_by_row if diffs],
    }

    fills = {
        "zero": Fill("v", fill_at_random, low=0, high=0),
        "forward": Fill("v", fill_forward, key="k", order=["n"], origin="n"),
    }
    expected = [
        (
            method,
            len(held_out_rows),
            len(errors),
            statistics.fmean(errors),
            statistics.median_low(errors),
        )
        for method, errors in errors_by_method.items()
    ]
    assert_rows(backtest_fills(df, fills, "n"), expected)


def test_fill_table_respects_target_table_and_save_mode(spark, env):
    source = env.silver("source")
    target = env.silver("target")
    extracted_at = datetime(2025, 1, 1)
    rows = [
        ("a", None, extracted_at),
        ("b", "", extracted_at),
        ("b", None, extracted_at),
    ]
    env.store(
        source,
        make_df(spark, "k string, v string, ExtractedAt timestamp", rows),
        ["ExtractedAt"],
    )
    fills = [Fill("v", fill_from_map, key="k", values={"a": "A"})]

    assert fill_table(env.warehouse, source, fills, target) == [
        FillReport("v", 3, 1, 2)
    ]
    assert fill_table(env.warehouse, source, fills, target, "append") == [
        FillReport("v", 3, 1, 2)
    ]
    assert fill_table(env.warehouse, source, fills, target, "ignore") == []
    assert_rows(env.warehouse.read(source), rows)
    assert_rows(env.warehouse.read(target), [("a", "A", extracted_at), *rows[1:]] * 2)


def test_fill_silver_preserves_timestamps_and_is_idempotent(spark, odd_snapshot):
    tables = {
        "country": ["country_code", "oceans"],
        "towns": ["cod_town"],
        "currency": ["value"],
    }
    env = bronze_environment(spark, odd_snapshot, *tables)
    conform_all(env.warehouse, conform_rules(env, *tables))
    expected_unchanged = {
        table: collect_rows(env.read_silver(table).drop(*fill_columns))
        for table, fill_columns in tables.items()
    }

    first_reports = fill_silver(env)
    first_run_rows = {table: collect_rows(env.read_silver(table)) for table in tables}
    second_reports = fill_silver(env, seed=99)
    for table, fill_columns in tables.items():
        assert [
            report.column_name
            for report in first_reports[table]
            if report.changed_count
        ] == fill_columns
        assert not any(report.changed_count for report in second_reports[table])
        assert_rows(env.read_silver(table), first_run_rows[table])
        assert_rows(
            env.read_silver(table).drop(*fill_columns), expected_unchanged[table]
        )
        assert env.warehouse.partition_columns(env.silver(table)) == ["ExtractedAt"]


def test_fill_silver_with_separate_target_leaves_source_unchanged(spark, odd_snapshot):
    env = bronze_environment(spark, odd_snapshot, "country", "towns", "currency")
    conform_all(env.warehouse, conform_rules(env, "country", "towns", "currency"))
    reports = fill_silver(
        env, quote_range=(3, 3), targets={"currency": env.silver("quotes")}
    )
    null_count = env.read_silver("currency").filter("value IS NULL").count()
    assert 0 < null_count == reports["currency"][0].changed_count
    assert env.read_silver("quotes").filter("value = 3").count() == null_count


@pytest.mark.parametrize("save", [True, False])
def test_fill_blank_country_fields_supports_custom_columns_and_optional_save(
    spark, env, save
):
    before = [("suiza ", None, "wrong"), ("India", "XX", " "), ("Other", None, None)]
    after = [
        ("suiza ", "CH", "wrong"),
        ("India", "XX", "Indico"),
        ("Other", None, None),
    ]
    env.store(
        env.silver("t"), make_df(spark, "name string, iso string, sea string", before)
    )
    filled_df, reports = fill_blank_country_fields(
        env.warehouse,
        env.silver("t"),
        key="name",
        code_column="iso",
        sea_column="sea",
        save=save,
    )
    assert_rows(filled_df, after)
    assert_rows(env.read_silver("t"), after if save else before)
    assert reports == [FillReport("iso", 3, 1, 2), FillReport("sea", 3, 1, 2)]


def test_predict_label_uses_tokens_and_falls_back_to_majority_class(spark):
    rows = (
        [(["gun"], "crime")] * 3
        + [(["elf"], "fantasy")] * 2
        + [
            (["elf", "new"], None),
            ([], None),
        ]
    )
    df = make_df(spark, "t array<string>, label string", rows)
    predictions_df = predict_label(df, F.col("t"), F.col("label"), "guess").filter(
        "label IS NULL"
    )
    assert_rows(
        predictions_df.drop("label"), [(["elf", "new"], "fantasy"), ([], "crime")]
    )


def test_predicts_rare_labels_at_high_cardinality(spark, as_if_large):
    rows = [([f"word{n}", "the"], f"label{n}") for n in range(500)] + [
        (["the"], "label0")
    ] * 99
    df = make_df(spark, "t array<string>, label string", rows)
    predictions_df = predict_label(df, F.col("t"), F.col("label"), "guess")
    assert_rows(predictions_df, [(tokens, label, label) for tokens, label in rows])


def test_predictions_are_null_without_training_rows(spark):
    df = make_df(
        spark, "t array<string>, label string, amount double", [(["x"], None, None)]
    )
    assert predict_label(df, F.col("t"), F.col("label"), "guess").first().guess is None
    assert (
        predict_amount(df, [F.col("label")], F.col("amount"), "guess").first().guess
        is None
    )


@pytest.mark.parametrize(
    ("learn", "answer", "other"),
    [(learn_categories, "category", "x"), (learn_prices, "price", 9e9)],
)
def test_models_ignore_held_out_labels_and_row_order(
    spark, data_root, learn, answer, other
):
    books_df = read_table(spark, str(data_root / "sf0.001"), "shop_books")
    baseline_df = learn(books_df)
    perturbed_df = baseline_df.withColumn(
        answer, F.when(F.col("held_out"), other).otherwise(F.col(answer))
    )
    rows = collect_rows(perturbed_df.select(books_df.columns))
    random.Random(6).shuffle(rows)
    retrained_df = learn(make_df(spark, books_df.schema.toDDL(), rows).repartition(5))
    predictions = [
        sorted(map(repr, df.select("title", "held_out", "predicted").collect()))
        for df in (baseline_df, retrained_df)
    ]
    assert predictions[0] == predictions[1]
