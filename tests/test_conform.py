from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from lakeladder.errors import RuleError
from lakeladder.operators.conform import conform, count_rule_effects, split_rejects
from lakeladder.plans.stages import conform_all, conform_table
from lakeladder.rules import ConformRule
from tests.support import assert_rows, make_df, get_partition_columns, get_physical_plan

BOOKS = "id int, books array<struct<sku:string,n:bigint>>"


@pytest.fixture
def rule(env):
    def make_rule(column, **overrides):
        tables = dict(source_table="t", target_table="t", source_column_name=column)
        schemas = dict(source_schema=env.bronze_schema, target_schema=env.silver_schema)
        return ConformRule(**tables | schemas | overrides)

    return make_rule


def test_only_explicit_string_cast_trims_and_unmapped_columns_pass_through(spark, rule):
    df = make_df(spark, "A string, b string, `c.d` string", [(" a\t ", " b ", " c ")])
    result_df = conform(
        df, [rule("a", cast_type="STRING"), rule("b", target_column_name="new")]
    )
    assert result_df.columns == ["a", "new", "c.d"]
    assert_rows(result_df, [("a\t", " b ", " c ")])


def test_casts_to_any_spark_sql_type(spark, rule):
    rules = [
        rule("x", target_column_name=f"as{i}", cast_type=cast_type)
        for i, cast_type in enumerate(["decimal(4,1)", "boolean"])
    ]
    assert conform(make_df(spark, "x string"), rules).dtypes == [
        ("as0", "decimal(4,1)"),
        ("as1", "boolean"),
    ]


def test_parses_json_into_nested_struct(spark, rule):
    json_strings = [
        '{"n": 1, "at": {"city": " X "}}',
        '{"n": 2, "at": "?"}',
        '{"N": 3}',
        '{"n": 4',
        None,
    ]
    json_rule = rule(
        "j", source_field_type="JSON", struct_fields="n:INT,at:STRUCT<city:STRING>"
    )
    expected = [(1, (" X ",)), (2, None), (None, None), None, None]
    assert_rows(
        conform(make_df(spark, "j string", json_strings), [json_rule]),
        [(row,) for row in expected],
    )


def test_json_numbers_preserve_format_in_string_fields_and_value_in_numeric_fields(
    spark, rule
):
    fields = "n:DOUBLE,at:STRUCT<city:STRING>,tags:ARRAY<STRING>"
    json_string = '{"n": 1.50, "at": {"city": 10000000.5}, "tags": [1e3, 0.12345678901234567890, "1.0"]}'
    json_rule = rule("j", source_field_type="json", struct_fields=fields)
    expected = (1.5, ("10000000.5",), ["1e3", "0.12345678901234567890", "1.0"])
    assert_rows(
        conform(make_df(spark, "j string", [json_string]), [json_rule]), [(expected,)]
    )


@pytest.mark.parametrize(
    ("columns", "value", "fields"),
    [
        (
            "array<struct<n:bigint>>",
            [(2**40,), (1,), None, (None,), (-(2**40),)],
            "n:INT",
        ),
        (
            "string",
            '{"k": "x", "blank": " ", "ok": 1}',
            "k:INT,blank:INT,ok:INT,absent:INT",
        ),
        ("string", '{"at": {"n": 1.5}, "to": 3}', "at:STRUCT<n:INT>,to:STRUCT<n:INT>"),
    ],
)
def test_nested_cast_failures_are_counted_and_raise_with_strict_rule(
    spark, rule, columns, value, fields
):
    df = make_df(spark, f"x {columns}", [(value,), None])
    expected_failures = 1 if "blank" in fields else 2
    lenient_rule = rule("x", source_field_type="json", struct_fields=fields)
    assert_rows(
        count_rule_effects(df, [lenient_rule]), [("x", 2, expected_failures, 0)]
    )
    assert split_rejects(df, [lenient_rule])[1].isEmpty()
    with pytest.raises(SparkRuntimeException, match="Bad value"):
        conform(df, [replace(lenient_rule, on_bad_value="fail")]).collect()


def test_json_without_struct_fields_is_not_parsed(spark, rule):
    json_rule = rule("j", source_field_type="json", cast_type="json_fields")
    assert_rows(conform(make_df(spark, "j string", [" {} "]), [json_rule]), [" {} "])


def test_explode_preserves_rows_with_empty_or_null_arrays(spark, rule):
    df = make_df(
        spark, BOOKS, [(1, [("a", 1), None, ("b", 2**40)]), (2, []), (3, None)]
    )
    result_df = conform(
        df, [rule("books", cast_type="array_struct", struct_fields="sku:STRING,n:INT")]
    )
    assert_rows(
        result_df, [(1, ("a", 1)), (1, None), (1, ("b", None)), (2, None), (3, None)]
    )


def test_array_is_cast_without_exploding_for_other_cast_types(spark, rule):
    cast_rule = rule(
        "books",
        source_field_type="array_struct",
        cast_type="fields",
        struct_fields="n:INT",
    )
    assert_rows(
        conform(make_df(spark, BOOKS, [(1, [("a", 5)])]), [cast_rule]), [(1, [(5,)])]
    )


def test_strict_rule_raises_on_invalid_values_but_allows_missing_values(spark, rule):
    strict_rules = [rule("x", cast_type="int", on_bad_value="fail")]
    assert_rows(
        conform(make_df(spark, "x string", ["1", " ", None]), strict_rules),
        [1, None, None],
    )
    with pytest.raises(SparkRuntimeException, match="t.x: 7.9"):
        conform(make_df(spark, "x string", ["7.9"]), strict_rules).collect()


@pytest.mark.parametrize(
    ("column", "fields", "complaint"),
    [
        ("absent", {}, "has no column absent"),
        ("id", {"cast_type": "integr"}, "not a Spark SQL type"),
        ("id", {"struct_fields": "a:INT"}, "has no fields"),
        ("id", {"target_column_name": "BOOKS"}, "twice"),
        ("books", {"struct_fields": "a:INT"}, "by position"),
    ],
)
def test_invalid_rule_fails_before_any_write(
    spark, env, rule, column, fields, complaint
):
    env.warehouse.provide(env.bronze("t"), make_df(spark, BOOKS))
    with pytest.raises(RuleError, match=complaint):
        conform_table(env.warehouse, [rule(column, **fields)], "t", quarantine=True)
    assert env.warehouse.tables(env.silver_schema) == []


def test_rejects_conflicting_rules_for_same_target(env, rule):
    with pytest.raises(RuleError, match="disagree"):
        conform_all(env.warehouse, [rule("a"), rule("b", source_table="other")])


def test_adds_extraction_timestamp_only_when_missing_from_source(spark, env, rule):
    extracted_at = datetime(2025, 1, 1, 23, 30, 0, 123456)
    env.warehouse.provide(
        env.bronze("old"),
        make_df(spark, "x int, extractedat timestamp", [(1, extracted_at)]),
    )
    env.warehouse.provide(env.bronze("t"), make_df(spark, "x int", [1]))
    new_timestamp_rule = rule("x", partition_column="ExtractedAt")
    existing_timestamp_rule = replace(
        new_timestamp_rule, source_table="old", target_table="kept"
    )
    daily_partition_rule = replace(
        existing_timestamp_rule, target_table="daily", partition_column="ExtractedOn"
    )
    conform_all(
        env.warehouse,
        [new_timestamp_rule, existing_timestamp_rule, daily_partition_rule],
    )

    assert env.read_silver("t").first().ExtractedAt > extracted_at
    assert_rows(env.read_silver("kept"), [("1", extracted_at)])
    assert_rows(env.read_silver("daily"), [("1", extracted_at, date(2025, 1, 1))])
    assert get_partition_columns(spark, env.silver("t")) == ["ExtractedAt"]


def test_routes_valid_rows_to_silver_and_invalid_rows_to_quarantine(spark, env, rule):
    rows = [("1", "2"), (" ", None), ("x ", "3"), ("y", "z")]
    env.warehouse.provide(env.bronze("t"), make_df(spark, "a string, b string", rows))
    rules = [rule("a", cast_type="int"), rule("b", cast_type="int")]
    assert_rows(
        conform_table(env.warehouse, rules, "t", quarantine=True),
        [(1, 2), (None, None)],
    )
    assert_rows(
        env.read_silver("t_quarantine"), [("x ", "3", ["a"]), ("y", "z", ["a", "b"])]
    )


def test_conform_avoids_shuffle_and_prunes_columns(spark, rule, data_root):
    orders_df = spark.read.parquet(str(data_root / "sf0.001/book_orders.parquet"))
    conformed_df = conform(
        orders_df,
        [rule("total", cast_type="int"), rule("books", struct_fields="quantity:INT")],
    )
    plan = get_physical_plan(conformed_df.filter("delivery_no = 1").select("total"))
    assert "Exchange" not in plan and "EqualTo(delivery_no,1)" in plan
    assert "struct<total:double,delivery_no:int>" in plan
