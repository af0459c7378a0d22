from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lakeladder.errors import RuleError
from lakeladder.functions.buckets import bucket_index
from lakeladder.functions.casts import lenient_cast
from lakeladder.functions.json_text import is_json_object, parse_json_object
from lakeladder.functions.sql_functions import register_choice, register_email_url
from lakeladder.functions.text import is_blank, match_key, words
from lakeladder.functions.times import utc_day
from tests.support import make_df, plain, get_physical_plan, collect_rows


def assert_expression_cases(spark, source_type, build_expr, cases):
    """Assert that ``build_expr(column)`` maps each input in ``cases`` to its expected value."""
    df = make_df(spark, f"x {source_type}", [(value,) for value in cases])
    assert dict(collect_rows(df.select("x", build_expr(F.col("x"))))) == dict(
        map(plain, cases.items())
    )


def assert_cast_cases(spark, source_type, target_type, cases, match_by=""):
    types = DataType.fromDDL(source_type), DataType.fromDDL(target_type)
    assert_expression_cases(
        spark, source_type, lambda x: lenient_cast(x, *types, match_by), cases
    )


@pytest.fixture(
    params=[("true", "UTC", "FALLBACK"), ("false", "Asia/Kolkata", "NO_CODEGEN")]
)
def any_session(request, configure):
    ansi_enabled, time_zone, codegen_mode = request.param
    configure("spark.sql.ansi.enabled", ansi_enabled)
    configure("spark.sql.session.timeZone", time_zone)
    configure("spark.sql.codegen.factoryMode", codegen_mode)


def test_cast_string_to_int(spark, any_session):
    valid = {" +7\t": 7, "-007": -7, "2147483647": 2**31 - 1}
    invalid = dict.fromkeys(
        ["7.9", "7,9", "1e2", "2147483648", "", "1 2", "٣", "7\x01", None]
    )
    assert_cast_cases(spark, "string", "int", valid | invalid)


def test_cast_string_to_double(spark, any_session):
    valid = {" 7.9 ": 7.9, "-.5": -0.5, "5.": 5.0, "1E3": 1000.0}
    assert_cast_cases(
        spark,
        "string",
        "double",
        valid | dict.fromkeys(["7,9", "12d", "0x1p3", ".", ""]),
    )


def test_cast_double_to_int_truncates_toward_zero(spark, any_session):
    invalid = dict.fromkeys([2147483648.0, float("nan"), float("-inf")])
    assert_cast_cases(
        spark, "double", "int", {7.9: 7, -7.9: -7, 2147483647.5: 2**31 - 1} | invalid
    )


def test_iso_timestamps_default_to_utc(spark, any_session):
    valid = {
        "2025-03-05T05:22:50.220Z": datetime(2025, 3, 5, 5, 22, 50, 220000),
        "  2025-03-05 05:22:50 ": datetime(2025, 3, 5, 5, 22, 50),
        "2025-03-05T05:22:50+05:30": datetime(2025, 3, 4, 23, 52, 50),
        "2025-03-05T05:22-02": datetime(2025, 3, 5, 7, 22),
        "2025-03-05 05:22": datetime(2025, 3, 5, 5, 22),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29T24:00:00.000Z": datetime(2024, 3, 1),
        "2024-02-29 24:00+01:00": datetime(2024, 2, 29, 23),
    }
    invalid = [
        "2025-02-29",
        "2025-03-05T25:00:00",
        "2025",
        "05:22:50",
        "05/03/2025",
        "0000-01-01",
        "",
    ]
    invalid += ["2025-03-05T24:00:01", "2025-02-29T24:00:00"]
    assert_cast_cases(spark, "string", "timestamp", valid | dict.fromkeys(invalid))


def test_timestamp_ntz_and_date_conversions_use_utc(spark, any_session):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 22, 30, 0, 1),
    ]
    assert_cast_cases(
        spark, "timestamp_ntz", "timestamp", {ts: ts for ts in timestamps}
    )
    assert_cast_cases(
        spark, "timestamp", "timestamp_ntz", {ts: ts for ts in timestamps}
    )
    assert_cast_cases(
        spark, "string", "date", {"2025-03-09T22:30:00-05:00": date(2025, 3, 10)}
    )
    assert_expression_cases(
        spark, "timestamp", utc_day, {ts: ts.date() for ts in timestamps}
    )


@pytest.mark.parametrize(
    ("fields", "match_by", "element"),
    [
        ("id:string,n:int", "", ("7", None)),
        ("N:bigint,id:int", "", (2**40, 7)),
        ("n:int,id:string", "position", (7, "1099511627776")),
        ("a:string,b:double", "", ("7", float(2**40))),
        ("id:int", "name", (7,)),
    ],
)
def test_array_cast_preserves_shape_and_nulls_only_uncastable_fields(
    spark, any_session, fields, match_by, element
):
    cases = {(("7", 2**40), None): (element, None), (): (), None: None}
    assert_cast_cases(
        spark,
        "array<struct<id:string,n:bigint>>",
        f"array<struct<{fields}>>",
        cases,
        match_by,
    )


@pytest.mark.parametrize(
    ("fields", "match_by"),
    [("a:int", ""), ("id:int", "position"), ("a:int,b:int", "name")],
)
def test_struct_cast_rejects_unmatched_fields(spark, fields, match_by):
    with pytest.raises(RuleError, match="Cannot match"):
        assert_cast_cases(
            spark, "struct<id:string,n:bigint>", f"struct<{fields}>", {}, match_by
        )


def test_json_validation_requires_single_complete_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    # Synthetic malformed inputs, most of which from_json accepts by default.
    invalid = [
        '{"a": 1} x',
        '{"a": 1}, {}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": "\\x"}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": 1',
        "[{}]",
        "null",
        "1",
        '"{}"',
        "",
        None,
    ]
    assert_expression_cases(
        spark,
        "string",
        is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    for schema in ("a int", "map<string,string>"):
        expected_is_null = dict.fromkeys(valid, False) | dict.fromkeys(invalid, True)
        assert_expression_cases(
            spark,
            "string",
            lambda text: parse_json_object(text, schema).isNull(),
            expected_is_null,
        )


def test_text_normalization_trims_only_spaces(spark):
    assert_expression_cases(
        spark,
        "string",
        is_blank,
        {None: True, "": True, "  ": True, "\t": False, "\xa0": False},
    )
    assert_expression_cases(
        spark,
        "string",
        match_key,
        {" ESPAÑA ": "españa", "India\t": "india\t", " ": None},
    )
    assert_expression_cases(
        spark, "string", words, {"Año, año; B2": ("año", "b2"), None: ()}
    )


@pytest.mark.parametrize("cuts", [[], [5], [1, 3, 3, 8], list(range(0, 14, 2))])
def test_bucket_index_counts_boundaries_at_or_below_value(spark, cuts):
    cases = {
        value: sum(boundary <= value for boundary in cuts) for value in range(-1, 15)
    }
    assert_expression_cases(
        spark, "bigint", lambda x: bucket_index(x, cuts, "bigint"), cases
    )


def test_email_url_runs_without_python_udf(spark):
    register_email_url(spark, "url_test")
    cases = {
        "a@B.example ": "https://www.B.example ",
        "a@b@c": "https://www.b",
        "a@": "https://www.",
    }
    assert_expression_cases(
        spark,
        "string",
        lambda _: F.expr("url_test(x)"),
        cases | {"nobody": None, None: None},
    )
    assert "Python" not in get_physical_plan(
        spark.range(1).selectExpr("url_test(string(id))")
    )


def test_choice_is_uniform_and_deterministic_for_key_and_seed(spark):
    def collect_samples(sql_expr, seed, num_partitions):
        register_choice(spark, "pick_test", ["a", "b", "it's"], seed)
        return collect_rows(
            spark.range(3000, numPartitions=num_partitions).selectExpr(sql_expr)
        )

    keyed_samples = collect_samples("pick_test(id)", 1, 1)
    assert (
        keyed_samples
        == collect_samples("pick_test(id)", 1, 7)
        != collect_samples("pick_test(id)", 2, 1)
    )
    for samples in (keyed_samples, collect_samples("pick_test()", 1, 2)):
        assert Counter(samples) == pytest.approx(
            {("a",): 1000, ("b",): 1000, ("it's",): 1000}, abs=160
        )
