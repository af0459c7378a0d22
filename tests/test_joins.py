"""Skew-aware joins must return the same rows as native Spark joins while distributing hot keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeladder.operators import keyless_joins, salting
from lakeladder.operators.conditions import JoinCondition
from lakeladder.operators.enrich import enrich
from lakeladder.operators.frequent import frequent_values
from lakeladder.operators.joins import lookup_join
from lakeladder.operators.keyless_joins import MAX_FAN_OUT, broadcast_cross_join
from lakeladder.operators.salting import JoinSide
from lakeladder.operators.sizes import skew_sample
from lakeladder.rules import JoinRule
from tests.support import (
    assert_rows,
    make_df,
    largest_partition_fraction,
    get_physical_plan,
    collect_rows,
)

JOIN_TYPES = ["inner", "left", "right", "full", "semi", "anti"]


def make_skewed_df(spark, key, value_col, hot_key, rows=3000):
    """Build a skewed DataFrame: half the keys are hot, a sixth are null, the rest occur twice."""
    key_expr = f"CASE WHEN id % 2 = 0 THEN {hot_key} WHEN id % 3 != 0 THEN id div 6 END AS {key}"
    return spark.range(rows, numPartitions=12).selectExpr(
        key_expr, f"id AS {value_col}"
    )


def join_by_rule(left, right, condition, how):
    rule = JoinRule(
        target_table="a",
        join_table="b",
        join_alias="b",
        join_type=how,
        join_condition=condition,
    )
    return enrich(left, [rule], lambda _: right)


@pytest.fixture
def never_all_pairs(monkeypatch):
    monkeypatch.setattr(
        keyless_joins, "block_join", lambda *_: pytest.fail("All pairs are tried.")
    )


def get_route_key_counts(spark, condition):
    fields = "struct<k int, j int, x int, low int, high int, flag boolean, p string, q string>"
    sides = (make_df(spark, f"{alias} {fields}") for alias in "ab")
    routes = JoinCondition(condition, *sides).routes()
    return [(len(route.left_keys), len(route.right_keys)) for route in routes]


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    "condition", ["a.k = b.j", "b.j = k AND (a.x + b.y) % 5 = 0 AND x < 2990"]
)
def test_join_with_skew_on_both_sides_matches_native_join(
    spark, as_if_large, how, condition
):
    left = make_skewed_df(spark, "k", "x", 1)
    right = make_skewed_df(spark, "j", "y", 2, rows=2400)
    right = right.withColumn("j", F.col("j").cast("int")).filter("y % 50 != 7")
    expected = left.alias("a").join(right.alias("b"), F.expr(condition), how)
    assert_rows(join_by_rule(left, right, condition, how), collect_rows(expected))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_table_join_matches_native_join(spark, how):
    left = make_df(
        spark, "k string, x int", [("a", 1), ("a", 1), ("", 2), (None, 3), ("z", 4)]
    )
    right = make_df(
        spark, "j string, y int", [("a", 5), ("a", 6), ("", 7), (None, 8), ("A", 9)]
    )
    assert_rows(
        join_by_rule(left, right, "k = j", how),
        collect_rows(left.join(right, F.expr("k = j"), how)),
    )


def test_shared_hot_key_produces_each_pair_once(spark, as_if_large):
    left = make_skewed_df(spark, "k", "x", 1, 600)
    right = make_skewed_df(spark, "j", "y", 1, 600)
    joined = join_by_rule(left, right, "k = j", "inner")
    assert_rows(joined, collect_rows(left.join(right, F.expr("k = j"))))
    assert largest_partition_fraction(joined) < 0.25


@pytest.mark.parametrize(
    ("how", "hot_side"),
    [("inner", 0), ("left", 0), ("left", 1), ("full", 1), ("semi", 0)],
)
def test_hot_key_is_split_across_partitions(spark, as_if_large, how, hot_side):
    tables = [make_skewed_df(spark, "k", "x", 1), spark.range(500).toDF("j")]
    left, right = reversed(tables) if hot_side else tables
    assert largest_partition_fraction(left.join(right, F.expr("k = j"), how)) > 0.5
    assert largest_partition_fraction(join_by_rule(left, right, "k = j", how)) < 0.3


def test_duplicate_rows_are_split_across_partitions(spark, as_if_large):
    duplicates = spark.range(4000, numPartitions=40).selectExpr("least(id, 1) AS k")
    lookup = spark.range(9).groupBy(F.col("id").alias("k")).count()
    joined = lookup_join(duplicates, lookup, "k")
    assert Counter(collect_rows(joined)) == {(0, 1): 1, (1, 1): 3999}
    assert largest_partition_fraction(joined) < 0.4


def test_sampling_detects_hot_key_in_large_table(spark):
    df = spark.range(30_000_000).selectExpr("if(id % 3 = 0, 0, id) AS k")
    assert skew_sample(df).count() < 5_000_000
    # Eight shuffle partitions give 32 salt buckets; a key with a third of the rows needs 11.
    assert list(JoinSide(df, [F.col("k")]).hot_keys.values()) == [11]


def test_lookup_is_broadcast_only_within_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    facts = spark.range(100)
    large_lookup = spark.range(100_000)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(facts, large_lookup.selectExpr("id", "hash(id) AS h"), "id")
    )
    small_lookup = large_lookup.groupBy((F.col("id") % 3).alias("id")).count()
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts, small_lookup, "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
@pytest.mark.parametrize("hot_key", [1, "id"])
def test_side_with_underestimated_size_is_not_broadcast(spark, configure, how, hot_key):
    configure("spark.sql.autoBroadcastJoinThreshold", 2_000)
    left = make_skewed_df(spark, "k", "x", hot_key)
    right = spark.range(1).selectExpr("explode(sequence(id, 5000)) AS j")
    native = left.join(right, F.expr("k = j"), how)
    joined = join_by_rule(left, right, "k = j", how)
    assert "SortMergeJoin" in get_physical_plan(
        joined
    ) and "SortMergeJoin" not in get_physical_plan(native)
    assert_rows(joined, collect_rows(native))


@pytest.mark.parametrize(("ansi", "text"), [(True, "01"), (False, "1.5")])
def test_keys_of_different_types_match_without_skew(
    spark, as_if_large, configure, ansi, text
):
    configure("spark.sql.ansi.enabled", ansi)
    left = make_skewed_df(spark, "k", "x", 1)
    right = make_df(spark, "j string", [text])
    joined = join_by_rule(left, right, "k = j", "inner")
    assert joined.count() == left.filter("k = 1").count()
    assert largest_partition_fraction(joined) < 0.35


def test_join_respects_key_collation(spark, as_if_large):
    left = spark.range(900).selectExpr(
        "if(id < 0, 'b', 'a') COLLATE UTF8_LCASE AS k", "id AS x"
    )
    right = spark.range(2).selectExpr("if(id = 0, 'B', 'A') COLLATE UTF8_LCASE AS j")
    assert join_by_rule(left, right, "k = j", "inner").count() == 900


def test_skewed_column_is_not_salted_unless_composite_key_is_skewed(spark, as_if_large):
    left = make_skewed_df(spark, "k", "x", 1)
    right = make_skewed_df(spark, "j", "y", 1)
    joined = join_by_rule(left, right, "k = j AND x = y", "inner")
    assert "explode" not in get_physical_plan(joined)
    assert joined.count() == left.dropna().count()


@pytest.mark.parametrize("how", ["inner", "full", "anti"])
@pytest.mark.parametrize(
    "condition", ["x > y AND (k = j AND x % 2 = y % 2)", "k <=> j AND y < 9"]
)
def test_join_keys_are_extracted_from_anywhere_in_condition(
    spark, as_if_large, how, condition
):
    left = make_skewed_df(spark, "k", "x", 1)
    right = make_skewed_df(spark, "j", "y", 1, rows=24)
    joined = join_by_rule(left, right, condition, how)
    assert_rows(joined, collect_rows(left.join(right, F.expr(condition), how)))
    assert largest_partition_fraction(joined) < 0.35


def test_null_key_rows_are_preserved_without_skew(spark, as_if_large):
    left = make_skewed_df(spark, "k", "x", "null")
    right = make_skewed_df(spark, "j", "y", "null")
    joined = join_by_rule(left, right, "k = j", "left")
    assert_rows(joined, collect_rows(left.join(right, F.expr("k = j"), "left")))
    assert largest_partition_fraction(joined) < 0.3


@pytest.mark.parametrize("how", JOIN_TYPES)
@pytest.mark.parametrize(
    "condition",
    ["a.k >= b.low AND a.k < b.high", "b.k BETWEEN low AND high AND x != 2"],
)
def test_range_join_uses_buckets(spark, as_if_large, never_all_pairs, how, condition):
    ranges = [(float(n), n + n % 9 - 1.0) for n in range(0, 480, 3)]
    ranges += [(None, 5.0), (5.0, None), (float("-inf"), 1.0), (490.0, float("nan"))]
    points = make_skewed_df(spark, "k", "x", 3)
    ranges = make_df(spark, "low double, high double", ranges)
    left, right = (points, ranges) if "a.k" in condition else (ranges, points)
    joined = join_by_rule(left, right, condition, how)
    assert "NestedLoop" not in get_physical_plan(
        joined
    ) and "Cartesian" not in get_physical_plan(joined)
    assert_rows(
        joined,
        collect_rows(left.alias("a").join(right.alias("b"), F.expr(condition), how)),
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_shared_hot_key_is_bucketed_by_range_predicate(spark, as_if_large, how):
    left = make_skewed_df(spark, "k", "x", 1)
    right = make_skewed_df(spark, "j", "y", 1, rows=2400)
    condition = "k = j AND x > y AND x <= y + 4"
    joined = join_by_rule(left, right, condition, how)
    assert ("_left_bucket" in get_physical_plan(joined)) == (
        how not in ("right", "full")
    )
    assert_rows(joined, collect_rows(left.join(right, F.expr(condition), how)))


@pytest.mark.parametrize(
    "axis", ["date_from_unix_date(int({}))", "timestamp_seconds({})", "string({})"]
)
def test_range_join_supports_non_numeric_types(spark, never_all_pairs, axis):
    points = spark.range(40).selectExpr(f"{axis.format('id')} AS k")
    ranges = spark.range(0, 40, 7).selectExpr(
        f"{axis.format('id')} AS low", f"{axis.format('id + 9')} AS high"
    )
    condition = "k > low AND k <= high"
    assert_rows(
        join_by_rule(points, ranges, condition, "left"),
        collect_rows(points.join(ranges, F.expr(condition), "left")),
    )


@pytest.mark.parametrize("how", ["inner", "full", "semi"])
def test_non_equi_join_does_not_broadcast_large_sides(spark, as_if_large, how):
    left = make_skewed_df(spark, "k", "x", 1, 600)
    right = make_skewed_df(spark, "j", "y", 900, 300)
    condition = "k = j OR x - y = 500"
    joined = join_by_rule(left, right, condition, how)
    assert "NestedLoop" not in get_physical_plan(
        joined
    ) and "Cartesian" not in get_physical_plan(joined)
    assert_rows(joined, collect_rows(left.join(right, F.expr(condition), how)))


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_or_condition_matches_on_any_join_key(spark, as_if_large, never_all_pairs, how):
    left = make_skewed_df(spark, "k", "x", 1, 600)
    right = make_skewed_df(spark, "j", "y", 900, 300)
    left = left.union(left.filter("x < 50"))
    condition = "x != 7 AND (k = j OR x = y OR x = y + 500)"
    expected = left.join(right, F.expr(condition), how)
    assert_rows(join_by_rule(left, right, condition, how), collect_rows(expected))


def test_chained_joins_are_not_recomputed(spark, as_if_large, monkeypatch):
    sampled = []
    materialized = []
    sample = salting.skew_sample
    materialize = salting.materialize
    monkeypatch.setattr(
        salting, "skew_sample", lambda rows: sampled.append(rows) or sample(rows)
    )
    monkeypatch.setattr(
        salting,
        "materialize",
        lambda rows: materialized.append(rows) or materialize(rows),
    )
    rule_args = dict(target_table="a", join_table="b", join_type="left")
    rules = [
        JoinRule(**rule_args, join_alias=alias, join_condition=f"a.k = {alias}.j")
        for alias in "bcdef"
    ]
    right = spark.range(900).selectExpr("if(id < 600, -5, id - 600) AS j")
    result = enrich(make_skewed_df(spark, "k", "x", 1), rules, lambda _: right)

    [joins_per_rule] = {
        get_physical_plan(df).count("SortMergeJoin") for df in [*materialized, result]
    }
    assert (len(materialized), joins_per_rule) == (4, 2)
    assert not any("Join" in get_physical_plan(df) for df in sampled)
    expected = [
        (k, x, k if k is not None and k < 300 else None)
        for k, x, *_ in collect_rows(materialized[0])
    ]
    assert_rows(result, [(k, x, *[j] * 5) for k, x, j in expected])
    assert len(expected) == 3000


def test_join_condition_supports_map_columns(spark, as_if_large):
    right = spark.range(3).selectExpr("map('key', id) AS attributes")
    joined = join_by_rule(
        spark.range(5).toDF("k"), right, "k = b.attributes['key']", "semi"
    )
    assert_rows(joined, range(3))
    joined = join_by_rule(
        right, spark.range(2).toDF("k"), "a.attributes['key'] < b.k", "left"
    )
    assert "NestedLoop" not in get_physical_plan(joined)
    assert_rows(
        joined.selectExpr("attributes['key']", "k"), [(0, 1), (1, None), (2, None)]
    )


def test_arbitrary_condition_matches_native_join(spark):
    left = spark.range(5).toDF("k")
    right = spark.range(5).toDF("j")
    condition = "k = j AND k > 3 OR k = j + 3"
    assert_rows(
        join_by_rule(left, right, condition, "full"),
        collect_rows(left.join(right, F.expr(condition), "full")),
    )


@pytest.mark.parametrize(
    "condition",
    [
        "a.k = b.k AND a.x = 1 OR true",
        "not(a.k = b.k)",
        "!a.flag = b.flag",
        "a.k != b.k AND a.k <> b.j",
        "a.k = b.k IS NULL",
        "a.flag = ((b.k)in(1)) OR true",
        "a.k NOT BETWEEN b.low AND b.high",
        "a.flag BETWEEN false AND a.k = b.k",
        "CASE WHEN a.flag AND a.k = b.k AND b.flag THEN false ELSE true END",
        "true -- AND a.k = b.k",
        r"a.k = b.k AND a.p = r'\' OR a.q = r'\'",
    ],
)
def test_condition_without_implied_comparison_has_no_routes(spark, condition):
    assert get_route_key_counts(spark, condition) == []


@pytest.mark.parametrize(
    ("condition", "keys"),
    [
        ("a.k == b.k + 1 -- or not", [(1, 1)]),
        ("(a.k = b.k) OR (a.x = b.x)", [(1, 1), (1, 1)]),
        ("((a.k <=> b.k)) and (a.x = 1 OR a.j = 2) AND b.p = a.p", [(2, 2)]),
        ("a.k = b.k AND CASE WHEN a.flag THEN b.flag END /* or */", [(1, 1)]),
        ("a.k BETWEEN b.low AND b.high + 1 AND a.x < b.x", [(1, 2)]),
        ("a.k = b.k AND a.j = b.j OR a.high > b.k AND b.k >= a.low", [(2, 2), (2, 1)]),
    ],
)
def test_routes_are_extracted_from_sql_syntax_variants(spark, condition, keys):
    assert get_route_key_counts(spark, condition) == keys


@pytest.mark.parametrize(
    "condition", ["k >= j AND x < j + 9", "j + 9 > k AND j - 1 <= k"]
)
def test_range_join_requires_bounds_on_same_expression(spark, condition):
    left = make_skewed_df(spark, "k", "x", 1, rows=90)
    right = spark.range(0, 20, 3).toDF("j")
    assert_rows(
        join_by_rule(left, right, condition, "inner"),
        collect_rows(left.join(right, F.expr(condition))),
    )


def test_broadcast_cross_join_accepts_small_table_on_either_side(spark):
    large = spark.range(MAX_FAN_OUT + 1)
    small = make_df(spark, "tag string", ["a", "a", None])
    large, small, empty = (
        JoinSide(large, []),
        JoinSide(small, []),
        JoinSide(small.limit(0), []),
    )
    for joined in (
        broadcast_cross_join(large, small),
        broadcast_cross_join(small, large).select("id", "tag"),
    ):
        assert "Join" not in get_physical_plan(joined)
        assert_rows(
            joined,
            [(n, tag) for n in range(MAX_FAN_OUT + 1) for tag in ("a", "a", None)],
        )
    assert broadcast_cross_join(large, empty).count() == 0


def test_broadcast_cross_join_uses_block_join_for_two_large_sides(spark, as_if_large):
    sides = JoinSide(spark.range(210), []), JoinSide(spark.range(220).toDF("other"), [])
    joined = broadcast_cross_join(*sides, max_listed=200)
    assert "NestedLoop" not in get_physical_plan(
        joined
    ) and "Cartesian" not in get_physical_plan(joined)
    assert_rows(joined, [(a, b) for a in range(210) for b in range(220)])
    assert largest_partition_fraction(joined) < 0.3


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "if(id % 100 = 0, -1, if(id % 200 = 1, -2, if(id % 300 = 2, -3, id)))"
    result = collect_rows(
        frequent_values(
            spark.range(600_000, numPartitions=5), F.expr(value_expr), 0.0045, 0.0004
        )
    )
    assert {value: count for value, count, _ in result} == pytest.approx(
        {-1: 6000, -2: 3000}, abs=240
    )


def test_frequent_values_rejects_too_small_error_bound(spark):
    with pytest.raises(ValueError, match="at least"):
        frequent_values(spark.range(1), F.col("id"), 1e-5, 1e-6)


def test_broadcast_cross_join_does_not_pack_oversized_rows_into_array(spark):
    oversized = JoinSide(
        spark.range(3).selectExpr("repeat('x', 4000000 + int(id)) AS text"), []
    )
    assert "Join" in get_physical_plan(
        broadcast_cross_join(JoinSide(spark.range(MAX_FAN_OUT + 1), []), oversized)
    )
