import pytest

from lakeladder.errors import RuleError
from lakeladder.rules import (
    ConformRule,
    IngestRule,
    JoinRule,
    load_rules,
    parse_rules,
    read_rules,
    get_rules_for_target,
    get_target_tables,
)
from lakeladder.shop.rules import conform_rules, join_rules
from tests.support import make_df

HEADER = (
    "source_schema,source_table,source_column_name,"
    "target_catalog,target_schema,target_table,struct_fields\n"
)


def make_join_rule(**overrides):
    defaults = dict(
        target_table="s.a", join_table="s.b", join_alias="b", join_condition="a.k = b.k"
    )
    return JoinRule(**defaults | overrides)


def test_rule_file_with_environment_and_quoted_field_list(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text(
        HEADER + 'in_{env},t,c,main,out_{env},t,"a:INT,b:STRUCT<c:INT,d:INT>"\n',
        "utf-8-sig",
    )
    [rule] = read_rules(spark, ConformRule, str(path), env="dev")
    assert (rule.source, rule.target) == ("in_dev.t", "main.out_dev.t")
    assert rule.struct_fields == "a:INT,b:STRUCT<c:INT,d:INT>"


def test_load_rules_ignores_extra_dataframe_columns(spark):
    columns = (
        "table_name landing_path checkpoint_path schema_name table_type owner".split()
    )
    df = make_df(
        spark,
        ", ".join(f"{c} string" for c in columns),
        [("t", "/in", "/ck", "b_{env}", None, "x")],
    )
    [rule] = load_rules(IngestRule, df, "prod")
    assert (rule.target, rule.source_folder) == ("b_prod.t", "/in/tables/t")
    assert rule.partition_column == "ExtractedAt"


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("in,t,,,out,t,", "lacks source_column_name"),
        ("in,t,c,,out,t,a:INT,b:INT", "too many fields"),
        ("in_{env},t,c,,out,t,", "no environment"),
    ],
)
def test_invalid_rule_lines_are_rejected(line, complaint):
    with pytest.raises(RuleError, match=complaint):
        parse_rules(ConformRule, HEADER + line)


@pytest.mark.parametrize(
    ("spelling", "how"),
    [
        ("LEFT", "left"),
        ("Full_Outer", "full"),
        ("left semi", "semi"),
        ("cross", "inner"),
    ],
)
def test_join_type_aliases_are_normalized(spelling, how):
    assert make_join_rule(join_type=spelling).how == how


def test_invalid_join_rules_are_rejected():
    with pytest.raises(RuleError, match="Unknown join type 'sideways'"):
        make_join_rule(join_type="sideways")
    with pytest.raises(RuleError, match="needs a condition"):
        make_join_rule(join_type="inner", join_condition="")


def test_rules_are_selected_by_target_table():
    rules = [
        make_join_rule(target_table=name, join_type="left")
        for name in ("s.a", "t.a", "s.ba", "S.A")
    ]
    assert get_target_tables(rules) == ["s.a", "t.a", "s.ba"]
    assert get_rules_for_target(rules, "s.a") == [rules[0], rules[3]]
    assert get_rules_for_target(rules, "ba") == [rules[2]]
    for target, expected_error in [
        ("a", "could mean"),
        ("c", "no rules for the table c"),
    ]:
        with pytest.raises(RuleError, match=expected_error):
            get_rules_for_target(rules, target)


def test_shop_rules_cover_all_tables(env):
    assert (len(conform_rules(env)), len(get_target_tables(conform_rules(env)))) == (
        27,
        6,
    )
    assert get_target_tables(join_rules(env)) == [
        env.silver("customers"),
        env.silver("orders"),
    ]
