import pytest

from lakeladder.cli import main
from lakeladder.plans.environment import Environment
from tests.support import assert_rows, make_df

RULE_HEADER = (
    "source_schema,source_table,source_column_name,target_schema,target_table,cast_type"
)


@pytest.fixture
def run(spark, env):
    return lambda *args: main(
        ["--warehouse", env.warehouse.root, "--env", env.name, *args], spark
    )


def test_sql_loads_files_and_overwrites_its_source_table(
    spark, env, run, tmp_path, capsys
):
    # Synthetic email address.
    (tmp_path / "people.json").write_text('{"id": 1, "email": "a@x.example"}')
    people_table = "bronze_{env}.people"
    run("sql", f"SELECT id, email FROM json.`{tmp_path}`", "--into", people_table)
    spark.sql(f"DROP TABLE {env.bronze('people')}")
    run(
        "sql",
        f"SELECT *, get_url_{{env}}(email) AS url FROM {people_table}",
        "--into",
        people_table,
    )
    assert_rows(
        env.read_bronze("people"), [(1, "a@x.example", "https://www.x.example")]
    )

    run("sql", f"SELECT upper(email) FROM {people_table}")
    assert "A@X.EXAMPLE" in capsys.readouterr().out


def test_sql_rows_mode_overwrites_data_and_preserves_table_definition(env, run):
    run(
        "sql",
        "SELECT 1L AS n, 'a' AS part",
        "--into",
        "silver_{env}.t",
        "--partition-by",
        "part",
    )
    run(
        "sql",
        "SELECT 'b' AS part, 2 AS n",
        "--into",
        "silver_{env}.t",
        "--mode",
        "rows",
    )
    assert env.read_silver("t").dtypes == [("n", "bigint"), ("part", "string")]
    assert env.warehouse.partitions(env.silver("t")) == [{"part": "b"}]


def test_dry_run_reports_counts_without_writing(spark, env, run, tmp_path, capsys):
    env.store(
        env.bronze("t"), make_df(spark, "total double", [1.0, 1.5, 2.5, 1e12, None])
    )
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text(RULE_HEADER + "\nbronze_{env},t,total,silver_{env},t,int\n")
    run("conform", "--rules", str(rules_path), "--dry-run")
    assert "|total|5|1|2|" in capsys.readouterr().out.replace(" ", "")
    assert env.tables() == [env.bronze("t")]


def test_compare_counts_row_differences_between_environments(spark, env, run, capsys):
    other_env = Environment(f"{env.name}_b", env.warehouse)
    env.store(env.silver("t"), make_df(spark, "n int", [1, 1, None, 7]))
    other_env.store(other_env.silver("t"), make_df(spark, "n bigint", [1, None, 7]))
    run("compare", other_env.name, "t", "n")
    output_lines = capsys.readouterr().out.replace(" ", "").splitlines()
    assert [line for line in output_lines if line.startswith("|t|")] == ["|t|1|2|1|"]


def test_rule_error_exits_with_error_message(run):
    with pytest.raises(
        SystemExit, match="lakeladder: There are no rules for the table nope"
    ):
        run("conform", "--table", "nope")


def test_pipeline_runs_from_rule_files_with_three_part_table_names(
    spark, env, run, tmp_path
):
    visits_df = make_df(
        spark, "Page string, Hits string", [(" home ", "3"), ("gone", "x")]
    )
    visits_df.write.parquet(str(tmp_path / "tables/visits"))
    run(
        "sql",
        "SELECT 'home' AS page, 'Start' AS title",
        "--into",
        "web.clean_{env}.pages",
    )
    rule_files = {
        "ingest": [
            "table_name,landing_path,checkpoint_path,schema_name",
            f"visits,{tmp_path},{tmp_path},web.raw_{{env}}",
        ],
        "conform": [
            f"source_catalog,target_catalog,{RULE_HEADER}",
            "web,web,raw_{env},visits,Page,clean_{env},visits,string",
            "web,web,raw_{env},visits,Hits,clean_{env},visits,int",
        ],
        "enrich": [
            "target_table,join_table,join_alias,join_type,join_condition",
            "web.clean_{env}.visits,web.clean_{env}.pages,p,LEFT,visits.page = p.page",
        ],
    }
    for stage, lines in rule_files.items():
        (tmp_path / f"{stage}.csv").write_text("\n".join(lines))
        run(stage, "--rules", str(tmp_path / f"{stage}.csv"))
    enriched_df = env.warehouse.read(f"web.clean_{env.name}.visits").drop("ExtractedAt")
    assert_rows(enriched_df, [("home", 3, "home", "Start"), ("gone", None, None, None)])
