import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from lakeladder.errors import (
    CheckpointError,
    RuleError,
    SchemaChangeError,
    TableExistsError,
)
from lakeladder.shop.bronze import ingest_rules
from lakeladder.streaming import ingest
from lakeladder.streaming.ingest import ingest_all, ingest_table
from tests.support import (
    Stop,
    assert_rows,
    get_parquet_mtimes,
    get_partition_columns,
    collect_rows,
    inject_failure,
)


@pytest.fixture
def rules(env, tmp_path):
    return ingest_rules(env, str(tmp_path), "first", "second")


@pytest.fixture
def rule(rules):
    return rules[0]


def write_landing_file(rule, **columns):
    folder = Path(rule.source_folder)
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(pa.table(columns), path)
    return path


def test_ingests_each_file_exactly_once_and_preserves_load_timestamp(spark, env, rule):
    write_landing_file(rule, n=[1, 1], ExtractedAt=["replaced"] * 2)
    first_load_rows = collect_rows(ingest_table(env.warehouse, rule))
    os.utime(write_landing_file(rule, n=[2]), (1e9, 1e9))
    ingest_table(env.warehouse, rule)
    bronze_df = ingest_table(env.warehouse, rule)

    assert_rows(bronze_df.filter("n = 1"), first_load_rows)
    [(_, second_load_ts)] = collect_rows(bronze_df.filter("n = 2"))
    assert second_load_ts > first_load_rows[0][1] > datetime(2025, 1, 1)
    assert get_partition_columns(spark, rule.target) == ["ExtractedAt"]


@pytest.mark.parametrize("partition", ["ExtractedAt", "ExtractedOn", "n", ""])
def test_schema_evolution_adds_new_columns(env, rule, partition):
    rule = replace(rule, partition_column=partition)
    write_landing_file(rule, n=[1], gone=["a"])
    ingest_table(env.warehouse, rule)
    write_landing_file(rule, new=["b"], n=[2])
    bronze_df = ingest_table(env.warehouse, rule, tags={"run": 2})
    assert_rows(
        bronze_df.select("n", "gone", "new", "run"),
        [(1, "a", None, None), (2, None, "b", 2)],
    )


def test_schema_evolution_adds_nested_fields_in_structs_and_arrays(env, rule):
    write_landing_file(rule, home=[{"city": "A"}], books=[[{"id": 1}]])
    ingest_table(env.warehouse, rule)
    write_landing_file(
        rule, home=[{"zip": 9, "city": "B"}], books=[[{"id": 2, "gift": True}]]
    )
    ingest_table(env.warehouse, rule)
    evolved_version = env.warehouse.version(rule.target)
    bronze_df = ingest_table(env.warehouse, rule).select("home", "books")
    assert_rows(bronze_df, [(("A", None), [(1, None)]), (("B", 9), [(2, True)])])
    assert env.warehouse.version(rule.target) == evolved_version


def test_column_added_during_stream_startup_raises_until_reset(env, rule, monkeypatch):
    write_landing_file(rule, n=[1])
    run_stream = ingest.run_until_caught_up

    def land_and_run(*args):
        write_landing_file(rule, n=[2], late=["x"])
        run_stream(*args)

    with monkeypatch.context() as patch, pytest.raises(
        SchemaChangeError, match="late.*reset"
    ):
        patch.setattr(ingest, "run_until_caught_up", land_and_run)
        ingest_table(env.warehouse, rule)
    with pytest.raises(SchemaChangeError, match="late.*reset"):
        ingest_table(env.warehouse, rule)
    bronze_df = ingest_table(env.warehouse, rule, reset=True)
    assert_rows(bronze_df.select("n", "late"), [(1, None), (2, "x")])


def test_ingested_files_are_not_reread(env, rule, tmp_path, configure):
    configure("spark.sql.streaming.fileSource.log.compactInterval", 2)
    rule = replace(rule, landing_path=str(tmp_path / "a b+c%20"))
    for n in range(4):
        landing_file = write_landing_file(rule, **{f"c{n}": [n]})
        bronze_df = ingest_table(env.warehouse, rule)
        landing_file.write_text("spoiled on purpose for this test")
    assert_rows(bronze_df.selectExpr("coalesce(c0, c1, c2, c3)"), range(4))


def test_emptied_landing_folder_leaves_table_unchanged(env, rule):
    landing_file = write_landing_file(rule, n=[1])
    ingest_table(env.warehouse, rule)
    landing_file.unlink()
    assert_rows(ingest_table(env.warehouse, rule).select("n"), [1])


@pytest.mark.parametrize("beside_old_files", [True, False])
def test_rejects_column_type_change(env, rule, tmp_path, beside_old_files):
    write_landing_file(rule, n=[1])
    ingest_table(env.warehouse, rule)
    rule = (
        rule
        if beside_old_files
        else replace(rule, landing_path=str(tmp_path / "other"))
    )
    write_landing_file(rule, n=["one"])
    with pytest.raises(SchemaChangeError, match="changed its type"):
        ingest_table(env.warehouse, rule)
    assert_rows(env.warehouse.read(rule.target).select("n"), [1])


def test_resumes_from_checkpoint_after_partial_failure(env, rule, monkeypatch):
    for n in range(3):
        os.utime(write_landing_file(rule, n=[n]), (1e9 + n, 1e9 + n))
    original_stamp = ingest.stamp
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ingest,
            "stamp",
            lambda df: original_stamp(df.filter("assert_true(n != 1) IS NULL")),
        )
        ingest_table(env.warehouse, rule, tags={"run": 1}, max_files=1)
    assert_rows(env.warehouse.read(rule.target).select("n"), [0])
    bronze_df = ingest_table(env.warehouse, rule, tags={"run": 2})
    assert_rows(bronze_df.select("n", "run"), [(0, 1), (1, 2), (2, 2)])


def test_reset_atomically_replaces_only_selected_table(
    env, rules, tmp_path, monkeypatch
):
    for rule in rules:
        write_landing_file(rule, n=[1])
    ingest_all(env.warehouse, rules, tags={"run": 1})
    mtimes_before = get_parquet_mtimes(str(tmp_path)) | get_parquet_mtimes(
        env.warehouse.root
    )

    inject_failure(monkeypatch, ingest, "run_until_caught_up", after=True)
    with pytest.raises(Stop):
        ingest_table(env.warehouse, rules[0], reset=True, tags={"run": 2})
    assert_rows(env.read_bronze("first").select("run"), [1])

    ingest_all(env.warehouse, rules, reset=["first"], tags={"run": 3})
    bronze_dfs = ingest_all(env.warehouse, rules, tags={"run": 4})
    assert [collect_rows(df.select("run")) for df in bronze_dfs.values()] == [
        [(3,)],
        [(1,)],
    ]
    assert (
        mtimes_before.items()
        <= (
            get_parquet_mtimes(str(tmp_path)) | get_parquet_mtimes(env.warehouse.root)
        ).items()
    )


def test_missing_checkpoint_raises(env, rule, tmp_path):
    write_landing_file(rule, n=[1])
    ingest_table(env.warehouse, rule)
    with pytest.raises(CheckpointError, match="reset"):
        ingest_table(
            env.warehouse, replace(rule, checkpoint_path=str(tmp_path / "elsewhere"))
        )


def test_table_failure_raises_without_blocking_other_tables(env, rules):
    write_landing_file(rules[1], n=[1])
    with pytest.raises(AnalysisException, match="tables/first"):
        ingest_all(env.warehouse, rules)
    assert env.read_bronze("second").count() == 1


def test_rejects_invalid_rules_conflicting_writes_and_partition_changes(
    spark, env, rules
):
    for case_rules, reset in [([], []), (rules * 2, []), (rules, ["unknown"])]:
        with pytest.raises(RuleError):
            ingest_all(env.warehouse, case_rules, reset=reset)
    for rule in rules:
        write_landing_file(rule, n=[1])
    env.store(rules[0].target, spark.range(1))
    with pytest.raises(TableExistsError, match="not made by ingest"):
        ingest_table(env.warehouse, rules[0])

    bronze_df = ingest_table(env.warehouse, rules[1])
    with pytest.raises(TableExistsError, match="fed by a stream"):
        env.warehouse.write(rules[1].target, bronze_df, "append")
    with pytest.raises(SchemaChangeError, match="partitioning"):
        ingest_table(env.warehouse, replace(rules[1], partition_column="n"))
