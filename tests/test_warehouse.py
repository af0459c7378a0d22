from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeladder.errors import SchemaChangeError, TableExistsError
from lakeladder.session import run_in_parallel
from lakeladder.shop.geography import partition_towns_by_code
from lakeladder.sources.storage import Storage
from lakeladder.sources.warehouse import Warehouse
from tests.support import (
    Stop,
    assert_rows,
    get_parquet_mtimes,
    make_df,
    collect_rows,
    inject_failure,
)

TABLE_SCHEMA = "n int, part string"


@pytest.fixture
def table(env):
    return env.silver("t")


@pytest.fixture
def warehouse(env):
    return env.warehouse


def test_replace_table_from_itself_with_new_schema_and_partitioning(
    spark, warehouse, table
):
    warehouse.replace(
        table, make_df(spark, TABLE_SCHEMA, [(1, "a"), (2, "b")]), ["part"]
    )
    old_files = get_parquet_mtimes(warehouse.root)
    warehouse.replace(
        table, warehouse.read(table).selectExpr("n * 10 AS m", "n > 1 AS big"), ["big"]
    )

    assert_rows(spark.sql(f"SELECT * FROM {table}"), [(10, False), (20, True)])
    assert_rows(spark.sql(f"SHOW PARTITIONS {table}"), ["big=false", "big=true"])
    [unused_dir] = warehouse.unused_folders(table)
    assert get_parquet_mtimes(unused_dir) == old_files


def test_edge_case_partition_values_and_paths_round_trip(
    spark, tmp_path, table, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    timestamps = [datetime(2025, 11, 2, hour, 30, 0, 1) for hour in (5, 6)] + [
        datetime(2025, 3, 9, 2, 30),
        None,
    ]
    rows = list(zip(range(4), timestamps, ["a/b=c", "it's 100%", "a b+\\", None]))
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"))
    warehouse.replace(
        table, make_df(spark, "n int, at timestamp, part string", rows), ["at", "part"]
    )
    assert_rows(warehouse.read(table), rows)


def test_failed_write_preserves_existing_table(spark, warehouse, table):
    warehouse.replace(table, spark.range(100, numPartitions=4))
    with pytest.raises(PySparkException, match="halfway"):
        warehouse.replace(
            table,
            warehouse.read(table).filter("assert_true(id < 90, 'halfway') IS NULL"),
        )
    assert_rows(warehouse.read(table), range(100))


@pytest.mark.parametrize("statement", [None, *range(1, 7)])
def test_rewrite_is_atomic_on_failure(spark, env, table, monkeypatch, statement):
    schema = (
        "country string, town string, cod_town string, province string, delivery_no int"
    )
    old_rows = [("x", " A", "", "p", 1), ("y", "B", "C", None, 2)]
    new_rows = [
        ("x", "A", "", 1, False),
        ("y", "B", "C", 2, True),
    ]
    env.store(table, make_df(spark, schema, old_rows), ["delivery_no"])
    if statement:
        inject_failure(monkeypatch, spark, "sql", call=statement)
    else:
        inject_failure(monkeypatch, Storage, "create_text")
    with pytest.raises(Stop):
        partition_towns_by_code(env, table)

    assert_rows(
        Warehouse(spark, env.warehouse.root).read(table),
        new_rows if statement else old_rows,
    )
    assert_rows(partition_towns_by_code(env, table), new_rows)


def test_table_is_readable_after_catalog_entry_is_dropped(spark, env, warehouse, table):
    warehouse.replace(table, make_df(spark, TABLE_SCHEMA, [(1, "a")]), ["part"])
    spark.sql(f"DROP TABLE {table}")
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.tables(env.silver_schema) == [table]
    assert_rows(reopened.read(f"spark_catalog.{table.upper()}"), [(1, "a")])


def test_concurrent_jobs_can_read_unregistered_table(spark, warehouse, table):
    warehouse.replace(table, spark.range(5))
    spark.sql(f"DROP TABLE {table}")
    assert (
        run_in_parallel(spark, [lambda: warehouse.read(table).count()] * 4) == [5] * 4
    )


def test_replace_with_same_definition_preserves_catalog_entry(spark, warehouse, table):
    warehouse.replace(table, spark.range(5))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES (steward = 'sales')")
    warehouse.replace(table, warehouse.read(table).filter("id < 2"))
    assert_rows(spark.table(table), [0, 1])
    assert ("steward", "sales") in collect_rows(
        spark.sql(f"SHOW TBLPROPERTIES {table}")
    )


@pytest.mark.parametrize("statement", [1, 2, 3])
def test_adding_partitions_recovers_from_failure(
    spark, warehouse, table, monkeypatch, statement
):
    def add_partition(n):
        warehouse.replace_partitions(
            table, make_df(spark, TABLE_SCHEMA, [(n, str(n))]), ["part"]
        )

    add_partition(1)
    inject_failure(monkeypatch, spark, "sql", call=statement)
    with pytest.raises(Stop):
        add_partition(2)
    add_partition(3)
    assert_rows(spark.table(table).select("n"), [1, 2, 3])


def test_publish_rejects_stale_draft_after_concurrent_write(spark, warehouse, table):
    stale_draft = warehouse.draft(table, spark.range(1).schema, [])
    warehouse.replace(table, spark.range(3))
    with pytest.raises(FileExistsError):
        warehouse.publish(table, stale_draft)
    assert warehouse.read(table).count() == 3


@pytest.mark.parametrize(
    ("mode", "kept"),
    [
        ("Overwrite", [2, 3]),
        ("append", [1, 2, 3]),
        ("ignore", [1]),
        ("error", [1]),
    ],
)
def test_save_modes(spark, warehouse, table, mode, kept):
    warehouse.write(table, make_df(spark, TABLE_SCHEMA, [(1, "a")]), mode, ["part"])
    incoming_df = make_df(spark, "part string, n int", [("a", 2), ("b", 3)])
    if mode == "error":
        with pytest.raises(TableExistsError, match="already exists"):
            warehouse.write(table, incoming_df, mode)
    else:
        warehouse.write(table, incoming_df, mode)
    assert_rows(warehouse.read(table).select("n"), kept)


def test_write_rejects_unknown_mode_and_invalid_table_name(spark, warehouse, table):
    with pytest.raises(ValueError, match="Unknown save mode"):
        warehouse.write(table, spark.range(1), "upsert")
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.write("../elsewhere", spark.range(1))


def test_replace_rows_preserves_schema_and_partitioning(spark, warehouse, table):
    warehouse.replace(
        table, make_df(spark, "n bigint, part string", [(1, "a")]), ["part"]
    )
    warehouse.replace_rows(table, make_df(spark, "PART string, n int", [("b", 2)]))
    assert warehouse.read(table).dtypes == [("n", "bigint"), ("part", "string")]
    assert (
        collect_rows(warehouse.read(table)),
        warehouse.partition_columns(table),
    ) == (
        [(2, "b")],
        ["part"],
    )
    with pytest.raises(SchemaChangeError):
        warehouse.replace_rows(
            table, warehouse.read(table).withColumn("extra", F.lit(1))
        )


def test_replace_partitions_preserves_other_partitions(spark, warehouse, table):
    warehouse.replace_partitions(
        table,
        make_df(spark, TABLE_SCHEMA, [(1, "a"), (2, "b"), (3, None)]),
        ["part"],
        {"x": 1},
    )
    warehouse.replace_partitions(
        table, make_df(spark, TABLE_SCHEMA, [(4, "b"), (5, "c")]), ["part"], {"y": 2}
    )
    warehouse.write(table, make_df(spark, TABLE_SCHEMA, [(6, "a"), (7, "d")]), "append")
    assert_rows(
        warehouse.read(table),
        [(1, "a"), (3, None), (4, "b"), (5, "c"), (6, "a"), (7, "d")],
    )
    assert warehouse.properties(table) == {"x": 1, "y": 2}
    [replaced_dir] = warehouse.unused_folders(table)
    assert_rows(spark.read.parquet(replaced_dir), [2])


def test_managed_table_allows_read_and_append_but_rejects_replace(
    spark, env, warehouse
):
    managed_table = f"default.{env.name}"
    make_df(spark, TABLE_SCHEMA, [(1, "a")]).write.partitionBy("part").saveAsTable(
        managed_table
    )
    warehouse.write(managed_table, make_df(spark, TABLE_SCHEMA, [(2, "b")]), "append")
    with pytest.raises(TableExistsError, match="managed"):
        warehouse.replace(managed_table, spark.range(1))
    assert_rows(warehouse.read(managed_table), [(1, "a"), (2, "b")])
    assert warehouse.partition_columns(managed_table) == ["part"]


def test_unknown_catalog_becomes_schema_prefix(spark, warehouse, table):
    for mode in ("error", "append"):
        warehouse.write(f"Sales.{table}", spark.range(2), mode)
    assert_rows(spark.table(f"sales__{table}"), [0, 0, 1, 1])
    assert warehouse.tables(f"sales.{table.partition('.')[0]}") == [f"sales.{table}"]
    assert not warehouse.exists(table)


def test_reads_temp_view_by_name(spark, env, warehouse):
    spark.range(2).createTempView(env.name)
    assert_rows(warehouse.read(env.name), [0, 1])
