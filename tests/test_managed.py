"""Tests for catalog-managed tables with a configurable storage format."""

from unittest.mock import MagicMock

import pytest

from lakeladder.errors import SchemaChangeError, TableExistsError
from lakeladder.shop.bronze import ingest_rules
from lakeladder.sources.landing import land_rows
from lakeladder.sources.warehouse import Warehouse
from lakeladder.streaming.ingest import ingest_table
from tests.support import (
    Stop,
    assert_rows,
    make_df,
    get_partition_columns,
    inject_failure,
)


@pytest.fixture
def warehouse(spark, env):
    return Warehouse(spark, env.warehouse.root, table_format="orc")


@pytest.fixture
def theirs(spark, env):
    """Create a managed, partitioned Parquet table without going through Warehouse."""
    table = f"spark_catalog.{env.silver('t')}"
    spark.sql(f"CREATE SCHEMA {env.silver_schema}")
    df = make_df(spark, "n int, part string", [(1, "a"), (2, "b")])
    df.write.partitionBy("part").saveAsTable(table, "parquet")
    return table


def replace_from_itself(warehouse, table):
    df = warehouse.read(table).selectExpr("n * 10 AS m", "n > 1 AS big")
    warehouse.replace(table, df, ["big"], {"url": "kept"})


def test_managed_table_is_replaced_from_itself_in_configured_format(
    spark, warehouse, theirs
):
    replace_from_itself(warehouse, theirs)
    stored = spark.sql(f"SELECT * FROM {theirs}")
    assert_rows(stored, [(10, False), (20, True)])
    assert all(path.endswith(".orc") for path in stored.inputFiles())
    assert spark.catalog.getTable(theirs).tableType == "MANAGED"
    assert (get_partition_columns(spark, theirs), warehouse.properties(theirs)) == (
        ["big"],
        {"url": "kept"},
    )


@pytest.mark.parametrize("statement", range(2, 6))
def test_failure_during_swap_leaves_complete_table(
    spark, warehouse, theirs, monkeypatch, statement
):
    inject_failure(monkeypatch, spark, "sql", call=statement)
    with pytest.raises(Stop):
        replace_from_itself(warehouse, theirs)
    old_rows = [(1, "a"), (2, "b")]
    new_rows = [(10, False), (20, True)]
    assert_rows(warehouse.read(theirs), new_rows if statement > 3 else old_rows)


def test_streaming_ingest_evolves_managed_table_schema(spark, env, warehouse, tmp_path):
    [rule] = ingest_rules(env, str(tmp_path), "t")

    def ingest(schema, row, **options):
        land_rows(make_df(spark, schema, [row]), rule.source_folder)
        return ingest_table(warehouse, rule, **options).drop("ExtractedAt")

    ingest("n int", 1)
    assert_rows(ingest("n int, at struct<a:int>", (2, (5,))), [(1, None), (2, (5,))])
    assert all(path.endswith(".orc") for path in spark.table(rule.target).inputFiles())
    with pytest.raises(SchemaChangeError, match="in place"):
        ingest("at struct<b:int>", ((6,),))
    assert_rows(
        ingest("n int", 4, reset=True).selectExpr("coalesce(n, at.b)"), [1, 2, 4, 6]
    )

    warehouse.rewrite(rule.target, warehouse.read(rule.target))
    with pytest.raises(TableExistsError, match="not made by ingest"):
        ingest_table(warehouse, rule)


def test_custom_catalog_uses_create_or_replace(warehouse, configure):
    configure("spark.sql.catalog.lake", "made.up.Catalog")
    mock_df = MagicMock()
    warehouse.replace("lake.silver.t", mock_df, ["day"])
    mock_df.writeTo.assert_called_once_with("`lake`.`silver`.`t`")
    mock_using = mock_df.writeTo().tableProperty().using
    mock_using.assert_called_once_with("orc")
    mock_using().partitionedBy().createOrReplace.assert_called_once()
