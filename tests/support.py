"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


def make_df(spark, schema_ddl, rows=()):
    """Create a DataFrame from tuples, or scalars for a single column. Naive datetimes are treated as UTC."""
    schema = StructType.fromDDL(schema_ddl)
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(schema.names, row, strict=True)) for row in tuples]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def plain(value):
    """Normalize to a hashable value: datetimes become naive UTC, structs become tuples and NaNs compare equal."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value


def collect_rows(table):
    """Collect a DataFrame or Arrow table into a list of normalized tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return [
        plain(row)
        for row in zip(*(column.to_pylist() for column in arrow_table.columns))
    ]


def assert_rows(table, expected):
    expected_rows = [
        plain(row if isinstance(row, tuple) else (row,)) for row in expected
    ]
    assert Counter(collect_rows(table)) == Counter(expected_rows)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    expected_types = [
        field.dataType.simpleString()
        for field in from_arrow_schema(expected.schema, False)
    ]
    assert result_df.dtypes == list(zip(expected.column_names, expected_types))
    actual_counts = Counter(collect_rows(result_df))
    expected_counts = Counter(collect_rows(expected))
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def largest_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    with_partition_ids = df.select(F.spark_partition_id(), F.struct("*")).toArrow()
    partition_sizes = Counter(with_partition_ids[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_columns(spark, table):
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]


def get_parquet_mtimes(location):
    """Map each Parquet file under a local directory to its modification time."""
    folder = Path(location.removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


class Stop(Exception):
    """Raised to simulate the process being killed."""


def inject_failure(monkeypatch, target, method_name, *, call=1, after=False):
    """Patch a method to raise Stop on invocation number `call`, before or after the original runs."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        should_fail = len(calls) == call
        result = None if should_fail and not after else original(*args, **kwargs)
        if should_fail:
            raise Stop
        return result

    monkeypatch.setattr(target, method_name, wrapper)
