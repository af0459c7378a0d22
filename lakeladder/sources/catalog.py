"""Register folders of Parquet files as external tables in the catalog."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import batched
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from lakeladder.errors import TableExistsError
from lakeladder.functions.names import quoted, sql_text

# Timestamps in partition folder names are written and read in this time zone.
PARTITION_TIME_ZONE_OPTIONS = {"timeZone": "UTC"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 1000


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table.

    ``partitions`` maps each partition, such as ``day=2025-01-01``, to the data folder that holds
    it. That is ``folder`` unless the partition was carried over from an earlier version.
    """

    number: int
    folder: str
    columns: str
    partition_by: list[str]
    partitions: dict[str, str] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    streamed: bool = False

    @property
    def label(self) -> str:
        return f"lakeladder version {self.number} in {self.folder}"

    def extends(self, old: TableVersion) -> bool:
        """Return whether this version keeps the schema, partitioning and partitions of ``old``."""
        same_definition = (self.columns, self.partition_by) == (
            old.columns,
            old.partition_by,
        )
        return same_definition and old.partitions.items() <= self.partitions.items()


def quote_table_name(table: str) -> str:
    """Quote each part of a qualified table name."""
    return ".".join(map(quoted, table.split(".")))


def is_version_registered(
    spark: SparkSession, table: str, version: TableVersion
) -> bool:
    """Return whether the table's catalog entry points to this version."""
    name = quote_table_name(table)
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description == version.label
    )


def check_replaceable(spark: SparkSession, table: str) -> None:
    """Raise if ``table`` is a view, or a managed table whose files would be deleted on drop."""
    name = quote_table_name(table)
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise TableExistsError(
            f"{table} is managed or a view; replacing it takes a table format."
        )


def register_version(
    spark: SparkSession, table: str, table_root: str, version: TableVersion
) -> None:
    """Register a version, whose data folders are under ``table_root``, as an external table.

    The entry is built under a staging name first, so readers never see it with missing partitions.
    Dropping an external table does not delete its files.
    """
    check_replaceable(spark, table)
    name = quote_table_name(table)
    staging_name = quote_table_name(f"{table}__next")
    schema = table.rpartition(".")[0]
    schema_folder = table_root.rpartition("/")[0]
    options = ", ".join(
        f"{key} {sql_text(value)}" for key, value in PARTITION_TIME_ZONE_OPTIONS.items()
    )
    location = sql_text(f"{table_root}/{version.folder}")
    # A table created directly on streaming output gets an inferred schema, not the declared one.
    initial_location = (
        sql_text(f"{table_root}/_versions") if version.streamed else location
    )
    partitioning = ", ".join(map(quoted, version.partition_by))

    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_table_name(schema)} LOCATION {sql_text(schema_folder)}"
    )
    spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
    spark.sql(f"""
        CREATE TABLE {staging_name} ({version.columns}) USING parquet OPTIONS ({options})
        {f"PARTITIONED BY ({partitioning})" if partitioning else ""}
        LOCATION {initial_location} COMMENT {sql_text(version.label)}
        """)
    if version.streamed:
        spark.sql(f"ALTER TABLE {staging_name} SET LOCATION {location}")
    _add_partitions(spark, staging_name, table_root, version.partitions.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def advance_version(
    spark: SparkSession,
    table: str,
    table_root: str,
    old: TableVersion,
    new: TableVersion,
) -> None:
    """Update the catalog entry in place from ``old`` to a version that extends it.

    The table stays registered throughout, and only its new partitions have to be added.
    """
    name = quote_table_name(table)
    spark.sql(
        f"ALTER TABLE {name} SET LOCATION {sql_text(f'{table_root}/{new.folder}')}"
    )
    _add_partitions(
        spark, name, table_root, new.partitions.items() - old.partitions.items()
    )
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES (comment = {sql_text(new.label)})")


def parse_partition_values(path: str) -> dict[str, str | None]:
    """Parse a path like ``day=2025-01-01/load=2`` into ``{"day": "2025-01-01", "load": "2"}``."""
    pairs = (map(unquote, part.split("=", 1)) for part in path.split("/"))
    return {
        column: None if value == _NULL_PARTITION else value for column, value in pairs
    }


def _add_partitions(
    spark: SparkSession,
    name: str,
    table_root: str,
    partitions: Iterable[tuple[str, str]],
) -> None:
    clauses = [
        f"PARTITION ({_partition_spec(path)}) LOCATION {sql_text(f'{table_root}/{folder}/{path}')}"
        for path, folder in partitions
    ]
    for batch in batched(clauses, _PARTITIONS_PER_STATEMENT):
        _get_utc_session(spark).sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(batch)}"
        )


def _get_utc_session(spark: SparkSession) -> SparkSession:
    """Return a UTC session, so daylight saving time gaps cannot shift partition timestamps."""
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC"):
        spark = spark.newSession()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _partition_spec(path: str) -> str:
    return ", ".join(
        f"{quoted(column)} = {'null' if value is None else sql_text(value)}"
        for column, value in parse_partition_values(path).items()
    )
