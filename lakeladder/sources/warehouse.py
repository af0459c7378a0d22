"""Versioned catalog tables with crash-safe overwrites, even from a query on the same table.

Spark refuses to overwrite a Parquet table that the query reads, and an interrupted overwrite has
already deleted the old rows. Every overwrite is therefore written to a new folder::

    <root>/<schema>/<table>/data-<id>/...          data files from one write
    <root>/<schema>/<table>/_versions/<n>.json     manifest pointing to a completed write

The manifest is written last and commits the version. The catalog entry is updated afterwards, and
is repaired on the next read if a job failed in between or the session has no persistent catalog.
Nothing is ever deleted; :meth:`Warehouse.unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeladder.errors import PipelineError, SchemaChangeError, TableExistsError
from lakeladder.functions.names import resolve_name
from lakeladder.sources import catalog
from lakeladder.sources.catalog import (
    PARTITION_TIME_ZONE_OPTIONS,
    TableVersion,
    quote_table_name,
)
from lakeladder.sources.managed import ManagedTable
from lakeladder.sources.storage import Storage

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def table_key(table: str) -> str:
    """Normalize a table name to lowercase ``schema.table`` for the session catalog.

    That catalog has a two-level namespace, so ``sales.silver.t`` becomes ``sales__silver.t``.
    """
    if not re.fullmatch(r"\w+(\.\w+){0,2}", table, re.ASCII):
        raise ValueError(f"{table!r} is not a table name like schema.table.")
    schema, _, name = table.rpartition(".")
    return f"{_schema_key(schema)}.{name.lower()}"


def new_data_folder() -> str:
    return f"data-{uuid.uuid4().hex[:12]}"


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance partitions to avoid writing many small files."""
    return rows.hint("rebalance")


class Warehouse:
    """Manages the tables under one root folder. Each table supports one writer at a time.

    Tables maintained by other tools, in any of the session's catalogs, can also be read by name.
    Names in another configured catalog are written to that catalog. If ``table_format`` is set
    (e.g. ``orc`` or ``delta``), every table is catalog-managed in that format, and existing
    managed tables can be overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, table_format: str | None = None):
        self.spark = spark
        self.table_format = table_format
        self.storage = Storage(spark)
        self.root = self.storage.qualify(root)
        self._provided: dict[str, DataFrame] = {}
        # Concurrent jobs may race to register the same missing table in the catalog.
        self._entry_locks: dict[str, Lock] = defaultdict(Lock)

    def provide(self, table: str, rows: DataFrame) -> None:
        """Expose a DataFrame to rules under a table name until that table is written."""
        self._provided[table_key(table)] = rows

    def managed(self, table: str) -> ManagedTable | None:
        """Return a ManagedTable if the table is catalog-managed, otherwise None."""
        if self._is_in_other_catalog(table):
            return ManagedTable(
                self.spark, table, self.table_format, in_session_catalog=False
            )
        if self.table_format:
            key = table_key(table)
            return ManagedTable(
                self.spark, key, self.table_format, in_session_catalog=True
            )
        return None

    def exists(self, table: str) -> bool:
        """Return whether the table exists in this warehouse or in the catalog."""
        if managed := self.managed(table):
            return managed.exists()
        return bool(self.version(table)) or self.spark.catalog.tableExists(
            self._sql_name(table)
        )

    def tables(self, schema: str) -> list[str]:
        """List the names of the tables stored in a schema."""
        manifest_dirs = self.storage.find(
            f"{self.root}/{_schema_key(schema)}", "*/_versions"
        )
        return [f"{schema}.{path.partition('/')[0]}" for path in manifest_dirs]

    def read(self, table: str) -> DataFrame:
        """Read the current version of the table."""
        key = table_key(table)
        with self._entry_locks[key]:
            if (managed := self.managed(table)) and managed.exists():
                return managed.read()
            version = self.version(table)
            if version is None:
                provided = self._provided.get(key)
                return (
                    self.spark.table(self._sql_name(table))
                    if provided is None
                    else provided
                )
            if not catalog.is_version_registered(self.spark, key, version):
                catalog.register_version(self.spark, key, self._home(table), version)
            elif version.streamed:
                self.spark.catalog.refreshTable(quote_table_name(key))
            return self.spark.table(quote_table_name(key))

    def partition_columns(self, table: str) -> list[str]:
        if version := self.version(table):
            return version.partition_by
        if table_key(table) in self._provided:
            return []
        columns = self.spark.catalog.listColumns(self._sql_name(table))
        return [column.name for column in columns if column.isPartition]

    def partitions(self, table: str) -> list[dict[str, str | None]]:
        """List the partition values written by this warehouse as strings, with times in UTC."""
        version = self.version(table)
        return (
            [catalog.parse_partition_values(path) for path in version.partitions]
            if version
            else []
        )

    def properties(self, table: str) -> dict[str, Any]:
        """Return the properties committed with the table's data, such as job progress."""
        if managed := self.managed(table):
            return managed.properties()
        version = self.version(table)
        return version.properties if version else {}

    def write(
        self,
        table: str,
        rows: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Write using a Spark save mode and return whether the rows were written.

        An append adds files to the current version and is no more crash-safe than Spark's own.
        Jobs that may be retried should use :meth:`replace_partitions` for idempotent writes.
        """
        mode = mode.lower()
        if mode not in SAVE_MODES:
            raise ValueError(
                f"Unknown save mode {mode!r}; choose from {', '.join(SAVE_MODES)}."
            )
        if mode == "overwrite" or not self.exists(table):
            self.replace(table, rows, partition_by)
        elif mode == "append":
            self._append(table, rows)
        elif mode == "ignore":
            return False
        else:
            raise TableExistsError(f"The table {table} already exists.")
        return True

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Create or replace a table's data, schema and partitioning. ``rows`` may read from it."""
        if managed := self.managed(table):
            managed.replace(rows, partition_by, properties or {})
            return
        version = self._write_version(table, rows, partition_by)
        self.publish(table, replace(version, properties=dict(properties or {})))

    def rewrite(self, table: str, rows: DataFrame) -> None:
        """Overwrite the data and schema, preserving the partitioning and table properties."""
        properties = self.properties(table)
        # An ingest stream cannot resume on top of files that it did not write.
        properties.pop("stream", None)
        self.replace(table, rows, self.partition_columns(table), properties)

    def replace_rows(self, table: str, rows: DataFrame) -> None:
        """Overwrite the data, preserving the schema and partitioning, like INSERT OVERWRITE."""
        self.rewrite(table, self._fitted(table, rows))

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite or add only the partitions present in ``rows`` (dynamic partition overwrite).

        Partitions and properties are committed atomically, so a job can record its progress with
        its output and never apply the same input twice.
        """
        old_version = self.version(table)
        if old_version is None and self.exists(table):
            raise TableExistsError(f"{table} is not stored in this warehouse.")
        if not partition_by or (
            old_version and old_version.partition_by != list(partition_by)
        ):
            raise SchemaChangeError(
                f"{table} is not partitioned by {list(partition_by)}."
            )
        if old_version:
            _check_not_streamed(table, old_version)
            rows = self._fitted(table, rows)
        new_version = self._write_version(table, rows, partition_by)
        base_version = old_version or new_version
        merged_version = replace(
            new_version,
            partitions={**base_version.partitions, **new_version.partitions},
            properties={**base_version.properties, **(properties or {})},
        )
        self.publish(table, merged_version)

    def unused_folders(self, table: str) -> list[str]:
        """List the folders of superseded versions and partitions, and of uncommitted writes."""
        version = self.version(table)
        table_dir = self._home(table)
        unused = []
        for folder in self.storage.find(table_dir, "data-*"):
            if version is None or folder not in (
                version.folder,
                *version.partitions.values(),
            ):
                unused.append(f"{table_dir}/{folder}")
            elif folder != version.folder:
                partitions = self._partitions_in_folder(
                    table, replace(version, folder=folder)
                )
                superseded = partitions.items() - version.partitions.items()
                unused += [
                    f"{table_dir}/{folder}/{path}" for path, _ in sorted(superseded)
                ]
        return unused

    def version(self, table: str) -> TableVersion | None:
        """Return the table's current version, or None if it is not stored in this warehouse."""
        manifest_dir = f"{self._home(table)}/_versions"
        latest_file = self.storage.find_last(manifest_dir, "*.json")
        if latest_file is None or self.table_format:
            return None
        return TableVersion(
            **json.loads(self.storage.read_text(f"{manifest_dir}/{latest_file}"))
        )

    def draft(
        self, table: str, schema: StructType, partition_by: Sequence[str]
    ) -> TableVersion:
        """Prepare the next version with a new data folder. It takes effect once published."""
        if self.managed(table):
            raise PipelineError(
                f"This job cannot leave {table} to a catalog or table format."
            )
        catalog.check_replaceable(self.spark, table_key(table))
        resolved_columns = [
            resolve_name(column, schema.names) for column in partition_by
        ]
        if None in resolved_columns:
            raise SchemaChangeError(
                f"{table} cannot be partitioned by {list(partition_by)}."
            )
        current_version = self.version(table)
        return TableVersion(
            number=current_version.number + 1 if current_version else 1,
            folder=new_data_folder(),
            columns=schema.toNullable().toDDL(),
            partition_by=resolved_columns,
        )

    def location(self, table: str, version: TableVersion) -> str:
        return f"{self._home(table)}/{version.folder}"

    def publish(self, table: str, version: TableVersion) -> None:
        """Commit a version by writing its manifest, then update the catalog entry."""
        key = table_key(table)
        table_dir = self._home(table)
        with self._entry_locks[key]:
            old = self.version(table)
            manifest_path = f"{table_dir}/_versions/{version.number:010d}.json"
            self.storage.create_text(manifest_path, json.dumps(asdict(version)))
            if (
                old
                and version.extends(old)
                and catalog.is_version_registered(self.spark, key, old)
            ):
                catalog.advance_version(self.spark, key, table_dir, old, version)
            else:
                catalog.register_version(self.spark, key, table_dir, version)
        log.info("Published version %d of %s", version.number, table)

    def _is_in_other_catalog(self, table: str) -> bool:
        catalog_name = table.partition(".")[0]
        is_configured = (
            self.spark.conf.get(f"spark.sql.catalog.{catalog_name}", None) is not None
        )
        return is_configured and catalog_name not in (table, "spark_catalog")

    def _sql_name(self, table: str) -> str:
        """Return a Spark SQL identifier for a table or view stored outside this warehouse."""
        unknown_catalog = table.count(".") == 2 and not self._is_in_other_catalog(table)
        return quote_table_name(table_key(table) if unknown_catalog else table)

    def _home(self, table: str) -> str:
        return f"{self.root}/{table_key(table).replace('.', '/')}"

    def _write_version(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> TableVersion:
        version = self.draft(table, rows.schema, partition_by)
        writer = rows.write.options(**PARTITION_TIME_ZONE_OPTIONS).partitionBy(
            version.partition_by
        )
        writer.parquet(self.location(table, version))
        return replace(version, partitions=self._partitions_in_folder(table, version))

    def _partitions_in_folder(
        self, table: str, version: TableVersion
    ) -> dict[str, str]:
        if not version.partition_by:
            return {}
        pattern = "/".join("*=*" for _ in version.partition_by)
        paths = self.storage.find(self.location(table, version), pattern)
        return dict.fromkeys(paths, version.folder)

    def _append(self, table: str, rows: DataFrame) -> None:
        version = self.version(table)
        if version:
            _check_not_streamed(table, version)
        name = quote_table_name(table_key(table)) if version else self._sql_name(table)
        self._fitted(table, rows).write.insertInto(name)
        if version:
            partitions = {
                **self._partitions_in_folder(table, version),
                **version.partitions,
            }
            self.publish(
                table,
                replace(version, number=version.number + 1, partitions=partitions),
            )

    def _fitted(self, table: str, rows: DataFrame) -> DataFrame:
        """Reorder and cast columns to match the table's schema."""
        schema = self.read(table).schema
        if sorted(map(str.lower, schema.names)) != sorted(map(str.lower, rows.columns)):
            raise SchemaChangeError(
                f"{table} has the columns {schema.names}, not {rows.columns}."
            )
        return rows.to(schema)


def _schema_key(schema: str) -> str:
    return schema.lower().removeprefix("spark_catalog.").replace(".", "__") or "default"


def _check_not_streamed(table: str, version: TableVersion) -> None:
    if version.streamed:
        raise TableExistsError(
            f"{table} is fed by a stream; land files to add rows to it."
        )
