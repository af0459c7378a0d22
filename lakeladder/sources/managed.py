"""Catalog-managed tables in any format that the session can write."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from lakeladder.errors import SchemaChangeError
from lakeladder.functions.names import resolve_name, named, quoted, sql_text
from lakeladder.sources.catalog import PARTITION_TIME_ZONE_OPTIONS, quote_table_name

# Spark's session catalog cannot atomically replace tables in these formats.
_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet")
_METADATA_PROPERTY = "lakeladder.recorded"


@dataclass(frozen=True)
class ManagedTable:
    """A managed table identified by qualified name. ``table_format=None`` uses the catalog default."""

    spark: SparkSession
    table: str
    table_format: str | None
    in_session_catalog: bool

    @property
    def name(self) -> str:
        return quote_table_name(self.table)

    def exists(self) -> bool:
        self._finish_swap()
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        self._finish_swap()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def properties(self) -> dict[str, Any]:
        property_rows = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            if self.exists()
            else []
        )
        return json.loads(
            bytes.fromhex(dict(property_rows).get(_METADATA_PROPERTY, "")) or "{}"
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str],
        properties: Mapping[str, Any],
    ) -> None:
        """Create the table or replace its data, schema and partitioning. ``rows`` may read from it.

        Tables in plain file formats are written to a staging table and then swapped in. If the
        swap is interrupted, the next access to the table completes it.
        """
        if self.in_session_catalog:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_table_name(self.table.rpartition('.')[0])}"
            )
        if not self._is_plain_files:
            writer = rows.writeTo(self.name).tableProperty(
                _METADATA_PROPERTY, _encoded(properties)
            )
            if self.table_format:
                writer = writer.using(self.table_format)
            if partition_by:
                writer = writer.partitionedBy(*map(named, partition_by))
            writer.createOrReplace()
            return
        self._finish_swap()
        staging_name = quote_table_name(f"{self.table}__draft")
        writer = rows.write.options(**PARTITION_TIME_ZONE_OPTIONS).partitionBy(
            *partition_by
        )
        writer.saveAsTable(staging_name, self.table_format, mode="overwrite")
        self._record(staging_name, properties)
        self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {self._successor}")
        self._finish_swap()

    def sink(
        self,
        stream: DataFrame,
        partition_by: Sequence[str],
        properties: Mapping[str, Any],
        afresh: bool,
    ) -> DataStreamWriter:
        """Reset the table if ``afresh``, otherwise evolve its schema; return a stream writer."""
        if afresh:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in stream.schema
            ]
            self.replace(
                self.spark.range(0).select(null_columns), partition_by, properties
            )
        else:
            self._add_columns(stream.schema)
            self._record(self.name, properties)
        writer = stream.writeStream.options(**PARTITION_TIME_ZONE_OPTIONS).partitionBy(
            *partition_by
        )
        return writer.format(self.table_format) if self.table_format else writer

    @property
    def _is_plain_files(self) -> bool:
        return self.in_session_catalog and self.table_format.lower() in _FILE_FORMATS

    @property
    def _successor(self) -> str:
        return quote_table_name(f"{self.table}__complete")

    def _finish_swap(self) -> None:
        if self._is_plain_files and self.spark.catalog.tableExists(self._successor):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.sql(f"ALTER TABLE {self._successor} RENAME TO {self.name}")
            # After a rename, the catalog's partition locations may still point to the old folder.
            if any(
                column.isPartition
                for column in self.spark.catalog.listColumns(self.name)
            ):
                self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")

    def _add_columns(self, schema: StructType) -> None:
        if new_columns := ", ".join(
            _new_field_definitions(self.read().schema, schema, "")
        ):
            try:
                self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns})")
            except AnalysisException as error:
                raise SchemaChangeError(
                    f"{self.table} cannot gain {new_columns} in place."
                ) from error

    def _record(self, name: str, properties: Mapping[str, Any]) -> None:
        setting = f"{sql_text(_METADATA_PROPERTY)} = {sql_text(_encoded(properties))}"
        self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({setting})")


def _encoded(properties: Mapping[str, Any]) -> str:
    """Serialize as hex-encoded JSON, because Spark redacts values containing words like ``url``."""
    return json.dumps(dict(properties)).encode().hex()


def _new_field_definitions(
    existing: DataType, incoming: DataType, prefix: str
) -> Iterator[str]:
    """Yield DDL for fields in ``incoming`` but not in ``existing``, including nested fields."""
    match existing, incoming:
        case StructType(), StructType():
            for field in incoming:
                path = prefix + quoted(field.name)
                if name := resolve_name(field.name, existing.names):
                    yield from _new_field_definitions(
                        existing[name].dataType, field.dataType, f"{path}."
                    )
                else:
                    yield f"{path} {field.dataType.simpleString()}"
        case ArrayType(), ArrayType():
            yield from _new_field_definitions(
                existing.elementType, incoming.elementType, f"{prefix}element."
            )
        case MapType(), MapType():
            yield from _new_field_definitions(
                existing.valueType, incoming.valueType, f"{prefix}value."
            )
