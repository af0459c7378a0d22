"""Incremental schema inference for a landing folder, based only on its new files.

New files are identified from the stream's checkpoint, so files that have already been ingested are
never reopened.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from lakeladder.errors import SchemaChangeError
from lakeladder.functions.names import resolve_name
from lakeladder.sources.storage import Storage, escape_glob


class FileArrivalTracker:
    """Tracks which Parquet files in a folder a stream has ingested, using its checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, checkpoint: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._folder = folder
        self._log = f"{checkpoint}/sources/0"
        self._marks = f"{checkpoint}/columns-confirmed"
        self._inspected: set[str] = set()

    def grown(self, schema: StructType) -> StructType:
        """Return the schema extended with any columns or nested fields added by new files."""
        self.confirm(schema)
        listing_df = self._spark.read.schema("unread int").parquet(self._folder)
        self._inspected = set(
            map(_normalize_uri, listing_df.inputFiles())
        ) - self._taken(after=-1)
        if schema and not self._inspected:
            return schema
        return merge_schemas(
            schema, self._columns_of(self._inspected or [self._folder]), self._folder
        )

    def confirm(self, schema: StructType) -> None:
        """Raise if an ingested file arrived after inference and has fields not in ``schema``."""
        last_validated = int(self._storage.find_last(self._marks, "[0-9]*") or -1)
        last_batch_id = max(self._batches(), default=-1)
        if last_batch_id > last_validated:
            unchecked = [
                *filter(
                    self._storage.exists,
                    self._taken(after=last_validated) - self._inspected,
                )
            ]
            merged = (
                merge_schemas(schema, self._columns_of(unchecked), self._folder)
                if unchecked
                else schema
            )
            known_fields = {field.simpleString() for field in schema}
            if missing := [
                field.name
                for field in merged
                if field.simpleString() not in known_fields
            ]:
                raise SchemaChangeError(
                    f"Files in {self._folder} were taken without {missing}; ingest with a reset."
                )
            self._storage.make_folder(f"{self._marks}/{last_batch_id:010d}")

    def _batches(self) -> dict[int, str]:
        return {
            int(name.split(".")[0]): name
            for name in self._storage.find(self._log, "[0-9]*")
        }

    def _taken(self, after: int) -> set[str]:
        """Return files ingested after a batch ID. A compacted log includes all earlier batches."""
        files = set()
        for batch_id, name in sorted(self._batches().items(), reverse=True):
            if batch_id > after:
                _, *lines = self._storage.read_text(f"{self._log}/{name}").split("\n")
                entries = map(json.loads, filter(None, lines))
                files |= {
                    _normalize_uri(entry["path"])
                    for entry in entries
                    if entry["batchId"] > after
                }
            if name.endswith(".compact"):
                break
        return files

    def _columns_of(self, files: Collection[str]) -> StructType:
        reader = self._spark.read.options(mergeSchema=True, basePath=self._folder)
        try:
            return reader.parquet(*map(escape_glob, sorted(files))).schema
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" in str(error):
                message = f"A column has changed its type between the files in {self._folder}."
                raise SchemaChangeError(message) from error
            raise


def merge_schemas(existing: DataType, incoming: DataType, path: str) -> DataType:
    """Recursively append new fields to a schema, raising if an existing field changes type."""
    match existing, incoming:
        case StructType(), StructType():
            types = {field.name: field.dataType for field in existing}
            for field in incoming:
                if name := resolve_name(field.name, existing.names):
                    types[name] = merge_schemas(
                        types[name], field.dataType, f"{path}.{name}"
                    )
                else:
                    types[field.name] = field.dataType
            return StructType(
                [StructField(name, data_type) for name, data_type in types.items()]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                merge_schemas(existing.elementType, incoming.elementType, path)
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                merge_schemas(existing.valueType, incoming.valueType, path),
            )
    if (old_type := existing.simpleString()) != (new_type := incoming.simpleString()):
        raise SchemaChangeError(
            f"{path} has changed its type from {old_type} to {new_type}."
        )
    return existing


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)
