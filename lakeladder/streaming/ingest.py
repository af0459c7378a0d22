"""Incremental ingestion from landing folders into append-only bronze tables.

Spark's file source and sinks provide exactly-once appends. Each checkpoint is named after the
generation of data that it writes, so the two can only be replaced together.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeladder.errors import (
    CheckpointError,
    RuleError,
    SchemaChangeError,
    TableExistsError,
)
from lakeladder.operators.conform import stamp, with_partition_column
from lakeladder.rules import IngestRule, get_rules_for_target, get_target_tables
from lakeladder.session import run_in_parallel
from lakeladder.sources.catalog import PARTITION_TIME_ZONE_OPTIONS
from lakeladder.sources.warehouse import Warehouse, new_data_folder
from lakeladder.streaming.arrivals import FileArrivalTracker, merge_schemas
from lakeladder.streaming.runs import read_parquet_stream, run_until_caught_up


def ingest_all(
    warehouse: Warehouse,
    rules: Sequence[IngestRule],
    *,
    reset: Collection[str] = (),
    tags: Mapping[str, str | int] | None = None,
    max_files: int | None = None,
) -> dict[str, DataFrame]:
    """Ingest all tables in parallel and return them keyed by ``table_name``.

    ``reset`` lists the tables to fully reload. A failing stream does not block the others; its
    error is raised once all streams have finished.
    """
    if len(get_target_tables(rules)) < len(rules):
        raise RuleError("Two ingest rules name the same table.")
    reset_rules = [get_rules_for_target(rules, name)[0] for name in reset]
    ingest = partial(ingest_table, warehouse, tags=tags, max_files=max_files)
    jobs = [partial(ingest, rule, reset=rule in reset_rules) for rule in rules]
    return dict(
        zip([rule.table_name for rule in rules], run_in_parallel(warehouse.spark, jobs))
    )


def ingest_table(
    warehouse: Warehouse,
    rule: IngestRule,
    *,
    reset: bool = False,
    tags: Mapping[str, str | int] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Append the files that arrived since the last run and return the table.

    Adds ``ExtractedAt`` and the constant columns in ``tags``. Schema evolution is additive: new
    columns and nested fields are null in older rows, and those missing from new files are retained.
    ``reset`` reloads the entire folder. A warehouse table switches to the new data once the reload
    completes; a catalog-managed table is truncated first.
    """
    table, storage = rule.target, warehouse.storage
    partition_by = [rule.partition_column] if rule.partition_column else []
    last_ingest = (
        {} if reset else _get_last_ingest_properties(warehouse, table, partition_by)
    )
    stream_folder = last_ingest.get("stream") or new_data_folder()
    checkpoint = f"{rule.checkpoint_path}/checkpoint/{rule.table_name}/{stream_folder}"
    if last_ingest and not storage.exists(checkpoint):
        # A new checkpoint restarts batch IDs, which the sink would skip as already committed.
        raise CheckpointError(
            f"The checkpoint of {table} is gone; ingest it with a reset."
        )

    tracker = FileArrivalTracker(warehouse.spark, rule.source_folder, checkpoint)
    previous_schema = (
        StructType.fromDDL(last_ingest["landed_columns"])
        if last_ingest
        else StructType()
    )
    source_schema = tracker.grown(previous_schema)
    rows = stamp(
        read_parquet_stream(
            warehouse.spark, rule.source_folder, source_schema, max_files
        )
    )
    rows = rows.withColumns(
        {name: F.lit(value) for name, value in (tags or {}).items()}
    )
    rows = with_partition_column(rows, rule.partition_column)
    properties = {
        "stream": stream_folder,
        "landed_columns": source_schema.toDDL(),
        "system_source": rule.system_source,
        "table_type": rule.table_type,
    }

    storage.make_folder(checkpoint)
    if managed := warehouse.managed(table):
        writer = managed.sink(rows, partition_by, properties, afresh=not last_ingest)
        run_until_caught_up(writer, checkpoint, managed.name)
    else:
        _append_to_folder(
            warehouse, table, rows, partition_by, properties, checkpoint, reset
        )
    tracker.confirm(source_schema)
    return warehouse.read(table)


def _get_last_ingest_properties(
    warehouse: Warehouse, table: str, partition_by: list[str]
) -> dict[str, str]:
    """Return the last ingest's table properties, or an empty dict if the table does not exist."""
    if not warehouse.exists(table):
        return {}
    properties = warehouse.properties(table)
    version = warehouse.version(table)
    if not (version.streamed if version else "stream" in properties):
        raise TableExistsError(
            f"{table} was not made by ingest; a reset would replace it."
        )
    if [*map(str.lower, warehouse.partition_columns(table))] != [
        *map(str.lower, partition_by)
    ]:
        raise SchemaChangeError(f"Changing the partitioning of {table} takes a reset.")
    return {**properties, "stream": version.folder} if version else properties


def _append_to_folder(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    partition_by: list[str],
    properties: dict[str, str],
    checkpoint: str,
    reset: bool,
) -> None:
    current_version = None if reset else warehouse.version(table)
    table_schema = (
        StructType.fromDDL(current_version.columns) if current_version else StructType()
    )
    version = warehouse.draft(
        table, merge_schemas(table_schema, rows.schema, table), partition_by
    )
    version = replace(
        version, folder=properties["stream"], properties=properties, streamed=True
    )
    location = warehouse.location(table, version)
    warehouse.storage.make_folder(location)
    if not reset and replace(version, number=version.number - 1) != current_version:
        warehouse.publish(table, version)
    writer = rows.writeStream.format("parquet").options(
        path=location, **PARTITION_TIME_ZONE_OPTIONS
    )
    run_until_caught_up(writer.partitionBy(version.partition_by), checkpoint)
    if reset:
        warehouse.publish(table, version)
