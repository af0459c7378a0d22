"""Detection of ingested loads that a silver table has not yet processed.

Ingestion writes each complete micro-batch to its own immutable ``ExtractedAt`` partition. If a
silver table is partitioned the same way, its partitions show which loads it has processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.times import EXTRACTED_AT_COLUMN
from lakeladder.operators.fill import Fill
from lakeladder.rules import ConformRule
from lakeladder.sources.warehouse import Warehouse


def build_load_fingerprint(
    warehouse: Warehouse,
    rules: Sequence[ConformRule],
    fills: Sequence[Fill],
    quarantine: bool,
) -> dict[str, str]:
    """Return table properties with a fingerprint that changes when earlier loads need reprocessing.

    The result is empty if the table cannot be built incrementally.
    """
    source = warehouse.version(rules[0].source)
    if not source or not source.streamed:
        return {}
    if not source.partition_by == [rules[0].partition_column] == [EXTRACTED_AT_COLUMN]:
        return {}
    options = [option for fill in fills for option in fill.options.values()]
    lookup_checksums = [
        _checksum(option) for option in options if isinstance(option, DataFrame)
    ]
    serialized = repr(
        (source.folder, source.columns, rules, fills, lookup_checksums, quarantine)
    )
    return {"recipe": sha256(serialized.encode()).hexdigest()}


def is_new_load(warehouse: Warehouse, table: str) -> Column:
    """Return a filter for rows whose load is not yet in the table. It enables partition pruning."""
    loaded_timestamps = ", ".join(
        f"TIMESTAMP '{partition[EXTRACTED_AT_COLUMN]}Z'"
        for partition in warehouse.partitions(table)
    )
    return (
        F.expr(f"{EXTRACTED_AT_COLUMN} NOT IN ({loaded_timestamps})")
        if loaded_timestamps
        else F.lit(True)
    )


def _checksum(df: DataFrame) -> str:
    """Return a checksum of the DataFrame's contents that is independent of row order."""
    return str(
        df.agg(F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)"))).first()[
            0
        ]
    )
