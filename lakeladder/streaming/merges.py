"""Merge-on-read tables with one current row per key and upsert cost proportional to batch size.

Each batch is appended as a separate partition and merged with the base rows at read time. The table
is compacted once the appended rows reach a significant fraction of the base, so each row is
rewritten a constant number of times on average.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.functions.names import named
from lakeladder.operators.joins import filter_by_keys
from lakeladder.sources.warehouse import Warehouse

PARTITION_COLUMN = "part_no"
MAX_PARTITIONS = 256
MAX_APPENDED_FRACTION = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. ``combine`` reduces rows to one per key and must be associative."""

    name: str
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def merge(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        progress: Mapping[str, str | int] | None = None,
    ) -> None:
        """Upsert rows and record ``progress`` in the table properties in the same commit."""
        rows = rows.filter(named(self.key).isNotNull())
        properties = warehouse.properties(self.name)
        sizes = []
        write = warehouse.replace
        if warehouse.exists(self.name):
            table_df = warehouse.read(self.name)
            if (saved_sizes := properties.get("part_sizes")) is not None:
                sizes = [
                    *saved_sizes,
                    table_df.filter(
                        F.col(PARTITION_COLUMN) == len(saved_sizes)
                    ).count(),
                ]
            if (
                0 < len(sizes) < MAX_PARTITIONS
                and sum(sizes[1:]) < MAX_APPENDED_FRACTION * sizes[0]
            ):
                write = warehouse.replace_partitions
            else:
                rows = table_df.drop(PARTITION_COLUMN).unionByName(rows)
                sizes = []
        partition_df = self.combine(rows).withColumn(
            PARTITION_COLUMN, F.lit(len(sizes))
        )
        write(
            self.name,
            partition_df,
            [PARTITION_COLUMN],
            {**properties, **(progress or {}), "part_sizes": sizes},
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key. Only keys with appended rows are aggregated."""
        table_df = warehouse.read(self.name)
        if not warehouse.properties(self.name).get("part_sizes"):
            return table_df.drop(PARTITION_COLUMN)
        appended_df = table_df.filter(F.col(PARTITION_COLUMN) > 0)
        unchanged_df = filter_by_keys(
            table_df.filter(F.col(PARTITION_COLUMN) == 0), appended_df, self.key, "anti"
        )
        return unchanged_df.drop(PARTITION_COLUMN).unionByName(
            self.read_keys(warehouse, appended_df)
        )

    def read_keys(self, warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        return self.combine(
            filter_by_keys(warehouse.read(self.name), keys_df, self.key).drop(
                PARTITION_COLUMN
            )
        )
