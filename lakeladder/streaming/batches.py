"""Idempotent micro-batch writes to warehouse tables.

Spark replays the last batch after an interruption. Each table commits the batch ID atomically with
that batch's rows, so a replay can be detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.errors import CheckpointError
from lakeladder.sources.warehouse import Warehouse
from lakeladder.streaming.merges import KeyedTable
from lakeladder.streaming.runs import run_until_caught_up

BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent methods for writing its output."""

    rows: DataFrame
    number: int
    stream_id: str
    warehouse: Warehouse

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table as a separate partition for this batch."""
        if self.is_in(table):
            # A stateful stream only updates its state if the batch is evaluated.
            rows.write.format("noop").mode("append").save()
        else:
            batch_df = rows.withColumn(BATCH_COLUMN, F.lit(self.number).cast("bigint"))
            self.warehouse.replace_partitions(
                table, batch_df, [BATCH_COLUMN], self._progress
            )

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a small table. ``rows`` may be derived from the same table."""
        if not self.is_in(table):
            self.warehouse.replace(table, rows, properties=self._progress)

    def merge(self, table: KeyedTable, rows: DataFrame) -> None:
        """Upsert rows into a table that has one row per key."""
        if not self.is_in(table.name):
            table.merge(self.warehouse, rows, self._progress)

    @property
    def _progress(self) -> dict[str, str | int]:
        return {"stream_id": self.stream_id, "last_batch": self.number}

    def is_in(self, table: str) -> bool:
        """Return whether this batch has already been committed to the table."""
        progress = self.warehouse.properties(table)
        if progress.get("stream_id", self.stream_id) != self.stream_id:
            raise CheckpointError(f"{table} was written with another checkpoint.")
        return progress.get("last_batch", -1) >= self.number


def for_each_batch(
    warehouse: Warehouse,
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on every unprocessed micro-batch since the checkpoint, then stop."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        stream_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(rows, batch_id, stream_id, warehouse))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_until_caught_up(writer, checkpoint)
