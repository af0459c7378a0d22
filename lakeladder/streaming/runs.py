"""Helpers for reading a folder as a stream and running a streaming query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

# RocksDB keeps state on executor disks; changelog checkpointing uploads only each batch's changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream each Parquet file under a path once, with at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    # By default Spark skips files over a week older than the newest, which could drop a backfill.
    reader = reader.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_caught_up(
    writer: DataStreamWriter, checkpoint: str, table: str = ""
) -> None:
    """Process all new input since the checkpoint, blocking until done and raising on failure."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.toTable(table) if table else writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
