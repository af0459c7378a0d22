"""Helpers for Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A few megabytes of Parquet hold many rows, so they are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Lets a task that writes only a few partitions skip sorting its rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A run has many small queries and streams, so share generated code and cut planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults; any other session also works."""
    merged = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("lakeladder").config(map=merged).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, the useful upper bound for salting hot keys."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that the cluster shares."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeladder-"))
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates lineage, survives executor loss, and replaces size estimates with actual sizes.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a block; executor loss only causes recomputation."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, wait for all of them, and raise if any failed."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    failures = [error for future in futures if (error := future.exception())]
    if failures:
        for failure in failures[1:]:
            failures[0].add_note(f"Another job failed too: {failure}")
        raise failures[0]
    return [future.result() for future in futures]
