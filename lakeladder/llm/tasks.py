"""Helpers for running vectorised Python over texts in Spark tasks, in size-bounded batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from lakeladder.llm.arrays import batch_slices
from lakeladder.session import configured, materialize, scratch_folder
from lakeladder.sources.storage import Storage

BATCH_BYTES = 1 << 20
# Per-row overhead added to the text size, so that batches of very short texts are bounded too.
_ROW_BYTES = 32

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_NAME = __name__.partition(".")[0]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield batches with up to ``limit`` bytes of ``text``, each paired with its decoded texts.

    A row over the limit gets its own batch. Nulls decode to empty strings, and invalid UTF-8 to
    replacement characters.
    """
    for batch in batches:
        encoded = batch["text"].cast(pa.large_binary())
        sizes = pc.binary_length(encoded).fill_null(0).to_numpy()
        for rows in batch_slices(sizes + _ROW_BYTES, limit):
            texts = [
                (text or b"").decode(errors="replace")
                for text in encoded[rows].to_pylist()
            ]
            yield batch[rows], texts
            # Workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()


def text_column(
    spark: SparkSession,
    compute: Callable[[list[str]], pa.Array],
    value_type: pa.DataType,
    limit: int = BATCH_BYTES,
) -> Column:
    """Apply ``compute`` to ``text`` as an Arrow UDF. No other column is sent to Python."""
    _ship_package(spark)

    @F.arrow_udf(from_arrow_type(value_type))
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = text_batches([pa.record_batch({"text": texts})], limit)
        return pa.concat_arrays([compute(batch_texts) for _, batch_texts in batches])

    # Marking the UDF nondeterministic stops Spark from evaluating it again for a filter on it.
    return text_udf.asNondeterministic()("text")


def map_batches(
    rows: DataFrame, compute: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    _ship_package(rows.sparkSession)
    spark_schema = schema if isinstance(schema, str) else from_arrow_schema(schema)
    return rows.mapInArrow(compute, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Process each group as one Arrow table. Callers must choose keys that bound the group size."""
    _ship_package(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: compute(group), schema)


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and eagerly clean up its upstream shuffle files."""
    with configured(rows.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        return materialize(rows)


@contextmanager
def stored_briefly(
    *parts: DataFrame, settings: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but write ``parts`` sequentially to one temporary dataset.

    The dataset is deleted on exit, so any derived DataFrame that outlives the block must be
    materialised separately. ``settings`` apply to the session only while the parts are computed.
    """
    spark = parts[0].sparkSession
    with Storage(spark).temporary_folder(scratch_folder(spark, "rows")) as folder:
        with configured(spark, {**settings, _SHUFFLE_CLEANUP_CONF: "true"}):
            for part_df in parts:
                part_df.write.parquet(folder, mode="append")
        yield spark.read.schema(parts[0].schema).parquet(folder)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, including those that join the cluster later."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, module in _iter_module_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, module.read_bytes())
    path = scratch_folder(spark, _PACKAGE_NAME) + ".zip"
    Storage(spark).create_file(path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _iter_module_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
