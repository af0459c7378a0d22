"""Restore archived deliveries to a landing folder so they can be reingested.

Spark's writers generate their own file names, so executors write named files through Arrow's
filesystem API. Each file is committed by a rename, so a retried task leaves no partial file.
"""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeladder.operators.sizes import repartition_for_compute
from lakeladder.session import scratch_folder
from lakeladder.sources.files import percent_decode
from lakeladder.sources.storage import Storage


def land_rows(rows: DataFrame, folder: str) -> None:
    """Append rows to a folder as Parquet files."""
    rows.write.mode("append").parquet(folder)


def land_lines(lines: DataFrame, folder: str) -> None:
    """Append each ``raw_line`` to a folder of text files, for formats with independent lines."""
    lines.select("raw_line").write.mode("append").text(folder)


def land_named_lines(lines: DataFrame, folder: str) -> None:
    """Write each ``raw_line`` to the file ``file_name``, ordered by ``line_id``.

    A large file's lines are sorted and written in parallel as temporary chunks, which are then
    concatenated.
    """
    sort_columns = ["file_name", "position"]
    text = F.concat("raw_line", F.lit("\n")).alias("text")
    parts = lines.select("file_name", F.col("line_id").alias("position"), text)
    sorted_df = parts.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    temp_folder = scratch_folder(lines.sparkSession, "pieces")
    chunks = _build_file_writes(sorted_df, temp_folder, as_pieces=True)
    _execute_writes(
        _build_file_writes(
            chunks.repartition("file_name").sortWithinPartitions(*sort_columns), folder
        )
    )


def land_named_texts(files: DataFrame, folder: str) -> None:
    """Write each ``raw_text`` as the whole content of the file ``file_name``."""
    _execute_writes(
        _build_file_writes(
            repartition_for_compute(files.selectExpr("file_name", "raw_text AS text")),
            folder,
        )
    )


def archived_name(landed_name: Column) -> Column:
    """Return a landed file's original name. Landing escapes names Spark would skip or misread."""
    return percent_decode(landed_name)


def _build_file_writes(
    parts: DataFrame, folder: str, as_pieces: bool = False
) -> DataFrame:
    """Lazily write each file's consecutive ``text`` or ``piece`` rows to a named file or chunk."""
    storage = Storage(parts.sparkSession)
    storage.make_folder(folder)
    uri = quote(re.sub(r"^s3[an]:", "s3:", storage.qualify(folder)), safe="/:@")
    output_schema = "file_name string, position long, piece string"
    return parts.mapInArrow(_make_file_writer(uri, as_pieces), output_schema)


def _execute_writes(writes: DataFrame) -> None:
    writes.write.format("noop").mode("append").save()


def _make_file_writer(
    uri: str, as_pieces: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a self-contained writer function, so executors do not need to import this module."""

    def split_batches_by_file(batches):
        for batch in batches:
            start = 0
            for name, group in groupby(batch["file_name"].to_pylist()):
                length = sum(1 for _ in group)
                yield name, batch.slice(start, length)
                start += length

    def append_batch(batch, stream):
        if "text" in batch.column_names:
            stream.write("".join(batch["text"].to_pylist()).encode())
            return
        for fs, path in map(FileSystem.from_uri, batch["piece"].to_pylist()):
            with fs.open_input_stream(path, compression=None) as chunk:
                shutil.copyfileobj(chunk, stream)

    def write_files(batches):
        fs, folder = FileSystem.from_uri(uri)
        for name, file_batches in groupby(
            split_batches_by_file(batches), key=lambda pair: pair[0]
        ):
            temp_name = f".{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(
                f"{folder}/{temp_name}", compression=None
            ) as stream:
                for _, batch in file_batches:
                    append_batch(batch, stream)
            if as_pieces:
                chunk_metadata = batch.select(["file_name", "position"]).slice(0, 1)
                yield chunk_metadata.append_column("piece", [f"{uri}/{temp_name}"])
            else:
                escaped_name = re.sub(
                    r"^[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
                )
                fs.move(f"{folder}/{temp_name}", f"{folder}/{escaped_name}")

    return write_files
