"""Pack documents into training windows that each match the target mixture of sources.

Each source is a token queue. Deficit round-robin merges the queues into one stream, which is split
into windows. A document's queue offset is computed from per-task totals, so no source needs a
single-partition sort, and its token ids are shuffled directly to the tasks that fill their windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeladder.llm.arrays import offsets, parent_indices, concat_ranges, run_offsets
from lakeladder.llm.documents import alias_passthrough_columns
from lakeladder.llm.round_robin import (
    Scheduler,
    RoundRobin,
    build_proportional_scheduler,
)
from lakeladder.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    map_groups,
    text_batches,
)
from lakeladder.llm.tokenizing import shared_encoder
from lakeladder.operators.joins import lookup_join
from lakeladder.session import materialize

MAX_WEIGHTS = 255

_TOKENIZED_SCHEMA = "doc_id long, source string, queue int, task int, before long, size long, ids binary"
_FRAGMENT_SCHEMA = """doc_id long, source string, queue int, doc_tokens long, segment long, place long,
    start long, ids binary"""
_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, input_ids binary, pieces array<struct<
    doc_id long, source string, doc_tokens long, start long, length long, offset long>>"""


def pack_by_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    weights: Mapping[str, float] | None = None,
    window: int = 1024,
    end_id: int = 0,
    windows_per_cycle: int = 1,
    tokens_per_task: int = 1 << 19,
) -> DataFrame:
    """Return one row per window with ``sequence_id``, ``n_tokens``, ``input_ids`` and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``, and each token belongs to
    exactly one piece. ``input_ids`` holds ``window`` little-endian 32-bit ids. Only the last window
    is padded.

    ``weights`` are the target proportions by ``source`` and default to the corpus proportions. Each
    window is within two tokens of every target until a source is exhausted, at which point its
    share is redistributed. Unweighted sources, including null, share one queue that is served last.
    If ``weights`` is omitted, every source, including null, gets its own queue, with no limit on
    their number. More than 255 sources are scheduled hierarchically in a binary tree, with an error
    of at most one token per level.

    Increasing ``windows_per_cycle`` enforces the proportions over that many windows and makes
    pieces proportionally longer. Queues follow storage order. A null or empty text yields only
    ``end_id``, and duplicate rows are packed separately. ``tokens_per_task`` does not affect the
    result.
    """
    if window < 1 or windows_per_cycle < 1:
        raise ValueError(
            "A window needs at least one token, and a cycle at least one window."
        )
    sc = docs.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    vocab_size, id_type = _get_vocab_size_and_dtype(docs.sparkSession, tokenizer_json)
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"The tokenizer has no id {end_id}.")

    input_df = alias_passthrough_columns(docs, "source").selectExpr(
        "bigint(doc_id)", "string(source)", "text"
    )
    sources = _get_queued_sources(input_df, weights)
    queues = sc.broadcast({name.encode(): i for i, name in enumerate(sources, start=1)})
    tokenize = partial(
        _tokenize, definition=tokenizer_json, queues=queues, end_id=end_id
    )
    tokenized_df = materialize(map_batches(input_df, tokenize, _TOKENIZED_SCHEMA))

    offsets_df = materialize(_compute_task_offsets(tokenized_df))
    queue_sizes = np.zeros(len(sources) + 1, np.int64)
    for queue_id, size in offsets_df.groupBy("run.queue").sum("tokens").collect():
        queue_sizes[queue_id] = size
    if weights is None:
        scheduler = sc.broadcast(
            build_proportional_scheduler(queue_sizes, window * windows_per_cycle)
        )
    else:
        queue_weights = np.array([0, *(weights[name] for name in sources)], float)
        scheduler = sc.broadcast(
            RoundRobin(queue_sizes, queue_weights, window * windows_per_cycle)
        )

    positioned_df = lookup_join(
        tokenized_df, offsets_df.drop("tokens"), "run", F.struct("queue", "task")
    )
    segment_size = window * max(tokens_per_task // window, 1)
    segment_args = {"order": scheduler, "segment": segment_size, "id_type": id_type}
    fragments_df = map_batches(
        positioned_df, partial(_split_at_segments, **segment_args), _FRAGMENT_SCHEMA
    )
    fill_windows = partial(_fill_windows, window=window, end_id=end_id, **segment_args)
    return map_groups(fragments_df, ["segment"], fill_windows, _SEQUENCE_SCHEMA)


def _get_vocab_size_and_dtype(
    spark: SparkSession, definition: Broadcast[str]
) -> tuple[int, np.dtype]:
    """Get the vocabulary size and id dtype in a task, so only executors load the tokenizer."""

    def describe_tokenizer(batches: Batches) -> Batches:
        encoder = shared_encoder(definition.value)
        for _ in batches:
            yield pa.record_batch(
                {"n_ids": [encoder.id_count], "id_type": [encoder.id_type.name]}
            )

    [row] = map_batches(
        spark.range(0, 1, 1, 1), describe_tokenizer, "n_ids long, id_type string"
    ).collect()
    return row.n_ids, np.dtype(row.id_type)


def _get_queued_sources(
    df: DataFrame, weights: Mapping[str, float] | None
) -> list[str]:
    if weights is None:
        return sorted(
            row.source for row in df.select("source").dropna().distinct().collect()
        )
    if len(weights) > MAX_WEIGHTS or not all(
        0 <= weight < np.inf for weight in weights.values()
    ):
        raise ValueError(
            f"A mixture takes up to {MAX_WEIGHTS} finite weights of zero or more."
        )
    return sorted(weights)


def _compute_task_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Compute the starting offset of each task's documents within each queue."""
    running_total = F.sum("tokens").over(
        Window.partitionBy("run.queue").orderBy("run.task")
    )
    runs = tokenized_df.groupBy(F.struct("queue", "task").alias("run"))
    return runs.agg(F.sum("size").alias("tokens")).withColumn(
        "run_start", running_total - F.col("tokens")
    )


def _tokenize(
    batches: Batches,
    definition: Broadcast[str],
    queues: Broadcast[dict[bytes, int]],
    end_id: int,
) -> Batches:
    """Tokenize each document and record its task-local queue offset as ``before``."""
    encoder = shared_encoder(definition.value)
    end_bytes = np.array([end_id], encoder.id_type).tobytes()
    queue_totals: Counter[int] = Counter()
    for batch, texts in text_batches(batches, 4 * BATCH_BYTES):
        ids = [encoded + end_bytes for encoded in encoder.encode(texts)]
        sizes = [len(encoded) // len(end_bytes) for encoded in ids]
        local_offsets = []
        sources = batch["source"].cast(pa.large_binary()).to_pylist()
        queue_ids = [queues.value.get(name, 0) for name in sources]
        for queue_id, size in zip(queue_ids, sizes):
            local_offsets.append(queue_totals[queue_id])
            queue_totals[queue_id] += size
        partition_ids = np.full(len(ids), TaskContext.get().partitionId(), np.int32)
        token_cols = {
            "task": partition_ids,
            "before": local_offsets,
            "size": sizes,
            "ids": ids,
        }
        passthrough_cols = {name: batch[name] for name in ("doc_id", "source")}
        yield pa.record_batch(
            passthrough_cols | {"queue": np.array(queue_ids, np.int32)} | token_cols
        )


def _split_at_segments(
    batches: Batches, order: Broadcast[Scheduler], segment: int, id_type: np.dtype
) -> Batches:
    """Split each document into fragments at the stream's segment boundaries."""
    for batch in batches:
        queues, sizes = batch["queue"].to_numpy(), batch["size"].to_numpy()
        queue_offsets = batch["run_start"].to_numpy() + batch["before"].to_numpy()
        doc_idx, segments = _find_candidate_segments(
            order.value, queues, queue_offsets, sizes, segment
        )
        starts, ends = (
            (
                order.value.given_by(queues[doc_idx], bound * segment)
                - queue_offsets[doc_idx]
            ).clip(0, sizes[doc_idx])
            for bound in (segments, segments + 1)
        )
        ids = [np.frombuffer(encoded, id_type) for encoded in batch["ids"].to_pylist()]
        fragment_cols = {
            "doc_tokens": sizes[doc_idx],
            "segment": segments,
            "place": queue_offsets[doc_idx] + starts,
            "start": starts,
            "ids": [
                ids[i][start:end].tobytes()
                for i, start, end in zip(doc_idx, starts, ends)
            ],
        }
        passthrough_cols = {
            name: batch[name].take(doc_idx) for name in ("doc_id", "source", "queue")
        }
        yield pa.record_batch(passthrough_cols | fragment_cols).filter(ends > starts)


def _find_candidate_segments(
    order: Scheduler,
    queues: np.ndarray,
    queue_offsets: np.ndarray,
    sizes: np.ndarray,
    segment: int,
) -> np.ndarray:
    """Pair each document with the segments it may overlap, at most one segment per token."""
    first = order.position_of(queues, queue_offsets) // segment
    counts = np.minimum(
        order.position_of(queues, queue_offsets + sizes - 1) // segment - first + 1,
        sizes,
    )
    doc_idx = parent_indices(offsets(counts))
    segments = concat_ranges(first, counts)
    is_sparse = (counts == sizes)[doc_idx]
    segments[is_sparse] = (
        order.position_of(
            queues[doc_idx[is_sparse]], concat_ranges(queue_offsets, counts)[is_sparse]
        )
        // segment
    )
    return np.unique([doc_idx, segments], axis=1)


def _fill_windows(
    fragments: pa.Table,
    order: Broadcast[Scheduler],
    segment: int,
    id_type: np.dtype,
    window: int,
    end_id: int,
) -> pa.Table:
    """Fill one segment's windows round-robin, resuming from the deficits of earlier segments."""
    fragments = fragments.sort_by([("queue", "ascending"), ("place", "ascending")])
    ids = [np.frombuffer(encoded, id_type) for encoded in fragments["ids"].to_pylist()]
    bounds = offsets([len(tokens) for tokens in ids])
    start = fragments["segment"][0].as_py() * segment
    num_tokens = bounds[-1]

    # Map each position in the segment to the index of the queued token that fills it.
    token_idx = np.empty(num_tokens, np.int64)
    schedule = order.value.queues_between(start, start + num_tokens)
    token_idx[np.argsort(schedule, kind="stable")] = np.arange(num_tokens)
    stream = np.append(
        np.concatenate(ids)[token_idx], np.full(-num_tokens % window, end_id, id_type)
    )

    fragment_idx = parent_indices(bounds)[token_idx]
    window_bounds = np.append(np.arange(0, num_tokens, window), num_tokens)
    piece_bounds = np.union1d(run_offsets(fragment_idx), window_bounds)
    piece_starts = piece_bounds[:-1]
    metadata = fragments.select(["doc_id", "source", "doc_tokens", "start"]).take(
        fragment_idx[piece_starts]
    )
    pieces = {
        name: metadata[name].combine_chunks() for name in metadata.column_names
    } | {
        "start": metadata["start"].to_numpy()
        + token_idx[piece_starts]
        - bounds[fragment_idx[piece_starts]],
        "length": np.diff(piece_bounds),
        "offset": piece_starts % window,
    }
    list_offsets = np.searchsorted(piece_bounds, window_bounds).astype(np.int32)
    sequences = {
        "sequence_id": (start + window_bounds[:-1]) // window,
        "n_tokens": np.diff(window_bounds),
        "input_ids": [
            tokens.tobytes() for tokens in stream.astype("<u4").reshape(-1, window)
        ],
        "pieces": pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(pieces).to_struct_array()
        ),
    }
    return pa.table(sequences)
