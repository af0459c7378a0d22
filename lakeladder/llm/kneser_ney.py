"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Each order is counted in one shuffle, keyed by the n-gram hash and pre-aggregated in every task, so
frequent words and phrases do not cause skew. Each lower order is derived from the distinct n-grams
of the order above: suffixes give continuation counts, and prefixes give the number of words that
follow each context. Discounts are applied at scoring time.

Texts are split on ASCII whitespace, with only A-Z lowercased, and an end token is appended.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from lakeladder.llm.arrays import splitmix64, parent_indices, hash_rows, sums
from lakeladder.llm.characters import CharBuffer
from lakeladder.llm.documents import alias_passthrough_columns
from lakeladder.llm.hash_arrays import (
    BLOCK,
    KeyedCounts,
    ShardedHashTable,
    iter_shard_counts,
    write_shard,
)
from lakeladder.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    materialise,
    text_batches,
    text_column,
)
from lakeladder.session import scratch_folder, shuffle_partitions
from lakeladder.sources.storage import Storage

NGRAM_ORDER = 3
TOKENS_PER_SHARD = 1_500_000

_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = range(3)
_END_TOKEN_HASH = splitmix64(np.zeros(1))[0]
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_UNIGRAM_PSEUDOCOUNT = 0.5
_MANIFEST_FILE = "model.json"

# Values per n-gram: its count, then its context statistics (the total count of its successors and
# the number of successors with a count of 1, 2 and 3+).
_VALUES_PER_NGRAM = 5
# Statistics per shard: row count, sum of counts, and the number of rows with each count from 1 to 4.
_NUM_COUNT_STATS = 6
_SHARD_OUTPUT_SCHEMA = pa.schema(
    [*BLOCK, ("path", pa.string()), ("tally", pa.list_(pa.int64()))]
)
_SCORES_TYPE = pa.struct(
    {"n_tokens": "int64", "n_known": "int64", "base_score": "double", "score": "double"}
)


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata and table paths. ``grams`` and ``discounts`` list the lowest order first."""

    vocabulary: ShardedHashTable
    grams: list[ShardedHashTable]
    discounts: list[list[float]]
    empty_context: list[int]
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that :func:`train_language_model` saved to ``folder``."""
        manifest = json.loads(Storage(spark).read_text(f"{folder}/{_MANIFEST_FILE}"))
        ngram_tables = [ShardedHashTable(**table) for table in manifest.pop("grams")]
        return cls(
            ShardedHashTable(**manifest.pop("vocabulary")), ngram_tables, **manifest
        )


def train_language_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    folder: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Count all n-grams without pruning and save the model to a new ``folder`` in shared storage.

    A null or empty text contributes only the end token, and rows are not deduplicated. If the input
    is empty, all tokens are unknown and have probability one. ``tokens_per_shard`` bounds memory
    use per task.
    """
    if order < 1:
        raise ValueError("A model's order is at least one.")
    spark = docs.sparkSession
    texts = alias_passthrough_columns(docs).select("text")
    storage = Storage(spark)
    folder = storage.qualify(folder or scratch_folder(spark, "language-model"))
    if storage.exists(f"{folder}/{_MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds a model.")
    storage.make_folder(folder)

    shards = shuffle_partitions(spark)
    word_blocks = map_batches(
        texts, partial(_count_words, shards=shards, limit=tokens_per_shard), BLOCK
    )
    _, paths, stats = _shuffle_and_store_shards(
        word_blocks, 1, shards, partial(_store_words, folder=folder, shards=shards)
    )
    vocabulary, (vocabulary_size, train_tokens) = ShardedHashTable(paths, 2), stats[:2]

    shards = max(
        train_tokens // tokens_per_shard + 1, spark.sparkContext.defaultParallelism
    )
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    count_fn = partial(
        _count_ngrams,
        words=vocabulary_bc,
        order=order,
        shards=shards,
        limit=tokens_per_shard,
    )
    blocks = map_batches(texts, count_fn, BLOCK)
    ngram_tables = []
    discounts = []
    for length in range(order, 0, -1):
        store_fn = partial(_store_ngrams, folder=folder, shards=shards)
        blocks, paths, (distinct, total, *count_freqs) = _shuffle_and_store_shards(
            blocks, length, shards, store_fn
        )
        ngram_tables.insert(
            0, ShardedHashTable(paths, 1 if length == order else _VALUES_PER_NGRAM)
        )
        discounts.insert(0, modified_discounts(count_freqs))

    empty_context = [
        total,
        count_freqs[0],
        count_freqs[1],
        distinct - count_freqs[0] - count_freqs[1],
    ]
    model = LanguageModel(
        vocabulary,
        ngram_tables,
        discounts,
        empty_context,
        train_tokens,
        vocabulary_size,
    )
    storage.create_text(f"{folder}/{_MANIFEST_FILE}", json.dumps(asdict(model)))
    return model


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row, including duplicates, without a shuffle.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's
    log10 probability), ``perplexity`` and ``base_score`` (the log10 probability under a unigram
    baseline with add-0.5 smoothing). All out-of-vocabulary words map to a single unknown token.
    A null text is scored as just the end token.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    scores = text_column(
        docs.sparkSession,
        lambda texts: _score_batch(model_bc.value, texts),
        _SCORES_TYPE,
        2 * BATCH_BYTES,
    )
    scored = alias_passthrough_columns(docs).select("doc_id", scores.alias("own"))
    return scored.selectExpr(
        "doc_id", "own.*", "pow(10, -own.score / own.n_tokens) AS perplexity"
    )


def modified_discounts(count_freqs: list[int]) -> list[float]:
    """Estimate the discounts D1, D2 and D3+ from the number of n-grams with counts 1 to 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    base = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        k - (k + 1) * base * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _shuffle_and_store_shards(
    blocks: DataFrame,
    num_keys: int,
    shards: int,
    store_fn: Callable[[int, KeyedCounts], list[dict]],
) -> tuple[DataFrame, list[str | None], list[int]]:
    """Repartition by shard, write each one, and return lower-order blocks, paths and statistics."""

    def store_partition(batches: Batches) -> Batches:
        for shard, counts in iter_shard_counts(batches, num_keys):
            yield pa.RecordBatch.from_pylist(
                store_fn(shard, counts), _SHARD_OUTPUT_SCHEMA
            )

    by_shard = blocks.repartitionById(shards, "shard").sortWithinPartitions("shard")
    output = materialise(map_batches(by_shard, store_partition, _SHARD_OUTPUT_SCHEMA))
    paths = [None] * shards
    stats = np.zeros(_NUM_COUNT_STATS, np.int64)
    for row in (
        output.filter("path IS NOT NULL").select("shard", "path", "tally").collect()
    ):
        paths[row.shard] = row.path
        stats += row.tally
    return output.filter("path IS NULL").drop("path", "tally"), paths, stats.tolist()


def _count_words(batches: Batches, shards: int, limit: int) -> Batches:
    tokens = ([_hash_tokens(texts)[0]] for _, texts in text_batches(batches))
    return _aggregate_counts(tokens, shards, limit)


def _count_ngrams(
    batches: Batches,
    words: Broadcast[ShardedHashTable],
    order: int,
    shards: int,
    limit: int,
) -> Batches:
    def extract_ngrams(texts: list[str]) -> list[np.ndarray]:
        hashes, bounds = _hash_tokens(texts)
        ids, is_token = _pad_with_start_tokens(
            words.value.look_up(hash_rows([hashes]))[1], bounds, order
        )
        return [np.roll(ids, lag)[is_token] for lag in reversed(range(order))]

    return _aggregate_counts(
        (extract_ngrams(texts) for _, texts in text_batches(batches)), shards, limit
    )


def _aggregate_counts(
    key_batches: Iterator[list[np.ndarray]], shards: int, limit: int
) -> Batches:
    """Pre-aggregate key counts into blocks, buffering about ``limit`` rows at a time."""
    while True:
        buffer, num_rows = [], 0
        while num_rows < limit and (keys := next(key_batches, None)):
            buffer.append(keys)
            num_rows += len(keys[0])
        if not buffer:
            return
        counts = KeyedCounts(
            [np.concatenate(chunks) for chunks in zip(*buffer)],
            [np.ones(num_rows, np.uint8)],
        )
        buffer.clear()
        yield pa.RecordBatch.from_pylist(counts.blocks(shards), BLOCK)


def _store_words(
    shard: int, counts: KeyedCounts, folder: str, shards: int
) -> list[dict]:
    """Write each word's count and id. Frequent words get small ids to reduce shuffle size."""
    hashes, words = counts.summed()
    (count,) = words.values
    ids = (
        np.argsort(np.argsort(count, kind="stable")[::-1]) * shards
        + shard
        + _FIRST_WORD_ID
    )
    return [
        _shard_metadata_row(
            shard, write_shard(folder, hashes, [count, ids], whole_keys=True), count
        )
    ]


def _store_ngrams(
    shard: int, counts: KeyedCounts, folder: str, shards: int
) -> list[dict]:
    """Write one n-gram shard and emit its suffixes and prefixes for the next lower order."""
    hashes, ngrams = counts.summed()
    count = ngrams.values[0]
    metadata = _shard_metadata_row(
        shard, write_shard(folder, hashes, ngrams.values, whole_keys=False), count
    )
    if len(ngrams.keys) == 1:
        return [metadata]
    word_ids, count = [column[count > 0] for column in ngrams.keys], count[count > 0]
    keys = [np.append(suffix, prefix) for suffix, prefix in zip(word_ids[1:], word_ids)]
    zeros = np.zeros(len(count), np.uint8)
    context_stats = [
        np.append(zeros, col) for col in (count, count == 1, count == 2, count > 2)
    ]
    return [
        metadata,
        *KeyedCounts(keys, [np.append(zeros + 1, zeros), *context_stats]).blocks(
            shards
        ),
    ]


def _shard_metadata_row(shard: int, path: str, count: np.ndarray) -> dict:
    stat_columns = [count > 0, count, *(count == k for k in range(1, 5))]
    return {
        "shard": shard,
        "path": path,
        "tally": [int(col.sum()) for col in stat_columns],
    }


def _score_batch(model: LanguageModel, texts: list[str]) -> pa.Array:
    hashes, bounds = _hash_tokens(texts)
    word_counts, ids = model.vocabulary.look_up(hash_rows([hashes]))
    num_types = model.vocabulary_size + 1
    unigram_probs = (word_counts + _UNIGRAM_PSEUDOCOUNT) / (
        model.train_tokens + _UNIGRAM_PSEUDOCOUNT * num_types
    )

    ids, is_token = _pad_with_start_tokens(ids, bounds, len(model.grams))
    probs, context = (
        np.full(len(ids), 1 / num_types),
        np.array(model.empty_context)[:, None],
    )
    for length, (table, discounts) in enumerate(
        zip(model.grams, model.discounts), start=1
    ):
        ngram_columns = (np.roll(ids, lag) for lag in reversed(range(length)))
        values = table.look_up(hash_rows(ngram_columns))
        discounted = values[0] - np.take([0, *discounts], values[0], mode="clip")
        backoff_mass = sum(
            discount * count for discount, count in zip(discounts, context[1:])
        )
        np.divide(
            discounted + backoff_mass * probs,
            context[0],
            out=probs,
            where=context[0] > 0,
        )
        context = np.roll(values[1:], 1, axis=1)
    scores = {
        "n_tokens": np.diff(bounds),
        "n_known": sums(word_counts > 0, bounds, np.int64),
        "base_score": sums(np.log10(unigram_probs), bounds),
        "score": sums(np.log10(probs[is_token]), bounds),
    }
    return pa.record_batch(scores).to_struct_array()


def _hash_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the concatenated token hashes and per-text offsets."""
    chars = CharBuffer.of([text.encode().lower().decode() for text in texts])
    points = chars.points
    words = chars.runs(
        (points != ord(" ")) & ((points < ord("\t")) | (points > ord("\r")))
    )
    hashes = np.insert(
        chars.hashes(words.starts, words.ends), words.bounds[1:], _END_TOKEN_HASH
    )
    return hashes, words.bounds + np.arange(len(texts) + 1)


def _pad_with_start_tokens(
    ids: np.ndarray, bounds: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text. Return the ids and a non-padding mask."""
    positions = np.arange(len(ids)) + (parent_indices(bounds) + 1) * (order - 1)
    padded = np.full(positions[-1] + 1, _START_ID, np.min_scalar_type(ids.max()))
    padded[positions] = ids
    return padded, padded != _START_ID
