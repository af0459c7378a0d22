"""Language identification using unigram models over a public tokenizer's subword pieces.

Each language has its own distribution over a fixed, shared vocabulary. A text's likelihood is
summed over all segmentations with the forward algorithm, and the probabilities are learned by
expectation maximisation over the same lattices (Kudo, 2018). Pieces never cross word boundaries,
so each distinct word is scored only once per batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeladder.llm.arrays import (
    factorize_hashes,
    offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    batch_slices,
    sums,
)
from lakeladder.llm.characters import LETTER, CharBuffer, Spans
from lakeladder.llm.documents import alias_passthrough_columns
from lakeladder.llm.examples import balanced_sample
from lakeladder.llm.tasks import (
    BATCH_BYTES,
    Batches,
    map_batches,
    text_batches,
    text_column,
)
from lakeladder.operators.sizes import repartition_for_compute
from lakeladder.session import materialize

UNDETERMINED = "und"
WORD_START = "▁"

_NUM_CODE_POINTS = sys.maxunicode + 1
# An out-of-vocabulary character falls back to its code point block, a proxy for its script.
_CHAR_BLOCK_SIZE = 128
_MAX_WORD_LENGTH = 1024
_SMOOTHING = 0.05
_MAX_CELLS_PER_BATCH = 1 << 21


class Vocabulary:
    """A trie of subword pieces. Piece ids are followed by one fallback id per code point block."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted(set(pieces))
        self.size = len(self.pieces) + _NUM_CODE_POINTS // _CHAR_BLOCK_SIZE
        states = {"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        transitions = [
            states[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
            for prefix in list(states)[1:]
        ]
        self._steps = pd.Index([-1, *transitions])
        self._piece_at = np.full(len(states) + 1, -1)
        self._piece_at[[states[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def read(cls, sentencepiece_file: str) -> Vocabulary:
        """Load the letter-only pieces of a SentencePiece model, lowercased."""
        model = SentencePieceProcessor(model_file=sentencepiece_file)
        pieces = [piece.lower() for piece in model.id_to_piece(list(range(len(model))))]
        chars = CharBuffer.of([piece.removeprefix(WORD_START) for piece in pieces])
        non_letter_counts = sums(chars.kinds < LETTER, chars.bounds) - 1
        return cls(
            piece for piece, count in zip(pieces, non_letter_counts) if not count
        )

    def step(
        self, states: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by one character. Return the next states and matched piece ids (-1 if none)."""
        next_states = self._steps.get_indexer(states * _NUM_CODE_POINTS + points)
        pieces = self._piece_at[next_states]
        is_unknown = (pieces < 0) & (states == 0)
        pieces[is_unknown] = len(self.pieces) + points[is_unknown] // _CHAR_BLOCK_SIZE
        return next_states, pieces


class Lattice:
    """A segmentation lattice for a batch of words, with pieces grouped by end position."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        self._bounds = offsets(lengths + 2)
        self._arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        words = np.arange(len(starts))
        active_words = sources = states = np.zeros(0, np.int64)
        for pos in range(lengths.max() + 1):
            words = words[lengths[words] >= pos]
            is_active = (states > 0) & (lengths[active_words] >= pos)
            active_words = np.append(active_words[is_active], words)
            order = np.argsort(active_words, kind="stable")
            active_words = active_words[order]
            sources = np.append(sources[is_active], self._bounds[words] + pos)[order]
            states = np.append(states[is_active], np.zeros_like(words))[order]
            next_points = (
                points[starts[active_words] + pos - 1]
                if pos
                else states + ord(WORD_START)
            )
            states, pieces = vocabulary.step(states, next_points)
            is_match = pieces >= 0
            targets = self._bounds[active_words[is_match]] + pos + 1
            self._arcs.append((sources[is_match], targets, pieces[is_match]))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood per language, marginalised over segmentations."""
        return self._forward(log_probs)[self._bounds[1:] - 1]

    def expected_pieces(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece in these words for one language (E-step)."""
        forward = self._forward(log_probs)
        node_counts = np.zeros(len(forward))
        expected = np.zeros(len(log_probs))
        node_counts[self._bounds[1:] - 1] = word_counts
        for sources, targets, pieces in reversed(self._arcs):
            arc_counts = node_counts[targets] * np.exp(
                forward[sources] + log_probs[pieces] - forward[targets]
            )
            node_counts[sources] += arc_counts
            np.add.at(expected, pieces, arc_counts)
        return expected

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._bounds[-1], *log_probs.shape[1:]))
        for sources, targets, pieces in self._arcs:
            # Scale probabilities relative to the previous position to avoid underflow.
            log_ratios = forward.take(sources, 0) - forward.take(targets - 1, 0)
            probs = np.exp(log_ratios + log_probs.take(pieces, 0))
            starts = run_offsets(targets)[:-1]
            nodes = targets[starts]
            forward[nodes] = forward.take(nodes - 1, 0) + np.log(
                np.add.reduceat(probs, starts)
            )
        return forward


@dataclass(frozen=True)
class LanguageIdentifier:
    """Unigram models. ``log_chances`` holds log-probabilities with shape (pieces, languages)."""

    vocabulary: Vocabulary
    languages: list[str]
    log_chances: np.ndarray

    def log_likelihoods(self, texts: list[str]) -> np.ndarray:
        chars, words = _split_words(texts)
        word_ids, unique_idx = factorize_hashes(chars.hashes(words.starts, words.ends))
        word_scores = np.zeros((len(unique_idx), len(self.languages)))
        for batch_slice, lattice in self.lattices(
            chars, words.starts[unique_idx], words.ends[unique_idx]
        ):
            word_scores[batch_slice] = lattice.log_likelihoods(self.log_chances)
        return np.stack(
            [sums(col[word_ids], words.bounds) for col in word_scores.T], axis=1
        )

    def lattices(
        self, chars: CharBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[slice, Lattice]]:
        lengths = ends - starts
        for batch_slice in batch_slices(
            lengths + 2, _MAX_CELLS_PER_BATCH // (len(self.languages) + 4)
        ):
            yield batch_slice, Lattice(
                self.vocabulary, chars.points, starts[batch_slice], lengths[batch_slice]
            )


def fit_language_identifier(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_examples: int = 20_000,
    iterations: int = 3,
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang`` from a random sample of about ``max_examples`` rows.

    Languages have equal sampling quotas and a uniform prior. Rows with a null language or no
    letters contribute nothing to the model. Rows are not deduplicated.
    """
    sc = docs.sparkSession.sparkContext
    labeled = alias_passthrough_columns(docs, "lang").where("lang IS NOT NULL")
    labeled = labeled.selectExpr(
        "string(lang) AS label", "text", "xxhash64(doc_id, text) AS draw"
    )
    sample = balanced_sample(labeled, max_examples).select("label", "text")
    partial_counts = map_batches(
        sample, _count_words, "label string, text string, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("label", "text").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.label for row in word_counts.select("label").distinct().collect()
    )

    counts = np.zeros((vocabulary.size, len(languages)))
    for _ in range(iterations):
        model_bc = sc.broadcast(
            LanguageIdentifier(vocabulary, languages, _smoothed_log_probs(counts))
        )
        e_step = partial(_expected_piece_counts, model=model_bc)
        expected = map_batches(
            repartition_for_compute(word_counts), e_step, "cell long, count double"
        )
        cells, totals = expected.groupBy("cell").sum("count").toArrow().columns
        counts.flat[cells.to_numpy()] = totals.to_numpy()
        model_bc.unpersist()
    return LanguageIdentifier(vocabulary, languages, _smoothed_log_probs(counts))


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for every row.

    Words are lowercased runs of letters, split every 1024 letters. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if the model has no languages. Rows are not
    deduplicated.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
    prediction = text_column(
        docs.sparkSession,
        lambda texts: _predict(model_bc.value, texts),
        return_type,
        3 * BATCH_BYTES,
    )
    return (
        alias_passthrough_columns(docs)
        .select("doc_id", prediction.alias("own"))
        .select("doc_id", "own.*")
    )


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return piece log-probabilities per language, with a floor independent of corpus size."""
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(counts))


def _predict(model: LanguageIdentifier, texts: list[str]) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    scorable_idx = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
    if model.languages and scorable_idx:
        log_probs = model.log_likelihoods([texts[i] for i in scorable_idx])
        labels[scorable_idx] = np.array(model.languages, object)[
            log_probs.argmax(axis=1)
        ]
        scores[scorable_idx] = 1 / np.exp(
            log_probs - log_probs.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pa.record_batch({"lang_pred": labels, "score": scores}).to_struct_array()


def _count_words(batches: Batches) -> Batches:
    for batch, texts in text_batches(batches, 3 * BATCH_BYTES):
        chars, words = _split_words(texts)
        lang_ids = (
            batch["label"].dictionary_encode().indices.to_numpy().astype(np.uint64)
        )
        word_ids, unique_idx = factorize_hashes(
            chars.hashes(words.starts, words.ends) + lang_ids[words.owner]
        )
        word_strings = chars.strings(words.starts[unique_idx], words.ends[unique_idx])
        yield pa.record_batch(
            {
                "label": batch["label"].take(words.owner[unique_idx]),
                "text": pa.array(word_strings, pa.string()),
                "count": np.bincount(word_ids),
            }
        )


def _expected_piece_counts(
    batches: Batches, model: Broadcast[LanguageIdentifier]
) -> Batches:
    expected = np.zeros_like(model.value.log_chances)
    for batch in batches:
        for language, group in batch.to_pandas().groupby("label"):
            lang_idx = model.value.languages.index(language)
            chars = CharBuffer.of(list(group["text"]))
            log_probs = model.value.log_chances[:, lang_idx]
            counts = group["count"].to_numpy()
            for batch_slice, lattice in model.value.lattices(
                chars, chars.bounds[:-1], chars.bounds[1:] - 1
            ):
                expected[:, lang_idx] += lattice.expected_pieces(
                    log_probs, counts[batch_slice]
                )
    yield pa.record_batch(
        {"cell": np.flatnonzero(expected), "count": expected[expected != 0]}
    )


def _split_words(texts: list[str]) -> tuple[CharBuffer, Spans]:
    chars = CharBuffer.of(texts)
    runs = chars.runs(chars.kinds >= LETTER)
    counts = -((runs.starts - runs.ends) // _MAX_WORD_LENGTH)
    run_idx = parent_indices(offsets(counts))
    starts = (
        runs.starts[run_idx]
        + concat_ranges(np.zeros_like(counts), counts) * _MAX_WORD_LENGTH
    )
    ends = np.minimum(starts + _MAX_WORD_LENGTH, runs.ends[run_idx])
    return chars.lower, Spans(starts, ends, offsets(counts)[runs.bounds])
