"""Detect toxic passages as maximum-scoring segments of a text's word scores.

A word's score is its log-odds of appearing in a toxic rather than a clean document, shrunk by a
Dirichlet prior (Monroe, Colaresi and Quinn, 2008), minus a penalty that makes ordinary text score
negatively. A single scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text their
scores have an exponential tail, so the maximum follows an extreme-value distribution (Karlin and
Altschul, 1990). That distribution gives a passage's significance for a given text length, which
determines its weight in the document score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.llm.arrays import (
    splitmix64,
    factorize_hashes,
    offsets,
    parent_indices,
    hash_rows,
    distinct_per_group,
)
from lakeladder.llm.characters import CharBuffer, Spans
from lakeladder.llm.documents import alias_passthrough_columns
from lakeladder.llm.examples import NUM_FOLDS, SigmoidCalibrator, sample_labelled_texts
from lakeladder.llm.tasks import Batches, map_batches, text_batches, text_column
from lakeladder.session import materialize

WORD_PENALTY = 0.03

# A word takes the score of its most toxic stem (prefix), unless a longer stem or the word itself
# is non-toxic.
_STEM_LENGTHS = range(4, 10)
_NO_STEM = 0
_MIN_DOCUMENTS = 3
_PRIOR_DOCUMENTS = 1.0
_MIN_LOG_ODDS = 1.5
# The prior assumes that about one word in a thousand is toxic.
_PRIOR_LOG_ODDS = -7.0
_TAIL_START = 1.0
_DEDUP_SHINGLE_SIZE = 5
_DEDUP_NUM_SKETCHES = 3

_PASSAGE_TYPE = pa.struct(
    {"start": "int64", "end": "int64", "score": "double", "p_value": "double"}
)
_RESULT_TYPE = pa.struct({"score": "double", "passages": pa.list_(_PASSAGE_TYPE)})

Segment = tuple[int, int, float]


@dataclass(frozen=True)
class Lexicon:
    """Toxicity scores for hashed terms (words and stems). Zero marks a known non-toxic term."""

    units: pd.Index
    scores: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, stats: np.ndarray, totals: np.ndarray) -> Lexicon:
        """Score terms from their clean and toxic document counts and log-density in toxic texts.

        In a large vocabulary some words correlate with toxic texts by chance, so the log-odds are
        weighted by the posterior probability that the difference is real. Chance occurrences fall
        mostly in long texts, so a term is more credible the larger its share of a toxic text's
        words.
        """
        counts, log_density = stats[:, :2], stats[:, 2]
        class_priors = (totals[:2] + 1) / (totals[:2] + 1).sum()
        log_odds = np.diff(np.log(counts / class_priors + _PRIOR_DOCUMENTS))[:, 0]
        expected = counts.sum(axis=1, keepdims=True).clip(1) * class_priors
        log_ratio = (counts * np.log(counts.clip(1) / expected)).sum(axis=1)
        scores = log_odds * SigmoidCalibrator(1, _PRIOR_LOG_ODDS)(
            log_ratio + log_density
        )
        is_toxic = (log_odds > _MIN_LOG_ODDS) & (scores > log_odds / 10)
        in_lexicon = is_toxic | (counts[:, 0] >= _MIN_DOCUMENTS)
        return cls(pd.Index(terms[in_lexicon]), (scores * is_toxic)[in_lexicon])

    def segments(self, texts: list[str]) -> Iterator[tuple[int, list[Segment]]]:
        """Yield each text's word count and its maximal segments, with character offsets."""
        words, word_ids, term_hashes = _extract_terms(texts)
        scores = np.zeros(len(term_hashes[0]))
        for terms in term_hashes:
            entries = self.units.get_indexer(terms)
            hits = np.flatnonzero(entries >= 0)
            term_scores = self.scores[entries[hits]]
            scores[hits] = np.maximum(term_scores, scores[hits]) * (term_scores > 0)
        text_offsets = offsets([len(text) + 1 for text in texts])
        for offset, lo, hi in zip(text_offsets, words.bounds, words.bounds[1:]):
            starts, ends = words.starts[lo:hi] - offset, words.ends[lo:hi] - offset
            word_segments = maximal_segments(scores[word_ids[lo:hi]] - WORD_PENALTY)
            yield hi - lo, [
                (starts[a], ends[b - 1], score) for a, b, score in word_segments
            ]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores in clean text.

    ``rate`` is the number of tail segments per word, and ``decay`` is the exponential decay rate
    of their scores.
    """

    rate: float
    decay: float

    def p_values(self, scores: np.ndarray, words: int) -> np.ndarray:
        """Return the Gumbel probability of at least each score in a clean text of this length."""
        return -np.expm1(
            -self.rate * words * np.exp(-self.decay * (scores - _TAIL_START))
        )

    def evidence(self, scores: np.ndarray, words: int) -> float:
        """Return ``log1p`` of the sum of segment scores, each weighted by one minus its p-value."""
        return float(np.log1p(scores @ (1 - self.p_values(scores, words))))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    extremes: ExtremeValueDistribution
    sigmoid: SigmoidCalibrator


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit a model from ``labels`` (``doc_id``, and ``label`` 1 for toxic or 0 for clean).

    Takes a random sample of at most ``max_examples`` documents, removes near-duplicates, and
    scores all their words and stems. Calibration uses out-of-fold scores. Null and conflicting
    labels are ignored. Unless both classes are present, every text gets the same score.
    """
    examples = _deduplicate_examples(sample_labelled_texts(docs, labels, max_examples))
    *fold_lexicons, lexicon = _build_fold_lexicons(*_collect_term_stats(examples))

    score_fn = partial(
        _score_example_segments,
        lexicons=docs.sparkSession.sparkContext.broadcast(fold_lexicons),
    )
    schema = "label int, weight double, words long, scores array<double>"
    scored_df = materialize(map_batches(examples, score_fn, schema))
    extremes = _fit_extreme_values(scored_df.where("label = 0"))
    evidence_fn = partial(_compute_example_evidence, extremes=extremes)
    evidence = map_batches(
        scored_df, evidence_fn, "evidence double, label int, weight double"
    ).toArrow()
    sigmoid = SigmoidCalibrator.fit(*(column.to_numpy() for column in evidence.columns))
    return ToxicityModel(lexicon, extremes, sigmoid)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and ``passages`` for each input row.

    ``passages`` lists every segment whose ``p_value`` is at most ``significance``, with its
    ``score`` and zero-based ``start`` and ``end`` character offsets. A null or empty text gets no
    passages and the lowest score. Duplicate rows are preserved, and no shuffle is needed.
    """
    spark = docs.sparkSession
    score_fn = partial(
        _score_toxicity,
        shared=spark.sparkContext.broadcast(model),
        significance=significance,
    )
    scored_df = alias_passthrough_columns(docs).select(
        "doc_id", text_column(spark, score_fn, _RESULT_TYPE).alias("own")
    )
    return scored_df.select("doc_id", "own.*")


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the start, end and sum of every segment that extending or trimming cannot improve.

    Each candidate points back to the last one that starts at a lower cumulative score, which keeps
    the scan linear.
    """
    cumulative = np.append(0, scores.cumsum())
    positive = np.flatnonzero(scores > 0)
    candidates: list[tuple[int, int, float, float, int]] = []
    for pos, low, high in zip(
        positive.tolist(), cumulative[positive], cumulative[positive + 1]
    ):
        start, prev_idx = pos, len(candidates) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = candidates[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del candidates[prev_idx:]
            prev_idx = back_pointer
        candidates.append((start, pos + 1, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in candidates]


def _extract_terms(texts: list[str]) -> tuple[Spans, np.ndarray, list[np.ndarray]]:
    """Return the word spans, the word id of each span, and the term hashes indexed by word id.

    There is one hash array per stem length, shortest first, followed by one for whole words.
    """
    chars = CharBuffer.of(texts)
    words = chars.words()
    hashes = chars.lower.hashes(words.starts, words.ends)
    word_ids, unique_idx = factorize_hashes(hashes)
    starts = words.starts[unique_idx]
    ends = words.ends[unique_idx]
    stems = np.full((len(_STEM_LENGTHS), len(unique_idx)), _NO_STEM, np.uint64)
    for row, length in zip(stems, _STEM_LENGTHS):
        eligible = np.flatnonzero(ends - starts >= length)
        row[eligible] = (
            chars.lower.hashes(starts[eligible], starts[eligible] + length) + length
        )
    return words, word_ids, [*stems, hashes[unique_idx]]


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every rare word in a repeated toxic text look toxic."""
    examples = examples.withColumn("example", F.xxhash64("text", "label"))
    sketches = text_column(examples.sparkSession, _min_hashes, pa.list_(pa.int64()))
    representatives = (
        examples.select("example", "label", sketches.alias("sketches"))
        .select("example", "label", F.posexplode("sketches"))
        .groupBy("label", "pos", "col")
        .agg(F.min("example").alias("example"))
        .groupBy("example")
        .count()
        .where(F.col("count") == _DEDUP_NUM_SKETCHES)
    )
    return examples.join(F.broadcast(materialize(representatives)), "example", "semi")


def _min_hashes(texts: list[str]) -> pa.Array:
    words, word_ids, term_hashes = _extract_terms(texts)
    seeds = np.arange(_DEDUP_NUM_SKETCHES, dtype=np.uint64)
    sketches = []
    for word_hashes in np.split(term_hashes[-1][word_ids], words.bounds[1:-1]):
        shingles = hash_rows(
            np.roll(word_hashes, lag) for lag in range(_DEDUP_SHINGLE_SIZE)
        )
        hashes = splitmix64(shingles + seeds[:, None]).view(np.int64)
        sketches.append(hashes.min(axis=1, initial=np.iinfo(np.int64).max))
    return pa.array(sketches)


def _build_fold_lexicons(
    terms: np.ndarray, stats: np.ndarray, totals: np.ndarray
) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one built from all examples."""
    overall_stats = stats.sum(axis=1)
    overall_totals = totals.sum(axis=0)
    fold_lexicons = [
        Lexicon.of(terms, overall_stats - stats[:, fold], overall_totals - totals[fold])
        for fold in range(NUM_FOLDS)
    ]
    return [*fold_lexicons, Lexicon.of(terms, overall_stats, overall_totals)]


def _collect_term_stats(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the terms that affect scoring, their per-fold statistics, and totals over all terms.

    Terms are scored on the executors. A non-toxic term is only needed when it overrides one of its
    own toxic stems.
    """
    sizes = text_column(examples.sparkSession, _count_distinct_words, pa.int64()).alias(
        "size"
    )
    (mean_size,) = examples.where("label = 1").select(sizes).agg(F.avg("size")).first()
    count_fn = partial(_count_units, usual_size=mean_size or 1)
    counts_df = map_batches(
        examples, count_fn, "unit long, cell long, count long, log_density double"
    )

    agg_exprs = [
        F.expr(
            f"float(sum(if(cell = {2 * fold + label}, {name}, 0))) AS {name}_{fold}_{label}"
        )
        for fold in range(NUM_FOLDS)
        for label, name in ((0, "count"), (1, "count"), (1, "log_density"))
    ]
    counts_df = materialize(
        counts_df.groupBy("unit").agg(*agg_exprs, F.sum("count").alias("documents"))
    )
    frequent_df = counts_df.where(F.col("documents") >= _MIN_DOCUMENTS).drop(
        "documents"
    )
    totals = counts_df.drop("unit", "documents").groupBy().sum().fillna(0).first()
    totals = np.reshape(totals, (NUM_FOLDS, -1))

    toxic_terms = map_batches(
        frequent_df, partial(_select_toxic_units, totals=totals), "unit long"
    ).toArrow()
    toxic_index = pd.Index(toxic_terms["unit"].to_numpy().view(np.uint64))
    filter_fn = partial(
        _filter_by_toxic_stems,
        toxic=examples.sparkSession.sparkContext.broadcast(toxic_index),
    )
    relevant_df = map_batches(examples, filter_fn, "unit long").distinct()
    return (
        *_to_fold_counts(frequent_df.join(relevant_df, "unit", "semi").toArrow()),
        totals,
    )


def _to_fold_counts(counts: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    terms, *columns = (column.to_numpy() for column in counts.columns)
    stats = np.stack(columns, axis=1).reshape(-1, NUM_FOLDS, len(columns) // NUM_FOLDS)
    return terms.view(np.uint64), stats


def _select_toxic_units(batches: Batches, totals: np.ndarray) -> Batches:
    """Yield the terms that at least one lexicon scores as toxic."""
    for batch in batches:
        toxic = [
            lex.units[lex.scores > 0]
            for lex in _build_fold_lexicons(*_to_fold_counts(batch), totals)
        ]
        yield pa.record_batch({"unit": np.unique(np.concatenate(toxic)).view(np.int64)})


def _filter_by_toxic_stems(batches: Batches, toxic: Broadcast[pd.Index]) -> Batches:
    """Yield the terms that are toxic or start with a toxic stem."""
    for _, texts in text_batches(batches):
        term_hashes = np.stack(_extract_terms(texts)[2])
        mask = np.logical_or.accumulate(
            [toxic.value.get_indexer(row) >= 0 for row in term_hashes]
        )
        yield pa.record_batch({"unit": np.unique(term_hashes[mask]).view(np.int64)})


def _count_distinct_words(texts: list[str]) -> pa.Array:
    words, word_ids, _ = _extract_terms(texts)
    return pa.array(np.diff(distinct_per_group(words.owner, word_ids, len(texts))[1]))


def _count_units(batches: Batches, usual_size: float) -> Batches:
    """Yield the document frequency and summed log-density per term and ``cell`` (fold and label).

    Density is the term's share of a text's distinct words, relative to ``1 / usual_size``.
    """
    for batch, texts in text_batches(batches):
        words, word_ids, term_hashes = _extract_terms(texts)
        distinct, bounds = distinct_per_group(words.owner, word_ids, len(texts))
        parent_idx = parent_indices(bounds)
        sizes = np.diff(bounds)
        labels = batch["label"].to_numpy()
        cells = 2 * batch["fold"].to_numpy() + labels
        for terms in term_hashes:
            term_ids, unique_idx = factorize_hashes(terms)
            pairs = (term_ids[distinct] * len(texts) + parent_idx)[
                terms[distinct] != _NO_STEM
            ]
            pairs, pair_counts = np.unique(pairs, return_counts=True)
            pair_terms, text_idx = np.divmod(pairs, len(texts))
            group_keys, group_idx = np.unique(
                pair_terms * 2 * NUM_FOLDS + cells[text_idx], return_inverse=True
            )
            log_density = labels[text_idx] * np.log(
                pair_counts * usual_size / sizes[text_idx]
            )
            group_terms, group_cells = np.divmod(group_keys, 2 * NUM_FOLDS)
            stats = {
                "unit": terms[unique_idx[group_terms]].view(np.int64),
                "cell": group_cells,
                "count": np.bincount(group_idx),
                "log_density": pa.array(
                    np.bincount(group_idx, log_density), pa.float64()
                ),
            }
            yield pa.record_batch(stats)


def _score_example_segments(
    batches: Batches, lexicons: Broadcast[list[Lexicon]]
) -> Batches:
    for batch, texts in text_batches(batches):
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            row_idx = np.flatnonzero(folds == fold)
            word_counts, segments = zip(
                *lexicons.value[fold].segments([texts[i] for i in row_idx])
            )
            scores = [
                [score for _, _, score in text_segments] for text_segments in segments
            ]
            score_columns = {
                "words": word_counts,
                "scores": pa.array(scores, pa.list_(pa.float64())),
            }
            passthrough_columns = {
                name: batch[name].take(row_idx) for name in ("label", "weight")
            }
            yield pa.record_batch(passthrough_columns | score_columns)


def _fit_extreme_values(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit the tail of the segment scores in clean texts, with add-one smoothing."""
    tails_df = clean_df.withColumn(
        "tail", F.filter("scores", lambda score: score > _TAIL_START)
    )
    excess = F.aggregate(
        "tail", F.lit(0.0), lambda acc, score: acc + score - _TAIL_START
    )
    totals = tails_df.agg(F.sum(F.size("tail")), F.sum(excess), F.sum("words")).first()
    segment_count, excess, word_count = ((total or 0) + 1 for total in totals)
    return ExtremeValueDistribution(
        rate=segment_count / word_count, decay=segment_count / excess
    )


def _compute_example_evidence(
    batches: Batches, extremes: ExtremeValueDistribution
) -> Batches:
    for batch in batches:
        examples = zip(
            batch["scores"].to_numpy(zero_copy_only=False), batch["words"].to_pylist()
        )
        evidence = np.array(
            [extremes.evidence(scores, word_count) for scores, word_count in examples]
        )
        yield batch.select(["label", "weight"]).add_column(
            0, "evidence", pa.array(evidence)
        )


def _score_toxicity(
    texts: list[str], shared: Broadcast[ToxicityModel], significance: float
) -> pa.Array:
    model, results = shared.value, []
    for word_count, segments in model.lexicon.segments(texts):
        scores = np.array([score for _, _, score in segments])
        p_values = model.extremes.p_values(scores, word_count)
        passages = [
            (*segment, p) for segment, p in zip(segments, p_values) if p <= significance
        ]
        results.append(
            (model.sigmoid(model.extremes.evidence(scores, word_count)), passages)
        )
    return pa.array(results, _RESULT_TYPE)
