"""Quality classifier using a linear support vector machine over Naive Bayes features (NBSVM).

Following Wang and Manning, "Baselines and bigrams" (2012), a text is represented by its set of
n-grams, each scaled by its log-count ratio between high- and low-quality texts. The hinge loss is
minimised by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeladder.llm.arrays import hash_rows, distinct_per_group, sums
from lakeladder.llm.characters import SYMBOL, CharBuffer
from lakeladder.llm.documents import alias_passthrough_columns, restore_columns
from lakeladder.llm.examples import NUM_FOLDS, SigmoidCalibrator, sample_labelled_texts
from lakeladder.llm.tasks import Batches, map_batches, text_batches, text_column

NUM_FEATURES = 1 << 21

_MAX_WORD_NGRAM = 2
_MAX_SHAPE_NGRAM = 4
_MIN_EXAMPLES_PER_FOLD = 2
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
# Spark copies a row several times when collecting it, so split the model into small rows.
_NUM_MODEL_PARTS = 32
_MODEL_PART_SCHEMA = "part int, ratios binary, weights binary, bias double, slope double, intercept double"


@dataclass(frozen=True)
class QualityModel:
    """NBSVM model with a log-count ratio and weight for each of a fixed number of hashed n-grams."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    sigmoid: SigmoidCalibrator = SigmoidCalibrator(1.0, 0.0)

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the signed SVM margin of each text's L2-normalised feature vector."""
        scaled = self.ratios[features]
        norms = np.sqrt(sums(scaled * scaled, bounds))
        dot_products = sums(scaled * self.weights[features], bounds)
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_ngrams: int = 25_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train on ``labels``, which holds ``doc_id`` and ``label`` (1 for high quality, 0 for low).

    Training uses a random sample of at most ``max_examples`` documents, further capped at
    ``max_ngrams`` n-grams to bound the training task's memory. ``cost`` is the SVM's C parameter,
    which trades hinge loss against regularisation. Null and conflicting labels are ignored. Unless
    both classes are present, every text gets the same score.
    """
    examples_df = sample_labelled_texts(docs, labels, max_examples).withColumn(
        "draw", F.xxhash64("text")
    )
    schema = "label int, weight double, fold int, draw long, features binary"
    features_df = map_batches(examples_df, _extract_features, schema).repartition(1)
    train = partial(_fit_and_calibrate, max_ngrams=max_ngrams, cost=cost)
    parts_df = map_batches(
        features_df.sortWithinPartitions("draw", "label"), train, _MODEL_PART_SCHEMA
    )
    arrays, row = (
        np.zeros((2, _NUM_MODEL_PARTS, NUM_FEATURES // _NUM_MODEL_PARTS), np.float32),
        None,
    )
    for row in parts_df.repartition(_NUM_MODEL_PARTS).toLocalIterator():
        arrays[:, row.part] = [
            np.frombuffer(buf, np.float32) for buf in (row.ratios, row.weights)
        ]
    if row is None:
        return fit_svm([], np.zeros(0, int), cost)
    return QualityModel(
        *arrays.reshape(2, -1), row.bias, SigmoidCalibrator(row.slope, row.intercept)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of high quality, for every input row.

    Duplicate rows are preserved. A null or empty text has no n-grams and is scored by the bias alone.
    """
    return alias_passthrough_columns(docs).select(
        "doc_id", _score_column(docs.sparkSession, model).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep rows whose :func:`score_quality` score is at least ``threshold``, without a shuffle."""
    return restore_columns(
        alias_passthrough_columns(docs).filter(
            _score_column(docs.sparkSession, model) >= threshold
        ),
        docs,
    )


def ngram_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array with offsets.

    Tokens are runs of letters, digits or symbols. Features include both token n-grams and shape
    n-grams (character class, capitalisation, whether a token repeats the previous one), since
    shapes generalise to unseen words.
    """
    chars = CharBuffer.of(texts)
    tokens = chars.runs(chars.kinds)
    words = chars.lower.hashes(tokens.starts, tokens.ends)
    kinds = chars.kinds[tokens.starts]
    positions = np.arange(len(words)) - tokens.bounds[tokens.owner]
    is_repeat = (words == np.roll(words, 1)) & (positions > 0)
    shape_bits = (
        kinds * 8
        + chars.is_upper(tokens.starts) * 4
        + chars.is_upper(tokens.ends - 1) * 2
    )
    shapes = hash_rows([shape_bits + is_repeat, words * (kinds == SYMBOL)])

    doc_idx, features = [], []
    for unigrams, max_order in ((words, _MAX_WORD_NGRAM), (shapes, _MAX_SHAPE_NGRAM)):
        ngrams = np.zeros_like(unigrams)
        for context_len in range(max_order):
            ngrams = hash_rows([np.roll(ngrams, 1) + unigrams])
            doc_idx.append(tokens.owner[positions >= context_len])
            features.append(ngrams[positions >= context_len] % NUM_FEATURES)
    return distinct_per_group(
        np.concatenate(doc_idx), np.concatenate(features), len(texts)
    )


def fit_svm(
    feature_sets: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit the SVM by dual coordinate descent, updating one example's multiplier at a time."""
    counts = np.ones((2, NUM_FEATURES), np.float32)
    for features, label in zip(feature_sets, labels):
        counts[label, features] += 1
    seen = counts.sum(axis=0) > 2
    likelihoods = counts[:, seen] / counts[:, seen].sum(
        axis=1, keepdims=True, dtype=np.float64
    )
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[seen] = np.log(likelihoods[1] / likelihoods[0])

    vectors = [ratios[features] for features in feature_sets]
    for vector in vectors:
        vector /= np.linalg.norm(vector) or 1
    signs = (2.0 * labels - 1).tolist()
    alphas = [0.0] * len(feature_sets)
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(feature_sets)).tolist():
            features, vector, old_alpha = feature_sets[i], vectors[i], alphas[i]
            gradient = signs[i] * (float(weights.take(features) @ vector) + bias) - 1
            if (gradient > 0 and old_alpha == 0) or (
                gradient < 0 and old_alpha == cost
            ):
                continue
            alphas[i] = min(
                max(old_alpha - gradient / (float(vector @ vector) + 1), 0), cost
            )
            step = signs[i] * (alphas[i] - old_alpha)
            weights[features] += step * vector
            bias += step
            max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            broadcast_model.value.sigmoid(
                broadcast_model.value.margins(*ngram_sets(texts))
            )
        )

    return text_column(spark, score_batch, pa.float64())


def _extract_features(batches: Batches) -> Batches:
    for batch, texts in text_batches(batches):
        features, bounds = ngram_sets(texts)
        serialized = [
            doc_features.tobytes() for doc_features in np.split(features, bounds[1:-1])
        ]
        yield batch.drop_columns("text").append_column(
            "features", pa.array(serialized, pa.binary())
        )


def _fit_and_calibrate(batches: Batches, max_ngrams: int, cost: float) -> Batches:
    """Fit the model and calibrate it on out-of-fold margins, or in-sample ones if data is scarce."""
    feature_sets = []
    metadata = []
    ngram_budget = max_ngrams
    for batch in batches:
        for row_idx in range(batch.num_rows):
            features = np.frombuffer(batch["features"][row_idx].as_py(), np.uint32)
            if len(features) <= ngram_budget:
                ngram_budget -= len(features)
                feature_sets.append(features)
                metadata.append(
                    [
                        batch[name][row_idx].as_py()
                        for name in ("label", "fold", "weight")
                    ]
                )
    labels, folds, weights = np.array(metadata).reshape(-1, 3).T
    labels = labels.astype(int)
    margins = np.zeros(len(feature_sets))

    model = fit_svm(feature_sets, labels, cost)
    can_cross_validate = (
        np.bincount(labels, minlength=2).min() >= _MIN_EXAMPLES_PER_FOLD * NUM_FOLDS
    )
    for fold in range(NUM_FOLDS):
        train_idx = np.flatnonzero(folds != fold)
        fold_model = model
        if can_cross_validate:
            fold_model = fit_svm(
                [feature_sets[i] for i in train_idx], labels[train_idx], cost
            )
        for i in np.flatnonzero(folds == fold):
            (margins[i],) = fold_model.margins(
                feature_sets[i], np.array([0, len(feature_sets[i])])
            )
    arrays = {
        name: np.split(getattr(model, name), _NUM_MODEL_PARTS)
        for name in ("ratios", "weights")
    }
    scalars = {
        "bias": model.bias,
        **vars(SigmoidCalibrator.fit(margins, labels, weights)),
    }
    for part in range(_NUM_MODEL_PARTS):
        serialized = {name: values[part].tobytes() for name, values in arrays.items()}
        yield pa.RecordBatch.from_pylist(
            [{"part": np.int32(part)} | serialized | scalars]
        )
