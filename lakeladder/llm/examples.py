"""Shared classifier utilities: bounded sampling of labelled rows and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeladder.llm.documents import alias_passthrough_columns, text_or_empty
from lakeladder.session import materialize

MAX_LABELS = 1000
NUM_FOLDS = 4

_SAMPLING_HASH_RANGE = 1 << 52
_RIDGE_PENALTY = 1e-3
_NEWTON_STEPS = 100


def balanced_sample(df: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to roughly ``max_examples`` rows, with an equal quota for each ``label``.

    Rows are selected by the hash column ``draw``. Adds ``weight``, the inverse sampling rate.
    """
    counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"A classifier cannot learn more than {MAX_LABELS} different labels."
        )
    weight = F.when(F.lit(False), 1.0)
    for label, count in counts:
        weight = weight.when(
            F.col("label") == label, max(1.0, count * len(counts) / max_examples)
        )
    return df.withColumn("weight", weight).filter(
        f"pmod(draw, {_SAMPLING_HASH_RANGE}) * weight < {_SAMPLING_HASH_RANGE}"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text``, ``label``, ``weight`` and ``fold`` for up to ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and ``label``. Null ids, labels other than 0 and 1, and ids with both
    labels are dropped. Each id contributes at most one text, and texts are deduplicated to prevent
    leakage between folds.
    """
    texts = alias_passthrough_columns(docs).select(
        "doc_id", text_or_empty().alias("text")
    )
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(texts.select("doc_id").distinct(), "doc_id", "semi")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("draw"))
    )
    sampled_labels = (
        balanced_sample(valid_labels, max_examples).orderBy("draw").limit(max_examples)
    )
    return materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label", "weight")
        .agg(F.min("text").alias("text"))
        .groupBy("text", "label")
        .agg(F.max("weight").alias("weight"))
        .withColumn("fold", F.pmod(F.hash("text"), F.lit(NUM_FOLDS)))
    )


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Non-decreasing mapping from raw scores to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> SigmoidCalibrator:
        """Fit by Platt scaling, falling back to the base rate if the scores are uninformative."""
        pos_weight = weights[labels == 1].sum()
        neg_weight = weights[labels == 0].sum()
        baseline = cls(0.0, float(np.log((pos_weight + 1) / (neg_weight + 1))))
        if not pos_weight or not neg_weight:
            return baseline
        targets = np.where(
            labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
        )
        features = np.stack([scores, np.ones(len(scores))])

        def loss(coefs: np.ndarray) -> float:
            logits = coefs @ features
            return (
                weights @ (np.logaddexp(0, logits) - targets * logits)
                + _RIDGE_PENALTY * coefs @ coefs / 2
            )

        coefs = np.array([0.0, baseline.intercept])
        for _ in range(_NEWTON_STEPS):
            probs = cls(*coefs)(scores)
            gradient = features @ (weights * (probs - targets)) + _RIDGE_PENALTY * coefs
            hessian = (
                features * weights * probs * (1 - probs)
            ) @ features.T + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*map(float, coefs)) if coefs[0] > 0 else baseline
