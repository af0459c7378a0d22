import zlib

import numpy as np
import pyarrow as pa
import pytest

from lakeladder.llm import quality, queries
from lakeladder.llm.examples import SigmoidCalibrator, sample_labelled_texts
from lakeladder.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    fit_svm,
    ngram_sets,
    score_quality,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_edge_case_docs,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, label int"


def test_quality_job_predicts_held_out_labels(spark, sample):
    true_labels = {row["doc_id"]: row["quality"] for row in table(sample, "labels")}
    rows = queries.quality_scores(spark, sample).collect()
    assert len(rows) == len(table(sample, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95


def test_svm_fits_log_count_ratios_and_unit_margins_on_two_examples():
    feature_sets = [np.array([0, 2]), np.array([1, 2])]
    model = fit_svm(feature_sets, np.array([1, 0]), cost=10)
    assert model.ratios[:4] == pytest.approx([np.log(2), -np.log(2), 0, 0])
    margins = model.margins(np.concatenate(feature_sets), np.array([0, 2, 4]))
    assert margins == pytest.approx([1, -1], abs=0.05)


def test_ngrams_are_independent_of_batch():
    expected, _ = ngram_sets(["two two words"])
    features, offsets = ngram_sets(["two", "", "two two words", "words"])
    assert features[offsets[2] : offsets[3]].tolist() == expected.tolist()


def test_drops_uppercase_and_repetitive_docs_with_unseen_vocabulary(spark):
    def make_text(seed):
        words = random_text(seed, 40).split()
        styles = [
            words,
            words,
            [f"{word.upper()}!!" for word in words],
            sorted(words[:5] * 8),
        ]
        return " ".join(styles[seed % 4])

    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [(i, make_text(i)) for i in range(160)])
    )
    labels = make_df(spark, LABELS_SCHEMA, [(i, int(i % 4 < 2)) for i in range(120)])
    filtered_df = drop_low_quality(
        docs, fit_quality_model(docs, labels, max_examples=100), 0.3
    )
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id"), [i for i in range(160) if i % 4 < 2])


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (8, 1)], [(1, 0), (4, 0), (5, 1), (2**62, 1)]]
)
def test_scores_edge_case_rows_for_any_label_set(spark, labels):
    model = fit_quality_model(
        make_edge_case_docs(spark), make_df(spark, LABELS_SCHEMA, labels)
    )
    doc_ids, scores = zip(
        *collect_rows(score_quality(make_edge_case_docs(spark), model))
    )
    assert list(doc_ids) == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 < score < 1 for score in scores) and scores[0] == scores[1]
    assert (len(set(scores)) == 1) == (len(labels) < 4)


def test_sample_is_bounded_and_preserves_minority_class(spark):
    docs = make_df(
        spark, DOCS_SCHEMA, [(i, f"text {i}") for i in range(1000)] + [(0, "text 0")]
    )
    labels = [(i, int(i >= 10)) for i in range(990)]
    labels += [(None, 0), (990, None), (991, 7), (992, 0), (992, 1), (5000, 0), (0, 0)]
    sample = sample_labelled_texts(
        docs, make_df(spark, LABELS_SCHEMA, labels), max_examples=100
    ).collect()
    assert sorted(row.text for row in sample if not row.label) == [
        f"text {i}" for i in range(10)
    ]
    assert len(sample) <= 100
    assert sum(row.weight for row in sample) == pytest.approx(990, rel=0.4)


def test_training_task_serializes_full_model_in_small_batches():
    feature_sets = [
        np.array(indices, np.uint32)
        for indices in ([0, 70_000], [5, quality.NUM_FEATURES - 1])
    ]
    examples = [
        {"label": label, "weight": 1.0, "fold": 0, "features": features.tobytes()}
        for label, features in enumerate(feature_sets)
    ]
    batches = list(
        quality._fit_and_calibrate([pa.RecordBatch.from_pylist(examples)], 100, 1.0)
    )
    assert max(batch.nbytes for batch in batches) < 1 << 20
    model = fit_svm(feature_sets, np.arange(2), 1.0)
    model_table = pa.Table.from_batches(batches)
    assert b"".join(model_table["ratios"].to_pylist()) == model.ratios.tobytes()
    assert b"".join(model_table["weights"].to_pylist()) == model.weights.tobytes()


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    raw_scores = rng.normal(size=20_000)
    labels = rng.random(len(raw_scores)) < SigmoidCalibrator(2, -1)(raw_scores)
    calibrator = SigmoidCalibrator.fit(raw_scores, labels, np.ones(len(labels)))
    assert (calibrator.slope, calibrator.intercept) == pytest.approx((2, -1), abs=0.1)
