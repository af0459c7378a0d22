import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeladder.llm.documents import with_bloom_filter_flag
from lakeladder.session import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, table
from tests.support import make_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def get_packed_doc_ids(windows):
    return {row.doc_id for row in windows.select(F.inline("pieces")).collect()}


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    labels = {row["doc_id"]: row["quality"] for row in table(folder, "labels")}
    benchmark = [item["text"] for item in table(folder, "benchmark")]
    texts = {doc["doc_id"]: doc["text"] for doc in table(folder, "documents")}
    clean_ids = [
        doc_id
        for doc_id in labels
        if labels[doc_id] and not any(x in texts[doc_id] for x in benchmark)
    ]
    clean_texts = [
        texts[doc_id].replace("\n", " ")
        for doc_id in clean_ids
        if len(texts[doc_id]) > 1500
    ][:3]
    cases = {
        101: clean_texts[0],
        102: clean_texts[1],
        103: next(texts[doc_id] for doc_id in labels if not labels[doc_id]),
        104: clean_texts[0],
        105: clean_texts[1].replace(". ", ".\n"),
        106: f"{clean_texts[2]} {benchmark[0]}",
    }
    rows = [(*row, None, None, None) for row in [*cases.items(), *EDGE_CASE_ROWS]]
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS if name.islower()
    }
    docs, expected_ids = materialize(
        make_df(spark, CORPUS_SCHEMA, rows).withColumns(extra_columns)
    ), set(cases)
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, (103, 104, 105, 106)):
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        expected_ids.remove(dropped_id)
        assert docs.dtypes == input_docs.dtypes
        assert {row.doc_id for row in docs.collect()} & cases.keys() == expected_ids
    windows = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert get_packed_doc_ids(windows) == {row.doc_id for row in docs.collect()}


def test_pipeline_keeps_most_high_quality_documents_and_drops_all_low_quality(
    spark, folder
):
    packed_ids = get_packed_doc_ids(corpus_pipeline.run(spark, folder))
    labels = table(folder, "labels")
    bad_ids, good_ids = (
        {row["doc_id"] for row in labels if row["quality"] == quality}
        for quality in (0, 1)
    )
    assert not packed_ids & bad_ids and len(packed_ids & good_ids) > 0.75 * len(
        good_ids
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert stage(spark, make_df(spark, CORPUS_SCHEMA), folder).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 0) AS doc_id")
    matched_df = with_bloom_filter_flag(
        rows, rows.filter("nvl(doc_id, 0) % 10 = 0")
    ).filter("listed")
    assert matched_df.filter("nvl(doc_id, 0) % 10 = 0").count() == 2000
    assert matched_df.count() < 2400
