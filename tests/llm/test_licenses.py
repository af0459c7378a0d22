import re

import pytest
from pyspark.sql import DataFrameWriter

from lakeladder.llm import queries
from lakeladder.llm.license_templates import TEMPLATES
from lakeladder.llm.licenses import band_count, min_jaccard_similarity, scan_licenses
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_physical_plan


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_license_matches(rows):
    best_matches = {}
    notices = [(name, notice, shingles(notice)) for name, notice in TEMPLATES]
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for name, notice, notice_shingles in notices:
            if (
                containment := len(doc_shingles & notice_shingles)
                / len(notice_shingles)
            ) >= 0.8:
                best_matches[doc_id, text, name] = max(
                    best_matches.get((doc_id, text, name), ()), (containment, notice)
                )
    return [(doc_id, name, *match) for (doc_id, _, name), match in best_matches.items()]


def test_query_matches_brute_force_without_python_in_any_plan(
    spark, sample, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    actual = queries.license_notices(spark, sample)
    expected = brute_force_license_matches(
        (doc["doc_id"], doc["text"]) for doc in table(sample, "documents")
    )
    assert len({name for _, name, _, _ in expected}) >= 5
    assert_rows(actual, expected)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop",
        "".join([*plans, get_physical_plan(actual)]),
    )


def test_every_notice_is_found_at_any_offset_and_with_edits(spark, as_if_large):
    rows = [*EDGE_CASE_ROWS, *[(None, "ALL RIGHTS\nRESERVED")] * 2]
    for i, (_, notice) in enumerate(TEMPLATES):
        for offset in range(6):
            edited_notice = replace_random_words(
                notice, offset, changes=min(offset // 2, notice.count(" "))
            )
            prefix = random_text(i, offset + i % 4)
            suffix = random_text(-i, offset % 2 * 30)
            rows.append((100 + 10 * i + offset, f"{prefix} {edited_notice} {suffix}"))
    expected = brute_force_license_matches(rows)
    assert any(containment < 1 for _, _, containment, _ in expected)
    assert_rows(
        scan_licenses(with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))),
        expected,
    )


@pytest.mark.parametrize("containment", [0.3, 0.8, 1])
def test_band_count_bounds_false_negative_rate_for_any_template_size(containment):
    num_hashes = 2 * band_count(containment, 1e-4)
    for size in range(1, 1000):
        assert (1 - min_jaccard_similarity(size, containment)) ** num_hashes <= 1e-4


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, DOCS_SCHEMA)).count() == 0


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(make_df(spark, DOCS_SCHEMA), [("MIT", "MIT License")])
