from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeladder.llm import queries, queries_sql
from lakeladder.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, make_df, collect_rows

HOT_KEY_ROWS = [(100 + i, "Hot TEXT" if i % 2 else "hot text") for i in range(200)]
ROWS = [
    *EDGE_CASE_ROWS,
    *HOT_KEY_ROWS,
    HOT_KEY_ROWS[-1],
    *((1000 + i, f"É{i // 2}") for i in range(300)),
]


def brute_force_exact_duplicates(rows):
    digests = [sha256((text or "").encode().lower()).hexdigest() for _, text in rows]
    ranked = sorted(
        range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0])
    )
    canonical_index = {digests[i]: i for i in ranked}
    return [
        (
            rows[i][0],
            rows[canonical_index[digest]][0],
            digests.count(digest),
            canonical_index[digest] == i,
            digest,
        )
        for i, digest in enumerate(digests)
    ]


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, sample),
        queries_sql.EXACT_DUPLICATE_GROUPS,
        sample,
    )


@pytest.mark.parametrize("counters", [1, 10, 10_000])
def test_results_are_independent_of_heavy_hitter_selection(
    spark, as_if_large, counters
):
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, ROWS))
    expected = brute_force_exact_duplicates(ROWS)
    assert_rows(exact_duplicates(docs, counters), expected)
    deduplicated = drop_exact_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id"), [row[0] for row in expected if row[3]])


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = F.expr("binary(string(if(id % 3 = 0, 0, id)))").alias("digest")
    digests = spark.range(900).select(digest, F.col("id").alias("claim"))
    assert collect_rows(find_heavy_hitters(digests, counters=9)) == [(b"0", 897, 300)]


@given(
    st.lists(st.lists(st.binary(max_size=1), max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    arrow_batches = [
        pa.record_batch({"digest": pa.array(batch, pa.binary())}) for batch in batches
    ]
    summary_rows = [
        row
        for batch in misra_gries(iter(arrow_batches), counters)
        for row in batch.to_pylist()
    ]
    summary = {row["digest"]: row["count"] for row in summary_rows}
    exact_counts = Counter(digest for batch in batches for digest in batch)
    assert len(summary) <= counters
    for digest, count in exact_counts.items():
        assert (
            0 <= count - summary.get(digest, 0) <= exact_counts.total() / (counters + 1)
        )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_df(spark, DOCS_SCHEMA)).count() == 0
