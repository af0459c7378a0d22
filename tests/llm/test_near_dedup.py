import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from lakeladder.llm import queries
from lakeladder.llm.bk_trees import BKForest
from lakeladder.llm.near_dedup import drop_near_duplicates, near_duplicates
from lakeladder.llm.simhash import table_masks
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    brute_force_components,
    replace_random_words,
    make_edge_case_docs,
    random_text,
    table,
)
from tests.support import assert_rows, make_df, collect_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or [words] * bool(
        words
    )
    hash_bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def brute_force_near_duplicates(rows, radius=4):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = brute_force_components(
        len(rows),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    return [
        (row[0], fingerprint, rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, components)
    ]


def collect_unsigned_fingerprints(df):
    return sorted(
        (
            (doc_id, fingerprint % 2**64, component)
            for doc_id, fingerprint, component in collect_rows(df)
        ),
        key=repr,
    )


def test_query_matches_brute_force(spark, sample):
    rows = [(doc["doc_id"], doc["text"]) for doc in table(sample, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in brute_force_near_duplicates(rows)
    ]
    assert_rows(queries.near_duplicate_groups(spark, sample), expected)


def test_skewed_buckets_preserve_connected_components(spark, as_if_large):
    base_texts = [random_text(seed, 600) for seed in range(2)]
    rows = [
        (i, replace_random_words(base_texts[i % 2], i, changes=1 + i % 4))
        for i in range(300)
    ]
    expected = brute_force_near_duplicates(rows)
    assert 2 < len({component for _, _, component in expected}) < 150
    actual = near_duplicates(make_df(spark, DOCS_SCHEMA, rows), shard_size=4)
    assert collect_unsigned_fingerprints(actual) == sorted(expected, key=repr)


def test_assigns_a_component_to_every_edge_case_row(spark):
    assert collect_unsigned_fingerprints(
        near_duplicates(make_edge_case_docs(spark))
    ) == sorted(brute_force_near_duplicates(EDGE_CASE_ROWS), key=repr)


def test_keeps_one_row_per_component(spark):
    docs = make_edge_case_docs(spark)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(deduplicated.select("doc_id"), [1, 4, 5, 5, None, -7, 8, 2**62])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_df(spark, DOCS_SCHEMA)).count() == 0


@given(
    members=st.lists(st.tuples(st.integers(0, 2), st.integers(-600, 600)), min_size=1),
    radius=st.integers(0, 5),
)
def test_bk_trees_find_exactly_the_neighbours_in_each_bucket(members, radius):
    buckets, fingerprints = np.array(members).T
    matches = BKForest.grow(buckets, fingerprints).neighbours(
        buckets, fingerprints, radius
    )
    assert sorted(
        pair for query_indices, nodes in matches for pair in zip(query_indices, nodes)
    ) == [
        (a, b)
        for a, (bucket, fingerprint) in enumerate(members)
        for b, (other_bucket, other_fingerprint) in enumerate(members)
        if bucket == other_bucket
        and ((fingerprint ^ other_fingerprint) % 2**64).bit_count() <= radius
    ]


def test_bk_tree_children_are_keyed_by_distance_to_parent():
    forest = BKForest.grow(
        np.zeros(4, np.int64), np.array([0b0000, 0b0001, 0b0011, 0b0100])
    )
    assert (forest.parents.tolist(), forest.edges.tolist()) == (
        [-1, 0, 0, 1],
        [0, 1, 2, 2],
    )


@pytest.mark.parametrize("count", [0, 10**6, 10**11])
@pytest.mark.parametrize("radius", [0, 4, 6])
def test_close_fingerprints_collide_in_at_least_one_table_at_any_scale(count, radius):
    masks = table_masks(radius, count, 128).tolist()
    rng = random.Random(1)
    for _ in range(200):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not flipped_bits & mask for mask in masks)
