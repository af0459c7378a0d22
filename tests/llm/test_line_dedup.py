import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeladder import session
from lakeladder.llm import edit_distance, line_bands, line_dedup, line_links, queries
from lakeladder.llm.characters import CharBuffer
from lakeladder.llm.edit_distance import is_similar, levenshtein, find_similar_indices
from lakeladder.llm.line_dedup import (
    dedup_lines,
    drop_repeated_lines,
    line_fingerprints,
    normalise_lines,
)
from lakeladder.llm.simhash import table_masks
from lakeladder.llm.tasks import stored_briefly
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    brute_force_components,
    replace_random_words,
    make_edge_case_docs,
    random_text,
    table,
)
from tests.support import assert_rows, make_df


def reference_levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_dedup_lines(rows, similarity=0.8):
    def normalise(line):
        return " ".join(re.findall(r"[^\W_]+", line.lower()))

    def is_near_duplicate(a, b):
        min_length, max_length = sorted([len(unique_lines[a]), len(unique_lines[b])])
        max_edits = (1 - similarity) * max_length + 1e-9
        # Each edit changes the length by at most one and removes at most two character bigrams.
        is_candidate = (
            max_length - min_length <= max_edits
            and (bigrams[a] - bigrams[b]).total() <= 2 * max_edits
        )
        return (
            is_candidate and levenshtein(unique_lines[a], unique_lines[b]) <= max_edits
        )

    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in sorted(rows)}
    unique_lines = list(
        dict.fromkeys(
            filter(
                None,
                (normalise(line) for lines in lines_by_doc.values() for line in lines),
            )
        )
    )
    bigrams = [Counter(zip(line, line[1:])) for line in unique_lines]
    unseen = {
        unique_lines[root]: True
        for root in brute_force_components(len(unique_lines), is_near_duplicate)
    }
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line in lines
            if not normalise(line) or unseen.pop(normalise(line), False)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def add_typo(line, seed):
    position = random.Random(seed).randrange(len(line))
    return line[:position] + "é" + line[position + 1 :]


@given(
    st.text("ab ", max_size=40),
    st.text("ab ", max_size=40),
    st.sampled_from([0, 0.5, 0.8, 1]),
)
def test_edit_distance_matches_reference(left, right, similarity):
    distance = reference_levenshtein(left, right)
    max_length = max(len(left), len(right))
    assert levenshtein(left, right) == distance
    assert is_similar(left, right, similarity) == (
        distance <= (1 - similarity) * max_length + 1e-9
    )


@given(
    st.lists(st.text("ab\n", max_size=20), min_size=1),
    st.sampled_from([0, 0.5, 0.8, 1]),
)
def test_batch_similarity_search_matches_pairwise_comparison(lines, similarity):
    expected = [
        i for i, other in enumerate(lines) if is_similar(lines[-1], other, similarity)
    ]
    assert find_similar_indices(lines[-1], lines, similarity) == expected


@pytest.mark.parametrize("similarity", [0, 0.5, 0.8, 0.95, 1])
@pytest.mark.parametrize("fewest", [1, 192])
def test_pairs_near_edit_threshold_are_classified_exactly(
    monkeypatch, fewest, similarity
):
    monkeypatch.setattr(edit_distance, "_FEWEST_IN_STRIP", fewest)
    # Synthetic lines and corrupted copies.
    rng, text_pairs = random.Random(0), []
    for _ in range(1500):
        alphabet = rng.choice(["ab", "abcdefghijklmnop é漢"])
        line = rng.choices(
            alphabet, k=rng.choice([0, 63, 126, *rng.sample(range(400), 5)])
        )
        copy = line.copy()
        num_edits = int((1 - similarity) * len(line)) + rng.randint(-1, 2)
        edit_ops = rng.choices([(0, "#"), (1, "#"), (1, "")], k=2)
        relative_positions = rng.choices([0, 0.5, 1, None], k=2)
        for (num_deleted, replacement), relative_pos in rng.choices(
            [*zip(edit_ops, relative_positions)], k=num_edits
        ):
            start = int(
                (rng.random() if relative_pos is None else relative_pos)
                * max(len(copy) - num_deleted, 0)
            )
            copy[start : start + num_deleted] = replacement
        text_pairs.append(("".join(line), "".join(copy)))
    expected = [
        levenshtein(*pair) <= (1 - similarity) * max(map(len, pair)) + 1e-9
        for pair in text_pairs
    ]
    lines = [line for pair in text_pairs for line in pair]
    index_pairs = np.arange(3000).reshape(-1, 2).T
    assert edit_distance.prefilter_pairs(lines, index_pairs, similarity)[expected].all()
    assert edit_distance.similar_pairs(text_pairs, similarity).tolist() == expected


def test_lines_sharing_only_a_passage_need_few_comparisons(monkeypatch):
    passage, pair_counts = random_text(0, 60), []
    lines = [
        f"{random_text(i, i % 40)} {passage} {random_text(500 + i, 40 - i % 40)}"
        for i in range(400)
    ]
    lines += [replace_random_words(line, i, 8) for i, line in enumerate(lines[:50])]

    def spy_similar_pairs(text_pairs, similarity):
        pair_counts.append(len(text_pairs))
        return edit_distance.similar_pairs(text_pairs, similarity)

    monkeypatch.setattr(line_links, "similar_pairs", spy_similar_pairs)
    members = [
        {"node": i, "fingerprint": 0, "bucket": 0, "shingle": 5} for i in range(450)
    ]
    clusters = line_links.cluster_similar_lines(
        pa.Table.from_pylist(members), lines, 6, 0.8
    )
    assert clusters.tolist() == [*range(400), *range(50)]
    assert sum(pair_counts) < 10 * len(lines)


def test_most_dissimilar_pairs_are_rejected_without_banded_edit_distance(monkeypatch):
    passage = random_text(0, 40)
    original_within_band = edit_distance._within_band
    compared_pairs = []
    others = [random_text(seed, 40) for seed in range(1, 2000)]
    pairs = [(f"{other} {passage}", f"{passage} {other}") for other in others]

    def spy_within_band(batch, band_radius, max_edits):
        compared_pairs.extend(batch)
        return original_within_band(batch, band_radius, max_edits)

    monkeypatch.setattr(edit_distance, "_within_band", spy_within_band)
    assert not edit_distance.similar_pairs(pairs, 0.8).any()
    assert len(compared_pairs) < len(pairs) / 4


def test_prefilter_ignores_unreferenced_lines():
    lines = [None, "one line", None, "one lime"]
    assert edit_distance.prefilter_pairs(lines, np.array([[3], [1]]), 0.8).tolist() == [
        True
    ]


@given(
    st.lists(
        st.lists(st.text("aš \n", max_size=12), min_size=4, max_size=4), min_size=1
    )
)
def test_upper_bound_never_underestimates_edit_distance(segments):
    pairs = [[a + b + c + b + a, c + d + b + a + a] for a, b, c, d in segments]
    assert (
        edit_distance._edit_distance_upper_bounds(pairs)
        >= [levenshtein(*pair) for pair in pairs]
    ).all()


def test_most_near_duplicates_are_accepted_without_banded_edit_distance(monkeypatch):
    # Synthetic lines and corrupted copies.
    lines = [random_text(seed, 20 + seed % 100) for seed in range(300)]
    compared_pairs = []
    pairs = [
        (line, replace_random_words(line, i, len(line.split()) // 9))
        for i, line in enumerate(lines)
    ]
    original_within_band = edit_distance._within_band

    def spy_within_band(batch, band_radius, max_edits):
        compared_pairs.extend(batch)
        return original_within_band(batch, band_radius, max_edits)

    monkeypatch.setattr(edit_distance, "_within_band", spy_within_band)
    assert edit_distance.similar_pairs(pairs, 0.8).all()
    assert len(compared_pairs) < len(pairs) / 10


@given(st.lists(st.text("aZ9 ,\r\n\x00É\u0301漢😀", max_size=8), min_size=1))
def test_lines_are_normalised_to_their_words(lines):
    def normalise(line):
        cleaned_chars = (
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in line.lower()
        )
        return " ".join("".join(cleaned_chars).split()) + "\n"

    chars = normalise_lines(lines)
    assert chars.strings(chars.bounds[:-1], chars.bounds[1:]) == [
        *map(normalise, lines)
    ]


@given(
    st.lists(st.lists(st.text("ab ", max_size=12), min_size=4, max_size=4), min_size=1)
)
def test_common_prefix_and_suffix_count_towards_similarity(segments):
    pairs = [
        (prefix + a + suffix, prefix + b + suffix) for prefix, a, b, suffix in segments
    ]
    expected = [
        reference_levenshtein(*pair) <= 0.2 * max(map(len, pair)) + 1e-9
        for pair in pairs
    ]
    assert edit_distance.similar_pairs(pairs, 0.8).tolist() == expected


@given(
    st.lists(st.text("ab \n漢😀", max_size=12), min_size=1),
    st.sampled_from([2, 3, 4, 5, 8]),
)
def test_minhash_signatures_match_per_line_reference(lines, width):
    def reference_minhash(line):
        starts = np.arange(max(len(line) - width + 1, 1))
        hashes = CharBuffer.of([line]).hashes(
            starts, np.minimum(starts + width, len(line))
        )
        return (
            np.outer(hashes.astype(np.uint32), line_bands._MULTIPLIERS)
            .min(axis=0)
            .tolist()
        )

    chars = CharBuffer.of(lines)
    signatures = line_bands._min_hashes(chars.window_hashes(width), chars.bounds[:-1])
    assert signatures.T.tolist() == [*map(reference_minhash, lines)]


@pytest.mark.parametrize("parts", [1, 3, 300])
def test_band_candidates_are_independent_of_shard_count(monkeypatch, parts):
    monkeypatch.setattr(line_bands, "_ENTRIES_PER_BLOCK", 100)
    lines = [random_text(seed % 1500, 8 + seed % 50) for seed in range(2000)]
    signatures = pa.Table.from_pylist(
        [*line_bands.compute_signatures(lines, np.arange(2000), 0.8)]
    )
    blocks = pa.Table.from_batches(
        line_bands._partition_by_band(signatures.to_batches(1), ["band_0"], parts)
    )
    shards = blocks["shard"].to_numpy()
    candidates = [
        line_bands._filter_band_candidates(blocks.filter(shards == shard), 0.8)
        for shard in np.unique(shards)
    ]
    digests = pa.concat_tables(candidates)["digest"].to_pylist()
    assert set(digests) == {*range(500), *range(1500, 2000)}


def test_line_colliding_in_multiple_buckets_is_verified_once(spark, monkeypatch):
    original_verified_groups = line_dedup._verified_groups
    line_counts = []

    def spy_verified_groups(lines, *args):
        line_counts.append(lines.count())
        return original_verified_groups(lines, *args)

    monkeypatch.setattr(line_dedup, "_verified_groups", spy_verified_groups)
    # Synthetic lines and corrupted copies.
    lines = [random_text(seed, 15 + seed) for seed in range(100)]
    rows = [(i, f"{line}\n{add_typo(line, i)}") for i, line in enumerate(lines)]
    expected = [(i, line, 2, 1) for i, line in enumerate(lines)]
    assert_rows(dedup_lines(make_df(spark, DOCS_SCHEMA, rows)), expected)
    assert line_counts == [2 * len(lines)]


def test_temporary_write_settings_do_not_leak_to_readers(spark):
    key = "spark.sql.parquet.compression.codec"
    original_codec = spark.conf.get(key)
    with stored_briefly(spark.range(3), settings={key: "gzip"}) as df:
        assert df.count() == 3 and all(".gz." in path for path in df.inputFiles())
        assert spark.conf.get(key) == original_codec


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = [(doc["doc_id"], doc["text"]) for doc in table(data_dir, "documents")]
    assert_rows(
        queries.fuzzy_line_dedup(spark, data_dir), brute_force_dedup_lines(rows)
    )


@pytest.mark.parametrize("shard_weight", [8, 32_768])
def test_near_duplicate_line_clusters_match_brute_force(
    spark, as_if_large, monkeypatch, shard_weight
):
    monkeypatch.setattr(line_dedup, "SIFTED_AT_ONCE", shard_weight)
    base_lines = [random_text(seed, 12 + 14 * seed) for seed in range(3)]
    shuffled_words = random_text(9, 30).split()
    rows = []
    for doc_id in range(150):
        random.Random(doc_id).shuffle(shuffled_words)
        lines = [
            random_text(100 + doc_id, 9),
            "SAME line!" if doc_id % 2 else "same, line",
            "",
        ]
        lines += [
            replace_random_words(base_line, doc_id, doc_id % 3)
            for base_line in base_lines
        ]
        rows.append(
            (doc_id, "\n".join(lines + [" ".join(shuffled_words)] * (doc_id < 20) * 2))
        )
    actual = dedup_lines(
        make_df(spark, DOCS_SCHEMA, rows), min_similarity=0.9, shard_weight=shard_weight
    )
    assert_rows(actual, brute_force_dedup_lines(rows, similarity=0.9))


def test_removes_similar_lines_regardless_of_fingerprint_distance(spark, monkeypatch):
    monkeypatch.setattr(line_bands, "_ENTRIES_PER_PASS", 8000)
    # Synthetic lines and corrupted copies.
    lines = [
        random_text(seed, [2, 8, 15, 30, 60, 200][seed % 6]) for seed in range(180)
    ]
    copies = [
        replace_random_words(line, i, len(line.split()) // 8)
        for i, line in enumerate(lines, 1000)
    ]
    pairs = [
        (line, add_typo(copy, i)) for i, (line, copy) in enumerate(zip(lines, copies))
    ]
    similar = [levenshtein(*pair) <= 0.2 * max(map(len, pair)) for pair in pairs]
    docs = make_df(
        spark, DOCS_SCHEMA, [(i, "\n".join(pair)) for i, pair in enumerate(pairs)]
    )
    assert sum(similar) > 170
    assert_rows(
        dedup_lines(docs).select("doc_id", "n_removed"), [*enumerate(map(int, similar))]
    )


def test_long_documents_match_brute_force(spark, as_if_large):
    # Synthetic lines and corrupted copies.
    rng, lines = random.Random(0), [random_text(seed, 10) for seed in range(150)]
    lines += [add_typo(line, i) for i, line in enumerate(lines)] + ["", "--"] * 10
    rows = [
        (count, "\n".join(rng.choices(lines, k=count)))
        for count in (15, 16, 17, 65, 300)
    ]
    assert_rows(
        dedup_lines(make_df(spark, DOCS_SCHEMA, rows)), brute_force_dedup_lines(rows)
    )


@pytest.mark.parametrize("count", [2000, 200_000])
def test_filter_finds_all_injected_neighbours_at_any_bucket_size(count):
    rng = np.random.default_rng(0)
    masks = table_masks(6, 0, 1)
    fingerprints = rng.integers(-(2**63), 2**63, count) & ~masks[0]
    for i in range(600):
        flipped_bits = (1 << rng.choice(np.arange(10, 64), 6, replace=False)).sum()
        fingerprints[600 + i] = fingerprints[min(i, 99)] ^ flipped_bits
    members = pa.table(
        {"node": range(count), "fingerprint": fingerprints, "table": [0] * count}
    )
    candidates = set(
        line_dedup._filter_with_neighbours(members, masks, 6)["node"].to_pylist()
    )
    assert candidates >= {*range(100), *range(600, 1200)} and len(candidates) < 900


@pytest.mark.parametrize(("families", "size"), [(50, 2), (5, 40), (1, 2000)])
def test_close_fingerprints_share_a_cluster(families, size):
    rng = np.random.default_rng(0)
    masks = table_masks(6, 0, 1)
    count = families * size
    centres = rng.integers(-(2**63), 2**63, families) & ~masks[0]
    fingerprints = centres.repeat(size) ^ np.bitwise_or.reduce(
        1 << rng.integers(10, 64, (3, count))
    )
    members = pa.table(
        {"node": range(count), "fingerprint": fingerprints, "table": [0] * count}
    )
    candidates = line_dedup._filter_with_neighbours(members, masks, 6).sort_by("node")
    assert candidates["cluster"].to_pylist() == [i - i % size for i in range(count)]


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 63)), max_size=40))
def test_close_pairs_returns_same_key_pairs_within_hamming_radius(members):
    keys, fingerprints = np.array(members := sorted(members), np.int64).reshape(-1, 2).T
    expected = [
        [a, b]
        for a, b in combinations(range(len(members)), 2)
        if keys[a] == keys[b] and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert sorted(line_dedup._close_pairs(keys, fingerprints, 2).T.tolist()) == expected


def test_fingerprints_are_shuffled_in_blocks_despite_bucket_skew(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SIFTED_AT_ONCE", 1000)
    rng = np.random.default_rng(0)
    original_map_groups = line_dedup.map_groups
    row_counts = []

    def spy_map_groups(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(line_dedup, "map_groups", spy_map_groups)
    fingerprints = rng.integers(-(2**63), 2**63, 30_000)
    masks = table_masks(6, 0, 1)
    fingerprints[:1500] |= masks[-1]
    # Each pair collides in exactly one hash table; some collide in the skewed bucket.
    for i in range(1400, 1600, 2):
        fingerprints[i + 1] = fingerprints[i] ^ np.delete(masks & -masks, i % 7).sum()
    fingerprints_df = make_df(
        spark, "node long, fingerprint long", [*enumerate(fingerprints.tolist())]
    ).coalesce(4)
    candidates = line_dedup._find_simhash_candidates(fingerprints_df, 6).select("node")
    assert_rows(candidates, [(node,) for node in range(1400, 1600)])
    assert sum(row_counts) < len(fingerprints) / 2


@pytest.mark.parametrize(("words", "recall"), [(15, 0.6), (60, 0.85), (200, 0.97)])
def test_most_fingerprints_stay_within_hamming_radius_after_typo(words, recall):
    lines = [random_text(seed, words) for seed in range(300)]
    before = line_fingerprints(normalise_lines(lines))
    after = line_fingerprints(
        normalise_lines([add_typo(line, i) for i, line in enumerate(lines)])
    )
    within_radius = [
        (bits % 2**64).bit_count() <= 6 for bits in (before ^ after).tolist()
    ]
    assert sum(within_radius) / len(within_radius) >= recall


def test_signatures_are_cleaned_up_from_shared_folder(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "lakeladder.test.shared")
    (existing_file := tmp_path / "rows-of-an-earlier-run").write_text("kept")
    rows = [
        (i, "\n".join(random_text(100 * i + line_no, 12) for line_no in range(100)))
        for i in range(50)
    ]
    with session.configured(spark, {session.SHARED_FOLDER_SETTING: str(tmp_path)}):
        assert_rows(
            dedup_lines(make_df(spark, DOCS_SCHEMA, rows)),
            [(*row, 100, 0) for row in rows],
        )
    bytes_per_line = (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) / 5000
    )
    assert 0 < bytes_per_line < 64 and existing_file.read_text() == "kept"


def test_edge_case_rows_are_returned_once_with_text_unchanged(spark):
    expected = [
        (*row, 0 if row[1] is None else row[1].count("\n") + 1, 0)
        for row in set(EDGE_CASE_ROWS)
    ]
    assert_rows(dedup_lines(make_edge_case_docs(spark)), expected)


def test_drops_document_when_all_its_words_are_removed(spark):
    rows = [(1, "a b\nc d", 0), (2, "C, D!\n--", 0), (None, "a b\nnew", 0)]
    docs = make_df(
        spark, f"{DOCS_SCHEMA}, n_chars int", [*rows, (4, "", 9), (5, None, 9)]
    )
    deduplicated = drop_repeated_lines(docs, length_column="n_chars")
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated,
        [(1, "a b\nc d", 7), (None, "new", 3), (4, "", 0), (5, None, None)],
    )
