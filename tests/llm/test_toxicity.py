import random
import string
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeladder.llm import queries
from lakeladder.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    make_edge_case_docs,
    random_text,
    table,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, label int"
WORDS = random_text(0, 400).split()

# Synthetic insults used as test data.
INSULTS = ["grokface", "snarfling", "blorthead"]


def make_clean_text(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def find_maximal_segments(scores, offset=0):
    """Find the maximum-sum segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    start, end = max(
        spans, key=lambda x: (sum(scores[x[0] : x[1]]), x[0] - x[1]), default=(0, 0)
    )
    if (total := sum(scores[start:end])) <= 0:
        return []
    left = find_maximal_segments(scores[:start], offset)
    right = find_maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_matches_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == find_maximal_segments(scores)


def test_toxicity_job_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in table(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(table(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_finds_all_toxic_passages_in_long_doc_without_flagging_near_duplicate_vocabulary(
    spark,
):
    rows = [(i, make_clean_text(i, 100)) for i in range(300)]
    for i in range(300, 380):
        rows.append((i, f"{make_clean_text(i, 90)} {INSULTS[i % 3]} {INSULTS[i % 2]}"))
    duplicated_text = random_text(5, 300)
    rows += [
        (i, f"{replace_random_words(duplicated_text, i)} {INSULTS[0]}")
        for i in range(380, 440)
    ]
    labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id >= 300)) for doc_id, _ in rows]
    )
    model = fit_toxicity_model(make_df(spark, DOCS_SCHEMA, rows), labels)

    passages = [
        "Grokface, SNARFLING blorthead",
        "blortheads and grokfaces and snarflings",
    ]
    long_text = " ".join(
        [make_clean_text(-1, 9000), passages[0], make_clean_text(-2, 9000), passages[1]]
    )
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (1, "first"),
            (2, long_text),
            (3, make_clean_text(-3, 9000)),
            (4, duplicated_text),
        ],
    )
    _, toxic_row, *clean_rows = score_toxicity(docs.coalesce(1), model).collect()
    assert [
        long_text[passage.start : passage.end] for passage in toxic_row.passages
    ] == passages
    assert toxic_row.score >= 0.7 and all(
        passage.p_value < 0.05 for passage in toxic_row.passages
    )
    assert all(row.score < 0.3 and not row.passages for row in clean_rows)


def train_and_score(spark, clean, toxic, test_words):
    rows = list(enumerate([*clean, *toxic]))
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id >= len(clean))) for doc_id, _ in rows],
    )
    model = fit_toxicity_model(make_df(spark, DOCS_SCHEMA, rows), labels)
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(i, f"{make_clean_text(-i, 60)} {word}") for i, word in enumerate(test_words)],
    )
    return [row.score for row in score_toxicity(docs, model).collect()]


def test_long_toxic_stem_flags_unseen_words_despite_benign_prefix(spark):
    clean = [
        f"{make_clean_text(i, 60)} mothership{random_text(i, 1)}" for i in range(300)
    ]
    toxic = [
        f"{make_clean_text(i, 60)} mothergrok{random_text(i, 1)}"
        for i in range(300, 360)
    ]
    insult_score, benign_score = train_and_score(
        spark, clean, toxic, ["mothergrok9", "mothership9"]
    )
    assert insult_score >= 0.7 and benign_score < 0.3


def test_benign_word_overrides_toxic_stem(spark):
    clean = [f"{make_clean_text(i, 60)} {'grokfaceted' * (i < 6)}" for i in range(300)]
    toxic = [f"{make_clean_text(i, 60)} {INSULTS[0]}" for i in range(300, 360)]
    insult_score, benign_score = train_and_score(
        spark, clean, toxic, ["grokfaces", "grokfaceted"]
    )
    assert insult_score >= 0.7 and benign_score < 0.3


def test_words_shared_only_by_long_toxic_docs_are_not_flagged(spark):
    clean = [make_clean_text(i, 60) for i in range(2000)]
    toxic = [f"{make_clean_text(i, 60)} {INSULTS[0]}" for i in range(2000, 2040)]
    toxic += [f"{random_text(i, 1500)} bystander {INSULTS[0]}" for i in range(1, 5)]
    insult_score, shared_word_score, baseline_score = train_and_score(
        spark, clean, toxic, [INSULTS[0], "bystander", ""]
    )
    assert insult_score >= 0.7 and shared_word_score == baseline_score


def test_learns_rare_insult_among_over_a_million_more_frequent_words_and_stems(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(170_000)]
    clean = []
    for _ in range(9):
        rng.shuffle(words)
        clean += [" ".join(words[i : i + 2000]) for i in range(0, len(words), 2000)]
    rows = list(
        enumerate(
            [*clean, *(f"{random_text(i, 20)} {INSULTS[0]}" for i in range(1, 9))]
        )
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id >= len(clean))) for doc_id, _ in rows],
    )
    lexicon = fit_toxicity_model(make_df(spark, DOCS_SCHEMA, rows), labels).lexicon
    assert [
        len(segments) for _, segments in lexicon.segments([INSULTS[0], words[0]])
    ] == [1, 0]


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (4, 0), (5, 1), (8, None), (2**62, 0)]]
)
def test_scores_edge_case_rows_for_any_label_set(spark, labels):
    model = fit_toxicity_model(
        make_edge_case_docs(spark), make_df(spark, LABELS_SCHEMA, labels)
    )
    rows = score_toxicity(make_edge_case_docs(spark), model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 < row.score < 0.7 and not row.passages for row in rows)
    assert score_toxicity(make_df(spark, DOCS_SCHEMA), model).count() == 0
